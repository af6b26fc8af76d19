"""Operators that prepare text corpora for training language models.

Every operator is a function of DataFrames; ``jobs`` holds the ones that read
their tables from a data folder.
"""
