"""Preparing a training corpus: the stages from raw documents to a weighted mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontaminate import drop_contaminated
from larder.llm.exact_dedup import drop_copies
from larder.llm.near_dedup import drop_near_duplicates
from larder.llm.source_mix import mix_sources
from larder.llm.toxicity import drop_toxic
from larder.session import materialize
from larder.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: a row for each time that it takes a document, numbered by ``repetition``."""
    taken = mix_sources(docs).where("repetitions > 0")
    return taken.withColumn("repetition", F.explode(F.sequence(F.lit(1).cast("long"), "repetitions")))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
