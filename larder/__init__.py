"""larder: grocery order and basket analytics on Spark.

The library ingests nested JSON order batches, validates and flattens them into
order and basket-line tables, builds the summary tables that feed the order
dashboards, answers the dashboard questions, audits data quality and runs the
whole refresh either once or as a Structured Streaming job.

Every step is a DataFrame transformation (or a Structured Streaming query), so
the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
