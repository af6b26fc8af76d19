"""The landing log as a streaming source.

Landed payloads arrive as Parquet files of landing-log rows (batch_id,
fetched_at, landed_at, source_file, payload). The file source remembers in its
checkpoint which files it has consumed, so a restarted query reads only new
files. ``maxFilesPerTrigger`` is left unset: a backlog is consumed as one
batch, so a snapshot built from it holds all pending input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import PAYLOAD_LOG_SCHEMA


def payload_stream(
    spark: SparkSession, path: str, file_glob: str | None = None, archive_dir: str | None = None
) -> DataFrame:
    """Stream the landing-log files under ``path`` (optionally only those matching ``file_glob``).

    With ``archive_dir``, files are moved there once the batch that read them
    has committed, so the landing area holds only pending input.
    """
    reader = spark.readStream.schema(PAYLOAD_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str = "order_payloads") -> DataFrame:
    """Stream the landing-log table ``name``, one file or a folder of part files.

    The braces make the path a pattern: the source takes a single file only from one.
    """
    return payload_stream(spark, f"{folder.rstrip('/')}/{{{name}.parquet}}")
