"""Reading the named Parquet tables of a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.schemas import (
    PAYLOAD_LOG_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    STAGED_LINES_SCHEMA,
    STAGED_ORDERS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of ``folder``; with ``schema`` nothing is inferred."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files below ``path``; no rows while it doesn't exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows of the staged lake, one per order per staged batch file."""
    return read_table(spark, folder, "staged_orders", STAGED_ORDERS_SCHEMA)


def staged_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Basket lines of the staged lake, one per product per order per staged file."""
    return read_table(spark, folder, "staged_order_lines", STAGED_LINES_SCHEMA)


def order_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The landing log: one row per landed payload file."""
    return read_table(spark, folder, "order_payloads", PAYLOAD_LOG_SCHEMA)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Product reference data, one row per product id."""
    return read_table(spark, folder, "product_catalog", PRODUCT_CATALOG_SCHEMA)
