"""The warehouse: a catalog database of seven Parquet tables holding one snapshot.

``warehouse_create`` declares the database and tables idempotently.
``snapshot_overwrite`` replaces a table's whole content (an empty input
empties it), binding columns by name to the declared types and sorting each
file on the table's sort key so Parquet min/max statistics prune well.
``load_audit`` reports the rows each table holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import WAREHOUSE_TABLES, ddl


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_name(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def warehouse_create(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Declare the database and its seven typed tables if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    for name, (schema, _) in WAREHOUSE_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name(database, name)} ({ddl(schema)}) USING parquet")


def warehouse_attach(spark: SparkSession, database: str, location: str) -> None:
    """Register the seven tables already stored under ``location`` in this session's catalog.

    Needed when the catalog does not persist between applications (no
    metastore): a later application attaches the folders a load wrote.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    for name, (schema, _) in WAREHOUSE_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name(database, name)} ({ddl(schema)}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``df`` in the table's declared order and types (ANSI casts fail on overflow)."""
    schema, _ = WAREHOUSE_TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot_overwrite(df: DataFrame, database: str, table: str) -> None:
    """Replace the whole content of ``table`` with ``df``."""
    _, sort_key = WAREHOUSE_TABLES[table]
    conform(df, table).sortWithinPartitions(*sort_key).write.insertInto(table_name(database, table), overwrite=True)


def load_audit(spark: SparkSession, database: str) -> DataFrame:
    """Rows held by each warehouse table: (table_name, row_count)."""
    for name in WAREHOUSE_TABLES:
        spark.catalog.refreshTable(table_name(database, name))
    counts = [
        spark.table(table_name(database, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def warehouse_listing(spark: SparkSession, database: str) -> DataFrame:
    """The warehouse's tables and their columns: (table_name, position, column_name, data_type)."""
    rows = []
    for name in WAREHOUSE_TABLES:
        for position, field in enumerate(spark.table(table_name(database, name)).schema.fields, start=1):
            rows.append((name, position, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name STRING, position INT, column_name STRING, data_type STRING")
