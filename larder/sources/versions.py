"""Publishing each load as one complete version of all warehouse tables.

Overwriting seven tables one after the other lets readers see half a load, and the
load before is gone. Here a load writes its tables into a folder of its own, which
nobody reads yet. One file, added to the list of publications last, makes all of
them visible at once. Readers take the folder that the latest publication names, so
a load that fails at any table leaves them with the version they had.

Versions are never changed. Making an earlier one current again is a further
publication of the same folder. Publications are numbered by the loads themselves,
so only one load may publish to a warehouse at a time; readers may come at any time.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import WAREHOUSE_TABLES
from larder.sources.tables import read_or_empty
from larder.sources.warehouse import conform

_PUBLICATION = "publication long, version int, folder string, table_name string, row_count long"


def publications(spark: SparkSession, root: str) -> DataFrame:
    """Everything published below ``root``: a row per publication and table."""
    return read_or_empty(spark, f"{root.rstrip('/')}/publications", _PUBLICATION)


def _publish(spark: SparkSession, root: str, version: int, folder: str, counts: dict[str, int]) -> None:
    number = publications(spark, root).agg(F.coalesce(F.max("publication"), F.lit(0)) + 1).first()[0]
    rows = [(number, version, folder, name, count) for name, count in counts.items()]
    # a single file, so that readers find all rows of a publication or none
    spark.createDataFrame(rows, _PUBLICATION).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/publications")


def _read(spark: SparkSession, root: str, folder: str, name: str) -> DataFrame:
    return spark.read.schema(WAREHOUSE_TABLES[name][0]).parquet(f"{root.rstrip('/')}/{folder}/{name}")


def publish_version(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> int | None:
    """Write all warehouse tables as a new version and make it current; returns its number.

    Tables without orders are not published, and None is returned.
    """
    if tables["orders"].isEmpty():
        return None
    folder = f"versions/{uuid.uuid4().hex}"

    def write(name: str) -> int:
        rows = conform(tables[name], name).sortWithinPartitions(*WAREHOUSE_TABLES[name][1])
        rows.write.parquet(f"{root.rstrip('/')}/{folder}/{name}")
        return _read(spark, root, folder, name).count()

    with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
        counts = dict(zip(WAREHOUSE_TABLES, pool.map(write, WAREHOUSE_TABLES), strict=True))
    version = publications(spark, root).agg(F.coalesce(F.max("version"), F.lit(0)) + 1).first()[0]
    _publish(spark, root, version, folder, counts)
    return version


def _latest(spark: SparkSession, root: str, version: int | None) -> list:
    """The rows of the last publication, or of the last one of ``version``."""
    rows = publications(spark, root)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    found = rows.groupBy("publication").agg(F.collect_list(F.struct("version", "folder", "table_name", "row_count")).alias("tables"))
    last = found.orderBy(F.desc("publication")).first()
    if last is None:
        raise LookupError("nothing is published yet" if version is None else f"version {version} was never published")
    return last["tables"]


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All warehouse tables of one version, by default the current one.

    They stay those of that version, whatever is published while they are read.
    """
    return {row["table_name"]: _read(spark, root, row["folder"], row["table_name"]) for row in _latest(spark, root, version)}


def restore_version(spark: SparkSession, root: str, version: int) -> None:
    """Make an earlier version current again."""
    rows = _latest(spark, root, version)
    _publish(spark, root, version, rows[0]["folder"], {row["table_name"]: row["row_count"] for row in rows})


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """The tables of every version with their rows, and whether readers get that version now."""
    rows = publications(spark, root)
    current = rows.agg(F.max_by("version", "publication").alias("current"))
    tables = rows.select("version", "table_name", "row_count").distinct()
    return tables.join(F.broadcast(current), F.col("version") == F.col("current"), "left").select("version", "table_name", "row_count", F.col("current").isNotNull().alias("is_current"))
