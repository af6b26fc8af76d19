"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or stage tables write under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster; it is read from the session, never invented, unless
the session has none (a laptop or a test), in which case a private folder under
the system temporary directory is set on the session once.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "larder", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set is a private folder created and registered as the
    context's checkpoint folder, for local runs and tests.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    context_dir = _context_dir(spark)
    if not root:
        root = context_dir
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="larder-")
    if context_dir is None:
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count, or ``default`` when it is not a number."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions", str(default)))
    except (TypeError, ValueError):
        return default


@contextmanager
def small_batches(spark: SparkSession, most: str = "4m") -> Iterator[None]:
    """Jobs that run within it hand Python functions rows in batches of about ``most`` bytes.

    A task holds a batch several times, in Spark and in Python. By default that is
    10000 rows at once, which are a lot of memory if each holds a long text.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has the session's shared folder to write to."""
    return work_root(spark)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run."""
    path = f"{work_root(spark)}/larder/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize_numbers(df, name: str):
    """``materialize`` for rows of a few numbers, which need fewer files than a shuffle has partitions."""
    spark = df.sparkSession
    return materialize(df.coalesce(max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // 4)), name)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage like a checkpoint, but computes the plan a single time
    (an eager checkpoint computes it once to count and again to write).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"staged/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
