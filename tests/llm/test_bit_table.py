"""Bit tables: what they hold, and how much work Spark gets for them."""

import numpy as np
import pytest

from larder.llm.bit_table import build_table, in_table


@pytest.fixture
def many_partitions(spark):
    """Shuffles that keep all their partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_a_table_takes_no_job_for_each_partition(spark, many_partitions):
    hashes = spark.range(1, 2000).selectExpr("xxhash64(id) as hash")
    spark.sparkContext.setJobGroup("one table", "one table")
    table = build_table(hashes.union(hashes), 1 << 20)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one table")
    spark.sparkContext.setJobGroup("tests", "tests")
    assert 1 <= len(jobs) <= 2
    held = np.array([r.hash for r in hashes.collect()], np.int64).view(np.uint64)
    assert in_table(table, held).all()
    assert in_table(table, held + np.uint64(1)).mean() < 0.1
