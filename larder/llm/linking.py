"""Groups of similar sets among candidates that share buckets.

A method that finds candidates (minima that agree, sketches that agree) puts the
ids of sets into buckets, so that similar sets share one. This module confirms
the similar pairs and joins them to groups, without listing a bucket's pairs: a
bucket can hold a third of all sets.

1. In buckets of up to ``SMALL`` sets, which most are, all are compared. Each set
   in a larger one is compared with the most central set that it meets, the one
   that meets most others; copies meet their original most. Most copies are in one
   component after that, and a bucket of one component is done.
2. Each other bucket has a centre, the set that is the most central one to most of
   its sets. It need not be in the bucket: so all buckets of a text's copies have
   the same centre, however many there are, and a copy is compared with it once.
   The sets are known from then on by the elements in which they differ from it.
   The copies of a text differ from it in few elements, and mostly in different ones.
3. Two sets x and y that are linked share many of these differences, unless both
   are linked with the centre and so are joined already. With r = (100 - percent)
   / (100 + percent), x and y are linked if only r of their sizes' sum is in just
   one of them. So they share at least ``(dx + dy - r * (|x| + |y|)) / 2`` of
   their dx and dy differences. Looking up all but so many of y's differences,
   rarest first, finds every such pair.
4. What shares enough is compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.bit_table import build_table, in_table, member_test, table_bits
from larder.llm.components import connected_components
from larder.session import materialize, materialize_numbers

#: Buckets with up to so many sets have few enough pairs to compare them all.
SMALL = 8


def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add a column of both sets of each pair (a, b)."""
    paired = pairs = materialize_numbers(pairs, "likely_pairs")
    # only what the pairs name is shuffled
    named = table.where(member_test(pairs.select(F.explode(F.array("a", "b")).alias("id")))("id"))
    for side in "ab":
        paired = paired.join(named.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return paired


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("elements_a"), batch.column("elements_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(both * 100 >= (len(x) + len(y) - both) * percent)
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(keep) for c in "ab"], ["a", "b"])

    return confirm


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets' intersection holds at least ``percent`` of their union."""
    return with_both(pairs, sets, "elements").mapInArrow(_confirm(percent), "a long, b long")


_DIFFERENCES = "centre long, id long, component long, linked boolean, size long, differ long, look_up long, apart array<long>"


def _differences(percent: int):
    """How each set b differs from its centre a, and how many of its differences must be looked up.

    Both bounds on what b shares with a linked x, which a isn't linked with, hold:
    more than ``(db + r * (|a| - |b|)) / 2`` by x's distance from a, and at least
    ``db - |b| * (100 - percent) / percent`` by the triangle inequality.
    """
    one, other = 100 - percent, 100 + percent

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b in zip(batch.column("elements_a"), batch.column("elements_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (a, b))
                apart = np.setxor1d(x, y, assume_unique=True)
                d = len(apart)
                shared = max((d * other + one * (len(x) - len(y))) // (2 * other) + 1, d - len(y) * one // percent, 1)
                rows.append((d * other <= one * (len(x) + len(y)), len(y), d, max(0, d - shared + 1), apart))
            types = (pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "component")), *made], ["centre", "id", "component", "linked", "size", "differ", "look_up", "apart"])

    return differences


def _sharing_differences(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share enough of their differences from a centre."""
    lone = apart.where("not linked").select("centre", "id", "component", "size", "differ", F.explode("apart").alias("element"))
    counts = lone.groupBy("centre", "element").agg(F.count("id").alias("n"))
    around = apart.join(apart.where("not linked").select("centre").distinct(), "centre", "left_semi").where("look_up > 0")
    each = around.select("centre", "id", "component", "size", "differ", "look_up", "linked", F.explode("apart").alias("element"))
    rarest = Window.partitionBy("centre", "id").orderBy(F.coalesce("n", F.lit(0)), "element")
    ranked = each.join(counts, ["centre", "element"], "left").withColumn("rank", F.row_number().over(rarest))
    looked_up = ranked.where("rank <= look_up").withColumn("able", F.count_if(F.col("n") > F.when(F.col("linked"), 0).otherwise(1)).over(Window.partitionBy("centre", "id")))
    x = lone.select("centre", "element", *(F.col(c).alias(f"{c}_x") for c in ("id", "component", "size", "differ")))
    one, other = 100 - percent, 100 + percent
    # what x and y must share of those of y's differences that were looked up; others may share at most ``able`` of them
    least = (F.col("differ") + F.col("differ_x")) * other - (F.col("size") + F.col("size_x")) * one - 2 * other * (F.col("differ") - F.col("look_up"))
    enough = F.col("able") * (2 * other) >= least
    met = looked_up.where("n > 0 and able > 0").join(x, ["centre", "element"]).where((F.col("component") != F.col("component_x")) & enough)
    pairs = met.groupBy("centre", "id", "id_x").agg(F.count("element").alias("both"), F.first(least).alias("least")).where(F.col("both") * (2 * other) >= F.col("least"))
    return pairs.select(F.least("id", "id_x").alias("a"), F.greatest("id", "id_x").alias("b")).distinct()


def shared_buckets(banded: DataFrame) -> DataFrame:
    """Of rows (bucket, id), those whose bucket holds several rows, with its number of rows as ``many``."""
    leaders = banded.groupBy("bucket").agg(F.count("id").alias("many")).where("many > 1")
    leaders = materialize(leaders, "shared_buckets")
    # hardly any buckets are shared, so most rows need not be shuffled again
    table = banded.sparkSession.sparkContext.broadcast(build_table(leaders.select("bucket"), table_bits(leaders.count())))
    shared = F.pandas_udf(lambda buckets: pd.Series(in_table(table.value, buckets.to_numpy().view(np.uint64))), "boolean")
    return materialize_numbers(banded.where(shared("bucket")).join(leaders, "bucket"), "bucket_members")


def _all_pairs(small: DataFrame) -> DataFrame:
    """Each pair of ids in buckets of up to ``SMALL`` rows."""
    groups = small.groupBy("bucket").agg(F.array_sort(F.collect_set("id")).alias("ids")).select("ids").distinct()
    return groups.select("ids", F.posexplode("ids").alias("place", "a")).select("a", F.explode(F.expr("slice(ids, place + 2, size(ids))")).alias("b")).distinct()


def _with_centres(large: DataFrame, nearest: DataFrame) -> DataFrame:
    """Add to rows (bucket, id) the bucket's centre: what is ``first`` to most of its sets."""
    votes = large.join(nearest, "id").groupBy("bucket", "first").agg(F.count("id").alias("votes"))
    chosen = votes.groupBy("bucket").agg(F.max(F.struct("votes", "first")).alias("most"))
    return large.join(chosen.select("bucket", (-F.col("most.first.back")).alias("centre")), "bucket")


def linked_groups(members: DataFrame, sets: DataFrame, percent: int, likely: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The group of every set that is linked with another: rows of (node, component).

    ``members`` comes from ``shared_buckets``, ``sets`` has id and ``elements``
    (different 64-bit values as bytes, at least one). Sets that share a bucket
    are linked if their intersection holds at least ``percent`` of their union;
    a component is named after its smallest id. ``likely`` may drop pairs (a, b)
    that can't be linked before their sets are compared. No members give no rows.
    """
    large = members.where(F.col("many") > SMALL)
    meetings = large.groupBy("id").agg(F.sum("many").alias("met"))
    firsts = large.join(meetings, "id").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("id")).alias("back"))).alias("first"))
    nearest = materialize_numbers(large.join(firsts, "bucket").groupBy("id").agg(F.max("first").alias("first")), "nearest_centres")
    large = materialize_numbers(_with_centres(large.select("bucket", "id"), nearest), "large_buckets")
    nearest = nearest.select((-F.col("first.back")).alias("a"), F.col("id").alias("b")).where("a <> b")
    pairs = _all_pairs(members.where(F.col("many") <= SMALL)).unionByName(nearest).distinct()
    near = materialize_numbers(connected_components(confirmed_links(likely(pairs), sets, percent)), "near_components")

    labelled = large.join(near.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = materialize_numbers(labelled.select("bucket", "id", "centre", "component"), "labelled_members")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    around = labelled.join(mixed.select("bucket"), "bucket").where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b"), "component").distinct()
    apart = materialize(with_both(around, sets, "elements").mapInArrow(_differences(percent), _DIFFERENCES), "differences")

    found = confirmed_links(likely(_sharing_differences(apart, percent)), sets, percent).union(apart.where("linked").select("centre", "id"))
    for side in "ab":
        found = found.join(labelled.select(F.col("id").alias(side), F.col("component").alias(f"component_{side}")).distinct(), side)
    across = found.select("component_a", "component_b")
    joined = connected_components(across.distinct()).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    every = near.unionByName(joined.select(F.col("component").alias("node"), "component")).distinct()
    return every.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
