"""Exact deduplication of texts by two-pass Bloom filtering.

The first pass marks each text's hash in a bit table that also remembers which
bits more than one text has marked. The second pass looks every hash up there:
a text with a bit that only it has marked has no copy and passes straight
through. Only the others, true copies and a few false alarms, are shuffled and
grouped by their whole SHA-256, so a false alarm never changes a result.

The table has 16 bits a text, up to ``MAX_TABLE_BITS`` (32 MB, what a task then
holds). Far beyond that size more texts without copies take the shuffle too, at
about 60 bytes each; the results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import materialize

MAX_TABLE_BITS = 1 << 28
BLOCK_BITS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FLAG = "__maybe_repeated"


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 in lower-case hex of a text with A-Z lower-cased; a null text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), 256)


def _positions(digests: pd.Series, bits: int) -> np.ndarray:
    """Two table positions for each hex digest."""
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint64).reshape(-1, 4)
    return (raw[:, :2] & np.uint64(bits - 1)).astype(np.int64)


def repeated_bits(digests: DataFrame, column: str, bits: int) -> np.ndarray:
    """First pass: a packed table of the positions that more than one row marks."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(bits, np.uint8)
        for batch in batches:
            rows = _positions(batch[column], bits)
            rows[rows[:, 0] == rows[:, 1], 1] = -1  # a row marks a position once
            at, n = np.unique(rows[rows >= 0], return_counts=True)
            counts[at] = np.minimum(counts[at] + np.minimum(n, 2), 2)
        marked = np.flatnonzero(counts)
        blocks = marked // BLOCK_BITS
        edges = np.flatnonzero(np.diff(blocks, prepend=-1))
        for first, some in zip(edges, np.split(marked, edges[1:]), strict=True) if len(marked) else ():
            offsets = (some % BLOCK_BITS).astype(np.uint16)
            yield pd.DataFrame({"block": [blocks[first]], "marked": [offsets.tobytes()], "again": [offsets[counts[some] > 1].tobytes()]})

    def merge(tasks: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(BLOCK_BITS, np.uint8)
        for marked, again in zip(tasks.marked, tasks.again, strict=True):
            for offsets in (marked, again):
                at = np.frombuffer(offsets, np.uint16)
                counts[at] = np.minimum(counts[at] + 1, 2)
        return pd.DataFrame({"block": tasks.block[:1], "bits": [np.packbits(counts > 1).tobytes()]})

    blocks = (
        digests.select(column)
        .mapInPandas(mark, "block long, marked binary, again binary")
        .groupBy("block")
        .applyInPandas(merge, "block long, bits binary")
    )
    table = np.zeros((max(1, bits // BLOCK_BITS), BLOCK_BITS // 8), np.uint8)
    for row in blocks.toLocalIterator():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def repeated_lookup(digests: DataFrame, column: str = "digest") -> Callable[[Column], Column]:
    """Second pass: a function of a digest column, false only where no other row of ``digests`` has that digest."""
    spark = digests.sparkSession
    bits = min(MAX_TABLE_BITS, max(BLOCK_BITS, 1 << (16 * digests.count()).bit_length()))
    table = spark.sparkContext.broadcast(repeated_bits(digests, column, bits))

    @F.pandas_udf("boolean")
    def look_up(values: pd.Series) -> pd.Series:
        at = _positions(values, bits)
        return pd.Series((table.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1))

    return look_up


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of equal texts.

    Returns doc_id, keep_id (the largest doc_id among the equal texts, which
    stays), group_size, kept and digest. Null texts equal empty ones. Rows that
    repeat a doc_id each count and each appear; a null doc_id stays only where
    its whole group has none. No documents give no rows.
    """
    digests = materialize(docs.select("doc_id", text_digest().alias("digest")), "text_digests")
    flagged = materialize(digests.withColumn(_FLAG, repeated_lookup(digests)(F.col("digest"))), "flagged_digests")
    alone = flagged.where(~F.col(_FLAG)).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    again = flagged.where(_FLAG).select("doc_id", "digest")
    groups = again.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = with_groups(again, groups, "digest", "group_size", digests.count())
    return alone.unionByName(grouped).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join rows to their group's one row without sending a large group to one task.

    Groups that hold over a thousandth of all ``total`` rows number under a
    thousand, so they are broadcast; the rest are joined by a shuffle.
    """
    large = F.broadcast(groups.where(F.col(size) * 1000 > total))
    small = groups.where(F.col(size) * 1000 <= total)
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest doc_id stays.

    All columns are kept. Rows whose hash no other row has marked pass straight
    through; only the others are shuffled. Of rows that also repeat the doc_id,
    or have none, one stays.
    """
    digests = materialize(docs.select(text_digest().alias("digest")), "text_digests")
    marked = docs.withColumn("__digest", text_digest()).withColumn(_FLAG, repeated_lookup(digests)(F.col("__digest")))
    again = marked.where(_FLAG).drop(_FLAG)
    last = again.groupBy("__digest").agg(F.max("doc_id").alias("__keep")).withColumnRenamed("__digest", "__group")
    stays = (F.col("__digest") == F.col("__group")) & F.col("doc_id").eqNullSafe(F.col("__keep"))
    kept = again.join(last, stays, "left_semi").dropDuplicates(["__digest"])
    return marked.where(~F.col(_FLAG)).drop(_FLAG).unionByName(kept).drop("__digest")
