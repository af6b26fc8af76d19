"""A table of bits that tells, in every task, whether a 64-bit hash is in a large set.

It never misses a hash of the set. Of others it takes about one in seventy for
members at 16 bits a hash, and more beyond ``MAX_BITS``, so users must only save
work by it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 30


def table_bits(count: int) -> int:
    """The size of a table for ``count`` hashes, a power of two."""
    return min(MAX_BITS, max(1 << 16, 1 << (16 * count).bit_length()))


def build_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A packed table of ``bits`` bits, two of them set for each value of the only column; values may repeat."""
    (column,) = hashes.columns
    at = F.explode(F.array(*(F.shiftrightunsigned(column, shift).bitwiseAND(F.lit(bits - 1)) + 1 for shift in (0, 32)))).alias("at")
    blocks = hashes.select(at).groupBy(F.bitmap_bucket_number("at").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    # one job, with few tasks for a small table; a local iterator would run a job for each partition
    for row in blocks.coalesce(max(1, bits >> 20)).collect():
        block = np.frombuffer(row.bits, np.uint8)
        table[(row.block - 1) * len(block) : row.block * len(block)] = block
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table holds each of the unsigned hashes."""
    found, most = np.ones(len(hashes), bool), np.uint64(len(table) * 8 - 1)
    for shift in (0, 32):
        at = (hashes >> np.uint64(shift)) & most
        found &= (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def member_table(values: DataFrame) -> Broadcast:
    """A table of the only column of ``values``, by ``xxhash64``, for every task; values may repeat."""
    hashes = values.select(F.xxhash64(*values.columns).alias("hash"))
    count = hashes.agg(F.approx_count_distinct("hash")).first()[0]
    return values.sparkSession.sparkContext.broadcast(build_table(hashes, table_bits(count)))


def held_by(table: Broadcast) -> Callable[[Column | str], Column]:
    """A function that tells of a column whether a ``member_table`` holds its values."""
    held = F.pandas_udf(lambda hashes: pd.Series(in_table(table.value, hashes.to_numpy().view(np.uint64))), "boolean")
    return lambda column: held(F.xxhash64(column))


def member_test(values: DataFrame) -> Callable[[Column | str], Column]:
    """A function that tells of a column whether its values are among those of the only column of ``values``.

    With it, a large table is filtered where it is read, so that a join shuffles little of it.
    """
    return held_by(member_table(values))
