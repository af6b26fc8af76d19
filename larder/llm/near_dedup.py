"""Near-duplicate documents by MinHash.

A document is the set of its distinct word shingles. Documents are linked if
their sets' intersection holds at least ``percent`` of their union, and a group
is everything that links connect.

Each set gets ``BANDS * ROWS`` minima under universal hash functions. Two sets
that agree in all ``ROWS`` minima of a band are candidates. A pair at a
similarity of 0.8 is missed with a chance of one in two million. Candidates are
judged by signatures of one bit for each minimum, and last, exactly, on the full
sets; links become components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.shingle_groups import SKETCH, group_by_shingles, set_keys, shingles
from larder.llm.text_arrays import mix, pieces

BANDS = 80
ROWS = 8


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def minima(values: np.ndarray, starts: np.ndarray, functions: int = BANDS * ROWS) -> np.ndarray:
    """Each set's smallest value under the first hash functions; the sets must not be empty."""
    low, out = (values >> np.uint64(32)).astype(np.uint32) ^ values.astype(np.uint32), []
    room = np.empty_like(low)
    for a, b in zip(*(f[:functions] for f in _hash_functions()), strict=True):
        np.multiply(low, a, out=room)
        np.add(room, b, out=room)
        out.append(np.minimum.reduceat(room, starts))
    return np.stack(out, axis=1)


def _sketch(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, first = shingles(piece.column("text"), length)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            bands, marks = [None] * len(piece), [None] * len(piece)
            if len(full):
                least = minima(values, first[full])
                rows = least.reshape(len(full), BANDS, ROWS).astype(np.uint64)
                total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for i in range(ROWS):
                    total = mix(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
                bits = np.packbits(mix(least.astype(np.uint64)).astype(np.uint8) & 1, axis=1).view(np.int64)
                for i, at in enumerate(full.tolist()):
                    bands[at], marks[at] = total[i].view(np.int64), bits[i]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), *set_keys(values, first), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                SKETCH,
            )

    return sketch


def _marks_allow(percent: int):
    """Whether two signatures differ in no more bits than a link's would, by five standard deviations."""
    bits, differ = BANDS * ROWS, (1 - percent / 100) / 2

    def allow(one: Column, other: Column) -> Column:
        unlike = sum(F.bit_count(one["marks"][i].bitwiseXOR(other["marks"][i])) for i in range(bits // 64))
        return unlike <= bits * differ + 5 * (bits * differ * (1 - differ)) ** 0.5

    return allow


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to.

    Returns doc_id, n_shingles, component_id (the smallest doc_id in the group)
    and kept (whether it is the document's own). ``shingle`` is the length of a
    shingle in words, ``percent`` the similarity from which documents are
    linked. A text with fewer words is one shingle; one without words, or null,
    is linked with nothing. Rows that repeat a doc_id are linked with each other; a
    row without a doc_id gets the group of documents with the same shingles, if
    there is one. No documents give no rows.
    """
    groups = group_by_shingles(docs, shingle, percent, _sketch(shingle), _marks_allow(percent))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest doc_id stays.

    All columns are kept, and so are documents without words.
    """
    groups = near_duplicate_groups(docs, shingle, percent)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")
