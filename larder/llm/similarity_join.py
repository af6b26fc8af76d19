"""Joining similar documents by parity sketches.

Every element of a set flips one bit of the set's sketch. Elements that two sets
share flip the same bits, so their sketches differ in at most as many bits as the
sets differ in elements. That bound is used twice:

1. A sketch is cut into more segments than two linked sets can have differences,
   so they agree in at least one segment (pigeonhole principle), and share the
   bucket named by its content. How many segments that takes depends on the
   sizes; sets are sketched for each size band that their partners can lie in.
   Here sketches are as wide as hashes allow, and a segment's content is known by
   the hashes of its elements, combined by exclusive or.
2. A short sketch is kept to rule out pairs before their full sets are compared.

Segments without any element would be the same in very many sets, so they name no
bucket. If linked sets agreed in no others, the elements of both would lie in as
few segments as they can have differences. Such sets are rare, show it
themselves, and are sketched again with other hashes.

A passage in very many documents would bring unlike ones into one bucket. Sets
that differ in few elements still do so without the elements of any third set. So
the first sketch leaves out the shingles that are common in a sample of the
documents, and only sets with little else are sketched again, with all of theirs.
Which shingles are left out changes the work, never the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.bit_table import build_table, in_table, table_bits
from larder.llm.shingle_groups import SKETCH, group_by_shingles, set_keys, shingles
from larder.llm.text_arrays import mix, pieces
from larder.session import materialize

#: The largest set of a size band is larger than its smallest by this factor.
BAND_RATIO = 1.25
#: Width of the short sketch that pairs are judged by.
BITS = 1024
#: Sets whose elements lie in very few segments are sketched so many times.
ATTEMPTS = 4


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each band, and the most differences of two linked sets whose larger one lies in it."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    edges = np.array(edges)
    return edges[:-1], 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent)


def _segment_keys(values: np.ndarray, owner: np.ndarray, band: np.ndarray, segments: np.ndarray, attempt: int) -> tuple[np.ndarray, np.ndarray]:
    """The content of each segment with elements, as (owner, key); ``band`` and ``segments`` are the owners'."""
    hashes = mix(values + mix(band.astype(np.uint64) * np.uint64(ATTEMPTS) + np.uint64(attempt))[owner])
    place = (np.cumsum(segments) - segments)[owner] + ((hashes >> np.uint64(32)) % segments[owner].astype(np.uint64)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place = place[order]
    begin = np.flatnonzero(np.diff(place, prepend=-1))
    return owner[order][begin], mix(np.bitwise_xor.reduceat(hashes[order], begin) + _segment_names(place[begin], segments, owner[order][begin]))


def _segment_names(place: np.ndarray, segments: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return (place - (np.cumsum(segments) - segments)[owner]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def segment_buckets(values: np.ndarray, first: np.ndarray, percent: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each set, as (set, bucket): linked sets that aren't equal share at least one.

    Set i's elements are ``values[first[i]:first[i + 1]]``. ``common`` is a bit table
    of elements to leave out where a set has enough others, the same for all sets.
    """
    rare = np.ones(len(values), bool) if common is None else ~in_table(common, values)
    edges, most = size_bands(percent)
    sizes = np.diff(first)
    own, last = (np.searchsorted(edges, s, side="right") - 1 for s in (sizes, sizes * 100 // percent))
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for step in range(int((last - own).max(initial=0)) + 1):
        rows = np.flatnonzero((sizes > 0) & (own + step <= last))
        rows = rows[most[own[rows] + step] > 0]
        for attempt in range(ATTEMPTS):
            if not len(rows):
                break
            band = own[rows] + step
            segments = most[band] + most[band] // 10 + 2
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in rows.tolist()])
            used = rare[at] | (attempt > 0)
            owner, found = _segment_keys(values[at[used]], np.repeat(np.arange(len(rows)), sizes[rows])[used], band, segments, attempt)
            owners.append(rows[owner])
            keys.append(found)
            few = np.bincount(owner, minlength=len(rows)) <= most[band]
            if attempt == ATTEMPTS - 1 and few.any():  # what is left shares its segments without elements too
                owner = np.repeat(np.flatnonzero(few), segments[few])
                place = np.arange(len(owner)) - np.repeat(np.cumsum(segments[few]) - segments[few], segments[few])
                owners.append(rows[owner])
                keys.append(mix(place.astype(np.uint64) * np.uint64(ATTEMPTS) + mix(band[owner].astype(np.uint64))))
            rows = rows[few]
    return np.concatenate(owners), np.concatenate(keys)


def parity_bits(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The short sketch of each set, as a row of 64-bit numbers."""
    count = len(first) - 1
    at = np.repeat(np.arange(count), np.diff(first)) * BITS + (mix(values) % np.uint64(BITS)).astype(np.int64)
    odd = (np.bincount(at, minlength=count * BITS) & 1).astype(np.uint8).reshape(count, BITS)
    return np.packbits(odd, axis=1).view(np.int64)


def common_shingles(docs: DataFrame, length: int, sample: float, least: int) -> np.ndarray:
    """A bit table of the shingles that ``least`` documents of a sample share."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, n = np.unique(shingles(piece.column("text"), length)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["element", "n"])

    counts = docs.select("text").sample(sample, seed=13).mapInArrow(elements, "element long, n long").groupBy("element").agg(F.sum("n").alias("n"))
    common = materialize(counts.where(F.col("n") >= least).select("element"), "common_shingles")
    return build_table(common, table_bits(common.count()))


def _sketch(length: int, percent: int, common: Broadcast):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, first = shingles(piece.column("text"), length)
            owner, keys = segment_buckets(values, first, percent, common.value)
            order = np.argsort(owner, kind="stable")
            starts = np.searchsorted(owner[order], np.arange(len(piece) + 1)).astype(np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(starts), pa.array(keys[order].view(np.int64)))
            marks = pa.FixedSizeListArray.from_arrays(pa.array(parity_bits(values, first).reshape(-1)), BITS // 64).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(first)), *set_keys(values, first), buckets, marks], SKETCH)

    return sketch


def _bits_allow(percent: int):
    """Whether two short sketches differ in no more bits than linked sets can have differences."""

    def allow(one: Column, other: Column) -> Column:
        unlike = sum(F.bit_count(one["marks"][i].bitwiseXOR(other["marks"][i])) for i in range(BITS // 64))
        return unlike * (100 + percent) <= (one["size"] + other["size"]) * (100 - percent)

    return allow


def similar_document_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, sample: float = 1 / 16, least: int = 8) -> DataFrame:
    """Every document with the group of similar documents that it belongs to.

    A document is the set of its distinct shingles of ``shingle`` words, A-Z
    lower-cased. Two documents are linked if their sets' intersection holds at
    least ``percent`` of their union. Returns doc_id, n_shingles and component_id,
    the smallest doc_id that links reach. A text with fewer words is one shingle;
    one without words, or null, is linked with nothing. Rows that repeat a doc_id
    are linked with each other; a row without a doc_id gets the group of documents
    with the same shingles, if there is one. No documents give no rows. Other
    columns are ignored. Shingles that ``least`` documents of a ``sample`` share are
    looked up last, which saves work and changes no result.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, shingle, sample, least))
    return group_by_shingles(docs, shingle, percent, _sketch(shingle, percent, common), _bits_allow(percent))
