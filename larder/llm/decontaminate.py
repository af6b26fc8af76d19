"""Finding benchmark passages in documents, also with small edits, by the q-gram lemma.

A passage of m bytes within e edits of a benchmark item shares at least
``m - q + 1 - q * e`` of its q-grams, and they lie within e diagonals of each
other. So all q-grams that a document shares with an item are counted in
overlapping bands of diagonals; only bands that reach the bound are kept, and a
banded alignment then counts the edits exactly.

Texts are compared with A-Z lower-cased and white space reduced to single
spaces. The benchmark is small beside the documents but not bounded, so it is
taken in blocks of at most about ``BLOCK_BYTES``, each against all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import SPACES, column_function, text_bytes

Q = 8
EDITS = 0.08  #: allowed edits as a share of an item's length
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_LOWER[list(SPACES)] = 32


def normalised(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in lower case with single spaces, and where each text begins (one longer)."""
    data, bounds = text_bytes(column)
    data = _LOWER[data]
    word = data != 32
    keep = word.copy()
    keep[:-1] |= word[1:]  # the last space before a word stays
    last = bounds[1:][np.diff(bounds) > 0] - 1
    keep[last] = word[last]
    bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    data = data[keep]
    first = bounds[:-1][np.diff(bounds) > 0]
    first = first[data[first] == 32]
    return np.delete(data, first), bounds - np.searchsorted(first, bounds)


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at every byte as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    return np.ndarray((len(data) - Q + 1,), np.dtype("<u8"), data, 0, (1,)).copy()


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def budget(length: int | np.ndarray):
    """Allowed edits for an item of so many bytes, as many as leave the lemma a bound of one or more."""
    return np.minimum(np.floor(length * EDITS), (length - Q) // Q).astype(int)


class Items:
    """The q-grams of one block of benchmark items and where they stand."""

    def __init__(self, ids: list[int], texts: list[str]):
        data, bounds = normalised(pa.array(texts, pa.string()))
        self.texts = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.ids = ids
        self.lengths = np.diff(bounds)
        self.edits = np.maximum(0, budget(self.lengths))
        self.least = self.lengths - Q + 1 - Q * self.edits
        grams = [_grams(t) for t in self.texts]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)]).astype(np.int64)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.grams)] = True

    def regions(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items and diagonals (place in the data less place in the item) of the bands that reach the bound."""
        grams = _grams(data)
        at = np.flatnonzero(self.filter[_slot(grams)])
        known = np.searchsorted(self.grams, grams[at])
        known[known == len(self.grams)] = 0
        same = self.grams[known] == grams[at] if len(self.grams) else np.zeros(len(at), bool)
        at, known = at[same], known[same]
        many = self.first[known + 1] - self.first[known]
        hit = np.repeat(self.first[known] - np.cumsum(many) + many, many) + np.arange(many.sum())
        item = self.item[hit]
        diagonal = np.repeat(at, many) - self.place[hit] + self.lengths[item]
        width = self.edits[item] + 1
        band = diagonal // width
        # a band is two widths wide, so each diagonal lies in the one that begins at its width and in the one before
        keys, counts = np.unique((item.astype(np.int64) << 40) | band, return_counts=True)
        following = np.searchsorted(keys, keys + 1)
        following[following == len(keys)] = 0
        total = counts + np.where(keys[following] == keys + 1, counts[following], 0) if len(keys) else counts
        found = keys[total >= self.least[keys >> 40]]
        for key in found.tolist():
            which = key >> 40
            yield which, (key & ((1 << 40) - 1)) * int(self.edits[which] + 1) - int(self.lengths[which])


def align(item: np.ndarray, text: np.ndarray, first: int, width: int, most: int) -> tuple[int, int] | None:
    """Fewest edits between an item and any part of a text whose diagonals lie in a band, and where that part ends.

    None if it takes more than ``most``. The band begins at diagonal ``first``.
    """
    steps = np.arange(width)
    padded = np.zeros(len(item) + width, np.int16) - 1
    low, high = max(0, first), min(len(text), first + len(padded))
    if high > low:
        padded[low - first : high - first] = text[low:high]
    row = np.zeros(width, np.int64)
    for i, byte in enumerate(item.tolist()):
        new = row + (padded[i : i + width] != byte)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return None
    best = int(row.argmin())
    return int(row[best]), first + len(item) + best


def passages_of(items: Items) -> Callable[[Column], Column]:
    """A function of a text column: the items found in each text, each at its best place."""

    def search(texts: pa.Array) -> pa.Array:
        data, bounds = normalised(texts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for which, diagonal in items.regions(data):
            item, edits = items.texts[which], int(items.edits[which])
            width = 2 * (edits + 1)
            middle = min(max(0, diagonal + (width + len(item)) // 2), len(data) - 1)
            row = int(np.searchsorted(bounds, middle, side="right")) - 1
            if best.get((row, which), (1,))[0]:
                text, first = data[bounds[row] : bounds[row + 1]], int(diagonal - bounds[row])
                low = max(0, first)
                exact = text[low : max(0, first + width + len(item))].tobytes().find(item.tobytes())
                # an alignment may leave the band that its q-grams lie in, by its edits
                place = (0, low + exact + len(item)) if exact >= 0 else align(item, text, first - edits, width + 2 * edits, edits)
                if place:
                    best[row, which] = min(place, best.get((row, which), place))
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for (row, which), (edits, end) in best.items():
            rows[row].append({"item_id": items.ids[which], "ends_at": end, "edits": edits})
        return pa.array(rows, _FOUND)

    return column_function("array<struct<item_id:long,ends_at:long,edits:int>>", search)


_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("ends_at", pa.int64()), ("edits", pa.int32())]))


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``; null texts are left out."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in every document.

    Returns doc_id, item_id, ends_at (the byte after the passage in the text as
    compared) and edits, a row for each item and document at its best place.
    Items of under ``Q`` bytes and null texts are found nowhere. Repeated
    documents and items each give their rows. An empty table gives no rows.
    """
    parts = [docs.select("doc_id", F.inline(passages_of(items)(F.col("text")))) for items in item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(passages_of(items)(F.col("text"))) == 0)
    return docs
