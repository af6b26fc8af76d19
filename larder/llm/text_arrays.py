"""Words of whole text columns as numpy arrays, for code that runs inside tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Texts are read as UTF-8; a null text has no words. Nothing
here loops over single words or characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Texts are worked on in pieces of about this many bytes; one longer text is a piece of its own.
PIECE_BYTES = 2 << 20

SPACES = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    data: np.ndarray  #: all texts' bytes
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word; one longer than the column


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``most`` bytes of text each, null texts made empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, text, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def column_function(returns: str, work: Callable[[pa.Array], pa.Array]) -> Callable[[Column], Column]:
    """A function of a text column that applies ``work`` to pieces of it, inside tasks."""

    def apply(texts: pa.Array) -> pa.Array:
        done = [work(piece.column(0)) for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])])]
        return pa.concat_arrays(done) if done else work(texts)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(apply, returns)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and where each text begins (one longer than the column)."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@cache
def _byte_table(name: str) -> np.ndarray:
    if name == "space":
        table = np.zeros(256, bool)
        table[list(SPACES)] = True
        return table
    if name == "lower":
        return np.frombuffer(bytes(range(256)).lower(), np.uint8)
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[list(SPACES)] = 0
    return values[_byte_table("lower")] if name == "lower hash" else values


def split_words(column: pa.Array, inside_word: np.ndarray | None = None) -> Words:
    """Find the words of every text; ``inside_word`` says for each byte value whether words hold it."""
    data, bounds = text_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (~_byte_table("space") if inside_word is None else inside_word)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = bounds[1:-1]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins[:-1])
    stops = ~inside
    stops[cut] = True
    stops[0] = False
    stops[1:] &= inside[:-1]
    return Words(data, starts, np.flatnonzero(stops), np.searchsorted(starts, bounds))


_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first n powers of the hash's multiplier and of its inverse."""
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        for i, base in enumerate((_STEP, _BACK)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[i] = np.multiply.accumulate(table)
    return _POWERS


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process; ``lower`` reads A-Z as a-z."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    ahead, back = _powers(len(words.data))
    terms = _byte_table("lower hash" if lower else "hash")[words.data]
    terms *= ahead[: len(terms)]
    return mix(np.add.reduceat(terms, words.starts) * back[words.starts])


def runs_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive hashes, by the index of its first."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total *= np.uint64(_STEP)
        total += hashes[i : i + count]
    return mix(total)
