"""Periodic runs of words, such as stuck generators and copied menus leave, by a dictionary of basic factors.

The basic factors of a text are its stretches of 1, 2, 4, 8, ... words. Each gets
a number, equal for equal stretches; a stretch's number follows from those of its
halves. Within a run of smallest period q, a factor of q words or more next
occurs exactly q words later, so its places form an arithmetic progression whose
step proposes the period. Factors of a length propose the periods from more than
half of it up to it, so that each run is found once, and a chain of equal steps,
extended by the factor's length, is the whole run.

Only factors that occur again in the same text are carried on to the next length,
so that little is left of ordinary text after a few steps. Texts are read in
pieces; only one text at a time is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import mix, pieces, split_words, word_hashes

RUN = "struct<start:long,length:long,period:long>"


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys alike, -1 if single, and tell how far on each one's next equal is in order (0: nowhere)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.append(same, False)
    number = np.where(again | np.insert(same, 0, False), np.cumsum(~np.insert(same, 0, False)), -1)
    numbers, after = np.empty(len(keys), np.int64), np.full(len(keys), -1, np.int64)
    numbers[order] = number
    after[order[:-1][same]] = order[1:][same]
    return numbers, after


def find_runs(words: np.ndarray, first: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """Rows of (text, start, length, period) for each run of the texts, sorted.

    Text i's words have the hashes ``words[first[i]:first[i + 1]]``. A run has its
    smallest period, can't be extended, and has at least ``least_length`` words and
    ``least_periods`` periods; ``least_periods`` must be 3 or more.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    at = np.arange(len(words))
    keys, size, found = mix(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), 1, []
    number = np.full(len(words) + 1, -1, np.int64)
    while len(at):
        numbers, after = _numbered(keys)
        step = np.where(after >= 0, at[after] - at, 0)
        fits = (step * 2 > size) & (step <= size)
        places, steps = at[fits], step[fits]
        begin = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(steps, prepend=-1) != 0))
        count = np.diff(np.append(begin, len(places)))
        length = count - 1 + size + steps[begin]
        keep = length >= np.maximum(least_length, least_periods * steps[begin])
        start = places[begin][keep]
        found.append(np.stack([text[start], start - first[text[start]], length[keep], steps[begin][keep]], axis=1))
        # the next factors are two neighbouring ones that both occur again
        number[:] = -1
        number[at] = numbers
        at = at[(numbers >= 0) & (at + 2 * size <= end[at])]
        at = at[number[at + size] >= 0]
        keys = number[at] * np.int64(len(words) + 1) + number[at + size]
        size *= 2
    rows = np.concatenate([*found, np.zeros((0, 4), np.int64)])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapse(least_length: int, least_periods: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"))
            runs = find_runs(word_hashes(words), words.first, least_length, least_periods)
            edges = np.zeros(len(words.starts) + 1, np.int64)
            begin = words.first[runs[:, 0]] + runs[:, 1]
            np.add.at(edges, begin + runs[:, 3], 1)
            np.add.at(edges, begin + runs[:, 2], -1)
            stays = np.cumsum(edges)[:-1] == 0
            data, kept = words.data.tobytes(), []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                if stays[a:b].all():
                    kept.append(b" ".join(data[words.starts[a] : words.ends[b - 1]].split()) if b > a else b"")
                else:
                    left = a + np.flatnonzero(stays[a:b])
                    kept.append(b" ".join(data[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)))
            structs = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(runs[:, 0], np.arange(len(piece) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.ListArray.from_arrays(offsets, structs), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed_text"])

    return collapse


def collapse_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Every document's periodic runs, and its text with one period left of each.

    Returns doc_id, runs (start, length and period in words, by start and period)
    and collapsed_text, the words left joined by single spaces. A word goes if any
    run holds it after that run's first period. A null text has no words. Each
    input row gives one row, also where doc_ids repeat or are null; other columns
    are ignored. No documents give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_collapse(least_length, least_periods), f"doc_id long, runs array<{RUN}>, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the longest one, and SHA-256 digests of all runs and of what stays.

    Of equally long runs the one with the smallest start, then period, is named.
    """
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("less"))))
    listed = F.concat_ws("", F.transform(runs, lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))))
    found = collapse_runs(docs).select("doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("best"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    period = -F.col("best.less")
    return found.select(
        "doc_id", "n_runs", (-F.col("best.back")).alias("start"), "best.length", period.alias("period"),
        F.expr("best.length * 1000 div -best.less").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
