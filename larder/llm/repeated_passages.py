"""Removing passages that occurred earlier, with sharded Aho-Corasick automata.

A passage counts as repeated if ``WINDOW`` consecutive words of it also start
earlier: in a document with a smaller doc_id, or before in the same one.

1. Each window is known by one phrase of ``PHRASE`` words in it, the one with the
   smallest hash. Equal windows have equal phrases, so only the windows around
   recurring phrases can recur; about one phrase in seven words is compared.
2. The text around a recurring phrase goes to the shard of that phrase.
3. Every shard confirms which passages recur there, compiles an automaton from
   them, and streams its texts through it to find each occurrence. All but the
   earliest are removed from their documents.

Within a piece of input, repeats of a phrase or of a text around it are settled
on the spot, so that a passage shared by very many documents reaches its shard
once for each piece and not once for each document. A shard's automaton is
compiled from at most ``SHARD_BYTES`` of text and the rest of one phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import Words, pieces, runs_hashes, split_words, word_hashes

WINDOW = 20
PHRASE = 8
SHARD_BYTES = 1 << 20

_PHRASES = "phrase long, doc_id long, position int, known boolean"
_PASSAGES = "phrase long, doc_id long, start int, windows int, passage string"
_REPEATS = "doc_id long, start int, windows int"


def _window_phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows by their first word, the first word of each one's phrase, and all phrases' hashes."""
    hashes = runs_hashes(word_hashes(words), PHRASE)
    lengths = np.diff(words.first)
    fits = np.ones(len(words.starts), bool)
    for back in range(1, WINDOW):
        ends = words.first[1:][lengths >= back] - back
        fits[ends] = False
    starts = np.flatnonzero(fits)
    if not len(starts):
        return starts, starts, hashes
    best, span, wide = np.arange(len(hashes)), 1, WINDOW - PHRASE + 1
    while span < wide:
        step = min(span, wide - span)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return starts, best[starts], hashes


def _find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase that stands for a window; ``known`` if it recurs in the same piece.

    Of those known to recur, one goes on under its own hash for the other pieces.
    """
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        _, chosen, hashes = _window_phrases(words)
        at = np.unique(chosen)
        phrase = hashes[at]
        _, first, group, count = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
        known = count[group] > 1
        rest = known.copy()
        rest[first] = False
        row = np.searchsorted(words.first, at, side="right") - 1
        doc = piece.column("doc_id").take(pa.array(row))
        position = at - words.first[row]
        spread = phrase + (np.arange(len(at), dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        phrase = np.where(rest, spread, phrase).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(phrase), doc, pa.array(position.astype(np.int32)), pa.array(known)], ["phrase", "doc_id", "position", "known"])


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around every recurring phrase, as far as the windows go that it stands for.

    Passages that came before in the same piece are repeats: their text is null.
    """
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        starts, chosen, hashes = _window_phrases(words)
        recurs = np.zeros(len(words.starts) + 1, bool)
        lists = piece.column("positions")
        owner = np.repeat(np.arange(len(piece)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at = words.first[owner] + lists.flatten().to_numpy(zero_copy_only=False)
        recurs[at[at < words.first[owner + 1]]] = True
        keep = recurs[chosen]
        starts, chosen = starts[keep], chosen[keep]
        begin = np.flatnonzero(np.diff(chosen, prepend=-1))
        windows = np.diff(np.append(begin, len(chosen)))
        first, chosen = starts[begin], chosen[begin]
        row = np.searchsorted(words.first, first, side="right") - 1
        ids = piece.column("doc_id").take(pa.array(row)).to_pylist()
        start = first - words.first[row]
        data = words.data.tobytes()
        begins, ends = words.starts[first], words.ends[first + windows + WINDOW - 2]
        texts = [b" ".join(data[a:b].split()) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
        earliest: dict[bytes, int] = {}
        for i in sorted(range(len(ids)), key=lambda i: (ids[i], start[i])):
            if earliest.setdefault(texts[i], i) != i:
                texts[i] = None
        phrase = hashes[chosen]
        spread = phrase + (np.arange(len(phrase), dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        phrase = np.where(np.array([t is None for t in texts], bool), spread, phrase).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(phrase), pa.array(ids, pa.int64()), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(texts, pa.binary()).cast(pa.string())],
            ["phrase", "doc_id", "start", "windows", "passage"],
        )


def _windows_of(passage: str) -> list[str]:
    """All windows of a passage, each between two spaces."""
    cuts = [-1, *(i for i, c in enumerate(passage) if c == " "), len(passage)]
    return [f" {passage[cuts[i] + 1 : cuts[i + WINDOW]]} " for i in range(len(cuts) - WINDOW)]


def _shard_repeats(rows: list[tuple[int, int, int, int, str]]) -> Iterator[tuple[int, int, int]]:
    """Of some phrases' passages, every window that starts earlier too, as (doc_id, start, windows)."""
    by_phrase: dict[int, Counter[str]] = {}
    for phrase, _, _, _, passage in rows:
        by_phrase.setdefault(phrase, Counter())[passage] += 1
    patterns: dict[str, int] = {}  # with the number of windows in each
    for passages in by_phrase.values():
        if len(passages) == 1:
            (passage, count), = passages.items()
            if count > 1:
                patterns[f" {passage} "] = passage.count(" ") + 2 - WINDOW
        else:
            windows = Counter(w for passage, count in passages.items() for w in _windows_of(passage) * min(count, 2))
            patterns |= {w: 1 for w, count in windows.items() if count > 1}
    if not patterns:
        return
    automaton = ahocorasick.Automaton()
    for pattern, windows in patterns.items():
        automaton.add_word(pattern, (pattern, windows))
    automaton.make_automaton()
    found: dict[str, list[tuple[int, int]]] = {}
    for _, doc, start, _, passage in rows:
        text, read, at = f" {passage} ", 0, 0
        for last, (pattern, _) in automaton.iter(text):
            first = last + 1 - len(pattern)
            if first >= at:
                read += text.count(" ", at, first)
            else:
                read -= text.count(" ", first, at)
            at = first
            found.setdefault(pattern, []).append((doc, start + read))
    for pattern, places in found.items():
        earliest = min(places)
        for place in places:
            if place != earliest:
                yield *place, patterns[pattern]


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream the passages, which come sorted by phrase, through one automaton after another."""

    def out(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "start", "windows"])

    shard: list[tuple[int, int, int, int, str]] = []
    size = 0
    for batch in batches:
        settled = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[4] is None:
                settled.append(row[1:4])
                continue
            if size > SHARD_BYTES and row[0] != shard[-1][0]:
                yield out(list(_shard_repeats(shard)))
                shard, size = [], 0
            shard.append(row)
            size += len(row[4])
        yield out(settled)
    yield out(list(_shard_repeats(shard)))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words that no repeated window covers."""
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        data = words.data.tobytes()
        removed, kept = [], []
        for i, spans in enumerate(piece.column("repeats").to_pylist()):
            a, b = words.first[i], words.first[i + 1]
            if not spans:
                removed.append(0)
                kept.append(b" ".join(data[words.starts[a] : words.ends[b - 1]].split()) if b > a else b"")
                continue
            covered = np.zeros(b - a, bool)
            for span in spans:
                covered[span["start"] : span["start"] + span["windows"] + WINDOW - 1] = True
            stays = a + np.flatnonzero(~covered)
            removed.append(int(covered.sum()))
            kept.append(b" ".join(data[s:e] for s, e in zip(words.starts[stays].tolist(), words.ends[stays].tolist(), strict=True)))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that occurred earlier.

    Returns doc_id, n_words, n_removed and kept_text, the words that stay joined
    by single spaces. Windows are judged on the input, not on what is left. A
    null text has no words. Rows that repeat a doc_id count as one document, and
    one without a doc_id is left whole. No documents give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = Window.partitionBy("phrase")
    phrases = texts.where("doc_id is not null").mapInArrow(_find_phrases, _PHRASES)
    recurring = phrases.withColumn("known", F.col("known") | (F.count(F.lit(1)).over(same) > 1)).where("known")
    positions = recurring.groupBy("doc_id").agg(F.collect_list("position").alias("positions"))
    passages = texts.join(positions.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_cut_passages, _PASSAGES)
    repeats = passages.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(_find_repeats, _REPEATS)
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")


def kept_text_digests(docs: DataFrame) -> DataFrame:
    """For every document its words, how many are repeats, and the SHA-256 of what stays."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
