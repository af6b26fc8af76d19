"""Phrases whose words keep company more often than chance, mined by sampling (Toivonen's method).

A phrase can only be frequent if the phrases without its last and without its
first word are. Counting level by level would read the corpus once for each
length. Instead:

1. A sample of clauses, with a lowered threshold, proposes the frequent phrases.
2. One pass over all texts counts the proposed phrases and their negative border:
   every phrase that occurs and whose two parts, but not itself, were proposed.
3. If a border phrase turns out frequent, longer phrases around it were not
   counted yet. One further pass counts these, of all lengths: whatever holds such
   a phrase is treated as proposed if its two parts are.

All counts are exact, whatever the sample holds. Tasks know the proposed phrases
from a bit table. A phrase that the table takes for a proposed one is treated as
proposed throughout, so that its mistakes cost counting but change no result.

The border is most of what is counted, and little of it is frequent. So phrases
are counted by number only; a last reading adds texts and parts to those found.
It describes only some occurrences of each phrase, the smaller a share the more
there are, so that its rows grow with the phrases and not with the texts as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.bit_table import build_table, in_table, table_bits
from larder.llm.text_arrays import mix, pieces, split_words, text_bytes, word_hashes
from larder.session import materialize, materialize_numbers

#: Bytes that end a clause; phrases don't reach across them.
CLAUSE_ENDS = b".,;:!?\n\x0b\x0c\r"

#: How many occurrences of a phrase are described, on average, if it has just enough of them to be frequent.
DESCRIBED = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ENDS = np.isin(np.arange(256), list(CLAUSE_ENDS))
_IN_WORD = ~_ENDS & ~np.isin(np.arange(256), list(b"\t "))
#: Letters in lower case, and every clause end as a line end.
_READ = np.where(_ENDS, 10, np.frombuffer(bytes(range(256)).lower(), np.uint8)).astype(np.uint8)
_COUNTS = "phrase long, n long"
_DESCRIPTIONS = "phrase long, lang string, text string, firsts array<long>, rests array<long>"


def _numbered(hashes: np.ndarray, length: int) -> np.ndarray:
    """Numbers of phrases: a hash whose last three bits are the length in words, 0 for a lang."""
    return hashes & ~np.uint64(7) | np.uint64(length)


def _length() -> Column:
    return F.col("phrase").bitwiseAND(F.lit(7))


class Pass(NamedTuple):
    """What one reading of the texts counts."""

    lengths: range  #: lengths of the phrases counted, in words
    proposed: Broadcast | None = None  #: count only phrases whose parts this table holds
    deepest: int = 0  #: the greatest length of phrases that the table was made from
    before: Broadcast | None = None  #: leave out what a pass with this table has counted
    sample: float = 1.0  #: share of the clauses read


def _sampled(piece: pa.RecordBatch, sample: float) -> pa.RecordBatch:
    """The piece with a share of its clauses, chosen by doc_id and place, before any words are looked for."""
    data, bounds = text_bytes(piece.column("text"))
    starts = np.unique(np.concatenate([np.flatnonzero(_ENDS[data]) + 1, bounds[:-1]]))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    ids = piece.column("doc_id").fill_null(-1).to_numpy().view(np.uint64)
    keep = mix(mix(ids)[owner] + (starts - bounds[owner]).astype(np.uint64)) < np.uint64(int(sample * (1 << 64)))
    sizes = np.diff(np.append(starts, len(data)))
    offsets = np.append(0, np.cumsum(np.bincount(owner, sizes * keep, len(piece)))).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(piece), pa.py_buffer(offsets), pa.py_buffer(data[np.repeat(keep, sizes)]))
    return piece.set_column(piece.schema.get_field_index("text"), "text", texts)


class _Clauses:
    """The words of a piece of input, in the sampled clauses only."""

    def __init__(self, piece: pa.RecordBatch, sample: float):
        words = split_words((_sampled(piece, sample) if sample < 1 else piece).column("text"), _IN_WORD)
        words = words._replace(data=_READ[words.data])
        self.data, self.sizes = words.data, words.ends - words.starts
        owner = np.repeat(np.arange(len(piece)), np.diff(words.first))
        coded = piece.column("lang").dictionary_encode()
        self.langs = coded.dictionary
        self.lang = coded.indices.to_numpy()[owner]
        names = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.langs.to_pylist()], np.uint64)
        self.lang_numbers = _numbered(names, 0)
        self.hashes = _numbered(mix(word_hashes(words) + names[self.lang]), 1)
        # the words before each clause end and the last of each text
        before = np.concatenate([np.searchsorted(words.starts, np.flatnonzero(words.data == 10)), words.first[1:]]) - 1
        self.last = np.zeros(len(self.hashes), bool)
        self.last[before[before >= 0]] = True

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the phrase that begins at each word, and whether it lies within a clause."""
        found, within = self.hashes, np.ones(len(self.hashes), bool)
        for length in range(1, min(longest, len(self.hashes)) + 1):
            if length > 1:
                within = within[:-1] & ~self.last[length - 2 : -1]
                found = _numbered(mix(found[:-1] * _STEP + self.hashes[length - 1 :]), length)
            yield length, found, within

    def texts(self) -> pa.Array:
        """The text of every word."""
        letters = self.data[_IN_WORD[self.data]]
        offsets = np.append(0, np.cumsum(self.sizes)).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.sizes), pa.py_buffer(offsets), pa.py_buffer(letters))


def _held(table: np.ndarray, phrases: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Whether the table holds each phrase that is asked for."""
    at = np.flatnonzero(asked)
    held = np.zeros(len(phrases), bool)
    held[at] = in_table(table, phrases[at])
    return held


def _counter(task: Pass):
    """Counts phrases, and each lang's words, within each piece of input."""

    def rows(phrases: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(n)], ["phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b and b.value for b in (task.proposed, task.before)]
        for piece in pieces(batches):
            words = _Clauses(piece, task.sample)
            if 1 in task.lengths:
                yield rows(words.lang_numbers, np.bincount(words.lang, minlength=len(words.langs)))
            inside = []
            for length, phrases, within in words.phrases(task.lengths[-1]):
                wanted = [x[:-1] & x[1:] & within for x in inside] or [within, within]
                # what the pass before did not count may be frequent, however long
                known = [wanted[1] if task.before else wanted[0], wanted[1]]
                inside = [x if t is None or length > task.deepest else x & ~k | _held(t, phrases, x & k) for t, x, k in zip(tables, wanted, known, strict=True)]
                if length in task.lengths:
                    yield rows(*np.unique(phrases[wanted[0] & ~wanted[1] if task.before else wanted[0]], return_counts=True))

    return count


def _describer(frequent: Broadcast, longest: int, wanted: Broadcast, share: float, common: list[tuple[Broadcast, float]], rarer: Broadcast | None = None):
    """The langs, and wanted phrases of several words, with their text and the phrases they can be cut into.

    Only a ``share`` of their occurrences is described, and a smaller one of those
    that a table in ``common`` holds, unless ``rarer`` has them: phrases that such a
    table takes for more common ones. ``frequent`` holds all wanted phrases and their parts.
    """

    def parts(levels: list[np.ndarray]) -> pa.Array:
        lists = np.stack(levels, axis=1).view(np.int64)
        return pa.FixedSizeListArray.from_arrays(pa.array(lists.reshape(-1)), lists.shape[1]).cast(pa.list_(pa.int64()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["phrase", "lang", "text", "firsts", "rests"]
        for piece in pieces(batches):
            words = _Clauses(piece, 1)
            none = [pa.nulls(len(words.langs), t) for t in (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(words.lang_numbers.view(np.int64)), words.langs, *none], names)
            texts, levels, inside = words.texts(), [], None
            draws = np.random.default_rng(piece.column("doc_id").fill_null(0).to_numpy().view(np.uint64)[:1]).random(len(words.hashes))
            for length, phrases, within in words.phrases(longest):
                levels.append(phrases)
                inside = _held(frequent.value, phrases, within if inside is None else inside[:-1] & inside[1:] & within)
                if length == 1:
                    continue
                drawn = draws[: len(phrases)]
                chosen = _held(wanted.value, phrases, inside & (drawn < share))
                passed = np.zeros(len(phrases), bool)
                for table, less in common:
                    passed |= _held(table.value, phrases, chosen & (drawn >= less))
                chosen &= ~passed | _held(rarer.value, phrases, passed) if rarer else ~passed
                at = np.flatnonzero(chosen)
                found, first = np.unique(phrases[at], return_index=True)
                at = at[first]
                text = pc.binary_join_element_wise(*(texts.take(pa.array(at + i)) for i in range(length)), " ")
                firsts = parts([levels[k - 1][at] for k in range(1, length)])
                rests = parts([levels[length - k - 1][at + k] for k in range(1, length)])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), words.langs.take(pa.array(words.lang[at])), text, firsts, rests], names)

    return describe


def _table_of(phrases: DataFrame) -> np.ndarray:
    return build_table(phrases.select("phrase"), table_bits(phrases.count()))


def _known(table: Broadcast) -> Callable[[Column | str], Column]:
    """A function that tells of a column of phrases whether the table holds them."""
    return F.pandas_udf(lambda phrases: pd.Series(in_table(table.value, phrases.to_numpy().view(np.uint64))), "boolean")


def frequent_phrases(texts: DataFrame, least: int = 100, longest: int = 5, sample: float = 0.2) -> DataFrame:
    """The number and the count n of all phrases of up to ``longest`` words that occur ``least`` times or more in a lang.

    ``texts`` has doc_id, text and lang without nulls in the last two. Each lang
    has a row too, with its number of words.
    """
    context = texts.sparkSession.sparkContext

    def counted(task: Pass, threshold: int, name: str, write: Callable = materialize) -> DataFrame:
        totals = texts.mapInArrow(_counter(task), _COUNTS).groupBy("phrase").agg(F.sum("n").alias("n"))
        return write(totals.where((_length() == 0) | (F.col("n") >= threshold)), name)

    # three standard deviations below what a phrase at the threshold has in the sample
    lowered = max(1, int(sample * least - 3 * (sample * (1 - sample) * least) ** 0.5))
    short = counted(Pass(range(1, 3), sample=sample), lowered, "sampled_pairs")
    longer = counted(Pass(range(3, longest + 1), context.broadcast(_table_of(short)), 2, sample=sample), lowered, "sampled_phrases")
    table = _table_of(short.unionByName(longer))
    held = context.broadcast(table)
    found = counted(Pass(range(1, longest + 1), held, longest), least, "phrases")
    missed = found.where(_length().between(1, longest - 1)).where(~_known(held)("phrase"))
    more = build_table(missed.select("phrase"), len(table) * 8)
    if not more.any():
        return found
    further = Pass(range(2, longest + 1), context.broadcast(table | more), longest, held)
    return found.unionByName(counted(further, least, "further_phrases", materialize_numbers))


def _phrase_texts(texts: DataFrame, found: DataFrame, least: int, longest: int) -> DataFrame:
    """Add lang, text and parts to the found phrases of several words, and lang to the langs."""
    context, several = texts.sparkSession.sparkContext, found.where(_length() > 1)
    frequent = context.broadcast(_table_of(found))

    def described(phrases: DataFrame, *choice) -> DataFrame:
        rows = texts.mapInArrow(_describer(frequent, longest, *choice), _DESCRIPTIONS)
        return materialize(rows.distinct().join(phrases, "phrase"), "phrase_texts")

    most, level, common, mistaken = several.agg(F.max("n")).first()[0] or 0, 4 * least, [], F.lit(False)
    while level <= most:
        table = context.broadcast(_table_of(several.where(F.col("n") >= level)))
        common.append((table, DESCRIBED / level))
        mistaken |= (F.col("n") < level) & _known(table)("phrase")
        level *= 4
    rarer = context.broadcast(_table_of(several.where(mistaken)))
    first = described(found, frequent, DESCRIBED / least, common, rarer)
    missed = materialize_numbers(several.join(first.select("phrase"), "phrase", "left_anti"), "phrases_without_text")
    if missed.isEmpty():
        return first
    return first.unionByName(described(missed, context.broadcast(_table_of(missed)), 1, []))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, longest: int = 5, sample: float = 0.2) -> DataFrame:
    """Each lang's ``top`` phrases of words that attract each other most.

    Texts are read in lower case (A-Z only); phrases have 2 to ``longest`` words,
    don't reach across ``.,;:!?`` or line ends, and occur ``least`` times or more.
    Cutting a phrase in two gives l and r, the counts of its parts, and the score
    1000 * a * n / (l * r), rounded down, with a the phrase's own count and n the
    lang's words. The lowest-scoring cut counts, the earliest of equal ones. A
    phrase that only occurs inside one longer phrase is left out.

    Returns lang, rank, phrase, a, l, r, n and score, by score, count and text.
    Rows with a null lang are of lang ``und``; null texts are empty. Rows that
    repeat a doc_id count each; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    found = frequent_phrases(texts, least, longest, sample)
    described = _phrase_texts(texts, found, least, longest)
    sizes = described.where(_length() == 0).select("lang", F.col("n").alias("total"))
    shorter = F.explode(F.array(F.element_at("firsts", -1), F.element_at("rests", 1))).alias("phrase")
    inside = described.where(_length() > 2).select(shorter, "n").distinct()
    phrases = described.where(_length() > 1).join(inside, ["phrase", "n"], "left_anti").join(F.broadcast(sizes), "lang")

    # 1000 * a * n and l * r may pass 64 bits
    cut = "cast(1000 * n as decimal(19, 0)) * cast(total as decimal(18, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    cuts = phrases.select("lang", "text", "n", "total", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
    left, right = (found.select(F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("firsts", "l"), ("rests", "r")))
    scored = cuts.select("lang", "text", "n", "total", "cut", "parts.*").join(left, "firsts").join(right, "rests").withColumn("score", F.expr(cut))
    lowest = scored.groupBy("lang", "text", "n", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("n"), "text")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), F.col("text").alias("phrase"), F.col("n").alias("a"), "low.l", "low.r", F.col("total").alias("n"), "low.score")
