"""Scoring documents for toxicity by fuzzy matching against a learned lexicon.

The lexicon is learned from labelled documents: words, and beginnings of words,
that are much more frequent in toxic documents than in clean ones. A term that
clean ones hold now and then counts less. The lexicon's trie is intersected with a
Levenshtein automaton into one table of states, which all words of many
documents walk at the same time. Terms also match with one edit, unless clean
texts show that such words are mostly others.

A match inside quotation marks, or close to a word that reports speech, counts
less than plain abuse. A small logistic model, fitted on the labelled documents,
turns the matches into a probability.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.near_dedup import minima
from larder.llm.text_arrays import column_function, mix, pieces, split_words, word_hashes
from larder.session import materialize

#: So many toxic and so many clean labelled documents are learned from at most; the more clean ones, the rarer a term can be.
SAMPLE_DOCS, CLEAN_DOCS = 20_000, 80_000
#: A term must stand in so many toxic documents, whatever their number.
LEAST_DOCS = 4
#: A term is so many times as frequent in toxic documents as in clean ones; clean ones may quote it or hold it by chance.
TIMES = 10
#: A match of a term that is so many times as frequent counts 1, of others by the logarithm.
FULL_TIMES = 1000
PREFIXES = range(3, 13)  #: letters of a stem; whole words may be shorter
#: A term matches with an edit if at most this share of clean texts brings a new word that is so near to it.
NEAR_CHANCE = 0.002
#: Words to each side of a match that tell quotation from abuse.
CONTEXT_WORDS = 6
REPORTING = frozenset("said says say called wrote writes quote quoted word words term terms meaning means".split())
_QUOTES = re.compile('["“”„«»]')

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

MATCHES = ("exact", "fuzzy", "quoted", "words")


class Term(NamedTuple):
    """A lexicon entry: a whole word, or with ``stem`` every word that begins so."""

    text: str
    stem: bool
    near: bool = True  #: whether words one edit away count, too
    weight: float = 1.0  #: what a match counts


class Automaton:
    """A lexicon's trie intersected with a Levenshtein automaton of up to one edit.

    A state is a set of (trie node, edits so far); states are numbered as they
    are reached and 0 is the dead one. An outcome is what a word matches: a
    number of edits and the terms that are so far away; 0 is no match.
    """

    def __init__(self, lexicon: list[Term]):
        self.lexicon = lexicon
        self.nodes: list[dict[int, int]] = [{}]
        self.ends: dict[tuple[int, bool], list[int]] = {}
        self.near = {0: any(term.near for term in lexicon)}
        for number, term in enumerate(lexicon):
            node = 0
            for byte in term.text.encode():
                if byte not in self.nodes[node]:
                    self.nodes[node][byte] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][byte]
                self.near[node] = self.near.get(node, False) or term.near
            self.ends.setdefault((node, term.stem), []).append(number)
        used = sorted({byte for node in self.nodes for byte in node})
        self.classes = np.zeros(256, np.int32)
        self.classes[used] = np.arange(1, len(used) + 1)
        start = frozenset({(0, 0)})
        known, rows = {frozenset(): 0, start: 1}, [np.zeros(len(used) + 1, np.int32)]
        todo = deque([start])
        while todo:
            state = todo.popleft()
            row = np.zeros(len(used) + 1, np.int32)
            for byte in (-1, *sorted(self._telling(state))):
                after = self._step(state, byte)
                if after not in known:
                    known[after] = len(known)
                    todo.append(after)
                if byte < 0:
                    row[:] = known[after]
                else:
                    row[self.classes[byte]] = known[after]
            rows.append(row)
        self.table = np.array(rows)
        outcomes: dict[tuple[int, tuple[int, ...]], int] = {(2, ()): 0}
        #: By state: the outcome of a word that ends here, and of any word that goes on.
        self.whole, self.begun = (np.array([outcomes.setdefault(self._match(s, stem), len(outcomes)) for s in known], np.int32) for stem in (False, True))
        self.terms = [terms for _, terms in outcomes]
        self.edits = np.array([edits for edits, _ in outcomes])
        self.weights = np.array([max((lexicon[n].weight for n in terms), default=0.0) for terms in self.terms])

    def _telling(self, state: frozenset) -> set[int]:
        """The bytes that lead on from a state in another way than any byte does."""
        found = set()
        for node, edits in state:
            found.update(self.nodes[node])
            if not edits and self.near[node]:
                found.update(*(self.nodes[child] for child in self.nodes[node].values()))
        return found

    def _step(self, state: frozenset, byte: int) -> frozenset:
        after = set()
        for node, edits in state:
            follow = self.nodes[node].get(byte)
            if follow is not None and (not edits or self.near[follow]):
                after.add((follow, edits))
            if not edits and self.near[node]:
                after.add((node, 1))  # a letter too many
                for child in self.nodes[node].values():
                    if self.near[child]:
                        after.add((child, 1))  # another letter
                        if byte in self.nodes[child]:
                            after.add((self.nodes[child][byte], 1))  # a letter left out
        return frozenset(x for x in after if not (x[1] and (x[0], 0) in after))

    def _match(self, state: frozenset, stem: bool) -> tuple[int, tuple[int, ...]]:
        exact = {n for node, edits in state if not edits for n in self.ends.get((node, stem), ())}
        if exact:
            return 0, tuple(sorted(exact))
        ends = [(node, stem) for node, edits in state if edits]
        if not stem:  # the last letter may be left out
            ends += [(child, kind) for node, edits in state if not edits and node for child in self.nodes[node].values() for kind in (False, True)]
        near = {n for end in ends for n in self.ends.get(end, ()) if self.lexicon[n].near}
        return (1, tuple(sorted(near))) if near else (2, ())

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The outcome of each word, with as few edits as possible, and where the part that matches ends."""
        found, until = np.zeros(len(starts), np.int32), ends.copy()
        alive, at, state = np.arange(len(starts)), starts.copy(), np.ones(len(starts), np.int32)
        while len(alive):
            state = self.table[state, self.classes[_LOWER[data[at]]]]
            at = at + 1
            over = at == ends[alive]
            for now in (self.begun[state], np.where(over, self.whole[state], 0)):
                better = self.edits[now] < self.edits[found[alive]]
                found[alive[better]], until[alive[better]] = now[better], at[better]
            on = (state > 0) & ~over & (self.edits[found[alive]] > 0)
            alive, at, state = alive[on], at[on], state[on]
        return found, until


def _is_quoted(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word: int, first: int, last: int) -> bool:
    """Whether marks on both sides of a word, or a reporting word nearby, show that it is quoted."""
    a, b = max(first, word - CONTEXT_WORDS), min(last, word + CONTEXT_WORDS + 1)
    before = data[starts[a] : starts[word]].tobytes().decode(errors="replace")
    after = data[ends[word] : ends[b - 1] + 3].tobytes().decode(errors="replace")
    if _QUOTES.search(before) and _QUOTES.search(after):
        return True
    return not REPORTING.isdisjoint(re.findall(r"\w+", f"{before} {after}".lower()))


def match_counts(lexicon: list[Term], known: frozenset[bytes] = frozenset()) -> Callable[[Column], Column]:
    """A function of a text column: the weights of exact, misspelled and quoted matches, and the number of words.

    Words and beginnings in ``known`` are no misspellings.
    """
    built: list[Automaton] = []

    def count(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Automaton(lexicon))
        data, starts, ends, first = split_words(texts, _LETTER)
        counts = np.zeros((4, len(texts)))
        counts[3] = np.diff(first)
        found, until = built[0].match(data, starts, ends)
        hits = np.flatnonzero(found)
        rows = np.searchsorted(first, hits, side="right") - 1
        for word, row in zip(hits.tolist(), rows.tolist(), strict=True):
            if built[0].edits[found[word]] and data[starts[word] : until[word]].tobytes().lower() in known:
                continue
            quoted = _is_quoted(data, starts, ends, word, first[row], first[row + 1])
            weight = built[0].weights[found[word]]
            # the longer a text, the likelier it holds a term of clean texts by chance
            counts[2 if quoted else built[0].edits[found[word]], row] += weight * (1 + counts[3, row] / 100) ** (weight - 1)
        return pa.StructArray.from_arrays(list(map(pa.array, counts)), list(MATCHES))

    return column_function(", ".join(f"{name} double" for name in MATCHES), count)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different words with an empty one, and three hash minima, all of which only near copies have in common."""
    for piece in pieces(batches):
        words = split_words(piece.column("text"), _LETTER)
        hashes = word_hashes(words, lower=True)
        data = words.data.tobytes().lower()
        lists, copies = [], []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            lists.append(["", *{data[s:e].decode(errors="replace") for s, e in zip(words.starts[a:b], words.ends[a:b], strict=True)}])
            pairs = mix(hashes[a : b - 1] * np.uint64(3) + hashes[a + 1 : b])
            copies.append(minima(pairs, np.zeros(1, int), 3)[0].astype(np.int64).tolist() if len(pairs) else [-1, -1, int(hashes[a:b].sum() >> np.uint64(1))])
        yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array(lists, pa.list_(pa.string())), pa.array(copies, pa.list_(pa.int64()))], ["toxic", "words", "copies"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, zeros: int | None = None) -> DataFrame:
    """At most about ``size`` documents of each label, or ``zeros`` of label 0, the same ones each time: rows of (doc_id, text, label, weight).

    A document's weight is the number of labelled documents it stands for.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias(label))
    count = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    share = F.when(F.col(label) == 1, size / max(size, count.get(1, 0))).otherwise((zeros or size) / max(zeros or size, count.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(4), "__id"), F.lit(1 << 20)) < share * (1 << 20)).withColumn("weight", 1 / share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).drop("__id")


def _surprise(toxic: Column, clean: Column, base: float) -> Column:
    """How unlikely it is that chance gives a term this toxic share where ``base`` is usual: minus the logarithm of a bound."""
    docs = toxic + clean
    return toxic * F.log(toxic / (docs * base)) + F.when(clean > 0, clean * F.log(clean / (docs * (1 - base)))).otherwise(0)


def _near_terms(lexicon: list[Term]) -> Callable[[Column], Column]:
    """A function of a column of single words: the terms one edit away, by number, and the part of the word that is near."""
    built: list[Automaton] = []

    def near(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Automaton(lexicon))
        data, starts, ends, _ = split_words(texts, _LETTER)
        found, until = built[0].match(data, starts, ends)
        hits = [
            [{"term": n, "part": data[a:b].tobytes()} for n in built[0].terms[outcome]] if built[0].edits[outcome] == 1 else []
            for outcome, a, b in zip(found.tolist(), starts.tolist(), until.tolist(), strict=True)
        ]
        return pa.array(hits, pa.list_(pa.struct([("term", pa.int32()), ("part", pa.binary())])))

    return column_function("array<struct<term int, part binary>>", near)


def allow_edits(lexicon: list[Term], words: DataFrame, clean_texts: int) -> tuple[list[Term], frozenset[bytes]]:
    """Decide by the words of clean texts (word, clean) which terms match with an edit, and what is no misspelling.

    What only one clean text has tells how often a text brings something new.
    """
    near = words.where("clean > 0 and word != ''").select("clean", F.inline(_near_terms(lexicon)(F.col("word"))))
    parts = near.groupBy("term", "part").agg(F.sum("clean").alias("clean"))
    found = parts.groupBy("term").agg(F.count_if(F.col("clean") == 1).alias("new"), F.collect_list(F.when(F.col("clean") > 1, F.col("part"))).alias("known"))
    most = max(1, NEAR_CHANCE * clean_texts)
    rows = found.select("term", F.when(F.col("new") <= most, F.col("known")).alias("known")).collect()
    refused = {row.term for row in rows if row.known is None}
    known = frozenset(bytes(part) for row in rows for part in row.known or ())
    return [term._replace(near=number not in refused) for number, term in enumerate(lexicon)], known


def learn_lexicon(sample: DataFrame) -> tuple[list[Term], frozenset[bytes]]:
    """Words and stems that are much more frequent in the toxic texts of a sample (text, toxic) than in the clean ones.

    Also returns words and beginnings of clean texts that are near a term without being a misspelling.

    Frequencies are taken within each label, so it doesn't matter how many
    documents of either the sample holds. Near copies count once, else a copied
    text's rare words would pass for terms.
    """
    texts = sample.select("text", "toxic").mapInArrow(_distinct_words, "toxic int, words array<string>, copies array<long>")
    texts = texts.groupBy("toxic", "copies").agg(F.min("words").alias("words"))
    # a toxic text sets one of 64 bits, so that a stem that one text has in many words can be told from one in many texts
    bit = F.when(F.col("toxic") == 1, F.expr("shiftleft(1L, cast(pmod(xxhash64(copies), 64) as int))")).otherwise(0)
    words = (
        texts.select("toxic", bit.alias("bits"), F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"), F.bit_or("bits").alias("bits"))
    )
    words = materialize(words, "labelled_words")
    texts_of = words.where("word = ''").first()  # every text has the empty word
    if not texts_of or not texts_of.toxic:
        return [], frozenset()
    starts = F.transform(F.sequence(F.lit(PREFIXES.start), F.lit(PREFIXES.stop - 1)), lambda n: F.substring("word", F.lit(1), n))
    terms = F.array_union(F.filter(starts, lambda s: F.char_length(s) >= PREFIXES.start), F.array(F.concat("word", F.lit("$"))))
    counts = (
        words.where("word != ''")
        .select(F.explode(terms).alias("term"), "toxic", "clean", "bits")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("bits")).alias("bits"))
        .withColumn("toxic", F.when(F.col("term").endswith("$") | (F.col("bits") == 64), F.col("toxic")).otherwise(F.least("toxic", F.round(-64 * F.log1p(-F.col("bits") / 64)).cast("long"))))
        .where(F.col("toxic") >= LEAST_DOCS)
        .withColumn("surprise", _surprise(F.col("toxic"), F.col("clean"), (texts_of.toxic + 1) / (texts_of.toxic + texts_of.clean + 2)))
    )
    counts = materialize(counts, "toxic_terms")
    frequent = F.col("toxic") * texts_of.clean >= F.col("clean") * texts_of.toxic * TIMES
    # of as many terms as are tested, chance gives about one that is so surprising
    telling = counts.where(frequent & (F.col("surprise") >= float(np.log(max(1, counts.count())))))
    rows = {row.term: row for row in telling.collect()}
    lexicon = []
    for text, stem in choose_terms({term: row.surprise for term, row in rows.items()}):
        row = rows[text if stem else f"{text}$"]
        times = (row.toxic + 0.5) / (texts_of.toxic + 1) * (texts_of.clean + 1) / (row.clean + 0.5)
        lexicon.append(Term(text, stem, True, round(min(1.0, float(np.log(times) / np.log(FULL_TIMES))), 3)))
    return allow_edits(lexicon, words, texts_of.clean)


def choose_terms(surprise: dict[str, float]) -> list[tuple[str, bool]]:
    """The most telling terms, as text and whether it is a stem, none the beginning of another; ``$`` ends a word. Of equals the longest is taken."""
    chosen, begun = set(), set()
    for term in sorted(surprise, key=lambda t: (-round(surprise[t], 6), -len(t), t)):
        if term not in begun and not any(term[:n] in chosen for n in range(1, len(term))):
            chosen.add(term)
            begun.update(term[:n] for n in range(1, len(term) + 1))
    return sorted((t.rstrip("$"), not t.endswith("$")) for t in chosen)


class Model(NamedTuple):
    """A lexicon, the weights of a document's matches, and what is no misspelling."""

    lexicon: list[Term]
    weights: list[float]
    known: frozenset[bytes] = frozenset()


#: What a misspelled and a quoted match count beside a plain one.
FUZZY_WEIGHT, QUOTED_WEIGHT = 0.75, 0.1


def _evidence(exact, fuzzy, quoted, words, log=np.log1p, root=np.sqrt):
    """Matches by weight; in long texts a chance misspelling means less."""
    return log(exact + QUOTED_WEIGHT * quoted + FUZZY_WEIGHT * fuzzy / root(root(1 + words / 100)))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from documents and their labels (doc_id, toxic); at most ``SAMPLE_DOCS`` toxic and ``CLEAN_DOCS`` clean ones are read."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCS, CLEAN_DOCS)
    lexicon, known = learn_lexicon(sample)
    counts = sample.select("toxic", "weight", match_counts(lexicon, known)(F.col("text")).alias("found")).select("toxic", "weight", "found.*").toPandas()
    x, y = _evidence(*(counts[c].to_numpy() for c in MATCHES)), counts.toxic.to_numpy(float)
    weight = counts.weight.to_numpy() / max(1, counts.weight.mean())
    slope, level = 4.0, -2.0
    for _ in range(50):  # Newton steps; the ridge holds the weights where the labels leave no doubt
        p = 1 / (1 + np.exp(-np.clip(slope * x + level, -30, 30)))
        pull = np.array([slope - 4.0, level + 2.0]) * 0.5
        gradient = np.array([(weight * (p - y) * x).sum(), (weight * (p - y)).sum()]) + pull
        w = weight * p * (1 - p)
        step = np.linalg.solve(np.array([[(w * x * x).sum(), (w * x).sum()], [(w * x).sum(), w.sum()]]) + np.eye(2) * 0.5, gradient)
        slope, level = slope - step[0], level - step[1]
        if abs(step).max() < 1e-9:
            break
    return Model(lexicon, [float(round(slope, 6)), float(round(level, 6))], known)


def score(model: Model) -> Callable[[Column], Column]:
    """A function of a text column: the probability that a text is toxic.

    A null or empty text has no matches and gets the lowest score.
    """
    slope, level = model.weights
    count = match_counts(model.lexicon, model.known)

    def probability(text: Column) -> Column:
        found = count(text)
        evidence = _evidence(*(found[name] for name in MATCHES), log=F.log1p, root=F.sqrt)
        return 1 / (1 + F.exp(-(evidence * F.lit(slope) + F.lit(level))))

    return probability


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns.

    Repeated rows are judged each. No documents give no rows.
    """
    return docs.where(score(fit(docs, labels))(F.col("text")) < threshold)
