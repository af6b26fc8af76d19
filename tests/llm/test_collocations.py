"""Collocations against counting every phrase, on small texts made up for the tests."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import collocations as mined
from larder.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def _expected(rows, least, top):
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for clause in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", clause)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: c for p, c in counts.items() if len(p) > 2 and c >= least}
    dropped = {(lang, *words[i:j]) for (lang, *words), c in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words) and counts[(lang, *words[i:j])] <= c}
    out = {}
    for (lang, *words), a in found.items():
        if (lang, *words) in dropped:
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * sizes[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for lang, rows in out.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize("sample", [0.3, 0.01])
def test_collocations_equal_counting_everything(spark, sample):
    # with a tiny sample hardly any phrase is proposed, so that further passes must find them
    rng = random.Random(4)
    words = ["a", "B", "b", "cé", "dd", "É", "f-f", "\"g\""]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "!"]) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]), "clash") for i in range(80)]
    rows += [(100 + i, "one two three four five six, seven", "en", "") for i in range(9)] + [(7, None, "fr", ""), (None, "a b a b", None, None), (8, " .,", "es", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {tuple(r) for r in collocations(docs, least=5, top=40, sample=sample).collect()}
    assert got == _expected(rows, 5, 40)
    assert any(r[2] == "one two three four five" for r in got)


def test_phrases_are_described_wherever_they_occur(spark, monkeypatch):
    # so few occurrences are described at first that most phrases need the further reading
    monkeypatch.setattr(mined, "DESCRIBED", 0.1)
    rows = [(i, f"one two three, w{i % 7} and w{i % 5} or", "en" if i % 3 else None, "") for i in range(90)]
    got = {tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5, top=40).collect()}
    assert got == _expected(rows, 5, 40)


def test_described_occurrences_do_not_grow_with_the_texts():
    every = SimpleNamespace(value=np.full(1 << 13, 255, np.uint8))

    def described(documents):
        batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": ["one two"], "lang": ["en"]}) for i in range(documents)]
        rows = mined._describer(every, 5, every, 16 / 100, [(every, 16 / documents)])(iter(batches))
        return sum(len(b) - b.column("text").null_count for b in rows)

    assert 4 <= described(400) <= 40
    assert 4 <= described(4000) <= 40


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_one_further_pass_finds_phrases_of_all_lengths(spark, monkeypatch):
    written, write = [], mined.materialize_numbers
    monkeypatch.setattr(mined, "materialize_numbers", lambda df, name: written.append(name) or write(df, name))
    rows = [(1 + i, f"one two three four five six, w{i}", "en", "") for i in range(60)]
    got = {tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=50, top=40, sample=0.001).collect()}
    assert got == _expected(rows, 50, 40)
    assert written.count("further_phrases") == 1


def test_phrases_taken_for_more_common_ones_are_described():
    every = SimpleNamespace(value=np.full(1 << 13, 255, np.uint8))
    piece = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["one two"], "lang": ["en"]})
    texts = [r["text"] for b in mined._describer(every, 5, every, 1, [(every, 0)], every)(iter([piece])) for r in b.to_pylist()]
    assert texts == [None, "one two"]
