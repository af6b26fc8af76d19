"""Periodic runs against comparing every word with every later one, on texts made up for the tests."""

import hashlib
import random

from larder.llm.periodic_runs import run_digests

SCHEMA = "doc_id long, text string, runs string"


def _runs(w):
    """(start, length, period) of all runs of six words and four periods or more."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(w[i : i + length - r] == w[i + r : i + length] for r in range(1, q)):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _expected(text):
    w = (text or "").encode().split()
    runs = _runs(w)
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    start, length, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
    return len(runs), start, length, q, 1000 * length // q if runs else None, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()


def test_runs_equal_brute_force(spark):
    rng = random.Random(6)
    texts = ["", None, " \n", "x", "so " * 5, "so\t" * 6, "a b " * 4, "A a " * 4 + "A", "é ß é ß é ß é ß é"]
    for _ in range(250):
        w = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(70))]
        period = rng.randrange(1, 12)
        texts.append(" ".join(w + w[-period:] * rng.randrange(7) + w[:5]))
    texts.append(" ".join(f"w{i % 3000}" for i in range(14000)) + " end")
    made = spark.createDataFrame([(i % 200, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = sorted(map(repr, (tuple(r) for r in run_digests(made).collect())))
    assert got == sorted(repr((i % 200, *_expected(t))) for i, t in enumerate(texts))


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], SCHEMA)).isEmpty()
