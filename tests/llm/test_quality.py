"""The quality classifier on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from larder.llm import quality


def _texts(count, good_share, seed):
    """Texts of two vocabularies that share most words; rows of (doc_id, text, quality)."""
    rng = random.Random(seed)
    common, fine, poor = ([f"{c}{i}" for i in range(n)] for c, n in (("w", 300), ("fine", 60), ("poor", 60)))
    rows = []
    for i in range(count):
        good = rng.random() < good_share
        words = [rng.choice(common) if rng.random() < 0.8 else rng.choice(fine if good else poor) for _ in range(rng.randrange(20, 80))]
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = _texts(900, 0.5, 1) + [(1000, None, 1), (1001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.fit(docs.drop("quality"), docs.where("doc_id % 3 <> 0").drop("text"))
    scored = docs.where("doc_id % 3 = 0 and doc_id < 1000").select("quality", quality.score(network)(F.col("text")).alias("score")).toPandas()
    good, poor = (scored.score[scored.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > poor).mean() > 0.95


def test_scores_keep_to_rare_labels_true_share(spark):
    # one text in twenty is good, but the network sees as many good ones as others
    rows = _texts(4000, 0.05, 2)
    texts, labels = pa.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    vectors = quality.word_vectors(spark.createDataFrame([(r[1],) for r in rows], "text string"))
    means = quality.pooled(texts, vectors)
    seen = np.concatenate([np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)[: labels.sum()]])
    counts = np.where(labels[seen] == 1, 1.0, (labels == 0).sum() / labels.sum())
    scores = quality.train(means[seen], labels[seen], vectors, counts).probabilities(means)
    assert abs(scores.mean() - labels.mean()) < 0.03


def test_word_vectors_add_up_neighbours(spark):
    texts = ["a b c a", "b", "", None, "c c"]
    got = quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    start = quality.random_vectors()
    want = np.zeros_like(start)
    for text in texts:
        buckets, _ = quality.tokens(pa.array([text or ""]))
        for i, x in enumerate(buckets):
            for j, y in enumerate(buckets):
                if 0 < abs(i - j) <= quality.REACH:
                    want[x] += start[y]
    want /= np.maximum(1e-6, np.linalg.norm(want, axis=1, keepdims=True))
    assert np.allclose(got, want, atol=1e-5)
