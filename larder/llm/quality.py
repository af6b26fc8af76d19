"""Scoring documents for quality from pooled random-indexing word vectors.

Every token has a fixed sparse random vector, made from its hash. A token's word
vector is the sum of its neighbours' random vectors over the whole corpus, so
tokens used alike get alike vectors. A document is the mean of its tokens'
vectors. A network of two layers, fitted on labelled documents, scores that
mean, and a temperature fitted on documents that training did not see makes the
scores honest probabilities.

Tokens are runs of letters and digits, and runs of other marks; a token that
repeats the one before also counts as a mark of its own. Tokens share
``BUCKETS`` vectors by hash, so the vectors take 1 MB whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import SPACES, Words, column_function, pieces, text_bytes, word_hashes
from larder.llm.toxicity import labelled_sample

BUCKETS = 4096
DIMENSIONS = 64
NONZERO = 4  #: entries of a random vector that aren't 0
REACH = 2  #: neighbours to each side
SAMPLE_DOCS = 8000  #: at most so many labelled documents of each label are learned from
HIDDEN = 32

_KIND = np.ones(256, np.uint8)  # 0 white space, 1 marks, 2 letters and digits
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 2
_KIND[list(SPACES)] = 0
_REPEATED = BUCKETS - 1


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every token of every text, and where each text's begin (one longer than the column)."""
    data, bounds = text_bytes(column)
    kind = _KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    cuts = np.flatnonzero(begins)
    full = kind[cuts] > 0
    starts, ends = cuts[full], np.append(cuts, len(data))[1:][full]
    first = np.searchsorted(starts, bounds)
    hashes = word_hashes(Words(data, starts, ends, first))
    bucket = (hashes % np.uint64(BUCKETS - 1)).astype(np.int32)
    words = np.flatnonzero(kind[starts] == 2)
    again = words[1:][hashes[words[1:]] == hashes[words[:-1]]]
    bucket[again] = _REPEATED
    return bucket, first


def random_vectors() -> np.ndarray:
    """A sparse random vector for every bucket."""
    rng = np.random.default_rng(10)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for i in range(NONZERO):
        vectors[np.arange(BUCKETS), rng.integers(0, DIMENSIONS, BUCKETS)] += rng.choice([-1, 1], BUCKETS)
    return vectors


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's texts add to each word vector, in slices."""
    pairs = np.zeros(BUCKETS * BUCKETS, np.int32)
    for piece in pieces(batches):
        bucket, first = tokens(piece.column("text"))
        row = np.repeat(np.arange(len(piece), dtype=np.int32), np.diff(first))
        for gap in range(1, REACH + 1):
            same = row[gap:] == row[:-gap]
            pairs += np.bincount((bucket[:-gap] * BUCKETS + bucket[gap:])[same], minlength=len(pairs)).astype(np.int32)
    near = pairs.reshape(BUCKETS, BUCKETS).astype(np.float32)
    vectors = random_vectors()
    sums = near @ vectors + near.T @ vectors
    yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([s.tobytes() for s in np.split(sums, 16)], pa.binary())], ["slice", "sums"])


def _add_up(slices: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(BUCKETS // 16 * DIMENSIONS)
    for sums in slices.sums:
        total += np.frombuffer(sums, np.float32)
    return pd.DataFrame({"slice": slices.slice[:1], "sums": [total.astype(np.float32).tobytes()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word vectors of a corpus, each of length 1, by bucket."""
    sums = docs.select("text").mapInArrow(_context_sums, "slice int, sums binary").groupBy("slice").applyInPandas(_add_up, "slice int, sums binary")
    found = np.zeros((16, BUCKETS // 16 * DIMENSIONS), np.float32)
    for row in sums.collect():
        found[row.slice] = np.frombuffer(row.sums, np.float32)
    found = found.reshape(BUCKETS, DIMENSIONS)
    return found / np.maximum(1e-6, np.linalg.norm(found, axis=1, keepdims=True))


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without tokens."""
    bucket, first = tokens(column)
    sizes = np.diff(first)
    means = np.zeros((len(column), vectors.shape[1]), np.float32)
    full = np.flatnonzero(sizes)
    if len(full):
        means[full] = np.add.reduceat(vectors[bucket], first[full], axis=0) / sizes[full, None]
    return means


class Network(NamedTuple):
    """Word vectors and the layers that score their mean."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, means: np.ndarray) -> np.ndarray:
        layer = np.maximum(0, (means - self.centre) / self.scale @ self.hidden + self.hidden_bias)
        return layer @ self.out + self.out_bias

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(means) / self.temperature, -30, 30)))


def train(means: np.ndarray, labels: np.ndarray, vectors: np.ndarray, stands_for: np.ndarray | None = None, steps: int = 600) -> Network:
    """Fit the two layers by Adam on four fifths of the rows, and the temperature on the rest.

    ``stands_for`` is the number of labelled documents behind each row, so that
    scores keep to the labels' true shares where the rows don't.
    """
    rng = np.random.default_rng(0)
    order = rng.permutation(len(labels))
    means, labels = means[order].astype(float), labels[order].astype(float)
    counts = np.ones(len(labels)) if stands_for is None else (stands_for[order] / stands_for.mean() if len(labels) else stands_for)
    held = len(labels) // 5
    x, y = means[held:], labels[held:]
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(means.shape[1]), np.ones(means.shape[1]))
    x = (x - centre) / scale
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    speed, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(y) else 1):
        some = rng.integers(0, len(y), min(512, len(y)))
        layer = np.maximum(0, x[some] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(layer @ weights[2] + weights[3], -30, 30))) - y[some]) * counts[held:][some] / len(some)
        back = np.outer(error, weights[2]) * (layer > 0)
        slopes = [x[some].T @ back, back.sum(axis=0), layer.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[i]
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            weights[i] = weights[i] - 0.01 * speed[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
    network = Network(vectors, centre, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if held:
        logits, truth = network.logits(means[:held]), labels[:held]

        def loss(temperature: float) -> float:
            return (np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / temperature) * counts[:held]).sum()

        network = network._replace(temperature=float(min(np.geomspace(0.5, 8, 60), key=loss)))
    return network


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn word vectors from all documents, and the network from labelled ones (doc_id, quality)."""
    vectors = word_vectors(docs)
    means = column_function("binary", lambda texts: pa.array([m.tobytes() for m in pooled(texts, vectors)], pa.binary()))
    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCS)
    rows = sample.select("doc_id", "quality", "weight", means(F.col("text")).alias("means")).toPandas().sort_values("doc_id")
    return train(np.frombuffer(b"".join(rows.means), np.float32).reshape(-1, DIMENSIONS), rows.quality.to_numpy(), vectors, rows.weight.to_numpy(float))


def score(network: Network) -> Callable[[Column], Column]:
    """A function of a text column: the probability that a text is of good quality.

    A null or empty text is scored by what the network makes of no tokens.
    """
    return column_function("double", lambda texts: pa.array(network.probabilities(pooled(texts, network.vectors)).round(9)))
