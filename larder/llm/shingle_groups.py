"""Documents as sets of word shingles, and their groups by similarity.

Methods that find similar sets differ in how they choose candidates. What they
share is here: making the sets, letting one document stand for all with the same
set, and giving every document its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.bit_table import held_by, in_table, member_table, member_test
from larder.llm.linking import linked_groups, shared_buckets, with_both
from larder.llm.text_arrays import mix, pieces, split_words, word_hashes
from larder.session import materialize, materialize_numbers, small_batches

#: What a method's sketch of each document holds: buckets to share with similar documents, and marks to judge pairs by.
SKETCH = ["doc_id", "n_shingles", "key_a", "key_b", "buckets", "marks"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, key_a long, key_b long, buckets array<long>, marks array<long>"
_KEY = ["n_shingles", "key_a", "key_b"]


def shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin (one longer than the column)."""
    words = split_words(column)
    hashes = word_hashes(words, lower=True)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        size = min(length, b - a)
        total = np.full(max(0, b - a - size + 1) if size else 0, size, np.uint64)
        for i in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[a + i : a + i + len(total)]
        sets.append(np.unique(mix(total)))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def set_keys(values: np.ndarray, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Two 64-bit keys that are equal for equal sets; 0 for empty ones."""
    keys, full = np.zeros((2, len(first) - 1), np.int64), np.flatnonzero(np.diff(first))
    if len(full):
        keys[0, full] = np.add.reduceat(mix(values), first[full]).view(np.int64)
        keys[1, full] = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), first[full]).view(np.int64)
    return pa.array(keys[0]), pa.array(keys[1])


def _sets(length: int, wanted: Broadcast):
    """The sets of the documents that a table holds by ``hash``.

    Testing for them here and not in a function before saves each task a second Python process.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = in_table(wanted.value, batch.column("hash").to_numpy().view(np.uint64))
            for piece in pieces([batch.filter(pa.array(held))]):
                values, first = shingles(piece.column("text"), length)
                rows = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(rows, pa.binary())], ["id", "elements"])

    return sets


def group_by_shingles(docs: DataFrame, length: int, percent: int, sketch: Callable, allow: Callable[[Column, Column], Column]) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``sketch`` makes rows of ``SKETCH`` from batches of (doc_id, text), and
    ``allow`` tells from two rows (size, marks) whether their sets may be linked.
    """
    with small_batches(docs.sparkSession):
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        sketches = materialize(texts.mapInArrow(sketch, _SKETCH_SCHEMA), "sketches")
        classes = sketches.where("n_shingles > 0").groupBy(*_KEY).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")).where("id is not null")
        # one document stands for each class; only the classes with copies, which are fewer, are joined
        copied = materialize_numbers(_renamed(classes.where("copies > 1")).select(*(f"_{c}" for c in _KEY), "id"), "copied_classes")
        rows = sketches.where("n_shingles > 0 and doc_id is not null").withColumn("several", member_test(copied.select("_key_a"))("key_a"))
        chosen = rows.where("several").join(copied, _same_class(), "left").where("id is null or id = doc_id").drop(*copied.columns)
        heads = materialize(rows.where("not several").unionByName(chosen).select(F.col("doc_id").alias("id"), "n_shingles", "buckets", "marks"), "class_heads")

        members = shared_buckets(heads.select("id", F.explode("buckets").alias("bucket")))
        wanted = member_table(members.select("id"))
        marks = heads.where(held_by(wanted)("id")).select("id", F.struct(F.col("n_shingles").alias("size"), "marks").alias("signature"))
        marks = materialize(marks, "signatures")
        hashed = texts.withColumn("hash", F.xxhash64("doc_id"))
        sets = materialize(hashed.mapInArrow(_sets(length, wanted), "id long, elements binary"), "shingle_sets")

        def likely(pairs: DataFrame) -> DataFrame:
            return with_both(pairs, marks, "signature").where(allow(F.col("signature_a"), F.col("signature_b"))).select("a", "b")

        groups = linked_groups(members, sets, percent, likely).withColumnRenamed("node", "id")
        named = _renamed(classes.join(groups, "id", "left").withColumn("component_id", F.coalesce("component", "id")))
        named = materialize_numbers(named, "class_groups")
    return _with_groups(sketches.select("doc_id", *_KEY), named)


def _renamed(classes: DataFrame) -> DataFrame:
    return classes.withColumnsRenamed({c: f"_{c}" for c in _KEY})


def _same_class() -> list[Column]:
    return [F.col(c) == F.col(f"_{c}") for c in _KEY]


def _with_groups(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Give every document its class's group; classes with very many copies are few and so are broadcast."""
    most = max(1, sketches.count() // 1000)
    large, small = F.broadcast(classes.where(F.col("copies") > most)), classes.where(F.col("copies") <= most)
    out = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    rest = sketches.join(large, _same_class(), "left_anti").join(small, _same_class(), "left").select(*out)
    return sketches.join(large, _same_class()).select(*out).unionByName(rest)
