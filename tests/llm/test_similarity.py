"""Groups of similar documents against comparing all pairs, on small texts made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from larder.llm import components, linking, near_dedup, shingle_groups
from larder.llm.near_dedup import near_duplicate_groups
from larder.llm.similarity_join import segment_buckets, similar_document_groups


def _groups(texts, length, percent):
    """Each text's number of shingles and its group."""
    sets = []
    for t in texts:
        w = (t or "").lower().encode().split()
        sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.fixture(scope="module")
def texts():
    """Families of copies with more and more words changed, added or cut, most of them near the threshold, and odd texts."""
    rng, made = random.Random(5), ["", None, "One", "one", "a b", "a B  c d", "\n", "so " * 80]
    menu = " ".join(f"m{i}" for i in range(25))
    for family, size in enumerate((150, 60, 30, 12, 7)):
        base = [f"w{family}-{i}" for i in range(size)]
        for i in range(50):
            copy = list(base)
            for at in rng.sample(range(size), rng.randrange(1 + size // 15)):
                copy[at] = f"x{i}-{at}" if rng.random() < 0.7 else f"shared{at}"
            cut = rng.randrange(1 + size // 8)
            made.append(" ".join(copy[cut:] if i % 3 else copy) + (f" {menu}" if i % 4 == 0 else ""))
    rng.shuffle(made)
    return made


@pytest.mark.parametrize(("length", "percent", "find"), [(4, 85, similar_document_groups), (1, 60, similar_document_groups), (5, 80, near_duplicate_groups)])
def test_groups_equal_comparing_all_pairs(spark, texts, length, percent, find):
    want = _groups(texts, length, percent)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, component string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find(docs, length, percent).collect()}
    assert got == want
    assert len({g for _, g in want.values()}) > 10


def test_common_shingles_change_no_group(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_document_groups(docs, 2, 70, sample=1.0, least=20).collect()}
    assert got == _groups(texts, 2, 70)


def test_repeated_and_missing_ids(spark):
    # made-up rows: document 3 has two texts, and equal texts come with and without an id
    rows = [(3, "a b c d e f"), (3, "u v w x y z"), (5, "u v w x y z"), (4, "a b c d e f"), (None, "A b c d e f"), (None, "alone"), (3, "a b c d e f")]
    got = similar_document_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 3), (3, 3), (3, 3), (3, 3), (4, 3), (5, 3)]


def test_no_documents(spark):
    assert similar_document_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_linked_sets_share_a_bucket():
    rng = np.random.default_rng(3)
    for size in [*range(1, 80), 300, 2000]:
        one = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for percent in (50, 85, 95):
            gone = size * (100 - percent) // 100
            other = one[gone:] if size % 2 else np.append(one, rng.integers(0, 1 << 63, size * (100 - percent) // percent, dtype=np.uint64))
            if len(other) in (0, size):
                continue
            owner, keys = segment_buckets(np.concatenate([one, other]), np.array([0, size, size + len(other)]), percent)
            assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size


def test_copies_are_compared_with_one_centre(spark, monkeypatch):
    # sets 1 to 40 each differ from set 0 in elements of their own; the last four buckets lack set 0
    rows = [(i, np.array([*range(i % 5, 100), *range(1000 * i, 1000 * i + 30 * (i > 0))], np.int64).tobytes()) for i in range(41)]
    members = [(b, i, 21) for b in range(6) for i in range(41) if i == 0 or i % 2 == b % 2] + [(6 + b, i, 10) for b in range(4) for i in range(1, 41) if i % 4 == b]
    seen, sharing = [], linking._sharing_differences
    monkeypatch.setattr(linking, "_sharing_differences", lambda apart, percent: seen.append(apart) or sharing(apart, percent))
    groups = linking.linked_groups(spark.createDataFrame(members, "bucket long, id long, many long"), spark.createDataFrame(rows, "id long, elements binary"), 80, lambda pairs: pairs)
    assert groups.isEmpty()
    assert sorted((r.centre, r.id) for r in seen[0].collect()) == [(0, i) for i in range(1, 41)]


def test_links_to_one_root_take_no_further_step(spark, monkeypatch):
    written, write = [], components.materialize_numbers
    monkeypatch.setattr(components, "materialize_numbers", lambda df, name: written.append(name) or write(df, name))
    links = spark.createDataFrame([(1, i) for i in range(2, 30)] + [(40, 41), (41, 40)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 30)} | {40: 40, 41: 40}
    assert len(written) == 1


def test_both_sides_of_pairs_are_found_with_one_table(spark, monkeypatch):
    tables, make = [], linking.member_test
    monkeypatch.setattr(linking, "member_test", lambda values: tables.append(values) or make(values))
    names = spark.createDataFrame([(i, f"n{i}") for i in range(9)], "id long, name string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (4, 8)], "a long, b long")
    got = {(r.a, r.b, r.name_a, r.name_b) for r in linking.with_both(pairs, names, "name").collect()}
    assert got == {(a, b, f"n{a}", f"n{b}") for a, b in ((1, 2), (1, 3), (4, 8))}
    assert len(tables) == 1


def test_tasks_need_one_python_process(spark, texts, monkeypatch):
    plans, write = {}, shingle_groups.materialize

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(shingle_groups, "materialize", noted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert similar_document_groups(docs, 4, 85).count() == len(texts)
    assert plans["shingle_sets"].count("MapInArrow") == 1
    assert "ArrowEvalPython" not in plans["shingle_sets"]
    assert plans["signatures"].count("ArrowEvalPython") == 1


def test_long_texts_are_read_in_small_batches(spark):
    make, most = near_dedup._sketch(2), 8 << 20

    def sketch(batches):
        for batch in batches:
            assert batch.nbytes < most
            yield from make(iter([batch]))

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(400).coalesce(1).selectExpr("id as doc_id", "repeat(concat('w', id % 300, ' '), 10000) as text")
    groups = shingle_groups.group_by_shingles(docs, 2, 80, sketch, near_dedup._marks_allow(80)).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: i % 300 for i in range(400)}
    assert spark.conf.get(name) == before
