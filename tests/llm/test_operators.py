"""Text operators against brute force, on small texts made up for the tests."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from larder.llm import toxicity
from larder.llm.chat_format import PART, chat_digests, format_chats
from larder.llm.components import connected_components
from larder.llm.decontaminate import drop_contaminated, find_passages
from larder.llm.exact_dedup import copy_groups, drop_copies
from larder.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from larder.llm.repeated_passages import WINDOW, kept_text_digests
from larder.llm.revisits import resolve_revisits
from larder.llm.source_mix import mix_sources, mixed_sizes
from larder.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, source string, digest string"


@pytest.fixture(scope="module")
def texts():
    """Random texts with edited copies, shared passages, a constant text, odd white space, empty and null ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randrange(1, 7))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=45))
    made += [f"{t} {shared}\n{t}" for t in made[:8]]
    for t in made[:20]:
        edited = t.split()
        edited[rng.randrange(len(edited))] = "new"
        made += [" ".join(edited), t.upper(), f"{t}\t"]
    return [*made, "so " * 70, "so " * 90, "", None, " \n", "one", "One", "a b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(docs, texts):
    want = {}
    for i, t in enumerate(texts):
        want.setdefault(_lower(t), []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.digest) for r in copy_groups(docs).collect()}
    assert got == {i: (max(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in want.items() for i in g}
    kept = drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, want.values()))


def _near_duplicates(texts):
    """Each text's number of word pairs and its group, from comparing all texts with each other."""
    sets = []
    for t in texts:
        w = _lower(t).encode().split()
        sets.append({tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 2).collect()}
    assert got == _near_duplicates(texts)


def test_near_duplicates_just_below_and_above_the_threshold(spark):
    # made-up copies of one text with more and more words changed; some share their changes only with each other
    rng = random.Random(8)
    base, texts = [f"w{i}" for i in range(150)], []
    for i in range(240):
        copy = list(base)
        for at in rng.sample(range(150), rng.randrange(1, 16)):
            copy[at] = f"x{i}-{at}"
        if i % 6 == 0:
            for at in range(10, 24 + i % 4 * 2, 2):
                copy[at] = f"shared{at}"
        texts.append(" ".join(copy))
    want = _near_duplicates(texts)
    assert len({group for _, group in want.values()}) > 10
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = (t or "").encode().split()
        gone = set()
        for s in range(len(w) - WINDOW + 1):
            window = tuple(w[s : s + WINDOW])
            gone |= set(range(s, s + WINDOW)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in kept_text_digests(docs).collect()} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_passages_with_edits(spark):
    rng = random.Random(1)
    item = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
    changed = item[:40] + "X" + item[41:90] + item[92:]
    other = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(200))
    docs = spark.createDataFrame([(1, f"{other}  {item.upper()} {other}"), (2, f"{other} {changed}"), (3, other), (4, None), (5, item[:90])], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in find_passages(docs, items).collect()) == [(1, 9, 0), (2, 9, 3)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5]
    assert drop_contaminated(docs, items.limit(0)).count() == 5


def test_mix_comes_near_its_targets(docs):
    got = mixed_sizes(docs).toPandas()
    longest = got["size"].max()
    for _, rows in got.groupby("source", dropna=False):
        assert rows["size"].sum() == rows.source_size.iloc[0]
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= longest
    assert abs(got.groupby("source", dropna=False).target.first().sum() - got["size"].sum()) < 1e-6
    assert (got.taken <= 3 * got["size"]).all()
    assert mixed_sizes(docs.repartition(5)).exceptAll(mixed_sizes(docs)).isEmpty()


def test_misspelled_and_quoted_terms(spark):
    lexicon = [toxicity.Term("grumbleton", False), toxicity.Term("zorg", True)]
    said = ["you grumbleton", "you grumbletn, grumblleton", 'she wrote "grumbleton" there', "Zorgify", "rumble", "", None]
    rows = spark.createDataFrame([(t,) for t in said], "text string").select(toxicity.match_counts(lexicon)(F.col("text")).alias("m")).select("m.*").collect()
    assert [tuple(map(int, r[:3])) for r in rows] == [(1, 0, 0), (0, 2, 0), (0, 0, 1), (1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def _labelled(spark, toxic, clean):
    """Texts with labels; each also has words of its own, so that none are near copies."""
    rows = [(i, f"{t} " + " ".join(f"{i}x{j}" for j in range(40)), int(i < len(toxic))) for i, t in enumerate([*toxic, *clean])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return docs.drop("toxic"), docs.drop("text")


def test_terms_that_clean_texts_also_hold(spark):
    # made-up abuse; clean texts hold its stem once by chance
    toxic = [f"zorgal{chr(97 + i % 26)} you zorgal{chr(97 + i % 7)} and zorgal{chr(97 + i % 5)}" for i in range(60)]
    clean = [f"you and a zorgal{chr(97 + i % 26)} here" if i % 20 == 0 else "you and nothing of note here" for i in range(400)]
    docs, labels = _labelled(spark, toxic, clean)
    model = toxicity.fit(docs, labels)
    assert [(t.text, t.stem) for t in model.lexicon] == [("zorgal", True)]
    said = spark.createDataFrame([("you zorgalx, zorgaly and zorgalz",), ("one zorgalx here",), ("none",)], "text string")
    assert [r[0] > 0.7 for r in said.select(toxicity.score(model)(F.col("text"))).collect()] == [True, False, False]


def test_misspellings_of_stems_first_letters_and_short_terms(spark):
    # made-up abuse; "bort" is a clean word near the term "vort"
    toxic = [f"you {('zorgal', 'zorgals')[i % 5 == 0]} and vort and gx" for i in range(60)]
    clean = ["a bort of note here" if i % 4 == 0 else "nothing of note here" for i in range(400)]
    model = toxicity.fit(*_labelled(spark, toxic, clean))
    said = ["zorgel", "sorgals", "orgal", "vorrt", "gx", "bort", "gy"]
    rows = spark.createDataFrame([(t,) for t in said], "text string").select(toxicity.match_counts(model.lexicon, model.known)(F.col("text")).alias("m")).select("m.*").collect()
    assert [(r.exact > 0, r.fuzzy > 0) for r in rows[:6]] == [(False, True)] * 4 + [(True, False), (False, False)]


def test_terms_that_few_toxic_texts_hold(spark):
    # made-up abuse; one term is in 8 of 900 toxic texts
    toxic = ["you brimpok there" if i < 8 else "you zorgal there" for i in range(900)]
    model = toxicity.fit(*_labelled(spark, toxic, ["nothing of note there"] * 1500))
    assert {"brimpok", "zorgal"} <= {t.text for t in model.lexicon}


def test_chats_read_back(spark):
    rows = [(1, 0, "user", "a<|end|>b <\\|x"), (1, 1, "assistant", "</s>[INST] \\ $1"), (1, 2, None, None), (2, 0, "assistant", "é😀")]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "user\na<|end|>b <\\|x\nassistant\n</s>[INST] \\ $1\n\n\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(rows[1][3].encode()).hexdigest()
    assert (got[1].n_turns, got[2].loss_chars) == (3, 2)


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "i.png", 56, 29, None, None), ("audio", None, "a.wav", None, None, 2.0, None)]
    row = format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART}>")).first()
    assert row.formatted == "<|turn|>user<|text|>see <|image|><|audio|><|end|>"
    assert [(a.ref, a.tokens) for a in row.attachments] == [("i.png", 4), ("a.wav", 50)] and row.expanded_tokens == 54


def test_url_rules_and_terms(spark):
    urls = ["http://A.Example.ORG/es/x?q", "http://x.org/", "http://x.org", "http://shop.net/free-casino", "http://shop.net/casinos", "http://n.net/free/poker", "no scheme", None]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("x.org", "/", "org/", "allow"), ("x.org", "", None, "allow"), ("shop.net", "/free-casino", None, "block"),
        ("shop.net", "/casinos", None, "allow"), ("n.net", "/free/poker", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_revisits(spark):
    day = 86_400
    rows = [(1, "http://H/a#x", 10, 200, {"ETag": "1", "Type": "t"}), (2, "http://h/a/", 20, 304, {"etag": "W/1", "Date": "d", "Type": "z"}), (3, "http://h/a", 9 * day, 304, {}), (4, "http://h/a", 30, 304, {"ETag": "2"}), (5, "http://h/a", 5, 304, None), (6, None, 5, 304, {})]
    made = spark.createDataFrame(rows, "record_id long, url string, s long, status int, headers map<string,string>").withColumn("captured_at", F.timestamp_seconds("s"))
    got = {r.record_id: (r.full_id, r.outcome, r.headers) for r in resolve_revisits(made).collect()}
    assert got[2] == (1, "resolved", {"type": "t", "etag": "W/1", "date": "d"})
    assert {k: v[:2] for k, v in got.items()} == {2: (1, "resolved"), 3: (1, "resolved"), 4: (None, "changed"), 5: (None, "missing"), 6: (None, "missing")}


def test_empty_tables(docs):
    none = docs.limit(0)
    for work in (copy_groups, drop_copies, near_duplicate_groups, drop_near_duplicates, kept_text_digests, mix_sources):
        assert work(none).count() == 0
