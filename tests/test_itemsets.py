"""Frequent product sets; the random baskets are made up for the test."""

import math
import random
from itertools import combinations

from larder.operators.itemsets import frequent_itemsets
from tests.helpers import staged_lines


def _brute_force(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    counts = {}
    for items in baskets.values():
        items = sorted(set(items))
        for size in range(1, len(items) + 1):
            for combo in combinations(items, size):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= need}


def test_matches_brute_force_enumeration(spark):
    rnd = random.Random(3)
    rows, baskets = [], {}
    for order in range(300):
        k = rnd.randint(1, 5)
        items = [rnd.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]) for _ in range(k)]
        baskets[order] = items
        for pos, item in enumerate(items):
            # repeated products in one basket collapse
            rows.append((order, item, f"p{item}", 1, "a", 1, "d", pos + 1, 0, "f"))
    got = {tuple(r.items): (r.size, r.order_count) for r in frequent_itemsets(staged_lines(spark, rows), 0.05).collect()}
    want = _brute_force(baskets, 0.05)
    assert got == {k: (len(k), v) for k, v in want.items()}


def test_rules_follow_from_itemset_counts(spark, sf001):
    from larder.operators.itemsets import association_rules, baskets
    from larder.sources.tables import staged_order_lines

    lines = staged_order_lines(spark, sf001)
    n_baskets = baskets(lines).count()
    counts = {tuple(r.items): r.order_count for r in frequent_itemsets(lines, 0.01).collect()}
    rules = association_rules(lines, 0.01, 0.2).collect()
    assert rules
    expected = set()
    for items, both in counts.items():
        for c in items:
            rest = tuple(i for i in items if i != c)
            if rest and both / counts[rest] >= 0.2:
                expected.add((rest, c))
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == expected
    for r in rules:
        both = counts[tuple(sorted([*r.antecedent, r.consequent]))]
        confidence = both / counts[tuple(r.antecedent)]
        assert abs(r.confidence - confidence) < 1e-9
        assert abs(r.lift - confidence / (counts[(r.consequent,)] / n_baskets)) < 1e-9
        assert abs(r.support - both / n_baskets) < 1e-9
