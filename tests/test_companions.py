"""Product companions against a plain count over made-up baskets."""

import math
import random

from larder.operators.companions import companions


def _plain(baskets, top):
    total, out = len(baskets), {}
    products = sorted(set().union(*baskets))
    holds = {p: {i for i, basket in enumerate(baskets) if p in basket} for p in products}
    for p in products:
        found = []
        for q in products:
            a, b, t = len(holds[p]), len(holds[q]), len(holds[p] & holds[q])
            if p == q or t * total <= a * b:
                continue
            cells = [(t, a * b), (a - t, a * (total - b)), (b - t, (total - a) * b), (total - a - b + t, (total - a) * (total - b))]
            strength = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
            found.append((-round(strength, 9), q, a, b, t))
        out[p] = [(q, a, b, t, -s) for s, q, a, b, t in sorted(found)[:top]]
    return out


def test_companions_equal_plain_count(spark):
    rng = random.Random(3)
    baskets = [{p for p in range(1, 16) if rng.random() < (0.9 if p == 1 else 0.1 + 0.5 * (p % 3 == i % 3))} | {20} for i in range(60)]
    baskets += [{30, 31, 32}]  # bought once, always together: equally strong
    rows = [(i, p) for i, basket in enumerate(baskets) for p in basket]
    lines = spark.createDataFrame(rows + rows[:50], "order_id long, product_id long")
    got = {}
    for r in sorted(companions(lines, top=3).collect()):
        got.setdefault(r.product_id, []).append((r.companion_id, r.baskets, r.companion_baskets, r.baskets_together, round(r.strength, 9)))
        assert r.rank == len(got[r.product_id])
    assert got == {p: found for p, found in _plain(baskets, 3).items() if found}
    assert [c[0] for c in got[31]] == [30, 32]


def test_no_lines_no_companions(spark):
    assert companions(spark.createDataFrame([], "order_id long, product_id long")).count() == 0
