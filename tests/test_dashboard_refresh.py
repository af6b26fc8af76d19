import json

from larder.plans import reports
from larder.plans.dashboard_refresh import dashboard_refresh


def test_every_answer_equals_its_own_query(spark, odd):
    rows = dashboard_refresh(spark, odd).collect()
    answers = {}
    for r in rows:
        answers.setdefault((r.dashboard, r.question), []).append((r.position, json.loads(r.row)))
    assert len(answers) == 27
    for (_, question), items in answers.items():
        items.sort(key=lambda x: x[0])
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        got = [tuple(d.values()) for _, d in items]
        want = [tuple(x) for x in getattr(reports, question)(spark, odd).collect()]
        assert got == want, question


def test_warehouse_answers_equal_the_refresh(spark, odd, scratch):
    import uuid

    from larder.plans.dashboard_refresh import warehouse_dashboards
    from larder.plans.snapshot import load_snapshot
    from larder.sources.tables import staged_order_lines, staged_orders

    db = f"wh_{uuid.uuid4().hex[:8]}"
    load_snapshot(spark, staged_orders(spark, odd), staged_order_lines(spark, odd), db, f"{scratch}/wh")

    def answers(df):
        return sorted((r.question, r.position, r.row) for r in df.collect())

    assert answers(warehouse_dashboards(spark, db)) == answers(dashboard_refresh(spark, odd))
