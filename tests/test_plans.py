"""Plan shape: work stays in the JVM, top-k stays bounded, scans read only needed columns."""

from larder.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboards_run_without_python(spark, sf001):
    for name in ("top_products", "department_stats", "orders_by_period", "executive_summary", "product_leaderboard"):
        assert "Python" not in _plan(getattr(reports, name)(spark, sf001))


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(reports.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(reports.aisle_stats(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.top_products(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "product_name" in text and "reordered" in text
    assert "aisle" not in text and "source_file" not in text
