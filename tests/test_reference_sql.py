"""Every job with reference SQL returns what the SQL returns, run on an embedded engine."""

import math

import duckdb
import pytest

from larder.plans import audits, reference_sql, reports

TABLES = ["staged_orders", "staged_order_lines", "order_payloads", "product_catalog"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _job(name):
    return getattr(reports, name, None) or getattr(audits, name)


@pytest.fixture(scope="module")
def engines(data_root):
    cons = {}
    for sf in ("sf0.01", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{sf}/{t}.parquet')")
        cons[sf] = con
    return cons


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, engines, name, sf):
    df = _job(name)(spark, f"{data_root}/{sf}")
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    res = engines[sf].execute(reference_sql.load(name))
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert list(df.columns) == [d[0] for d in res.description]
    assert got == want
