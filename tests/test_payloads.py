"""Payload parsing, validation and flattening on made-up payloads."""

import json

from larder.sources import payloads as P
from tests.helpers import EDGE_PAYLOAD, payload_log, product

GOOD = {"total_orders": 1, "orders": [
    {"order_id": 7, "user_id": 70, "order_number": 2, "order_dow": 3, "order_hour_of_day": 9,
     "products": [product(1, "Tea", 3, "tea", 7, "beverages", 1, 1)]}]}


def _status(spark, texts):
    log = payload_log(spark, texts)
    return {r.batch_id: (r.status, r.declared_orders, r.order_count, r.line_count)
            for r in P.payload_validation(log).collect()}


def test_status_of_every_kind_of_payload(spark):
    good = json.dumps(GOOD)
    missing_user = json.loads(good)
    del missing_user["orders"][0]["user_id"]
    null_name = json.loads(good)
    null_name["orders"][0]["products"][0]["product_name"] = None
    texts = [
        good,
        good[:-25],  # truncated
        missing_user,
        null_name,
        '{"orders": []}',
        '{"total_orders": 3}',
        good.replace('"order_dow": 3', '"order_dow": "x"'),
        "[" + good + "]",
        good + " trailing",
        "",
        '{"orders": [{"order_id": 1, "user_id": 2, "order_number": 1, "order_dow": 0, '
        '"order_hour_of_day": 1, "days_since_prior_order": NaN, "products": null, "extra": {"a": 1}}]}',
        json.dumps(GOOD, indent=2, ensure_ascii=True),
    ]
    got = _status(spark, texts)
    assert got[1] == ("ok", 1, 1, 1)
    assert got[2] == ("unparseable", None, None, None)
    assert got[3] == ("missing_field", 1, 1, 1)
    assert got[4] == ("missing_field", 1, 1, 1)
    assert got[5] == ("ok", None, 0, 0)
    assert got[6] == ("ok", 3, 0, 0)
    assert got[7][0] == "unparseable"
    assert got[8][0] == "unparseable"
    assert got[9][0] == "unparseable"
    assert got[10][0] == "unparseable"
    assert got[11] == ("ok", None, 1, 0)
    assert got[12] == ("ok", 1, 1, 1)


def test_violations_name_positions_and_fields(spark):
    doc = json.loads(json.dumps(EDGE_PAYLOAD))
    del doc["orders"][1]["user_id"]
    doc["orders"][1]["products"][2]["reordered"] = None
    doc["orders"][4]["order_id"] = None
    got = sorted(
        ((r.order_index, r.product_index, r.order_id, r.field)
         for r in P.required_field_violations(payload_log(spark, [doc, "{"])).collect()),
        key=repr,
    )
    assert got == sorted( [(2, None, 2, "user_id"), (2, 3, 2, "reordered"), (5, None, None, "order_id")], key=repr)


def test_flatten_keeps_repeats_and_non_finite_when_asked(spark):
    text = json.dumps(GOOD).replace('"order_hour_of_day": 9', '"order_hour_of_day": 9, "days_since_prior_order": Infinity')
    valid = P.valid_payloads(payload_log(spark, [text, text]))
    kept = P.flatten_orders(valid).collect()
    cleaned = P.flatten_orders(valid, keep_non_finite=False).collect()
    assert len(kept) == 2 and kept[0].days_since_prior_order == float("inf")
    assert all(r.days_since_prior_order is None for r in cleaned)
    lines = P.flatten_order_products(valid).collect()
    assert len(lines) == 2 and lines[0].product_name == "Tea" and lines[0].reordered == 1


def test_unicode_and_quotes_survive(spark):
    doc = json.loads(json.dumps(GOOD))
    doc["orders"][0]["products"][0]["product_name"] = 'Crème "Fraîche" é'
    for text in (json.dumps(doc), json.dumps(doc, ensure_ascii=False)):
        lines = P.flatten_order_products(P.valid_payloads(payload_log(spark, [text]))).collect()
        assert lines[0].product_name == 'Crème "Fraîche" é'
