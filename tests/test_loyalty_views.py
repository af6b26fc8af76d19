from larder.operators import dashboards as D

# made-up lines: order, product, aisle, department, place in the cart, reordered
LINES = [(1, 10, 1, 1, 1, 1), (1, 11, 2, 1, 2, 0), (1, 10, 1, 1, 1, 1), (2, 12, 3, 2, 5, 0), (2, 11, 2, 1, 5, 1), (3, 10, 1, 1, 2, 1), (3, 13, 4, 3, 3, 0)]


def _lines(spark):
    rows = [(o, p, a, f"aisle {a}", d, f"department {d}", place, again) for o, p, a, d, place, again in LINES]
    schema = "order_id long, product_id long, aisle_id long, aisle string, department_id long, department string, add_to_cart_order long, reordered long"
    return spark.createDataFrame(rows, schema)


def test_aisles_are_compared_with_their_department(spark):
    got = {r.aisle_id: (r.total_products_ordered, r.reorder_rate, r.department_reorder_rate, r.reorder_lift) for r in D.aisle_reorder_lift(_lines(spark)).collect()}
    assert got == {1: (3, 100.0, 80.0, 1.25), 2: (2, 50.0, 80.0, 0.625), 3: (1, 0.0, 0.0, None), 4: (1, 0.0, 0.0, None)}


def test_first_items_with_a_tie_and_a_repeated_order(spark):
    got = {r.department_id: (r.first_item_baskets, r.share_pct) for r in D.first_item_share(_lines(spark)).collect()}
    assert got == {1: (3, 100.0), 2: (0, 0.0), 3: (0, 0.0)}
