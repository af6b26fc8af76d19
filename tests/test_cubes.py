from larder.operators import marts as M
from larder.operators.cubes import fact_cubes, snapshot_summaries
from larder.operators.quality import clean_order_lines, clean_orders
from larder.sources.tables import staged_order_lines, staged_orders


def test_summaries_from_cubes_equal_direct_summaries(spark, sf001, odd):
    for folder in (sf001, odd):
        orders = clean_orders(staged_orders(spark, folder))
        lines = clean_order_lines(staged_order_lines(spark, folder))
        derived = snapshot_summaries(fact_cubes(orders, lines))
        direct = {
            "top_products": M.top_products(lines),
            "department_stats": M.department_stats(lines),
            "aisle_stats": M.aisle_stats(lines),
            "hourly_distribution": M.hourly_distribution(orders),
            "dow_distribution": M.dow_distribution(orders),
        }
        for name, df in direct.items():
            assert derived[name].schema.simpleString() == df.schema.simpleString(), name
            assert [tuple(r) for r in derived[name].collect()] == [tuple(r) for r in df.collect()], name
        assert derived["users"].first()[0] == orders.select("user_id").distinct().count()
