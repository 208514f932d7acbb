"""Reports compared with independent DuckDB SQL over the same tables."""

import pytest

from bazaar.operators import reports
from bazaar.plans import jobs
from conftest import assert_same

CASES = [
    (jobs.category_sales, reports.CATEGORY_SALES_SQL),
    (jobs.entity_counts, reports.ENTITY_COUNTS_SQL),
    (jobs.recognized_sales, reports.RECOGNIZED_SALES_SQL),
    (jobs.product_units_sold, reports.PRODUCT_UNITS_SOLD_SQL),
    (jobs.tiered_profit, reports.TIERED_PROFIT_SQL),
    (jobs.sellable_stock_units, reports.SELLABLE_STOCK_UNITS_SQL),
    (jobs.total_stock_units, reports.TOTAL_STOCK_UNITS_SQL),
    (jobs.total_stock_value, reports.TOTAL_STOCK_VALUE_SQL),
    (jobs.distinct_order_addresses, reports.DISTINCT_ORDER_ADDRESSES_SQL),
    (jobs.recent_orders, reports.RECENT_ORDERS_SQL),
    (jobs.recent_customers, reports.RECENT_CUSTOMERS_SQL),
    (jobs.order_status_breakdown, reports.ORDER_STATUS_BREAKDOWN_SQL),
    (jobs.role_breakdown, reports.ROLE_BREAKDOWN_SQL),
    (jobs.best_sellers, reports.BEST_SELLERS_SQL),
    (jobs.stock_by_warehouse, reports.STOCK_BY_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root01, duck01, job, sql):
    assert_same(job(spark, root01), duck01, sql)


def test_approx_distinct_within_two_percent(spark, root01):
    exact = jobs.distinct_order_addresses(spark, root01).first()[0]
    approx = jobs.distinct_order_addresses_approx(spark, root01).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_best_sellers_approx_within_bounds(spark, root01, duck01):
    got = {r.product_id: r.units_sold for r in jobs.best_sellers_approx(spark, root01).collect()}
    truth = dict(duck01.execute(
        "SELECT ol.product_id, SUM(ol.quantity) FROM order_line ol JOIN product p USING (product_id) GROUP BY 1"
    ).fetchall())
    total = duck01.execute("SELECT SUM(quantity) FROM order_line").fetchone()[0]
    assert len(got) == 20
    for pid, est in got.items():
        assert abs(est - truth[pid]) <= 0.01 * total
    kth = sorted(truth.values(), reverse=True)[19]
    for pid, units in truth.items():
        if units > kth + 0.02 * total:
            assert pid in got


def test_best_sellers_by_id_counts_one_heavy_product(spark):
    from bazaar.sources.tables import SCHEMAS, StoreTables
    from decimal import Decimal
    import datetime as dt
    lines = [(i, i, 1 + (i % 7 == 0) * 0, 50 if i % 7 == 0 else 1, None) for i in range(1, 400)]
    lines = [(i, i, 1 if i % 7 == 0 else 2 + i % 50, q, None) for i, _, _, q, _ in lines]
    ol = spark.createDataFrame(lines, SCHEMAS["order_line"])
    prods = spark.createDataFrame([(p, "n", None, "b", Decimal("1.00"), None, 1, dt.datetime(2026, 1, 1), True)
                                   for p in range(1, 60)], SCHEMAS["product"])
    t = StoreTables(spark, frames={"order_line": ol, "product": prods})
    top = reports.best_sellers_approx(t, k=1).collect()
    assert top[0].product_id == 1 and top[0].units_sold == 50 * len([i for i in range(1, 400) if i % 7 == 0])


def test_best_sellers_by_id_with_flat_sales(spark):
    from bazaar.sources.tables import StoreTables
    lines = spark.range(3000).selectExpr("id order_line_id", "id order_id", "id product_id", "2 quantity")
    t = StoreTables(spark, frames={"order_line": lines, "product": spark.range(3000).selectExpr("id product_id")})
    assert [tuple(r) for r in reports.best_sellers_approx(t).collect()] == [(i, 2) for i in range(20)]
