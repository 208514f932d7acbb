"""Companions, cohorts, price history and reorders (all hand-built rows are made up)."""

import datetime as dt
from decimal import Decimal

from bazaar.operators import planning
from bazaar.plans import jobs
from bazaar.sources.tables import FORM_FIELDS, SCHEMAS, StoreTables
from conftest import assert_same

DAY = dt.datetime(2026, 9, 5)


def test_companions_match_sql(spark, root01, duck01):
    assert_same(jobs.bought_together(spark, root01), duck01, planning.BOUGHT_TOGETHER_SQL)


def test_cohorts_match_sql(spark, root01, duck01):
    assert_same(jobs.customer_retention(spark, root01), duck01, planning.CUSTOMER_RETENTION_SQL)


def test_reorders_match_sql(spark, root01, duck01):
    got = sorted(jobs.reorder_plan(spark, root01).collect())
    assert got
    assert [tuple(r) for r in got] == sorted(duck01.execute(planning.reorder_plan_sql(jobs.DEFAULT_AS_OF)).fetchall())


def small_store(spark, edits, order_days, lines, stock=()):
    """A store with product 1 at 10.00; edits are (request id, time, price)."""
    form = lambda price: tuple({"price": price, "category_id": "1", "name": "n"}.get(f) for f in FORM_FIELDS)
    return StoreTables(spark, frames={
        "product": spark.createDataFrame([(1, "n", None, "b", Decimal("10.00"), None, 1, DAY, True)], SCHEMAS["product"]),
        "warehouse": spark.createDataFrame([(1, "A", "s", "Norvale", True)], SCHEMAS["warehouse"]),
        "warehouse_stock": spark.createDataFrame(list(stock), SCHEMAS["warehouse_stock"]),
        "request_log": spark.createDataFrame(
            [(i, at, at, 1, 1, "update_product", 1, None, form(price)) for i, at, price in edits], SCHEMAS["request_log"]),
        "shop_order": spark.createDataFrame(
            [(i, 1, 1, day, "Shipped", "customer", None, None, None, None, None) for i, day in order_days], SCHEMAS["shop_order"]),
        "order_line": spark.createDataFrame(
            [(i, order, product, n, None) for i, (order, product, n) in enumerate(lines)], SCHEMAS["order_line"]),
    })


def test_orders_take_the_price_of_their_day(spark):
    hour = dt.timedelta(hours=1)
    edits = [(5, DAY + 12 * hour, "12"), (5, DAY + 12 * hour, "12"), (4, DAY + 13 * hour, "99"),
             (6, DAY + 14 * hour, "two"), (7, DAY + 48 * hour, "15")]
    days = [(i, (DAY + dt.timedelta(days=i)).date()) for i in range(5)]
    t = small_store(spark, edits, days, [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, -1), (3, 8, 5)])
    history = planning.price_history(t)
    assert sorted((r.price, r.valid_from, r.valid_to) for r in history.collect()) == [
        (Decimal("10.00"), None, DAY + 12 * hour), (Decimal("12.00"), DAY + 12 * hour, DAY + 48 * hour),
        (Decimal("15.00"), DAY + 48 * hour, None)]
    found = {r.order_id: (int(r.value_then), int(r.value_now)) for r in planning.orders_at_sale_price(t, history).collect()}
    assert found == {0: (20, 30), 1: (24, 30), 2: (24, 30), 3: (-15, -15), 4: (0, 0)}


def test_reorders_round_up_exactly(spark):
    as_of = dt.date(2026, 10, 30)
    days = [(1, as_of), (2, as_of - dt.timedelta(days=29)), (3, as_of - dt.timedelta(days=30))]
    t = small_store(spark, [], days, [(1, 1, 40), (2, 1, 5), (3, 1, 500)], [(1, 1, 6)])
    assert [tuple(r) for r in planning.reorder_plan(t, as_of, cover_days=14).collect()] == [(1, 45, 6, 15, [])]
    assert planning.reorder_plan(t, as_of, cover_days=4).count() == 0


def test_order_lines_are_not_broadcast(spark, root01, capsys):
    t = StoreTables(spark, root01)
    planning.orders_at_sale_price(t, planning.price_history(t).localCheckpoint()).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
