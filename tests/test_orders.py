"""Order operators: oracle comparison, hand-built edge cases, idempotence."""

import datetime as dt
from decimal import Decimal

import pytest

from bazaar.operators import common, orders
from bazaar.plans import jobs
from bazaar.sources.tables import SCHEMAS, StoreTables
from conftest import assert_same

AS_OF = jobs.DEFAULT_AS_OF

CASES = [
    (jobs.order_history, orders.ORDER_HISTORY_SQL),
    (jobs.order_headers, orders.order_headers_sql(jobs.DEFAULT_VIEWER)),
    (jobs.order_invoices, orders.ORDER_INVOICES_SQL),
    (jobs.order_tracking, orders.ORDER_TRACKING_SQL),
    (jobs.advance_order_status, orders.advance_order_status_sql(AS_OF)),
    (jobs.reconcile_line_states, orders.RECONCILE_LINE_STATES_SQL),
    (jobs.order_search, orders.ORDER_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root01, duck01, job, sql):
    assert_same(job(spark, root01), duck01, sql)


def _order(oid, status, date, ship=None, deliver=None, shipping="5.00"):
    return (oid, 1, 1, date, status, "customer", Decimal(shipping) if shipping else None,
            ship, deliver, None, None)


def test_advance_defaults_and_cancelled(spark):
    day = dt.date(2001, 8, 2)
    rows = [
        _order(1, "Processing", day - dt.timedelta(days=1)),
        _order(2, "Processing", day - dt.timedelta(days=2)),
        _order(3, "Processing", day - dt.timedelta(days=4)),
        _order(4, "Cancelled", day - dt.timedelta(days=4)),
    ]
    t = StoreTables(spark, frames={"shop_order": spark.createDataFrame(rows, SCHEMAS["shop_order"])})
    out = {r.order_id: r.order_status for r in orders.advance_order_status(t, day).shop_order.collect()}
    assert out == {1: "Processing", 2: "Shipped", 3: "Delivered", 4: "Delivered"}
    kept = orders.advance_order_status(t, day, skip_cancelled=True).shop_order
    assert {r.order_id: r.order_status for r in kept.collect()}[4] == "Cancelled"


def test_refresh_is_idempotent(spark, root01):
    t = StoreTables(spark, root01)
    first = orders.refresh_order_status(t, AS_OF)
    assert first.report.count() > 0
    again = orders.refresh_order_status(t.replace(shop_order=first.shop_order, order_line=first.order_line), AS_OF)
    assert again.report.count() == 0


def test_reconcile_twice_changes_nothing(spark, root01):
    t = StoreTables(spark, root01)
    first = orders.reconcile_line_states(t)
    again = orders.reconcile_line_states(t.replace(order_line=first.order_line))
    assert again.report.count() == 0


def test_order_totals_three_ways(spark):
    # An active line worth 20, an archived line worth 7, shipping 5.
    product = spark.createDataFrame(
        [(1, "a", None, "b", Decimal("10.00"), None, 1, dt.datetime(2001, 1, 1), True),
         (2, "c", None, "d", Decimal("7.00"), None, 1, dt.datetime(2001, 1, 1), False)],
        SCHEMAS["product"])
    line = spark.createDataFrame([(1, 1, 1, 2, "Processing"), (2, 1, 2, 1, "Processing")], SCHEMAS["order_line"])
    order = spark.createDataFrame([_order(1, "Processing", dt.date(2001, 8, 1))], SCHEMAS["shop_order"])
    address = spark.createDataFrame([(1, 1, "Norvale", "1 Mill Lane")], SCHEMAS["address"])
    t = StoreTables(spark, frames={"product": product, "order_line": line, "shop_order": order,
                                   "address": address})
    assert orders.order_history(t).first().total == Decimal("25.00")
    assert {r.order_total for r in orders.order_invoices(t).collect()} == {Decimal("32.00")}


def test_search_refusals():
    day = dt.date(2001, 8, 2)
    assert orders.order_search_refused(order_id="-1", as_of=day)
    assert orders.order_search_refused(order_id="1.5", as_of=day)
    assert not orders.order_search_refused(order_id="0", as_of=day)
    assert not orders.order_search_refused(order_id="+5", as_of=day)
    assert orders.order_search_refused(start="20010101", as_of=day)
    assert orders.order_search_refused(start="2001-13-01", as_of=day)
    assert orders.order_search_refused(start="2001-08-03", as_of=day)
    assert orders.order_search_refused(start="2001-08-01", end="2001-07-01", as_of=day)


def test_refresh_deals_many_lines_over_more_tasks(spark, root01, monkeypatch):
    t = StoreTables(spark, root01)
    want = sorted(tuple(r) for r in orders.refresh_order_status(t, AS_OF).report.fillna("").collect())
    monkeypatch.setattr(common, "ROWS_PER_TASK", t.order_line.count() // 20)
    change = orders.refresh_order_status(t, AS_OF)
    assert change.order_line.rdd.getNumPartitions() >= 20
    assert sorted(tuple(r) for r in change.report.fillna("").collect()) == want
