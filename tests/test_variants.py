"""The corrected variants: true catalog counts, calendar months, recent
estimate and the status job that keeps cancelled orders."""

from bazaar.operators import catalog, timeseries
from bazaar.plans import jobs
from conftest import assert_same


def test_true_counts_match_sql(spark, root01, duck01):
    assert_same(jobs.catalog_true_counts(spark, root01), duck01, catalog.CATALOG_TRUE_COUNTS_SQL)


def test_calendar_months_match_sql(spark, root01, duck01):
    assert_same(jobs.monthly_orders_calendar(spark, root01), duck01, timeseries.MONTHLY_ORDERS_CALENDAR_SQL)
    labels = [r.label for r in jobs.monthly_orders_calendar(spark, root01).collect()]
    assert len(set(labels)) == 6


def test_recent_estimate_is_bounded(spark, root01):
    row = jobs.delivery_estimate_recent(spark, root01).first()
    assert 1 <= row.ship_days <= 5 and row.ship_days < row.delivery_days <= 10


def test_cancelled_orders_stay_cancelled(spark, root01):
    changed = jobs.advance_order_status_keep_cancelled(spark, root01)
    assert changed.filter("old_status = 'Cancelled'").count() == 0
    assert changed.count() > 0
