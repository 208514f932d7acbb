"""Time series: oracle comparison and hand-computed spine cases."""

import datetime as dt

import pytest

from bazaar.operators import timeseries
from bazaar.plans import jobs
from bazaar.sources.tables import StoreTables
from conftest import assert_same

CASES = [
    (jobs.monthly_orders, timeseries.MONTHLY_ORDERS_SQL),
    (jobs.monthly_sales, timeseries.MONTHLY_SALES_SQL),
    (jobs.monthly_units, timeseries.MONTHLY_UNITS_SQL),
    (jobs.cumulative_products, timeseries.CUMULATIVE_PRODUCTS_SQL),
    (jobs.stock_backcast, timeseries.STOCK_BACKCAST_SQL),
    (jobs.daily_orders, timeseries.DAILY_ORDERS_SQL),
    (jobs.daily_registrations, timeseries.DAILY_REGISTRATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root01, duck01, job, sql):
    assert_same(job(spark, root01), duck01, sql)


def test_thirty_day_spine_repeats_a_month(spark):
    t = StoreTables(spark)
    labels = [r.label for r in timeseries.month_spine(t, dt.date(2001, 3, 15)).orderBy("slot").collect()]
    assert labels == ["Oct 2000", "Nov 2000", "Dec 2000", "Dec 2000", "Jan 2001", "Mar 2001"]


def test_calendar_spine(spark):
    t = StoreTables(spark)
    labels = [r.label for r in timeseries.month_spine(t, dt.date(2001, 3, 15), calendar=True)
              .orderBy("slot").collect()]
    assert labels == ["Oct 2000", "Nov 2000", "Dec 2000", "Jan 2001", "Feb 2001", "Mar 2001"]


def test_daily_spine_has_31_days(spark, root01):
    rows = jobs.daily_orders(spark, root01).collect()
    assert len(rows) == 31
