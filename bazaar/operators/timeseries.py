"""Dashboard time series on generated date spines.

A month slot is found the storefront's way: for i = n-1 down to 0, the month
holding (first day of the current month - 30·i days).  Thirty-day steps can
repeat one month and skip another, so series are keyed by ``slot`` and two
slots holding the same month get the same value.  ``calendar=True`` steps by
whole months instead.

Each series is one grouped pass over the facts in the spine's date range
(the range filter reaches the Parquet scan), joined to the spine.  Spines are
a handful of rows and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.money import TOTAL, line_value
from bazaar.operators.common import active_products, recognized_orders
from bazaar.operators.reports import sellable_stock_units
from bazaar.sources.tables import StoreTables


def _as_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def month_spine(t: StoreTables, as_of, n: int = 6, calendar: bool = False) -> DataFrame:
    """(slot, month_start, month_end, label), slot 1 the oldest, n the current."""
    day = _as_date(as_of)
    first = F.lit(day.replace(day=1))
    back = (F.lit(n - 1) - F.col("id")).cast(T.IntegerType())
    if calendar:
        anchor = F.add_months(first, -back)
    else:
        anchor = F.date_sub(first, back * 30)
    start = F.trunc(anchor, "month")
    return t.spark.range(n).select(
        (F.col("id") + 1).cast(T.IntegerType()).alias("slot"),
        start.alias("month_start"),
        F.last_day(start).alias("month_end"),
        F.date_format(start, "MMM yyyy").alias("label"),
    )


def _spine_range(day: dt.date, n: int) -> tuple[dt.date, dt.date]:
    """Inclusive first and last day any slot can cover (for scan pruning)."""
    first = day.replace(day=1)
    lo = (first - dt.timedelta(days=30 * (n - 1))).replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return min(lo, first), nxt - dt.timedelta(days=1)


def _orders_in_spine(t: StoreTables, as_of, n: int) -> DataFrame:
    lo, hi = _spine_range(_as_date(as_of), n)
    return t.shop_order.filter(F.col("order_date").between(F.lit(lo), F.lit(hi))).withColumn(
        "month_start", F.trunc("order_date", "month"))


def _on_spine(spine: DataFrame, values: DataFrame, name: str, dtype) -> DataFrame:
    # values are grouped by month inside the spine's range, so they hold at
    # most a few rows and are the side to broadcast.
    return spine.join(F.broadcast(values), "month_start", "left").select(
        "slot", "label", F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)
    ).orderBy("slot")


def monthly_orders(t: StoreTables, as_of, n: int = 6, calendar: bool = False) -> DataFrame:
    """Orders per month slot, any status, zero-filled."""
    counts = _orders_in_spine(t, as_of, n).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("order_count"))
    return _on_spine(month_spine(t, as_of, n, calendar), counts, "order_count", T.LongType())


def monthly_sales(t: StoreTables, as_of, n: int = 6, calendar: bool = False) -> DataFrame:
    """Recognized sales per month slot, archived products included."""
    orders = recognized_orders(
        _orders_in_spine(t, as_of, n).select("order_id", "order_status", "month_start"), t.payment)
    units = (
        t.order_line.select("order_id", "product_id", "quantity")
        .join(orders.select("order_id", "month_start"), "order_id", "inner")
        .groupBy("month_start", "product_id")
        .agg(F.sum(F.col("quantity").cast(T.LongType())).alias("units"))
    )
    value = units.join(t.product.select("product_id", "price"), "product_id", "inner").groupBy(
        "month_start").agg(F.sum(line_value(F.col("units"), F.col("price"))).alias("total_sales"))
    return _on_spine(month_spine(t, as_of, n, calendar), value, "total_sales", TOTAL)


def monthly_units(t: StoreTables, as_of, n: int = 6, calendar: bool = False) -> DataFrame:
    """Units of active products ordered per month slot, any status."""
    units = (
        t.order_line.select("order_id", "product_id", "quantity")
        .join(_orders_in_spine(t, as_of, n).select("order_id", "month_start"), "order_id", "inner")
        .groupBy("month_start", "product_id")
        .agg(F.sum(F.col("quantity").cast(T.LongType())).alias("units"))
        .join(active_products(t).select("product_id"), "product_id", "left_semi")
        .groupBy("month_start").agg(F.sum("units").alias("units"))
    )
    return _on_spine(month_spine(t, as_of, n, calendar), units, "units", T.LongType())


def cumulative_products(t: StoreTables, as_of, n: int = 6, calendar: bool = False) -> DataFrame:
    """Currently active products created by the end of each month slot."""
    spine = month_spine(t, as_of, n, calendar)
    per_day = active_products(t).groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    # Days are few compared to products; the range condition joins them to a
    # broadcast spine of n rows.
    joined = per_day.join(F.broadcast(spine), F.col("day") <= F.col("month_end"), "inner")
    counts = joined.groupBy("slot").agg(F.sum("n").alias("product_count"))
    return spine.join(F.broadcast(counts), "slot", "left").select(
        "slot", "label",
        F.coalesce(F.col("product_count"), F.lit(0)).cast(T.LongType()).alias("product_count"),
    ).orderBy("slot")


def stock_backcast(t: StoreTables, as_of, n: int = 6, calendar: bool = False) -> DataFrame:
    """Sellable stock now plus the units ordered in every later slot."""
    units = monthly_units(t, as_of, n, calendar)
    current = sellable_stock_units(t).select(F.col("total_units").alias("_now"), F.lit(1).alias("_k"))
    later = Window.orderBy("slot").rowsBetween(1, Window.unboundedFollowing)
    # n rows: the unpartitioned window is over the spine only.
    return units.withColumn("_k", F.lit(1)).join(F.broadcast(current), "_k").select(
        "slot", "label",
        (F.col("_now") + F.coalesce(F.sum("units").over(later), F.lit(0))).cast(T.LongType()).alias("stock"),
    ).orderBy("slot")


def _day_spine(t: StoreTables, as_of, days: int) -> DataFrame:
    day = _as_date(as_of)
    return t.spark.range(1).select(
        F.explode(F.sequence(F.lit(day - dt.timedelta(days=days)), F.lit(day))).alias("day"))


def daily_orders(t: StoreTables, as_of, days: int = 30) -> DataFrame:
    """Orders per day from as_of − days to as_of, zero-filled."""
    day = _as_date(as_of)
    counts = t.shop_order.filter(
        F.col("order_date").between(F.lit(day - dt.timedelta(days=days)), F.lit(day))
    ).groupBy(F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("order_count"))
    return _day_spine(t, as_of, days).join(F.broadcast(counts), "day", "left").select(
        "day", F.coalesce(F.col("order_count"), F.lit(0)).cast(T.LongType()).alias("order_count")
    ).orderBy("day")


def daily_registrations(t: StoreTables, as_of, days: int = 30) -> DataFrame:
    """New accounts per calendar day on the same spine, all roles and flags."""
    day = _as_date(as_of)
    lo = dt.datetime.combine(day - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    created: Column = F.col("created_at")
    counts = t.person.filter((created >= F.lit(lo)) & (created < F.lit(hi))).groupBy(
        F.to_date(created).alias("day")).agg(F.count(F.lit(1)).alias("person_count"))
    return _day_spine(t, as_of, days).join(F.broadcast(counts), "day", "left").select(
        "day", F.coalesce(F.col("person_count"), F.lit(0)).cast(T.LongType()).alias("person_count")
    ).orderBy("day")


# SQL stating the series at the store's default reporting day, 2026-11-01.  The spine
# is written out by the 30-day rule: first of November minus 0, 30, ..., 150
# days falls in Nov, Oct, Sep, Aug, Jul and Jun 2026.
SPINE_SQL = """
SELECT CAST(6 - i AS INT) AS slot,
       CAST(date_trunc('month', DATE '2026-11-01' - CAST(30 * i AS INTEGER)) AS DATE) AS month_start,
       CAST(last_day(date_trunc('month', DATE '2026-11-01' - CAST(30 * i AS INTEGER))) AS DATE) AS month_end,
       strftime(date_trunc('month', DATE '2026-11-01' - CAST(30 * i AS INTEGER)), '%b %Y') AS label
FROM range(0, 6) r(i)
"""

MONTHLY_ORDERS_SQL = f"""
WITH spine AS ({SPINE_SQL})
SELECT s.slot, s.label,
       CAST((SELECT COUNT(*) FROM shop_order o WHERE o.order_date BETWEEN s.month_start AND s.month_end) AS BIGINT) AS order_count
FROM spine s
"""

MONTHLY_SALES_SQL = f"""
WITH spine AS ({SPINE_SQL})
SELECT s.slot, s.label,
       CAST(COALESCE((SELECT SUM(CAST(ol.quantity AS BIGINT) * p.price)
                      FROM shop_order o JOIN order_line ol ON ol.order_id = o.order_id
                      JOIN product p ON p.product_id = ol.product_id
                      LEFT JOIN payment pm ON pm.order_id = o.order_id
                      WHERE o.order_date BETWEEN s.month_start AND s.month_end
                        AND (pm.payment_method <> 'Cash on Delivery' OR o.order_status = 'Delivered')), 0)
            AS DECIMAL(28,2)) AS total_sales
FROM spine s
"""

MONTHLY_UNITS_SQL = f"""
WITH spine AS ({SPINE_SQL})
SELECT s.slot, s.label,
       CAST(COALESCE((SELECT SUM(ol.quantity)
                      FROM shop_order o JOIN order_line ol ON ol.order_id = o.order_id
                      JOIN product p ON p.product_id = ol.product_id AND p.is_active
                      WHERE o.order_date BETWEEN s.month_start AND s.month_end), 0) AS BIGINT) AS units
FROM spine s
"""

CUMULATIVE_PRODUCTS_SQL = f"""
WITH spine AS ({SPINE_SQL})
SELECT s.slot, s.label,
       CAST((SELECT COUNT(*) FROM product p WHERE p.is_active
             AND p.created_at < CAST(s.month_end + 1 AS TIMESTAMP)) AS BIGINT) AS product_count
FROM spine s
"""

STOCK_BACKCAST_SQL = f"""
WITH spine AS ({SPINE_SQL}),
units AS ({MONTHLY_UNITS_SQL.replace(f"WITH spine AS ({SPINE_SQL})", "")}),
now AS (
  SELECT COALESCE(SUM(ws.stock_quantity), 0) AS n FROM warehouse_stock ws
  JOIN product p ON p.product_id = ws.product_id AND p.is_active
  JOIN warehouse w ON w.warehouse_id = ws.warehouse_id AND w.is_active)
SELECT u.slot, u.label,
       CAST((SELECT n FROM now) + COALESCE((SELECT SUM(u2.units) FROM units u2 WHERE u2.slot > u.slot), 0) AS BIGINT) AS stock
FROM units u
"""

DAILY_ORDERS_SQL = """
SELECT CAST(d.day AS DATE) AS day,
       CAST((SELECT COUNT(*) FROM shop_order o WHERE o.order_date = CAST(d.day AS DATE)) AS BIGINT) AS order_count
FROM generate_series(DATE '2026-10-02', DATE '2026-11-01', INTERVAL 1 DAY) d(day)
"""

DAILY_REGISTRATIONS_SQL = """
SELECT CAST(d.day AS DATE) AS day,
       CAST((SELECT COUNT(*) FROM person p WHERE CAST(p.created_at AS DATE) = CAST(d.day AS DATE)) AS BIGINT) AS person_count
FROM generate_series(DATE '2026-10-02', DATE '2026-11-01', INTERVAL 1 DAY) d(day)
"""

MONTHLY_ORDERS_CALENDAR_SQL = """
WITH spine AS (
  SELECT CAST(6 - i AS INT) AS slot,
         CAST(DATE '2026-11-01' - INTERVAL (i) MONTH AS DATE) AS month_start,
         CAST(last_day(DATE '2026-11-01' - INTERVAL (i) MONTH) AS DATE) AS month_end,
         strftime(DATE '2026-11-01' - INTERVAL (i) MONTH, '%b %Y') AS label
  FROM range(0, 6) r(i))
SELECT s.slot, s.label,
       CAST((SELECT COUNT(*) FROM shop_order o WHERE o.order_date BETWEEN s.month_start AND s.month_end) AS BIGINT) AS order_count
FROM spine s
"""
