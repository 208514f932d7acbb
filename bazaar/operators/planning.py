"""Analyses for buying and selling: companions, cohorts, price history, reorders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators.common import active_products, stock_by_product, stock_in_active_warehouses
from bazaar.operators.masterdata import decided_product_edits
from bazaar.sources.tables import StoreTables

ORDER_VALUE = T.DecimalType(18, 2)


def bought_together(t: StoreTables, k: int = 5) -> DataFrame:
    """The k active products most often in the same orders as each active product.

    Ties go to the lower id.  ``share`` is the part of the product's orders that
    hold the companion too.  Each pair is counted once, and turned round only
    after the count; a very large order is split by adaptive skew handling.
    """
    held = t.order_line.join(active_products(t).select("product_id"), "product_id", "left_semi")
    held = held.select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    other = held.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = held.join(other, "order_id").filter("product_id < companion_id").groupBy(
        "product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both = pairs.select(F.explode(F.array(
        F.struct("product_id", "companion_id", "orders_together"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"),
                 "orders_together"))).alias("p")).select("p.*")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    return both.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k).join(
        orders, "product_id").select(
        "product_id", "position", "companion_id", "orders_together",
        (F.col("orders_together") / F.col("_orders")).alias("share"))


BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT ol.order_id, ol.product_id
  FROM order_line ol JOIN product p ON p.product_id = ol.product_id AND p.is_active
), pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS position
  FROM pairs
)
SELECT r.product_id, CAST(position AS INT) AS position, companion_id, orders_together,
       CAST(orders_together AS DOUBLE) / (SELECT COUNT(*) FROM held h WHERE h.product_id = r.product_id) AS share
FROM ranked r WHERE position <= 5
"""


def customer_retention(t: StoreTables) -> DataFrame:
    """Buyers by the month of their first order, and how many order in each later month.

    Every cohort has a row for each month up to the table's latest order.
    Orders shrink to one row per buyer and month before anything else.
    """
    months = t.shop_order.groupBy("person_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"))
    first = F.min("month").over(Window.partitionBy("person_id"))
    later = F.months_between("month", "cohort_month").cast(T.IntegerType())
    seen = months.withColumn("cohort_month", first).withColumn("months_later", later).groupBy(
        "cohort_month", "months_later").agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"))
    last = t.shop_order.agg(F.trunc(F.max("order_date"), "month").alias("_last")).withColumn("_k", F.lit(1))
    cohorts = seen.filter("months_later = 0").select("cohort_month", F.col("buyers").alias("cohort_size"))
    age = F.months_between("_last", "cohort_month").cast(T.IntegerType())
    spine = cohorts.withColumn("_k", F.lit(1)).join(F.broadcast(last), "_k").withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), age)))
    return spine.join(seen, ["cohort_month", "months_later"], "left").select(
        "cohort_month", "months_later", "cohort_size",
        F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce("orders", F.lit(0)).alias("orders"))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT person_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_order),
first AS (SELECT person_id, MIN(month) AS cohort_month FROM o GROUP BY person_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month),
months AS (
  SELECT cohort_month, cohort_size,
         UNNEST(range(0, date_diff('month', cohort_month, (SELECT MAX(month) FROM o)) + 1)) AS months_later
  FROM sizes
)
SELECT m.cohort_month, CAST(m.months_later AS INT) AS months_later, m.cohort_size,
       COUNT(DISTINCT s.person_id) AS buyers, COUNT(s.person_id) AS orders
FROM months m
LEFT JOIN (SELECT o.person_id, o.month, f.cohort_month FROM o JOIN first f USING (person_id)) s
  ON s.cohort_month = m.cohort_month AND date_diff('month', m.cohort_month, s.month) = m.months_later
GROUP BY ALL
"""


def price_history(t: StoreTables) -> DataFrame:
    """(product_id, price, valid_from, valid_to) of every product.

    The first price has no valid_from, the one in force no valid_to.  Of the
    edits received so far the one with the highest request id counts, so an
    edit that arrives after a newer one never takes effect.
    """
    edits = decided_product_edits(t).filter("applied").groupBy(
        F.col("target_id").alias("product_id"), F.col("received_at").alias("valid_from")).agg(
        F.max(F.struct("request_id", F.col("_price").alias("price"))).alias("_edit"))
    start = t.product.select("product_id", F.lit(None).cast(T.TimestampNTZType()).alias("valid_from"),
                             F.struct(F.lit(None).cast(T.LongType()).alias("request_id"), "price").alias("_edit"))
    by_time = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    newest = F.max("_edit.request_id").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    held = start.unionByName(edits).withColumn("_newest", newest).filter("_edit.request_id <=> _newest")
    return held.select("product_id", F.col("_edit.price").alias("price"), "valid_from",
                       F.lead("valid_from").over(by_time).alias("valid_to"))


def orders_at_sale_price(t: StoreTables, history: DataFrame) -> DataFrame:
    """Each order's value at the prices of its day and at those in force now.

    An order takes the prices at 00:00 of its day.  ``history`` becomes one row
    per product with at most one price a day, so lines need a plain join by
    product and no search over time ranges.  Lines get their day first, so that
    a product's prices are dropped where they are looked up.  The joins are
    merge joins: these tables take far more room in memory than in their files,
    from which Spark would judge whether to broadcast them.
    """
    since = F.coalesce("valid_from", F.lit(dt.datetime(1, 1, 1)).cast(T.TimestampNTZType()))
    daily = history.groupBy("product_id", F.to_date(since).alias("day")).agg(F.max_by("price", since).alias("price"))
    prices = daily.groupBy("product_id").agg(F.collect_list(F.struct("day", "price")).alias("_prices"))
    lines = t.order_line.select("order_id", "product_id", F.col("quantity").cast(T.LongType()).alias("_n"))
    before = F.filter("_prices", lambda p: p["day"] < F.col("order_date"))
    dated = t.shop_order.select("order_id", "order_date").join(lines.hint("merge"), "order_id", "left")
    priced = dated.join(prices.hint("merge"), "product_id", "left").select(
        "order_id", "_n", F.array_max(before)["price"].alias("_then"), F.array_max("_prices")["price"].alias("_now"))
    total = lambda price: F.coalesce(F.sum(F.col("_n") * F.col(price)), F.lit(0)).cast(ORDER_VALUE)
    return priced.groupBy("order_id").agg(total("_then").alias("value_then"), total("_now").alias("value_now"))


def reorder_plan(t: StoreTables, as_of: dt.date, days: int = 30, cover_days: int = 30) -> DataFrame:
    """Active products whose sellable stock is below ``cover_days`` of recent sales.

    Sales are those of the ``days`` days up to ``as_of``.  ``supplier_ids`` are
    the active suppliers linked to the product, ascending.
    """
    first = as_of - dt.timedelta(days=days - 1)
    recent = t.shop_order.filter(F.col("order_date").between(F.lit(first), F.lit(as_of))).select("order_id")
    sold = t.order_line.join(recent, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum(F.col("quantity").cast(T.LongType())).alias("sold"))
    stock = stock_by_product(stock_in_active_warehouses(t)).select("product_id", F.col("total_stock").alias("stock"))
    need = F.col("sold") * cover_days
    short = active_products(t).select("product_id").join(sold, "product_id", "left").join(
        stock, "product_id", "left").select(
        "product_id", F.coalesce("sold", F.lit(0)).cast(T.LongType()).alias("sold"),
        F.coalesce("stock", F.lit(0)).cast(T.LongType()).alias("stock")).withColumn(
        # Rounded up in whole numbers: the remainder to the next multiple is added first.
        "_need", need + F.pmod(-need, F.lit(days).cast(T.LongType()))).withColumn(
        "units_short", F.expr(f"_need div {int(days)}") - F.col("stock")).filter("units_short > 0")
    active = t.wholesaler.filter("is_active").select("wholesaler_id")
    suppliers = t.wholesaler_product.join(active, "wholesaler_id", "left_semi").groupBy("product_id").agg(
        F.array_sort(F.collect_set("wholesaler_id")).alias("supplier_ids"))
    return short.join(suppliers, "product_id", "left").select(
        "product_id", "sold", "stock", "units_short",
        F.coalesce("supplier_ids", F.array().cast("array<bigint>")).alias("supplier_ids"))


def reorder_plan_sql(as_of: dt.date) -> str:
    """The plan for 30 days of sales and 30 days to cover."""
    return f"""
WITH sold AS (
  SELECT ol.product_id, SUM(ol.quantity) AS n FROM order_line ol JOIN shop_order o USING (order_id)
  WHERE o.order_date BETWEEN DATE '{as_of}' - 29 AND DATE '{as_of}' GROUP BY ol.product_id
), stock AS (
  SELECT s.product_id, SUM(s.stock_quantity) AS n FROM warehouse_stock s
  JOIN warehouse w ON w.warehouse_id = s.warehouse_id AND w.is_active GROUP BY s.product_id
), plan AS (
  SELECT p.product_id, CAST(COALESCE(sold.n, 0) AS BIGINT) AS sold, CAST(COALESCE(stock.n, 0) AS BIGINT) AS stock
  FROM product p LEFT JOIN sold USING (product_id) LEFT JOIN stock USING (product_id) WHERE p.is_active
)
SELECT product_id, sold, stock, sold - stock AS units_short,
       COALESCE((SELECT list(DISTINCT l.wholesaler_id ORDER BY l.wholesaler_id) FROM wholesaler_product l
                 JOIN wholesaler w ON w.wholesaler_id = l.wholesaler_id AND w.is_active
                 WHERE l.product_id = plan.product_id), []) AS supplier_ids
FROM plan WHERE sold > stock
"""
