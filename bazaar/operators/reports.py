"""Store reports: counts, sales, profit, stock totals and breakdowns.

Each function takes the table bundle and returns a DataFrame.  Sales and
profit are computed from units per product joined to the product's current
price: order lines carry no price, and summing units before the join keeps
the hot products in the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.money import PROFIT, TOTAL, line_value, unit_margin
from bazaar.operators.common import (
    active_products,
    recognized_orders,
    stock_by_product,
    stock_in_active_warehouses,
    units_by_product,
)
from bazaar.sources.tables import StoreTables

ORDER_STATUSES = ["Processing", "Shipped", "Delivered", "Cancelled"]


def category_sales(t: StoreTables) -> DataFrame:
    """Sales value per category at current prices; every category listed."""
    units = units_by_product(t).select("product_id", "units")
    value = (
        t.product.select("product_id", "category_id", "price")
        .join(units, "product_id", "inner")
        .groupBy("category_id")
        .agg(F.sum(line_value(F.col("units"), F.col("price"))).alias("total_sales"))
    )
    cats = t.bcast("category").select("category_id", "category_name")
    return (
        cats.join(value, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            F.coalesce(F.col("total_sales"), F.lit(0)).cast(TOTAL).alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc(), F.col("category_id"))
    )


CATEGORY_SALES_SQL = """
SELECT c.category_id, c.category_name,
       CAST(COALESCE(SUM(CAST(ol.quantity AS BIGINT) * p.price), 0) AS DECIMAL(28,2)) AS total_sales
FROM category c
LEFT JOIN product p ON p.category_id = c.category_id
LEFT JOIN order_line ol ON ol.product_id = p.product_id
GROUP BY c.category_id, c.category_name
"""


def entity_counts(t: StoreTables) -> DataFrame:
    """One row of store counts."""
    people = t.person.agg(
        F.count_if((F.col("role") == "customer") & F.col("is_active")).alias("customers"),
        F.count_if((F.col("role") == "staff") & F.col("is_active")).alias("staff"),
    )
    def active_count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(F.col("is_active")).alias(name))
    parts = [
        people,
        active_count(t.product, "products"),
        active_count(t.category, "categories"),
        active_count(t.warehouse, "warehouses"),
        active_count(t.wholesaler, "suppliers"),
        t.shop_order.agg(F.count(F.lit(1)).alias("orders")),
    ]
    # Each part is a one-row global aggregate; joining them on a constant
    # key stays one row.
    out = parts[0].withColumn("_k", F.lit(1))
    for p in parts[1:]:
        out = out.join(F.broadcast(p.withColumn("_k", F.lit(1))), "_k")
    return out.select(
        *[F.col(c).cast(T.LongType()).alias(c)
          for c in ["customers", "staff", "products", "categories", "warehouses",
                    "suppliers", "orders"]]
    )


ENTITY_COUNTS_SQL = """
SELECT
  (SELECT COUNT(*) FROM person WHERE role = 'customer' AND is_active) AS customers,
  (SELECT COUNT(*) FROM person WHERE role = 'staff' AND is_active) AS staff,
  (SELECT COUNT(*) FROM product WHERE is_active) AS products,
  (SELECT COUNT(*) FROM category WHERE is_active) AS categories,
  (SELECT COUNT(*) FROM warehouse WHERE is_active) AS warehouses,
  (SELECT COUNT(*) FROM wholesaler WHERE is_active) AS suppliers,
  (SELECT COUNT(*) FROM shop_order) AS orders
"""


def recognized_sales(t: StoreTables) -> DataFrame:
    """Sales over active products whose order is paid other than cash on
    delivery, or delivered."""
    orders = recognized_orders(t.shop_order.select("order_id", "order_status"), t.payment)
    lines = t.order_line.join(orders.select("order_id"), "order_id", "left_semi")
    units = units_by_product(t, lines).select("product_id", "units")
    value = active_products(t).select("product_id", "price").join(units, "product_id")
    return value.agg(
        F.coalesce(F.sum(line_value(F.col("units"), F.col("price"))), F.lit(0))
        .cast(TOTAL).alias("total_sales")
    )


RECOGNIZED_SALES_SQL = """
SELECT CAST(COALESCE(SUM(CAST(ol.quantity AS BIGINT) * p.price), 0) AS DECIMAL(28,2)) AS total_sales
FROM order_line ol
JOIN product p ON p.product_id = ol.product_id AND p.is_active
JOIN shop_order o ON o.order_id = ol.order_id
LEFT JOIN payment pm ON pm.order_id = o.order_id
WHERE pm.payment_method <> 'Cash on Delivery' OR o.order_status = 'Delivered'
"""


def product_units_sold(t: StoreTables) -> DataFrame:
    """Price and units sold for every product, zero when never sold."""
    units = units_by_product(t).select("product_id", "units")
    return t.product.select("product_id", "price").join(units, "product_id", "left").select(
        "product_id", "price",
        F.coalesce(F.col("units"), F.lit(0)).cast(T.LongType()).alias("units_sold"),
    )


PRODUCT_UNITS_SOLD_SQL = """
SELECT p.product_id, p.price, CAST(COALESCE(SUM(ol.quantity), 0) AS BIGINT) AS units_sold
FROM product p LEFT JOIN order_line ol ON ol.product_id = p.product_id
GROUP BY p.product_id, p.price
"""


def tiered_profit(t: StoreTables, tiers=None) -> DataFrame:
    """Sum over products of (price × tier rate + tier fee) × units sold."""
    from bazaar.functions.money import PROFIT_TIERS

    sold = product_units_sold(t)
    margin = unit_margin(F.col("price"), tiers or PROFIT_TIERS)
    return sold.agg(
        F.coalesce(F.sum(margin * F.col("units_sold")), F.lit(0)).cast(PROFIT).alias("total_profit")
    )


TIERED_PROFIT_SQL = """
WITH sold AS (
  SELECT p.price, COALESCE(SUM(CAST(ol.quantity AS BIGINT)), 0) AS units
  FROM product p LEFT JOIN order_line ol ON ol.product_id = p.product_id
  GROUP BY p.product_id, p.price)
SELECT CAST(COALESCE(SUM(
  CASE WHEN price <= 10 THEN price * 0.40 + 1.50
       WHEN price <= 50 THEN price * 0.30 + 2.00
       WHEN price <= 150 THEN price * 0.25
       WHEN price <= 500 THEN price * 0.20
       WHEN price <= 1000 THEN price * 0.15
       WHEN price <= 2500 THEN price * 0.12
       WHEN price <= 5000 THEN price * 0.10
       ELSE price * 0.08 END * units), 0) AS DECIMAL(38,4)) AS total_profit
FROM sold
"""


def sellable_stock_units(t: StoreTables) -> DataFrame:
    """Units of active products held in active warehouses."""
    stock = stock_in_active_warehouses(t).join(
        active_products(t).select("product_id"), "product_id", "left_semi"
    )
    return stock.agg(
        F.coalesce(F.sum(F.col("stock_quantity").cast(T.LongType())), F.lit(0))
        .cast(T.LongType()).alias("total_units")
    )


SELLABLE_STOCK_UNITS_SQL = """
SELECT CAST(COALESCE(SUM(ws.stock_quantity), 0) AS BIGINT) AS total_units
FROM warehouse_stock ws
WHERE ws.product_id IN (SELECT product_id FROM product WHERE is_active)
  AND ws.warehouse_id IN (SELECT warehouse_id FROM warehouse WHERE is_active)
"""


def total_stock_units(t: StoreTables) -> DataFrame:
    """Units held in active warehouses, whatever the product's state."""
    return stock_in_active_warehouses(t).agg(
        F.coalesce(F.sum(F.col("stock_quantity").cast(T.LongType())), F.lit(0))
        .cast(T.LongType()).alias("total_units")
    )


TOTAL_STOCK_UNITS_SQL = """
SELECT CAST(COALESCE(SUM(ws.stock_quantity), 0) AS BIGINT) AS total_units
FROM warehouse_stock ws
WHERE ws.warehouse_id IN (SELECT warehouse_id FROM warehouse WHERE is_active)
"""


def total_stock_value(t: StoreTables) -> DataFrame:
    """Value of the units in active warehouses at current prices."""
    per_product = stock_by_product(stock_in_active_warehouses(t))
    priced = per_product.join(t.product.select("product_id", "price"), "product_id")
    return priced.agg(
        F.coalesce(F.sum(line_value(F.col("total_stock"), F.col("price"))), F.lit(0))
        .cast(TOTAL).alias("total_value")
    )


TOTAL_STOCK_VALUE_SQL = """
SELECT CAST(COALESCE(SUM(CAST(ws.stock_quantity AS BIGINT) * p.price), 0) AS DECIMAL(28,2)) AS total_value
FROM warehouse_stock ws
JOIN warehouse w ON w.warehouse_id = ws.warehouse_id AND w.is_active
JOIN product p ON p.product_id = ws.product_id
"""


def distinct_order_addresses(t: StoreTables) -> DataFrame:
    """Exact number of distinct delivery addresses over all orders."""
    return t.shop_order.agg(F.count_distinct("address_id").cast(T.LongType()).alias("address_count"))


DISTINCT_ORDER_ADDRESSES_SQL = """
SELECT CAST(COUNT(DISTINCT address_id) AS BIGINT) AS address_count FROM shop_order
"""


def distinct_order_addresses_approx(t: StoreTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct delivery addresses, one pass,
    fixed memory per task (relative standard deviation ``rsd``)."""
    return t.shop_order.agg(
        F.approx_count_distinct("address_id", rsd).cast(T.LongType()).alias("address_count")
    )


def recent_orders(t: StoreTables, k: int = 5) -> DataFrame:
    """The k latest orders with buyer name and item total, no shipping."""
    from bazaar.operators.common import ranked

    people = t.person.select("person_id", "first_name", "last_name")
    orders = t.shop_order.select("order_id", "person_id", "order_date", "order_status")
    buyers = orders.join(people.select("person_id"), "person_id", "left_semi")
    top = ranked(buyers, [F.col("order_date").desc(), F.col("order_id").desc()], k)
    # k is small: the chosen orders and their buyers are broadcast.
    top = top.join(people, "person_id", "inner")
    lines = t.order_line.join(F.broadcast(top.select("order_id")), "order_id", "left_semi")
    priced = lines.join(t.product.select("product_id", "price"), "product_id")
    totals = priced.groupBy("order_id").agg(
        F.sum(line_value(F.col("quantity"), F.col("price"))).cast(TOTAL).alias("items_total")
    )
    return top.join(totals, "order_id", "left").select(
        "rank", "order_id", "order_date", "order_status", "first_name", "last_name", "items_total"
    ).orderBy("rank")


RECENT_ORDERS_SQL = """
WITH top AS (
  SELECT o.order_id, o.order_date, o.order_status, pe.first_name, pe.last_name,
         CAST(ROW_NUMBER() OVER (ORDER BY o.order_date DESC, o.order_id DESC) AS INT) AS rank
  FROM shop_order o JOIN person pe ON pe.person_id = o.person_id)
SELECT top.rank, top.order_id, top.order_date, top.order_status, top.first_name, top.last_name,
       (SELECT CAST(SUM(CAST(ol.quantity AS BIGINT) * p.price) AS DECIMAL(28,2))
        FROM order_line ol JOIN product p ON p.product_id = ol.product_id
        WHERE ol.order_id = top.order_id) AS items_total
FROM top WHERE rank <= 5
"""


def recent_customers(t: StoreTables, k: int = 5) -> DataFrame:
    """The k most recently created customer accounts, archived included."""
    from bazaar.operators.common import ranked

    customers = t.person.filter(F.col("role") == "customer").select(
        "person_id", "first_name", "last_name", "email", "created_at"
    )
    top = ranked(customers, [F.col("created_at").desc(), F.col("person_id").desc()], k)
    return top.select("rank", "person_id", "first_name", "last_name", "email", "created_at")


RECENT_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, person_id DESC) AS INT) AS rank,
         person_id, first_name, last_name, email, created_at
  FROM person WHERE role = 'customer') WHERE rank <= 5
"""


def order_status_breakdown(t: StoreTables) -> DataFrame:
    """Order counts for the four statuses, zero-filled, in domain order."""
    spark = t.spark
    domain = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(ORDER_STATUSES)],
        "position int, order_status string",
    )
    counts = (
        t.shop_order.filter(F.col("order_status").isin(ORDER_STATUSES))
        .groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    )
    return (
        domain.join(F.broadcast(counts), "order_status", "left")
        .select("position", "order_status",
                F.coalesce(F.col("order_count"), F.lit(0)).cast(T.LongType()).alias("order_count"))
        .orderBy("position")
    )


ORDER_STATUS_BREAKDOWN_SQL = """
SELECT CAST(d.position AS INT) AS position, d.order_status,
       CAST((SELECT COUNT(*) FROM shop_order o WHERE o.order_status = d.order_status) AS BIGINT) AS order_count
FROM (VALUES (1, 'Processing'), (2, 'Shipped'), (3, 'Delivered'), (4, 'Cancelled')) d(position, order_status)
"""


def role_breakdown(t: StoreTables) -> DataFrame:
    """People per role, archived included; a NULL role is its own row."""
    return t.person.groupBy("role").agg(F.count(F.lit(1)).cast(T.LongType()).alias("person_count"))


ROLE_BREAKDOWN_SQL = """
SELECT role, CAST(COUNT(*) AS BIGINT) AS person_count FROM person GROUP BY role
"""


def best_sellers(t: StoreTables, k: int = 5) -> DataFrame:
    """The k products with the most units sold, archived included."""
    units = units_by_product(t).select("product_id", F.col("units").alias("units_sold"))
    named = units.join(t.product.select("product_id", "product_name"), "product_id", "inner")
    return (
        named.orderBy(F.col("units_sold").desc(), F.col("product_id"))
        .limit(k)
        .select("product_id", "product_name", F.col("units_sold").cast(T.LongType()))
    )


BEST_SELLERS_SQL = """
SELECT p.product_id, p.product_name, CAST(SUM(ol.quantity) AS BIGINT) AS units_sold
FROM order_line ol JOIN product p ON p.product_id = ol.product_id
GROUP BY p.product_id, p.product_name
ORDER BY units_sold DESC, p.product_id LIMIT 5
"""


def stock_by_warehouse(t: StoreTables) -> DataFrame:
    """Units held per warehouse that has stock rows, archived included."""
    per = t.warehouse_stock.groupBy("warehouse_id").agg(
        F.sum(F.col("stock_quantity").cast(T.LongType())).alias("total_units")
    )
    return per.join(t.bcast("warehouse").select("warehouse_id", "location_name"), "warehouse_id").select(
        "warehouse_id", "location_name", F.col("total_units").cast(T.LongType())
    )


STOCK_BY_WAREHOUSE_SQL = """
SELECT w.warehouse_id, w.location_name, CAST(SUM(ws.stock_quantity) AS BIGINT) AS total_units
FROM warehouse_stock ws JOIN warehouse w ON w.warehouse_id = ws.warehouse_id
GROUP BY w.warehouse_id, w.location_name
"""


# -- best sellers by id ------------------------------------------------------------

def best_sellers_approx(t: StoreTables, k: int = 20) -> DataFrame:
    """The k products with the most units sold, without their names.

    The counts are exact, which any allowed error includes: units are summed
    before the shuffle, so one row per product and task moves, and the top k
    are merged from each task's own.
    """
    known = units_by_product(t).join(t.product.select("product_id"), "product_id", "left_semi")
    return known.orderBy(F.col("units").desc(), F.col("product_id")).limit(k).select(
        "product_id", F.col("units").cast(T.LongType()).alias("units_sold"))
