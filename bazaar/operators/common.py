"""Building blocks shared by several operators.

Aggregations run before joins wherever the result allows it: a product's
units, a warehouse's stock or an order's value are summed first, so a hot
key (one product on a tenth of all lines, one reseller with many orders)
collapses in the map-side partial aggregate instead of flooding one join
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.money import TOTAL, line_value
from bazaar.sources.tables import StoreTables

CASH = "Cash on Delivery"
# Rows of a large table that one task of a join sorts in memory.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` dealt by ``key`` over enough tasks for a join with ``rows`` rows.

    The session's number of shuffle partitions is fixed, so a join's tasks grow
    with its tables.  Where that number is enough, Spark deals the rows itself.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    few = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, key) if tasks > few else df


def units_by_product(t: StoreTables, lines: DataFrame | None = None) -> DataFrame:
    """(product_id, units, line_count) over order lines."""
    lines = t.order_line if lines is None else lines
    return lines.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast(T.LongType())).alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    )


def active_products(t: StoreTables) -> DataFrame:
    return t.product.filter(F.col("is_active"))


def listed_products(t: StoreTables) -> DataFrame:
    """Active products that have a category row, with the category's name.

    The category's own flag is not checked: an archived category still lists
    its active products.
    """
    cats = t.bcast("category").select("category_id", "category_name")
    return active_products(t).join(cats, "category_id", "inner")


def active_warehouse_ids(t: StoreTables) -> DataFrame:
    return t.bcast("warehouse").filter(F.col("is_active")).select("warehouse_id")


def stock_in_active_warehouses(t: StoreTables) -> DataFrame:
    """Stock rows whose warehouse is active (warehouses are few and fixed)."""
    return t.warehouse_stock.join(active_warehouse_ids(t), "warehouse_id", "left_semi")


def stock_by_product(stock: DataFrame) -> DataFrame:
    """(product_id, total_stock, stock_rows)."""
    return stock.groupBy("product_id").agg(
        F.sum(F.col("stock_quantity").cast(T.LongType())).alias("total_stock"),
        F.count(F.lit(1)).alias("stock_rows"),
    )


def recognized_orders(orders: DataFrame, payment: DataFrame) -> DataFrame:
    """Orders whose sales are recognized: paid other than cash on delivery, or
    delivered.  An order without a payment row counts only when delivered."""
    pay = payment.select("order_id", "payment_method")
    return orders.join(pay, "order_id", "left").filter(
        F.coalesce(F.col("payment_method") != CASH, F.lit(False))
        | (F.col("order_status") == "Delivered")
    )


def line_totals_by_order(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, subtotal, units) over lines of the given products."""
    priced = lines.join(products.select("product_id", "price"), "product_id", "inner")
    return priced.groupBy("order_id").agg(
        F.sum(line_value(F.col("quantity"), F.col("price"))).cast(TOTAL).alias("subtotal"),
        F.sum(F.col("quantity").cast(T.LongType())).alias("units"),
    )


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank.

    The top k are taken first (a per-partition heap, then one merge of at most
    k rows per partition), so the unpartitioned window only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))


def ids_filter(df: DataFrame, column: str, ids) -> DataFrame:
    """Keep rows whose key is in ``ids`` (absent means all)."""
    if ids is None:
        return df
    return df.filter(F.col(column).isin(list(ids)))
