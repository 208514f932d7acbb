"""Catalog: top-k product lists, the featured strip, search and lookups.

Listed products are active products with a category row; the category's own
flag is never checked.  Top-k lists break ties by ascending product id so a
result is repeatable.  Category is a fixed, small table and is broadcast;
products, stock and order lines are aggregated per product before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.text import any_contains_ci, normalize_term
from bazaar.operators.common import (
    ids_filter,
    listed_products,
    stock_by_product,
    stock_in_active_warehouses,
    units_by_product,
)
from bazaar.sources.tables import StoreTables

PRODUCT_COLS = ["product_id", "product_name", "brand", "price", "category_name"]


def _tagged(df: DataFrame, order: list[Column], k: int, tag: str, cols: list[str]) -> DataFrame:
    return df.orderBy(*order).limit(k).select(*cols, F.lit(tag).alias("feature_type"))


def highest_priced_products(t: StoreTables, k: int = 3) -> DataFrame:
    """The k most expensive listed products, tagged highest_price."""
    return _tagged(listed_products(t), [F.col("price").desc(), F.col("product_id")], k,
                   "highest_price", PRODUCT_COLS)


HIGHEST_PRICED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.brand, p.price, c.category_name, 'highest_price' AS feature_type
FROM product p JOIN category c ON c.category_id = p.category_id
WHERE p.is_active ORDER BY p.price DESC, p.product_id LIMIT 3
"""


def lowest_priced_products(t: StoreTables, k: int = 3) -> DataFrame:
    """The k cheapest listed products, tagged lowest_price."""
    return _tagged(listed_products(t), [F.col("price").asc(), F.col("product_id")], k,
                   "lowest_price", PRODUCT_COLS)


LOWEST_PRICED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.brand, p.price, c.category_name, 'lowest_price' AS feature_type
FROM product p JOIN category c ON c.category_id = p.category_id
WHERE p.is_active ORDER BY p.price, p.product_id LIMIT 3
"""


def newest_products(t: StoreTables, k: int = 12) -> DataFrame:
    """The k listed products with the highest id, tagged newest."""
    return _tagged(listed_products(t), [F.col("product_id").desc()], k, "newest", PRODUCT_COLS)


NEWEST_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.brand, p.price, c.category_name, 'newest' AS feature_type
FROM product p JOIN category c ON c.category_id = p.category_id
WHERE p.is_active ORDER BY p.product_id DESC LIMIT 12
"""


def _with_order_count(t: StoreTables, products: DataFrame) -> DataFrame:
    counts = units_by_product(t).select("product_id", F.col("line_count").alias("order_count"))
    return products.join(counts, "product_id", "left").withColumn(
        "order_count", F.coalesce(F.col("order_count"), F.lit(0)).cast(T.LongType())
    )


def most_ordered_products(t: StoreTables, k: int = 8) -> DataFrame:
    """The k listed products on the most order lines (lines, not units)."""
    ranked = _with_order_count(t, listed_products(t))
    return _tagged(ranked, [F.col("order_count").desc(), F.col("product_id")], k, "most_ordered",
                   ["product_id", "product_name", "price", "category_name", "order_count"])


MOST_ORDERED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name,
       CAST((SELECT COUNT(*) FROM order_line ol WHERE ol.product_id = p.product_id) AS BIGINT) AS order_count,
       'most_ordered' AS feature_type
FROM product p JOIN category c ON c.category_id = p.category_id
WHERE p.is_active ORDER BY order_count DESC, p.product_id LIMIT 8
"""


def featured_products(t: StoreTables, each: int = 2) -> DataFrame:
    """The featured strip: the first ``each`` rows of the four lists, in order."""
    lists = [
        (1, highest_priced_products(t, each), [F.col("price").desc(), F.col("product_id")]),
        (2, lowest_priced_products(t, each), [F.col("price").asc(), F.col("product_id")]),
        (3, newest_products(t, each), [F.col("product_id").desc()]),
        (4, most_ordered_products(t, each), [F.col("order_count").desc(), F.col("product_id")]),
    ]
    parts = []
    for slot, df, order in lists:
        parts.append(
            df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
            .select(F.lit(slot).cast(T.IntegerType()).alias("slot"), "position", "feature_type",
                    "product_id", "product_name", "price", "category_name")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("slot", "position")


FEATURED_PRODUCTS_SQL = """
WITH listed AS (
  SELECT p.*, c.category_name,
         (SELECT COUNT(*) FROM order_line ol WHERE ol.product_id = p.product_id) AS order_count
  FROM product p JOIN category c ON c.category_id = p.category_id WHERE p.is_active),
r AS (
  SELECT 1 AS slot, ROW_NUMBER() OVER (ORDER BY price DESC, product_id) AS position, 'highest_price' AS feature_type, * FROM listed
  UNION ALL
  SELECT 2, ROW_NUMBER() OVER (ORDER BY price, product_id), 'lowest_price', * FROM listed
  UNION ALL
  SELECT 3, ROW_NUMBER() OVER (ORDER BY product_id DESC), 'newest', * FROM listed
  UNION ALL
  SELECT 4, ROW_NUMBER() OVER (ORDER BY order_count DESC, product_id), 'most_ordered', * FROM listed)
SELECT CAST(slot AS INT) AS slot, CAST(position AS INT) AS position, feature_type, product_id,
       product_name, price, category_name
FROM r WHERE position <= 2
"""


def most_stocked_products(t: StoreTables, k: int = 12) -> DataFrame:
    """The k listed products with the most units in active warehouses."""
    stock = stock_by_product(stock_in_active_warehouses(t)).select("product_id", "total_stock")
    ranked = listed_products(t).join(stock, "product_id", "inner")
    return ranked.orderBy(F.col("total_stock").desc(), F.col("product_id")).limit(k).select(
        "product_id", "product_name", "price", "category_name", F.col("total_stock").cast(T.LongType())
    )


MOST_STOCKED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name,
       CAST(SUM(ws.stock_quantity) AS BIGINT) AS total_stock
FROM product p JOIN category c ON c.category_id = p.category_id
JOIN warehouse_stock ws ON ws.product_id = p.product_id
JOIN warehouse w ON w.warehouse_id = ws.warehouse_id AND w.is_active
WHERE p.is_active
GROUP BY p.product_id, p.product_name, p.price, c.category_name
ORDER BY total_stock DESC, p.product_id LIMIT 12
"""


# -- catalog search -----------------------------------------------------------

SORTS = {
    "price_asc": lambda: [F.col("price").asc(), F.col("product_id")],
    "price_desc": lambda: [F.col("price").desc(), F.col("product_id")],
    "name_asc": lambda: [F.lower("product_name").asc(), F.col("product_id")],
    "name_desc": lambda: [F.lower("product_name").desc(), F.col("product_id")],
    "category_asc": lambda: [F.lower("category_name").asc(), F.col("product_id")],
    "category_desc": lambda: [F.lower("category_name").desc(), F.col("product_id")],
}


def _newest() -> list[Column]:
    return [F.col("product_id").desc()]


def sort_order(sort: str | None, allowed=("price_asc", "price_desc", "name_asc", "name_desc")):
    """The display order for a sort name; anything else means newest first."""
    if sort in allowed and sort in SORTS:
        return SORTS[sort]()
    return _newest()


def filtered_listing(t: StoreTables, category=None, search: str | None = None) -> DataFrame:
    """Listed products in the category (None or 0: all) matching the term in
    name or brand; the term is trimmed, and empty means no term."""
    df = listed_products(t)
    if category not in (None, 0, "0", ""):
        df = df.filter(F.col("category_id") == F.lit(int(category)))
    term = normalize_term(search, trim=True)
    return df.filter(any_contains_ci([F.col("product_name"), F.col("brand")], term))


def catalog_search(t: StoreTables, category=None, search: str | None = None,
                   sort: str | None = "newest", fanout: bool = True) -> DataFrame:
    """The catalog listing with its stock and order counts.

    The storefront joins stock rows and order lines before grouping, so both
    counts are inflated by the other side's row count.  That effect is
    reproduced from two per-product aggregates, never from the row product:
    stock = units × max(L, 1) and orders = L × max(S, 1) for S stock rows
    and L order lines.  ``fanout=False`` gives the true values.
    """
    stock = stock_by_product(t.warehouse_stock)
    lines = units_by_product(t).select("product_id", "line_count")
    df = filtered_listing(t, category, search).join(stock, "product_id", "left").join(
        lines, "product_id", "left")
    units = F.coalesce(F.col("total_stock"), F.lit(0))
    nl = F.coalesce(F.col("line_count"), F.lit(0))
    ns = F.coalesce(F.col("stock_rows"), F.lit(0))
    if fanout:
        stock_q = units * F.greatest(nl, F.lit(1))
        orders_q = nl * F.greatest(ns, F.lit(1))
    else:
        stock_q, orders_q = units, nl
    return df.select(
        "product_id", "product_name", "brand", "price", "category_id", "category_name",
        stock_q.cast(T.LongType()).alias("stock_quantity"),
        orders_q.cast(T.LongType()).alias("order_count"),
    ).orderBy(*sort_order(sort))


CATALOG_SEARCH_SQL = """
SELECT p.product_id, p.product_name, p.brand, p.price, p.category_id, c.category_name,
       CAST(COALESCE(SUM(ws.stock_quantity), 0) AS BIGINT) AS stock_quantity,
       CAST(COUNT(ol.order_line_id) AS BIGINT) AS order_count
FROM product p JOIN category c ON c.category_id = p.category_id
LEFT JOIN warehouse_stock ws ON ws.product_id = p.product_id
LEFT JOIN order_line ol ON ol.product_id = p.product_id
WHERE p.is_active
GROUP BY p.product_id, p.product_name, p.brand, p.price, p.category_id, c.category_name
"""


def catalog_badges(t: StoreTables, category=None, search: str | None = None,
                   sort: str | None = "newest") -> DataFrame:
    """catalog_search rows with the storefront badge.

    The first six rows in the sort order get the sort's badge when the sort is
    exactly price_desc, price_asc or newest; every other row with orders gets
    most_ordered.  The six are found with a top-k and broadcast back, so no
    unpartitioned window runs over the listing.
    """
    rows = catalog_search(t, category, search, sort)
    badge = {"price_desc": "highest_price", "price_asc": "lowest_price", "newest": "newest"}.get(sort)
    most = F.when(F.col("order_count") > 0, F.lit("most_ordered"))
    if badge is None:
        feature = most
        out = rows.withColumn("feature_type", feature)
    else:
        first6 = rows.orderBy(*sort_order(sort)).limit(6).select(
            "product_id", F.lit(True).alias("_first"))
        out = rows.join(F.broadcast(first6), "product_id", "left").withColumn(
            "feature_type", F.when(F.col("_first"), F.lit(badge)).otherwise(most))
    return out.select("product_id", "product_name", "price", "category_name", "stock_quantity",
                      "order_count", "feature_type").orderBy(*sort_order(sort))


def product_details(t: StoreTables, ids=None) -> DataFrame:
    """Each listed product with its category name and units in active warehouses."""
    stock = stock_by_product(stock_in_active_warehouses(t)).select("product_id", "total_stock")
    df = ids_filter(listed_products(t), "product_id", ids)
    return df.join(stock, "product_id", "left").select(
        "product_id", "product_name", "product_description", "brand", "price", "photo",
        "category_name", F.coalesce(F.col("total_stock"), F.lit(0)).cast(T.LongType()).alias("total_stock"),
    )


PRODUCT_DETAILS_SQL = """
SELECT p.product_id, p.product_name, p.product_description, p.brand, p.price, p.photo, c.category_name,
       CAST(COALESCE((SELECT SUM(ws.stock_quantity) FROM warehouse_stock ws
                      JOIN warehouse w ON w.warehouse_id = ws.warehouse_id AND w.is_active
                      WHERE ws.product_id = p.product_id), 0) AS BIGINT) AS total_stock
FROM product p JOIN category c ON c.category_id = p.category_id WHERE p.is_active
"""


def product_suppliers(t: StoreTables, ids=None) -> DataFrame:
    """The active suppliers of each product, one row per link."""
    links = ids_filter(t.wholesaler_product, "product_id", ids)
    sup = t.wholesaler.filter(F.col("is_active")).select("wholesaler_id", "wholesaler_name")
    return links.join(sup, "wholesaler_id", "inner").select("product_id", "wholesaler_id", "wholesaler_name")


PRODUCT_SUPPLIERS_SQL = """
SELECT wp.product_id, wp.wholesaler_id, w.wholesaler_name
FROM wholesaler_product wp JOIN wholesaler w ON w.wholesaler_id = wp.wholesaler_id AND w.is_active
"""


def product_supplier_listing(t: StoreTables, category=None, search: str | None = None,
                             sort: str | None = "newest") -> DataFrame:
    """Admin product list with all supplier names joined in name order.

    Names are sorted ignoring case, joined by ", " in full, and NULL when a
    product has no supplier; archived suppliers are included.
    """
    names = t.wholesaler_product.join(
        t.wholesaler.select("wholesaler_id", "wholesaler_name"), "wholesaler_id", "inner"
    ).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.lower("wholesaler_name").alias("k"), F.col("wholesaler_name").alias("n"),
            F.col("wholesaler_id").alias("i")))).alias("_names")
    ).select("product_id", F.array_join(F.transform("_names", lambda x: x["n"]), ", ").alias("supplier_names"))
    allowed = ("price_asc", "price_desc", "name_asc", "name_desc", "category_asc", "category_desc")
    return filtered_listing(t, category, search).join(names, "product_id", "left").select(
        "product_id", "product_name", "brand", "price", "category_name", "supplier_names"
    ).orderBy(*sort_order(sort, allowed))


PRODUCT_SUPPLIER_LISTING_SQL = """
SELECT p.product_id, p.product_name, p.brand, p.price, c.category_name,
       (SELECT string_agg(w.wholesaler_name, ', ' ORDER BY lower(w.wholesaler_name), w.wholesaler_name, w.wholesaler_id)
        FROM wholesaler_product wp JOIN wholesaler w ON w.wholesaler_id = wp.wholesaler_id
        WHERE wp.product_id = p.product_id) AS supplier_names
FROM product p JOIN category c ON c.category_id = p.category_id WHERE p.is_active
"""


def product_picklist(t: StoreTables, active_only: bool = True) -> DataFrame:
    """Id, name and brand for pick lists, by name ignoring case."""
    df = t.product
    if active_only:
        df = df.filter(F.col("is_active"))
    return df.select("product_id", "product_name", "brand").orderBy(
        F.lower("product_name"), F.col("product_id"))


PRODUCT_PICKLIST_SQL = """
SELECT product_id, product_name, brand FROM product WHERE is_active
"""


def category_search(t: StoreTables, search: str | None = None, active_only: bool = True) -> DataFrame:
    """Categories whose name or description contains the term; the menu without one."""
    df = t.category
    if active_only:
        df = df.filter(F.col("is_active"))
    term = normalize_term(search, trim=True)
    df = df.filter(any_contains_ci([F.col("category_name"), F.col("category_description")], term))
    return df.select("category_id", "category_name", "category_description", "is_active").orderBy(
        F.lower("category_name"), F.col("category_id"))


CATEGORY_SEARCH_SQL = """
SELECT category_id, category_name, category_description, is_active FROM category WHERE is_active
"""


CATALOG_BADGES_SQL = """
WITH base AS (
  SELECT p.product_id, p.product_name, p.price, c.category_name,
         CAST(COALESCE(SUM(ws.stock_quantity), 0) AS BIGINT) AS stock_quantity,
         CAST(COUNT(ol.order_line_id) AS BIGINT) AS order_count
  FROM product p JOIN category c ON c.category_id = p.category_id
  LEFT JOIN warehouse_stock ws ON ws.product_id = p.product_id
  LEFT JOIN order_line ol ON ol.product_id = p.product_id
  WHERE p.is_active
  GROUP BY p.product_id, p.product_name, p.price, c.category_name),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY product_id DESC) AS rn FROM base)
SELECT product_id, product_name, price, category_name, stock_quantity, order_count,
       CASE WHEN rn <= 6 THEN 'newest' WHEN order_count > 0 THEN 'most_ordered' END AS feature_type
FROM ranked
"""


CATALOG_TRUE_COUNTS_SQL = """
SELECT p.product_id, p.product_name, p.brand, p.price, p.category_id, c.category_name,
       CAST(COALESCE((SELECT SUM(ws.stock_quantity) FROM warehouse_stock ws WHERE ws.product_id = p.product_id), 0)
            AS BIGINT) AS stock_quantity,
       CAST((SELECT COUNT(*) FROM order_line ol WHERE ol.product_id = p.product_id) AS BIGINT) AS order_count
FROM product p JOIN category c ON c.category_id = p.category_id WHERE p.is_active
"""
