"""Directory searches: people, warehouses, suppliers and archived rows.

Search terms keep ``%`` and ``_`` as wildcards and match ignoring case.  As
in the store, people, warehouse and archive searches do not trim the term;
a NULL field never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.text import any_contains_ci, join_name, normalize_term, ordered_words_pattern
from bazaar.operators.common import ids_filter
from bazaar.sources.tables import StoreTables


def user_search(t: StoreTables, search: str | None = None, role: str | None = None) -> DataFrame:
    """Active people whose name contains the term, by last then first name."""
    first, last = F.col("first_name"), F.col("last_name")
    term = normalize_term(search, trim=False)
    df = t.person.filter(F.col("is_active"))
    if role is not None:
        df = df.filter(F.col("role") == F.lit(role))
    df = df.filter(any_contains_ci([first, last, join_name(first, last), join_name(last, first)], term))
    return df.select("person_id", "first_name", "last_name", "email", "role").orderBy(
        F.lower(last), F.lower(first), F.col("person_id"))


USER_SEARCH_SQL = """
SELECT person_id, first_name, last_name, email, role FROM person WHERE is_active
"""


def user_details(t: StoreTables, ids=None) -> DataFrame:
    """Each active person with nested lists of addresses and orders.

    Both lists are built by one grouped aggregate each (sorted arrays of
    structs) and joined to the person; empty lists replace missing ones.
    """
    people = ids_filter(t.person.filter(F.col("is_active")), "person_id", ids)
    addr_t = T.ArrayType(T.StructType([
        T.StructField("address_id", T.LongType()), T.StructField("city", T.StringType()),
        T.StructField("street_address", T.StringType())]))
    order_t = T.ArrayType(T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("order_date", T.DateType()),
        T.StructField("order_status", T.StringType())]))
    addresses = t.address.groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.struct("address_id", "city", "street_address"))).alias("addresses"))
    orders = t.shop_order.groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.struct("order_date", "order_id", "order_status")), asc=False)
        .alias("_orders"))
    orders = orders.select("person_id", F.transform(
        "_orders", lambda o: F.struct(o["order_id"].alias("order_id"), o["order_date"].alias("order_date"),
                                      o["order_status"].alias("order_status"))).alias("orders"))
    return (
        people.select("person_id", "first_name", "last_name", "email", "role")
        .join(addresses, "person_id", "left").join(orders, "person_id", "left")
        .select("person_id", "first_name", "last_name", "email", "role",
                F.coalesce(F.col("addresses"), F.array().cast(addr_t)).alias("addresses"),
                F.coalesce(F.col("orders"), F.array().cast(order_t)).alias("orders"))
    )


def warehouse_search(t: StoreTables, search: str | None = None) -> DataFrame:
    """Active warehouses whose name, street or city contains the term."""
    term = normalize_term(search, trim=False)
    df = t.warehouse.filter(F.col("is_active")).filter(any_contains_ci(
        [F.col("location_name"), F.col("street_address"), F.col("city")], term))
    return df.select("warehouse_id", "location_name", "street_address", "city").orderBy("warehouse_id")


WAREHOUSE_SEARCH_SQL = """
SELECT warehouse_id, location_name, street_address, city FROM warehouse WHERE is_active
"""


def warehouse_inventory(t: StoreTables, ids=None) -> DataFrame:
    """Stock rows of active products in active warehouses, zero rows included."""
    wh = t.bcast("warehouse").filter(F.col("is_active")).select("warehouse_id")
    stock = ids_filter(t.warehouse_stock, "warehouse_id", ids).join(wh, "warehouse_id", "left_semi")
    prods = t.product.filter(F.col("is_active")).select("product_id", "product_name", "price")
    return stock.join(prods, "product_id", "inner").select(
        "warehouse_id", "product_id", "product_name", "price", "stock_quantity"
    ).orderBy(F.lower("product_name"), "warehouse_id", "product_id")


WAREHOUSE_INVENTORY_SQL = """
SELECT ws.warehouse_id, ws.product_id, p.product_name, p.price, ws.stock_quantity
FROM warehouse_stock ws JOIN warehouse w ON w.warehouse_id = ws.warehouse_id AND w.is_active
JOIN product p ON p.product_id = ws.product_id AND p.is_active
"""


def warehouse_suppliers(t: StoreTables, ids=None) -> DataFrame:
    """Distinct active suppliers of any product stocked in each active warehouse.

    Stock rows are reduced to distinct (warehouse, product) pairs and links to
    active suppliers before the join, and the pairs are made distinct once.
    """
    wh = t.bcast("warehouse").filter(F.col("is_active")).select("warehouse_id")
    stocked = ids_filter(t.warehouse_stock, "warehouse_id", ids).join(wh, "warehouse_id", "left_semi").select(
        "warehouse_id", "product_id").distinct()
    sup = t.wholesaler.filter(F.col("is_active")).select("wholesaler_id", "wholesaler_name")
    links = t.wholesaler_product.join(sup.select("wholesaler_id"), "wholesaler_id", "left_semi")
    pairs = stocked.join(links, "product_id", "inner").select("warehouse_id", "wholesaler_id").distinct()
    return pairs.join(sup, "wholesaler_id", "inner").select("warehouse_id", "wholesaler_id", "wholesaler_name")


WAREHOUSE_SUPPLIERS_SQL = """
SELECT DISTINCT ws.warehouse_id, s.wholesaler_id, s.wholesaler_name
FROM warehouse_stock ws JOIN warehouse w ON w.warehouse_id = ws.warehouse_id AND w.is_active
JOIN wholesaler_product wp ON wp.product_id = ws.product_id
JOIN wholesaler s ON s.wholesaler_id = wp.wholesaler_id AND s.is_active
"""


def supplier_search_refused(supplier_id=None, phone: str | None = None) -> bool:
    """A non-positive or non-integer id, or letters in the phone, refuse the search."""
    if supplier_id is not None and str(supplier_id).strip() != "":
        try:
            if int(supplier_id) <= 0:
                return True
        except ValueError:
            return True
    return phone is not None and any(ch.isalpha() for ch in phone)


def supplier_search(t: StoreTables, search: str | None = None, supplier_id=None,
                    phone: str | None = None) -> DataFrame:
    """Active suppliers matching ordered words, an id and a phone fragment,
    with their number of linked products."""
    df = t.wholesaler.filter(F.col("is_active"))
    if supplier_search_refused(supplier_id, phone):
        df = df.filter(F.lit(False))
    else:
        pattern = ordered_words_pattern(search) if search else None
        if pattern is not None:
            df = df.filter(F.coalesce(F.col("wholesaler_name").ilike(pattern), F.lit(False))
                           | F.coalesce(F.col("email").ilike(pattern), F.lit(False)))
        if supplier_id is not None and str(supplier_id).strip() != "":
            df = df.filter(F.col("wholesaler_id") == F.lit(int(str(supplier_id).strip())))
        if phone:
            df = df.filter(F.coalesce(F.col("phone_number").contains(phone), F.lit(False)))
    counts = t.wholesaler_product.groupBy("wholesaler_id").agg(F.count(F.lit(1)).alias("product_count"))
    return df.join(counts, "wholesaler_id", "left").select(
        "wholesaler_id", "wholesaler_name", "phone_number", "email",
        F.coalesce(F.col("product_count"), F.lit(0)).cast(T.LongType()).alias("product_count"),
    ).orderBy("wholesaler_id")


SUPPLIER_SEARCH_SQL = """
SELECT s.wholesaler_id, s.wholesaler_name, s.phone_number, s.email,
       CAST((SELECT COUNT(*) FROM wholesaler_product wp WHERE wp.wholesaler_id = s.wholesaler_id) AS BIGINT) AS product_count
FROM wholesaler s WHERE s.is_active
"""


def supplier_products(t: StoreTables, ids=None) -> DataFrame:
    """Products linked to each supplier, any flag on either side."""
    links = ids_filter(t.wholesaler_product, "wholesaler_id", ids)
    prods = t.product.select("product_id", "product_name", "brand", "price", "is_active")
    return links.join(prods, "product_id", "inner").select(
        "wholesaler_id", "product_id", "product_name", "brand", "price", "is_active"
    ).orderBy(F.lower("product_name"), "wholesaler_id", "product_id")


SUPPLIER_PRODUCTS_SQL = """
SELECT wp.wholesaler_id, wp.product_id, p.product_name, p.brand, p.price, p.is_active
FROM wholesaler_product wp JOIN product p ON p.product_id = wp.product_id
"""


def archive_search(t: StoreTables, search: str | None = None) -> DataFrame:
    """Archived people, products, categories, suppliers and warehouses
    matching the term, as one (entity, id, label) list."""
    term = normalize_term(search, trim=False)
    archived = F.col("is_active") == F.lit(False)
    person = t.person.filter(archived).filter(any_contains_ci(
        [F.col("first_name"), F.col("last_name"), F.col("email")], term)).select(
        F.lit("person").alias("entity"), F.col("person_id").alias("id"),
        join_name(F.col("first_name"), F.col("last_name")).alias("label"))
    cats = t.bcast("category").select("category_id", F.col("category_name").alias("_cat"))
    product = t.product.filter(archived).join(cats, "category_id", "left").filter(any_contains_ci(
        [F.col("product_name"), F.col("brand"), F.col("_cat")], term)).select(
        F.lit("product").alias("entity"), F.col("product_id").alias("id"), F.col("product_name").alias("label"))
    category = t.category.filter(archived).filter(any_contains_ci(
        [F.col("category_name"), F.col("category_description")], term)).select(
        F.lit("category").alias("entity"), F.col("category_id").alias("id"), F.col("category_name").alias("label"))
    supplier = t.wholesaler.filter(archived).filter(any_contains_ci(
        [F.col("wholesaler_name"), F.col("email")], term)).select(
        F.lit("supplier").alias("entity"), F.col("wholesaler_id").alias("id"),
        F.col("wholesaler_name").alias("label"))
    warehouse = t.warehouse.filter(archived).filter(any_contains_ci(
        [F.col("location_name"), F.col("street_address"), F.col("city")], term)).select(
        F.lit("warehouse").alias("entity"), F.col("warehouse_id").alias("id"),
        F.col("location_name").alias("label"))
    return person.unionByName(product).unionByName(category).unionByName(supplier).unionByName(warehouse)


ARCHIVE_SEARCH_SQL = """
SELECT 'person' AS entity, person_id AS id, first_name || ' ' || last_name AS label FROM person WHERE NOT is_active
UNION ALL SELECT 'product', product_id, product_name FROM product WHERE NOT is_active
UNION ALL SELECT 'category', category_id, category_name FROM category WHERE NOT is_active
UNION ALL SELECT 'supplier', wholesaler_id, wholesaler_name FROM wholesaler WHERE NOT is_active
UNION ALL SELECT 'warehouse', warehouse_id, location_name FROM warehouse WHERE NOT is_active
"""
