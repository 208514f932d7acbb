"""Master-data changes: stock rows, supplier links, products, categories,
warehouses and suppliers, plus archiving and restoring.

Every operator reads its requests from the log (distinct request ids), checks
its rules in order, and returns a ``Change`` with the new tables and a
per-request report.  Archive guards read the tables before the batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.parse import is_blank, lenient_decimal, lenient_int
from bazaar.operators.accounts import STORE_CITIES
from bazaar.operators.changes import (
    Change,
    claim_first,
    exists_in,
    outcome,
    overwrite,
    reason_chain,
    set_flag,
    taken_by_other,
    with_new_ids,
)
from bazaar.sources.tables import StoreTables, requests


def _f(name: str):
    return F.col(f"form.{name}")


PAIR = ["warehouse_id", "product_id"]


# -- stock ---------------------------------------------------------------------

def decided_additions(t: StoreTables) -> DataFrame:
    """Every add_stock request with its amount ``_q``, applied or with a reason."""
    reqs = requests(t, ["add_stock"]).withColumn("_q", lenient_int(_f("stock_quantity")))
    reqs = exists_in(reqs, "target_id", t.warehouse, "warehouse_id", "_wh")
    reqs = exists_in(reqs, "product_id", t.product, "product_id", "_pr")
    return outcome(reqs, reason_chain([
        (F.col("product_id").isNull() | is_blank(_f("stock_quantity")), "missing_field"),
        (F.col("_q").isNull() | (F.col("_q") < 1), "bad_quantity"),
        (~F.col("_wh") | ~F.col("_pr"), "unknown_target"),
    ]))


def add_stock(t: StoreTables) -> Change:
    """Add whole quantities of at least one to stock rows, creating missing rows."""
    decided = decided_additions(t)
    added = decided.filter("applied").groupBy(F.col("target_id").alias("warehouse_id"), "product_id").agg(
        F.sum("_q").alias("_add"))
    merged = t.warehouse_stock.join(added, PAIR, "full_outer")
    new_q = (F.coalesce(F.col("stock_quantity").cast(T.LongType()), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0)))
    stock = merged.select("warehouse_id", "product_id", new_q.cast(T.LongType()).alias("stock_quantity"))
    touched = merged.filter(F.col("_add").isNotNull()).select(
        "warehouse_id", "product_id", new_q.cast(T.LongType()).alias("stock_quantity"))
    rejects = decided.filter(~F.col("applied")).select("request_id", "reason")
    return Change({"warehouse_stock": stock}, touched, rejects)


def decided_settings(t: StoreTables) -> DataFrame:
    """Every set_stock request with its amount ``_q``, applied or with a reason."""
    reqs = requests(t, ["set_stock"]).withColumn("_q", lenient_int(_f("stock_quantity")))
    return outcome(reqs, reason_chain([
        (_f("stock_quantity").isNull(), "missing_field"),
        (F.col("_q").isNull() | (F.col("_q") < 0), "bad_quantity"),
    ]))


def set_stock(t: StoreTables) -> Change:
    """Overwrite existing stock rows; 0 deletes the row for good, negative or
    non-integer quantities are refused, missing rows are not created."""
    decided = decided_settings(t)
    per_pair = decided.filter("applied").groupBy(F.col("target_id").alias("warehouse_id"), "product_id").agg(
        F.bool_or(F.col("_q") == 0).alias("_deleted"), F.max_by("_q", "request_id").alias("_last"))
    merged = t.warehouse_stock.join(per_pair, PAIR, "left")
    final = F.when(F.col("_deleted"), F.lit(None)).when(F.col("_last").isNotNull(), F.col("_last")).otherwise(
        F.col("stock_quantity"))
    stock = merged.filter(~F.coalesce(F.col("_deleted"), F.lit(False))).select(
        "warehouse_id", "product_id", final.cast(T.LongType()).alias("stock_quantity"))
    touched = merged.filter(F.col("_last").isNotNull()).select(
        "warehouse_id", "product_id", final.cast(T.LongType()).alias("stock_quantity"))
    rejects = decided.filter(~F.col("applied")).select("request_id", "reason")
    return Change({"warehouse_stock": stock}, touched, rejects)


def remove_stock(t: StoreTables) -> Change:
    """Delete the stock rows named by remove_stock requests."""
    named = requests(t, ["remove_stock"]).select(F.col("target_id").alias("warehouse_id"), "product_id")
    stock = t.warehouse_stock.join(named, PAIR, "left_anti")
    return Change({"warehouse_stock": stock}, stock)


# -- supplier links ------------------------------------------------------------

LINK = ["wholesaler_id", "product_id"]


def link_supplier_products(t: StoreTables) -> Change:
    """Insert links not yet present; existing or repeated pairs are reported.

    A request without a product is missing; one without a supplier is a pair
    like any other.
    """
    reqs = requests(t, ["link_supplier"]).select(
        "request_id", F.col("target_id").alias("wholesaler_id"), "product_id")
    present = t.wholesaler_product.select(
        F.col("wholesaler_id").alias("_w"), F.col("product_id").alias("_p")).distinct()
    same_pair = F.col("wholesaler_id").eqNullSafe(F.col("_w")) & (F.col("product_id") == F.col("_p"))
    fresh = reqs.filter(F.col("product_id").isNotNull()).join(present, same_pair, "left_anti").groupBy(*LINK).agg(
        F.min("request_id").alias("request_id")).select("request_id", F.lit(True).alias("_first"))
    decided = reqs.join(fresh, "request_id", "left").withColumn(
        "outcome", F.when(F.col("product_id").isNull(), F.lit("missing")).when(F.col("_first"), F.lit("linked"))
        .otherwise(F.lit("exists")))
    report = decided.select("request_id", "wholesaler_id", "product_id", "outcome")
    links = t.wholesaler_product.unionByName(report.filter(F.col("outcome") == "linked").select(*LINK))
    return Change({"wholesaler_product": links}, report)


def unlink_supplier_products(t: StoreTables) -> Change:
    """Delete the links named by unlink requests."""
    named = requests(t, ["unlink_supplier"]).select(F.col("target_id").alias("wholesaler_id"), "product_id")
    links = t.wholesaler_product.join(named, LINK, "left_anti").select(*LINK).distinct()
    return Change({"wholesaler_product": links}, links)


# -- products ------------------------------------------------------------------

def _parsed_product(reqs: DataFrame) -> DataFrame:
    return reqs.withColumn("_price", lenient_decimal(_f("price"))).withColumn(
        "_cat", lenient_int(_f("category_id")))


def add_products(t: StoreTables, as_of: dt.date) -> Change:
    """Create products with a name, brand, parseable price and existing category."""
    reqs = _parsed_product(requests(t, ["add_product"]))
    reqs = exists_in(reqs, "_cat", t.category, "category_id", "_catok")
    reason = reason_chain([
        (is_blank(_f("name")) | is_blank(_f("brand")) | is_blank(_f("price")) | is_blank(_f("category_id")),
         "missing_field"),
        (F.col("_price").isNull() | F.col("_cat").isNull(), "bad_number"),
        (~F.col("_catok"), "unknown_category"),
    ])
    decided = with_new_ids(outcome(reqs, reason), t.product, "product_id", "new_product_id")
    rows = decided.filter("applied").select(
        F.col("new_product_id").alias("product_id"), _f("name").alias("product_name"),
        _f("description").alias("product_description"), _f("brand").alias("brand"),
        F.col("_price").alias("price"), _f("photo").alias("photo"), F.col("_cat").alias("category_id"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast(T.TimestampNTZType()).alias("created_at"),
        F.lit(True).alias("is_active"))
    product = t.product.unionByName(rows, allowMissingColumns=True)
    report = decided.select("request_id", "applied", "reason",
                            F.when(F.col("applied"), F.col("_price")).alias("price"), "new_product_id")
    return Change({"product": product}, report)


def decided_product_edits(t: StoreTables) -> DataFrame:
    """Every product edit with its parsed price and category, applied or with a reason."""
    reqs = _parsed_product(requests(t, ["update_product"]))
    reqs = exists_in(reqs, "target_id", t.product, "product_id", "_known")
    reason = reason_chain([
        (~F.col("_known"), "unknown_product"),
        (F.col("_price").isNull() | F.col("_cat").isNull(), "bad_number"),
    ])
    return outcome(reqs, reason)


def update_products(t: StoreTables) -> Change:
    """Overwrite product fields from edit requests; the last accepted request
    wins, and the photo changes only when one is supplied."""
    decided = decided_product_edits(t)
    ok = decided.filter("applied")
    photo = F.when(~is_blank(_f("photo")), _f("photo"))
    finals = ok.groupBy(F.col("target_id").alias("product_id")).agg(
        F.max_by(F.struct(_f("name").alias("n"), _f("description").alias("d"), _f("brand").alias("b"),
                          F.col("_price").alias("p"), F.col("_cat").alias("c")), "request_id").alias("_v"),
        F.max_by(photo, F.when(photo.isNotNull(), F.col("request_id"))).alias("_photo"))
    updates = finals.select(
        "product_id", F.col("_v.n").alias("product_name"), F.col("_v.d").alias("product_description"),
        F.col("_v.b").alias("brand"), F.col("_v.p").alias("price"), F.col("_v.c").alias("category_id"),
        F.col("_photo").alias("photo"), F.col("_photo").isNull().alias("_keep_photo"))
    cols = ["product_name", "product_description", "brand", "price", "category_id", "photo"]
    product = overwrite(t.product, "product_id", updates, cols)
    report = product.join(updates.select("product_id"), "product_id", "left_semi").select("product_id", *cols)
    rejects = decided.filter(~F.col("applied")).select("request_id", "reason")
    return Change({"product": product}, report, rejects)


# -- named entities: categories, warehouses, suppliers --------------------------

def _add_named(t: StoreTables, action: str, table: DataFrame, id_col: str, name_col: str,
               extra_rules, taken_scope: DataFrame, new_id: str, build_row) -> tuple[DataFrame, DataFrame]:
    reqs = requests(t, [action])
    name = F.lower(_f("name"))
    reqs = taken_by_other(reqs, name, taken_scope, F.lower(name_col), id_col, None, "_pre")
    rule = reason_chain([(is_blank(_f("name")), "missing_field")] + extra_rules)
    reqs = reqs.withColumn("_rule", rule).withColumn("_ok", F.col("_rule").isNull() & ~F.col("_pre"))
    reqs = claim_first(reqs, name, "request_id")
    reason = F.coalesce(F.col("_rule"), F.when(~F.col("_won"), F.lit("name_taken")))
    decided = with_new_ids(outcome(reqs, reason), table, id_col, new_id)
    rows = build_row(decided.filter("applied"))
    new_table = table.unionByName(rows, allowMissingColumns=True)
    return new_table, decided.select("request_id", "applied", "reason", new_id)


def _update_named(t: StoreTables, action: str, table: DataFrame, id_col: str, name_col: str,
                  unknown: str, missing, new_values: dict) -> tuple[DataFrame, DataFrame]:
    reqs = requests(t, [action])
    reqs = exists_in(reqs, "target_id", table, id_col, "_known")
    name = F.lower(_f("name"))
    reqs = taken_by_other(reqs, name, table, F.lower(name_col), id_col, F.col("target_id"), "_pre")
    rule = reason_chain([(~F.col("_known"), unknown), (missing, "missing_field")])
    reqs = reqs.withColumn("_rule", rule).withColumn("_ok", F.col("_rule").isNull() & ~F.col("_pre"))
    reqs = claim_first(reqs, name, "target_id")
    reason = F.coalesce(F.col("_rule"), F.when(~F.col("_won"), F.lit("name_taken")))
    decided = outcome(reqs, reason)
    finals = decided.filter("applied").groupBy(F.col("target_id").alias(id_col)).agg(
        F.max_by(F.struct(*[v.alias(k) for k, v in new_values.items()]), "request_id").alias("_v"))
    updates = finals.select(id_col, *[F.col(f"_v.{k}").alias(k) for k in new_values])
    return overwrite(table, id_col, updates, list(new_values)), decided.select("request_id", "applied", "reason")


def add_categories(t: StoreTables) -> Change:
    """Create categories whose name is given and used by no category."""
    def row(d):
        return d.select(F.col("new_category_id").alias("category_id"), _f("name").alias("category_name"),
                        _f("description").alias("category_description"), F.lit(True).alias("is_active"))
    table, report = _add_named(t, "add_category", t.category, "category_id", "category_name", [],
                               t.category, "new_category_id", row)
    return Change({"category": table}, report)


def update_categories(t: StoreTables) -> Change:
    """Rename and redescribe categories; the new name must be unused by others."""
    table, report = _update_named(
        t, "update_category", t.category, "category_id", "category_name", "unknown_category",
        is_blank(_f("name")), {"category_name": _f("name"), "category_description": _f("description")})
    return Change({"category": table}, report)


def add_warehouses(t: StoreTables, cities: list[str] | None = None) -> Change:
    """Create warehouses with every field, an allowed city and a name unused
    among active warehouses."""
    cities = STORE_CITIES if cities is None else list(cities)
    rules = [
        (is_blank(_f("street_address")) | is_blank(_f("city")), "missing_field"),
        (~_f("city").isin(cities), "bad_city"),
    ]

    def row(d):
        return d.select(F.col("new_warehouse_id").alias("warehouse_id"), _f("name").alias("location_name"),
                        _f("street_address").alias("street_address"), _f("city").alias("city"),
                        F.lit(True).alias("is_active"))
    table, report = _add_named(t, "add_warehouse", t.warehouse, "warehouse_id", "location_name", rules,
                               t.warehouse.filter(F.col("is_active")), "new_warehouse_id", row)
    return Change({"warehouse": table}, report)


def update_warehouses(t: StoreTables) -> Change:
    """Edit warehouse name, street and city; the city is not checked."""
    missing = is_blank(_f("name")) | is_blank(_f("street_address")) | is_blank(_f("city"))
    table, report = _update_named(
        t, "update_warehouse", t.warehouse, "warehouse_id", "location_name", "unknown_warehouse", missing,
        {"location_name": _f("name"), "street_address": _f("street_address"), "city": _f("city")})
    return Change({"warehouse": table}, report)


def add_suppliers(t: StoreTables) -> Change:
    """Create suppliers whose name is unused by any supplier."""
    def row(d):
        return d.select(F.col("new_wholesaler_id").alias("wholesaler_id"), _f("name").alias("wholesaler_name"),
                        _f("phone_number").alias("phone_number"), _f("email").alias("email"),
                        F.lit(True).alias("is_active"))
    table, report = _add_named(t, "add_supplier", t.wholesaler, "wholesaler_id", "wholesaler_name", [],
                               t.wholesaler, "new_wholesaler_id", row)
    return Change({"wholesaler": table}, report)


def update_suppliers(t: StoreTables) -> Change:
    """Edit supplier name, phone and email; the name must be unused by others."""
    table, report = _update_named(
        t, "update_supplier", t.wholesaler, "wholesaler_id", "wholesaler_name", "unknown_supplier",
        is_blank(_f("name")),
        {"wholesaler_name": _f("name"), "phone_number": _f("phone_number"), "email": _f("email")})
    return Change({"wholesaler": table}, report)


# -- archive and restore ---------------------------------------------------------

def _archive(t: StoreTables, action: str, table: DataFrame, id_col: str, unknown: str,
             blockers: DataFrame, block_reason: str, pre_rules=None) -> tuple[DataFrame, DataFrame]:
    """Archive requested rows unless a blocking count is above zero."""
    reqs = requests(t, [action])
    reqs = exists_in(reqs, "target_id", table, id_col, "_known")
    if pre_rules is not None:
        reqs = pre_rules(reqs)
    reqs = reqs.join(blockers.withColumnRenamed(id_col, "_bid"), F.col("target_id") == F.col("_bid"), "left")
    rules = [(~F.col("_known"), unknown)]
    if "_pre_reason" in reqs.columns:
        rules.append((F.col("_pre_reason").isNotNull(), "__pre__"))
    rules.append((F.coalesce(F.col("_block"), F.lit(0)) > 0, block_reason))
    reason = reason_chain(rules)
    if "_pre_reason" in reqs.columns:
        reason = F.when(reason == "__pre__", F.col("_pre_reason")).otherwise(reason)
    decided = outcome(reqs, reason)
    report = decided.select("request_id", "applied", "reason",
                            F.when(F.col("reason") == block_reason, F.col("_block")).cast(T.LongType())
                            .alias("blocking_count"))
    archived = decided.filter("applied").select(F.col("target_id").alias(id_col))
    return set_flag(table, id_col, archived, "is_active", False), report


def archive_products(t: StoreTables) -> Change:
    """Archive products without units in active warehouses."""
    active_wh = F.broadcast(t.warehouse.filter(F.col("is_active")).select("warehouse_id"))
    blockers = t.warehouse_stock.join(active_wh, "warehouse_id", "left_semi").groupBy("product_id").agg(
        F.sum(F.col("stock_quantity").cast(T.LongType())).alias("_block"))
    table, report = _archive(t, "archive_product", t.product, "product_id", "unknown_product", blockers, "has_stock")
    return Change({"product": table}, report)


def archive_categories(t: StoreTables) -> Change:
    """Archive categories that have no active products."""
    blockers = t.product.filter(F.col("is_active")).groupBy("category_id").agg(F.count(F.lit(1)).alias("_block"))
    table, report = _archive(t, "archive_category", t.category, "category_id", "unknown_category", blockers,
                             "has_products")
    return Change({"category": table}, report)


def archive_users(t: StoreTables) -> Change:
    """Archive people who are known, not admins and own no orders."""
    blockers = t.shop_order.groupBy("person_id").agg(F.count(F.lit(1)).alias("_block"))
    admins = t.person.filter(F.col("role") == "admin").select(F.col("person_id").alias("_admin")).distinct()

    def pre(reqs):
        return reqs.join(admins, F.col("target_id") == F.col("_admin"), "left").withColumn(
            "_pre_reason", F.when(F.col("_admin").isNotNull(), F.lit("is_admin")))
    table, report = _archive(t, "archive_user", t.person, "person_id", "unknown_person", blockers, "has_orders",
                             pre_rules=pre)
    return Change({"person": table}, report)


def archive_warehouses(t: StoreTables) -> Change:
    """Archive warehouses holding no units of any product."""
    blockers = t.warehouse_stock.groupBy("warehouse_id").agg(
        F.sum(F.col("stock_quantity").cast(T.LongType())).alias("_block"))
    table, report = _archive(t, "archive_warehouse", t.warehouse, "warehouse_id", "unknown_warehouse", blockers,
                             "has_stock")
    return Change({"warehouse": table}, report)


def archive_suppliers(t: StoreTables) -> Change:
    """Archive suppliers without linked products, archived products included."""
    blockers = t.wholesaler_product.groupBy("wholesaler_id").agg(F.count(F.lit(1)).alias("_block"))
    table, report = _archive(t, "archive_supplier", t.wholesaler, "wholesaler_id", "unknown_supplier", blockers,
                             "has_links")
    return Change({"wholesaler": table}, report)


RESTORABLE = {
    "restore_user": ("person", "person", "person_id"),
    "restore_product": ("product", "product", "product_id"),
    "restore_supplier": ("supplier", "wholesaler", "wholesaler_id"),
    "restore_warehouse": ("warehouse", "warehouse", "warehouse_id"),
}


def restore_entities(t: StoreTables) -> Change:
    """Reactivate people, products, suppliers and warehouses, without guard."""
    reqs = requests(t, list(RESTORABLE))
    reports, tables = [], {}
    for action, (entity, tname, id_col) in RESTORABLE.items():
        mine = reqs.filter(F.col("action") == action)
        table = getattr(t, tname)
        mine = exists_in(mine, "target_id", table, id_col, "found")
        reports.append(mine.select("request_id", F.lit(entity).alias("entity"), "target_id", "found"))
        tables[tname] = set_flag(table, id_col, mine.filter("found").select(F.col("target_id").alias(id_col)),
                                 "is_active", True)
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return Change(tables, report)


def restore_categories(t: StoreTables) -> Change:
    """Reactivate categories and every product in them."""
    reqs = exists_in(requests(t, ["restore_category"]), "target_id", t.category, "category_id", "found")
    firsts = reqs.filter("found").groupBy("target_id").agg(F.min("request_id").alias("_first"))
    archived = t.product.filter(~F.col("is_active")).groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    report = reqs.join(firsts, "target_id", "left").join(
        archived, F.col("target_id") == F.col("category_id"), "left").select(
        "request_id", "found",
        F.when(F.col("request_id") == F.col("_first"), F.coalesce(F.col("_n"), F.lit(0)))
        .when(F.col("found"), F.lit(0)).cast(T.LongType()).alias("products_restored"))
    cats = reqs.filter("found").select(F.col("target_id").alias("category_id")).distinct()
    category = set_flag(t.category, "category_id", cats, "is_active", True)
    prods = t.product.join(cats, "category_id", "left_semi").select("product_id")
    product = set_flag(t.product, "product_id", prods, "is_active", True)
    return Change({"category": category, "product": product}, report)



# -- SQL stating the results of the deterministic change reports ----------------

def _distinct_requests(actions: str) -> str:
    return (f"(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id) AS _n FROM request_log "
            f"WHERE action IN ({actions})) WHERE _n = 1)")


REMOVE_STOCK_SQL = f"""
SELECT ws.warehouse_id, ws.product_id, ws.stock_quantity FROM warehouse_stock ws
WHERE NOT EXISTS (SELECT 1 FROM {_distinct_requests("'remove_stock'")} r
                  WHERE r.target_id = ws.warehouse_id AND r.product_id = ws.product_id)
"""

UNLINK_SUPPLIER_PRODUCTS_SQL = f"""
SELECT DISTINCT wp.wholesaler_id, wp.product_id FROM wholesaler_product wp
WHERE NOT EXISTS (SELECT 1 FROM {_distinct_requests("'unlink_supplier'")} r
                  WHERE r.target_id = wp.wholesaler_id AND r.product_id = wp.product_id)
"""

LINK_SUPPLIER_PRODUCTS_SQL = f"""
WITH r AS (SELECT request_id, target_id AS wholesaler_id, product_id FROM {_distinct_requests("'link_supplier'")}),
f AS (SELECT wholesaler_id, product_id, MIN(request_id) AS first FROM r
      WHERE product_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM wholesaler_product wp
                        WHERE wp.wholesaler_id IS NOT DISTINCT FROM r.wholesaler_id AND wp.product_id = r.product_id)
      GROUP BY 1, 2)
SELECT r.request_id, r.wholesaler_id, r.product_id,
       CASE WHEN r.product_id IS NULL THEN 'missing'
            WHEN f.first IS NOT NULL THEN 'linked' ELSE 'exists' END AS outcome
FROM r LEFT JOIN f ON f.first = r.request_id
"""

RESTORE_ENTITIES_SQL = f"""
SELECT r.request_id,
       CASE r.action WHEN 'restore_user' THEN 'person' WHEN 'restore_product' THEN 'product'
                     WHEN 'restore_supplier' THEN 'supplier' ELSE 'warehouse' END AS entity,
       r.target_id,
       CASE r.action
         WHEN 'restore_user' THEN EXISTS (SELECT 1 FROM person x WHERE x.person_id = r.target_id)
         WHEN 'restore_product' THEN EXISTS (SELECT 1 FROM product x WHERE x.product_id = r.target_id)
         WHEN 'restore_supplier' THEN EXISTS (SELECT 1 FROM wholesaler x WHERE x.wholesaler_id = r.target_id)
         ELSE EXISTS (SELECT 1 FROM warehouse x WHERE x.warehouse_id = r.target_id) END AS found
FROM {_distinct_requests("'restore_user', 'restore_product', 'restore_supplier', 'restore_warehouse'")} r
"""


def _archive_sql(action: str, table: str, key: str, unknown: str, blocked: str, count_sql: str,
                 extra: str = "") -> str:
    return f"""
WITH r AS (SELECT request_id, target_id FROM {_distinct_requests(f"'{action}'")}),
d AS (
  SELECT r.request_id, ({count_sql}) AS n,
         CASE WHEN NOT EXISTS (SELECT 1 FROM {table} x WHERE x.{key} = r.target_id) THEN '{unknown}'
              {extra}
              WHEN COALESCE(({count_sql}), 0) > 0 THEN '{blocked}' END AS reason
  FROM r)
SELECT request_id, reason IS NULL AS applied, reason,
       CAST(CASE WHEN reason = '{blocked}' THEN n END AS BIGINT) AS blocking_count
FROM d
"""


ARCHIVE_PRODUCTS_SQL = _archive_sql(
    "archive_product", "product", "product_id", "unknown_product", "has_stock",
    "SELECT SUM(ws.stock_quantity) FROM warehouse_stock ws JOIN warehouse w ON w.warehouse_id = ws.warehouse_id "
    "AND w.is_active WHERE ws.product_id = r.target_id")
ARCHIVE_CATEGORIES_SQL = _archive_sql(
    "archive_category", "category", "category_id", "unknown_category", "has_products",
    "SELECT COUNT(*) FROM product p WHERE p.is_active AND p.category_id = r.target_id")
ARCHIVE_WAREHOUSES_SQL = _archive_sql(
    "archive_warehouse", "warehouse", "warehouse_id", "unknown_warehouse", "has_stock",
    "SELECT SUM(ws.stock_quantity) FROM warehouse_stock ws WHERE ws.warehouse_id = r.target_id")
ARCHIVE_SUPPLIERS_SQL = _archive_sql(
    "archive_supplier", "wholesaler", "wholesaler_id", "unknown_supplier", "has_links",
    "SELECT COUNT(*) FROM wholesaler_product wp WHERE wp.wholesaler_id = r.target_id")
ARCHIVE_USERS_SQL = _archive_sql(
    "archive_user", "person", "person_id", "unknown_person", "has_orders",
    "SELECT COUNT(*) FROM shop_order o WHERE o.person_id = r.target_id",
    extra="WHEN EXISTS (SELECT 1 FROM person x WHERE x.person_id = r.target_id AND x.role = 'admin') THEN 'is_admin'")
