"""Stock, supplier links, and archiving and restoring, applied in request order.

Requests of different types about the same thing depend on each other's order: stock
set to 5 and then raised by 3 is 8, and a product restored and then archived is
archived.  Stock rows are folded product by product.  For everything else the last
request that applies decides.

Archiving has guards: a product must have no units in active warehouses, a warehouse
none at all, a supplier no links.  They are read as they were at the request, from
running sums of all changes before it, so that emptying a warehouse and archiving it
works within one batch.  Which warehouses are active, and which products of a category
are, is read as the batch leaves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.scan import running
from bazaar.operators.changes import exists_in, outcome, reason_chain
from bazaar.operators.checkout import BEFORE_ALL, fold_stock
from bazaar.operators.restock import stock_changes
from bazaar.session import cut
from bazaar.sources.tables import StoreTables, requests

NO_LINES = "request_id long, product_id long, quantity long, accepted boolean"


def not_null(key: str) -> Column:
    """``key`` with a number that is no id in place of NULL, so that such rows meet in joins."""
    return F.coalesce(key, F.lit(BEFORE_ALL))


def sum_before(asks: DataFrame, changes: DataFrame) -> DataFrame:
    """Add to each request of ``asks`` the sum ``blocking`` of its target's changes before it.

    ``changes`` has target_id, request_id and amount.
    """
    both = asks.withColumn("_ask", F.lit(True)).unionByName(changes.select(
        "target_id", "request_id", F.col("amount").cast(T.LongType()).alias("_amount")), allowMissingColumns=True)
    both = both.withColumn("_key", not_null("target_id"))
    return running(both, ["_key"], "request_id", "_amount", "blocking", inclusive=False).filter("_ask").select(
        *asks.columns, F.coalesce("blocking", F.lit(0)).alias("blocking"))


def _changes(first: DataFrame, later: DataFrame, target: str) -> DataFrame:
    """Amounts before the batch, summed by target, and changes within it, for ``sum_before``."""
    start = first.groupBy(F.col(target).alias("target_id")).agg(F.sum("amount").alias("amount")).withColumn(
        "request_id", F.lit(BEFORE_ALL))
    return start.unionByName(later.select(F.col(target).alias("target_id"), "amount", "request_id"))


def links_in_order(t: StoreTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(links, changes, outcomes) of linking and unlinking products and suppliers.

    A pair that is linked already ``exists``; unlinking always applies.
    """
    pair = ["wholesaler_id", "product_id"]
    present = t.wholesaler_product.select(*pair).distinct()
    asked = requests(t, ["link_supplier", "unlink_supplier"]).select(
        "request_id", F.col("target_id").alias("wholesaler_id"), "product_id", (F.col("action") == "link_supplier").alias("on"))
    # The last request before decides whether the pair is linked.
    both = asked.unionByName(present.withColumn("request_id", F.lit(BEFORE_ALL)).withColumn("on", F.lit(True)))
    both = both.select("request_id", "on", *[not_null(key).alias(key) for key in pair])
    both = running(running(both, pair, "request_id", F.when(F.col("on"), F.col("request_id")), "_on", fn="max", inclusive=False),
                   pair, "request_id", F.when(~F.col("on"), F.col("request_id")), "_off", fn="max", inclusive=False)
    linked = F.col("_on").isNotNull() & (F.col("_off").isNull() | (F.col("_on") > F.col("_off")))
    both = cut(both.select("request_id", *[F.nullif(F.col(key), F.lit(BEFORE_ALL)).alias(key) for key in pair], "on",
                           linked.alias("linked")), "supplier-links")
    links = both.filter(F.col("product_id").isNotNull()).groupBy(*pair).agg(F.max_by("on", "request_id").alias("on")).filter("on").select(*pair)
    asked = both.filter(F.col("request_id") != BEFORE_ALL)
    changes = asked.filter("on != linked and product_id is not null").select(
        "wholesaler_id", "request_id", F.when(F.col("on"), F.lit(1)).otherwise(F.lit(-1)).alias("amount"))
    reason = F.when(F.col("on"), reason_chain([(F.col("product_id").isNull(), "missing"), (F.col("linked"), "exists")]))
    return links, changes, outcome(asked, reason).select("request_id", "applied", "reason")


def decided_flags(t: StoreTables, entity: str, table: DataFrame, key: str, rules: list[tuple[Column, str]],
                  asks=lambda reqs: reqs) -> DataFrame:
    """Every archive and restore request for ``entity``: request_id, target_id, active, applied, reason.

    ``asks`` adds the columns that the ``rules`` of archiving need.
    """
    found = exists_in(requests(t, [f"archive_{entity}", f"restore_{entity}"]), "target_id", table, key, "_known").select(
        "request_id", "target_id", "_known", (F.col("action") == f"restore_{entity}").alias("active"))
    reason = reason_chain([(~F.col("_known"), "unknown_target"), *((~F.col("active") & rule, name) for rule, name in rules)])
    return cut(outcome(asks(found), reason).select("request_id", "target_id", "active", "applied", "reason"), f"{entity}-flags")


def last_flag(table: DataFrame, key: str, decided: DataFrame) -> DataFrame:
    """``table`` with is_active as the last applied request leaves it."""
    last = decided.filter("applied").groupBy(F.col("target_id").alias("_key")).agg(F.max_by("active", "request_id").alias("_active"))
    return table.join(last, F.col(key) == F.col("_key"), "left").withColumn(
        "is_active", F.coalesce("_active", "is_active")).select(*table.columns)


def apply_in_order(t: StoreTables) -> tuple[dict[str, DataFrame], DataFrame]:
    """The new tables, and (request_id, applied, reason) of every request."""
    changes, refused = stock_changes(t)
    folded = cut(fold_stock(t.warehouse_stock, changes, t.spark.createDataFrame([], NO_LINES)), "stock-folded")
    first = t.warehouse_stock.withColumnRenamed("stock_quantity", "amount")
    later = folded.filter("request_id is not null")
    stocked = requests(t, ["add_stock", "set_stock", "remove_stock"]).select("request_id").join(refused, "request_id", "left")
    outcomes = [outcome(stocked, F.col("reason")).select("request_id", "applied", "reason")]

    links, link_changes, linked = links_in_order(t)
    outcomes.append(linked)

    units = F.col("blocking") > 0
    warehouses = decided_flags(t, "warehouse", t.warehouse, "warehouse_id", [(units, "has_stock")],
                               lambda r: sum_before(r, _changes(first, later, "warehouse_id")))
    warehouse = last_flag(t.warehouse, "warehouse_id", warehouses)
    open_ones = F.broadcast(warehouse.filter("is_active").select("warehouse_id"))
    products = decided_flags(t, "product", t.product, "product_id", [(units, "has_stock")], lambda r: sum_before(
        r, _changes(*(df.join(open_ones, "warehouse_id", "left_semi") for df in (first, later)), "product_id")))
    suppliers = decided_flags(t, "supplier", t.wholesaler, "wholesaler_id", [(units, "has_links")], lambda r: sum_before(
        r, _changes(t.wholesaler_product.distinct().withColumn("amount", F.lit(1)), link_changes, "wholesaler_id")))

    buyers = t.shop_order.select(F.col("person_id").alias("target_id")).distinct().withColumn("_buyer", F.lit(True))
    admins = t.person.filter("role = 'admin'").select(F.col("person_id").alias("target_id")).distinct().withColumn("_admin", F.lit(True))
    people = decided_flags(t, "user", t.person, "person_id", [(F.col("_admin"), "is_admin"), (F.col("_buyer"), "has_orders")],
                           lambda r: r.join(admins, "target_id", "left").join(buyers, "target_id", "left"))

    # Restoring a category restores its products too, but those archived later stay archived.
    revived = requests(t, ["restore_category"]).groupBy(F.col("target_id").alias("category_id")).agg(F.max("request_id").alias("request_id"))
    by_category = t.product.select("product_id", "category_id").join(revived, "category_id").select(
        "request_id", F.col("product_id").alias("target_id"), F.lit(True).alias("active"), F.lit(True).alias("applied"),
        F.lit(None).cast(T.StringType()).alias("reason"))
    product = cut(last_flag(t.product, "product_id", products.unionByName(by_category)), "products")
    selling = product.filter("is_active").groupBy(F.col("category_id").alias("target_id")).agg(F.count(F.lit(1)).alias("blocking"))
    categories = decided_flags(t, "category", t.category, "category_id", [(units, "has_products")],
                               lambda r: r.join(selling, "target_id", "left"))

    flags = [d.select("request_id", "applied", "reason") for d in (warehouses, products, suppliers, people, categories)]
    every = outcomes[0]
    for more in [*outcomes[1:], *flags]:
        every = every.unionByName(more)
    return {
        "warehouse_stock": folded.filter("request_id is null").select(
            "warehouse_id", "product_id", F.col("amount").alias("stock_quantity")),
        "wholesaler_product": links, "warehouse": warehouse, "product": product,
        "wholesaler": last_flag(t.wholesaler, "wholesaler_id", suppliers),
        "person": last_flag(t.person, "person_id", people),
        "category": last_flag(t.category, "category_id", categories),
    }, every
