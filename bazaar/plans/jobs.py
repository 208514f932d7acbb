"""Runnable jobs: one function per store query, each taking ``(spark, root)``.

``root`` is the folder holding the store tables as ``<table>.parquet``.  A job
reads the tables it needs through a lazy ``StoreTables`` bundle, applies its
operator with the store's default parameters, and returns the result as a
DataFrame without running it.  Jobs that change tables also publish the new
tables as a snapshot under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from bazaar.operators import accounts, cart, catalog, checkout, directory, masterdata, orders, planning, reports, restock, timeseries
from bazaar.sources.snapshot import read_snapshot_table, write_snapshot
from bazaar.sources.tables import StoreTables

# The reporting day used when a job is run without one: the day after the
# last order day the store's current data covers.
DEFAULT_AS_OF = dt.date(2026, 11, 1)


def tables(spark: SparkSession, root: str) -> StoreTables:
    return StoreTables(spark, root)


# -- reports -----------------------------------------------------------------

def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales value per category at current prices, zero for unsold ones."""
    return reports.category_sales(tables(spark, root))


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active customers, staff, products, categories, warehouses, suppliers; all orders."""
    return reports.entity_counts(tables(spark, root))


def recognized_sales(spark: SparkSession, root: str) -> DataFrame:
    """Recognized sales over active products."""
    return reports.recognized_sales(tables(spark, root))


def product_units_sold(spark: SparkSession, root: str) -> DataFrame:
    """Price and units sold of every product."""
    return reports.product_units_sold(tables(spark, root))


def tiered_profit(spark: SparkSession, root: str) -> DataFrame:
    """Estimated profit from units sold and the price tiers' margins."""
    return reports.tiered_profit(tables(spark, root))


def sellable_stock_units(spark: SparkSession, root: str) -> DataFrame:
    """Units of active products in active warehouses."""
    return reports.sellable_stock_units(tables(spark, root))


def total_stock_units(spark: SparkSession, root: str) -> DataFrame:
    """Units in active warehouses, any product."""
    return reports.total_stock_units(tables(spark, root))


def total_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Value of the units in active warehouses."""
    return reports.total_stock_value(tables(spark, root))


def distinct_order_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Exact count of distinct delivery addresses."""
    return reports.distinct_order_addresses(tables(spark, root))


def distinct_order_addresses_approx(spark: SparkSession, root: str) -> DataFrame:
    """One-pass estimate of distinct delivery addresses."""
    return reports.distinct_order_addresses_approx(tables(spark, root))


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    """The five latest orders with buyer and item total."""
    return reports.recent_orders(tables(spark, root))


def recent_customers(spark: SparkSession, root: str) -> DataFrame:
    """The five newest customer accounts."""
    return reports.recent_customers(tables(spark, root))


def order_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status, four rows, zero-filled."""
    return reports.order_status_breakdown(tables(spark, root))


def role_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """People per role."""
    return reports.role_breakdown(tables(spark, root))


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the most units sold."""
    return reports.best_sellers(tables(spark, root))


def stock_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Units held per warehouse."""
    return reports.stock_by_warehouse(tables(spark, root))


# -- catalog -------------------------------------------------------------------

def highest_priced_products(spark: SparkSession, root: str) -> DataFrame:
    """The three most expensive listed products."""
    return catalog.highest_priced_products(tables(spark, root))


def lowest_priced_products(spark: SparkSession, root: str) -> DataFrame:
    """The three cheapest listed products."""
    return catalog.lowest_priced_products(tables(spark, root))


def newest_products(spark: SparkSession, root: str) -> DataFrame:
    """The twelve listed products with the highest ids."""
    return catalog.newest_products(tables(spark, root))


def most_ordered_products(spark: SparkSession, root: str) -> DataFrame:
    """The eight listed products on the most order lines."""
    return catalog.most_ordered_products(tables(spark, root))


def featured_products(spark: SparkSession, root: str) -> DataFrame:
    """The storefront's featured strip of eight slots."""
    return catalog.featured_products(tables(spark, root))


def most_stocked_products(spark: SparkSession, root: str) -> DataFrame:
    """The twelve listed products with the most units in active warehouses."""
    return catalog.most_stocked_products(tables(spark, root))


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog listing, newest first, with its stock and order counts."""
    return catalog.catalog_search(tables(spark, root))


def catalog_badges(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog listing with storefront badges."""
    return catalog.catalog_badges(tables(spark, root))


def product_details(spark: SparkSession, root: str) -> DataFrame:
    """Every listed product with category and units in active warehouses."""
    return catalog.product_details(tables(spark, root))


def product_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Active suppliers of every product."""
    return catalog.product_suppliers(tables(spark, root))


def product_supplier_listing(spark: SparkSession, root: str) -> DataFrame:
    """Admin product list with supplier names."""
    return catalog.product_supplier_listing(tables(spark, root))


def product_picklist(spark: SparkSession, root: str) -> DataFrame:
    """Active products for stocking pick lists."""
    return catalog.product_picklist(tables(spark, root), active_only=True)


def category_search(spark: SparkSession, root: str) -> DataFrame:
    """The category menu (active categories, no term)."""
    return catalog.category_search(tables(spark, root))


# -- time series ---------------------------------------------------------------

def monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders per dashboard month slot."""
    return timeseries.monthly_orders(tables(spark, root), DEFAULT_AS_OF)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Recognized sales per dashboard month slot."""
    return timeseries.monthly_sales(tables(spark, root), DEFAULT_AS_OF)


def monthly_units(spark: SparkSession, root: str) -> DataFrame:
    """Units of active products per dashboard month slot."""
    return timeseries.monthly_units(tables(spark, root), DEFAULT_AS_OF)


def cumulative_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products created by the end of each month slot."""
    return timeseries.cumulative_products(tables(spark, root), DEFAULT_AS_OF)


def stock_backcast(spark: SparkSession, root: str) -> DataFrame:
    """Estimated sellable stock per month slot."""
    return timeseries.stock_backcast(tables(spark, root), DEFAULT_AS_OF)


def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day over the last 31 days."""
    return timeseries.daily_orders(tables(spark, root), DEFAULT_AS_OF)


def daily_registrations(spark: SparkSession, root: str) -> DataFrame:
    """New accounts per day over the last 31 days."""
    return timeseries.daily_registrations(tables(spark, root), DEFAULT_AS_OF)


# -- orders --------------------------------------------------------------------

# The viewer whose order headers the default job shows: the store's first
# account.
DEFAULT_VIEWER = 1


def publish(spark: SparkSession, name: str, new_tables: dict[str, DataFrame],
            report: DataFrame, report_name: str = "changes") -> DataFrame:
    """Write the changed tables and the report as one snapshot; return the
    report read back from it, so the caller's result no longer depends on
    the lineage that built it."""
    target = write_snapshot(spark, {**new_tables, report_name: report}, name=name)
    return read_snapshot_table(spark, target, report_name)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every order with address, active-product subtotal, units and total."""
    return orders.order_history(tables(spark, root))


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Order headers as the store's first account may see them."""
    return orders.order_headers(tables(spark, root), DEFAULT_VIEWER)


def order_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines and totals of every order."""
    return orders.order_invoices(tables(spark, root))


def order_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Expected dates and shipped/delivered flags of every order."""
    return orders.order_tracking(tables(spark, root))


def advance_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Advance order statuses by age; publish the new order and line tables."""
    change = orders.advance_order_status(tables(spark, root), DEFAULT_AS_OF)
    return publish(spark, "advance-order-status",
                   {"shop_order": change.shop_order, "order_line": change.order_line}, change.report)


def reconcile_line_states(spark: SparkSession, root: str) -> DataFrame:
    """Align line states with shipped and delivered orders; publish the lines."""
    change = orders.reconcile_line_states(tables(spark, root))
    return publish(spark, "reconcile-line-states", {"order_line": change.order_line}, change.report)


def refresh_order_status(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled order job; publishes the new order and line tables."""
    change = orders.refresh_order_status(tables(spark, root), DEFAULT_AS_OF)
    return publish(spark, "refresh-order-status",
                   {"shop_order": change.shop_order, "order_line": change.order_line}, change.report)


def order_search(spark: SparkSession, root: str) -> DataFrame:
    """Admin order search without filters: all orders of active people."""
    return orders.order_search(tables(spark, root), DEFAULT_AS_OF)


# -- directory searches --------------------------------------------------------

def user_search(spark: SparkSession, root: str) -> DataFrame:
    """All active people, by last then first name."""
    return directory.user_search(tables(spark, root))


def user_details(spark: SparkSession, root: str) -> DataFrame:
    """Every active person with nested addresses and orders."""
    return directory.user_details(tables(spark, root))


def warehouse_search(spark: SparkSession, root: str) -> DataFrame:
    """All active warehouses."""
    return directory.warehouse_search(tables(spark, root))


def warehouse_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows of active products in every active warehouse."""
    return directory.warehouse_inventory(tables(spark, root))


def warehouse_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Active suppliers of the products stocked in each active warehouse."""
    return directory.warehouse_suppliers(tables(spark, root))


def supplier_search(spark: SparkSession, root: str) -> DataFrame:
    """All active suppliers with their linked product counts."""
    return directory.supplier_search(tables(spark, root))


def supplier_products(spark: SparkSession, root: str) -> DataFrame:
    """Products linked to every supplier."""
    return directory.supplier_products(tables(spark, root))


def archive_search(spark: SparkSession, root: str) -> DataFrame:
    """Every archived person, product, category, supplier and warehouse."""
    return directory.archive_search(tables(spark, root))


# -- carts ---------------------------------------------------------------------

def cart_state(spark: SparkSession, root: str) -> DataFrame:
    """Current cart lines of every session, from the whole request log."""
    return cart.cart_state(tables(spark, root))


def price_carts(spark: SparkSession, root: str) -> DataFrame:
    """Current carts priced as on the cart page (active products only)."""
    return cart.price_carts(tables(spark, root), active_only=True)


def check_availability(spark: SparkSession, root: str) -> DataFrame:
    """Units needed against units available for every current cart line."""
    return cart.check_availability(tables(spark, root))


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    """Draw the current carts' demand per product from stock, largest row first."""
    return cart.allocate_stock(tables(spark, root))


def validate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment checks of every checkout request."""
    return cart.validate_payments(tables(spark, root), DEFAULT_AS_OF)


def payment_records(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows of the checkout requests with a valid payment part."""
    return cart.payment_records(tables(spark, root), DEFAULT_AS_OF)


def delivery_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Ship and delivery day offsets for new orders."""
    return cart.delivery_estimate(tables(spark, root))


# -- changes ---------------------------------------------------------------------

def publish_change(spark: SparkSession, name: str, change) -> DataFrame:
    """Publish a change's new tables, report and rejects; return the report."""
    extra = {"rejects": change.rejects} if change.rejects is not None else {}
    return publish(spark, name, {**change.tables, **extra}, change.report)


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    """First failed rule of every signup and add-user request."""
    return accounts.validate_signups(tables(spark, root))


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Create accounts from the log's valid signups; publish the person table."""
    return publish_change(spark, "register-users", accounts.register_users(tables(spark, root), DEFAULT_AS_OF))


def verify_emails(spark: SparkSession, root: str) -> DataFrame:
    """Verify emails by token; publish the person table."""
    return publish_change(spark, "verify-emails", accounts.verify_emails(tables(spark, root)))


def update_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Apply profile edits; publish the person table and the rejects."""
    return publish_change(spark, "update-profiles", accounts.update_profiles(tables(spark, root)))


def add_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Add requested addresses; publish the address table."""
    return publish_change(spark, "add-addresses", accounts.add_addresses(tables(spark, root)))


def add_stock(spark: SparkSession, root: str) -> DataFrame:
    """Add units to stock rows; publish the stock table and the rejects."""
    return publish_change(spark, "add-stock", masterdata.add_stock(tables(spark, root)))


def set_stock(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite stock rows; publish the stock table and the rejects."""
    return publish_change(spark, "set-stock", masterdata.set_stock(tables(spark, root)))


def remove_stock(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested stock rows; publish and return the stock table."""
    return publish_change(spark, "remove-stock", masterdata.remove_stock(tables(spark, root)))


def link_supplier_products(spark: SparkSession, root: str) -> DataFrame:
    """Insert requested supplier links; publish the link table."""
    return publish_change(spark, "link-suppliers", masterdata.link_supplier_products(tables(spark, root)))


def unlink_supplier_products(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested supplier links; publish and return the link table."""
    return publish_change(spark, "unlink-suppliers", masterdata.unlink_supplier_products(tables(spark, root)))


def add_products(spark: SparkSession, root: str) -> DataFrame:
    """Create requested products; publish the product table."""
    return publish_change(spark, "add-products", masterdata.add_products(tables(spark, root), DEFAULT_AS_OF))


def update_products(spark: SparkSession, root: str) -> DataFrame:
    """Apply product edits; publish the product table and the rejects."""
    return publish_change(spark, "update-products", masterdata.update_products(tables(spark, root)))


def add_categories(spark: SparkSession, root: str) -> DataFrame:
    """Create requested categories; publish the category table."""
    return publish_change(spark, "add-categories", masterdata.add_categories(tables(spark, root)))


def update_categories(spark: SparkSession, root: str) -> DataFrame:
    """Apply category edits; publish the category table."""
    return publish_change(spark, "update-categories", masterdata.update_categories(tables(spark, root)))


def add_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Create requested warehouses; publish the warehouse table."""
    return publish_change(spark, "add-warehouses", masterdata.add_warehouses(tables(spark, root)))


def update_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Apply warehouse edits; publish the warehouse table."""
    return publish_change(spark, "update-warehouses", masterdata.update_warehouses(tables(spark, root)))


def add_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Create requested suppliers; publish the supplier table."""
    return publish_change(spark, "add-suppliers", masterdata.add_suppliers(tables(spark, root)))


def update_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Apply supplier edits; publish the supplier table."""
    return publish_change(spark, "update-suppliers", masterdata.update_suppliers(tables(spark, root)))


def archive_products(spark: SparkSession, root: str) -> DataFrame:
    """Archive requested products without stock; publish the product table."""
    return publish_change(spark, "archive-products", masterdata.archive_products(tables(spark, root)))


def archive_categories(spark: SparkSession, root: str) -> DataFrame:
    """Archive requested categories without active products."""
    return publish_change(spark, "archive-categories", masterdata.archive_categories(tables(spark, root)))


def archive_users(spark: SparkSession, root: str) -> DataFrame:
    """Archive requested people who may be archived."""
    return publish_change(spark, "archive-users", masterdata.archive_users(tables(spark, root)))


def archive_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Archive requested empty warehouses."""
    return publish_change(spark, "archive-warehouses", masterdata.archive_warehouses(tables(spark, root)))


def archive_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Archive requested suppliers without links."""
    return publish_change(spark, "archive-suppliers", masterdata.archive_suppliers(tables(spark, root)))


def restore_entities(spark: SparkSession, root: str) -> DataFrame:
    """Reactivate requested people, products, suppliers and warehouses."""
    return publish_change(spark, "restore-entities", masterdata.restore_entities(tables(spark, root)))


def restore_categories(spark: SparkSession, root: str) -> DataFrame:
    """Reactivate requested categories and all their products."""
    return publish_change(spark, "restore-categories", masterdata.restore_categories(tables(spark, root)))


# -- checkout --------------------------------------------------------------------

def place_orders(spark: SparkSession, root: str) -> DataFrame:
    """Decide every checkout of the log; publish orders, lines, payments,
    stock and the carts left."""
    t = tables(spark, root)
    result = checkout.place_orders(t, DEFAULT_AS_OF)
    written = checkout.write_rows(t, result, DEFAULT_AS_OF)
    return publish(spark, "place-orders", {**written, "cart": result.carts, "stock_takes": result.takes},
                   result.outcomes)


def checkout_restock(spark: SparkSession, root: str) -> DataFrame:
    """Decide every checkout of the restocking log, in which stock changes between
    checkouts; publish orders, lines, payments, stock, the carts left and the refused
    stock requests."""
    t = tables(spark, root)
    t = t.replace(request_log=spark.read.parquet(f"{root}/restock_log.parquet"))
    result, refused = restock.place_orders_with_restocking(t, DEFAULT_AS_OF)
    written = checkout.write_rows(t, result, DEFAULT_AS_OF)
    return publish(spark, "checkout-restock", {
        **written, "cart": result.carts, "stock_takes": result.takes, "refused": refused}, result.outcomes)


def checkout_batch(spark: SparkSession, root: str) -> DataFrame:
    """Checkout of the whole log as one batch: each request's outcome with the
    order it created and that order's line count and units."""
    t = tables(spark, root)
    result = checkout.place_orders(t, DEFAULT_AS_OF)
    written = checkout.write_rows(t, result, DEFAULT_AS_OF)
    target = write_snapshot(spark, {**written, "cart": result.carts, "stock_takes": result.takes,
                                    "outcomes": result.outcomes}, name="checkout-batch")
    outcomes = read_snapshot_table(spark, target, "outcomes")
    new_orders = read_snapshot_table(spark, target, "shop_order")
    new_lines = read_snapshot_table(spark, target, "order_line")
    top = t.shop_order.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_mo")).withColumn("_k", F.lit(1))
    placed = outcomes.filter("accepted").withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k").select(
        "request_id", (F.col("_mo") + F.col("request_id")).alias("order_id"))
    # The tables hold all orders there ever were; those placed now have the highest ids.
    first = placed.agg(F.min("order_id")).first()[0]
    new_orders, new_lines = (df.filter(F.col("order_id") >= F.lit(first).cast("long")) for df in (new_orders, new_lines))
    placed = placed.join(new_orders.select("order_id"), "order_id", "left_semi")
    per_order = new_lines.join(placed.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("long")).alias("units"))
    return outcomes.join(placed, "request_id", "left").join(per_order, "order_id", "left").select(
        "request_id", "session_id", "accepted", "reason", "order_id",
        F.when(F.col("accepted"), F.coalesce(F.col("lines"), F.lit(0))).alias("lines"),
        F.when(F.col("accepted"), F.coalesce(F.col("units"), F.lit(0))).alias("units"))


# -- streams ---------------------------------------------------------------------

def cart_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Fold the request log as a stream into current carts (run to the end of
    the log), and return the carts the stream holds."""
    from bazaar.session import scratch_path
    from bazaar.streaming import carts as cart_stream

    out = scratch_path(spark, "cart-stream")
    cart_stream.run_cart_stream(spark, f"{root}/request_log.parquet", f"{out}/snapshots", f"{out}/checkpoint")
    return cart_stream.current_carts(spark, f"{out}/snapshots")


def checkout_stream(spark: SparkSession, root: str) -> DataFrame:
    """Checkout as a stream over the request log; the outcome of every checkout."""
    from bazaar.session import scratch_path
    from bazaar.streaming import checkout as checkout_streaming

    out = scratch_path(spark, "checkout-stream")
    checkout_streaming.run_checkout_stream(spark, root, f"{out}/batches", f"{out}/checkpoint", DEFAULT_AS_OF)
    return checkout_streaming.stream_outcomes(spark, f"{out}/batches")


# -- loading ---------------------------------------------------------------------

def load_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the twelve tables with their types, check keys and references,
    publish the valid rows as a snapshot with the quarantine, and return the
    quarantine."""
    from bazaar.sources.quarantine import check_tables

    valid, quarantine = check_tables(tables(spark, root))
    target = write_snapshot(spark, {**valid, "quarantine": quarantine}, name="store-snapshot")
    return read_snapshot_table(spark, target, "quarantine")


def best_sellers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty products by units sold."""
    return reports.best_sellers_approx(tables(spark, root))


# -- planning ---------------------------------------------------------------------

def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often bought with each product on sale."""
    return planning.bought_together(tables(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of buyers and their orders in every later month."""
    return planning.customer_retention(tables(spark, root))


def orders_at_sale_price(spark: SparkSession, root: str) -> DataFrame:
    """Order values at the prices of their day and now; writes the price history."""
    t = tables(spark, root)
    target = write_snapshot(spark, {"price_history": planning.price_history(t)}, name="price-history")
    return planning.orders_at_sale_price(t, read_snapshot_table(spark, target, "price_history"))


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """Products to reorder, the units short and who supplies them."""
    return planning.reorder_plan(tables(spark, root), DEFAULT_AS_OF)


# -- dashboards ------------------------------------------------------------------

def storefront_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All storefront home-page figures as one long table."""
    from bazaar.plans import dashboards

    return dashboards.storefront_dashboard(tables(spark, root), DEFAULT_AS_OF)


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All admin report figures as one long table."""
    from bazaar.plans import dashboards

    return dashboards.admin_dashboard(tables(spark, root), DEFAULT_AS_OF)


# -- batch changes ---------------------------------------------------------------

ACCOUNT_TABLES = ["person", "address"]
ADMIN_TABLES = ["product", "category", "warehouse", "warehouse_stock", "wholesaler", "wholesaler_product", "person"]


def apply_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the log's account requests; publish person, address and outcomes."""
    from bazaar.plans import batches

    t = tables(spark, root)
    new, outcomes = batches.apply_account_changes(t, DEFAULT_AS_OF)
    return publish(spark, "account-changes", {n: getattr(new, n) for n in ACCOUNT_TABLES},
                   batches.with_actions(t, outcomes), report_name="outcomes")


def apply_admin_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the log's admin requests; publish the changed tables and outcomes."""
    from bazaar.plans import batches

    t = tables(spark, root)
    new, outcomes = batches.apply_admin_changes(t, DEFAULT_AS_OF)
    return publish(spark, "admin-changes", {n: getattr(new, n) for n in ADMIN_TABLES},
                   batches.with_actions(t, outcomes), report_name="outcomes")


# -- corrected variants --------------------------------------------------------

def catalog_true_counts(spark: SparkSession, root: str) -> DataFrame:
    """The catalog listing with true stock units and order-line counts, not
    the storefront's inflated ones."""
    return catalog.catalog_search(tables(spark, root), fanout=False)


def monthly_orders_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Orders for the last six calendar months, each month exactly once."""
    return timeseries.monthly_orders(tables(spark, root), DEFAULT_AS_OF, calendar=True)


def delivery_estimate_recent(spark: SparkSession, root: str) -> DataFrame:
    """The delivery estimate from the ten latest completed orders only."""
    return cart.delivery_estimate(tables(spark, root), last_n=10)


def advance_order_status_keep_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """The status job that leaves cancelled orders cancelled; publishes the
    new order and line tables."""
    change = orders.advance_order_status(tables(spark, root), DEFAULT_AS_OF, skip_cancelled=True)
    return publish(spark, "advance-order-status-keep-cancelled",
                   {"shop_order": change.shop_order, "order_line": change.order_line}, change.report)
