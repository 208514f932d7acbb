"""The storefront and admin dashboards, each computed as one job.

A dashboard is a long table of figures, ``(section, position, label, value,
detail)``: one row per number shown, with the product, order or period it
belongs to as its label.  All sections are unions of the operators' outputs,
so one action plans them together and Spark reuses the shared scans and
exchanges instead of issuing one query per figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators import catalog, reports, timeseries
from bazaar.sources.tables import StoreTables

VALUE = T.DecimalType(38, 4)


def _fig(df: DataFrame, section: str, position: Column, label: Column, value: Column,
         detail: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), position.cast(T.IntegerType()).alias("position"),
        label.cast(T.StringType()).alias("label"), value.cast(VALUE).alias("value"),
        (detail if detail is not None else F.lit(None)).cast(T.StringType()).alias("detail"))


def _counts(df: DataFrame, section: str, names: list[str]) -> DataFrame:
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("p"), F.lit(n).alias("l"), F.col(n).cast(VALUE).alias("v"))
        for i, n in enumerate(names)])).alias("x"))
    return _fig(stacked, section, F.col("x.p"), F.col("x.l"), F.col("x.v"))


def _series(df: DataFrame, section: str, value: str) -> DataFrame:
    return _fig(df, section, F.col("slot"), F.col("label"), F.col(value))


def _products(df: DataFrame, section: str, pos: Column, value: str) -> DataFrame:
    return _fig(df, section, pos, F.col("product_name"), F.col(value), F.col("product_id"))


def _rank(*order: Column) -> Column:
    """Position in a list of a few rows that an operator has already cut to its top."""
    return F.row_number().over(Window.orderBy(*order))


def _side_by_side(*rows: DataFrame) -> DataFrame:
    """Put one-row results next to each other (an equi-join on a constant)."""
    out = rows[0].withColumn("_k", F.lit(1))
    for r in rows[1:]:
        out = out.join(F.broadcast(r.withColumn("_k", F.lit(1))), "_k")
    return out.drop("_k")


def storefront_dashboard(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Featured and newest products, the menu, counts, six-month series and
    the status breakdown."""
    featured = catalog.featured_products(t)
    newest = catalog.newest_products(t, 12)
    menu = catalog.category_search(t)
    counts = reports.entity_counts(t)
    parts = [
        _fig(featured, "featured", F.col("slot") * 10 + F.col("position"), F.col("product_name"), F.col("price"),
             F.concat_ws(":", F.col("feature_type"), F.col("product_id").cast("string"))),
        _fig(newest, "newest", _rank(F.desc("product_id")), F.col("product_name"), F.col("price"), F.col("product_id")),
        _fig(menu, "menu", F.lit(0), F.col("category_name"), F.col("category_id"), None),
        _counts(counts, "counts", ["customers", "products", "categories", "warehouses", "suppliers"]),
        _series(timeseries.monthly_orders(t, as_of), "monthly_orders", "order_count"),
        _series(timeseries.monthly_units(t, as_of), "monthly_units", "units"),
        _series(timeseries.cumulative_products(t, as_of), "cumulative_products", "product_count"),
        _series(timeseries.stock_backcast(t, as_of), "stock_backcast", "stock"),
        _fig(reports.order_status_breakdown(t), "order_status", F.col("position"), F.col("order_status"),
             F.col("order_count")),
        _counts(reports.sellable_stock_units(t), "stock", ["total_units"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def admin_dashboard(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Counts, recognized sales, profit, stock totals, recent rows, monthly and
    daily series and breakdowns."""
    money = _side_by_side(reports.recognized_sales(t), reports.tiered_profit(t), reports.total_stock_units(t),
                          reports.total_stock_value(t), reports.distinct_order_addresses(t))
    recent = reports.recent_orders(t)
    customers = reports.recent_customers(t)
    parts = [
        _counts(reports.entity_counts(t), "counts",
                ["customers", "staff", "products", "categories", "warehouses", "suppliers", "orders"]),
        _counts(money, "totals", ["total_sales", "total_profit", "total_units", "total_value", "address_count"]),
        _fig(recent, "recent_orders", F.col("rank"), F.concat_ws(" ", "first_name", "last_name"),
             F.col("items_total"), F.col("order_id")),
        _fig(customers, "recent_customers", F.col("rank"), F.concat_ws(" ", "first_name", "last_name"),
             F.lit(None), F.col("person_id")),
        _series(timeseries.monthly_orders(t, as_of), "monthly_orders", "order_count"),
        _series(timeseries.monthly_sales(t, as_of), "monthly_sales", "total_sales"),
        _fig(timeseries.daily_orders(t, as_of), "daily_orders", F.datediff("day", F.lit(as_of)),
             F.col("day"), F.col("order_count")),
        _fig(timeseries.daily_registrations(t, as_of), "daily_registrations", F.datediff("day", F.lit(as_of)),
             F.col("day"), F.col("person_count")),
        _fig(reports.order_status_breakdown(t), "order_status", F.col("position"), F.col("order_status"),
             F.col("order_count")),
        _fig(reports.role_breakdown(t), "roles", F.lit(0), F.col("role"), F.col("person_count")),
        _products(reports.best_sellers(t), "best_sellers", _rank(F.desc("units_sold"), F.col("product_id")), "units_sold"),
        _fig(reports.stock_by_warehouse(t), "stock_by_warehouse", F.lit(0), F.col("location_name"),
             F.col("total_units"), F.col("warehouse_id")),
        _fig(reports.category_sales(t), "category_sales", F.lit(0), F.col("category_name"),
             F.col("total_sales"), F.col("category_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
