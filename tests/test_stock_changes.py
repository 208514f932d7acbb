"""Stock and supplier-link requests with unusual values, made up for the tests."""

import datetime as dt

from bazaar.operators import masterdata
from bazaar.sources.tables import FORM_FIELDS, SCHEMAS, StoreTables

TS = dt.datetime(2026, 9, 1)


def tables(spark, requests):
    """One warehouse and product with 5 units; requests are (id, action, target, product, quantity)."""
    rows = [(rid, TS, TS, 1, 1, action, target, product,
             tuple(q if f == "stock_quantity" else None for f in FORM_FIELDS))
            for rid, action, target, product, q in requests]
    return StoreTables(spark, frames={
        "request_log": spark.createDataFrame(rows, SCHEMAS["request_log"]),
        "warehouse": spark.createDataFrame([(1,)], "warehouse_id long"),
        "product": spark.createDataFrame([(1,)], "product_id long"),
        "warehouse_stock": spark.createDataFrame([(1, 1, 5)], SCHEMAS["warehouse_stock"]),
        "wholesaler_product": spark.createDataFrame([(1, 1)], SCHEMAS["wholesaler_product"])})


def test_stock_takes_quantities_beyond_32_bits(spark):
    t = tables(spark, [(1, "add_stock", 1, 1, "3000000000"), (2, "add_stock", 1, 1, "2")])
    change = masterdata.add_stock(t)
    assert [tuple(r) for r in change.report.collect()] == [(1, 1, 3000000007)]
    later = t.replace(**change.tables)
    assert [r.stock_quantity for r in later.warehouse_stock.collect()] == [3000000007]
    t = tables(spark, [(1, "set_stock", 1, 1, "3000000000")])
    assert [r.stock_quantity for r in masterdata.set_stock(t).tables["warehouse_stock"].collect()] == [3000000000]


def test_links_miss_only_a_product(spark):
    t = tables(spark, [(1, "link_supplier", 1, 1, None), (2, "link_supplier", None, 1, None),
                       (3, "link_supplier", None, 1, None), (4, "link_supplier", 2, None, None)])
    got = {r.request_id: r.outcome for r in masterdata.link_supplier_products(t).report.collect()}
    assert got == {1: "exists", 2: "linked", 3: "exists", 4: "missing"}
