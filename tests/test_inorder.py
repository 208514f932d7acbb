"""Admin requests of different types about the same thing, in the order they came in."""

from bazaar.operators import inorder
from bazaar.sources.tables import SCHEMAS
from test_checkout import TS, build, form


def test_requests_take_effect_in_order(spark):
    """Made-up requests: (action, target, product, quantity, applied or the reason)."""
    asked = [
        ("set_stock", 1, 1, "5", True), ("add_stock", 1, 1, "3", True),              # 8, not 5
        ("add_stock", 1, 2, "4", True), ("remove_stock", 1, 2, None, True),          # gone
        ("archive_product", 1, None, None, "has_stock"),
        ("archive_product", 2, None, None, True),
        ("archive_warehouse", 2, None, None, "has_stock"),
        ("remove_stock", 2, 3, None, True), ("archive_warehouse", 2, None, None, True),
        ("restore_product", 4, None, None, True), ("archive_product", 4, None, None, True),  # archived, not active
        ("archive_product", 3, None, None, True), ("restore_product", 3, None, None, True),  # the other way round
        ("link_supplier", 1, 1, None, True), ("archive_supplier", 1, None, None, "has_links"),
        ("link_supplier", 1, 1, None, "exists"), ("unlink_supplier", 1, 1, None, True),
        ("archive_supplier", 1, None, None, True), ("link_supplier", 1, None, None, "missing"),
        ("archive_product", None, None, None, "unknown_target"), ("archive_user", 5, None, None, "unknown_target"),
        ("archive_category", 1, None, None, "has_products"), ("add_stock", 1, 3, "x", "bad_quantity"),
    ]
    log = [(i, TS, TS, 1, 9, action, target, product, form(stock_quantity=q)) for i, (action, target, product, q, _) in enumerate(asked, 1)]
    t = build(spark, [], {1: True, 2: True, 3: True, 4: False}, {(1, 1): 2, (2, 3): 6})
    t = t.replace(
        request_log=spark.createDataFrame(log, SCHEMAS["request_log"]),
        wholesaler=spark.createDataFrame([(1, "s", None, None, True)], SCHEMAS["wholesaler"]),
        category=spark.createDataFrame([(1, "c", None, True)], SCHEMAS["category"]))
    tables, outcomes = inorder.apply_in_order(t)
    found = {r.request_id: r.reason or r.applied for r in outcomes.collect()}
    assert found == {i: wanted for i, (*_, wanted) in enumerate(asked, 1)}
    assert {tuple(r) for r in tables["warehouse_stock"].collect()} == {(1, 1, 8)}
    active = {name: {r[0]: r.is_active for r in tables[name].collect()} for name in ("product", "warehouse", "wholesaler", "category")}
    assert active == {"product": {1: True, 2: False, 3: True, 4: False}, "warehouse": {1: True, 2: False, 3: True},
                      "wholesaler": {1: False}, "category": {1: True}}
    assert tables["wholesaler_product"].count() == 0
