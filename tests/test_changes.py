"""Change operators on small hand-built batches (all rows made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

from bazaar.operators import accounts, masterdata
from bazaar.sources.tables import FORM_FIELDS, SCHEMAS, StoreTables

TS = dt.datetime(2026, 9, 1)


def form(**fields):
    return tuple(fields.get(f) for f in FORM_FIELDS)


def log(spark, rows):
    data = [(rid, TS, TS, 1, person, action, target, prod, f) for rid, person, action, target, prod, f in rows]
    return spark.createDataFrame(data, SCHEMAS["request_log"])


def test_set_stock_zero_is_final(spark):
    stock = spark.createDataFrame([(1, 1, 10), (1, 2, 4)], SCHEMAS["warehouse_stock"])
    rows = [(1, 9, "set_stock", 1, 1, form(stock_quantity="0")),
            (2, 9, "set_stock", 1, 1, form(stock_quantity="5")),
            (3, 9, "set_stock", 1, 3, form(stock_quantity="5")),
            (4, 9, "set_stock", 1, 2, form(stock_quantity="-1")),
            (5, 9, "set_stock", 1, 2, form(stock_quantity="7"))]
    t = StoreTables(spark, frames={"warehouse_stock": stock, "request_log": log(spark, rows)})
    ch = masterdata.set_stock(t)
    assert {(r.warehouse_id, r.product_id): r.stock_quantity for r in ch.tables["warehouse_stock"].collect()} == {(1, 2): 7}
    assert {(r.product_id, r.stock_quantity) for r in ch.report.collect()} == {(1, None), (2, 7)}
    assert {r.request_id: r.reason for r in ch.rejects.collect()} == {4: "bad_quantity"}


def test_add_stock_creates_and_adds(spark):
    stock = spark.createDataFrame([(1, 1, 10)], SCHEMAS["warehouse_stock"])
    wh = spark.createDataFrame([(1, "A", "s", "Norvale", True)], SCHEMAS["warehouse"])
    prod = spark.createDataFrame([(p, "n", None, "b", Decimal("1.00"), None, 1, TS, True) for p in (1, 2)],
                                 SCHEMAS["product"])
    rows = [(1, 9, "add_stock", 1, 1, form(stock_quantity=" 5")),
            (2, 9, "add_stock", 1, 2, form(stock_quantity="3")),
            (3, 9, "add_stock", 1, 2, form(stock_quantity="0")),
            (4, 9, "add_stock", 1, 2, form(stock_quantity="two")),
            (5, 9, "add_stock", 2, 2, form(stock_quantity="1")),
            (6, 9, "add_stock", 1, None, form(stock_quantity="1"))]
    t = StoreTables(spark, frames={"warehouse_stock": stock, "warehouse": wh, "product": prod,
                                   "request_log": log(spark, rows)})
    ch = masterdata.add_stock(t)
    assert {(r.warehouse_id, r.product_id): r.stock_quantity for r in ch.report.collect()} == {(1, 1): 15, (1, 2): 3}
    assert {r.request_id: r.reason for r in ch.rejects.collect()} == {
        3: "bad_quantity", 4: "bad_quantity", 5: "unknown_target", 6: "missing_field"}


def test_archive_product_blocked_only_by_active_warehouses(spark):
    wh = spark.createDataFrame([(1, "A", "s", "Norvale", False), (2, "B", "s", "Norvale", True)], SCHEMAS["warehouse"])
    stock = spark.createDataFrame([(1, 1, 10), (2, 2, 3)], SCHEMAS["warehouse_stock"])
    prod = spark.createDataFrame([(p, "n", None, "b", Decimal("1.00"), None, 1, TS, True) for p in (1, 2)],
                                 SCHEMAS["product"])
    rows = [(1, 9, "archive_product", 1, None, form()), (2, 9, "archive_product", 2, None, form()),
            (3, 9, "archive_product", 5, None, form())]
    t = StoreTables(spark, frames={"warehouse": wh, "warehouse_stock": stock, "product": prod,
                                   "request_log": log(spark, rows)})
    ch = masterdata.archive_products(t)
    got = {r.request_id: (r.applied, r.reason, r.blocking_count) for r in ch.report.collect()}
    assert got == {1: (True, None, None), 2: (False, "has_stock", 3), 3: (False, "unknown_product", None)}
    assert {r.product_id: r.is_active for r in ch.tables["product"].collect()} == {1: False, 2: True}


def test_restore_category_restores_all_products(spark):
    cat = spark.createDataFrame([(1, "Toys", None, False)], SCHEMAS["category"])
    prod = spark.createDataFrame([(p, "n", None, "b", Decimal("1.00"), None, 1, TS, False) for p in (1, 2)],
                                 SCHEMAS["product"])
    rows = [(1, 9, "restore_category", 1, None, form()), (2, 9, "restore_category", 1, None, form())]
    t = StoreTables(spark, frames={"category": cat, "product": prod, "request_log": log(spark, rows)})
    ch = masterdata.restore_categories(t)
    assert {r.request_id: r.products_restored for r in ch.report.collect()} == {1: 2, 2: 0}
    assert all(r.is_active for r in ch.tables["product"].collect())
    assert all(r.is_active for r in ch.tables["category"].collect())


def test_category_names_claimed_in_order(spark):
    cat = spark.createDataFrame([(1, "Toys", None, True), (2, "Books", None, True)], SCHEMAS["category"])
    rows = [(1, 9, "add_category", None, None, form(name="toys")),
            (2, 9, "add_category", None, None, form(name="Games")),
            (3, 9, "add_category", None, None, form(name="GAMES")),
            (4, 9, "add_category", None, None, form(name=" Games")),
            (5, 9, "add_category", None, None, form(name="")),
            (6, 9, "update_category", 1, None, form(name="Puzzles")),
            (7, 9, "update_category", 2, None, form(name="puzzles")),
            (8, 9, "update_category", 1, None, form(name="TOYS")),
            (9, 9, "update_category", 2, None, form(name="Toys")),
            (10, 9, "update_category", 3, None, form(name="X"))]
    t = StoreTables(spark, frames={"category": cat, "request_log": log(spark, rows)})
    add = {r.request_id: r.reason for r in masterdata.add_categories(t).report.collect()}
    assert add == {1: "name_taken", 2: None, 3: "name_taken", 4: None, 5: "missing_field"}
    upd = masterdata.update_categories(t)
    got = {r.request_id: r.reason for r in upd.report.collect()}
    assert got == {6: None, 7: "name_taken", 8: None, 9: "name_taken", 10: "unknown_category"}
    assert {r.category_id: r.category_name for r in upd.tables["category"].collect()} == {1: "TOYS", 2: "Books"}


def test_register_users_email_clash(spark):
    person = spark.createDataFrame([(1, "A", "B", "Taken@x.org", "customer", None, True, None, TS, False)],
                                   SCHEMAS["person"])
    good = dict(first_name="Ann", last_name="Lee", password="Str0ng!pw", confirm_password="Str0ng!pw")
    rows = [(1, None, "signup", None, None, form(email="taken@X.org", **good)),
            (2, None, "signup", None, None, form(email="new@x.org", **good)),
            (3, None, "signup", None, None, form(email="NEW@x.org", **good)),
            (4, 9, "add_user", None, None, form(email="boss@x.org", role="owner", **good)),
            (5, 9, "add_user", None, None, form(email="staff@x.org", role="staff", **good)),
            (6, None, "signup", None, None, form(email="a b@x.org", **good)),
            (7, None, "signup", None, None, form(email="weak@x.org", first_name="A", last_name="B",
                                                 password="weakpass", confirm_password="weakpass"))]
    t = StoreTables(spark, frames={"person": person, "request_log": log(spark, rows)})
    ch = accounts.register_users(t, dt.date(2026, 11, 1))
    got = {r.request_id: (r.reason, r.role) for r in ch.report.collect()}
    assert got == {1: ("email_taken", None), 2: (None, "customer"), 3: ("email_taken", None),
                   4: ("bad_role", None), 5: (None, "staff"), 6: ("bad_email", None), 7: ("weak_password", None)}
    ids = [r.new_person_id for r in ch.report.collect() if r.new_person_id is not None]
    assert len(set(ids)) == len(ids) and min(ids) > 1
    assert ch.tables["person"].count() == 3


def test_profile_email_claims(spark):
    person = spark.createDataFrame([(i, "F", "L", f"p{i}@x.org", "customer", None, True, None, TS, True)
                                    for i in (1, 2, 3)], SCHEMAS["person"])
    rows = [(1, 1, "update_profile", None, None, form(email="P2@x.org")),
            (2, 1, "update_profile", None, None, form(email="new@x.org", first_name="Neo")),
            (3, 2, "update_profile", None, None, form(email="new@x.org", profile_picture="u/2.jpg")),
            (4, 3, "update_profile", None, None, form(password="short", confirm_password="short")),
            (5, 9, "update_profile", None, None, form(first_name="Ghost"))]
    t = StoreTables(spark, frames={"person": person, "request_log": log(spark, rows)})
    ch = accounts.update_profiles(t)
    assert {r.request_id: r.reason for r in ch.rejects.collect()} == {
        1: "email_taken", 3: "email_taken", 4: "weak_password", 5: "unknown_person"}
    got = {r.person_id: (r.first_name, r.email, r.profile_picture) for r in ch.report.collect()}
    assert got == {1: ("Neo", "new@x.org", None), 2: ("F", "p2@x.org", "u/2.jpg")}


def test_profile_emails_match_one_at_a_time(spark):
    """Random edits over few emails, so that freed ones are taken again."""
    rng = random.Random(11)
    emails = {i: f"p{i % 6}@x.org" for i in range(8)}
    person = spark.createDataFrame([(i, "F", "L", e.title(), "customer", None, True, None, TS, True)
                                    for i, e in emails.items()], SCHEMAS["person"])
    rows, expected = [], {}
    for rid in range(80):
        who, email, bad = rng.randrange(9), f"p{rng.randrange(9)}@x.org", rng.random() < 0.2
        fields = {"password": "short", "confirm_password": "short"} if bad else {}
        rows.append((rid, who, "update_profile", None, None, form(email=email, **fields)))
        if who not in emails:
            expected[rid] = "unknown_person"
        elif any(e == email and p != who for p, e in emails.items()):
            expected[rid] = "email_taken"
        elif bad:
            expected[rid] = "weak_password"
        else:
            emails[who] = email
    ch = accounts.update_profiles(StoreTables(spark, frames={"person": person, "request_log": log(spark, rows)}))
    assert {r.request_id: r.reason for r in ch.rejects.collect()} == expected
    assert {r.person_id: r.email.lower() for r in ch.tables["person"].collect()} == emails
    assert len(set(expected.values())) == 3


def reasons(change):
    return {r.request_id: r.reason for r in change.report.collect()}


def test_products_are_added_and_edited(spark):
    cat = spark.createDataFrame([(1, "C", None, False)], SCHEMAS["category"])
    prod = spark.createDataFrame([(p, "old", "d", "b", Decimal("1.00"), "old.jpg", 1, TS, True) for p in (1, 2)],
                                 SCHEMAS["product"])
    new = {"name": "N", "brand": "B", "price": " 1.005e1 ", "category_id": "1"}
    rows = [(1, 9, "add_product", None, None, form(**new)),
            (2, 9, "add_product", None, None, form(**new | {"brand": ""})),
            (3, 9, "add_product", None, None, form(**new | {"price": "12,50"})),
            (4, 9, "add_product", None, None, form(**new | {"category_id": "7"})),
            (5, 9, "update_product", 1, None, form(**new | {"photo": "new.jpg"})),
            (6, 9, "update_product", 1, None, form(price="3", category_id="7", photo="")),
            (7, 9, "update_product", 1, None, form(**new | {"price": "two"})),
            (8, 9, "update_product", 5, None, form(**new))]
    t = StoreTables(spark, frames={"category": cat, "product": prod, "request_log": log(spark, rows)})
    added = masterdata.add_products(t, dt.date(2026, 11, 1))
    assert reasons(added) == {1: None, 2: "missing_field", 3: "bad_number", 4: "unknown_category"}
    row = added.tables["product"].filter("product_id > 2").first()
    assert (row.price, row.created_at, row.is_active) == (Decimal("10.05"), dt.datetime(2026, 11, 1), True)
    edited = masterdata.update_products(t)
    assert {r.request_id: r.reason for r in edited.rejects.collect()} == {7: "bad_number", 8: "unknown_product"}
    assert [tuple(r) for r in edited.report.collect()] == [(1, None, None, None, Decimal("3.00"), 7, "new.jpg")]
    assert edited.tables["product"].filter("product_name = 'old'").count() == 1


def test_warehouses_are_added_and_edited(spark):
    wh = spark.createDataFrame([(1, "North", "s", "Norvale", True), (2, "South", "s", "Norvale", False)],
                               SCHEMAS["warehouse"])
    place = {"street_address": "s", "city": "Norvale"}
    rows = [(1, 9, "add_warehouse", None, None, form(name="NORTH", **place)),
            (2, 9, "add_warehouse", None, None, form(name="south", **place)),
            (3, 9, "add_warehouse", None, None, form(name="South", **place)),
            (4, 9, "add_warehouse", None, None, form(name="East", street_address="s", city="norvale")),
            (5, 9, "add_warehouse", None, None, form(name="East", city="Norvale")),
            (6, 9, "update_warehouse", 1, None, form(name="SOUTH", **place)),
            (7, 9, "update_warehouse", 1, None, form(name="north", street_address="t", city="Elsewhere")),
            (8, 9, "update_warehouse", 2, None, form(name="x", street_address="t")),
            (9, 9, "update_warehouse", 3, None, form(name="x", **place))]
    t = StoreTables(spark, frames={"warehouse": wh, "request_log": log(spark, rows)})
    assert reasons(masterdata.add_warehouses(t)) == {
        1: "name_taken", 2: None, 3: "name_taken", 4: "bad_city", 5: "missing_field"}
    edited = masterdata.update_warehouses(t)
    assert reasons(edited) == {6: "name_taken", 7: None, 8: "missing_field", 9: "unknown_warehouse"}
    assert {(r.warehouse_id, r.location_name, r.city) for r in edited.tables["warehouse"].collect()} == {
        (1, "north", "Elsewhere"), (2, "South", "Norvale")}


def test_suppliers_are_added_and_edited(spark):
    sup = spark.createDataFrame([(1, "Acme", None, None, True), (2, "Old", None, None, False)], SCHEMAS["wholesaler"])
    rows = [(1, 9, "add_supplier", None, None, form(name="OLD")),
            (2, 9, "add_supplier", None, None, form(name="New", phone_number="n/a")),
            (3, 9, "add_supplier", None, None, form(name="new")),
            (4, 9, "add_supplier", None, None, form(name="")),
            (5, 9, "update_supplier", 1, None, form(name="acme", phone_number="1")),
            (6, 9, "update_supplier", 1, None, form(name="old")),
            (7, 9, "update_supplier", 2, None, form()),
            (8, 9, "update_supplier", 3, None, form(name="x"))]
    t = StoreTables(spark, frames={"wholesaler": sup, "request_log": log(spark, rows)})
    assert reasons(masterdata.add_suppliers(t)) == {1: "name_taken", 2: None, 3: "name_taken", 4: "missing_field"}
    edited = masterdata.update_suppliers(t)
    assert reasons(edited) == {5: None, 6: "name_taken", 7: "missing_field", 8: "unknown_supplier"}
    assert {(r.wholesaler_id, r.wholesaler_name, r.phone_number) for r in edited.tables["wholesaler"].collect()} == {
        (1, "acme", "1"), (2, "Old", None)}
