"""Cart fold, pricing, availability, allocation and payment rules."""

import datetime as dt

import pytest

from bazaar.operators import cart
from bazaar.plans import jobs
from bazaar.sources.tables import FORM_FIELDS, SCHEMAS, StoreTables
from conftest import assert_same

CASES = [
    (jobs.cart_state, cart.CART_STATE_SQL),
    (jobs.price_carts, cart.PRICE_CARTS_SQL),
    (jobs.check_availability, cart.CHECK_AVAILABILITY_SQL),
    (jobs.allocate_stock, cart.ALLOCATE_STOCK_SQL),
    (jobs.delivery_estimate, cart.DELIVERY_ESTIMATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root01, duck01, job, sql):
    assert_same(job(spark, root01), duck01, sql)


def form(**fields):
    return tuple(fields.get(f) for f in FORM_FIELDS)


def log(spark, rows):
    """Request rows (id, session, person, action, product, form); made up for the test."""
    ts = dt.datetime(2026, 9, 1)
    data = [(rid, ts, ts, sess, person, action, None, prod, f) for rid, sess, person, action, prod, f in rows]
    return spark.createDataFrame(data, SCHEMAS["request_log"])


def test_fold_add_remove_add(spark):
    rows = [
        (1, 7, None, "cart_add", 10, form(quantity="2")),
        (2, 7, None, "cart_add", 10, form(quantity="3")),
        (3, 7, None, "cart_add", 11, form()),
        (4, 7, None, "cart_remove", 10, form()),
        (5, 7, None, "cart_add", 10, form(quantity="4")),
        (6, 7, None, "cart_add", 12, form(quantity="two")),
        (7, 7, None, "cart_add", 13, form(quantity=" ١٢ ")),
        (8, 7, None, "cart_add", 14, form(quantity="+0")),
        (8, 7, None, "cart_add", 14, form(quantity="+0")),
        (9, 8, None, "cart_add", 10, form(quantity="1")),
        (10, 8, None, "logout", None, form()),
    ]
    t = StoreTables(spark, frames={"request_log": log(spark, rows)})
    got = {(r.session_id, r.product_id): r.quantity for r in cart.cart_state(t).collect()}
    assert got == {(7, 10): 4, (7, 11): 1, (7, 13): 12, (7, 14): 0}


def test_allocation_largest_first(spark):
    stock = spark.createDataFrame([(1, 5, 10), (2, 5, 8), (3, 5, 3)], SCHEMAS["warehouse_stock"])
    demand = spark.createDataFrame([(5, 15)], "product_id long, demand long")
    takes = {r.warehouse_id: r.take for r in cart.allocate(stock, demand).collect()}
    assert takes == {1: 10, 2: 5, 3: 0}


def test_expiry_rules(spark):
    # Card data invented for the test.
    exps = ["07/01", "08/01", "08/11", "09/11", "13/05", "08/01\n"]
    rows = [(i + 1, 1, 1, "checkout", None,
             form(payment_method="Credit Card", card_number="4" * 16, cardholder_name="Test Holder",
                  expiration_date=e)) for i, e in enumerate(exps)]
    t = StoreTables(spark, frames={"request_log": log(spark, rows)})
    got = {r.request_id: r.reason for r in cart.validate_payments(t, dt.date(2001, 8, 2)).collect()}
    assert got == {1: "bad_expiry", 2: None, 3: None, 4: "bad_expiry", 5: "bad_expiry", 6: "bad_expiry"}


def test_card_and_holder_rules(spark):
    # Card data invented for the test.
    cases = [
        ("Credit Card", "١٢٣٤٥٦٧٨٩٠١٢٣٤٥٦", "Ann Lee", "12/05", None),
        ("Credit Card", "1234 5678 9012 345", "Ann Lee", "12/05", "bad_card_number"),
        ("Credit Card", "1234567890123456", "Dalia Østergaard", "12/05", "bad_holder"),
        ("Credit Card", "1234567890123456", "", "12/05", "bad_holder"),
        ("Cash on Delivery", None, None, None, None),
        ("cash", None, None, None, "bad_method"),
    ]
    rows = [(i + 1, 1, 1, "checkout", None, form(payment_method=m, card_number=c, cardholder_name=h,
                                                  expiration_date=e)) for i, (m, c, h, e, _) in enumerate(cases)]
    t = StoreTables(spark, frames={"request_log": log(spark, rows)})
    got = {r.request_id: r.reason for r in cart.validate_payments(t, dt.date(2001, 8, 2)).collect()}
    assert got == {i + 1: c[4] for i, c in enumerate(cases)}
    recs = {r.request_id: r for r in cart.payment_records(t, dt.date(2001, 8, 2)).collect()}
    assert recs[1].card_last_four_digits == "٣٤٥٦" and recs[1].payment_states == "Processing"
    assert recs[5].payment_states == "Pending" and recs[5].cardholder_name is None


def test_delivery_estimate_defaults(spark):
    t = StoreTables(spark)
    row = cart.delivery_estimate(t).first()
    assert (row.ship_days, row.delivery_days) == (2, 4)


def test_repeated_cart_requests_are_dropped_without_sorting_their_forms(spark):
    rows = [(1, 7, None, "cart_add", 10, form(quantity="2"))] * 2
    events = cart.cart_events(StoreTables(spark, frames={"request_log": log(spark, rows)}))
    assert [tuple(r) for r in events.collect()] == [(1, 7, "cart_add", 10, 2)]
    assert "SortAggregate" not in events._jdf.queryExecution().executedPlan().toString()
