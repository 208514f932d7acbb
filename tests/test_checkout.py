"""Checkout decided as Spark jobs against a one-at-a-time serial model.

The logs here are random and made up for the tests: sessions, carts, card
numbers and holders are invented.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from bazaar.operators import checkout
from bazaar.sources.tables import FORM_FIELDS, SCHEMAS, StoreTables

AS_OF = dt.date(2026, 11, 1)
TS = dt.datetime(2026, 9, 1)
GOOD_CARD = dict(payment_method="Credit Card", card_number="4" * 16, cardholder_name="Test Holder",
                 expiration_date="12/29")


def form(**fields):
    return tuple(fields.get(f) for f in FORM_FIELDS)


def parse_q(text):
    if text is None:
        return 1
    try:
        return int(text)
    except ValueError:
        return None


def change_stock(stock, action, row, amount, active):
    """One stock request in the serial model; warehouses 1 to 3 exist."""
    q = parse_q(amount or "none")
    if action == "add_stock" and q is not None and q > 0 and row[0] in (1, 2, 3) and row[1] in active:
        stock[row] = stock.get(row, 0) + q
    elif action == "set_stock" and q is not None and q > 0 and row in stock:
        stock[row] = q
    elif action == "remove_stock" or q == 0 and action == "set_stock":
        stock.pop(row, None)


def serial_model(rows, active, stock):
    """Checkout one request at a time: the behaviour the Spark jobs must match.

    A row of a stock request ends with its warehouse.
    """
    carts, outcomes = {}, {}
    stock = dict(stock)
    for rid, sess, person, action, prod, f, *warehouse in sorted(rows):
        cart = carts.setdefault(sess, {})
        fd = dict(zip(FORM_FIELDS, f))
        if action == "cart_add" and prod is not None:
            q = parse_q(fd["quantity"])
            if q is not None:
                cart[prod] = cart.get(prod, 0) + q
        elif action == "cart_remove" and prod is not None:
            cart.pop(prod, None)
        elif action in ("cart_clear", "logout"):
            carts[sess] = {}
        elif action in ("add_stock", "set_stock", "remove_stock"):
            change_stock(stock, action, (*warehouse, prod), fd["stock_quantity"], active)
        elif action == "checkout":
            known = {p: q for p, q in cart.items() if p in active}

            def avail(p):
                return sum(v for (w, pp), v in stock.items() if pp == p) if active[p] else 0
            if person is None:
                reason = "not_signed_in"
            elif not fd["address_id"]:
                reason = "missing_address"
            elif not cart:
                reason = "empty_cart"
            elif fd["payment_method"] not in ("Credit Card", "Cash on Delivery"):
                reason = "bad_method"
            elif any(q > avail(p) for p, q in known.items()):
                reason = "insufficient_stock"
            elif fd["payment_method"] == "Credit Card" and fd["card_number"] != "4" * 16:
                reason = "bad_card_number"
            else:
                reason = None
                for p, q in known.items():
                    if not active[p] or q <= 0:
                        continue
                    left = q
                    keys = sorted((k for k in stock if k[1] == p and stock[k] > 0), key=lambda k: (-stock[k], k[0]))
                    for k in keys:
                        got = min(left, stock[k])
                        stock[k] -= got
                        left -= got
                carts[sess] = {}
            outcomes[rid] = reason
    return outcomes, stock


def build(spark, rows, active, stock):
    log = spark.createDataFrame([(rid, TS, TS, s, pe, a, w[0] if w else None, p, f) for rid, s, pe, a, p, f, *w in rows],
                                SCHEMAS["request_log"])
    prod = spark.createDataFrame([(p, f"p{p}", None, "b", Decimal("1.00"), None, 1, TS, act)
                                  for p, act in active.items()], SCHEMAS["product"])
    st = spark.createDataFrame([(w, p, q) for (w, p), q in stock.items()], SCHEMAS["warehouse_stock"])
    wh = spark.createDataFrame([(w, f"w{w}", "s", "c", True) for w in (1, 2, 3)], SCHEMAS["warehouse"])
    return StoreTables(spark, frames={"request_log": log, "product": prod, "warehouse_stock": st, "warehouse": wh})


def run(spark, rows, active, stock):
    t = build(spark, rows, active, stock)
    result = checkout.place_orders(t, AS_OF)
    got = {r.request_id: r.reason for r in result.outcomes.collect()}
    written = checkout.write_rows(t, result, AS_OF)
    new_stock = {(r.warehouse_id, r.product_id): r.stock_quantity for r in written["warehouse_stock"].collect()}
    return got, new_stock


def test_competing_carts_against_one_stock(spark):
    rows, rid = [], 0
    for sess, q in [(1, "7"), (2, "5"), (3, "3")]:
        rid += 1
        rows.append((rid, sess, 9, "cart_add", 1, form(quantity=q)))
    for sess in (1, 2, 3):
        rid += 1
        rows.append((rid, sess, 9, "checkout", None, form(address_id="1", **GOOD_CARD)))
    got, _ = run(spark, rows, {1: True}, {(1, 1): 10})
    assert [got[i] for i in (4, 5, 6)] == [None, "insufficient_stock", None]


def test_serial_draining_re_sorts(spark):
    rows = [(1, 1, 9, "cart_add", 1, form(quantity="5")), (2, 1, 9, "checkout", None, form(address_id="1", **GOOD_CARD)),
            (3, 2, 9, "cart_add", 1, form(quantity="5")), (4, 2, 9, "checkout", None, form(address_id="1", **GOOD_CARD))]
    _, stock = run(spark, rows, {1: True}, {(1, 1): 10, (2, 1): 8})
    assert stock == {(1, 1): 5, (2, 1): 3}


def random_log(seed, n=60):
    rng = random.Random(seed)
    rows = []
    for rid in range(1, n + 1):
        sess = rng.randint(1, 4)
        kind = rng.random()
        if kind < 0.5:
            rows.append((rid, sess, 9, "cart_add", rng.choice([1, 2, 3, 4, 5]),
                         form(quantity=rng.choice(["1", "2", "3", "0", "-1", "two", None]))))
        elif kind < 0.6:
            rows.append((rid, sess, 9, "cart_remove", rng.choice([1, 2, 3]), form()))
        elif kind < 0.65:
            rows.append((rid, sess, 9, rng.choice(["cart_clear", "logout"]), None, form()))
        else:
            card = dict(GOOD_CARD)
            if rng.random() < 0.15:
                card["card_number"] = "123"
            if rng.random() < 0.05:
                card["payment_method"] = "Cheque"
            person = None if rng.random() < 0.05 else 9
            address = "" if rng.random() < 0.05 else "1"
            rows.append((rid, sess, person, "checkout", None, form(address_id=address, **card)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_serial_model(spark, seed):
    rows = random_log(seed)
    active = {1: True, 2: True, 3: True, 4: False}
    stock = {(1, 1): 4, (2, 1): 3, (1, 2): 5, (3, 3): 2, (2, 4): 9}
    want, want_stock = serial_model(rows, active, stock)
    got, got_stock = run(spark, rows, active, stock)
    assert got == want
    assert got_stock == want_stock


def test_a_refused_cart_frees_its_stock_for_the_next_in_line_at_once(spark, caplog):
    """Cart 1 is refused for product 2, so of the others, wanting the one unit of product 1, only the first gets it."""
    pay = form(address_id="1", **GOOD_CARD)
    rows = [(1, 1, 9, "cart_add", 2, form(quantity="1"))]
    for s in range(1, 7):
        rows += [(10 * s, s, 9, "cart_add", 1, form(quantity="1")), (10 * s + 1, s, 9, "checkout", None, pay)]
    with caplog.at_level("INFO", logger="bazaar.operators.checkout"):
        got, stock = run(spark, rows, {1: True, 2: True}, {(1, 1): 1})
    assert got == {10 * s + 1: None if s == 2 else "insufficient_stock" for s in range(1, 7)}
    assert stock == {(1, 1): 0}
    assert sum(r.getMessage().startswith("round") for r in caplog.records) <= 3


def test_only_products_that_may_run_short_are_scarce(spark):
    spans = spark.createDataFrame([(1, 5), (1, 5), (1, -3), (2, 5), (2, 6), (3, 1), (4, 1)], "product_id long, q long")
    stock = spark.createDataFrame([(1, 1, 4), (2, 1, 6), (1, 2, 10), (1, 4, 9)],
                                  "warehouse_id long, product_id long, stock_quantity int")
    changes = spark.createDataFrame([(7, 1, 1, checkout.ADD, 3), (8, 4, 1, checkout.SET, 20)], checkout.CHANGES)
    assert {r.product_id for r in checkout.scarce_products(spans, stock, changes).collect()} == {2, 3, 4}
