"""Checkout between stock changes, against a one-at-a-time serial model.

Logs, carts and cards are made up for the tests.
"""

import random

import pytest

from bazaar.operators import checkout, restock
from test_checkout import AS_OF, GOOD_CARD, build, form, random_log, serial_model


def run(spark, rows, active, stock):
    t = build(spark, rows, active, stock)
    result, refused = restock.place_orders_with_restocking(t, AS_OF)
    written = checkout.write_rows(t, result, AS_OF)
    outcomes = {r.request_id: r.reason for r in result.outcomes.collect()}
    left = {(r.warehouse_id, r.product_id): r.stock_quantity for r in written["warehouse_stock"].collect()}
    return outcomes, left, written, result.takes, refused


def test_refused_then_restocked_then_accepted(spark):
    pay = form(address_id="1", **GOOD_CARD)
    rows = [(1, 1, 9, "cart_add", 1, form(quantity="5")), (2, 1, 9, "checkout", None, pay),
            (3, 8, 9, "add_stock", 1, form(stock_quantity="10"), 1), (4, 1, 9, "checkout", None, pay),
            (5, 8, 9, "add_stock", 1, form(stock_quantity="-1"), 1), (6, 8, 9, "set_stock", 1, form(stock_quantity="x"), 1)]
    got, left, written, takes, refused = run(spark, rows, {1: True}, {(1, 1): 2})
    assert got == {2: "insufficient_stock", 4: None}
    assert left == {(1, 1): 7}
    assert [tuple(r) for r in takes.collect()] == [(4, 1, 1, 5)]
    assert written["order_line"].count() == written["shop_order"].count() == written["payment"].count() == 1
    assert {tuple(r) for r in refused.collect()} == {(5, "bad_quantity"), (6, "bad_quantity")}


def test_setting_a_row_forgets_what_was_drawn_from_it(spark):
    """Which rows were drained decides what removing one of them leaves."""
    pay = form(address_id="1", **GOOD_CARD)
    rows = [(1, 1, 9, "cart_add", 1, form(quantity="3")), (2, 1, 9, "checkout", None, pay),
            (3, 2, 9, "cart_add", 1, form(quantity="5")), (4, 2, 9, "checkout", None, pay),
            (5, 8, 9, "remove_stock", 1, form(), 2),
            (6, 3, 9, "cart_add", 1, form(quantity="6")), (7, 3, 9, "checkout", None, pay)]
    rows.append((8, 8, 9, "remove_stock", 2, form(), 1))  # a product that no cart asks for
    got, left, *_ = run(spark, rows, {1: True, 2: True}, {(1, 1): 10, (2, 1): 8, (1, 2): 3})
    assert got == {2: None, 4: None, 7: None}
    assert left == {(1, 1): 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_serial_model(spark, seed):
    rng = random.Random(seed)
    rows = []
    for row in random_log(seed, 120):
        if rng.random() < 0.25:
            action = rng.choice(["add_stock", "add_stock", "set_stock", "remove_stock"])
            row = (row[0], 9, 9, action, rng.choice([1, 2, 3, 4, 5, 77]),
                   form(stock_quantity=rng.choice(["3", "6", "0", "two", None])), rng.choice([1, 2, 3, 8]))
        rows.append(row)
    active = {1: True, 2: True, 3: True, 4: False, 5: True}
    stock = {(1, 1): 4, (2, 1): 3, (1, 2): 5, (3, 3): 2, (2, 4): 9}
    want, want_stock = serial_model(rows, active, stock)
    got, left, *_ = run(spark, rows, active, stock)
    assert got == want
    assert left == want_stock


def test_agrees_with_checkout_without_stock_requests(spark):
    rows, active, stock = random_log(7), {1: True, 2: True, 3: True, 4: False}, {(1, 1): 4, (2, 2): 6}
    want, want_stock = serial_model(rows, active, stock)
    assert run(spark, rows, active, stock)[:2] == (want, want_stock)
    assert run(spark, [], active, stock)[:2] == ({}, stock)
