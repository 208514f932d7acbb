"""Streams against their batch twins, over several micro-batches and a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.operators import cart, checkout
from bazaar.sources.tables import StoreTables
from bazaar.streaming import carts as cart_stream
from bazaar.streaming import checkout as checkout_stream
from conftest import data_dir, normalize
from test_checkout import GOOD_CARD, build, form

AS_OF = dt.date(2026, 11, 1)


def shuffled_log(spark, root, pieces):
    """The request log dealt into files in no order, the first one delivered twice."""
    folder = tempfile.mkdtemp(prefix="bazaar-log-")
    log = spark.read.parquet(os.path.join(root, "request_log.parquet"))
    for i in [*range(pieces), 0]:
        log.filter(F.pmod(F.xxhash64("request_id"), F.lit(pieces)) == i).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{len(os.listdir(folder)):03d}"))
    return folder


def split_log(spark, root, pieces):
    """The request log cut by request id into files, redeliveries kept in place."""
    folder = tempfile.mkdtemp(prefix="bazaar-log-")
    log = spark.read.parquet(os.path.join(root, "request_log.parquet"))
    bounds = log.agg(F.min("request_id"), F.max("request_id")).first()
    step = (bounds[1] - bounds[0]) // pieces + 1
    for i in range(pieces):
        lo = bounds[0] + i * step
        log.filter((F.col("request_id") >= lo) & (F.col("request_id") < lo + step)).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))
    return folder


@pytest.mark.parametrize("deal", [split_log, shuffled_log])
def test_cart_stream_equals_batch_with_restart(spark, deal):
    root = data_dir("sf0.001")
    logs = deal(spark, root, 4)
    out = tempfile.mkdtemp(prefix="bazaar-cart-stream-")
    files = sorted(os.path.join(logs, d) for d in os.listdir(logs))
    staged = os.path.join(out, "in")
    os.makedirs(staged)
    # First run sees half of the files, the restart the rest.
    for f in files[:2]:
        os.symlink(f, os.path.join(staged, os.path.basename(f)))
    cart_stream.run_cart_stream(spark, staged + "/*", f"{out}/snap", f"{out}/ckpt", files_per_trigger=1)
    for f in files[2:]:
        os.symlink(f, os.path.join(staged, os.path.basename(f)))
    cart_stream.run_cart_stream(spark, staged + "/*", f"{out}/snap", f"{out}/ckpt", files_per_trigger=1)
    got = normalize(cart_stream.current_carts(spark, f"{out}/snap").collect())
    want = normalize(cart.cart_state(StoreTables(spark, root)).collect())
    assert got == want


@pytest.mark.parametrize("deal", [split_log, shuffled_log])
def test_checkout_stream_equals_batch(spark, deal):
    root = data_dir("sf0.001")
    logs = deal(spark, root, 3)
    out = tempfile.mkdtemp(prefix="bazaar-co-stream-")
    checkout_stream.run_checkout_stream(spark, root, f"{out}/batches", f"{out}/ckpt", AS_OF,
                                        files_per_trigger=1, log_path=logs + "/*")
    got = normalize(checkout_stream.stream_outcomes(spark, f"{out}/batches").collect())
    t = StoreTables(spark, root)
    batch = checkout.place_orders(t, AS_OF)
    want = normalize(batch.outcomes.select("request_id", "accepted", "reason").collect())
    assert got == want
    written = checkout.write_rows(t, batch, AS_OF)
    base = StoreTables(spark, root)
    stock_stream = normalize(checkout_stream.stream_stock(spark, f"{out}/batches", base)
                             .select("warehouse_id", "product_id", "stock_quantity").collect())
    stock_batch = normalize(written["warehouse_stock"].select("warehouse_id", "product_id", "stock_quantity").collect())
    assert stock_stream == stock_batch


def test_late_request_reopens_decisions(spark, tmp_path):
    """Two made-up carts want the last unit; the one that checked out first arrives second."""
    pay = form(address_id="1", **GOOD_CARD)
    carts = {s: [(i, s, 9, "cart_add", 1, form(quantity="1")), (i + 1, s, 9, "checkout", None, pay)] for s, i in ((1, 1), (2, 8))}
    base = build(spark, [], {1: True}, {(1, 1): 1})
    for number, session in enumerate((2, 1, 1)):  # the last batch is delivered again
        batch = build(spark, carts[session], {1: True}, {}).request_log
        checkout_stream.process_batch(spark, base, batch, min(number, 1), str(tmp_path), AS_OF)
    found = {r.request_id: r.reason for r in checkout_stream.stream_outcomes(spark, str(tmp_path)).collect()}
    assert found == {2: None, 9: "insufficient_stock"}
    assert len(list(tmp_path.glob("batch-*"))) == 2


def test_neighbouring_carts_share_a_state_row(spark, tmp_path):
    log = os.path.join(data_dir("sf0.001"), "request_log.parquet")
    query = cart_stream.run_cart_stream(spark, log, str(tmp_path / "snap"), str(tmp_path / "ckpt"))
    carts = cart_stream.current_carts(spark, str(tmp_path / "snap")).select("session_id").distinct()
    blocks = carts.select(F.floor(F.col("session_id") / 256)).distinct().count()
    states = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
    assert blocks <= states < carts.count()


def test_checkout_stream_keeps_no_request_ids_in_its_state(spark, tmp_path):
    """A made-up cart takes the last unit; its log is delivered twice, in two batches."""
    pay = form(address_id="1", **GOOD_CARD)
    t = build(spark, [(1, 1, 9, "cart_add", 1, form(quantity="1")), (2, 1, 9, "checkout", None, pay)],
              {1: True}, {(1, 1): 1})
    for name in ("product", "warehouse_stock", "shop_order", "order_line"):
        getattr(t, name).write.parquet(str(tmp_path / "store" / f"{name}.parquet"))
    for piece in ("a", "b"):
        t.request_log.coalesce(1).write.parquet(str(tmp_path / "log" / piece))
    out = str(tmp_path / "batches")
    query = checkout_stream.run_checkout_stream(spark, str(tmp_path / "store"), out, str(tmp_path / "ckpt"), AS_OF,
                                                files_per_trigger=1, log_path=str(tmp_path / "log" / "*"))
    assert all(not p["stateOperators"] for p in query.recentProgress)
    assert [tuple(r) for r in checkout_stream.stream_outcomes(spark, out).collect()] == [(2, True, None)]
    assert len(os.listdir(out)) == 1
