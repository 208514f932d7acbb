"""The bucketed running aggregate against a plain window, with tiny buckets."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import bazaar.functions.scan as scan


@pytest.mark.parametrize("fn,descending,inclusive", [
    ("sum", False, True), ("sum", False, False), ("min", True, True), ("max", False, False)])
def test_matches_window(spark, fn, descending, inclusive):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rid, rng.choice([None, rng.randint(-5, 9)])) for rid in range(1, 120)]
    df = spark.createDataFrame(rows, "k long, rid long, v long")
    got = {r.rid: r.out for r in scan.running(df, ["k"], "rid", "v", "out", fn=fn, descending=descending,
                                               inclusive=inclusive, width=4).collect()}
    order = F.col("rid").desc() if descending else F.col("rid")
    w = Window.partitionBy("k").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    agg = {"sum": F.sum, "min": F.min, "max": F.max}[fn]
    want = {r.rid: r.out for r in df.withColumn("out", agg("v").over(w)).collect()}
    if fn == "sum":
        want = {k: (v or 0) for k, v in want.items()}
        got = {k: (v or 0) for k, v in got.items()}
    assert got == want


def test_checkout_with_tiny_buckets(spark, monkeypatch):
    import test_checkout as tc

    monkeypatch.setattr(scan, "DEFAULT_WIDTH", 3)
    rows = tc.random_log(5, n=50)
    active = {1: True, 2: True, 3: True, 4: False}
    stock = {(1, 1): 4, (2, 1): 3, (1, 2): 5, (3, 3): 2, (2, 4): 9}
    want, want_stock = tc.serial_model(rows, active, stock)
    got, got_stock = tc.run(spark, rows, active, stock)
    assert got == want and got_stock == want_stock
