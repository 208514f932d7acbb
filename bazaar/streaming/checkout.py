"""Checkout as a Structured Streaming job over the request log.

Every micro-batch of distinct requests is decided by the batch checkout
(``bazaar.operators.checkout``) against the state the earlier batches left:
the stock, the carts and the last order-line id.  The carts enter a batch as
seed adds placed before all of its requests, so a checkout sees exactly the
cart the whole log folds to at its request.

Requests may arrive late.  Then the stock and the carts that later requests were
decided on are no longer right.  The batch goes back to the last state before its
earliest request, and decides again everything that has arrived since, together with
its own requests.  The batches that it replaces stay on disk but no longer count:
each batch names the one whose state it continues, and only the line from the newest
batch back to the beginning holds.

``foreachBatch`` writes each batch's requests, outcomes, new orders, lines, payments,
stock, carts and counters as one snapshot in its own folder, published by a
marker written last.  A batch whose snapshot is already published is
skipped, so replaying a batch after a failure writes nothing new; a batch
that died before its marker is simply written again in a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.scan import running
from bazaar.operators import checkout
from bazaar.session import cut
from bazaar.sources.snapshot import has_marker, list_folders, write_snapshot
from bazaar.sources.tables import SCHEMAS, StoreTables
from bazaar.streaming.carts import request_stream

SEED_BASE = -(10 ** 15)


def _published(spark: SparkSession, output: str) -> dict[int, str]:
    """Published batch folders by batch id (the first published one wins)."""
    found: dict[int, str] = {}
    for path in list_folders(spark, output, "batch-"):
        if not has_marker(spark, path):
            continue
        bid = int(os.path.basename(path).split("-")[1])
        found.setdefault(bid, path)
    return found


def _seeds(carts: DataFrame) -> DataFrame:
    """Cart lines as add requests placed before every real request."""
    idx = running(carts.withColumn("_one", F.lit(1)), [], "session_id", "_one", "_i", tiebreak="product_id")
    form = F.struct(*[(F.col("quantity").cast(T.StringType()) if f.name == "quantity"
                       else F.lit(None).cast(T.StringType())).alias(f.name)
                      for f in SCHEMAS["request_log"]["form"].dataType.fields])
    return idx.select(
        (F.lit(SEED_BASE) + F.col("_i")).alias("request_id"),
        F.lit(None).cast(T.TimestampNTZType()).alias("received_at"),
        F.lit(None).cast(T.TimestampNTZType()).alias("ts"), "session_id",
        F.lit(None).cast(T.LongType()).alias("person_id"), F.lit("cart_add").alias("action"),
        F.lit(None).cast(T.LongType()).alias("target_id"), "product_id", form.alias("form"))


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"{name}.parquet"))


def process_batch(spark: SparkSession, base: StoreTables, batch: DataFrame, batch_id: int, output: str,
                  as_of: dt.date) -> None:
    """Decide one micro-batch, and again what its late requests may change."""
    done = _published(spark, output)
    if batch_id in done:
        return
    requests = batch.select(*[f.name for f in SCHEMAS["request_log"].fields])
    if done:  # a redelivery of what earlier batches hold changes nothing
        earlier = spark.read.parquet(*[os.path.join(path, "requests.parquet") for path in done.values()])
        requests = requests.join(earlier.select("request_id"), "request_id", "left_anti").select(*requests.columns)
    requests = cut(requests, "stream-requests")
    first, last = requests.agg(F.min("request_id"), F.max("request_id")).first()
    if first is None:
        return
    before = max((b for b in done if b < batch_id), default=None)
    while before is not None:
        state = _table(spark, done[before], "state").first()
        if state.until < first:
            break
        requests = requests.unionByName(_table(spark, done[before], "requests"))
        before, last = state.continues, max(last, state.until)
    if before is not None:
        stock, carts = (_table(spark, done[before], name) for name in ("warehouse_stock", "cart"))
        counters = _table(spark, done[before], "state").select("_ml")
    else:
        stock = base.warehouse_stock
        carts = spark.createDataFrame([], "session_id long, product_id long, quantity long")
        counters = base.order_line.agg(F.coalesce(F.max("order_line_id"), F.lit(0)).cast(T.LongType()).alias("_ml"))
    t = base.replace(request_log=requests.unionByName(_seeds(carts)), warehouse_stock=stock)
    result = checkout.place_orders(t, as_of)
    written = checkout.write_rows(t, result, as_of, new_only=True, line_base=counters)
    lines = written["order_line"]
    state = counters.unionByName(lines.select(F.col("order_line_id").alias("_ml"))).agg(
        F.max("_ml").alias("_ml")).select(
        "_ml", F.lit(last).cast(T.LongType()).alias("until"), F.lit(before).cast(T.LongType()).alias("continues"),
        F.lit(batch_id).cast(T.LongType()).alias("batch_id"))
    target = os.path.join(output, f"batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}")
    write_snapshot(spark, {
        "requests": requests, "outcomes": result.outcomes.select("request_id", "accepted", "reason"),
        "orders": written["shop_order"], "lines": lines, "payments": written["payment"],
        "warehouse_stock": result.stock, "cart": result.carts, "state": state, "stock_takes": result.takes,
    }, target=target)


def run_checkout_stream(spark: SparkSession, root: str, output: str, checkpoint: str, as_of: dt.date,
                        files_per_trigger: int | None = None, log_path: str | None = None):
    """Run the checkout stream until the log is consumed (``availableNow``).

    Redeliveries are dropped however late they come: a batch looks its requests up
    in the published ones, so the stream itself keeps no state.
    """
    base = StoreTables(spark, root)
    stream = request_stream(spark, log_path or os.path.join(root, "request_log.parquet"), files_per_trigger)
    query = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(spark, base, batch, batch_id, output, as_of)
    ).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_batches(spark: SparkSession, output: str) -> list[str]:
    """Folders of the batches that hold, newest first."""
    done = _published(spark, output)
    if not done:
        return []
    states = spark.read.parquet(*[os.path.join(path, "state.parquet") for path in done.values()])
    continues = {r.batch_id: r.continues for r in states.collect()}  # one row a batch
    found, batch = [], max(done)
    while batch is not None:
        found.append(done[batch])
        batch = continues[batch]
    return found


def stream_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """The outcome of every checkout that has arrived."""
    paths = [os.path.join(path, "outcomes.parquet") for path in current_batches(spark, output)]
    if not paths:
        return spark.createDataFrame([], "request_id long, accepted boolean, reason string")
    return spark.read.parquet(*paths)


def stream_stock(spark: SparkSession, output: str, base: StoreTables) -> DataFrame:
    """Stock after the latest published batch."""
    done = _published(spark, output)
    return _table(spark, done[max(done)], "warehouse_stock") if done else base.warehouse_stock
