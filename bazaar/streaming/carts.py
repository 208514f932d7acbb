"""The cart fold as a Structured Streaming job.

Requests may arrive late, repeated and in any order: the fold keeps what it
needs to place each one by its request id.  The state of a session is its last
emptying request, the adds that count, each with its id, and the last remove of
each product.  An add that comes again replaces itself.  Once a cart is emptied
its state is dropped; the id of the emptying request stands in the rows written,
where adds that arrive even later are checked against it.

``applyInPandasWithState`` costs some milliseconds a group, far more than folding
one cart.  So a group is a block of up to ``BLOCK`` neighbouring session ids,
which share one state row.

Each micro-batch emits the counting adds of every session it touched, or one
row with a NULL product for an empty cart.  The sink writes every micro-batch
into its own folder keyed by the batch id, so a replayed batch overwrites itself
with the same rows; the current carts sum the rows of each session's latest
batch.
"""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from bazaar.operators.cart import CART_ACTIONS, EMPTYING, add_quantity
from bazaar.sources.tables import SCHEMAS

STATE_SCHEMA = ("sessions array<long>, emptied array<long>, "
                "add_sessions array<long>, add_ids array<long>, add_products array<long>, add_quantities array<long>, "
                "removed_sessions array<long>, removed_products array<long>, removed_ids array<long>")
OUTPUT_SCHEMA = "session_id long, product_id long, request_id long, quantity long, emptied long"
NEVER = -(1 << 63)
BLOCK = 256


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def request_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream, redeliveries included."""
    reader = spark.readStream.schema(SCHEMAS["request_log"])
    if _is_file(spark, path):
        # A table stored as one file: a file stream source takes folders or
        # glob patterns, so the file is named by a pattern matching only it.
        folder, name = os.path.split(path)
        path = os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


@dataclass
class _Cart:
    emptied: int = NEVER
    adds: dict[int, tuple[int, int]] = field(default_factory=dict)  # product and quantity by request id
    removed: dict[int, int] = field(default_factory=dict)           # the last remove by product

    def settle(self) -> None:
        """Forget what later requests have undone."""
        self.removed = {p: rid for p, rid in self.removed.items() if rid > self.emptied}
        self.adds = {rid: (p, q) for rid, (p, q) in self.adds.items()
                     if rid > max(self.emptied, self.removed.get(p, NEVER))}


def _columns(rows: list[tuple], width: int) -> list[list]:
    return [list(column) for column in zip(*rows, strict=True)] if rows else [[] for _ in range(width)]


def _fold_sessions(key, batches, state: GroupState):
    carts: defaultdict[int | None, _Cart] = defaultdict(_Cart)
    if state.exists:
        sessions, emptied, add_sessions, ids, products, quantities, gone_sessions, gone, gone_ids = state.get
        for session, rid in zip(sessions, emptied, strict=True):
            carts[session].emptied = rid
        for session, rid, product, q in zip(add_sessions, ids, products, quantities, strict=True):
            carts[session].adds[rid] = (product, q)
        for session, product, rid in zip(gone_sessions, gone, gone_ids, strict=True):
            carts[session].removed[product] = rid
    touched = set()
    for events in batches:
        columns = (events[c].astype(object).where(events[c].notna(), None).tolist()
                   for c in ("session_id", "request_id", "action", "product_id", "q", "accepted"))
        for session, rid, action, product, q, accepted in zip(*columns, strict=True):
            session, rid = None if session is None else int(session), int(rid)
            touched.add(session)
            cart = carts[session]
            if action == "cart_add":
                if product is not None and q is not None:
                    cart.adds[rid] = (int(product), int(q))
            elif action == "cart_remove":
                if product is not None:
                    cart.removed[int(product)] = max(rid, cart.removed.get(int(product), NEVER))
            elif action in EMPTYING or (action == "checkout" and accepted):
                cart.emptied = max(rid, cart.emptied)
    rows = []
    for session in touched:
        cart = carts[session]
        cart.settle()
        rows.extend((session, p, rid, q, cart.emptied) for rid, (p, q) in cart.adds.items())
        if not cart.adds:
            rows.append((session, None, None, None, cart.emptied))
    kept = {session: cart for session, cart in carts.items() if cart.adds or cart.removed}
    if kept:
        state.update((
            *_columns([(s, c.emptied) for s, c in kept.items()], 2),
            *_columns([(s, rid, p, q) for s, c in kept.items() for rid, (p, q) in c.adds.items()], 4),
            *_columns([(s, p, rid) for s, c in kept.items() for p, rid in c.removed.items()], 3)))
    elif state.exists:
        state.remove()
    yield pd.DataFrame({name: pd.array(column, "Int64") for name, column in zip(
        ["session_id", "product_id", "request_id", "quantity", "emptied"], _columns(rows, 5), strict=True)})


def cart_updates(requests: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Per-session cart snapshots from a stream of requests.

    ``accepted`` is an optional static table of accepted checkout request ids.
    """
    ev = requests.filter(F.col("action").isin(CART_ACTIONS)).select(
        "request_id", "session_id", "action", "product_id", add_quantity().alias("q"))
    if accepted is not None:
        ev = ev.join(accepted.select("request_id").withColumn("accepted", F.lit(True)), "request_id", "left")
        ev = ev.withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    else:
        ev = ev.withColumn("accepted", F.lit(False))
    blocks = ev.withColumn("block", F.floor(F.col("session_id") / BLOCK))
    return blocks.groupBy("block").applyInPandasWithState(
        _fold_sessions, OUTPUT_SCHEMA, STATE_SCHEMA, "update", "NoTimeout")


def run_cart_stream(spark: SparkSession, log_path: str, output: str, checkpoint: str,
                    files_per_trigger: int | None = None, accepted: DataFrame | None = None):
    """Run the fold until the log is consumed (``availableNow``); return the query."""
    updates = cart_updates(request_stream(spark, log_path, files_per_trigger), accepted)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            os.path.join(output, f"batch_id={batch_id}"))

    query = updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .outputMode("update").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_carts(spark: SparkSession, output: str) -> DataFrame:
    """The carts as the stream left them: each session's latest snapshot."""
    snaps = spark.read.schema(OUTPUT_SCHEMA + ", batch_id long").parquet(output)
    latest = snaps.groupBy("session_id").agg(F.max("batch_id").alias("batch_id"), F.max("emptied").alias("_emptied"))
    live = snaps.join(latest, ["session_id", "batch_id"], "inner").filter(F.col("request_id") > F.col("_emptied"))
    return live.groupBy("session_id", "product_id").agg(F.sum("quantity").alias("quantity"))
