"""Checkout: deciding every checkout serially in request order, as Spark jobs.

Each checkout sees its session's cart as the log folds it up to that request,
where only accepted checkouts empty the cart, and the stock that all earlier
requests left.  Rules, first failing: not_signed_in, missing_address,
empty_cart, bad_method, insufficient_stock, then the card rules.

The decisions are found by assuming them and correcting them:

1. assume that every checkout whose form is valid is accepted;
2. fold the carts under that assumption;
3. go through each product's stock changes and cart lines in request order.  A line
   that finds enough takes it, unless another line of its cart was short before.  Note
   the lines that are found to fit, or not to, against the assumption;
4. correct the sessions of these lines, and repeat from 2 until there are none.

A checkout's outcome depends on earlier requests alone.  So each round settles at
least the earliest wrong line for good, and an assumption that confirms itself is
the serial result.  Mostly a few rounds do.  A round goes through the corrected
sessions and the products in their changed cart lines, no others.  Products with
stock for all that was ever put into carts cannot run short; they stay out of the
rounds, and are drawn from stock once, when all decisions are known.

Carts at checkouts are computed without pairing adds with checkouts: every
event gets the number of checkouts before it in its session (a running
count), adds are grouped by the range of checkouts they reach, and only the
groups are exploded into cart lines.  Running values use the bucketed scan of
``bazaar.functions.scan`` so a huge session does not land in one task.  A product's
history is serial by nature; it is streamed, holding one product's stock rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.parse import is_blank, lenient_int
from bazaar.functions.scan import running, running_all
from bazaar.session import cut
from bazaar.functions.validation import PAYMENT_METHODS, card_reason
from bazaar.operators.cart import EMPTYING, cart_events, delivery_estimate, fold_carts, payment_rows
from bazaar.operators.changes import reason_chain
from bazaar.sources.tables import StoreTables, requests

SHIPPING = "5.00"

log = logging.getLogger(__name__)


def _f(name: str):
    return F.col(f"form.{name}")


def checkouts(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Distinct checkout requests with the rules that need no cart or stock."""
    pre = reason_chain([
        (F.col("person_id").isNull(), "not_signed_in"),
        (is_blank(_f("address_id")), "missing_address"),
    ])
    bad_method = ~F.coalesce(_f("payment_method").isin(PAYMENT_METHODS), F.lit(False))
    card = card_reason(_f("payment_method"), _f("card_number"), _f("cardholder_name"),
                       _f("expiration_date"), F.lit(as_of))
    return requests(t, ["checkout"]).select(
        "request_id", "session_id", "person_id", "received_at", "form",
        pre.alias("_pre"), bad_method.alias("_bad_method"), card.alias("_card"),
    ).withColumn("candidate", F.col("_pre").isNull() & ~F.col("_bad_method") & F.col("_card").isNull())


def first_failure(filled: Column, short: Column) -> Column:
    """The first rule that a row of ``checkouts`` fails, given whether its cart
    has lines and whether some line is short of stock; NULL without any."""
    return F.coalesce(
        F.col("_pre"), F.when(~filled, F.lit("empty_cart")), F.when(F.col("_bad_method"), F.lit("bad_method")),
        F.when(short, F.lit("insufficient_stock")), F.col("_card"))


@dataclass
class CartIndex:
    """The part of the carts that no decision about a checkout changes."""

    spans: DataFrame       # session_id, product_id, j_lo, j_hi, q: adds by the checkouts they can reach
    slots: DataFrame       # session_id, j, request_id: every checkout, numbered within its session


def index_carts(events: DataFrame) -> CartIndex:
    """Number every checkout within its session and find which ones an add can reach.

    An add reaches from the next checkout (``j_lo``) to the last one before its
    cart is cleared or its line removed (``j_hi``), unless an accepted checkout
    empties the cart sooner.  ``q`` sums the adds of a span.
    """
    ev = cut(running_all(events, ["session_id"], "request_id", {
        "_jb": (F.col("action") == "checkout").cast(T.LongType()),
        "_emptied": F.col("action").isin(EMPTYING).cast(T.LongType())}, inclusive=False), "cart-reach")
    # Requests between two clears have the same number of clears before them; the second clear ends them.
    ends = ev.groupBy("session_id", "_emptied").agg(
        F.max(F.col("_jb") + F.when(F.col("action") == "checkout", 1).otherwise(0)).alias("_end"))
    slots = ev.filter(F.col("action") == "checkout").select(
        "session_id", (F.col("_jb") + 1).alias("j"), "request_id")
    changes = ev.filter(F.col("product_id").isNotNull() & (
        (F.col("action") == "cart_remove") | ((F.col("action") == "cart_add") & F.col("q").isNotNull())))
    removed = F.when(F.col("action") == "cart_remove", F.col("_jb"))
    changes = running(changes, ["session_id", "product_id"], "request_id", removed, "_remove", fn="min",
                      descending=True)
    adds = changes.filter(F.col("action") == "cart_add").join(ends, ["session_id", "_emptied"]).select(
        "session_id", "product_id", "q", (F.col("_jb") + 1).alias("j_lo"),
        F.least("_end", "_remove").alias("j_hi"))
    spans = adds.filter(F.col("j_lo") <= F.col("j_hi")).groupBy("session_id", "product_id", "j_lo", "j_hi").agg(
        F.sum("q").cast(T.LongType()).alias("q"))
    return CartIndex(cut(spans, "cart-spans"), slots)


def next_accepted(slots: DataFrame) -> DataFrame:
    """``slots`` with the session's next accepted checkout, itself included, in ``stop``."""
    return running(slots, ["session_id"], "request_id", F.when(F.col("accepted"), F.col("j")), "stop", fn="min",
                   descending=True)


def carts_at_checkouts(spans: DataFrame, slots: DataFrame, asked: DataFrame) -> DataFrame:
    """(session_id, request_id, product_id, quantity) of the cart lines that the checkouts ``asked`` see.

    ``slots`` has every checkout of these sessions, and ``stop`` as ``next_accepted`` gives it.
    """
    reach = spans.join(slots.select("session_id", F.col("j").alias("j_lo"), "stop"), ["session_id", "j_lo"])
    seen = reach.select("session_id", "product_id", "q", F.explode(F.sequence("j_lo", F.least("j_hi", "stop"))).alias("j"))
    return seen.join(asked.select("session_id", "j", "request_id"), ["session_id", "j"]).groupBy(
        "session_id", "request_id", "product_id").agg(F.sum("q").cast(T.LongType()).alias("quantity"))


BEFORE_ALL = -(1 << 63)
# What a row of a product's history does.
STOCK, ADD, SET, REMOVE, TAKE, ASK = range(6)
CHANGES = "request_id long, product_id long, warehouse_id long, kind int, amount long"
FOLDED = pa.schema([("product_id", pa.int64()), ("request_id", pa.int64()), ("warehouse_id", pa.int64()),
                    ("amount", pa.int64()), ("fits", pa.bool_())])
MISJUDGED = pa.schema([("session_id", pa.int64()), ("request_id", pa.int64()), ("product_id", pa.int64()),
                       ("fits", pa.bool_())])


class _StockRows:
    """One product's stock rows while its history is gone through."""

    def __init__(self):
        self.rows, self.total = {}, 0

    def change(self, kind: int, warehouse: int, amount: int) -> int:
        """Add to, set or remove a row; returns by how much the stock grew."""
        rows, old = self.rows, self.rows.get(warehouse, 0)
        if kind in (STOCK, ADD):
            rows[warehouse] = old + amount
        elif kind == REMOVE or not amount:
            rows.pop(warehouse, None)
        elif warehouse in rows:
            rows[warehouse] = amount
        grown = rows.get(warehouse, 0) - old
        self.total += grown
        return grown

    def draw(self, amount: int) -> list[tuple[int, int]]:
        """Take an amount that is there, largest row first: (warehouse, taken)."""
        rows, taken = self.rows, []
        self.total -= amount
        for w in sorted((w for w, n in rows.items() if n > 0), key=lambda w: (-rows[w], w)):
            if not amount:
                break
            got = min(amount, rows[w])
            rows[w] -= got
            amount -= got
            taken.append((w, got))
        return taken


def _fold_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through product histories, sorted by product and request.

    Gives one row per cart line (``fits``), per amount drawn from a stock row
    (``amount`` and ``fits``), per change of a stock row (by ``amount``), and per
    stock row left at the end (no request).  Holds one product's stock rows at a time.
    """
    current, stock = None, _StockRows()
    for batch in batches:
        out = []
        for product, request, kind, warehouse, amount in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if product != current:
                out.extend((current, None, w, n, None) for w, n in stock.rows.items())
                current, stock = product, _StockRows()
            if kind in (STOCK, ADD, SET, REMOVE):
                change = stock.change(kind, warehouse, amount)
                if change and kind != STOCK:
                    out.append((product, request, warehouse, change, None))
            else:
                fits = amount <= stock.total
                out.append((product, request, None, None, fits))
                if kind == TAKE and fits:
                    out.extend((product, request, w, got, True) for w, got in stock.draw(amount))
        yield _as_batch(out, FOLDED)
    yield _as_batch([(current, None, w, n, None) for w, n in stock.rows.items()], FOLDED)


def _find_misjudged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through product histories, and give the cart lines whose ``fits`` is not as assumed."""
    current, stock = None, _StockRows()
    for batch in batches:
        out = []
        for product, request, kind, warehouse, amount, session, assumed in zip(
                *(c.to_pylist() for c in batch.columns), strict=True):
            if product != current:
                current, stock = product, _StockRows()
            if kind in (STOCK, ADD, SET, REMOVE):
                stock.change(kind, warehouse, amount)
                continue
            fits = amount <= stock.total
            if fits != assumed:
                out.append((session, request, product, fits))
            if kind == TAKE and fits:
                stock.draw(amount)
        yield _as_batch(out, MISJUDGED)


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _stock_history(stock: DataFrame, changes: DataFrame) -> DataFrame:
    return stock.select(
        "product_id", F.lit(BEFORE_ALL).alias("request_id"), F.lit(STOCK).alias("kind"), "warehouse_id",
        F.col("stock_quantity").cast(T.LongType()).alias("amount")).unionByName(changes)


def _line_history(lines: DataFrame, takes: str, *more: str) -> DataFrame:
    return lines.select(
        "product_id", "request_id", F.when(F.col(takes), F.lit(TAKE)).otherwise(F.lit(ASK)).alias("kind"),
        F.lit(None).cast(T.LongType()).alias("warehouse_id"), F.col("quantity").alias("amount"), *more)


def _by_product(history: DataFrame) -> DataFrame:
    n = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return history.repartition(n, F.xxhash64("product_id")).sortWithinPartitions("product_id", "request_id")


def fold_stock(stock: DataFrame, changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Every product's history from its stock rows, stock changes and cart lines.

    ``lines`` has request_id, product_id, a positive quantity and accepted.
    """
    history = _stock_history(stock, changes).unionByName(_line_history(lines, "accepted"))
    return _by_product(history).mapInArrow(
        _fold_histories, "product_id long, request_id long, warehouse_id long, amount long, fits boolean")


def scarce_products(spans: DataFrame, stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Products (product_id) that may run short: carts were given more units than there
    are, or a stock row is set or removed."""
    wanted = spans.filter(F.col("q") > 0).groupBy("product_id").agg(F.sum("q").alias("_wanted"))
    held = stock.groupBy("product_id").agg(F.sum(F.col("stock_quantity").cast(T.LongType())).alias("_held"))
    cuts = changes.filter(F.col("kind") != ADD).select("product_id", F.lit(True).alias("_cut")).distinct()
    return wanted.join(held, "product_id", "left").join(cuts, "product_id", "left").filter(
        F.col("_cut").isNotNull() | (F.col("_wanted") > F.coalesce("_held", F.lit(0)))).select("product_id")


ASSUMED = "session_id long, request_id long, product_id long, quantity long, takes boolean, fits boolean"


def short_checkouts(spans: DataFrame, slots: DataFrame, stock: DataFrame, changes: DataFrame) -> DataFrame:
    """The valid checkouts (request_id) that find too little of some product.

    ``spans`` are of known products, ``stock`` and ``changes`` of those on sale.  See the
    module docstring for the rounds.
    """
    spark = spans.sparkSession
    scarce = cut(scarce_products(spans, stock, changes), "scarce-products")
    spans = cut(spans.join(scarce, "product_id", "left_semi"), "scarce-spans")
    sessions = spans.select("session_id").distinct()
    slots = cut(slots.join(sessions, "session_id", "left_semi"), "scarce-slots")
    held = cut(_stock_history(stock, changes).join(scarce, "product_id", "left_semi"), "scarce-stock")
    lines = spark.createDataFrame([], ASSUMED)
    wrong = spark.createDataFrame([], "session_id long, request_id long, product_id long, fits boolean")
    rounds = 0
    while True:
        rounds += 1
        before = lines.join(sessions, "session_id", "left_semi").join(
            wrong.select("request_id", "product_id", F.col("fits").alias("_found")), ["request_id", "product_id"],
            "left").select("request_id", "product_id", F.col("session_id").alias("_session"),
                           F.col("quantity").alias("_quantity"), F.col("takes").alias("_takes"),
                           F.coalesce("_found", "fits").alias("_fits"))
        short = before.filter(~F.col("_fits")).select("request_id", F.lit(True).alias("_short")).distinct()
        stops = cut(next_accepted(slots.join(sessions, "session_id", "left_semi").join(short, "request_id", "left").select(
            "session_id", "j", "request_id", "candidate",
            (F.col("candidate") & F.col("_short").isNull()).alias("accepted"))), "checkout-stops")
        # A line that asks for nothing always fits and takes nothing.
        seen = carts_at_checkouts(spans, stops, stops.filter("candidate")).filter("quantity > 0")
        fits = F.coalesce("_fits", F.lit(True))
        shorts = F.count_if(F.col("quantity").isNotNull() & ~fits).over(Window.partitionBy("request_id"))
        moved = seen.join(before, ["request_id", "product_id"], "full").select(
            F.coalesce("session_id", "_session").alias("session_id"), "request_id", "product_id", "quantity",
            (shorts == F.when(fits, 0).otherwise(1)).alias("takes"), fits.alias("fits"), "_quantity", "_takes")
        moved = cut(moved.withColumn("changed", ~(F.col("quantity").eqNullSafe(F.col("_quantity"))
                                                  & F.col("takes").eqNullSafe(F.col("_takes")))), "checkout-moved")
        products = moved.filter("changed").select("product_id").distinct()
        lines = cut(lines.join(sessions, "session_id", "left_anti").unionByName(
            moved.filter("quantity is not null").select(*lines.columns)), "checkout-lines")
        history = held.withColumns({"session_id": F.lit(None).cast("long"), "fits": F.lit(None).cast("boolean")}).unionByName(
            _line_history(lines, "takes", "session_id", "fits")).join(products, "product_id", "left_semi")
        wrong = cut(_by_product(history.select("product_id", "request_id", "kind", "warehouse_id", "amount", "session_id",
                                               "fits")).mapInArrow(_find_misjudged, wrong.schema), "checkout-misjudged")
        sessions = wrong.select("session_id").distinct()
        left = wrong.count()
        log.info("round %d: %d cart lines misjudged", rounds, left)
        if not left:
            return lines.filter(~F.col("fits")).select("request_id").distinct()


@dataclass
class Checkout:
    """Decisions and what accepted checkouts write and leave."""

    outcomes: DataFrame     # request_id, session_id, accepted, reason
    lines: DataFrame        # request_id, product_id, quantity (known products)
    accepted: DataFrame     # checkout rows that were accepted
    carts: DataFrame        # cart lines left after the batch
    stock: DataFrame        # the stock rows left
    takes: DataFrame        # request_id, product_id, warehouse_id, take


def place_orders(t: StoreTables, as_of: dt.date, changes: DataFrame | None = None) -> Checkout:
    """Decide every checkout of the log serially in request order; see the module docstring.

    ``changes`` are stock changes that take effect between the checkouts: request_id,
    product_id, warehouse_id, kind (ADD, SET or REMOVE) and amount.
    """
    co = cut(checkouts(t, as_of), "checkout-requests")
    events = cut(cart_events(t), "cart-events")
    ix = index_carts(events)
    changes = t.spark.createDataFrame([], CHANGES) if changes is None else cut(changes, "stock-changes")
    known = cut(t.product.select("product_id", "is_active"), "known-products")
    on_sale = known.filter("is_active")
    stock = t.warehouse_stock
    slots = cut(ix.slots.join(co.select("request_id", "candidate", "_pre"), "request_id"), "checkout-slots")
    refused = short_checkouts(
        ix.spans.join(known, "product_id", "left_semi"), slots.drop("_pre"),
        *(df.join(on_sale, "product_id", "left_semi") for df in (stock, changes)))
    # Accepting a checkout with an empty cart would change nothing, so carts can be folded
    # before it is known which carts are empty.
    slots = cut(next_accepted(slots.join(refused.withColumn("_refused", F.lit(True)), "request_id", "left").withColumn(
        "accepted", F.col("candidate") & F.col("_refused").isNull())), "checkout-slots")
    lines = cut(carts_at_checkouts(ix.spans, slots, slots.filter("_pre is null")).join(
        slots.select("request_id", "accepted"), "request_id").join(known, "product_id", "left"), "checkout-carts")
    asked = (F.col("quantity") > 0) & F.col("is_active").isNotNull()
    folded = cut(fold_stock(stock, changes, lines.filter(asked & F.col("is_active"))), "stock-histories")
    # Archived products keep their stock, but none of it can be bought.
    short = lines.filter(asked & ~F.col("is_active")).select("request_id").unionByName(
        folded.filter(~F.col("fits")).select("request_id")).distinct().withColumn("_short", F.lit(True))
    filled = lines.select("request_id").distinct().withColumn("_filled", F.lit(True))
    slots = cut(slots.select("request_id", "accepted").join(short, "request_id", "left").join(
        filled, "request_id", "left").select(
        "request_id", F.col("_short").isNotNull().alias("short"), F.col("_filled").isNotNull().alias("filled"),
        (F.col("accepted") & F.col("_filled").isNotNull()).alias("accepted")), "checkout-decisions")
    decided = co.join(slots.select("request_id", "accepted", "short", "filled"), "request_id")
    outcomes = decided.select("request_id", "session_id", "accepted",
                              first_failure(F.col("filled"), F.col("short")).alias("reason"))
    accepted = slots.filter("accepted").select("request_id")
    left_stock = folded.filter("request_id is null").select(
        "warehouse_id", "product_id", F.col("amount").alias("stock_quantity"))
    takes = folded.filter("amount is not null and fits").select(
        "request_id", "product_id", "warehouse_id", F.col("amount").alias("take"))
    return Checkout(
        outcomes, lines.filter(F.col("is_active").isNotNull()).select("request_id", "product_id", "quantity"),
        co.join(accepted, "request_id", "left_semi"), fold_carts(events, accepted), left_stock, takes)


# -- writing accepted checkouts ---------------------------------------------------

def write_rows(t: StoreTables, result: Checkout, as_of: dt.date, new_only: bool = False,
               line_base: DataFrame | None = None) -> dict[str, DataFrame]:
    """Orders, lines, payments and stock that the accepted checkouts write.

    Order ids are the largest existing order id plus the request id.  Line ids
    continue from the largest existing line id, or from ``line_base`` (a
    one-row frame with column ``_ml``) when lines are written in several
    batches.  With ``new_only`` the order, line and payment tables hold only
    the new rows.
    """
    est = delivery_estimate(t).withColumn("_k", F.lit(1))
    top_order = t.shop_order.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_mo")).withColumn("_k", F.lit(1))
    acc = result.accepted.withColumn("_k", F.lit(1)).join(F.broadcast(est), "_k").join(F.broadcast(top_order), "_k")
    acc = cut(acc.withColumn("order_id", F.col("_mo") + F.col("request_id")), "checkout-orders")
    orders = acc.select(
        "order_id", "person_id", lenient_int(_f("address_id")).alias("address_id"),
        F.lit(as_of).alias("order_date"), F.lit("Processing").alias("order_status"),
        F.lit("customer").alias("order_type"), F.lit(SHIPPING).cast(T.DecimalType(12, 2)).alias("shipping_cost"),
        F.col("ship_days").alias("shipped_day"), F.col("delivery_days").alias("expected_delivery_day"),
        F.lit(None).cast(T.DateType()).alias("shipped_date"), F.lit(None).cast(T.DateType()).alias("delivery_date"))
    top_line = (line_base if line_base is not None else
                t.order_line.agg(F.coalesce(F.max("order_line_id"), F.lit(0)).alias("_ml"))).withColumn("_k", F.lit(1))
    acc_lines = result.lines.join(acc.select("request_id", "order_id"), "request_id", "inner")
    acc_lines = running(acc_lines.withColumn("_one", F.lit(1)), [], "request_id", "_one", "_idx",
                        tiebreak="product_id")
    lines = acc_lines.withColumn("_k", F.lit(1)).join(F.broadcast(top_line), "_k").select(
        (F.col("_ml") + F.col("_idx")).alias("order_line_id"), "order_id", "product_id",
        "quantity", F.lit("Processing").alias("order_line_states"))
    pay = payment_rows(acc).join(acc.select("request_id", "order_id"), "request_id").select(
        "order_id", "payment_method", F.col("payment_time").alias("amount_payment_date"), "payment_states",
        "card_last_four_digits", "cardholder_name", "expiration_date")
    if new_only:
        return {"shop_order": orders, "order_line": lines, "payment": pay, "warehouse_stock": result.stock}
    return {
        "shop_order": t.shop_order.unionByName(orders),
        "order_line": t.order_line.unionByName(lines),
        "payment": t.payment.unionByName(pay),
        "warehouse_stock": result.stock,
    }
