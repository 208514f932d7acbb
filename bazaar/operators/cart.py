"""Carts: folding cart requests into cart lines, pricing, availability,
allocation of stock, payment checks and the delivery estimate.

The fold is set-based.  A cart line of (session, product) holds the sum of
the adds that came after both the session's last emptying request (clear,
logout or an accepted checkout) and the product's last remove; it exists
when at least one such add parsed.  The two "last" points are per-key
maxima, found with grouped aggregates, so a session with a huge history
collapses in the partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.money import TOTAL, line_value
from bazaar.functions.parse import lenient_int
from bazaar.functions.validation import payment_reason
from bazaar.sources.tables import StoreTables, requests

CART_ACTIONS = ["cart_add", "cart_remove", "cart_clear", "logout", "checkout"]
EMPTYING = ["cart_clear", "logout"]


def add_quantity() -> Column:
    """The quantity of a cart_add: 1 when not sent, NULL when it does not parse."""
    q = F.col("form.quantity")
    return F.when(q.isNull(), F.lit(1).cast(T.LongType())).otherwise(lenient_int(q))


def cart_events(t: StoreTables) -> DataFrame:
    """Distinct cart requests as (request_id, session_id, action, product_id, q).

    The forms are read before repeated rows are dropped, and actions are numbers
    meanwhile, so that only a few whole numbers of each request are moved.
    """
    actions = F.array(*map(F.lit, CART_ACTIONS))
    return t.request_log.filter(F.col("action").isin(CART_ACTIONS)).select(
        "request_id", "session_id", F.array_position(actions, F.col("action")).cast("int").alias("_action"), "product_id",
        add_quantity().alias("q")).dropDuplicates(["request_id"]).select(
        "request_id", "session_id", F.element_at(actions, F.col("_action")).alias("action"), "product_id", "q")


def fold_carts(events: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Fold cart events into (session_id, product_id, quantity) lines.

    ``accepted`` holds the request ids of checkouts that succeeded; those
    empty their cart like a clear.  Only the request ids of events count, so
    any prefix of the log folds to the carts as they stood at its end.
    """
    empties = events.filter(F.col("action").isin(EMPTYING))
    if accepted is not None:
        acc = events.filter(F.col("action") == "checkout").join(
            accepted.select("request_id"), "request_id", "left_semi")
        empties = empties.unionByName(acc)
    last_empty = empties.groupBy("session_id").agg(F.max("request_id").alias("_e"))
    last_remove = events.filter((F.col("action") == "cart_remove") & F.col("product_id").isNotNull()).groupBy(
        "session_id", "product_id").agg(F.max("request_id").alias("_r"))
    adds = events.filter((F.col("action") == "cart_add") & F.col("product_id").isNotNull()
                         & F.col("q").isNotNull())
    live = (
        adds.join(last_empty, "session_id", "left")
        .join(last_remove, ["session_id", "product_id"], "left")
        .filter((F.col("_e").isNull() | (F.col("request_id") > F.col("_e")))
                & (F.col("_r").isNull() | (F.col("request_id") > F.col("_r"))))
    )
    return live.groupBy("session_id", "product_id").agg(
        F.sum("q").cast(T.LongType()).alias("quantity"))


def cart_state(t: StoreTables, accepted: DataFrame | None = None) -> DataFrame:
    """Each session's current cart lines from the request log."""
    return fold_carts(cart_events(t), accepted)


def price_carts(t: StoreTables, active_only: bool = True, carts: DataFrame | None = None) -> DataFrame:
    """Cart lines at current prices with line subtotals and the cart total.

    Lines of unknown products drop out; with ``active_only`` (the cart page)
    so do archived products.  The cart total is a grouped sum joined back.
    """
    carts = cart_state(t) if carts is None else carts
    prods = t.product
    if active_only:
        prods = prods.filter(F.col("is_active"))
    lines = carts.join(prods.select("product_id", "product_name", "price"), "product_id", "inner").withColumn(
        "subtotal", line_value(F.col("quantity"), F.col("price")).cast(TOTAL))
    totals = lines.groupBy("session_id").agg(F.sum("subtotal").cast(TOTAL).alias("cart_total"))
    return lines.join(totals, "session_id", "inner").select(
        "session_id", "product_id", "product_name", "price", "quantity", "subtotal", "cart_total")


def available_stock(t: StoreTables) -> DataFrame:
    """(product_id, available): units over all warehouses of active products,
    0 for archived products, every product listed."""
    stock = t.warehouse_stock.groupBy("product_id").agg(
        F.sum(F.col("stock_quantity").cast(T.LongType())).alias("_units"))
    return t.product.select("product_id", "is_active").join(stock, "product_id", "left").select(
        "product_id",
        F.when(F.col("is_active"), F.coalesce(F.col("_units"), F.lit(0))).otherwise(F.lit(0))
        .cast(T.LongType()).alias("available"))


def check_availability(t: StoreTables, carts: DataFrame | None = None) -> DataFrame:
    """Needed against available units per cart line; a cart passes when all
    its lines do."""
    carts = cart_state(t) if carts is None else carts
    lines = carts.join(available_stock(t), "product_id", "inner").select(
        "session_id", "product_id", F.col("quantity").alias("needed"), "available",
        (F.col("quantity") <= F.col("available")).alias("line_ok"))
    per_cart = lines.groupBy("session_id").agg(F.bool_and("line_ok").alias("cart_ok"))
    return lines.join(per_cart, "session_id", "inner").select(
        "session_id", "product_id", "needed", "available", "line_ok", "cart_ok")


def product_demand(t: StoreTables, carts: DataFrame | None = None) -> DataFrame:
    """(product_id, demand): positive cart quantities summed per active product."""
    carts = cart_state(t) if carts is None else carts
    active = t.product.filter(F.col("is_active")).select("product_id")
    return carts.filter(F.col("quantity") > 0).groupBy("product_id").agg(
        F.sum("quantity").alias("demand")).join(active, "product_id", "left_semi")


def allocate(stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Drain each product's positive stock rows, largest first, by its demand.

    take = clamp(demand − stock of the earlier rows, 0, stock).  A product has
    at most one row per warehouse and warehouses are few, so the window over
    a product's rows is small however many rows the table has.
    """
    rows = stock.filter(F.col("stock_quantity") > 0).join(demand, "product_id", "inner")
    w = Window.partitionBy("product_id").orderBy(F.col("stock_quantity").desc(), F.col("warehouse_id"))
    before = F.coalesce(F.sum(F.col("stock_quantity").cast(T.LongType())).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    take = F.least(F.greatest(F.col("demand") - before, F.lit(0)), F.col("stock_quantity").cast(T.LongType()))
    return rows.select("product_id", "warehouse_id", "stock_quantity", take.cast(T.LongType()).alias("take")) \
        .withColumn("new_stock", (F.col("stock_quantity") - F.col("take")).cast(T.LongType()))


def allocate_stock(t: StoreTables, carts: DataFrame | None = None) -> DataFrame:
    """One demand per active product from the current carts, drawn from stock."""
    return allocate(t.warehouse_stock, product_demand(t, carts))


def checkout_requests(t: StoreTables) -> DataFrame:
    return requests(t, ["checkout"])


def validate_payments(t: StoreTables, as_of: dt.date) -> DataFrame:
    """The first failed payment rule of each checkout request, or valid."""
    reason = payment_reason(F.col("form.payment_method"), F.col("form.card_number"),
                            F.col("form.cardholder_name"), F.col("form.expiration_date"), F.lit(as_of))
    return checkout_requests(t).select("request_id", reason.alias("reason")).select(
        "request_id", F.col("reason").isNull().alias("valid"), "reason")


def payment_rows(checkouts: DataFrame) -> DataFrame:
    """The payment row a checkout stores; never the full card number."""
    card = F.col("form.payment_method") == "Credit Card"
    return checkouts.select(
        "request_id",
        F.col("form.payment_method").alias("payment_method"),
        F.when(card, F.lit("Processing")).otherwise(F.lit("Pending")).alias("payment_states"),
        F.when(card, F.substring(F.col("form.card_number"), -4, 4)).alias("card_last_four_digits"),
        F.when(card, F.col("form.cardholder_name")).alias("cardholder_name"),
        F.col("form.expiration_date").alias("expiration_date"),
        F.col("received_at").alias("payment_time"),
    )


def payment_records(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Payment rows of the checkout requests whose payment part is valid."""
    valid = validate_payments(t, as_of).filter("valid").select("request_id")
    return payment_rows(checkout_requests(t).join(valid, "request_id", "left_semi"))


def delivery_estimate(t: StoreTables, last_n: int | None = None) -> DataFrame:
    """Ship and delivery day offsets for new orders.

    a and b are the mean days to ship and to deliver over orders having both
    dates, rounded to 4 places (2 and 4 when there are none or the mean is
    0); the backlog adds one day per ten Processing or Shipped orders.
    Rounding to whole days is half to even.  ``last_n`` restricts the means
    to the latest orders having both dates.
    """
    done = t.shop_order.filter(F.col("shipped_date").isNotNull() & F.col("delivery_date").isNotNull())
    if last_n is not None:
        done = done.orderBy(F.col("order_date").desc(), F.col("order_id").desc()).limit(last_n)
    dec = T.DecimalType(20, 0)
    means = done.agg(
        F.round(F.sum(F.datediff("shipped_date", "order_date").cast(dec)) / F.count(F.lit(1)), 4).alias("a"),
        F.round(F.sum(F.datediff("delivery_date", "order_date").cast(dec)) / F.count(F.lit(1)), 4).alias("b"),
    )
    backlog = t.shop_order.agg(
        F.count_if(F.col("order_status") == "Processing").alias("p"),
        F.count_if(F.col("order_status") == "Shipped").alias("s"),
    )
    a = F.coalesce(F.nullif(F.col("a"), F.lit(0)), F.lit(2))
    b = F.coalesce(F.nullif(F.col("b"), F.lit(0)), F.lit(4))
    ship = F.least(F.greatest(F.bround(a + F.floor(F.col("p") / 10), 0), F.lit(1)), F.lit(5))
    deliver = F.greatest(ship + 1, F.least(F.bround(b + F.floor(F.col("s") / 10), 0), F.lit(10)))
    return means.withColumn("_k", F.lit(1)).join(F.broadcast(backlog.withColumn("_k", F.lit(1))), "_k").select(
        ship.cast(T.IntegerType()).alias("ship_days"), deliver.cast(T.IntegerType()).alias("delivery_days"))


DELIVERY_ESTIMATE_SQL = """
WITH m AS (
  SELECT round(AVG(shipped_date - order_date), 4) AS a, round(AVG(delivery_date - order_date), 4) AS b
  FROM shop_order WHERE shipped_date IS NOT NULL AND delivery_date IS NOT NULL),
k AS (
  SELECT COUNT(*) FILTER (WHERE order_status = 'Processing') AS p,
         COUNT(*) FILTER (WHERE order_status = 'Shipped') AS s FROM shop_order),
v AS (
  SELECT LEAST(GREATEST(round_even(COALESCE(NULLIF(a, 0), 2) + p // 10, 0), 1), 5) AS ship,
         round_even(COALESCE(NULLIF(b, 0), 4) + s // 10, 0) AS del
  FROM m, k)
SELECT CAST(ship AS INT) AS ship_days, CAST(GREATEST(ship + 1, LEAST(del, 10)) AS INT) AS delivery_days FROM v
"""

_CART_FOLD_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (request_id) * FROM request_log
            WHERE action IN ('cart_add', 'cart_remove', 'cart_clear', 'logout', 'checkout')),
t AS (
  SELECT *, translate(regexp_replace(form.quantity, '^\s+|\s+$', '', 'g'),
                      '٠١٢٣٤٥٦٧٨٩０１２３４５６７８９', '01234567890123456789') AS qt
  FROM ev),
q AS (
  SELECT *, CASE WHEN form.quantity IS NULL THEN 1
                 WHEN regexp_full_match(qt, '[+-]?[0-9]+') THEN TRY_CAST(qt AS BIGINT) END AS q
  FROM t),
e AS (SELECT session_id, MAX(request_id) AS e FROM ev WHERE action IN ('cart_clear', 'logout') GROUP BY 1),
r AS (SELECT session_id, product_id, MAX(request_id) AS r FROM ev WHERE action = 'cart_remove' GROUP BY 1, 2)
SELECT q.session_id, q.product_id, CAST(SUM(q.q) AS BIGINT) AS quantity
FROM q LEFT JOIN e ON e.session_id = q.session_id
LEFT JOIN r ON r.session_id = q.session_id AND r.product_id = q.product_id
WHERE q.action = 'cart_add' AND q.product_id IS NOT NULL AND q.q IS NOT NULL
  AND q.request_id > COALESCE(e.e, -1) AND q.request_id > COALESCE(r.r, -1)
GROUP BY 1, 2
"""

# SQL stating the cart fold's result.  It maps ASCII, Arabic-Indic and
# full-width digits; the Spark fold maps the digits of every script.
CART_STATE_SQL = _CART_FOLD_SQL

PRICE_CARTS_SQL = f"""
WITH c AS ({_CART_FOLD_SQL}),
l AS (SELECT c.session_id, c.product_id, p.product_name, p.price, c.quantity,
             CAST(c.quantity * p.price AS DECIMAL(28,2)) AS subtotal
      FROM c JOIN product p ON p.product_id = c.product_id AND p.is_active)
SELECT l.*, CAST(SUM(subtotal) OVER (PARTITION BY session_id) AS DECIMAL(28,2)) AS cart_total FROM l
"""

CHECK_AVAILABILITY_SQL = f"""
WITH c AS ({_CART_FOLD_SQL}),
l AS (SELECT c.session_id, c.product_id, c.quantity AS needed,
             CAST(CASE WHEN p.is_active THEN COALESCE((SELECT SUM(ws.stock_quantity) FROM warehouse_stock ws
                                                       WHERE ws.product_id = p.product_id), 0)
                       ELSE 0 END AS BIGINT) AS available
      FROM c JOIN product p ON p.product_id = c.product_id)
SELECT *, needed <= available AS line_ok, BOOL_AND(needed <= available) OVER (PARTITION BY session_id) AS cart_ok FROM l
"""

ALLOCATE_STOCK_SQL = f"""
WITH c AS ({_CART_FOLD_SQL}),
d AS (SELECT c.product_id, SUM(c.quantity) AS demand FROM c
      JOIN product p ON p.product_id = c.product_id AND p.is_active WHERE c.quantity > 0 GROUP BY 1),
r AS (SELECT ws.product_id, ws.warehouse_id, ws.stock_quantity, d.demand,
             COALESCE(SUM(ws.stock_quantity) OVER (PARTITION BY ws.product_id ORDER BY ws.stock_quantity DESC, ws.warehouse_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM warehouse_stock ws JOIN d ON d.product_id = ws.product_id WHERE ws.stock_quantity > 0)
SELECT product_id, warehouse_id, stock_quantity, CAST(LEAST(GREATEST(demand - before, 0), stock_quantity) AS BIGINT) AS take,
       CAST(stock_quantity - LEAST(GREATEST(demand - before, 0), stock_quantity) AS BIGINT) AS new_stock
FROM r
"""
