"""Orders: history, headers, invoices, tracking, the status job and search.

Order totals come in three forms and each operator states its own:
active-product lines plus shipping (history, search), all lines plus
shipping (invoices), all lines without shipping (recent orders).  Line values
use the product's current price; line totals are one grouped aggregate per
order, joined back in place of correlated subqueries.

The status job is a pure function of the old tables: it returns the new
order and line tables together with a report, and the caller publishes them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.money import TOTAL, line_value
from bazaar.functions.text import any_contains_ci, join_name, normalize_term
from bazaar.operators.common import active_products, ids_filter, line_totals_by_order, spread
from bazaar.sources.tables import StoreTables

SHIP_DEFAULT, DELIVER_DEFAULT = 2, 4
SHIPPED_STATES = ["Shipped", "Delivered"]


def _offset(col: str, default: int) -> Column:
    """A stored day offset, or the default when it is NULL or 0."""
    return F.coalesce(F.nullif(F.col(col), F.lit(0)), F.lit(default))


def _active_line_totals(t: StoreTables) -> DataFrame:
    return line_totals_by_order(t.order_line, active_products(t))


def order_history(t: StoreTables, person_ids=None) -> DataFrame:
    """Each order with its address, active-product subtotal, units and total."""
    orders = ids_filter(t.shop_order, "person_id", person_ids)
    addr = t.address.select("address_id", "city", "street_address")
    df = orders.join(addr, "address_id", "inner").join(_active_line_totals(t), "order_id", "left")
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0)).cast(TOTAL)
    return df.select(
        "order_id", "person_id", "order_date", "order_status", "city", "street_address",
        subtotal.alias("subtotal"),
        F.coalesce(F.col("units"), F.lit(0)).cast(T.LongType()).alias("units"),
        (subtotal + F.coalesce(F.col("shipping_cost"), F.lit(0))).cast(TOTAL).alias("total"),
    ).orderBy(F.col("order_date").desc(), F.col("order_id").desc())


ORDER_HISTORY_SQL = """
SELECT o.order_id, o.person_id, o.order_date, o.order_status, a.city, a.street_address,
       CAST(COALESCE((SELECT SUM(CAST(ol.quantity AS BIGINT) * p.price) FROM order_line ol
                      JOIN product p ON p.product_id = ol.product_id AND p.is_active
                      WHERE ol.order_id = o.order_id), 0) AS DECIMAL(28,2)) AS subtotal,
       CAST(COALESCE((SELECT SUM(ol.quantity) FROM order_line ol
                      JOIN product p ON p.product_id = ol.product_id AND p.is_active
                      WHERE ol.order_id = o.order_id), 0) AS BIGINT) AS units,
       CAST(COALESCE((SELECT SUM(CAST(ol.quantity AS BIGINT) * p.price) FROM order_line ol
                      JOIN product p ON p.product_id = ol.product_id AND p.is_active
                      WHERE ol.order_id = o.order_id), 0) + COALESCE(o.shipping_cost, 0) AS DECIMAL(28,2)) AS total
FROM shop_order o JOIN address a ON a.address_id = o.address_id
"""


def order_headers(t: StoreTables, viewer_id: int, ids=None) -> DataFrame:
    """Order headers as the viewer may see them.

    Admin and staff viewers see every order, anyone else only their own, an
    unknown viewer none.  The viewer is reduced to one row (found, privileged)
    and broadcast, so the visibility rule is a map-side filter.
    """
    viewer = t.person.filter(F.col("person_id") == F.lit(viewer_id)).agg(
        (F.count(F.lit(1)) > 0).alias("_found"),
        F.coalesce(F.max(F.col("role").isin("admin", "staff")), F.lit(False)).alias("_priv"),
    ).withColumn("_k", F.lit(1))
    orders = ids_filter(t.shop_order, "order_id", ids).withColumn("_k", F.lit(1))
    visible = orders.join(F.broadcast(viewer), "_k").filter(
        F.col("_found") & (F.col("_priv") | (F.col("person_id") == F.lit(viewer_id))))
    people = t.person.select("person_id", "first_name", "last_name", "email")
    addr = t.address.select("address_id", "city", "street_address")
    pay = t.payment.select("order_id", "payment_method", "payment_states", "card_last_four_digits")
    return (
        visible.join(addr, "address_id", "inner").join(people, "person_id", "inner")
        .join(pay, "order_id", "left")
        .select("order_id", "order_date", "order_status", "shipping_cost", "city", "street_address",
                "first_name", "last_name", "email", "payment_method", "payment_states",
                "card_last_four_digits")
    )


def order_headers_sql(viewer_id: int) -> str:
    return f"""
SELECT o.order_id, o.order_date, o.order_status, o.shipping_cost, a.city, a.street_address,
       pe.first_name, pe.last_name, pe.email, pm.payment_method, pm.payment_states, pm.card_last_four_digits
FROM shop_order o JOIN address a ON a.address_id = o.address_id
JOIN person pe ON pe.person_id = o.person_id
LEFT JOIN payment pm ON pm.order_id = o.order_id
WHERE EXISTS (SELECT 1 FROM person v WHERE v.person_id = {int(viewer_id)}
              AND (v.role IN ('admin', 'staff') OR o.person_id = {int(viewer_id)}))
"""


def order_invoices(t: StoreTables, ids=None) -> DataFrame:
    """Invoice lines with product details; the order total adds shipping.

    An order without lines of existing products gives one row with NULL line
    columns and its shipping as the total.
    """
    orders = ids_filter(t.shop_order, "order_id", ids).select("order_id", "shipping_cost")
    lines = ids_filter(t.order_line, "order_id", ids)
    priced = lines.join(
        t.product.select("product_id", "product_name", "brand", "price"), "product_id", "inner"
    ).withColumn("subtotal", line_value(F.col("quantity"), F.col("price")).cast(TOTAL))
    sums = priced.groupBy("order_id").agg(F.sum("subtotal").alias("_items"))
    return (
        orders.join(sums, "order_id", "left").join(priced, "order_id", "left")
        .select("order_id", "order_line_id", "product_id", "product_name", "brand", "price",
                "quantity", "order_line_states", "subtotal",
                (F.coalesce(F.col("_items"), F.lit(0)) + F.coalesce(F.col("shipping_cost"), F.lit(0)))
                .cast(TOTAL).alias("order_total"))
    )


ORDER_INVOICES_SQL = """
WITH priced AS (
  SELECT ol.order_id, ol.order_line_id, ol.product_id, p.product_name, p.brand, p.price, ol.quantity,
         ol.order_line_states, CAST(CAST(ol.quantity AS BIGINT) * p.price AS DECIMAL(28,2)) AS subtotal
  FROM order_line ol JOIN product p ON p.product_id = ol.product_id)
SELECT o.order_id, pr.order_line_id, pr.product_id, pr.product_name, pr.brand, pr.price, pr.quantity,
       pr.order_line_states, pr.subtotal,
       CAST(COALESCE((SELECT SUM(subtotal) FROM priced p2 WHERE p2.order_id = o.order_id), 0)
            + COALESCE(o.shipping_cost, 0) AS DECIMAL(28,2)) AS order_total
FROM shop_order o LEFT JOIN priced pr ON pr.order_id = o.order_id
"""


def order_tracking(t: StoreTables, ids=None) -> DataFrame:
    """Expected ship and delivery dates and the shipped/delivered flags."""
    orders = ids_filter(t.shop_order, "order_id", ids)
    return orders.select(
        "order_id", "order_status",
        F.date_add("order_date", _offset("shipped_day", SHIP_DEFAULT)).alias("expected_ship_date"),
        F.date_add("order_date", _offset("expected_delivery_day", DELIVER_DEFAULT)).alias("expected_delivery_date"),
        F.col("order_status").isin(SHIPPED_STATES).alias("is_shipped"),
        (F.col("order_status") == "Delivered").alias("is_delivered"),
    )


ORDER_TRACKING_SQL = """
SELECT order_id, order_status,
       CAST(order_date + COALESCE(NULLIF(shipped_day, 0), 2) AS DATE) AS expected_ship_date,
       CAST(order_date + COALESCE(NULLIF(expected_delivery_day, 0), 4) AS DATE) AS expected_delivery_date,
       order_status IN ('Shipped', 'Delivered') AS is_shipped,
       order_status = 'Delivered' AS is_delivered
FROM shop_order
"""


# -- the status job -----------------------------------------------------------

@dataclass
class StatusChange:
    """New order and line tables and the report of what changed."""

    shop_order: DataFrame
    order_line: DataFrame
    report: DataFrame


def _advanced(orders: DataFrame, as_of: dt.date, skip_cancelled: bool,
              use_stored_offsets: bool) -> DataFrame:
    """Orders with ``new_status`` and the resulting dates, by age on ``as_of``."""
    day = F.lit(as_of)
    age = F.datediff(day, F.col("order_date"))
    if use_stored_offsets:
        ship, deliver = _offset("shipped_day", SHIP_DEFAULT), _offset("expected_delivery_day", DELIVER_DEFAULT)
    else:
        ship, deliver = F.lit(SHIP_DEFAULT), F.lit(DELIVER_DEFAULT)
    status = F.col("order_status")
    can_deliver = status != "Delivered"
    if skip_cancelled:
        can_deliver = can_deliver & (status != "Cancelled")
    to_delivered = can_deliver & (age >= deliver)
    to_shipped = ~to_delivered & (status == "Processing") & (age >= ship)
    return orders.withColumn("old_status", status).select(
        *[c for c in orders.columns if c not in ("order_status", "shipped_date", "delivery_date")],
        "old_status",
        F.when(to_delivered, F.lit("Delivered")).when(to_shipped, F.lit("Shipped"))
        .otherwise(status).alias("order_status"),
        F.when(to_shipped, day).otherwise(F.col("shipped_date")).alias("shipped_date"),
        F.when(to_delivered, day).otherwise(F.col("delivery_date")).alias("delivery_date"),
        F.col("shipped_date").alias("_old_shipped"), F.col("delivery_date").alias("_old_delivery"),
    )


def advance_order_status(t: StoreTables, as_of: dt.date, skip_cancelled: bool = False,
                         use_stored_offsets: bool = True) -> StatusChange:
    """Move orders forward by age; the lines of changed orders follow.

    Not Delivered and at least the delivery offset old: Delivered, dated
    ``as_of`` (Cancelled and On Hold too unless ``skip_cancelled``).  Else
    Processing and at least the ship offset old: Shipped, dated ``as_of``.
    """
    adv = _advanced(t.shop_order, as_of, skip_cancelled, use_stored_offsets)
    changed = adv.filter(F.col("order_status") != F.col("old_status"))
    new_orders = adv.select(*t.shop_order.columns)
    moves = changed.select("order_id", F.col("order_status").alias("_new"))
    lines = t.order_line.join(moves, "order_id", "left")
    new_lines = lines.select(
        *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == "order_line_states" else F.col(c)
          for c in t.order_line.columns])
    counts = lines.filter(F.col("_new").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"))
    report = changed.join(counts, "order_id", "left").select(
        "order_id", "old_status", F.col("order_status").alias("new_status"), "shipped_date",
        "delivery_date", F.coalesce(F.col("lines"), F.lit(0)).cast(T.LongType()).alias("lines"))
    return StatusChange(new_orders, new_lines, report)


def advance_order_status_sql(as_of: dt.date) -> str:
    d = f"DATE '{as_of.isoformat()}'"
    return f"""
WITH a AS (
  SELECT order_id, order_status AS old_status,
         CASE WHEN order_status <> 'Delivered'
                   AND ({d} - order_date) >= COALESCE(NULLIF(expected_delivery_day, 0), 4) THEN 'Delivered'
              WHEN order_status = 'Processing'
                   AND ({d} - order_date) >= COALESCE(NULLIF(shipped_day, 0), 2) THEN 'Shipped'
              ELSE order_status END AS new_status,
         shipped_date, delivery_date
  FROM shop_order)
SELECT order_id, old_status, new_status,
       CASE WHEN new_status = 'Shipped' AND old_status <> 'Shipped' THEN {d} ELSE shipped_date END AS shipped_date,
       CASE WHEN new_status = 'Delivered' THEN {d} ELSE delivery_date END AS delivery_date,
       CAST((SELECT COUNT(*) FROM order_line ol WHERE ol.order_id = a.order_id) AS BIGINT) AS lines
FROM a WHERE new_status <> old_status
"""


@dataclass
class LineChange:
    order_line: DataFrame
    report: DataFrame


def reconcile_line_states(t: StoreTables) -> LineChange:
    """Force the lines of Shipped or Delivered orders to the order's status.

    A NULL line state counts as different.  Running it twice changes nothing
    the second time.
    """
    target = t.shop_order.filter(F.col("order_status").isin(SHIPPED_STATES)).select(
        "order_id", F.col("order_status").alias("_status"))
    lines = t.order_line.join(target, "order_id", "left")
    differs = F.col("_status").isNotNull() & ~F.col("order_line_states").eqNullSafe(F.col("_status"))
    new_lines = lines.select(
        *[F.when(differs, F.col("_status")).otherwise(F.col(c)).alias(c) if c == "order_line_states"
          else F.col(c) for c in t.order_line.columns])
    report = lines.filter(differs).select(
        "order_line_id", "order_id", F.col("order_line_states").alias("old_state"),
        F.col("_status").alias("new_state"))
    return LineChange(new_lines, report)


RECONCILE_LINE_STATES_SQL = """
SELECT ol.order_line_id, ol.order_id, ol.order_line_states AS old_state, o.order_status AS new_state
FROM order_line ol JOIN shop_order o ON o.order_id = ol.order_id
WHERE o.order_status IN ('Shipped', 'Delivered') AND ol.order_line_states IS DISTINCT FROM o.order_status
"""


def refresh_order_status(t: StoreTables, as_of: dt.date, skip_cancelled: bool = False) -> StatusChange:
    """The scheduled job: advance statuses, then align line states.

    Both steps only ever set a line to its order's final status, so the final
    state is computed in one join: lines of orders that changed status, or
    whose final status is Shipped or Delivered, take that status.  The join is
    dealt over more tasks the more lines there are, so that none grows.
    """
    adv = _advanced(t.shop_order, as_of, skip_cancelled, True)
    new_orders = adv.select(*t.shop_order.columns)
    status = adv.select(
        "order_id", F.col("order_status").alias("_new"),
        ((F.col("order_status") != F.col("old_status"))
         | F.col("order_status").isin(SHIPPED_STATES)).alias("_force"))
    count = t.order_line.count()
    lines = spread(t.order_line, "order_id", count).join(
        spread(status, "order_id", count).hint("merge"), "order_id", "left")
    forced = F.coalesce(F.col("_force"), F.lit(False))
    final_state = F.when(forced, F.col("_new")).otherwise(F.col("order_line_states"))
    new_lines = lines.select(
        *[final_state.alias(c) if c == "order_line_states" else F.col(c) for c in t.order_line.columns])
    changed_lines = lines.filter(forced & ~F.col("order_line_states").eqNullSafe(F.col("_new"))).groupBy(
        "order_id").agg(F.count(F.lit(1)).alias("lines_changed"))
    report = (
        spread(adv, "order_id", count).select(
            "order_id", "old_status", F.col("order_status").alias("new_status"), "shipped_date", "delivery_date",
            "_old_shipped", "_old_delivery")
        .join(changed_lines.hint("merge"), "order_id", "left")
        .withColumn("lines_changed", F.coalesce(F.col("lines_changed"), F.lit(0)).cast(T.LongType()))
        .filter((F.col("new_status") != F.col("old_status"))
                | ~F.col("shipped_date").eqNullSafe(F.col("_old_shipped"))
                | ~F.col("delivery_date").eqNullSafe(F.col("_old_delivery"))
                | (F.col("lines_changed") > 0))
        .select("order_id", "old_status", "new_status", "shipped_date", "delivery_date", "lines_changed")
    )
    return StatusChange(new_orders, new_lines, report)


# -- admin order search -------------------------------------------------------

ORDER_KINDS = {"admin": "Admin Order", "staff": "Staff Order"}


def _parse_day(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(str(value), "%Y-%m-%d").date()


def order_search_refused(order_id=None, start=None, end=None, as_of: dt.date | None = None) -> bool:
    """True when the arguments are refused: a negative or non-integer id, a
    date that does not parse or lies after ``as_of``, or start after end."""
    if order_id is not None and str(order_id).strip() != "":
        try:
            if int(order_id) < 0:
                return True
        except ValueError:
            return True
    try:
        lo, hi = _parse_day(start), _parse_day(end)
    except ValueError:
        return True
    if as_of is not None and any(d is not None and d > as_of for d in (lo, hi)):
        return True
    return lo is not None and hi is not None and lo > hi


def order_search(t: StoreTables, as_of: dt.date, name: str | None = None, status: str | None = None,
                 order_id=None, start=None, end=None) -> DataFrame:
    """Admin order search over orders of active people, with totals and kind."""
    people = t.person.filter(F.col("is_active")).select("person_id", "first_name", "last_name", "role")
    df = t.shop_order.join(people, "person_id", "inner")
    if order_search_refused(order_id, start, end, as_of):
        df = df.filter(F.lit(False))
    else:
        term = normalize_term(name, trim=True)
        df = df.filter(any_contains_ci(
            [F.col("first_name"), F.col("last_name"), join_name(F.col("first_name"), F.col("last_name"))], term))
        if status not in (None, ""):
            df = df.filter(F.col("order_status") == F.lit(status))
        if order_id is not None and str(order_id).strip() != "":
            df = df.filter(F.col("order_id") == F.lit(int(str(order_id).strip())))
        lo, hi = _parse_day(start), _parse_day(end)
        if lo is not None:
            df = df.filter(F.col("order_date") >= F.lit(lo))
        if hi is not None:
            df = df.filter(F.col("order_date") <= F.lit(hi))
    df = df.join(_active_line_totals(t), "order_id", "left")
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0)).cast(TOTAL)
    kind = F.when(F.col("role") == "admin", F.lit(ORDER_KINDS["admin"])).when(
        F.col("role") == "staff", F.lit(ORDER_KINDS["staff"])).otherwise(F.lit("Typical Customer"))
    return df.select(
        "order_id", "order_date", "order_status",
        join_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        subtotal.alias("subtotal"), (subtotal + F.col("shipping_cost")).cast(TOTAL).alias("total"),
        kind.alias("order_kind"),
    ).orderBy(F.col("order_date").desc(), F.col("order_id").desc())


ORDER_SEARCH_SQL = """
SELECT o.order_id, o.order_date, o.order_status, pe.first_name || ' ' || pe.last_name AS full_name,
       CAST(COALESCE(s.subtotal, 0) AS DECIMAL(28,2)) AS subtotal,
       CAST(COALESCE(s.subtotal, 0) + o.shipping_cost AS DECIMAL(28,2)) AS total,
       CASE pe.role WHEN 'admin' THEN 'Admin Order' WHEN 'staff' THEN 'Staff Order' ELSE 'Typical Customer' END AS order_kind
FROM shop_order o JOIN person pe ON pe.person_id = o.person_id AND pe.is_active
LEFT JOIN (SELECT ol.order_id, SUM(CAST(ol.quantity AS BIGINT) * p.price) AS subtotal
           FROM order_line ol JOIN product p ON p.product_id = ol.product_id AND p.is_active
           GROUP BY ol.order_id) s ON s.order_id = o.order_id
"""


def refresh_order_status_sql(as_of: dt.date) -> str:
    d = f"DATE '{as_of.isoformat()}'"
    return f"""
WITH a AS (
  SELECT order_id, order_status AS old_status, shipped_date AS old_ship, delivery_date AS old_delivery,
         CASE WHEN order_status <> 'Delivered'
                   AND ({d} - order_date) >= COALESCE(NULLIF(expected_delivery_day, 0), 4) THEN 'Delivered'
              WHEN order_status = 'Processing'
                   AND ({d} - order_date) >= COALESCE(NULLIF(shipped_day, 0), 2) THEN 'Shipped'
              ELSE order_status END AS new_status
  FROM shop_order),
b AS (
  SELECT *, CASE WHEN new_status = 'Shipped' AND old_status <> 'Shipped' THEN {d} ELSE old_ship END AS shipped_date,
         CASE WHEN new_status = 'Delivered' AND old_status <> 'Delivered' THEN {d} ELSE old_delivery END AS delivery_date
  FROM a),
l AS (
  SELECT ol.order_id, COUNT(*) AS n FROM order_line ol JOIN b ON b.order_id = ol.order_id
  WHERE (b.new_status <> b.old_status OR b.new_status IN ('Shipped', 'Delivered'))
    AND ol.order_line_states IS DISTINCT FROM b.new_status
  GROUP BY 1)
SELECT b.order_id, b.old_status, b.new_status, b.shipped_date, b.delivery_date,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS lines_changed
FROM b LEFT JOIN l ON l.order_id = b.order_id
WHERE b.new_status <> b.old_status OR COALESCE(l.n, 0) > 0
"""
