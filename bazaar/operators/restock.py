"""Checkout while stock is being added, set and removed.

Every request of the log takes effect in request order: a checkout finds what all
earlier checkouts and stock changes have left.  Setting or removing a stock row
forgets what was drawn from it, so how much is left depends on which rows earlier
checkouts drained, not just on how much they took.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators.checkout import ADD, REMOVE, SET, Checkout, place_orders
from bazaar.operators.masterdata import decided_additions, decided_settings
from bazaar.sources.tables import StoreTables, requests


def stock_changes(t: StoreTables) -> tuple[DataFrame, DataFrame]:
    """(changes, refused) of the log's stock requests, by the rules of the single jobs.

    ``changes`` has request_id, product_id, warehouse_id, kind and amount; ``refused``
    has request_id and reason.
    """
    added, put = decided_additions(t), decided_settings(t)
    removed = requests(t, ["remove_stock"]).withColumn("_q", F.lit(None).cast(T.LongType()))
    parts = [reqs.select("request_id", "product_id", F.col("target_id").alias("warehouse_id"),
                         F.lit(kind).alias("kind"), F.col("_q").alias("amount"))
             for reqs, kind in ((added.filter("applied"), ADD), (put.filter("applied"), SET), (removed, REMOVE))]
    refused = added.drop("_wh", "_pr").unionByName(put).filter(~F.col("applied")).select("request_id", "reason")
    named = F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(named), refused


def place_orders_with_restocking(t: StoreTables, as_of: dt.date) -> tuple[Checkout, DataFrame]:
    """Decide every checkout of the log between the stock changes around it.

    Returns the decided checkouts and the refused stock requests (request_id, reason).
    """
    changes, refused = stock_changes(t)
    return place_orders(t, as_of, changes), refused
