"""Shared machinery of the change operators.

A change operator reads a batch of requests from the log, decides for each
request whether it applies or which rule it fails first, and returns the new
tables.  Nothing is written in place.

- ``reason_chain`` turns ordered (condition, reason) pairs into the first
  failed rule.
- ``claim_first`` settles uniqueness inside a batch: among the requests that
  passed every other rule, the earliest claim on a key wins, and later
  requests win only when they come from the same owner (an entity renaming
  itself again).  It is a grouped minimum joined back, never a window over
  the key, so a contested key costs one partial aggregate.
- ``taken_by_other`` tests a key against the table before the batch.
- New ids are the table's largest id plus the request id: unique, unused and
  repeatable without ranking the batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Change:
    """The outcome of a change: new tables, the per-request report and rejects."""

    tables: dict[str, DataFrame]
    report: DataFrame
    rejects: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)


def reason_chain(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition holds, else NULL.

    A NULL condition counts as not failing.
    """
    expr = None
    for cond, reason in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def claim_first(df: DataFrame, key: Column, owner: str, ok: str = "_ok",
                order: str = "request_id", out: str = "_won") -> DataFrame:
    """Flag the rows that win their key among rows with ``ok`` true.

    The winner of a key is the owner of its earliest ok row; every ok row of
    that owner wins, other owners' rows lose.  Rows with ``ok`` false neither
    win nor block.
    """
    keyed = df.withColumn("_key", key)
    first = keyed.filter(F.col(ok)).groupBy("_key").agg(
        F.min_by(F.col(owner), F.col(order)).alias("_winner"))
    return keyed.join(first, "_key", "left").withColumn(
        out, F.col(ok) & F.coalesce(F.col(owner) == F.col("_winner"), F.lit(False))
    ).drop("_key")


def taken_by_other(df: DataFrame, key: Column, table: DataFrame, table_key: Column, table_id: str,
                   self_id: Column | None, out: str = "_taken") -> DataFrame:
    """Flag rows whose key is held, before the batch, by a row other than
    ``self_id`` (or by any row when ``self_id`` is None)."""
    owners = table.select(table_key.alias("_key"), F.col(table_id).alias("_oid")).filter(
        F.col("_key").isNotNull()).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_oid").alias("_lo"), F.max("_oid").alias("_hi"))
    keyed = df.withColumn("_key", key).join(owners, "_key", "left")
    if self_id is None:
        held = F.col("_n").isNotNull()
    else:
        held = (F.col("_n") > 1) | (F.col("_lo") != self_id) | (F.col("_hi") != self_id)
    return keyed.withColumn(out, F.coalesce(held, F.lit(False))).drop("_key", "_n", "_lo", "_hi")


def exists_in(df: DataFrame, col: str, table: DataFrame, table_col: str, out: str) -> DataFrame:
    """Flag rows whose ``col`` names a row of ``table``."""
    keys = table.select(F.col(table_col).alias("_ek")).distinct().withColumn(out, F.lit(True))
    return df.join(keys, F.col(col) == F.col("_ek"), "left").withColumn(
        out, F.coalesce(F.col(out), F.lit(False))).drop("_ek")


def with_new_ids(df: DataFrame, table: DataFrame, id_col: str, out: str, applied: str = "applied") -> DataFrame:
    """Give applied rows the id max(table id) + request_id; NULL otherwise."""
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast(T.LongType()).alias("_max")).withColumn("_k", F.lit(1))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k").withColumn(
        out, F.when(F.col(applied), F.col("_max") + F.col("request_id"))).drop("_k", "_max")


def outcome(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn("applied", F.col("reason").isNull())


def set_flag(table: DataFrame, id_col: str, ids: DataFrame, flag: str, value: bool) -> DataFrame:
    """The table with ``flag`` set to ``value`` on the rows named in ``ids``."""
    hit = ids.select(F.col(id_col).alias("_hit")).distinct()
    return table.join(hit, F.col(id_col) == F.col("_hit"), "left").withColumn(
        flag, F.when(F.col("_hit").isNotNull(), F.lit(value)).otherwise(F.col(flag))
    ).select(*table.columns)


def overwrite(table: DataFrame, id_col: str, updates: DataFrame, cols: list[str]) -> DataFrame:
    """The table with ``cols`` replaced from ``updates`` (keyed by ``id_col``)
    where an update exists; columns named ``_keep_<c>`` true keep the old value."""
    u = updates.select(F.col(id_col).alias("_uid"), *[F.col(c).alias(f"_u_{c}") for c in cols],
                       *[F.col(f"_keep_{c}") for c in cols if f"_keep_{c}" in updates.columns])
    joined = table.join(u, F.col(id_col) == F.col("_uid"), "left")
    out = []
    for c in table.columns:
        if c in cols:
            keep = F.col(f"_keep_{c}") if f"_keep_{c}" in u.columns else F.lit(False)
            out.append(F.when(F.col("_uid").isNotNull() & ~F.coalesce(keep, F.lit(False)), F.col(f"_u_{c}"))
                       .otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
