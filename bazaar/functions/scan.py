"""Running aggregates per key that stay parallel when one key is huge.

A window partitioned by a key puts all of that key's rows in one task.  When
one session or product can hold a third of all rows, that task becomes the
whole job.  ``running`` splits the ordering column into fixed-width buckets:

1. a window per (key, bucket) gives the running value inside each bucket;
   a bucket holds at most ``width`` distinct order values, so no task grows
   with the key;
2. a grouped aggregate per (key, bucket) gives each bucket's total, and a
   window per key over those totals (one row per bucket) gives the carry of
   all earlier buckets;
3. the two are combined by a join on (key, bucket).

The ordering column must be an integer that rises with the order (request
ids here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(fn: str, a: Column, b: Column) -> Column:
    if fn == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if fn == "min":
        return F.least(a, b)
    return F.greatest(a, b)


def running(df: DataFrame, keys: list[str], order: str, value: Column | str, out: str,
            fn: str = "sum", descending: bool = False, inclusive: bool = True,
            tiebreak: str | None = None, width: int | None = None) -> DataFrame:
    """Add ``out``: ``fn`` of ``value`` over the key's rows up to this one.

    ``descending`` runs from the highest ``order`` down; ``inclusive`` counts
    the row itself; ``tiebreak`` orders rows sharing an ``order`` value.
    NULL values are skipped, as in SQL aggregates.
    """
    return running_all(df, keys, order, {out: value}, fn, descending, inclusive, tiebreak, width)


def running_all(df: DataFrame, keys: list[str], order: str, values: dict[str, Column | str],
                fn: str = "sum", descending: bool = False, inclusive: bool = True,
                tiebreak: str | None = None, width: int | None = None) -> DataFrame:
    """``running`` for several values at once: one pass adds every column of
    ``values``, which maps the new column's name to the value it runs over."""
    width = width or DEFAULT_WIDTH
    agg = _AGGS[fn]
    d = df.select("*", F.floor(F.col(order) / F.lit(width)).alias("_sb"),
                  *[(F.col(v) if isinstance(v, str) else v).alias(f"_sv_{out}") for out, v in values.items()])
    sort = [F.col(order).desc() if descending else F.col(order).asc()]
    if tiebreak is not None:
        sort.append(F.col(tiebreak).desc() if descending else F.col(tiebreak).asc())
    inner = Window.partitionBy(*keys, "_sb").orderBy(*sort).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    totals = d.groupBy(*keys, "_sb").agg(*[agg(f"_sv_{out}").alias(f"_st_{out}") for out in values])
    bsort = F.col("_sb").desc() if descending else F.col("_sb").asc()
    outer = (Window.partitionBy(*keys) if keys else Window).orderBy(bsort).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_sb", *[agg(f"_st_{out}").over(outer).alias(f"_sc_{out}") for out in values])
    d = d.select("*", *[agg(f"_sv_{out}").over(inner).alias(f"_si_{out}") for out in values])
    return d.join(totals, [*keys, "_sb"], "inner").select(
        *df.columns, *[_combine(fn, F.col(f"_si_{out}"), F.col(f"_sc_{out}")).alias(out) for out in values])
