"""Running totals over a whole table, made from totals per partition.

The rows are put in order over many tasks and written once; then the sums
before each partition (one number per partition and group) are added to sums
inside the partitions.  No task sees more than one partition's rows, however
large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import cut


def with_running_totals(
    df: DataFrame, size: str, order: list[str], groups: list[str] | None = None
) -> DataFrame:
    """Add ``before`` (sum of ``size``) and ``position`` (number of earlier rows).

    Both start at 0 in every group and follow ``order``; nulls come first.
    Rows that agree in all of ``order`` follow each other in any order, which
    is then kept.  Without ``groups`` the table is one group.
    """
    groups = groups or []
    placed = (
        df.repartitionByRange(*[F.col(c) for c in [*groups, *order]])
        .sortWithinPartitions(*groups, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_line", F.monotonically_increasing_id())
    )
    placed = cut(placed, "ordered")
    keys = [*groups, "_part"]
    totals = placed.groupBy(*keys).agg(F.sum(size).alias("_sum"), F.count("*").alias("_count"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)],
        F.col("_part").alias("_of"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_count"),
    )
    same = F.col("_part") == F.col("_of")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_group{i}"))
    inside = Window.partitionBy(*keys).orderBy("_line").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("before", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .withColumn("position", F.count("*").over(inside))
        .join(totals, same)
        .withColumn("before", F.col("before") + F.col("_sum"))
        .withColumn("position", F.col("position") + F.col("_count"))
        .drop("_part", "_line", "_of", "_sum", "_count", *[f"_group{i}" for i in range(len(groups))])
    )
