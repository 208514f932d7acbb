"""Helpers that the text jobs share: added columns, row choice, lost plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bazaar.session import scratch_path


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns of these names, in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def with_arrow_columns(
    df: DataFrame,
    fields: list[StructField],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
) -> DataFrame:
    """Add columns that ``compute`` derives from each Arrow batch.

    A column of ``df`` that has the name of a new one is replaced, as
    ``withColumn`` does.
    """
    kept = without(df, [f.name for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [*batch.schema.names, *[f.name for f in fields]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))


def id_remainder(key: str, modulus: int) -> Column:
    """crc32 of the key's text modulo ``modulus``; a null key counts as empty."""
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus


def cut_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` in buckets of ``key`` to the checkpoint folder and read it back.

    Joins and groupings by ``key`` then leave these rows where they are, which
    pays where wide rows are joined more than once.  The catalog names the table
    only while this runs.
    """
    spark = df.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, name)
    table = f"`{path.rsplit('/', 1)[-1].replace('-', '_')}`"
    df.repartition(count, key).write.bucketBy(count, key).option("path", path).saveAsTable(table, format="parquet")
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return found
