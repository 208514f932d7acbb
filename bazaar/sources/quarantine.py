"""Loading the store tables with key and foreign-key checks.

Each table is read with its declared types.  A row is quarantined, under the
first rule it breaks, when

- ``key_null``: a key column is NULL;
- ``key_repeated``: its key occurs on more than one row (in the request log
  only differing rows under one request id count; identical redeliveries are
  normal);
- ``missing_reference``: a parent it must name does not exist (address,
  order and payment owners; both sides of stock rows and supplier links).
  Order lines naming an unknown product are kept: a line may outlive its
  product.

Every other row goes to the snapshot unchanged, so per table the snapshot
and the quarantine together hold exactly the input rows.  The checks shuffle
keys alone and write down those that fail, normally few.  Whole rows are then
held against that short list as they are read, and need no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.session import cut
from bazaar.sources.tables import SCHEMAS, StoreTables

KEYS = {
    "category": ["category_id"],
    "warehouse": ["warehouse_id"],
    "person": ["person_id"],
    "address": ["address_id"],
    "product": ["product_id"],
    "warehouse_stock": ["warehouse_id", "product_id"],
    "wholesaler": ["wholesaler_id"],
    "wholesaler_product": ["wholesaler_id", "product_id"],
    "shop_order": ["order_id"],
    "order_line": ["order_line_id"],
    "payment": ["order_id"],
    "request_log": ["request_id"],
}

# (column, parent table, parent key) that must exist.
REFERENCES = {
    "address": [("person_id", "person", "person_id")],
    "shop_order": [("person_id", "person", "person_id")],
    "order_line": [("order_id", "shop_order", "order_id")],
    "payment": [("order_id", "shop_order", "order_id")],
    "warehouse_stock": [("warehouse_id", "warehouse", "warehouse_id"), ("product_id", "product", "product_id")],
    "wholesaler_product": [("wholesaler_id", "wholesaler", "wholesaler_id"), ("product_id", "product", "product_id")],
}

QUARANTINE_SCHEMA = "table_name string, row_key bigint, rule string, row_json string"


def _repeated_keys(name: str, df: DataFrame) -> DataFrame:
    """Key values that break ``key_repeated``."""
    keys = KEYS[name]
    df = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if name == "request_log":
        row = F.xxhash64(*[F.col(c) for c in df.columns])
        return df.select(*keys, row.alias("_row")).groupBy(*keys).agg(
            F.min("_row").alias("_a"), F.max("_row").alias("_b")).filter("_a != _b").select(*keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*keys)


def _missing_parents(t: StoreTables, df: DataFrame, column: str, parent: str, key: str) -> DataFrame:
    """Values of ``column`` that name no row of the parent table."""
    parents = getattr(t, parent).select(F.col(key).alias(column)).hint("merge")
    return df.select(column).filter(F.col(column).isNotNull()).distinct().join(parents, column, "left_anti")


def broken_keys(t: StoreTables, names: list[str]) -> DataFrame:
    """(table_name, check, k0, k1): the key values that fail a check.

    ``check`` is -1 for repeated keys, else the position of the reference.
    """
    parts = []
    for name in names:
        df = getattr(t, name)
        found = [(-1, _repeated_keys(name, df))]
        found += [(i, _missing_parents(t, df, *ref)) for i, ref in enumerate(REFERENCES.get(name, []))]
        for check, bad in found:
            values = [F.col(c) for c in bad.columns] + [F.lit(None).cast(T.LongType())]
            parts.append(bad.select(F.lit(name).alias("table_name"), F.lit(check).alias("check"),
                                    values[0].alias("k0"), values[1].alias("k1")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _flagged(df: DataFrame, broken: DataFrame, name: str, check: int, columns: list[str], flag: str) -> DataFrame:
    """``df`` with ``flag`` true where the values of ``columns`` failed the check."""
    bad = broken.filter((F.col("table_name") == name) & (F.col("check") == check)).select(
        *[F.col(f"k{i}").alias(f"_k{i}") for i in range(len(columns))], F.lit(True).alias(flag))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_k{i}") for i, c in enumerate(columns)])
    return df.join(bad, same, "left").drop(*[f"_k{i}" for i in range(len(columns))])


def check_table(t: StoreTables, name: str, broken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of one store table, given its broken keys."""
    df = getattr(t, name)
    cols = df.columns
    keys = KEYS[name]
    flagged = _flagged(df, broken, name, -1, keys, "_rep")
    missing = F.lit(False)
    for i, (column, _, _) in enumerate(REFERENCES.get(name, [])):
        flagged = _flagged(flagged, broken, name, i, [column], f"_ref{i}")
        missing = missing | F.col(column).isNull() | F.col(f"_ref{i}").isNotNull()
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rule = (F.when(any_null, F.lit("key_null"))
            .when(F.col("_rep").isNotNull(), F.lit("key_repeated"))
            .when(missing, F.lit("missing_reference")))
    flagged = flagged.withColumn("_rule", rule)
    valid = flagged.filter(F.col("_rule").isNull()).select(*cols)
    bad = flagged.filter(F.col("_rule").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col(cols[0]).cast(T.LongType()).alias("row_key"),
        F.col("_rule").alias("rule"), F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("row_json"))
    return valid, bad


def check_tables(t: StoreTables, names=None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Valid rows of every table and one quarantine of all rejected rows."""
    names = list(names or SCHEMAS)
    broken = cut(broken_keys(t, names), "broken-keys")
    valid, bad = {}, []
    for name in names:
        v, b = check_table(t, name, broken)
        valid[name] = v
        bad.append(b)
    return valid, reduce(lambda a, b: a.unionByName(b), bad)
