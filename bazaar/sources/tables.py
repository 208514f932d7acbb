"""Typed access to the store tables.

The store keeps twelve tables.  ``SCHEMAS`` declares each one; reading casts
the declared columns to their types and lets any further columns pass
through unchanged.  ``StoreTables`` is the bundle every operator receives: it
reads a table the first time it is asked for, so a job scans only what it
uses, and Catalyst prunes the columns and pushes the filters of each job down
to the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Form fields of a request, all strings as typed, NULL when not sent.
FORM_FIELDS = [
    "quantity", "address_id", "payment_method", "card_number", "cardholder_name",
    "expiration_date", "first_name", "last_name", "email", "password",
    "confirm_password", "role", "profile_picture", "token", "city",
    "street_address", "name", "description", "brand", "price", "photo",
    "category_id", "phone_number", "stock_quantity",
]

FORM = T.StructType([T.StructField(f, T.StringType()) for f in FORM_FIELDS])


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in cols])


L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "category": _schema(
        ("category_id", L), ("category_name", S), ("category_description", S),
        ("is_active", B)),
    "warehouse": _schema(
        ("warehouse_id", L), ("location_name", S), ("street_address", S),
        ("city", S), ("is_active", B)),
    "person": _schema(
        ("person_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("role", S), ("profile_picture", S), ("email_verified", B),
        ("email_verification_token", S), ("created_at", TS), ("is_active", B)),
    "address": _schema(
        ("address_id", L), ("person_id", L), ("city", S), ("street_address", S)),
    "product": _schema(
        ("product_id", L), ("product_name", S), ("product_description", S),
        ("brand", S), ("price", MONEY), ("photo", S), ("category_id", L),
        ("created_at", TS), ("is_active", B)),
    "warehouse_stock": _schema(
        ("warehouse_id", L), ("product_id", L), ("stock_quantity", I)),
    "wholesaler": _schema(
        ("wholesaler_id", L), ("wholesaler_name", S), ("phone_number", S),
        ("email", S), ("is_active", B)),
    "wholesaler_product": _schema(("wholesaler_id", L), ("product_id", L)),
    "shop_order": _schema(
        ("order_id", L), ("person_id", L), ("address_id", L), ("order_date", D),
        ("order_status", S), ("order_type", S), ("shipping_cost", MONEY),
        ("shipped_day", I), ("expected_delivery_day", I), ("shipped_date", D),
        ("delivery_date", D)),
    "order_line": _schema(
        ("order_line_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
        ("order_line_states", S)),
    "payment": _schema(
        ("order_id", L), ("payment_method", S), ("amount_payment_date", TS),
        ("payment_states", S), ("card_last_four_digits", S), ("cardholder_name", S),
        ("expiration_date", S)),
    "request_log": _schema(
        ("request_id", L), ("received_at", TS), ("ts", TS), ("session_id", L),
        ("person_id", L), ("action", S), ("target_id", L), ("product_id", L),
        ("form", FORM)),
}

TABLES = list(SCHEMAS)

# Tables whose size is fixed by the store's design, not by its traffic, and
# which may therefore be broadcast to every task.
FIXED_SIZE = frozenset({"category", "warehouse"})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their types; extra columns pass through.

    A whole number stored wider than declared stays so: changed stock may hold
    more units than the declared type.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present and (field.dataType, df.schema[field.name].dataType) == (I, L):
            cols.append(F.col(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table from ``root/name.parquet`` with its declared types."""
    path = os.path.join(root, f"{name}.parquet")
    return conform(spark.read.parquet(path), SCHEMAS[name])


class StoreTables:
    """The store's tables, read lazily from a folder or given as DataFrames."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, SCHEMAS[name]) if name in SCHEMAS else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def replace(self, **frames: DataFrame) -> "StoreTables":
        """A new bundle with some tables swapped, the rest shared."""
        merged = {n: getattr(self, n) for n in self._frames}
        merged.update(frames)
        out = StoreTables(self.spark, self.root)
        out._frames.update({n: conform(df, SCHEMAS[n]) for n, df in merged.items()})
        return out

    def bcast(self, name: str) -> DataFrame:
        """A fixed-size table marked for broadcast joins."""
        if name not in FIXED_SIZE:
            raise ValueError(f"{name} grows with the data and is not broadcast")
        return F.broadcast(getattr(self, name))


def requests(t: StoreTables, actions: Iterable[str] | str) -> DataFrame:
    """Distinct requests of the given actions from the request log.

    A redelivered request repeats its row with the same ``request_id``; the
    copies are identical, so one row per id is kept.  The action filter runs
    first so it reaches the Parquet scan.
    """
    if isinstance(actions, str):
        actions = [actions]
    actions = list(actions)
    log = t.request_log
    return log.filter(F.col("action").isin(actions)).dropDuplicates(["request_id"])
