"""Money arithmetic and the profit tiers.

Money stays decimal end to end.  Totals are cast to ``TOTAL`` (28, 2); the
profit estimate keeps four places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(28, 2)
PROFIT = T.DecimalType(38, 4)

# Profit tiers: (inclusive upper price bound, margin rate, fixed fee per unit).
# The last tier has no upper bound.  Zero and negative prices fall in the first.
PROFIT_TIERS = [
    (Decimal("10"), Decimal("0.40"), Decimal("1.50")),
    (Decimal("50"), Decimal("0.30"), Decimal("2.00")),
    (Decimal("150"), Decimal("0.25"), Decimal("0")),
    (Decimal("500"), Decimal("0.20"), Decimal("0")),
    (Decimal("1000"), Decimal("0.15"), Decimal("0")),
    (Decimal("2500"), Decimal("0.12"), Decimal("0")),
    (Decimal("5000"), Decimal("0.10"), Decimal("0")),
    (None, Decimal("0.08"), Decimal("0")),
]


def _dec(value: Decimal, precision: int = 6, scale: int = 2) -> Column:
    return F.lit(value).cast(T.DecimalType(precision, scale))


def unit_margin(price: Column, tiers=PROFIT_TIERS) -> Column:
    """price × rate + fee for the tier the price falls in."""
    expr = None
    for bound, rate, fee in tiers:
        value = price * _dec(rate) + _dec(fee)
        if bound is None:
            expr = value if expr is None else expr.otherwise(value)
        else:
            cond = price <= _dec(bound, 12, 2)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def line_value(quantity: Column, price: Column) -> Column:
    """quantity × price as an exact decimal."""
    return quantity.cast(T.LongType()) * price


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)
