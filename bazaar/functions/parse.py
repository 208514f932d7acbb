"""Lenient parsing of typed form values, as Spark column expressions.

Form values arrive as text.  The store reads whole numbers the way a lenient
integer reader does (blanks around, optional sign, decimal digits of any
script) and prices the way a lenient float reader does (also a decimal point
and an exponent).  Digits of other scripts are mapped to ASCII with one
``translate`` whose table is built from the Unicode database, so parsing
stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script by their ASCII forms."""
    src, dst = _digit_table()
    return F.translate(col, src, dst)


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


_INT_RE = r"^[+-]?[0-9]+$"
_FLOAT_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_int(col: Column) -> Column:
    """The integer a lenient reader takes from the text, NULL if it is not one."""
    text = ascii_digits(strip_blanks(col))
    return F.when(text.rlike(_INT_RE), text.try_cast(T.LongType()))


def lenient_decimal(col: Column, scale: int = 2, precision: int = 12) -> Column:
    """A decimal number rounded half away from zero, NULL if it does not parse
    or does not fit the target precision."""
    text = ascii_digits(strip_blanks(col))
    wide = text.try_cast(T.DecimalType(38, 10))
    rounded = F.round(wide, scale)
    return F.when(text.rlike(_FLOAT_RE), rounded.try_cast(T.DecimalType(precision, scale)))


def is_blank(col: Column) -> Column:
    """NULL or empty text counts as missing."""
    return col.isNull() | (col == "")
