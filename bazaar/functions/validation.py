"""Field rules for signups, profiles and payments, as column expressions.

Patterns are full matches.  ``(?U)`` makes ``\\d`` and ``\\s`` cover digits and
white space of every script, and ``\\z`` anchors at the true end of the text,
so a trailing newline fails where the rule says it must.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.parse import is_blank

PAYMENT_METHODS = ["Credit Card", "Cash on Delivery"]
STAFF_ROLES = ["admin", "staff"]

# Card rules: 16 digits; holder made of ASCII letters and white space;
# expiry MM/YY with month 01-12.
CARD_NUMBER_RE = r"(?U)^\d{16}\z"
HOLDER_RE = r"(?U)^[A-Za-z\s]+\z"
EXPIRY_RE = r"(?U)^(0[1-9]|1[0-2])/\d{2}\z"

# Email: text without @ or blanks, @, the same, a dot, the same; one final
# newline is tolerated.
EMAIL_RE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\n?\z"


def strong_password(pw: Column) -> Column:
    """At least 8 characters with an ASCII upper, lower, digit and one other."""
    return (
        (F.length(pw) >= 8)
        & pw.rlike("[A-Z]")
        & pw.rlike("[a-z]")
        & pw.rlike("[0-9]")
        & pw.rlike("[^A-Za-z0-9]")
    )


def valid_email(email: Column) -> Column:
    return F.coalesce(email.rlike(EMAIL_RE), F.lit(False))


def expiry_ok(expiry: Column, as_of: Column) -> Column:
    """MM/YY that is not before the month of ``as_of`` and whose first day is
    not after ``as_of`` plus ten years."""
    from bazaar.functions.parse import ascii_digits

    fmt = F.coalesce(expiry.rlike(EXPIRY_RE), F.lit(False))
    month = F.substring(expiry, 1, 2).try_cast(T.IntegerType())
    year = ascii_digits(F.substring(expiry, 4, 2)).try_cast(T.IntegerType()) + 2000
    first_day = F.make_date(year, month, F.lit(1))
    in_range = (first_day >= F.trunc(as_of, "month")) & (
        first_day <= F.add_months(as_of, 120)
    )
    return fmt & F.coalesce(in_range, F.lit(False))


def payment_reason(method: Column, card: Column, holder: Column, expiry: Column,
                   as_of: Column) -> Column:
    """First failed payment rule, NULL when the payment part is valid."""
    is_card = method == "Credit Card"
    return (
        F.when(~F.coalesce(method.isin(PAYMENT_METHODS), F.lit(False)), F.lit("bad_method"))
        .when(is_card & ~F.coalesce(card.rlike(CARD_NUMBER_RE), F.lit(False)),
              F.lit("bad_card_number"))
        .when(is_card & (is_blank(holder) | ~F.coalesce(holder.rlike(HOLDER_RE), F.lit(False))),
              F.lit("bad_holder"))
        .when(is_card & ~expiry_ok(expiry, as_of), F.lit("bad_expiry"))
    )


def card_reason(method: Column, card: Column, holder: Column, expiry: Column,
                as_of: Column) -> Column:
    """The card part of ``payment_reason`` only (method assumed valid)."""
    is_card = method == "Credit Card"
    return (
        F.when(is_card & ~F.coalesce(card.rlike(CARD_NUMBER_RE), F.lit(False)),
               F.lit("bad_card_number"))
        .when(is_card & (is_blank(holder) | ~F.coalesce(holder.rlike(HOLDER_RE), F.lit(False))),
              F.lit("bad_holder"))
        .when(is_card & ~expiry_ok(expiry, as_of), F.lit("bad_expiry"))
    )


def password_reason(pw: Column, confirm: Column) -> Column:
    """password_mismatch or weak_password, NULL when both hold."""
    return (
        F.when(~F.coalesce(pw == confirm, F.lit(False)), F.lit("password_mismatch"))
        .when(~F.coalesce(strong_password(pw), F.lit(False)), F.lit("weak_password"))
    )
