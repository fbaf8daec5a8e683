"""Lenient readers for the text columns of the sales export.

Every sales column arrives as text and a fair share of it is dirty. These
helpers turn text into typed values without ever failing a row: anything
unreadable becomes NULL. They are plain Column expressions, so they stay
inside whole-stage code generation and run the same under ANSI mode on or
off.

The readers, all applied to text with outer spaces trimmed unless noted:

* ``key_bigint`` / ``key_int`` - an optional sign and ASCII digits that fit
  the type (``'0042'`` is 42, ``'12.0'`` is no key).
* ``money`` - an exact ``decimal(24,6)``; exponents allowed (``'1e2'``),
  currency signs or decimal commas are not (``'$12.50'``, ``'12,99'``).
* ``num`` - a double written as a plain or scientific number.
* ``whole`` - a decimal number truncated toward zero to a 32-bit int, NULL
  when out of range (a 14-digit quantity is NULL).
* ``strict_date`` - untrimmed text that is exactly a valid ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# ASCII digits only.
DIGITS = r"^[0-9]+\z"
# A character that no plain or scientific decimal number (12, -3.5, .5, 5., 1e2) holds.
# Casts also take line breaks, type letters and digits of other scripts; of text without such
# characters they take exactly these numbers.
NOT_IN_NUMBERS = r"[^0-9+.eE-]"
# Calendar date text in the export's only valid layout.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Price as the export should write it: optional minus, digits, up to two decimals.
PRICE_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

MONEY_TYPE = "decimal(24,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with outer spaces removed (other white space is kept)."""
    return F.trim(_col(c))


def key_bigint(c: str | Column) -> Column:
    """Trimmed text as bigint when it is an optional sign and digits in range."""
    t = trimmed(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def key_int(c: str | Column) -> Column:
    """Trimmed text as int when it is an optional sign and digits in range."""
    t = trimmed(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def customer_key(c: str | Column = "customer_id") -> Column:
    """The customer a sales line belongs to, or NULL when its text gives none."""
    return key_bigint(c)


def money(c: str | Column = "price") -> Column:
    """Trimmed text as an exact decimal amount, NULL if unreadable or too large."""
    t = trimmed(c)
    return F.when(~t.rlike(NOT_IN_NUMBERS), t.try_cast(MONEY_TYPE))


def num(c: str | Column = "quantity") -> Column:
    """Trimmed text as a double, NULL unless it is a plain or scientific number."""
    t = trimmed(c)
    return F.when(~t.rlike(NOT_IN_NUMBERS), t.try_cast("double"))


def whole(c: str | Column) -> Column:
    """Trimmed text read as a decimal number, truncated toward zero to int."""
    t = trimmed(c)
    # Digits before the point are the answer unless an exponent moves it; a cast would round
    plain = F.substring_index(t, ".", 1)
    integer = F.when(plain.isin("", "+", "-"), F.lit(0)).otherwise(plain.try_cast("int"))
    moved = t.try_cast("decimal(38,18)").try_cast("int")
    has_exponent = t.contains("e") | t.contains("E")
    return F.when(num(c).isNotNull(), F.when(has_exponent, moved).otherwise(integer))


def strict_date(c: str | Column = "order_date") -> Column:
    """Untrimmed text as a date when it is exactly a valid yyyy-MM-dd.

    The pattern admits only that layout, so a plain cast (which rejects
    impossible days such as 2023-02-30) reads it without a date formatter.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def year_month(date_col: Column) -> Column:
    """'yyyy-MM' of a date column, NULL for NULL."""
    return F.date_format(date_col, "yyyy-MM")


def order_year_month(c: str | Column = "order_date") -> Column:
    """'yyyy-MM' of date text that is exactly a valid yyyy-MM-dd, else NULL.

    Valid text already starts with its year and month, so they are cut from
    it rather than formatted from a parsed date.
    """
    c = _col(c)
    return F.when(strict_date(c).isNotNull(), F.substring(c, 1, 7))


def money_total(amount: Column) -> Column:
    """Exact sum of amounts, rounded half up to cents, as double.

    NULL when the group has no amount, as SQL sum gives.
    """
    return F.round(F.sum(amount), 2).cast("double")


def mean_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to cents, as double; NULL for no rows.

    ``total`` is a sum of ``MONEY_TYPE`` amounts. A decimal quotient is itself
    rounded, so the half cent is decided by the remainder of whole numbers.
    """
    millionths = (F.abs(total) * 1_000_000).cast("decimal(38,0)")
    cent = F.nullif(count, F.lit(0)).cast("decimal(18,0)") * 10_000
    doubled = (millionths * 2 + cent).cast("decimal(38,0)")
    whole_cents = (doubled - doubled % (cent * 2)) / (cent * 2)
    return (F.signum(total.cast("double")) * whole_cents.cast("bigint") / 100).cast("double")


def cents(amount: Column) -> Column:
    """An exact amount rounded half up to cents, as double."""
    return F.round(amount, 2).cast("double")
