"""Reusable column expressions: money rounding, Unicode trimming, email cleansing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed email: something, an @, something, a dot, something; no spaces or second @.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

MONEY = "decimal(18,2)"


def utrim(col: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def blank(col: Column) -> Column:
    """True when null, empty or only white space; never null itself."""
    return F.coalesce(F.length(utrim(col)) == 0, F.lit(True))


def not_blank(col: Column) -> Column:
    return ~blank(col)


def round_money(col: Column) -> Column:
    """Round half-up to cents and store as decimal(18,2).

    Spark's ``round`` on decimals is exact and rounds half-up; ``bround`` would be
    half-even.  Sums are cast only after rounding so no precision is lost first.
    """
    return F.round(col, 2).cast(MONEY)


def cents(amount: Column) -> Column:
    """An amount of money as a whole number of cents."""
    return (amount * 100).cast("decimal(28,0)")


def from_cents(amount: Column) -> Column:
    return (amount.cast("decimal(20,0)") / 100).cast(MONEY)


def scaled(amount: Column, part: Column, whole: Column) -> Column:
    """The whole number nearest to ``amount * part / whole``, halves away from zero; null if ``whole`` is 0.

    All are whole numbers, ``part`` not negative.  Nothing is rounded before the one division.
    """
    up = F.abs(amount).cast("decimal(28,0)") * part * 2 + whole
    return F.signum(amount).cast("int") * F.call_function("div", up, F.nullif(whole, F.lit(0)) * 2)


def money(value) -> Column:
    """A decimal(18,2) literal."""
    return F.lit(value).cast(MONEY)


def clean_email(col: Column) -> Column:
    """Trimmed, lower-cased email; null when missing or malformed."""
    cleaned = F.lower(utrim(col))
    return F.when(cleaned.rlike(EMAIL_PATTERN), cleaned)


def full_name(first: Column, last: Column) -> Column:
    """``first last``; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


def age_in_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``, less one before the birthday.

    A 29 February birthday counts on 1 March in other years: the birthday has come when
    (month, day) of ``as_of`` is at or after that of the birth date.
    """
    years = F.year(as_of) - F.year(birth)
    before = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return F.coalesce((years - F.when(before, 1).otherwise(0)).cast("int"), F.lit(0))
