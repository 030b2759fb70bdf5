"""Parsing of text cells from uploaded files: dates, amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in uploads, tried in this order.
DATE_PATTERNS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss")

# Text removed from an amount before it is read: commas, blanks and the
# currency marks ₹, $, "Rs." and "Rs" in any case.
AMOUNT_NOISE = r"(?i)(rs\.?|[₹$,\s])"
# What must remain: one signed decimal literal with an optional exponent.
AMOUNT_LITERAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
# A count written as a whole number, optionally with a zero fraction.
WHOLE_NUMBER = r"^-?[0-9]+(\.0*)?$"


def parse_date(c: Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """The trimmed text read by the first fitting pattern, as a DATE; null
    when no pattern fits or the date does not exist."""
    t = F.trim(c)
    return F.to_date(F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in patterns]))


def clean_amount(c: Column, mode: str = "signed") -> Column:
    """One signed number from amount text, or null.

    ``mode='digits_only'`` instead keeps only digits and dots before reading,
    which drops signs and exponents.
    """
    if mode == "digits_only":
        stripped = F.regexp_replace(c, r"[^0-9.]", "")
        return F.when(stripped.rlike(r"^[0-9]*\.?[0-9]+$|^[0-9]+\.$"), stripped).try_cast("double")
    stripped = F.regexp_replace(c, AMOUNT_NOISE, "")
    return F.when(stripped.rlike(AMOUNT_LITERAL), stripped.try_cast("double"))


def whole_count(c: Column) -> Column:
    """A count cell such as ``12`` or ``12.0`` as BIGINT, else null."""
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_NUMBER), F.regexp_extract(t, r"^(-?[0-9]+)", 1).try_cast("bigint"))


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
