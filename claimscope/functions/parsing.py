"""Blank tests and text-to-number and text-to-date parsing for raw claim text.

Raw claims arrive with every column as text. These expressions decide what is
blank, what is a number and what is a date, the same way in every job, and they
stay inside whole-stage code generation (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional fraction (or a fraction
# alone), optional exponent. Text such as NaN, Infinity, 1d, 1,250.00 or $4500
# is not a number; spaces at both ends are ignored.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date layouts with the digits they take: the compact form and ISO. The digits
# are checked first, since a date parser also takes signs and longer years.
DATE_PATTERNS = {"yyyyMMdd": r"^[0-9]{8}\z", "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, or empty once trailing spaces are removed (a lone space is blank)."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def blank_to(c: str | Column, value: str = "Unknown") -> Column:
    """Replaces a blank value with ``value`` and keeps any other text as it is."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(value)).otherwise(c)


def parse_number(c: str | Column) -> Column:
    """Parses text to a double, or NULL when the text is not a plain number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_claim_date(c: str | Column) -> Column:
    """Reads ``yyyyMMdd``, then ``yyyy-MM-dd``; anything else (or an impossible date) is NULL."""
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(digits), F.try_to_date(c, p)) for p, digits in DATE_PATTERNS.items()])


def null_if_export_blank(c: str | Column) -> Column:
    """A client-export cell that is exactly 'NULL' or exactly '' is missing."""
    c = _col(c)
    return F.when(c.isin("NULL", ""), F.lit(None).cast("string")).otherwise(c)


def not_blank_or_unknown(c: str | Column) -> Column:
    """True for a real identifier: not NULL, not '' and not the 'Unknown' sentinel."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit("Unknown"))
