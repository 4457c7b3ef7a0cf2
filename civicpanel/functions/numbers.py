"""Numeric coercion and arithmetic with the panel's NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or scientific decimal text, e.g. "12", "-0.5", "9.5E-3". Text such as
# "N/A", "NaN", "Infinity" or "1.5d" is not a number for the feeds.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Value that the facility file uses for a suppressed measure.
SUPPRESSED = -999999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(c) -> Column:
    """True when a text value reads as a decimal number."""
    return _col(c).rlike(NUMERIC_PATTERN)


def to_double(c) -> Column:
    """Text to double; anything that is not decimal text gives NULL."""
    c = _col(c)
    return F.when(numeric_text(c), c.try_cast("double"))


def to_long(c) -> Column:
    """Text to bigint; integral text exactly, other decimals through double."""
    c = _col(c)
    return F.when(numeric_text(c),
                  F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint")))


def to_long_or_zero(c) -> Column:
    """Count reading used by zero-filled feeds: NULL or non-numeric gives 0."""
    return F.coalesce(to_long(c), F.lit(0).cast("bigint"))


def per_capita(count, population, per: int = 100000) -> Column:
    """Rate per ``per`` residents; NULL when the population is 0 or missing."""
    return F.try_divide(_col(count).cast("double"), _col(population)) * F.lit(float(per))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when the denominator is 0 or either side is missing."""
    return F.try_divide(_col(num).cast("double"), _col(den))


def sentinel_to_null(c, value: float = SUPPRESSED) -> Column:
    """Read the suppression sentinel as missing."""
    c = _col(c)
    return F.when(c != F.lit(value), c)
