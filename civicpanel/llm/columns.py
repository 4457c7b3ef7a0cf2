"""Column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, with ``value`` computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters other than space and U+0009 to U+000D."""
    return F.array_remove(F.split(text, SPACES), "")


def total(numbers: Column) -> Column:
    """The sum of an array of numbers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, b: a + b)
