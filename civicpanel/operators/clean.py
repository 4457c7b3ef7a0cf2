"""Row conditions for cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def paired_present(a: str, b: str) -> Column:
    """True when both or neither of a capacity/occupied pair is missing."""
    return F.col(a).isNull() == F.col(b).isNull()
