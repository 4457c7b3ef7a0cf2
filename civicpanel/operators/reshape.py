"""Spreading weekly rows over days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsample_weekly(df: DataFrame, week_col: str, date_col: str = "date", days: int = 7) -> DataFrame:
    """Repeat each weekly row for week start + 0 .. days-1; values are copied."""
    seq = F.sequence(F.col(week_col), F.date_add(F.col(week_col), days - 1))
    return df.withColumn(date_col, F.explode(seq))
