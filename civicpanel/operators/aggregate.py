"""Grouped reductions used by the hospital and crosswalk jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dominant_by_weight(df: DataFrame, key: Sequence[str], weight: Column, tiebreak: str,
                       cols: Sequence[str]) -> DataFrame:
    """Arg-max per key: the row with the greatest weight, missing weights last,
    ties to the smallest ``tiebreak``. A single partial/final aggregation."""
    order = F.struct(weight.isNull().alias("w_missing"), (-weight).alias("neg_w"),
                     F.col(tiebreak).alias("tb"))
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), order)
    return df.groupBy(*key).agg(picked.alias("_best")).select(*key, *[F.col("_best")[c].alias(c) for c in cols])


def filter_latest(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows at the greatest value of ``col`` (over the table, or per ``keys``).

    The maxima are one row per key group; joining them back avoids an
    unpartitioned window that would pull the table into one task.
    """
    latest = df.groupBy(*keys).agg(F.max(col).alias(col))
    if keys:
        return df.join(latest, [*keys, col], "left_semi").select(*df.columns)
    return df.join(F.broadcast(latest), [col], "left_semi").select(*df.columns)
