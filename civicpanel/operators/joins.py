"""Joins of series, and filters by a dimension's name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_series_full(series: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Align series on the union of their keys (the key columns are merged)."""
    out = series[0]
    for s in series[1:]:
        out = out.join(s, list(on), "full")
    return out


def filter_by_lookup(df: DataFrame, names: DataFrame, name_col: str, name: str,
                     key: Sequence[str]) -> DataFrame:
    """Keep rows whose key belongs to the dimension row(s) named exactly ``name``.

    An unknown name yields an empty result rather than an error.
    """
    chosen = names.where(F.col(name_col) == F.lit(name)).select(*key).distinct()
    return df.join(chosen, list(key), "left_semi").select(*df.columns)
