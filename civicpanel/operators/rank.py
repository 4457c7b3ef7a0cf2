"""Top-k and ranking per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """Rows ranked 1..n within each group.

    With ``ties`` the rank is 1 + the number of strictly better rows (equal
    rows share a rank, so more than n rows may return); otherwise a full
    ordering gives 1, 2, 3, ... Spark plans the filter on a row_number or rank
    as a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    r = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, r.over(w)).where(F.col(rank_col) <= n)
