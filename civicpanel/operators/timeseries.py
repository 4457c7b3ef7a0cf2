"""Window operators over keyed daily series.

Every function takes explicit partition keys and an order column: a series'
row order is data (the date or the feed position), never the physical order of
rows. A window spec partitioned by the series keys shuffles once, and all
columns computed over the same spec share that exchange and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from civicpanel.functions.dates import add_days


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys: Sequence[str], order) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_col(order))


def date_from_position(position, first_day: str) -> Column:
    """Date the n-th observation (0-based) as first_day + n, whatever it says."""
    return add_days(first_day, position)


def difference(c, w: WindowSpec) -> Column:
    """Cumulative to daily: value minus the previous row's; NULL on the first row."""
    return _col(c) - F.lag(_col(c)).over(w)


def clamp_negative(c) -> Column:
    """Negative changes become 0; a missing change stays missing."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("bigint")).otherwise(c)


def difference_clamped(c, w: WindowSpec) -> Column:
    return clamp_negative(difference(c, w))


def rolling_mean(c, w: WindowSpec, k: int = 7) -> Column:
    """Trailing mean of k rows; NULL unless all k rows exist and are non-NULL."""
    frame = w.rowsBetween(-(k - 1), Window.currentRow)
    c = _col(c)
    return F.when(F.count(c).over(frame) == k, F.avg(c).over(frame))


def running_total(c, w: WindowSpec) -> Column:
    """Daily to cumulative; NULL from the first missing value onward."""
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = _col(c)
    return F.when(F.count(c).over(frame) == F.count(F.lit(1)).over(frame), F.sum(c).over(frame))
