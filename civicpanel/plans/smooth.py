"""Weekly occupancy as a daily line that keeps every week's mean and doesn't jump at week ends."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = ("inpatient_percent_occupied", "icu_percent_occupied")

# The line with the least squared day-to-day changes bends evenly within each
# week, and the bends solve 8/7, 33/7, 8/7 (a tridiagonal system) for the steps
# between weekly means. That system's inverse has a closed form in this root.
_SIDE, _MIDDLE = 8 / 7, 33 / 7
_ROOT = (_MIDDLE + math.sqrt(_MIDDLE**2 - 4 * _SIDE**2)) / 2
_FADE = -_SIDE / _ROOT


def week_bends(values: Column) -> Column:
    """For weekly values w0 ... wn, the n bends between neighbouring weeks."""
    n = F.size(values) - 1
    power = lambda k: F.pow(F.lit(_FADE**2), k)
    weight = lambda i, j: (F.pow(F.lit(_FADE), F.abs(i - j)) * (1 - power(F.least(i, j) + 1)) * (1 - power(n - F.greatest(i, j)))
                           / (_ROOT * (1 - _FADE**2) * (1 - power(n + 1))))
    places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.aggregate(places, F.lit(0.0), lambda total, j:
                                                     total + weight(i, j) * (F.get(values, j + 1) - F.get(values, j))))


def daily_smooth(weekly: DataFrame, keys: Sequence[str] = ("state", "fips"), shares: Sequence[str] = SHARES) -> DataFrame:
    """Seven rows per row of ``weekly`` (keys, county, collection_week, shares), the shares smoothed.

    Weeks that follow each other without a gap or a missing share form a run,
    and runs don't affect each other. A run's weeks stand in one array.
    """
    rows = weekly.select(*keys, "collection_week", F.explode(F.array(*[
        F.struct(F.lit(c).alias("share"), F.col(c).alias("value")) for c in shares])).alias("m")).select(*keys, "collection_week", "m.*") \
        .where(F.col("value").isNotNull())
    number = F.row_number().over(Window.partitionBy(*keys, "share").orderBy("collection_week"))
    runs = rows.withColumn("run", F.date_sub("collection_week", 7 * number)).groupBy(*keys, "share", "run").agg(
        F.array_sort(F.collect_list(F.struct("collection_week", "value"))).alias("weeks"))
    runs = runs.withColumn("bends", week_bends(F.col("weeks.value")))
    bend = lambda i: F.coalesce(F.get("bends", i), F.lit(0.0))
    around = runs.select(*keys, "share", F.explode(F.transform("weeks", lambda w, i: F.struct(
        w["collection_week"].alias("collection_week"), w["value"].alias("value"),
        F.when(i > 0, bend(i - 1)).otherwise(0.0).alias("before"), bend(i).alias("after")))).alias("w")).select(*keys, "share", "w.*")
    wide = around.groupBy(*keys, "collection_week").agg(*[
        F.max(F.when(F.col("share") == c, F.struct("value", "before", "after"))).alias(f"_{c}") for c in shares])
    day = F.col("day")
    on_day = lambda c: (F.col(f"_{c}.value") + F.col(f"_{c}.before") * ((13 * day - day * day) / 14 - 13 / 7)
                        + F.col(f"_{c}.after") * ((day * day + day) / 14 - 8 / 7)).alias(c)
    return weekly.select(*keys, "county", "collection_week").join(wide, [*keys, "collection_week"], "left") \
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(6)))).select(
            "state", "county", "fips", "collection_week", F.date_add("collection_week", day).alias("date"), *[on_day(c) for c in shares])
