"""Estimates of recent new cases once late reports are in.

Reports arrive late, so the last days of a series always look too low. Every
complete fetch of a state's case feed shows how low a day looked at a given
age; the latest fetch shows what came of it. The ratio of the two, summed over
all counties and fetches of the state, is the factor for days of that age now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.numbers import to_long
from civicpanel.operators.timeseries import clamp_negative, date_from_position, series_window
from civicpanel.plans.county import county_slugs
from civicpanel.sources.feeds import FEED_DAY0, day_row_cells

RECENT_DAYS = 14


def reported_changes(features: DataFrame, fetches: DataFrame, codes: DataFrame, days: int) -> DataFrame:
    """(state, fips, date, age, new_cases, latest) as each fetch reported them; a missing count leaves both its changes missing.

    ``fetches`` has fetch_id, n_features (one a day) and latest. Of fetches
    that aren't their state's latest, only the last ``days`` days are parsed into counts.
    """
    age = (F.col("n_features") - 1 - F.col("ordinal")).cast("int")
    rows = features.join(fetches.select("fetch_id", "n_features", "latest"), "fetch_id").withColumn("age", age) \
        .where(F.col("latest") | (F.col("age") <= days)).dropDuplicates(["fetch_id", "ordinal"])
    counts = day_row_cells(rows).select("state", "fetch_id", "ordinal", "age", "latest", F.lower("key").alias("slug_key"),
                                        to_long("value").alias("cases")).join(county_slugs(codes), ["state", "slug_key"])
    w = series_window(["fetch_id", "state", "fips"], "ordinal")
    change = F.when(F.col("ordinal") - F.lag("ordinal").over(w) == 1, F.col("cases") - F.lag("cases").over(w))
    return counts.select("state", "fips", date_from_position("ordinal", FEED_DAY0["county_cases"]).alias("date"), "age", "latest",
                         clamp_negative(change).alias("new_cases"))


def case_nowcast(changes: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Reported new cases of the last ``days`` days per county, the factor for their age, and the estimate."""
    latest = changes.where("latest")
    settled = latest.where(F.col("age") >= days).select("state", "fips", "date", F.col("new_cases").alias("settled"))
    early = changes.where(~F.col("latest") & (F.col("age") < days)).select("state", "fips", "date", "age", "new_cases")
    factors = early.join(settled, ["state", "fips", "date"]).where("new_cases IS NOT NULL AND settled IS NOT NULL") \
        .groupBy("state", "age").agg(F.sum("settled").alias("settled"), F.sum("new_cases").alias("early")) \
        .where("settled > 0 AND early > 0").select("state", "age", (F.col("settled") / F.col("early")).alias("factor"))
    return latest.where(F.col("age") < days).join(factors, ["state", "age"], "left") \
        .withColumn("factor", F.coalesce("factor", F.lit(1.0))) \
        .select("state", "fips", "date", "age", F.col("new_cases").alias("reported"), "factor",
                (F.col("new_cases") * F.col("factor")).alias("estimate"))
