"""Age-band and race-group snapshots, daily series and population rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.numbers import per_capita, to_long, to_long_or_zero
from civicpanel.functions.text import age_label, recode
from civicpanel.operators.aggregate import filter_latest
from civicpanel.operators.timeseries import date_from_position
from civicpanel.plans.county import feed
from civicpanel.sources.feeds import FEED_DAY0, day_row_cells

AGE_FEEDS = ("age_cases", "age_confirmed_deaths", "age_probable_deaths")
RACE_FEEDS = ("race_cases", "race_confirmed_deaths", "race_probable_deaths")

# Display labels of the race groups (feed attribute names lower-cased).
RACE_LABELS = {"african_american": "Black", "asian": "Asian", "white": "White",
               "hispanic": "Hispanic", "other": "Other"}


def _group_values(features: DataFrame, feed_name: str, value: str, zero_fill: bool) -> DataFrame:
    cells = day_row_cells(feed(features, feed_name))
    reader = to_long_or_zero if zero_fill else to_long
    return cells.select("state", date_from_position("ordinal", FEED_DAY0[feed_name]).alias("date"),
                        F.lower("key").alias("grp"), reader("value").alias(value))


def group_daily(features: DataFrame, feeds: tuple[str, str, str], zero_fill: bool) -> DataFrame:
    """(state, date, grp) present in all three feeds with cases and both deaths."""
    cases = _group_values(features, feeds[0], "cases", zero_fill)
    conf = _group_values(features, feeds[1], "confirmed_deaths", zero_fill)
    prob = _group_values(features, feeds[2], "probable_deaths", zero_fill)
    df = cases.join(conf, ["state", "date", "grp"], "inner").join(prob, ["state", "date", "grp"], "inner")
    return df.withColumn("deaths", F.col("confirmed_deaths") + F.col("probable_deaths"))


def age_daily(features: DataFrame) -> DataFrame:
    df = group_daily(features, AGE_FEEDS, zero_fill=True)
    return df.select("state", "date", F.col("grp").alias("band"), "cases", "confirmed_deaths",
                     "probable_deaths", "deaths")


def _latest_known(daily: DataFrame, unknown_pattern: str) -> DataFrame:
    """Rows on each state's latest shared date, then without the unknown bucket."""
    return filter_latest(daily, "date", ["state"]).where(~F.col("grp").contains(unknown_pattern))


def age_summary(features: DataFrame) -> DataFrame:
    """Latest confirmed cases and total deaths by age band, per state."""
    df = _latest_known(group_daily(features, AGE_FEEDS, zero_fill=True), "unknown")
    return df.select("state", age_label("grp").alias("age"), "grp",
                     F.col("cases").alias("Confirmed cases"), F.col("deaths").alias("Deaths"))


def race_summary(features: DataFrame) -> DataFrame:
    """Latest confirmed cases and total deaths by race group (no zero fill)."""
    df = _latest_known(group_daily(features, RACE_FEEDS, zero_fill=False), "not_available")
    return df.select("state", recode("grp", RACE_LABELS).alias("race"), "grp",
                     F.col("cases").alias("Confirmed cases"), F.col("deaths").alias("Deaths"))


def group_rates(summary: DataFrame, groups: DataFrame, dimension: str, label: str) -> DataFrame:
    """Cases and deaths per 100,000 residents of the group."""
    pop = groups.where(F.col("dimension") == F.lit(dimension)).select("state", "grp", "population")
    df = summary.join(pop, ["state", "grp"], "inner")
    return df.select("state", label, "population",
                     per_capita(F.col("Confirmed cases"), "population").alias("cases_100k"),
                     per_capita(F.col("Deaths"), "population").alias("deaths_100k"))


def state_age_adjusted(daily: DataFrame, groups: DataFrame) -> DataFrame:
    """Cases and deaths per 100,000 as if every state had the age structure of all states together.

    ``daily`` is age_daily; rates are those of the latest date that all its
    states cover. A state that lacks a band or its population has no rate.
    """
    people = groups.where(F.col("dimension") == "age").select("state", F.col("grp").alias("band"), "population")
    bands = people.groupBy("band").agg(F.sum("population").alias("people"))
    n, everyone = bands.agg(F.count(F.lit(1)), F.sum("people")).first()
    states = daily.select("state").distinct()
    covered = daily.groupBy("date").agg(F.count_distinct("state").alias("states")).where(F.col("states") == states.count())
    last = F.lit(covered.agg(F.max("date")).first()[0]).cast("date")
    rows = daily.where(F.col("date") == last).join(bands, "band").join(people, ["state", "band"]).where("population > 0")
    adjusted = lambda c: (F.sum(F.col("people") / F.lit(everyone) * F.col(c) / F.col("population")) * 100000.0).alias(f"{c}_100k")
    rates = rows.groupBy("state").agg(F.count(F.lit(1)).alias("bands"), adjusted("cases"), adjusted("deaths")).where(F.col("bands") == n)
    return states.where(last.isNotNull()).join(rates, "state", "left").select("state", last.alias("date"), "cases_100k", "deaths_100k")
