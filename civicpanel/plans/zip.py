"""ZIP-level crosswalk, daily panel and derived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.numbers import NUMERIC_PATTERN, per_capita, to_long_or_zero
from civicpanel.operators.aggregate import dominant_by_weight
from civicpanel.operators.joins import filter_by_lookup
from civicpanel.operators.rank import top_n_per_group
from civicpanel.operators.timeseries import (
    date_from_position, difference_clamped, rolling_mean, series_window,
)
from civicpanel.plans.county import coded_counties, feed, window_sums_by_date
from civicpanel.sources.feeds import FEED_DAY0, entity_row_cells

ZIP_PANEL_COLUMNS = ["state", "date", "zip", "cases", "new_cases", "population", "cases_per_100k",
                     "fips", "county"]


def overlap_ratio(c) -> F.Column:
    """Overlap share as a number (plain or scientific text); unreadable is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMERIC_PATTERN), c.try_cast("double"))


def zip_crosswalk_all_states(overlap: DataFrame, codes: DataFrame) -> DataFrame:
    """Per state, each ZIP's county (of that state) with the largest total share.

    Overlap rows whose county code is not a coded county of the state are
    dropped before ranking; unreadable shares rank last and ties go to the
    lowest code. One partial + final aggregation per (state, zip).
    """
    counties = codes.where(F.col("fips").isNotNull()).select(
        "state", F.col("fips").alias("county_fips"), "county")
    rows = overlap.select("zip", "county_fips", overlap_ratio("tot_ratio").alias("ratio")) \
        .join(counties, "county_fips", "inner") \
        .withColumnRenamed("county_fips", "fips")
    best = dominant_by_weight(rows, ["state", "zip"], F.col("ratio"), "fips", ["fips", "county"])
    return best.select("state", "zip", "fips", "county")


def zip_crosswalk(overlap: DataFrame, codes: DataFrame, state: str) -> DataFrame:
    out = zip_crosswalk_all_states(overlap, codes.where(F.col("state") == F.lit(state)))
    return out.select("zip", "fips", "county")


def distinct_features(features: DataFrame) -> DataFrame:
    """Drop features identical (apart from OBJECTID) to an earlier one of the same fetch."""
    sig = F.to_json(F.map_filter("attrs", lambda k, v: k != F.lit("OBJECTID")))
    w = Window.partitionBy("fetch_id", "sig").orderBy("ordinal")
    return (features.withColumn("sig", sig).withColumn("copy_no", F.row_number().over(w))
            .where(F.col("copy_no") == 1).drop("sig", "copy_no"))


def zip_case_rows(features: DataFrame) -> DataFrame:
    """(state, zip, date, cases, new_cases): one series per ZIP of the latest ZIP feeds.

    Exact repeats of a feature count once; other features that report the
    same ZIP are added up per date before differences are taken.
    """
    cells = entity_row_cells(distinct_features(feed(features, "zip_cases")), "ZIP_CODE")
    df = cells.groupBy("state", F.col("entity").alias("zip"), "day_pos").agg(F.sum(to_long_or_zero("value")).alias("cases"))
    w = series_window(["state", "zip"], "day_pos")
    return df.select("state", "zip", date_from_position("day_pos", FEED_DAY0["zip_cases"]).alias("date"), "cases",
                     difference_clamped("cases", w).alias("new_cases"))


def zip_panel(features: DataFrame, zip_population: DataFrame, crosswalk_all: DataFrame) -> DataFrame:
    """Daily ZIP cases, clamped new cases, cases per 100k and the ZIP's county."""
    df = zip_case_rows(features).join(zip_population.select("zip", "population"), "zip", "inner")
    df = df.withColumn("cases_per_100k", per_capita("cases", "population"))
    return df.join(crosswalk_all, ["state", "zip"], "left").select(*ZIP_PANEL_COLUMNS)


def zip_cases_shared(panel: DataFrame, overlap: DataFrame, codes: DataFrame) -> DataFrame:
    """Each ZIP's daily cases dealt out in whole numbers to all counties of its state that it reaches into.

    Counties get their share by weight rounded down, and the cases left over
    go one each to those that lost most by this (ties: the lowest code).
    Weights are decimals and shares are compared by their exact remainders.
    The counties of a ZIP are few, so they travel as one array per ZIP and no
    rows are compared.
    """
    ratio, whole = overlap_ratio("tot_ratio"), "decimal(38,0)"
    weight = F.when(ratio > 0, (F.col("tot_ratio").try_cast("decimal(38,18)") * F.lit(10**18).cast("decimal(19,0)")).cast(whole))
    rows = overlap.select("zip", F.col("county_fips").alias("fips"), F.coalesce(weight, F.lit(0).cast(whole)).alias("weight")) \
        .join(coded_counties(codes).select("state", "fips", "county"), "fips")
    shares = rows.groupBy("state", "zip").agg(F.array_sort(F.collect_set(F.struct("fips", "county", "weight"))).alias("counties")) \
        .withColumn("total", F.aggregate("counties", F.lit(0).cast(whole), lambda n, c: (n + c["weight"]).cast(whole)))
    only = F.transform("counties", lambda c, i: c.withField("weight", F.when(i == 0, 1).otherwise(0).cast(whole)))
    shares = shares.withColumns({"counties": F.when(F.col("total") > 0, F.col("counties")).otherwise(only),
                                 "total": F.greatest("total", F.lit(1).cast(whole))})
    quota = lambda c: (F.col("cases").cast("decimal(19,0)") * c["weight"]).cast(whole)
    left = lambda c: F.pmod(quota(c), F.col("total"))
    parts = F.array_sort(F.transform("counties", lambda c: F.struct(
        (-left(c)).alias("order"), c["fips"].alias("fips"), c["county"].alias("county"),
        ((quota(c) - left(c)) / F.col("total")).cast("bigint").alias("cases"))))
    spare = F.col("cases") - F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, c: n + c["cases"])
    return panel.select("state", "date", "zip", "cases").join(shares, ["state", "zip"], "left").withColumn("parts", parts) \
        .withColumn("spare", spare).select("state", "date", "zip", "cases", F.posexplode_outer("parts").alias("place", "part"), "spare") \
        .select("state", "date", "zip", "part.fips", "part.county", F.when(F.col("part").isNull(), F.col("cases")).otherwise(
            F.col("part.cases") + (F.col("place") < F.col("spare")).cast("bigint")).alias("cases"))


def zip_drilldown(panel: DataFrame, codes: DataFrame, state: str, name: str) -> DataFrame:
    """ZIP panel rows of the ZIPs assigned to the county named exactly ``name``."""
    return filter_by_lookup(panel, coded_counties(codes).where(F.col("state") == state), "display_name", name, ["state", "fips"])


def zip_smoothed(panel: DataFrame) -> DataFrame:
    """The ZIP panel with 7-day means of new cases and new cases per 100k."""
    w = series_window(["state", "zip"], "date")
    df = panel.withColumn("new_cases_100k", per_capita("new_cases", "population"))
    return df.withColumns({"new_cases_avg": rolling_mean("new_cases", w),
                           "new_cases_100k_avg": rolling_mean("new_cases_100k", w)}) \
        .select(*ZIP_PANEL_COLUMNS, "new_cases_avg", "new_cases_100k", "new_cases_100k_avg")


def recent_change_zip(panel: DataFrame) -> DataFrame:
    """New cases in the last 14 days and the change from the 14 days before; a ZIP without a county counts too."""
    return window_sums_by_date(panel, ["state", "zip"], "new_cases", ["fips", "county"])


def zip_hotspots(recent: DataFrame, zip_population: DataFrame, n: int = 3) -> DataFrame:
    """The n ZIPs per county with the most new cases per 100k over 14 days."""
    df = recent.join(zip_population.select("zip", "population"), "zip", "inner")
    df = df.where(F.col("fips").isNotNull() & F.col("last14").isNotNull() & (F.col("population") != 0))
    df = df.withColumn("rate", per_capita("last14", "population"))
    df = top_n_per_group(df, ["state", "fips"], [F.desc("rate"), F.asc("zip")], n)
    return df.select("state", "fips", F.col("rank").cast("int"), "zip", "last14", "rate")


def zip_population_gaps(features: DataFrame, zip_population: DataFrame) -> DataFrame:
    """ZIPs of the latest ZIP feeds with no population row or a population of 0."""
    zips = feed(features, "zip_cases").select(
        "state", F.try_element_at("attrs", F.lit("ZIP_CODE")).alias("zip")).distinct()
    df = zips.join(zip_population.select("zip", "population"), "zip", "left")
    reason = F.when(F.col("population").isNull(), "missing").when(F.col("population") == 0, "zero")
    return df.select("state", "zip", reason.alias("reason")).where(F.col("reason").isNotNull())


def zip_county_reconcile(panel: DataFrame, cases: DataFrame) -> DataFrame:
    """County cumulative cases against the sum over the county's ZIPs, per day."""
    z = (panel.where(F.col("fips").isNotNull()).groupBy("state", "fips", "date")
         .agg(F.count(F.lit(1)).alias("zips"), F.sum("cases").alias("zip_total")))
    c = cases.select("state", "fips", "date", F.col("cases").alias("county_cases"))
    df = z.join(c, ["state", "fips", "date"], "inner")
    return df.select("state", "fips", "date", F.col("zips").cast("bigint"),
                     F.col("zip_total").cast("bigint"), "county_cases",
                     (F.col("county_cases") - F.col("zip_total")).cast("bigint").alias("diff"))
