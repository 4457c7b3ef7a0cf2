"""County-by-day panels built from the latest complete county feeds.

Inputs are feature DataFrames from ``civicpanel.sources.feeds`` (one row per
feature with its ``ordinal`` and attribute map) and the geography tables.
Series windows partition by (state, county key) and order by date, so each
county's history is one small window partition and work spreads over all
counties of all jurisdictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.dates import date_from_header
from civicpanel.functions.numbers import per_capita, to_double, to_long_or_zero
from civicpanel.functions.text import slugify, split_metric_name
from civicpanel.operators.aggregate import filter_latest
from civicpanel.operators.joins import filter_by_lookup
from civicpanel.operators.rank import top_n_per_group
from civicpanel.operators.timeseries import (
    date_from_position, difference_clamped, rolling_mean, series_window,
)
from civicpanel.sources.feeds import FEED_DAY0, day_row_cells, entity_row_cells

COUNTY_CASE_COLUMNS = ["state", "date", "county", "fips", "population", "cases", "new_cases",
                       "new_cases_avg", "new_cases_100k", "new_cases_100k_avg"]
COUNTY_PANEL_COLUMNS = COUNTY_CASE_COLUMNS + [
    "deaths", "new_deaths", "new_deaths_avg", "new_tests", "new_tests_avg", "pos", "pos_avg",
    "inpatient_percent_occupied", "icu_percent_occupied"]


def feed(features: DataFrame, name: str) -> DataFrame:
    return features.where(F.col("feed") == F.lit(name))


def coded_counties(codes: DataFrame) -> DataFrame:
    """County rows with a code: state, county (slug), fips, display_name."""
    return codes.where(F.col("fips").isNotNull()).select("state", "county", "fips", "display_name")


def county_slugs(codes: DataFrame, with_unknown: bool = False) -> DataFrame:
    """(state, slug_key) -> county, fips for case-insensitive attribute matching."""
    src = codes if with_unknown else codes.where(F.col("fips").isNotNull())
    return src.select("state", F.lower("county").alias("slug_key"), "county", "fips")


def day_row_county_values(features: DataFrame, feed_name: str, value_name: str) -> DataFrame:
    """(state, date, slug_key, value) from a day-row county feed; values 0-filled."""
    cells = day_row_cells(feed(features, feed_name))
    return cells.select(
        "state",
        date_from_position("ordinal", FEED_DAY0[feed_name]).alias("date"),
        F.lower("key").alias("slug_key"),
        to_long_or_zero("value").alias(value_name))


def county_cases(features: DataFrame, codes: DataFrame, population: DataFrame) -> DataFrame:
    """Cases, clamped new cases, new cases per 100k and their 7-day means."""
    values = day_row_county_values(features, "county_cases", "cases")
    # Each dimension is joined on its own so both stay plain small scans the
    # planner broadcasts (a join of two dimensions is estimated as their product).
    df = values.join(county_slugs(codes), ["state", "slug_key"], "inner") \
        .join(population.select("fips", "population"), "fips", "inner")
    w = series_window(["state", "fips"], "date")
    df = df.withColumn("new_cases", difference_clamped("cases", w))
    df = df.withColumn("new_cases_100k", per_capita("new_cases", "population"))
    df = df.withColumns({
        "new_cases_avg": rolling_mean("new_cases", w),
        "new_cases_100k_avg": rolling_mean("new_cases_100k", w),
    })
    return df.select(*COUNTY_CASE_COLUMNS)


def county_deaths(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Confirmed plus probable deaths on dates both feeds cover, unknown included."""
    dim = county_slugs(codes, with_unknown=True)
    confirmed = day_row_county_values(features, "county_confirmed_deaths", "confirmed") \
        .join(dim, ["state", "slug_key"], "inner")
    probable = day_row_county_values(features, "county_probable_deaths", "probable") \
        .join(dim.select("state", "slug_key", "county"), ["state", "slug_key"], "inner") \
        .drop("slug_key")
    df = confirmed.drop("slug_key").join(probable, ["state", "county", "date"], "inner")
    df = df.withColumn("deaths", F.col("confirmed") + F.col("probable"))
    w = series_window(["state", "county"], "date")
    df = df.withColumn("new_deaths", difference_clamped("deaths", w))
    df = df.withColumn("new_deaths_avg", rolling_mean("new_deaths", w))
    return df.select("state", "date", "county", "fips", "deaths", "new_deaths", "new_deaths_avg")


def county_test_rows(features: DataFrame) -> DataFrame:
    """Every (feature, day attribute) of the testing feed with its slug and window."""
    cells = entity_row_cells(feed(features, "county_tests"), "County")
    w = Window.partitionBy("state", "fetch_id", "ordinal").orderBy("day_pos")
    return cells.select(
        "state", "fetch_id", "ordinal", "day_pos", F.col("entity").alias("raw_name"),
        slugify("entity").alias("county"),
        date_from_header("key").alias("date"),
        to_long_or_zero("value").alias("new_tests"),
    ).withColumn("new_tests_avg", rolling_mean("new_tests", w))


def county_tests(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Daily tests per county dated from headers, 7-day mean in column order."""
    rows = county_test_rows(features)
    df = rows.join(coded_counties(codes).select("state", "county", "fips"), ["state", "county"], "inner")
    return df.select("state", "date", "county", "fips", "new_tests", "new_tests_avg")


def county_tests_unmatched(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Testing-feed county names whose slug matches no coded county of the state."""
    feats = feed(features, "county_tests").select(
        "state", F.try_element_at("attrs", F.lit("County")).alias("raw_name"))
    feats = feats.withColumn("slug", slugify("raw_name"))
    known = coded_counties(codes).select("state", F.col("county").alias("slug"))
    unmatched = feats.join(known, ["state", "slug"], "left_anti")
    return unmatched.groupBy("state", "raw_name", "slug").agg(F.count(F.lit(1)).alias("features")) \
        .select("state", "raw_name", "slug", "features")


def county_positivity(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Positivity and the feed's rolling average as fractions, one row per county-day."""
    cells = day_row_cells(feed(features, "county_positivity"))
    entity, metric = split_metric_name(F.lower("key"))
    cells = cells.select("state", "ordinal", entity.alias("county"), metric.alias("metric"),
                         (to_double("value") / F.lit(100.0)).alias("v"))
    cells = cells.where(F.col("metric").isin("percent_positive", "rolling_avg"))
    wide = cells.groupBy("state", "ordinal", "county").agg(
        F.max(F.when(F.col("metric") == "percent_positive", F.col("v"))).alias("pos"),
        F.max(F.when(F.col("metric") == "rolling_avg", F.col("v"))).alias("pos_avg"))
    df = wide.join(coded_counties(codes).select("state", "county", "fips"), ["state", "county"], "inner")
    return df.select("state", date_from_position("ordinal", FEED_DAY0["county_positivity"]).alias("date"),
                     "county", "fips", "pos", "pos_avg")


def county_panel(cases: DataFrame, deaths: DataFrame, tests: DataFrame, positivity: DataFrame,
                 hospital_daily: DataFrame) -> DataFrame:
    """The published county-by-day table; county_cases decides which rows exist."""
    df = cases.join(deaths.drop("fips"), ["state", "county", "date"], "left")
    df = df.join(tests.drop("fips"), ["state", "county", "date"], "left")
    df = df.join(positivity.drop("fips"), ["state", "county", "date"], "left")
    hosp = hospital_daily.select("state", "fips", "date", "inpatient_percent_occupied",
                                 "icu_percent_occupied")
    df = df.join(hosp, ["state", "fips", "date"], "left")
    return df.select(*COUNTY_PANEL_COLUMNS)


def county_drilldown(panel: DataFrame, codes: DataFrame, state: str, name: str) -> DataFrame:
    """Panel rows of the county whose display name is exactly ``name`` in ``state``."""
    return filter_by_lookup(panel, coded_counties(codes).where(F.col("state") == state), "display_name", name, ["state", "fips"])


def county_names(codes: DataFrame) -> DataFrame:
    """Display name, slug, code and state of every coded county."""
    return coded_counties(codes).select("display_name", "county", "fips", "state")


def cumulative_snapshot(cases: DataFrame, deaths: DataFrame, tests: DataFrame) -> DataFrame:
    """Latest cumulative cases, deaths and tests per county."""
    latest = filter_latest(cases, "date", ["state"]).select("state", "fips", "county", "date", "cases")
    d = deaths.select("state", "county", "date", "deaths")
    snap = latest.join(d, ["state", "county", "date"], "left")
    dates = latest.select("state", "county", F.col("date").alias("as_of"))
    t = (tests.where(F.col("date").isNotNull()).select("state", "county", "date", "new_tests")
         .join(dates, ["state", "county"], "inner")
         .where(F.col("date") <= F.col("as_of"))
         .groupBy("state", "county").agg(F.sum("new_tests").alias("total_tests")))
    snap = snap.join(t, ["state", "county"], "left")
    return snap.select("state", "fips", "county", "date", "cases", "deaths",
                       F.col("total_tests").cast("bigint").alias("total_tests"))


def window_sums_by_date(df: DataFrame, keys: list[str], value: str, labels: list[str], days: int = 14) -> DataFrame:
    """Per key, the sums of ``value`` over the last ``days`` calendar dates up to
    the state's latest date, over the ``days`` before those, and their change.

    Only keys with a row on the latest date are kept. ``labels`` are columns
    that are the same in all rows of a key. Absent dates are simply skipped.
    """
    latest = df.groupBy("state").agg(F.max("date").alias("as_of"))
    age = F.datediff(F.col("as_of"), F.col("date"))
    sums = df.select(*keys, *labels, "date", value).join(latest, "state").groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in labels], F.min(age).alias("age"),
        F.sum(F.when(age < days, F.col(value))).cast("bigint").alias("last14"),
        F.sum(F.when((age >= days) & (age < 2 * days), F.col(value))).cast("bigint").alias("prev14"))
    return sums.where(F.col("age") == 0).select(*keys, *labels, "last14", "prev14",
                                                (F.col("last14") - F.col("prev14")).alias("change"))


def recent_change_county(cases: DataFrame) -> DataFrame:
    """New cases in the last 14 days and the change from the 14 days before."""
    return window_sums_by_date(cases, ["state", "fips"], "new_cases", ["county"])


def level_trend(cases: DataFrame, threshold: float = 10.0, tolerance: float = 0.1) -> DataFrame:
    """Low/high level and increasing/steady/decreasing trend of the smoothed rate."""
    latest = cases.groupBy("state").agg(F.max("date").alias("as_of"))
    now = (cases.join(latest, "state").where(F.col("date") == F.col("as_of"))
           .select("state", "fips", "county", "as_of", F.col("new_cases_100k_avg").alias("now")))
    before = cases.select("state", "fips", F.date_add("date", 7).alias("as_of"),
                          F.col("new_cases_100k_avg").alias("before"))
    df = now.join(before, ["state", "fips", "as_of"], "left")
    level = F.when(F.col("now") >= threshold, "high").when(F.col("now") < threshold, "low")
    trend = (F.when(F.col("now").isNull() | F.col("before").isNull(), F.lit(None))
             .when(F.col("now") > F.col("before") * (1 + tolerance), "increasing")
             .when(F.col("now") < F.col("before") * (1 - tolerance), "decreasing")
             .otherwise("steady"))
    return df.select("state", "fips", "county", "now", "before", level.alias("level"),
                     trend.cast("string").alias("trend"))


def top_counties_per_capita(cases: DataFrame, n: int = 5) -> DataFrame:
    """Each state's n counties with the highest smoothed rate on its latest date."""
    latest = filter_latest(cases, "date", ["state"]).where(F.col("new_cases_100k_avg").isNotNull())
    ranked = top_n_per_group(latest, ["state"], [F.desc("new_cases_100k_avg"), F.asc("fips")], n)
    return ranked.select("state", F.col("rank").cast("int"), "date", "fips", "county",
                         "new_cases_100k_avg")


def map_layer(cases: DataFrame, codes: DataFrame) -> DataFrame:
    """Choropleth rows: cumulative cases per 100k with count and '1 in N' labels."""
    from civicpanel.functions.labels import one_in_n
    from civicpanel.functions.text import format_count

    latest = filter_latest(cases, "date", ["state"]).select("state", "fips", "cases", "population")
    counties = coded_counties(codes).select("state", "fips", F.col("display_name").alias("name"))
    df = counties.join(latest, ["state", "fips"], "left")
    df = df.withColumn("cases_per_100k", per_capita("cases", "population"))
    return df.select("state", "fips", "name", "cases_per_100k",
                     F.when(F.col("cases_per_100k").isNotNull(),
                            format_count("cases_per_100k")).alias("count_label"),
                     one_in_n(F.col("cases_per_100k") / F.lit(100000.0)).alias("one_in_label"))


def state_county_reconcile(state_cases: DataFrame, cases: DataFrame) -> DataFrame:
    """The state's own cumulative count against the sum of its counties, per day."""
    totals = cases.groupBy("state", "date").agg(F.sum("cases").cast("bigint").alias("county_total"))
    s = state_cases.select("state", "date", F.col("cases").alias("state_cases"))
    df = s.join(totals, ["state", "date"], "inner")
    return df.select("state", "date", "state_cases", "county_total",
                     (F.col("state_cases") - F.col("county_total")).alias("diff"))


def published_counts(features: DataFrame, codes: DataFrame) -> DataFrame:
    """(state, fips, date, fetch_id, fetched_at, cases): what each given county_cases fetch said of each county-day."""
    values = day_row_cells(feed(features, "county_cases")).select(
        "state", "fetch_id", "fetched_at",
        date_from_position("ordinal", FEED_DAY0["county_cases"]).alias("date"),
        F.lower("key").alias("slug_key"), to_long_or_zero("value").alias("cases"))
    return values.join(county_slugs(codes), ["state", "slug_key"], "inner") \
        .select("state", "fips", "date", "fetch_id", "fetched_at", "cases")


def case_backfill(features: DataFrame, codes: DataFrame) -> DataFrame:
    """First against latest published cumulative count per county-day over all fetches.

    ``features`` holds the county_cases features of every complete fetch. One
    aggregation per (state, fips, date) picks the earliest and latest fetch's
    value with min_by / max_by, which combine map-side before the shuffle, so
    a key seen in many fetches never gathers its rows in one place.
    """
    order = F.struct("fetched_at", "fetch_id")
    agg = published_counts(features, codes).groupBy("state", "fips", "date").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.min_by("cases", order).alias("first_cases"),
        F.max_by("cases", order).alias("latest_cases"))
    return agg.select("state", "fips", "date", F.col("fetches").cast("bigint"),
                      "first_cases", "latest_cases",
                      (F.col("latest_cases") - F.col("first_cases")).alias("revision"))


def case_count_versions(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Every published version of each county-day's count with the time it was valid.

    Successive fetches with equal counts are one version; of fetches at the
    same instant the one of greatest fetch_id counts.
    """
    key = ["state", "fips", "date"]
    said = published_counts(features, codes).groupBy(*key, "fetched_at").agg(F.max_by("cases", "fetch_id").alias("cases"))
    w = Window.partitionBy(*key).orderBy("fetched_at")
    starts = said.withColumn("before", F.lag("cases").over(w)).where(~F.col("cases").eqNullSafe(F.col("before")))
    return starts.select(*key, "cases", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(w).alias("valid_to"))


def congregate_counts(features: DataFrame) -> DataFrame:
    """Cases and deaths of every distinct congregate-facility feature of each fetch.

    A feature identical to an earlier one in every attribute but OBJECTID is
    a repeat and is dropped.
    """
    from civicpanel.functions.numbers import to_long

    f = feed(features, "congregate_facilities").select(
        "state", "fetch_id", F.map_filter("attrs", lambda k, v: k != F.lit("OBJECTID")).alias("a"))
    f = f.withColumn("a_key", F.to_json("a")).dropDuplicates(["state", "fetch_id", "a_key"])

    def attr(name):
        return F.try_element_at("a", F.lit(name))

    return f.select(
        "state", "fetch_id", attr("County").alias("county_name"), attr("Facility_Name").alias("facility_name"),
        attr("Facility_Type").alias("facility_type"),
        (to_long(attr("Staff_Cases")) + to_long(attr("Resident_Cases"))).alias("cases"),
        (to_long(attr("Staff_Deaths")) + to_long(attr("Resident_Deaths"))).alias("deaths"))


def congregate_facility_table(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Cases and deaths per congregate facility with its county code."""
    names = (coded_counties(codes).select("state", F.col("display_name").alias("county_name"), "fips")
             .groupBy("state", "county_name").agg(F.min("fips").alias("fips")))
    df = congregate_counts(features).join(names, ["state", "county_name"], "left")
    return df.select("state", "fips", "county_name", "facility_name", "facility_type", "cases", "deaths")


def congregate_changes(features: DataFrame, fetches: DataFrame) -> DataFrame:
    """Cases and deaths per facility in a state's latest fetch, and their change from the one before.

    ``fetches`` numbers each state's fetches from the latest (1) backwards
    (state, fetch_id, fetched_at, number). Features of one facility are added
    up; a missing number makes the sum missing.
    """
    facility = ["state", "county_name", "facility_name", "facility_type"]
    whole = lambda c: F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
    sums = congregate_counts(features).join(fetches.select("fetch_id", "number"), "fetch_id").groupBy(*facility, "number") \
        .agg(whole("cases").alias("cases"), whole("deaths").alias("deaths"))
    at = lambda n, c: F.max(F.when(F.col("number") == n, F.col(c)))
    both = sums.groupBy(*facility).agg(
        F.bool_or(F.col("number") == 1).alias("now"), F.bool_or(F.col("number") == 2).alias("before"),
        at(1, "cases").alias("cases"), at(1, "deaths").alias("deaths"),
        at(2, "cases").alias("old_cases"), at(2, "deaths").alias("old_deaths"))
    since = fetches.where("number = 2").select("state", F.col("fetched_at").alias("since"))
    status = F.when(F.col("since").isNotNull(), F.when(F.col("now") & F.col("before"), "kept")
                    .when(F.col("now"), "new").otherwise("gone"))
    return both.join(since, "state", "left").select(
        *facility, "since", status.alias("status"), "cases", (F.col("cases") - F.col("old_cases")).alias("new_cases"),
        "deaths", (F.col("deaths") - F.col("old_deaths")).alias("new_deaths"))
