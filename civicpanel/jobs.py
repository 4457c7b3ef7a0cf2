"""Job entry points: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs read only the
feeds they need (the feed filter reaches the Parquet scan) and compose the
builders in ``civicpanel.plans``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.plans import (
    anomaly, as_known, county, demographics, forecast, hospital, names, nowcast, overlap, pages, signals, smooth, state,
)
from civicpanel.plans import feeds as feed_reports
from civicpanel.plans import zip as zips
from civicpanel.sources import feeds
from civicpanel.plans.publish import PUBLISHED_TABLES, publish_root, row_counts
from civicpanel.session import materialize
from civicpanel.sources import sinks
from civicpanel.sources.tables import Tables

HOME_STATE = "QN"
DRILLDOWN_NAME = "Marrowfield"

# First days of the months for which the panel's past states are kept.
AUDIT_DAYS = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(7, 14)]

COUNTY_PANEL_FEEDS = ("county_cases", "county_confirmed_deaths", "county_probable_deaths",
                      "county_tests", "county_positivity")
STATE_FEEDS = ("state_hospitalized", "state_testing", "state_cases", "state_confirmed_deaths",
               "state_probable_deaths")


def _publish(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish tables as one committed version and return them read back."""
    schemas = {name: df.schema for name, df in tables.items()}
    root = publish_root(spark, data_dir, "_".join(tables))
    sinks.publish_tables(spark, tables, root)
    return {name: sinks.read_published(spark, root, name, schemas[name]) for name in tables}


def _latest(t: Tables, *names: str) -> DataFrame:
    """Latest complete fetches of the named feeds (parsed inside the job's plan)."""
    return feeds.latest_features(t.feed_pages, list(names))


def _latest_shared(t: Tables, *names: str) -> DataFrame:
    """Latest complete fetches of several feeds, parsed once for a multi-branch job.

    Each branch of such a job reads one feed; materializing the parsed
    features in the shared folder keeps the pages from being parsed per branch.
    """
    return materialize(feeds.latest_features(t.feed_pages, list(names)), "latest-features")


# ---------------------------------------------------------------- feed pages

def _quarantine_pages(spark: SparkSession, data_dir: str, status: DataFrame) -> DataFrame:
    """Write the pages that are not ok to the quarantine table and return it."""
    bad = feed_reports.page_quarantine(Tables(spark, data_dir).feed_pages, status)
    root = publish_root(spark, data_dir, "feed_page_quarantine")
    sinks.publish_tables(spark, {"feed_page_quarantine": bad}, root, fmt="parquet")
    return sinks.read_published(spark, root, "feed_page_quarantine", bad.schema)


def feed_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the page status table and quarantines pages that are not ok."""
    status = materialize(feeds.page_status(Tables(spark, data_dir).feed_pages), "page-status")
    _quarantine_pages(spark, data_dir, status)
    return _publish(spark, data_dir, {"feed_page_status": feed_reports.feed_page_check(status)})["feed_page_status"]


def feed_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table of unusable pages and returns it."""
    return _quarantine_pages(spark, data_dir, materialize(feeds.page_status(Tables(spark, data_dir).feed_pages), "page-status"))


def feed_latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.latest_fetch(feeds.page_status(Tables(spark, data_dir).feed_pages))


def feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_features(feeds.latest_features(Tables(spark, data_dir).feed_pages))


def _complete(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Page status and the features of every complete fetch."""
    status = materialize(feeds.page_status(pages), "page-status")
    return status, feeds.complete_features(pages, status)


def feed_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_shape_drift(*_complete(Tables(spark, data_dir).feed_pages))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_revisions(*_complete(feeds.select_feeds(
        Tables(spark, data_dir).feed_pages, [f for f in feeds.FEED_DAY0 if f not in feed_reports.REVISION_EXCLUDED_FEEDS])))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = Tables(spark, data_dir).feed_pages
    latest = feeds.latest_fetch(feeds.page_status(pages))
    return feed_reports.feed_coverage(latest, feeds.latest_features(pages, list(feeds.ENTITY_ROW_FEEDS)))


def fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.fetch_latency(Tables(spark, data_dir).feed_pages)


# ---------------------------------------------------------------- county panels

def county_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return county.county_cases(_latest(t, "county_cases"), t.county_codes, t.county_population)


def _county_cases_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished county series, written once for reports that read it several times."""
    return materialize(county_cases(spark, data_dir), "county-cases")


def county_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return county.county_deaths(_latest_shared(t, "county_confirmed_deaths", "county_probable_deaths"), t.county_codes)


def county_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return county.county_tests(_latest(t, "county_tests"), t.county_codes)


def county_tests_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return county.county_tests_unmatched(_latest(t, "county_tests"), t.county_codes)


def county_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which county each unmatched name of the testing feed means, where that is certain."""
    t = Tables(spark, data_dir)
    f = _latest_shared(t, "county_tests")
    return names.county_name_matches(materialize(county.county_tests_unmatched(f, t.county_codes), "unmatched-names"), f, t.county_codes)


def county_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return county.county_positivity(_latest(t, "county_positivity"), t.county_codes)


def _hospital_weekly_all(t: Tables) -> DataFrame:
    return hospital.hospital_weekly_all_states(hospital.facility_dedup(t.facility_weeks), t.county_codes)


def county_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the county panel (missing values as NA) and returns it as written."""
    panel = build_county_panel(spark, data_dir)
    return _publish(spark, data_dir, {"county_panel": panel})["county_panel"]


def build_county_panel(spark: SparkSession, data_dir: str, features: DataFrame | None = None,
                       facilities: DataFrame | None = None) -> DataFrame:
    """The county panel from the latest fetches and all facility rows, or from those given."""
    t = Tables(spark, data_dir)
    rows = t.facility_weeks if facilities is None else facilities
    f = features if features is not None else _latest_shared(t, *COUNTY_PANEL_FEEDS)
    return county.county_panel(
        county.county_cases(f, t.county_codes, t.county_population),
        county.county_deaths(f, t.county_codes),
        county.county_tests(f, t.county_codes),
        county.county_positivity(f, t.county_codes),
        hospital.hospital_daily(hospital.hospital_weekly_all_states(
            hospital.facility_dedup(rows, ["collection_week", "state", "fips_code", *hospital.CAPACITY]), t.county_codes)))


def county_drilldown(spark: SparkSession, data_dir: str, state: str = HOME_STATE, name: str = DRILLDOWN_NAME) -> DataFrame:
    """County panel rows of the county called exactly ``name``; only its state's pages and facilities are read."""
    t = Tables(spark, data_dir)
    features = materialize(feeds.latest_features(t.feed_pages.where(F.col("state") == state), list(COUNTY_PANEL_FEEDS)),
                           "latest-features")
    panel = build_county_panel(spark, data_dir, features, hospital.facilities_of_state(t.facility_weeks, state))
    return county.county_drilldown(panel, t.county_codes, state, name)


def county_page_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every county's page, in one folder each, and returns the index of pages.

    ``county_page`` reads a page back; a further run replaces all pages at once.
    """
    t = Tables(spark, data_dir)
    f = _latest_shared(t, *COUNTY_PANEL_FEEDS, "zip_cases")
    tables = {"county_rows": pages.on_pages(build_county_panel(spark, data_dir, f), t.county_codes),
              "zip_rows": pages.on_pages(build_zip_panel(spark, data_dir, f), t.county_codes)}
    root = publish_root(spark, data_dir, "county_pages")
    sinks.publish_tables(spark, tables, root, fmt="parquet", partition_by=pages.PAGE)
    stored = [sinks.read_published(spark, root, name, df.schema) for name, df in tables.items()]
    return pages.page_index(t.county_codes, *stored)


def county_page(spark: SparkSession, data_dir: str, state: str, county: str) -> tuple[DataFrame, DataFrame]:
    """The county panel rows and the ZIP panel rows of one published page, named by state and county slug."""
    root = publish_root(spark, data_dir, "county_pages")
    rows, areas = (pages.page(sinks.read_published(spark, root, name), state, county) for name in ("county_rows", "zip_rows"))
    return rows, areas


def county_panel_as_known(spark: SparkSession, data_dir: str, days: Sequence[dt.date] = AUDIT_DAYS) -> DataFrame:
    """The county panel as the pages and reports known before each of ``days`` gave it."""
    t = Tables(spark, data_dir)
    return as_known.county_panel_as_known(feeds.select_feeds(t.feed_pages, COUNTY_PANEL_FEEDS), t.facility_weeks, t.county_codes,
                                          t.county_population, days)


def case_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the last 14 days' new cases will come to, by the reporting delays seen in earlier fetches."""
    t = Tables(spark, data_dir)
    status, features = _complete(feeds.select_feeds(t.feed_pages, ["county_cases"]))
    latest = feeds.latest_fetch(status).select("fetch_id", F.lit(True).alias("newest"))
    fetches = feeds.complete_fetches(status).join(latest, "fetch_id", "left").withColumn("latest", F.col("newest").isNotNull())
    return nowcast.case_nowcast(materialize(nowcast.reported_changes(features, fetches, t.county_codes, nowcast.RECENT_DAYS),
                                            "reported-changes"))


def county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the names table and returns it as written."""
    names = county.county_names(Tables(spark, data_dir).county_codes)
    return _publish(spark, data_dir, {"county_names": names})["county_names"]


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return county.map_layer(_county_cases_once(spark, data_dir), t.county_codes)


def top_counties_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    return county.top_counties_per_capita(_county_cases_once(spark, data_dir))


def cumulative_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    f = _latest_shared(t, "county_cases", "county_confirmed_deaths", "county_probable_deaths", "county_tests")
    return county.cumulative_snapshot(county.county_cases(f, t.county_codes, t.county_population),
                                      county.county_deaths(f, t.county_codes),
                                      county.county_tests(f, t.county_codes))


def recent_change_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return county.recent_change_county(_county_cases_once(spark, data_dir))


def level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return county.level_trend(_county_cases_once(spark, data_dir))


def case_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.case_trend_test(_county_cases_once(spark, data_dir))


def county_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.county_hotspot_clusters(_county_cases_once(spark, data_dir), Tables(spark, data_dir).zip_overlap)


def case_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    _, features = _complete(feeds.select_feeds(t.feed_pages, ["county_cases"]))
    return county.case_backfill(features, t.county_codes)


def case_count_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    _, features = _complete(feeds.select_feeds(t.feed_pages, ["county_cases"]))
    return county.case_count_versions(features, t.county_codes)


def congregate_facility_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return county.congregate_facility_table(_latest(t, "congregate_facilities"), t.county_codes)


def congregate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per congregate facility between each state's last two complete fetches."""
    pages = feeds.select_feeds(Tables(spark, data_dir).feed_pages, ["congregate_facilities"])
    status = materialize(feeds.page_status(pages), "page-status")
    fetches = feed_reports.recent_fetches(status, 2)
    features = feeds.complete_features(pages, status.join(fetches.select("fetch_id"), "fetch_id", "left_semi"))
    return county.congregate_changes(features, fetches)


def state_county_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    f = _latest_shared(t, "county_cases", "state_cases")
    return county.state_county_reconcile(state.state_cases(f),
                                         county.county_cases(f, t.county_codes, t.county_population))


# ---------------------------------------------------------------- state series

def state_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.state_hospital(_latest(Tables(spark, data_dir), "state_hospitalized"))


def state_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.state_testing(_latest(Tables(spark, data_dir), "state_testing"))


def state_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.state_cases(_latest(Tables(spark, data_dir), "state_cases"))


def state_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.state_deaths(_latest_shared(Tables(spark, data_dir), "state_confirmed_deaths", "state_probable_deaths"))


def state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the statewide table sorted by state and date (NA for missing)."""
    panel = build_state_panel(spark, data_dir).orderBy("state", "date")
    return _publish(spark, data_dir, {"state_panel": panel})["state_panel"]


def build_state_panel(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    f = features if features is not None else _latest_shared(Tables(spark, data_dir), *STATE_FEEDS)
    return state.state_panel(state.state_hospital(f), state.state_testing(f), state.state_cases(f),
                             state.state_deaths(f))


def daily_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.daily_headline(build_state_panel(spark, data_dir))


def state_positivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.state_positivity_check(state_testing(spark, data_dir))


def state_rank_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return state.state_rank_per_capita(materialize(state_cases(spark, data_dir), "state-cases"), t.county_codes, t.county_population)


# ---------------------------------------------------------------- demographics

def age_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.age_daily(_latest_shared(Tables(spark, data_dir), *demographics.AGE_FEEDS))


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = demographics.age_summary(_latest_shared(Tables(spark, data_dir), *demographics.AGE_FEEDS))
    return s.drop("grp")


def race_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = demographics.race_summary(_latest_shared(Tables(spark, data_dir), *demographics.RACE_FEEDS))
    return s.drop("grp")


def state_age_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.state_age_adjusted(materialize(age_daily(spark, data_dir), "age-daily"), Tables(spark, data_dir).group_population)


def age_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    s = demographics.age_summary(_latest_shared(t, *demographics.AGE_FEEDS))
    return demographics.group_rates(s, t.group_population, "age", "age")


def race_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    s = demographics.race_summary(_latest_shared(t, *demographics.RACE_FEEDS))
    return demographics.group_rates(s, t.group_population, "race", "race")


# ---------------------------------------------------------------- ZIP panels

def zip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the home jurisdiction's crosswalk and returns it as written."""
    t = Tables(spark, data_dir)
    xw = zips.zip_crosswalk(t.zip_overlap, t.county_codes, HOME_STATE)
    return _publish(spark, data_dir, {"zip_crosswalk": xw})["zip_crosswalk"]


def zip_crosswalk_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return zips.zip_crosswalk_all_states(t.zip_overlap, t.county_codes)


def zip_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the ZIP panel (missing values as NA) and returns it as written."""
    return _publish(spark, data_dir, {"zip_panel": build_zip_panel(spark, data_dir)})["zip_panel"]


def build_zip_panel(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    f = features if features is not None else _latest(t, "zip_cases")
    return zips.zip_panel(f, t.zip_population, zips.zip_crosswalk_all_states(t.zip_overlap, t.county_codes))


def zip_cases_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZIP's daily cases shared out to the counties it reaches into, in whole cases."""
    t = Tables(spark, data_dir)
    return zips.zip_cases_shared(build_zip_panel(spark, data_dir), t.zip_overlap, t.county_codes)


def zip_drilldown(spark: SparkSession, data_dir: str, state: str = HOME_STATE, name: str = DRILLDOWN_NAME) -> DataFrame:
    """ZIP panel rows of the county called exactly ``name``; only its state's pages are read."""
    t = Tables(spark, data_dir)
    features = feeds.latest_features(t.feed_pages.where(F.col("state") == state), ["zip_cases"])
    return zips.zip_drilldown(build_zip_panel(spark, data_dir, features), t.county_codes, state, name)


def zip_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return zips.zip_smoothed(build_zip_panel(spark, data_dir))


def recent_change_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return zips.recent_change_zip(materialize(build_zip_panel(spark, data_dir), "zip-panel"))


def zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return zips.zip_hotspots(recent_change_zip(spark, data_dir), t.zip_population)


def zip_population_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return zips.zip_population_gaps(_latest(t, "zip_cases"), t.zip_population)


def zip_county_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return zips.zip_county_reconcile(build_zip_panel(spark, data_dir), county_cases(spark, data_dir))


# ---------------------------------------------------------------- hospital reports

def facility_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.facility_dedup(Tables(spark, data_dir).facility_weeks)


def facility_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the facility rows that the roll-up cannot use to a quarantine table and returns it."""
    bad = hospital.facility_quarantine(Tables(spark, data_dir).facility_weeks)
    root = publish_root(spark, data_dir, "facility_quarantine")
    sinks.publish_tables(spark, {"facility_quarantine": bad}, root, fmt="parquet")
    return sinks.read_published(spark, root, "facility_quarantine", bad.schema)


def facility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check counts per state; rows the roll-up cannot use go to a quarantine table."""
    facility_quarantine(spark, data_dir)
    return hospital.facility_check(Tables(spark, data_dir).facility_weeks)


def facility_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.facility_latest(Tables(spark, data_dir).facility_weeks, HOME_STATE)


def _hospital_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = hospital.facilities_of_state(t.facility_weeks, HOME_STATE)
    return hospital.hospital_weekly(hospital.facility_dedup(rows), t.county_codes, HOME_STATE)


def hospital_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the county-week history and its latest week as two tables (NA for missing)."""
    weekly = materialize(_hospital_weekly_rows(spark, data_dir), "hospital-weekly")
    out = _publish(spark, data_dir, {"hospital_weekly": weekly,
                                     "hospital_latest": hospital.hospital_latest(weekly)})
    return out["hospital_weekly"]


def hospital_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_latest(_hospital_weekly_rows(spark, data_dir))


def hospital_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_daily(_hospital_weekly_rows(spark, data_dir))


def hospital_weekly_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hospital_weekly_all(Tables(spark, data_dir))


def hospital_daily_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county's occupancy as a smooth daily line with the weekly means."""
    return smooth.daily_smooth(materialize(hospital_weekly_all_states(spark, data_dir), "hospital-weekly"))


def hospital_weekly_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-by-week totals with suppressed values taken as 0 and as 4."""
    t = Tables(spark, data_dir)
    return hospital.hospital_weekly_bounds(hospital.facility_dedup(t.facility_weeks), t.county_codes)


def state_weekly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.state_weekly_occupancy(hospital_weekly_all_states(spark, data_dir))


def county_occupancy_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.county_occupancy_rank(hospital_weekly_all_states(spark, data_dir))


def hospital_covid_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hospital.hospital_covid_weekly(hospital.facility_dedup(t.facility_weeks), t.county_population)


def case_admission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.case_admission_lag(materialize(hospital_covid_weekly(spark, data_dir), "covid-weekly"),
                                       _county_cases_once(spark, data_dir))


def facility_week_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.facility_week_changes(facility_dedup(spark, data_dir))


def facility_reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.facility_reporting_completeness(Tables(spark, data_dir).facility_weeks)


def reporting_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.reporting_gap_runs(Tables(spark, data_dir).facility_weeks)


def occupancy_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.occupancy_quantiles_approx(facility_dedup(spark, data_dir))


def facility_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.facility_count_approx(Tables(spark, data_dir).facility_weeks)


def revision_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.revision_sample(Tables(spark, data_dir).facility_weeks)


def county_weekly_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.county_weekly_alignment(hospital_weekly_all_states(spark, data_dir),
                                            county_cases(spark, data_dir))


# ---------------------------------------------------------------- analysis

def overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.overlap_components(Tables(spark, data_dir).zip_overlap)


def new_cases_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.new_cases_forecast(_county_cases_once(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_backtest(_county_cases_once(spark, data_dir))


def occupancy_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.occupancy_anomaly(facility_dedup(spark, data_dir))


# ---------------------------------------------------------------- publishing

def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six dashboard tables from the latest complete fetches and publish them as one set.

    Bad pages are quarantined first; every feed's latest fetch is parsed once
    and shared by all six tables; the set becomes visible only when its
    manifest is committed. Returns (table_name, rows) counted from the files.
    """
    t = Tables(spark, data_dir)
    pages = t.feed_pages
    status = materialize(feeds.page_status(pages), "page-status")
    _quarantine_pages(spark, data_dir, status)
    chosen = feeds.latest_fetch(status).select("fetch_id")
    chosen_pages = status.join(chosen, "fetch_id", "left_semi").select("fetch_id", "page_no", "ordinal_offset")
    f = materialize(feeds.fetch_features(pages, chosen_pages), "latest-features")
    tables = {
        "county_panel": build_county_panel(spark, data_dir, f),
        "zip_panel": build_zip_panel(spark, data_dir, f),
        "age_summary": demographics.age_summary(f).drop("grp"),
        "race_summary": demographics.race_summary(f).drop("grp"),
        "state_panel": build_state_panel(spark, data_dir, f).orderBy("state", "date"),
        "county_names": county.county_names(t.county_codes),
    }
    root = publish_root(spark, data_dir, "daily_refresh")
    sinks.publish_tables(spark, {n: tables[n] for n in PUBLISHED_TABLES}, root)
    return row_counts(spark, sinks.current_manifest(spark, root))
