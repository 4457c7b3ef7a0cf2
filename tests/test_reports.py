"""Values of published reports on small made-up inputs, and the drill-downs and quarantine tables on real-sized ones."""

import datetime as dt
import os

import pytest

from civicpanel import jobs
from civicpanel.plans import county, demographics, hospital
from civicpanel.sources import feeds
from civicpanel.sources.tables import Tables
from compare import normalized

FEATURES = "state string, feed string, fetch_id long, fetched_at timestamp, ordinal long, attrs map<string,string>"


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_race_summary_and_rates(spark):
    """The third feed starts a week later; all three end on the same day, whose missing count stays missing."""
    when, days = dt.datetime(2020, 12, 1), {"race_cases": 10, "race_confirmed_deaths": 10, "race_probable_deaths": 3}
    rows = [("QN", name, 1, when, n, {"OBJECTID": "1", "DATE": "0", "African_American": str(10 * n), "Asian": None, "Not_Available": "5"})
            for name, n_days in days.items() for n in range(n_days)]
    summary = demographics.race_summary(spark.createDataFrame(rows, FEATURES))
    got = {r.race: (r["Confirmed cases"], r.Deaths) for r in summary.collect()}
    assert got == {"Black": (90, 110), "Asian": (None, None)}
    groups = spark.createDataFrame([("QN", "race", "african_american", 1000), ("QN", "race", "asian", 0), ("QN", "age", "asian", 5)],
                                   "state string, dimension string, grp string, population long")
    rates = {r.race: (r.population, r.cases_100k, r.deaths_100k) for r in demographics.group_rates(summary, groups, "race", "race").collect()}
    assert rates == {"Black": (1000, 9000.0, 11000.0), "Asian": (0, None, None)}


def test_map_layer(spark):
    day = dt.date(2020, 12, 1)
    cases = spark.createDataFrame([("QN", "01", day, 12345, 100000), ("QN", "01", day - dt.timedelta(1), 1, 100000),
                                   ("QN", "02", day - dt.timedelta(1), 9, 10)],
                                  "state string, fips string, date date, cases long, population long")
    codes = spark.createDataFrame([("a", "01", "QN", "A County"), ("b", "02", "QN", "B"), ("unknown", None, "QN", None)],
                                  "county string, fips string, state string, display_name string")
    got = {tuple(r) for r in county.map_layer(cases, codes).collect()}
    assert got == {("QN", "01", "A County", 12345.0, "12,345", "1 in 8 residents"), ("QN", "02", "B", None, None, None)}


def test_recent_changes_count_each_series_once(spark):
    """A ZIP without a county is kept; one without a row on the latest day is not."""
    days = [dt.date(2020, 12, 31) - dt.timedelta(i) for i in range(30)]
    rows = [("QN", z, f, d, 1 + (d < days[13])) for z, f in (("1", "01"), ("2", None)) for d in days] + [("QN", "3", "01", days[1], 5)]
    panel = spark.createDataFrame([(*r, "c") for r in rows], "state string, zip string, fips string, date date, new_cases long, county string")
    got = {r.zip: (r.fips, r.last14, r.prev14, r.change) for r in county.window_sums_by_date(panel, ["state", "zip"], "new_cases", ["fips"]).collect()}
    assert got == {"1": ("01", 14, 28, -14), "2": (None, 14, 28, -14)}


@pytest.mark.parametrize("limit", [0, 2_000_000])
def test_page_lists_join_alike_with_and_without_broadcast(spark, sf, monkeypatch, limit):
    monkeypatch.setattr(feeds, "MAX_BROADCAST_PAGES", limit)
    got = feeds.latest_features(Tables(spark, sf).feed_pages, ["state_cases"])
    assert got.count() == jobs.state_cases(spark, sf).count()


@pytest.mark.parametrize("name, found", [("Marrowfield", True), ("marrowfield", False), ("Nowhere", False)])
def test_drilldowns_take_exact_names(spark, sf, name, found):
    rows = jobs.county_drilldown(spark, sf, name=name).collect()
    zips = jobs.zip_drilldown(spark, sf, name=name).collect()
    assert bool(rows) == bool(zips) == found
    if found:
        fips = rows[0].fips
        assert normalized(rows) == normalized(jobs.build_county_panel(spark, sf).where(f"state = 'QN' AND fips = '{fips}'").collect())


def test_quarantined_pages_and_rows(spark, sf):
    pages, bad = Tables(spark, sf).feed_pages, jobs.feed_page_quarantine(spark, sf)
    status = {(r.fetch_id, r.page_no): r.status for r in jobs.feed_page_check(spark, sf).collect() if r.status != "ok"}
    bodies = {(r.fetch_id, r.page_no): r.body for r in pages.collect()}
    assert {(r.fetch_id, r.page_no): (r.status, r.body) for r in bad.collect()} == {k: (v, bodies[k]) for k, v in status.items()}
    assert bad.count() == len(status)
    rows = jobs.facility_quarantine(spark, sf)
    assert rows.where("size(failed_checks) = 0").count() == 0
    assert rows.select(*hospital.FACILITY_COLUMNS).subtract(Tables(spark, sf).facility_weeks.select(*hospital.FACILITY_COLUMNS)).count() == 0
