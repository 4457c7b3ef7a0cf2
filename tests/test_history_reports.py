"""Reports on published history, compared with plain Python on made-up rows or the raw pages."""

import datetime as dt
import os

import numpy as np
import pytest

from civicpanel import jobs
from civicpanel.plans.county import congregate_changes
from civicpanel.plans.forecast import forecast_backtest
from civicpanel.plans.hospital import case_admission_lag

DAY = dt.date(2020, 12, 31)


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_versions_chain_up_to_the_latest_count(spark, sf):
    got = jobs.case_count_versions(spark, sf).toPandas().sort_values(["state", "fips", "date", "valid_from"])
    latest = jobs.case_backfill(spark, sf).toPandas().set_index(["state", "fips", "date"])
    for key, versions in got.groupby(["state", "fips", "date"]):
        assert list(versions.valid_to[:-1]) == list(versions.valid_from[1:]) and versions.valid_to.isna().iloc[-1]
        assert (versions.cases.diff().dropna() != 0).all()
        assert versions.cases.iloc[-1] == latest.latest_cases[key] and versions.cases.iloc[0] == latest.first_cases[key]
    assert got.drop_duplicates(["state", "fips", "date"]).shape[0] == len(latest)


def test_congregate_changes(spark):
    """Made-up facilities: one changed, one split over two features, one gone, one new, one with a missing number."""
    def feature(fetch, name, cases, oid):
        return ("QN", "congregate_facilities", fetch, dt.datetime(2020, 12, fetch), oid, {
            "OBJECTID": str(oid), "County": "C", "Facility_Name": name, "Facility_Type": None,
            "Staff_Cases": cases, "Resident_Cases": "1", "Staff_Deaths": "0", "Resident_Deaths": "0"})
    rows = [feature(1, "changed", "5", 1), feature(1, "changed", "5", 2), feature(1, "gone", "2", 3), feature(1, "unknown", "2", 4),
            feature(2, "changed", "9", 1), feature(2, "changed", "1", 2), feature(2, "new", "3", 3), feature(2, "unknown", None, 4)]
    features = spark.createDataFrame(rows, "state string, feed string, fetch_id long, fetched_at timestamp, ordinal long, attrs map<string,string>")
    fetched = spark.createDataFrame([("QN", 2, dt.datetime(2020, 12, 2), 1), ("QN", 1, dt.datetime(2020, 12, 1), 2)],
                                    "state string, fetch_id long, fetched_at timestamp, number int")
    got = {r.facility_name: (r.status, r.cases, r.new_cases) for r in congregate_changes(features, fetched).collect()}
    assert got == {"changed": ("kept", 12, 6), "gone": ("gone", None, None), "new": ("new", 4, None), "unknown": ("kept", None, None)}
    alone = congregate_changes(features.where("fetch_id = 2"), fetched.where("number = 1")).collect()
    assert {(r.since, r.status, r.new_cases) for r in alone} == {(None, None, None)}


def test_backtest_sees_nothing_after_the_cut(spark, sf):
    cases = jobs.county_cases(spark, sf).toPandas()
    rows = forecast_backtest(spark.createDataFrame(cases)).toPandas().sort_values(["state", "fips", "date"])
    late = cases.date > cases.groupby("state").date.transform("max") - dt.timedelta(days=14)
    changed = cases.assign(new_cases=cases.new_cases.where(~late, 7), new_cases_avg=cases.new_cases_avg.where(~late, 7))
    again = forecast_backtest(spark.createDataFrame(changed)).toPandas().sort_values(["state", "fips", "date"])
    np.testing.assert_allclose(rows.forecast, again.forecast)
    assert rows.forecast.notna().all() and (rows.forecast >= 0).all() and (again.actual == 7).all()
    assert abs(rows.forecast - rows.actual).sum() <= 1.2 * abs(rows.baseline - rows.actual).sum()


def test_admissions_follow_cases_by_two_weeks(spark):
    """Made-up series in which each week's admissions are a tenth of the cases two weeks earlier."""
    draw = np.random.default_rng(1)
    daily = [(s, f, DAY - dt.timedelta(days=i), int(draw.integers(0, 900))) for s in ("QN", "XX") for f in ("1", "2") for i in range(120)]
    cases = lambda s, start: sum(n for t, _, d, n in daily if t == s and start <= d < start + dt.timedelta(days=7))
    weeks = [DAY - dt.timedelta(days=6 + 7 * i) for i in range(12)]
    admissions = [("QN", w, cases("QN", w - dt.timedelta(days=14)) / 10) for w in weeks] + [("XX", w, 5.0) for w in weeks] + [("YY", DAY, 1.0)]
    got = case_admission_lag(spark.createDataFrame(admissions, "state string, collection_week date, admissions double"),
                             spark.createDataFrame(daily, "state string, fips string, date date, new_cases long")).collect()
    assert len(got) == 10
    best = {(r.state, r.lag_weeks): r.correlation for r in got if r.best}
    assert list(best) == [("QN", 2)] and best["QN", 2] == pytest.approx(1)
    assert all(r.correlation is None and r.weeks == 12 for r in got if r.state == "XX")
