"""Estimates, audits and shared-out figures on small made-up rows."""

import datetime as dt
import os

import numpy as np
import pytest

from civicpanel import jobs
from civicpanel.plans import nowcast, signals
from civicpanel.plans.hospital import hospital_weekly_bounds
from civicpanel.plans.names import county_name_matches
from civicpanel.plans.smooth import daily_smooth
from civicpanel.plans.zip import zip_cases_shared

DAY = dt.date(2020, 7, 31)
CODES = [("alder", "01001", "QN", "Alder County"), ("birch", "01003", "QN", "Birch City"), ("cedar", "02001", "QS", "Cedar"),
         ("unknown", None, "QN", None)]


@pytest.fixture
def codes(spark):
    return spark.createDataFrame(CODES, "county string, fips string, state string, display_name string")


def test_a_county_page_opens_no_other_countys_files(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    spark.conf.set("civicpanel.publish.dir", str(tmp_path))
    try:
        for _ in range(2):  # the second run replaces all pages
            index = {(r.state, r.county): r for r in jobs.county_page_export(spark, data).collect()}
        key = max(index, key=lambda k: index[k].panel_rows * index[k].zip_rows)
        own = f"page_state={key[0]}/page_county={key[1]}/"
        for file in tmp_path.rglob("*.parquet"):
            if file.is_file() and own not in str(file):
                file.write_bytes(b"unreadable")  # files of this test's folder; any read of them fails
        panel, areas = jobs.county_page(spark, data, *key)
        assert (panel.count(), areas.count(), areas.select("zip").distinct().count()) == (index[key].panel_rows, index[key].zip_rows, index[key].zips)
        assert {(r.state, r.county) for r in panel.select("state", "county").distinct().collect()} == {key}
        assert jobs.county_page(spark, data, key[0], "no such county")[0].count() == 0
    finally:
        spark.conf.unset("civicpanel.publish.dir")


def test_nowcast_is_nearer_to_later_reports_than_raw_counts(spark, codes):
    """Made-up counties report 40, 70 and 90 percent of a day's cases after 0, 1 and 2 days."""
    shares, draw, features, fetches = [0.4, 0.7, 0.9], np.random.default_rng(5), [], []
    true = {c: draw.integers(200, 400, 60) for c in ("alder", "birch")}
    for fetch, days in enumerate((30, 40, 50)):
        seen = {c: np.cumsum([round(n * (shares[days - 1 - i] if days - 1 - i < 3 else 1)) for i, n in enumerate(v[:days])]) for c, v in true.items()}
        features += [("QN", "county_cases", fetch, None, i, {"DATE": "0", "Alder": str(seen["alder"][i]), "birch": str(seen["birch"][i])})
                     for i in range(days)]
        fetches.append((fetch, days, days == 50))
    features = spark.createDataFrame(features * 2, "state string, feed string, fetch_id long, fetched_at timestamp, ordinal long, attrs map<string,string>")
    changes = nowcast.reported_changes(features, spark.createDataFrame(fetches, "fetch_id long, n_features long, latest boolean"), codes, 14)
    got = nowcast.case_nowcast(changes).collect()
    assert len(got) == 28
    true_of = lambda r: true["alder" if r.fips == "01001" else "birch"][49 - r.age]
    error = lambda value: sum(abs(value(r) - true_of(r)) for r in got if r.age < 3)
    assert error(lambda r: r.estimate) < 0.2 * error(lambda r: r.reported)
    assert all(r.factor == 1 and r.estimate == r.reported for r in got if r.age > 3)


def test_shared_cases_are_whole_and_add_up(spark, codes):
    panel = spark.createDataFrame([("QN", DAY, z, n) for z in ("1", "2", "3", "4") for n in (0, 1, 2, 7, 10**6 + 1)], "state string, date date, zip string, cases long")
    overlap = spark.createDataFrame([("1", "01001", "0.5"), ("1", "01003", "5E-1"), ("2", "01001", None), ("2", "01003", "x"), ("3", "02001", "1"),
                                     ("4", "01001", "0.1"), ("4", "01003", "0.2"), ("4", "02001", "0.7")], "zip string, county_fips string, tot_ratio string")
    got = {}
    for r in zip_cases_shared(panel, overlap, codes).collect():
        got.setdefault(r.zip, {}).setdefault(r.fips, []).append(r.cases)
    got = {z: {f: sorted(v) for f, v in rows.items()} for z, rows in got.items()}
    assert got == {"1": {"01001": [0, 1, 1, 4, 500001], "01003": [0, 0, 1, 3, 500000]},
                   "2": {"01001": [0, 1, 2, 7, 1000001], "01003": [0] * 5}, "3": {None: [0, 1, 2, 7, 1000001]},
                   "4": {"01001": [0, 0, 1, 2, 333334], "01003": [0, 1, 1, 5, 666667]}}


def test_one_bad_day_does_not_make_a_trend(spark):
    days = range(28)
    series = {"1": [5 * i for i in days], "2": [50] * 28, "3": [50 + i % 3 for i in days][:-1] + [5000], "4": [100 - 3 * i for i in days], "5": [None] * 20 + [*range(8)]}
    rows = [("S", f, f"c{f}", 100_000, DAY + dt.timedelta(i), v) for f, values in series.items() for i, v in enumerate(values)]
    cases = spark.createDataFrame(rows, "state string, fips string, county string, population long, date date, new_cases long")
    got = {r.fips: (r.trend, r.slope_100k, r.n) for r in signals.case_trend_test(cases).collect()}
    assert got == {"1": ("rising", 5.0, 28), "2": ("steady", 0.0, 28), "3": ("steady", 0.0, 28), "4": ("falling", -3.0, 28), "5": (None, None, 8)}


def test_hotspots_join_through_shared_zips(spark):
    """Two linked counties stand out, another lies apart, and one has no residents."""
    rates = {f"{i:02}": 10 for i in range(30)} | {"01": 500, "02": 400, "20": 450, "29": 5}
    rows = [("S", f, 0 if f == "29" else 100_000, DAY, n) for f, n in rates.items()]
    cases = spark.createDataFrame(rows, "state string, fips string, population long, date date, new_cases long")
    overlap = spark.createDataFrame([("a", "01"), ("a", "02"), ("b", "05"), ("b", "06"), ("b", "29")], "zip string, county_fips string")
    got = {r.fips: r for r in signals.county_hotspot_clusters(cases, overlap).collect()}
    assert {f: r.cluster for f, r in got.items() if r.hot} == {"01": "01", "02": "01", "20": "20"} and "29" not in got
    assert got["05"].neighbours == 1 and signals.county_hotspot_clusters(cases.limit(0), overlap).count() == 0


def test_true_totals_lie_within_the_bounds(spark, codes):
    """Small values of made-up facilities are hidden as -999999."""
    draw, rows, true = np.random.default_rng(3), [], {}
    for i in range(200):
        values = [float(v) for v in draw.integers(0, 12, 4)]
        fips = ["01001", "01003"][i % 2]
        true[fips] = np.add(true.get(fips, 0), values)
        rows.append(("QN", DAY, fips, *[-999999.0 if v <= 4 else v for v in values]))
    rows += [("QN", DAY, "01001", None, 7.0, None, None), ("QN", DAY, None, None, None, None, None)]  # half missing; no county
    facilities = spark.createDataFrame(rows, "state string, collection_week date, fips_code string, adult_inpatient_beds_avg double, "
                                             "adult_inpatient_occupied_avg double, adult_icu_beds_avg double, adult_icu_occupied_avg double")
    got = {r.fips: r for r in hospital_weekly_bounds(facilities, codes).collect()}
    assert set(got) == {"01001", "01003"}
    for fips, totals in true.items():
        for name, total in zip(("inpatient_beds", "inpatient_beds_occupied", "icu_beds", "icu_beds_occupied"), totals):
            assert got[fips][f"{name}_low"] <= total <= got[fips][f"{name}_high"] == got[fips][f"{name}_low"] + 4 * sum(
                v == -999999.0 for r in rows if r[2] == fips for v in [r[3 + ("inpatient_beds", "inpatient_beds_occupied", "icu_beds", "icu_beds_occupied").index(name)]])
        assert got[fips].icu_percent_occupied_low <= totals[3] / totals[2] <= got[fips].icu_percent_occupied_high


def least_change_line(weeks):
    """The daily series of least squared changes with these weekly means, from the conditions of the minimum."""
    m, n = len(weeks), 7 * len(weeks)
    steps, means = np.diff(np.eye(n), axis=0), np.kron(np.eye(m), np.ones(7) / 7)
    system = np.block([[2 * steps.T @ steps, means.T], [means, np.zeros((m, m))]])
    return np.linalg.solve(system, np.append(np.zeros(n), weeks))[:n]


def test_smooth_line_keeps_weekly_means(spark):
    draw, rows, expected = np.random.default_rng(1), [], {}
    for fips, weeks in (("1", 1), ("2", 2), ("3", 23), ("4", 90)):
        values = draw.random(weeks)
        expected[fips] = least_change_line(values)
        rows += [("S", "c", fips, DAY + dt.timedelta(7 * i), float(v), None if i == 3 else 0.5) for i, v in enumerate(values)]
    weekly = spark.createDataFrame(rows, "state string, county string, fips string, collection_week date, inpatient_percent_occupied double, icu_percent_occupied double")
    got = sorted(daily_smooth(weekly).collect(), key=lambda r: (r.fips, r.date))
    for fips, line in expected.items():
        assert np.allclose([r.inpatient_percent_occupied for r in got if r.fips == fips], line, atol=1e-11)
    assert all(r.icu_percent_occupied == (None if (r.date - DAY).days // 7 == 3 else 0.5) for r in got)


def test_misspelt_names_are_matched_and_doubtful_ones_reported(spark, codes):
    """Made-up misspellings: one clear, two for one county, one far from all."""
    codes = codes.unionByName(spark.createDataFrame([("dale", "01005", "QN", "Dale"), ("vale", "01007", "QN", "Vale")], codes.schema))
    names = [("QN", "Aldr  county"), ("QN", "Birch Cty"), ("QN", "Brch City"), ("QN", "Gale"), ("QN", "Elsewhere"), ("QS", "Cedar"), ("QN", None)]
    features = spark.createDataFrame([(s, "county_tests", {"County": n}) for s, n in names], "state string, feed string, attrs map<string,string>")
    unmatched = spark.createDataFrame([n for n in names if n[1] != "Cedar"], "state string, raw_name string")
    got = {r.raw_name: (r.status, r.fips) for r in county_name_matches(unmatched, features, codes).collect()}
    assert got == {"Aldr  county": ("match", "01001"), "Birch Cty": ("ambiguous", None), "Brch City": ("ambiguous", None),
                   "Gale": ("ambiguous", None), "Elsewhere": ("none", None), None: ("none", None)}
