"""Jobs without reference SQL against plain-Python versions on the test tables."""

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from brute import fetches, load, number, ordered_complete
from civicpanel import jobs
from civicpanel.plans.anomaly import occupancy_anomaly
from civicpanel.plans.forecast import new_cases_forecast
from civicpanel.plans.overlap import overlap_components


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_feed_shape_drift(spark, sf):
    fx = fetches(sf)
    expected = {}
    for key, ids in ordered_complete(sf).items():
        prev = None
        for fid in ids:
            names = {k for a in fx[fid]["features"] for k in (a or {}) if k != "OBJECTID"}
            n = len(fx[fid]["features"])
            if prev is None:
                expected[fid] = (n, len(names), None, None, None, None)
            else:
                pn, pnames = prev
                expected[fid] = (n, len(names), prev_id, n - pn, len(names - pnames), len(pnames - names))
            prev, prev_id = (n, names), fid
    got = {r.fetch_id: (r.n_features, r.n_names, r.prev_fetch_id, r.feature_change, r.added_names, r.removed_names)
           for r in jobs.feed_shape_drift(spark, sf).collect()}
    assert got == expected


def test_feed_revisions(spark, sf):
    fx = fetches(sf)
    skip = {"county_tests", "zip_cases", "congregate_facilities"}
    expected = {}
    for (state, feed), ids in ordered_complete(sf).items():
        if feed in skip:
            continue
        for prev_id, fid in zip(ids, ids[1:]):
            def cells(i):
                return {(o, k): number(v) for o, a in enumerate(fx[i]["features"]) for k, v in (a or {}).items()
                        if k not in ("OBJECTID", "DATE", "ReportDate")}
            a, b = cells(fid), cells(prev_id)
            both = [(a[c], b[c]) for c in a if c in b and a[c] is not None and b[c] is not None]
            changed = [abs(x - y) for x, y in both if x != y]
            expected[fid] = (prev_id, len(both), len(changed), sum(1 for x, y in both if x < y),
                             max(changed) if changed else None)
    got = {r.fetch_id: (r.prev_fetch_id, r.compared, r.changed, r.decreased, r.max_abs_change)
           for r in jobs.feed_revisions(spark, sf).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert got[k][:4] == expected[k][:4]
        assert (got[k][4] is None) == (expected[k][4] is None)
        if got[k][4] is not None:
            assert abs(got[k][4] - expected[k][4]) < 1e-9


def test_case_backfill(spark, sf):
    import datetime as dt
    fx = fetches(sf)
    codes = {(r["state"], r["county"].lower()): r["fips"] for r in load(sf, "county_codes") if r["fips"]}
    seen = defaultdict(list)
    for (state, feed), ids in ordered_complete(sf).items():
        if feed != "county_cases":
            continue
        for fid in ids:
            for o, attrs in enumerate(fx[fid]["features"]):
                for k, v in (attrs or {}).items():
                    fips = codes.get((state, k.lower()))
                    if k in ("OBJECTID", "DATE") or fips is None:
                        continue
                    x = number(v)
                    val = int(x) if x is not None else 0
                    seen[(state, fips, dt.date(2020, 3, 15) + dt.timedelta(days=o))].append(val)
    expected = {k: (len(v), v[0], v[-1]) for k, v in seen.items()}
    got = {(r.state, r.fips, r.date): (r.fetches, r.first_cases, r.latest_cases)
           for r in jobs.case_backfill(spark, sf).collect()}
    assert got == expected


def test_overlap_components_union_find(spark, sf):
    rows = load(sf, "zip_overlap")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(("zip", r["zip"])), find(("county", r["county_fips"]))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for group in members.values():
        zips = [n for k, n in group if k == "zip"]
        counties = [n for k, n in group if k == "county"]
        label = min(zips)
        for kind, node in group:
            expected[(node, kind)] = (label, len(zips), len(counties), len({c[:2] for c in counties}))
    df = overlap_components(spark.read.parquet(os.path.join(sf, "zip_overlap.parquet")))
    got = {(r.node, r.kind): (r.component, r.zips, r.counties, r.states) for r in df.collect()}
    assert got == expected


def test_forecast_matches_least_squares(spark):
    import datetime as dt
    # Made-up smoothed series: exponential trends with a small saw-tooth.
    rows = []
    for k, (a, b) in enumerate([(2.0, 0.05), (3.0, -0.04), (1.0, 0.0)]):
        for t in range(-40, 1):
            mean = float(np.expm1(a + b * t)) + (0.3 if t % 3 == 0 else -0.1)
            rows.append(("QN", f"0{k}", f"c{k}", dt.date(2020, 12, 31) + dt.timedelta(days=t), mean))
    rows.append(("QN", "09", "sparse", dt.date(2020, 12, 31), 5.0))  # too little history: no forecast
    cases = spark.createDataFrame(rows, "state string, fips string, county string, date date, new_cases_avg double")
    got = new_cases_forecast(cases).toPandas()
    assert set(got.fips) == {"00", "01", "02"}
    for fips, g in got.groupby("fips"):
        hist = [r for r in rows if r[1] == fips and (dt.date(2020, 12, 31) - r[3]).days < 28]
        t = np.array([(r[3] - dt.date(2020, 12, 31)).days for r in hist], float)
        y = np.log1p(np.array([r[4] for r in hist]))
        b, a = np.polyfit(t, y, 1)
        g = g.sort_values("horizon")
        assert list(g.horizon) == list(range(1, 15))
        steps = np.cumsum(0.8 ** np.arange(1, 15))
        np.testing.assert_allclose(g.forecast_new_cases, np.maximum(np.expm1(a + b * steps), 0), rtol=1e-9)


def test_anomaly_matches_pandas(spark, sf):
    dedup = jobs.facility_dedup(spark, sf)
    got = occupancy_anomaly(dedup).toPandas().set_index(["hospital_pk", "collection_week"]).sort_index()
    d = dedup.select("hospital_pk", "collection_week", "state", "adult_inpatient_beds_avg",
                     "adult_inpatient_occupied_avg").toPandas()
    d = d.replace(-999999.0, np.nan)
    d = d[(d.adult_inpatient_beds_avg > 0) & d.adult_inpatient_occupied_avg.notna()].copy()
    d["occ"] = d.adult_inpatient_occupied_avg / d.adult_inpatient_beds_avg
    exp = []
    for _, r in d.iterrows():
        own = d[(d.hospital_pk == r.hospital_pk) & (d.collection_week != r.collection_week)].occ
        exp.append((r.hospital_pk, r.collection_week, own.mean() if len(own) >= 4 else np.nan,
                    own.std(ddof=1) if len(own) >= 4 else np.nan))
        if len(exp) >= 300:
            break
    for pk, wk, m, s in exp:
        row = got.loc[(pk, wk)]
        assert (pd.isna(row.own_mean) and pd.isna(m)) or abs(row.own_mean - m) < 1e-9
        assert (pd.isna(row.own_std) and pd.isna(s)) or abs(row.own_std - s) < 1e-7
