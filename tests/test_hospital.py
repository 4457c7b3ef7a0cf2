"""Hospital roll-up rules on hand-made facility rows (facilities and codes are made up for the test)."""

import datetime as dt

from civicpanel.plans.hospital import facility_dedup, hospital_weekly_all_states
from civicpanel.plans.zip import zip_crosswalk_all_states

S = -999999.0
COLS = ("hospital_pk string, collection_week string, state string, fips_code string, updated_at timestamp, "
        "adult_inpatient_beds_avg double, adult_inpatient_occupied_avg double, "
        "adult_icu_beds_avg double, adult_icu_occupied_avg double")
U = dt.datetime(2020, 8, 10)


def facilities(spark, rows):
    from civicpanel.plans.hospital import FACILITY_COLUMNS
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, COLS)
    missing = [c for c in FACILITY_COLUMNS if c not in df.columns]
    types = {"is_metro_micro": "boolean"}
    return df.select(*[F.col(c) if c in df.columns else
                       F.lit(None).cast(types.get(c, "double" if c.endswith(("_avg", "_sum")) else "string")).alias(c)
                       for c in FACILITY_COLUMNS]) if missing else df


def codes(spark):
    return spark.createDataFrame([("alpha", "01001", "QN", "Alpha"), ("beta", "01003", "QN", "Beta"),
                                  ("gamma", "01005", "QN", "Gamma"), ("unknown", None, "QN", None)],
                                 "county string, fips string, state string, display_name string")


def test_zero_missing_and_absent_groups_stay_distinct(spark):
    rows = [
        ("h1", "2020-07-31", "QN", "01001", U, 100.0, 80.0, S, S),        # ICU all suppressed -> 0, ratio NULL
        ("h2", "2020/07/31", "QN", "01003", U, 50.0, 25.0, 10.0, S),      # half-missing ICU pair: row dropped
        ("h3", "2020-07-31", "QN", "01003", U, 72.3, 64.45, 8.0, 4.0),
        ("h3", "2020-07-31", "QN", "01003", U - dt.timedelta(days=3), 1.0, 1.0, 1.0, 1.0),  # superseded
        ("h4", "bad-week", "QN", "01005", U, 1.0, 1.0, 1.0, 1.0),         # unreadable week
    ]
    out = {r.fips: r for r in hospital_weekly_all_states(facility_dedup(facilities(spark, rows)), codes(spark)).collect()}
    assert set(out) == {"01001", "01003", "01005"}
    a = out["01001"]
    assert (a.icu_beds, a.icu_beds_occupied, a.icu_percent_occupied) == (0.0, 0.0, None)
    assert a.inpatient_percent_occupied == 0.8
    b = out["01003"]
    assert (b.inpatient_beds, b.icu_beds) == (72.3, 8.0)
    assert abs(b.inpatient_percent_occupied - 64.45 / 72.3) < 1e-15
    g = out["01005"]
    assert all(getattr(g, c) is None for c in ("inpatient_beds", "inpatient_beds_occupied", "inpatient_percent_occupied",
                                               "icu_beds", "icu_beds_occupied", "icu_percent_occupied"))
    assert all(r.collection_week == dt.date(2020, 7, 31) for r in out.values())


def test_dedup_keeps_latest_revision_once(spark):
    rows = [("h1", "2020-07-31", "QN", "01001", U, 1.0, 1.0, 1.0, 1.0),
            ("h1", "2020-07-31", "QN", "01001", U, 1.0, 1.0, 1.0, 1.0),
            ("h1", "2020/07/31", "QN", "01001", U + dt.timedelta(days=30), 2.0, 2.0, 2.0, 2.0),
            ("h1", "2020-08-07", "QN", "01001", U, 3.0, 3.0, 3.0, 3.0)]
    got = sorted((r.collection_week, r.adult_inpatient_beds_avg) for r in facility_dedup(facilities(spark, rows)).collect())
    assert got == [(dt.date(2020, 7, 31), 2.0), (dt.date(2020, 8, 7), 3.0)]


def test_crosswalk_ranks_numerically_with_ties_and_nulls(spark):
    overlap = spark.createDataFrame([
        ("10001", "01001", "0.9905"), ("10001", "01003", "9.5E-3"),   # text order would pick 9.5E-3
        ("10002", "01003", "0.5"), ("10002", "01001", "0.5"),         # tie -> lowest code
        ("10003", "01001", None), ("10003", "01005", "0.9"),          # NULL ranks last
        ("10004", "99001", "1"),                                      # code in no county table
        ("10005", "01005", "junk"),                                   # unreadable share still assigns
    ], "zip string, county_fips string, tot_ratio string")
    got = {r.zip: r.fips for r in zip_crosswalk_all_states(overlap, codes(spark)).collect()}
    assert got == {"10001": "01001", "10002": "01001", "10003": "01005", "10005": "01005"}
