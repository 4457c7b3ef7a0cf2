"""Approximate and sampling jobs stay within their stated error bounds."""

import math
import os

import pytest

from civicpanel import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_facility_count_within_bounds(spark, sf):
    from pyspark.sql import functions as F
    from civicpanel.plans.hospital import with_week
    fw = jobs.Tables(spark, sf).facility_weeks
    exact = {(r.state, r.collection_week): r.n for r in with_week(fw).groupBy("state", "collection_week")
             .agg(F.count_distinct("hospital_pk").alias("n")).collect()}
    got = {(r.state, r.collection_week): r.facilities for r in jobs.facility_count_approx(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_quantile_ranks_within_tolerance(spark, sf):
    from civicpanel.plans.hospital import INPATIENT
    dedup = jobs.facility_dedup(spark, sf).toPandas()
    beds, occ = dedup[INPATIENT[0]], dedup[INPATIENT[1]]
    ok = beds.notna() & occ.notna() & (beds != -999999) & (occ != -999999) & (beds > 0)
    d = dedup[ok].assign(v=occ[ok] / beds[ok])
    got = {(r.state, r.collection_week): r for r in jobs.occupancy_quantiles_approx(spark, sf).collect()}
    groups = d.groupby(["state", "collection_week"])
    assert len(got) == len(groups)
    for key, g in groups:
        values = sorted(g.v)
        n = len(values)
        r = got[key]
        assert r.n == n
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9, (key, p)


def test_revision_sample_is_a_reproducible_subset(spark, sf):
    fw = jobs.Tables(spark, sf).facility_weeks
    cols = ["hospital_pk", "collection_week", "state", "updated_at"]
    distinct = fw.select(*cols).distinct().count()
    a = jobs.revision_sample(spark, sf)
    rows = [tuple(r) for r in a.collect()]
    assert len(rows) == len(set(rows))
    assert abs(len(rows) - 0.01 * distinct) <= 4 * math.sqrt(distinct * 0.01 * 0.99)
    assert a.join(fw.select(*cols), cols, "left_anti").count() == 0
    assert sorted(rows) == sorted(tuple(r) for r in jobs.revision_sample(spark, sf).repartition(3).collect())
