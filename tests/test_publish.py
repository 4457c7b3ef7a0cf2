"""Published table sets: readers see one complete version; counts match the jobs."""

import os
import tempfile

from civicpanel import jobs
from civicpanel.plans.publish import PUBLISHED_TABLES
from civicpanel.sources import sinks


def test_uncommitted_version_stays_invisible(spark):
    root = tempfile.mkdtemp(prefix="publish-test-")
    a = spark.createDataFrame([(1, "x"), (2, None)], "n int, s string")
    v1 = sinks.publish_tables(spark, {"t": a, "u": a}, root)
    assert sinks.current_manifest(spark, root)["version"] == v1
    # A stopped run wrote files for a new version but never committed it.
    a.write.parquet(os.path.join(root, "99999999T000000000000Z-deadbeef", "t"))
    assert sinks.current_manifest(spark, root)["version"] == v1
    got = sorted(map(tuple, sinks.read_published(spark, root, "t", a.schema).collect()), key=str)
    assert got == [(1, "x"), (2, None)]
    b = spark.createDataFrame([(3, "NA?")], "n int, s string")
    v2 = sinks.publish_tables(spark, {"t": b, "u": b}, root)
    assert v2 > v1 and sinks.current_manifest(spark, root)["version"] == v2
    assert [tuple(r) for r in sinks.read_published(spark, root, "u", b.schema).collect()] == [(3, "NA?")]


def test_partitioned_versions_replace_only_touched_partitions(spark):
    root = tempfile.mkdtemp(prefix="versions-test-")
    schema = "k string, v int"
    t = sinks.PartitionedVersions(spark, root, "k", spark.createDataFrame([], schema).schema)
    t.commit(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema), ["a", "b", "c"], {"batches": ["1"]})
    t.commit(spark.createDataFrame([("b", 20)], schema), ["b", "c"], {"batches": ["1", "2"]})
    assert sorted(map(tuple, t.read().collect())) == [("a", 1), ("b", 20)]
    assert t.manifest()["meta"]["batches"] == ["1", "2"]


def test_daily_refresh_counts_equal_job_results(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.rows for r in jobs.daily_refresh(spark, data_dir).collect()}
    assert set(counts) == set(PUBLISHED_TABLES)
    expected = {"county_panel": jobs.build_county_panel(spark, data_dir).count(),
                "zip_panel": jobs.build_zip_panel(spark, data_dir).count(),
                "age_summary": jobs.age_summary(spark, data_dir).count(),
                "race_summary": jobs.race_summary(spark, data_dir).count(),
                "state_panel": jobs.build_state_panel(spark, data_dir).count(),
                "county_names": jobs.county_names(spark, data_dir).count()}
    assert counts == expected
