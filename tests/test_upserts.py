"""Stored tables after merges that are stopped and run again equal a full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from civicpanel import jobs
from civicpanel.plans.hospital import facility_dedup
from civicpanel.sources.tables import Tables
from civicpanel.streaming.facilities import CurrentReports
from civicpanel.streaming.panel import CountyPanelStore
from compare import normalized


@pytest.fixture
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def moved(rows):
    """Made-up revisions: the facilities of one state now report, later, in a county of another."""
    other = rows.where("state <> 'QN' AND fips_code IS NOT NULL").select("state", "fips_code").first()
    return rows.where("state = 'QN'").withColumns({"state": F.lit(other.state), "fips_code": F.lit(other.fips_code),
                                                   "updated_at": F.col("updated_at") + F.expr("INTERVAL 400 DAYS")})


def same_rows(one, other):
    return normalized(map(tuple, one.collect())) == normalized(map(tuple, other.select(*one.columns).collect()))


def test_current_reports_equal_a_full_dedup(spark, tables, tmp_path):
    rows = tables.facility_weeks
    store = CurrentReports(spark, str(tmp_path / "reports"), rows)
    late = moved(rows)
    for batch in (late, rows, late, rows.limit(50)):
        store.merge(batch)
    assert same_rows(store.read(), facility_dedup(rows.unionByName(late)))


def test_small_batches_leave_a_large_part_in_place(spark, tables, tmp_path):
    rows = tables.facility_weeks
    store = CurrentReports(spark, str(tmp_path / "reports"), rows)
    store.merge(rows)
    (large,) = store.table.manifest()["partitions"].values()
    revised = [rows.where(F.pmod(F.xxhash64("hospital_pk"), F.lit(40)) == i).withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 400 DAYS"))
               for i in range(5)]
    for batch in revised:
        store.merge(batch)
    parts = store.table.manifest()["partitions"].values()
    assert large in parts and len(parts) < 5
    for batch in revised:
        rows = rows.unionByName(batch)
    assert same_rows(store.read(), facility_dedup(rows))


def test_a_few_equal_batches_are_written_once(spark, tables, tmp_path):
    rows = tables.facility_weeks
    store = CurrentReports(spark, str(tmp_path / "reports"), rows)
    written = set()
    for i in range(3):
        store.merge(rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == i))
        parts = set(store.table.manifest()["partitions"].values())
        assert written < parts
        written = parts
    assert same_rows(store.read(), facility_dedup(rows))


def test_a_rebuild_parses_its_pages_once(spark, tables, tmp_path):
    read = []

    def build(features, facilities):
        read.extend(features.inputFiles())
        return spark.createDataFrame([], "state string, n int")

    store = CountyPanelStore(spark, str(tmp_path / "panel"), build(tables.county_codes, None).schema,
                             CurrentReports(spark, str(tmp_path / "reports"), tables.facility_weeks), build)
    read.clear()
    store.merge_pages(tables.feed_pages)
    assert read and not any("/panel/pages/" in path for path in read)


def test_panel_is_whole_after_a_stop_between_reports_and_rebuild(spark, tables, tmp_path, monkeypatch):
    rows, data = tables.facility_weeks, tables.data_dir
    build = lambda features, facilities: jobs.build_county_panel(spark, data, features, facilities)
    store = CountyPanelStore(spark, str(tmp_path / "panel"), jobs.build_county_panel(spark, data).schema,
                             CurrentReports(spark, str(tmp_path / "reports"), rows), build)
    store.merge_facilities(rows)
    store.merge_pages(tables.feed_pages)
    late = moved(rows)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_rebuild", lambda: (_ for _ in ()).throw(InterruptedError("stopped")))
        with pytest.raises(InterruptedError):
            store.merge_facilities(late)
    store.merge_facilities(late)
    assert same_rows(store.read(), jobs.build_county_panel(spark, data, facilities=rows.unionByName(late)))
