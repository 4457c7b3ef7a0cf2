"""Physical-plan properties that matter at scale."""

import os
import re

import pytest

from civicpanel import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["county_cases", "state_cases", "county_positivity", "zip_crosswalk_all_states",
                                  "hospital_weekly_all_states", "facility_check", "feed_latest_fetch",
                                  "map_layer", "facility_count_approx", "occupancy_quantiles_approx",
                                  "facility_reporting_completeness", "county_tests"])
def test_no_python_evaluation(spark, sf, name):
    plan = physical(getattr(jobs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_feed_filter_reaches_the_scan(spark, sf):
    plan = physical(jobs.county_cases(spark, sf))
    scans = [line for line in plan.splitlines() if "feed_pages" in line and "FileScan" in line]
    assert scans and all("PushedFilters" in s and "feed" in s.split("PushedFilters")[1] for s in scans), scans


def test_dimension_joins_are_broadcast(spark, sf):
    plan = physical(jobs.county_cases(spark, sf))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_facility_scan_reads_only_needed_columns(spark, sf):
    plan = physical(jobs.facility_reporting_completeness(spark, sf))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(f.split(":")[0] for f in s.split(",")) <= {"hospital_pk", "collection_week", "state"}
                           for s in schemas), schemas


def test_series_windows_are_partitioned(spark, sf):
    for name in ("county_cases", "state_testing", "facility_week_changes", "reporting_gap_runs"):
        plan = physical(getattr(jobs, name)(spark, sf))
        for line in plan.splitlines():
            if line.strip().startswith(("Window [", "+- Window [", ":- Window [")) or " Window [" in line:
                assert re.search(r"\], \[[^\]]+\], \[", line), (name, line)
