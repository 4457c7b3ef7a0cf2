"""Streams that stop and start again end equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from civicpanel import jobs
from civicpanel.sources.tables import Tables
from civicpanel.streaming.facilities import CurrentReports, run_facility_stream
from compare import normalized


def run_in_two_parts(spark, rows, folder, run):
    """Land half of the rows, run the stream until it stops, land the rest and run it again."""
    half = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
    for part in (0, 1):
        rows.where(half == part).repartition(2).write.mode("append").parquet(f"{folder}/landed")
        run(spark.readStream.schema(rows.schema).parquet(f"{folder}/landed"), f"{folder}/checkpoint")


def test_facility_rollup_after_a_restart(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    t = Tables(spark, sf)
    new_store = lambda: CurrentReports(spark, str(tmp_path / "reports"), t.facility_weeks)
    run_in_two_parts(spark, t.facility_weeks, str(tmp_path),
                     lambda stream, checkpoint: run_facility_stream(stream, new_store(), checkpoint))
    expected = jobs.hospital_weekly_all_states(spark, sf)
    assert normalized(new_store().rollup(t.county_codes).collect()) == normalized(expected.collect())
