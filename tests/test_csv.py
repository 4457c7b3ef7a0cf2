"""Text and types survive CSV inputs and published tables."""

import datetime as dt

import pytest

from civicpanel import jobs
from civicpanel.sources import sinks
from civicpanel.sources.tables import CSV_TABLES, Tables

ODD_NAMES = [" outer spaces ", "NA", "", "two\nlines", "two\r\nlines", 'a "quoted", name', "back\\slash", "\\", '"', "Ünï, ", None]


def made_up_csv(spark, path):
    """Facility rows written with the columns reversed and one that no job uses."""
    types = CSV_TABLES["facility_weeks"]
    rows = [{c: None for c in types} | {"hospital_pk": f"0{i}", "hospital_name": name, "total_beds_avg": -999999.0,
                                        "is_metro_micro": True, "updated_at": dt.datetime(2020, 8, 1, 2, 3, 4, 567891)}
            for i, name in enumerate(ODD_NAMES)]
    df = spark.createDataFrame([tuple(r[c] for c in types) for r in rows], ", ".join(f"{c} {t}" for c, t in types.items()))
    text = df.selectExpr("'x' AS other", *[f"CAST({c} AS string) AS {c}" for c in reversed(types)])
    text.repartition(3).write.options(**sinks.CSV_OPTIONS).csv(path)
    return df


def test_facility_rows_come_back_from_csv(spark, tmp_path):
    df = made_up_csv(spark, str(tmp_path / "facility_weeks.csv"))
    got = Tables(spark, str(tmp_path)).facility_weeks
    assert got.dtypes == df.dtypes
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))


def test_jobs_run_on_csv_tables(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in CSV_TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.options(**sinks.CSV_OPTIONS).csv(str(tmp_path / f"{name}.csv"))
    for job in (jobs.hospital_weekly_all_states, jobs.zip_crosswalk_all_states, jobs.hospital_covid_weekly):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, source).collect()))


def test_published_text_is_unchanged(spark, tmp_path):
    names = spark.createDataFrame([(n, i) for i, n in enumerate(ODD_NAMES)], "name string, n int")
    sinks.publish_tables(spark, {"names": names}, str(tmp_path / "out"))
    got = sinks.read_published(spark, str(tmp_path / "out"), "names", names.schema)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, names.collect()), key=str)


@pytest.mark.parametrize("block", [7, 40, 1000])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, block):
    """Made-up records with line breaks, and quotes in unquoted text, however the file is cut into blocks."""
    names = ["plain", 'in"ches', "two\nlines", 'a\n\n"b",\nc', "", "\n", '"\n"', "x\r\ny", ",\n,", "a long line " * 9] * 3
    quoted = ['in"ches' if n == 'in"ches' else '"' + n.replace('"', '""') + '"' for n in names]
    path = tmp_path / "names.csv"
    path.write_bytes("".join(["other,name,n\n", *[f",{q},{i}\n" for i, q in enumerate(quoted)]]).encode())
    settings = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = sinks.scan_csv(spark, str(path), {"n": "int", "name": "string"})
        assert sorted(map(tuple, got.collect())) == list(enumerate(names))
        assert got.rdd.getNumPartitions() > 1
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_files_with_other_headers_are_refused(spark, tmp_path):
    for i, header in enumerate(("a,b", "b,a")):
        (tmp_path / f"{i}.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="header"):
        sinks.scan_csv(spark, str(tmp_path), {"a": "int"}).collect()
