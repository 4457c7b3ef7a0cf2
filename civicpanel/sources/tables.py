"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from civicpanel.sources.sinks import file_exists, scan_csv


def as_instants(df: DataFrame) -> DataFrame:
    """Read wall-clock timestamps (stored without a zone) as UTC instants."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


# Types of the tables that are also read from CSV. Codes and ZIPs are text.
_MEASURES = ("total_beds_avg", "adult_inpatient_beds_avg", "adult_inpatient_occupied_avg", "adult_icu_beds_avg",
             "adult_icu_occupied_avg", "covid_inpatients_avg", "adult_covid_admissions_sum")
_LATER_MEASURES = ("inpatient_beds_avg", "inpatient_beds_used_avg", "icu_beds_avg", "icu_beds_used_avg",
                   "adult_covid_hospitalized_avg", "adult_covid_icu_avg", "pediatric_covid_hospitalized_avg",
                   "pediatric_covid_admissions_sum")
CSV_TABLES = {
    "facility_weeks": {
        **dict.fromkeys(("hospital_pk", "collection_week", "state", "hospital_name", "address", "city", "zip",
                         "hospital_subtype", "fips_code"), "string"),
        "is_metro_micro": "boolean", **dict.fromkeys(_MEASURES, "double"), "updated_at": "timestamp",
        **dict.fromkeys(_LATER_MEASURES, "double")},
    "county_codes": dict.fromkeys(("county", "fips", "state", "display_name"), "string"),
    "county_population": {"fips": "string", "county": "string", "population": "bigint"},
    "zip_population": {"zip": "string", "population": "bigint"},
    "zip_overlap": dict.fromkeys(("zip", "county_fips", "res_ratio", "bus_ratio", "oth_ratio", "tot_ratio"), "string"),
}


class Tables:
    """Named tables in one folder: Parquet (``<dir>/<name>.parquet``) or, where
    that is missing, CSV (``<dir>/<name>.csv``, a file or a folder of files).

    Each access builds a fresh lazy scan, so every job prunes columns and
    pushes its own filters into the read. Timestamps are UTC instants and
    dates are UTC calendar days, so the session time zone is set to UTC.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        csv = os.path.join(self.data_dir, f"{name}.csv")
        if name in CSV_TABLES and not file_exists(self.spark, self.path(name)) and file_exists(self.spark, csv):
            return scan_csv(self.spark, csv, CSV_TABLES[name])
        return as_instants(self.spark.read.parquet(self.path(name)))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
