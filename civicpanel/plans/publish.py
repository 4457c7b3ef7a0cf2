"""The daily refresh: rebuild and publish the six dashboard tables as one set."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.session import work_path

PUBLISHED_TABLES = ("county_panel", "zip_panel", "age_summary", "race_summary", "state_panel", "county_names")


def publish_root(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where tables built from ``data_dir`` are published.

    ``civicpanel.publish.dir`` names the root when set; otherwise a folder
    below the shared checkpoint folder is used. Each input folder gets its own
    subfolder so different inputs never share versions.
    """
    base = spark.conf.get("civicpanel.publish.dir", None) or work_path(spark, "published")
    tag = os.path.basename(os.path.normpath(data_dir)) + "-" + hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return "/".join([base.rstrip("/"), tag, *parts])


def row_counts(spark: SparkSession, manifest: dict) -> DataFrame:
    """(table_name, rows) counted by Spark from the committed files of a version."""
    parts = []
    for name in PUBLISHED_TABLES:
        entry = manifest["tables"][name]
        df = spark.read.parquet(entry["typed"])
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
