"""Publishing tables: CSV with NA for missing values, versioned table sets.

A published table (or set of tables) is written into a fresh version folder,
and only after every file is complete a small manifest naming that version
is added. Manifests are never rewritten: readers take the newest manifest, so
they see the previous complete version or the new one, never a mix, and a
stopped run leaves only an unreferenced folder behind. Nothing is deleted.
Manifest files go through the Hadoop FileSystem API, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicpanel.sources.csv_records import csv_records

MANIFESTS = "_manifests"


# Text keeps its outer spaces, and a quote inside quoted text is doubled.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files for readers outside Spark; missing values are written as NA."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("nullValue", "NA").csv(path)


def scan_csv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read headed CSV files by column name and cast each column to its type.

    Columns of other names are ignored and any order will do. An empty field
    is NULL and a pair of quotes is empty text; all other text, NA included,
    comes back as it is. Numbers and times that can't be read become NULL.
    Quoted text may hold line breaks; large files are still read by many tasks.
    All files must have the same header.
    """
    options = CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n", "nullValue": "\u0000", "emptyValue": ""}
    names = spark.read.options(**options).csv(path).columns
    fields = StructType([StructField(name, StringType()) for name in names])
    del options["header"]
    rows = csv_records(spark, path).where("record != ''").select("header", F.from_csv("record", fields.toDDL(), options).alias("row"))
    same = F.lit(True)
    for i, name in enumerate(names):
        found = F.coalesce(F.col("row")[name], F.lit(""))
        same &= (F.lower(found) == name.lower()) | ((found == "") & F.lit(name == f"_c{i}"))
    other = F.raise_error(F.lit(f"A CSV file in {path} has another header than the first one")).cast("boolean")
    raw = rows.where(F.when(~F.col("header"), True).when(same, False).otherwise(other))
    return raw.select(*[(F.col("row")[name] if t == "string" else F.col("row")[name].try_cast(t)).alias(name)
                        for name, t in columns.items()])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version_id() -> str:
    """Sortable, unique version name: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, fmt: str = "csv",
                   partition_by: Sequence[str] = ()) -> str:
    """Write a set of named tables as one new version and then commit it.

    Each table is computed once, into Parquet files that keep its types and
    texts; with ``fmt`` csv, CSV files are written from these. Returns the
    version id. The commit is the creation of one manifest file
    (``_manifests/<version>.json``) listing the tables and their row counts,
    counted from the written files. With ``partition_by`` the typed files lie
    in one folder per value of these columns, so that readers who ask for one
    value open no other files.
    """
    version = new_version_id()
    written = {}
    for name, df in tables.items():
        path = f"{root}/{version}/{name}"
        typed = f"{path}.typed" if fmt == "csv" else path
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(typed)
        rows = spark.read.parquet(typed)
        if fmt == "csv":
            write_csv(rows, path)
        written[name] = {"path": path, "typed": typed, "rows": rows.count(), "format": fmt, "schema": df.schema.jsonValue()}
    tmp_name = f"{root}/{MANIFESTS}/.{version}.json.tmp"
    _write_text(spark, tmp_name, json.dumps({"version": version, "tables": written}))
    p_tmp, fs = _fs(spark, tmp_name)
    p_final, _ = _fs(spark, f"{root}/{MANIFESTS}/{version}.json")
    if not fs.rename(p_tmp, p_final):
        raise RuntimeError(f"could not commit version {version} under {root}")
    return version


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest committed manifest under ``root`` (None when nothing is published)."""
    p, fs = _fs(spark, f"{root}/{MANIFESTS}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.getPath().getName().endswith(".json") and not s.getPath().getName().startswith("."))
    if not names:
        return None
    return json.loads(_read_text(spark, f"{root}/{MANIFESTS}/{names[-1]}"))


def read_published(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` of the newest committed version; ``schema`` is the one it was written with, unless given."""
    manifest = current_manifest(spark, root)
    if manifest is None or name not in manifest["tables"]:
        raise FileNotFoundError(f"no published table {name} under {root}")
    entry = manifest["tables"][name]
    return spark.read.schema(schema or StructType.fromJson(entry["schema"])).parquet(entry["typed"])


class PartitionedVersions:
    """A table stored as immutable per-partition folders plus committed manifests.

    A manifest maps each partition value (as text) to the folder holding that
    partition's current rows, and records metadata such as merged batch ids.
    Merging rewrites only the partitions a batch touches, into new folders,
    then commits a new manifest that reuses every untouched folder. Readers
    of the newest manifest always see one complete version.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.partition_col = partition_col
        self.schema = schema

    def manifest(self) -> dict:
        found = current_manifest(self.spark, self.root)
        return found or {"version": None, "partitions": {}, "meta": {}}

    def read(self, values: list[str] | None = None) -> DataFrame:
        parts = self.manifest()["partitions"]
        paths = [p for v, p in parts.items() if values is None or v in values]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*[F.col(c) for c in self.schema.names])

    def commit(self, replaced: DataFrame, values: list[str], meta: dict) -> str:
        """Write ``replaced`` as the new content of partitions ``values`` and commit.

        Partitions listed in ``values`` but absent from ``replaced`` become empty
        (their rows are deleted). Rows are brought together by partition, but
        adaptive execution splits a large partition over several tasks.
        """
        old = self.manifest()
        version = new_version_id()
        folder = f"{self.root}/{version}"
        parts = {v: p for v, p in old["partitions"].items() if v not in values}
        if values:
            (replaced.withColumn("part_key", F.col(self.partition_col).cast("string")).hint("rebalance", "part_key")
             .write.mode("errorifexists").partitionBy("part_key").parquet(folder))
            written = {v: f"{folder}/part_key={_escape_partition(v)}" for v in values}
            parts |= {v: path for v, path in written.items() if file_exists(self.spark, path)}
        return self._publish(version, parts, meta)

    def add(self, rows: DataFrame, name: str, instead_of: list[str], meta: dict) -> str:
        """Write ``rows`` as one new partition ``name`` that takes the place of some others, and commit."""
        parts = {v: p for v, p in self.manifest()["partitions"].items() if v not in instead_of}
        version = new_version_id()
        rows.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        return self._publish(version, parts | {name: f"{self.root}/{version}"}, meta)

    def _publish(self, version: str, parts: dict[str, str], meta: dict) -> str:
        body = {"version": version, "partitions": parts, "meta": meta}
        tmp = f"{self.root}/{MANIFESTS}/.{version}.json.tmp"
        _write_text(self.spark, tmp, json.dumps(body))
        p_tmp, fs = _fs(self.spark, tmp)
        p_final, _ = _fs(self.spark, f"{self.root}/{MANIFESTS}/{version}.json")
        if not fs.rename(p_tmp, p_final):
            raise RuntimeError(f"could not commit version {version} under {self.root}")
        return version


def _escape_partition(value: str) -> str:
    """Folder name Spark gives a partition value (path-unsafe characters escaped)."""
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 32:
            out.append("%{:02X}".format(ord(ch)))
        else:
            out.append(ch)
    return "".join(out)
