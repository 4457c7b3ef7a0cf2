"""Keep the stored county panel equal to a full rebuild as pages and facility rows land.

Every fetch restates a feed's whole history, so a state's panel rows follow
from its latest complete county fetches and its current facility reports. The
store keeps the landed pages, a log of small page-check rows, and the current
facility reports. A batch of pages parses only pages that are new to the log;
a state is rebuilt if the log names another latest fetch than the one its
stored rows come from, or if facility rows of it arrive. Its stored partition
is then replaced: changed rows are replaced, new ones inserted and rows no
longer produced deleted.

The committed manifest names the merged fetches and the states whose facility
reports were about to change. Anything that a stop left undone is found and
done by the next merge, so no batch numbers are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicpanel.plans.hospital import CAPACITY
from civicpanel.session import materialize
from civicpanel.sources.feeds import fetch_features, latest_fetch, page_rows, page_status_from_rows
from civicpanel.sources.sinks import PartitionedVersions, file_exists
from civicpanel.streaming.facilities import CurrentReports

PANEL_FEEDS = ("county_cases", "county_confirmed_deaths", "county_probable_deaths", "county_tests",
               "county_positivity")
REPORT_COLUMNS = ("hospital_pk", "collection_week", "state", "fips_code", "updated_at", *CAPACITY)


class CountyPanelStore:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, reports: CurrentReports,
                 build: Callable[[DataFrame, DataFrame], DataFrame]):
        """``build`` turns parsed features of the chosen fetches and facility reports (``REPORT_COLUMNS``) into panel rows."""
        self.spark = spark
        self.pages_path, self.log_path = f"{root}/pages", f"{root}/page_log"
        self.table = PartitionedVersions(spark, f"{root}/panel", "state", schema)
        self.reports = reports
        self.build = build

    def merge_pages(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge landed pages; pages merged before are skipped."""
        new = batch.where(F.col("feed").isin(list(PANEL_FEEDS)))
        if file_exists(self.spark, self.log_path):
            seen = self.spark.read.parquet(self.log_path).select("fetch_id", "page_no").distinct()
            new = new.join(seen, ["fetch_id", "page_no"], "left_anti").select(*batch.columns)
        new = new.persist()
        new.write.mode("append").parquet(self.pages_path)  # before the log, so that logged pages are always there
        page_rows(new).write.mode("append").parquet(self.log_path)
        new.unpersist()
        self._rebuild()

    def merge_facilities(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge facility rows and rebuild the states that they or the reports they replace belong to."""
        touched = batch.select("hospital_pk").distinct()
        before = self.reports.read(["hospital_pk", "state"]).join(touched, "hospital_pk", "left_semi").select("state")
        states = {r.state for r in batch.select("state").unionByName(before).distinct().collect()}
        # Noted first: once the reports are merged, the state that a facility reported in before can't be told.
        meta = self.table.manifest()["meta"]
        self.table.commit(self.read(), [], meta | {"stale": sorted(states.union(meta.get("stale", [])))})
        self.reports.merge(batch)
        self._rebuild()

    def _rebuild(self) -> None:
        """Replace the rows of all states whose facility reports or latest fetches changed."""
        if not file_exists(self.spark, self.log_path):
            return
        status = page_status_from_rows(self.spark.read.parquet(self.log_path))
        latest = latest_fetch(status).select("state", "feed", "fetch_id")
        chosen = {f"{r.state}|{r.feed}": r.fetch_id for r in latest.collect()}  # one row per state and feed
        meta = self.table.manifest()["meta"]
        merged, stale = meta.get("fetches", {}), set(meta.get("stale", []))
        known = {k.split("|")[0] for k in chosen}
        changed = sorted({k.split("|")[0] for k in {*chosen, *merged} if chosen.get(k) != merged.get(k)} | (stale & known))
        if not changed:
            return
        picked = latest.where(F.col("state").isin(changed)).select("fetch_id")
        pages = status.join(picked, "fetch_id", "left_semi").select("fetch_id", "page_no", "ordinal_offset")
        stored = self.spark.read.parquet(self.pages_path).where(F.col("state").isin(changed))
        # Each feed's series reads the features; they are parsed once for all.
        features = materialize(fetch_features(stored, pages), "panel-features")
        reports = self.reports.read(REPORT_COLUMNS).where(F.col("state").isin(changed))
        rows = self.build(features, reports)
        self.table.commit(rows.where(F.col("state").isin(changed)), changed, {"fetches": chosen})

    def read(self) -> DataFrame:
        return self.table.read()
