"""Landed feed pages: validation, fetch completeness and ordered feature cells.

A feed fetch is a paged request for a whole feed of one jurisdiction; each
page is a JSON document ``{"exceededTransferLimit": bool, "features":
[{"attributes": {...}}]}``. Feeds carry meaning in their row and column order,
so the position of every feature and attribute is captured at parse time:

* ``ordinal`` - the feature's 0-based position across the fetch, in order of
  page_no and then position within the page;
* ``attr_pos`` - the attribute's 0-based position within its feature, after
  the ``OBJECTID`` attribute is removed.

Parsing runs on the executors with ``from_json``. Page validation uses a
schema that skips attribute contents, and the full attribute map is parsed
only for the pages of the fetches that jobs read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.session import bounded_broadcast, materialize, spread_small_input

# Day 0 of each day-row feed (the date of its first feature) and of each
# entity-row feed (the date of its first day attribute).
FEED_DAY0 = {
    "county_cases": "2020-03-15",
    "county_confirmed_deaths": "2020-04-03",
    "county_probable_deaths": "2020-04-13",
    "county_tests": "2020-06-15",
    "county_positivity": "2020-03-30",
    "zip_cases": "2020-04-11",
    "age_cases": "2020-03-29",
    "age_confirmed_deaths": "2020-04-08",
    "age_probable_deaths": "2020-04-13",
    "race_cases": "2020-04-06",
    "race_confirmed_deaths": "2020-04-06",
    "race_probable_deaths": "2020-04-13",
    "state_hospitalized": "2020-03-26",
    "state_testing": "2020-03-24",
    "state_cases": "2020-03-04",
    "state_confirmed_deaths": "2020-03-18",
    "state_probable_deaths": "2020-03-29",
}

# Feeds with one feature per entity and one attribute per day.
ENTITY_ROW_FEEDS = ("county_tests", "zip_cases")
# Feeds without a day axis.
UNDATED_FEEDS = ("congregate_facilities",)

OBJECT_ID = "OBJECTID"
# Attributes of day-row feeds that hold the feed's own (untrusted) date.
DATE_KEYS = ("DATE", "ReportDate")

# Validation schema: reads the paging flag and the feature count while the
# attribute objects are only tokenised (which still detects truncated JSON).
CHECK_SCHEMA = "exceededTransferLimit boolean, features array<struct<attributes: struct<OBJECTID: string>>>"
# Full schema: attributes keep document order and NULL cells in a string map;
# numbers arrive as their JSON text.
PAGE_SCHEMA = "exceededTransferLimit boolean, features array<struct<attributes: map<string,string>>>"

PAGE_COLUMNS = ("fetch_id", "page_no", "state", "feed", "fetched_at")

# Largest page list (pages of the fetches a job reads) sent to every executor;
# beyond it the pages are matched by a shuffle join instead.
MAX_BROADCAST_PAGES = 2_000_000


def select_feeds(pages: DataFrame, feeds: Sequence[str] | None) -> DataFrame:
    """Restrict pages to some feeds; the filter reaches the Parquet scan."""
    return pages if not feeds else pages.where(F.col("feed").isin(list(feeds)))


def page_rows(pages: DataFrame, *also: str) -> DataFrame:
    """Per landed row: its page key and validation result (bodies parsed here).

    Columns: fetch_id, page_no, state, feed, fetched_at, the columns in
    ``also``, status, n_features, is_last. Rows of the same page may repeat;
    ``page_status`` counts them.
    """
    pages = spread_small_input(pages)
    parsed = F.from_json(F.col("body"), CHECK_SCHEMA)
    ok = (F.col("http_status") == 200) & parsed.isNotNull() & parsed["features"].isNotNull()
    status = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~ok, F.lit("bad_json")).otherwise(F.lit("ok")))
    return pages.select(
        *PAGE_COLUMNS, *also,
        status.alias("status"),
        F.when(ok, F.size(parsed["features"])).cast("int").alias("n_features"),
        F.when(ok, ~F.coalesce(parsed["exceededTransferLimit"], F.lit(False))).alias("is_last"),
    )


def page_status(pages: DataFrame) -> DataFrame:
    """One row per distinct (fetch_id, page_no) with its validation result."""
    return page_status_from_rows(page_rows(pages))


def page_status_from_rows(rows: DataFrame, partitioned: bool = False, per: Sequence[str] = ()) -> DataFrame:
    """Distinct pages with copies, status and fetch completeness from ``page_rows``.

    Columns: fetch_id, page_no, state, feed, fetched_at, copies, status,
    n_features, is_last, fetch_complete, plus the fetch-level fetch_pages,
    fetch_features and the page's ordinal_offset. Only small columns are
    shuffled, once, by fetch_id (page de-duplication and the fetch-level
    window share that exchange). Rows that differ in a column of ``per`` are
    judged apart, and the result has these columns too.
    """
    # Rows equal in (fetch_id, page_no) are copies, so any row stands for all.
    by_fetch = rows if partitioned else rows.repartition("fetch_id")
    per_page = (by_fetch.groupBy(*per, "fetch_id", "page_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     *[F.any_value(c).alias(c) for c in ("state", "feed", "fetched_at", "status",
                                                        "n_features", "is_last")]))
    f = Window.partitionBy(*per, "fetch_id")
    n_pages = F.count(F.lit(1)).over(f)
    max_page = F.max("page_no").over(f)
    complete = ((F.min("page_no").over(f) == 0) & (max_page == n_pages - 1)
                & (F.count_if(F.col("status") != "ok").over(f) == 0)
                & (F.count_if(F.col("is_last") & (F.col("page_no") != max_page)).over(f) == 0)
                & (F.count_if(F.col("is_last") & (F.col("page_no") == max_page)).over(f) == 1))
    return per_page.select(
        *per, "fetch_id", "page_no", "state", "feed", "fetched_at", "copies", "status",
        F.col("n_features").cast("int").alias("n_features"), "is_last",
        complete.alias("fetch_complete"),
        n_pages.cast("int").alias("fetch_pages"),
        F.sum("n_features").over(f).cast("bigint").alias("fetch_features"),
        # Ordinal of the page's first feature within its fetch.
        F.coalesce(F.sum("n_features").over(f.orderBy("page_no").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint").alias("ordinal_offset"),
    )


def fetch_summary(status: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per fetch (and ``per``): state, feed, fetched_at, n_pages, n_features, complete."""
    return (status.groupBy(*per, "fetch_id")
            .agg(F.any_value("state").alias("state"), F.any_value("feed").alias("feed"),
                 F.max("fetched_at").alias("fetched_at"),
                 F.any_value("fetch_pages").alias("n_pages"),
                 F.any_value("fetch_features").alias("n_features"),
                 F.bool_and("fetch_complete").alias("complete")))


def latest_fetch(status: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Newest complete fetch per (state, feed) and ``per``: greatest fetched_at, then fetch_id."""
    fetches = fetch_summary(status, per)
    best = F.max_by(F.struct("fetch_id", "fetched_at", "n_pages", "n_features"),
                    F.when(F.col("complete"), F.struct("fetched_at", "fetch_id")))
    return (fetches.groupBy(*per, "state", "feed")
            .agg(best.alias("b"),
                 F.count_if("complete").alias("complete_fetches"),
                 F.count_if(~F.col("complete")).alias("incomplete_fetches"))
            .where(F.col("complete_fetches") > 0)
            .select(*per, "state", "feed", F.col("b.fetch_id").alias("fetch_id"),
                    F.col("b.fetched_at").alias("fetched_at"),
                    F.col("b.n_pages").cast("int").alias("n_pages"),
                    F.col("b.n_features").cast("bigint").alias("n_features"),
                    "complete_fetches", "incomplete_fetches"))


def complete_fetches(status: DataFrame) -> DataFrame:
    """One row per complete fetch: fetch_id, state, feed, fetched_at, n_pages, n_features."""
    return fetch_summary(status).where("complete").drop("complete")


def fetch_features(pages: DataFrame, chosen_pages: DataFrame, copies: bool = False) -> DataFrame:
    """Features of chosen pages, one row per feature with its ordinal and map.

    ``chosen_pages`` holds (fetch_id, page_no, ordinal_offset) of the pages to
    read and is joined to the raw pages before any body is parsed. With
    ``copies`` the features of a page that landed twice come twice, which
    saves the shuffle of page bodies that dropping copies takes.
    """
    picked = (pages.select("fetch_id", "page_no", "state", "feed", "fetched_at", "body")
              .join(chosen_pages, ["fetch_id", "page_no"], "inner"))
    if not copies:
        picked = picked.dropDuplicates(["fetch_id", "page_no"])
    parsed = picked.select("state", "feed", "fetch_id", "fetched_at", "ordinal_offset",
                           F.posexplode(F.from_json("body", PAGE_SCHEMA)["features"]).alias("pos", "f"))
    return parsed.select("state", "feed", "fetch_id", "fetched_at",
                         (F.col("ordinal_offset") + F.col("pos")).cast("bigint").alias("ordinal"),
                         F.col("f.attributes").alias("attrs"))


def latest_features(pages: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """Features of the latest complete fetch of each (state, feed).

    The page-status table (one small row per page) is materialized, so the
    list of pages to read is counted before it is broadcast to the scan of
    the raw pages; bodies of other fetches are dropped where they are read.
    """
    pages = select_feeds(pages, feeds)
    status = materialize(page_status(pages), "page-status")
    chosen = latest_fetch(status).select("fetch_id")
    chosen_pages = status.join(chosen, "fetch_id", "left_semi").select(
        "fetch_id", "page_no", "ordinal_offset")
    return fetch_features(pages, bounded_broadcast(chosen_pages, MAX_BROADCAST_PAGES))


def complete_features(pages: DataFrame, status: DataFrame) -> DataFrame:
    """Features of every complete fetch; those of a page that landed twice come twice.

    ``status`` is the materialized ``page_status`` of the pages. It names the
    pages to read, and their bodies are parsed where they are scanned.
    """
    chosen_pages = status.where("fetch_complete").select("fetch_id", "page_no", "ordinal_offset")
    return fetch_features(pages, bounded_broadcast(chosen_pages, MAX_BROADCAST_PAGES), copies=True)


def cells(features: DataFrame) -> DataFrame:
    """One row per attribute (except OBJECTID): ..., ordinal, attr_pos, key, value."""
    others = [c for c in features.columns if c != "attrs"]
    attrs = F.map_filter("attrs", lambda k, v: k != F.lit(OBJECT_ID))
    return features.select(*others, F.posexplode(attrs).alias("attr_pos", "key", "value")) \
        .withColumn("attr_pos", F.col("attr_pos").cast("int"))


def day_row_cells(features: DataFrame) -> DataFrame:
    """Cells of day-row feeds minus their own date attribute."""
    return cells(features).where(~F.col("key").isin(list(DATE_KEYS)))


def entity_row_cells(features: DataFrame, key_attr: str) -> DataFrame:
    """Cells of entity-row feeds: each day attribute after ``key_attr`` with the
    feature's entity value and the day's 0-based position among them."""
    keys = F.map_keys(F.map_filter("attrs", lambda k, v: k != F.lit(OBJECT_ID)))
    with_key = features.withColumns({
        "entity": F.try_element_at("attrs", F.lit(key_attr)),
        "key_pos": (F.array_position(keys, F.lit(key_attr)) - 1).cast("int"),
    })
    c = cells(with_key)
    return (c.where((F.col("key_pos") >= 0) & (F.col("attr_pos") > F.col("key_pos")))
            .withColumn("day_pos", F.col("attr_pos") - F.col("key_pos") - 1)
            .drop("key_pos"))
