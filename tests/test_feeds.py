"""Feed pages: validation, completeness, latest fetch and ordered cells.

Pages here are made up for the test, including truncated bodies, error
documents, landed copies and missing pages.
"""

import datetime as dt
import json
from civicpanel.sources.feeds import (
    cells, entity_row_cells, latest_features, latest_fetch, page_status,
)

SCHEMA = ("fetch_id bigint, page_no int, state string, feed string, fetched_at timestamp, "
          "landed_at timestamp, http_status int, body string")
T0 = dt.datetime(2020, 7, 1, 12, 0, 0)


def page(features, more):
    return json.dumps({"objectIdFieldName": "OBJECTID", "exceededTransferLimit": more,
                       "features": [{"attributes": a} for a in features]})


def row(fetch_id, page_no, body, feed="state_cases", state="QN", hours=0, status=200):
    t = T0 + dt.timedelta(hours=hours)
    return (fetch_id, page_no, state, feed, t, t + dt.timedelta(seconds=5), status, body)


def day(n, count):
    return {"OBJECTID": n + 1, "DATE": 0, "Count": count}


def make_pages(spark):
    rows = [
        # fetch 1: complete, two pages
        row(1, 0, page([day(0, 1), day(1, 2)], True)),
        row(1, 1, page([day(2, 3)], False)),
        # fetch 2: newer, complete, second page landed twice
        row(2, 0, page([day(0, 1), day(1, 2)], True), hours=24),
        row(2, 1, page([day(2, 3), day(3, 5)], False), hours=24),
        row(2, 1, page([day(2, 3), day(3, 5)], False), hours=24),
        # fetch 3: newest but its last page is cut short
        row(3, 0, page([day(0, 1)], True), hours=48),
        row(3, 1, page([day(1, 2)], False)[:25], hours=48),
        # fetch 4: newest, a page is missing
        row(4, 0, page([day(0, 1)], True), hours=72),
        row(4, 2, page([day(2, 1)], False), hours=72),
        # fetch 5: rate limited
        row(5, 0, json.dumps({"error": {"code": 429}}), hours=96, status=429),
        # fetch 6: a 200 page without features
        row(6, 0, json.dumps({"error": {"code": 500}}), hours=120),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_fetch_skips_incomplete_newer_fetches(spark):
    rows = latest_fetch(page_status(make_pages(spark))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.fetch_id, r.n_pages, r.n_features, r.complete_fetches, r.incomplete_fetches) == (2, 2, 4, 2, 4)


def test_ordinals_run_across_pages_and_copies_count_once(spark):
    feats = latest_features(make_pages(spark)).orderBy("ordinal").collect()
    assert [f.ordinal for f in feats] == [0, 1, 2, 3]
    assert [f.attrs["Count"] for f in feats] == ["1", "2", "3", "5"]


def test_cells_keep_document_order_and_nulls(spark):
    attrs = {"OBJECTID": 1, "ZIP_CODE": "00229", "F4_9_2020": 5, "F4_10_2020": None, "F4_11_2020": "7"}
    pages = spark.createDataFrame([row(9, 0, page([attrs], False), feed="zip_cases")], SCHEMA)
    c = cells(latest_features(pages)).orderBy("attr_pos").collect()
    assert [(x.attr_pos, x.key, x.value) for x in c] == [
        (0, "ZIP_CODE", "00229"), (1, "F4_9_2020", "5"), (2, "F4_10_2020", None), (3, "F4_11_2020", "7")]
    e = entity_row_cells(latest_features(pages), "ZIP_CODE").orderBy("day_pos").collect()
    assert [(x.entity, x.day_pos, x.key) for x in e] == [
        ("00229", 0, "F4_9_2020"), ("00229", 1, "F4_10_2020"), ("00229", 2, "F4_11_2020")]
