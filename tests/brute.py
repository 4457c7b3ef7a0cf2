"""Plain-Python versions of feed logic, used to check jobs that have no reference SQL."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def fetches(data_dir: str) -> dict[int, dict]:
    """fetch_id -> {state, feed, fetched_at, complete, features (ordered attribute dicts)}."""
    pages = {}
    for r in load(data_dir, "feed_pages"):
        pages[(r["fetch_id"], r["page_no"])] = r
    by_fetch = defaultdict(list)
    for (fid, pno), r in pages.items():
        by_fetch[fid].append(r)
    out = {}
    for fid, rows in by_fetch.items():
        rows.sort(key=lambda r: r["page_no"])
        docs, ok = [], True
        for r in rows:
            doc = None
            if r["http_status"] == 200:
                try:
                    doc = json.loads(r["body"])
                except ValueError:
                    doc = None
            if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
                ok = False
            docs.append(doc)
        nums = [r["page_no"] for r in rows]
        complete = ok and nums == list(range(len(rows)))
        if complete:
            lasts = [doc.get("exceededTransferLimit") is not True for doc in docs]
            complete = lasts[-1] and not any(lasts[:-1])
        feats = []
        if complete:
            for doc in docs:
                feats.extend(f.get("attributes") for f in doc["features"])
        out[fid] = {"state": rows[0]["state"], "feed": rows[0]["feed"], "fetched_at": rows[0]["fetched_at"],
                    "complete": complete, "features": feats}
    return out


def ordered_complete(data_dir: str) -> dict[tuple, list[int]]:
    """(state, feed) -> complete fetch ids in order of fetched_at, then fetch_id."""
    groups = defaultdict(list)
    for fid, f in fetches(data_dir).items():
        if f["complete"]:
            groups[(f["state"], f["feed"])].append((f["fetched_at"], fid))
    return {k: [fid for _, fid in sorted(v)] for k, v in groups.items()}


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        text = v.strip()
        if not text or text.lower() in ("nan", "inf", "-inf", "infinity", "-infinity", "+inf", "+infinity"):
            return None
        if text[-1] in "dDfF":
            return None
        return float(text)
    except (ValueError, AttributeError):
        return None
