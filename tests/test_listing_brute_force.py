"""The listing ingestion against a plain-Python computation over the sf0.01 tables.

Only the per-page HTML helper and the link resolver are shared; deduplication
of repeated captures, the history key scan, the first row per key and the
provenance columns are recomputed here row by row, without Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from recordsmith.functions.html import page_features
from recordsmith.functions.urls import resolve
from recordsmith.plans import listings
from recordsmith.schemas import LISTING


def _rows(root, name, columns):
    return pq.read_table(os.path.join(root, f"{name}.parquet"), columns=columns).to_pylist()


def _history_keys(root):
    keys = set()
    for r in _rows(root, "history_lines", ["file_path", "line"]):
        path, line = r["file_path"], r["line"]
        if not path.startswith("history/") or not path.endswith(".jsonl"):
            continue
        try:
            obj = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        number = obj.get("licenseNumber")
        if isinstance(number, str) and number != "":
            keys.add((path.split("/")[1], number))
    return keys


def _iso(ts):
    ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def brute_force_ingest(root):
    grid_sources = {r["source"] for r in _rows(root, "registries", ["source", "layout"]) if r["layout"] == "grid"}
    pages = {}
    for r in _rows(root, "captures", ["source", "run_id", "search_key", "page_no", "kind", "row_idx",
                                      "url", "html", "captured_at"]):
        if r["kind"] == "listing" and r["source"] in grid_sources:
            pages[(r["source"], r["run_id"], r["search_key"], r["page_no"])] = r
    seen = _history_keys(root)
    best = {}
    for (source, run_id, search_key, page_no), r in pages.items():
        grid = (page_features(r["html"]) or {}).get("grid")
        if grid is None:
            continue
        for row in grid["rows"]:
            cells = row["cells"]

            def cell(i, cells=cells):
                return (cells[i]["text"] or None) if i < len(cells) else None
            number = cell(1)
            if number is None or (source, number) in seen:
                continue
            order = (run_id, search_key, page_no, row["row_pos"])
            if (source, number) in best and best[(source, number)][0] <= order:
                continue
            a = cells[0] if cells else None
            name = (a["anchor_text"] or None) if a and a["anchor_text"] is not None else None
            rec = {"fullName": name,
                   "profileUrl": resolve(a["href"], r["url"]) if a and a["anchor_text"] is not None else None,
                   "licenseNumber": number, "profession": cell(3), "licenseType": cell(4),
                   "licenseStatus": cell(5), "city": cell(6), "state": cell(7), "sourceUrl": source,
                   "currentPageUrl": r["url"], "scrapedAt": _iso(r["captured_at"])}
            best[(source, number)] = (order, rec)
    return sorted((tuple(rec[f] for f in LISTING) for _, rec in best.values()), key=repr)


def test_ingest_listings_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = sorted((tuple(r) for r in listings.ingest_listings_job(spark, root).select(*LISTING).collect()),
                 key=repr)
    want = brute_force_ingest(root)
    assert len(got) == len(want)
    assert got == want


def _csv(values):
    """Listing dialect: a null is bare, any other value quoted with inner quotes doubled."""
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in values)


def test_listing_exports_render_brute_force_records(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    records = {(r[8], r[2]): dict(zip(LISTING, r)) for r in brute_force_ingest(root)}
    csv_order = ["fullName", "licenseNumber", "profession", "licenseType", "licenseStatus", "city", "state",
                 "profileUrl", "sourceUrl", "currentPageUrl", "scrapedAt"]
    jl = {(r.sourceUrl, r.licenseNumber): r.line for r in listings.export_listing_jsonl_job(spark, root).collect()}
    cs = {(r.sourceUrl, r.licenseNumber): r.line for r in listings.export_listing_csv_job(spark, root).collect()}
    assert set(jl) == set(records) == set(cs)
    for key, rec in records.items():
        obj = json.loads(jl[key])
        assert list(obj) == LISTING and obj == rec
        compact = [json.dumps(rec, ensure_ascii=a, separators=(",", ":")) for a in (False, True)]
        assert jl[key] in compact
        assert cs[key] == _csv([rec[f] for f in csv_order])
