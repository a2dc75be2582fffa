"""Listing reports against a plain-Python computation over the sf0.01 tables.

Grid rows are read with the per-page HTML helper; the change pairs, the
latest snapshot, vanished keys and status counts are recomputed row by row.
"""

from __future__ import annotations

import collections
import itertools
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from recordsmith.functions.html import page_features
from recordsmith.plans import listings, profiles, reports
from recordsmith.sources import tables as t

TRACKED = ["fullName", "licenseType", "licenseStatus", "city", "state", "profession"]


def _listing_rows(root):
    grid = {r["source"] for r in pq.read_table(os.path.join(root, "registries.parquet")).to_pylist()
            if r["layout"] == "grid"}
    pages = {}
    for r in pq.read_table(os.path.join(root, "captures.parquet"),
                           columns=["source", "run_id", "search_key", "page_no", "kind", "html",
                                    "captured_at"]).to_pylist():
        if r["kind"] == "listing" and r["source"] in grid:
            pages[(r["source"], r["run_id"], r["search_key"], r["page_no"])] = r
    rows, status = [], {}
    for key, r in pages.items():
        f = page_features(r["html"]) or {}
        g = f.get("grid")
        count = max((g["tr_count"] if g else 0) - 1, 0) + (f["action"]["tbody_tr_count"] if f.get("action") else 0)
        status[key] = count > 0
        for row in (g or {}).get("rows", []):
            c = row["cells"]

            def cell(i, c=c):
                return (c[i]["text"] or None) if i < len(c) else None
            if cell(1) is None:
                continue
            a = c[0]
            name = (a["anchor_text"] or None) if a["anchor_text"] is not None else None
            rows.append({"source": key[0], "run_id": key[1], "search_key": key[2], "page_no": key[3],
                         "row_pos": row["row_pos"], "captured_at": r["captured_at"], "licenseNumber": cell(1),
                         "fullName": name, "profession": cell(3), "licenseType": cell(4),
                         "licenseStatus": cell(5), "city": cell(6), "state": cell(7)})
    return rows, status


def test_listing_reports_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows, ok_page = _listing_rows(root)
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[(r["source"], r["licenseNumber"])].append(r)

    changes, snapshot = set(), {}
    for key, rs in by_key.items():
        first = {}
        for r in sorted(rs, key=lambda r: (r["run_id"], r["search_key"], r["page_no"], r["row_pos"])):
            first.setdefault(r["run_id"], r)
        for a, b in itertools.pairwise(sorted(first)):
            for f in TRACKED:
                if first[a][f] != first[b][f]:
                    changes.add((*key, f, a, b, first[a][f], first[b][f]))
        last = max(rs, key=lambda r: (r["run_id"], r["captured_at"], r["search_key"], r["page_no"], r["row_pos"]))
        runs = [r["run_id"] for r in rs]
        snapshot[key] = tuple(last[f] for f in ["fullName", "profession", "licenseType", "licenseStatus",
                                                "city", "state"]) + (min(runs), max(runs))

    got = {tuple(r) for r in reports.record_changes_job(spark, root).collect()}
    assert got == changes
    got = {(r.source, r.licenseNumber): tuple(r)[2:] for r in reports.latest_snapshot_job(spark, root).collect()}
    assert got == snapshot
    counts = collections.Counter((k[0], v[1], v[3]) for k, v in snapshot.items())
    got = {(r.source, r.profession, r.licenseStatus): r.licensees for r in reports.status_counts_job(spark, root).collect()}
    assert got == dict(counts)

    runs_of = collections.defaultdict(set)
    for (src, run_id, _, _) in ok_page:
        runs_of[src].add(run_id)
    present = collections.defaultdict(set)
    for r in rows:
        present[(r["source"], r["run_id"])].add((r["search_key"], r["licenseNumber"]))
    ok_search = {(k[0], k[1], k[2]) for k, ok in ok_page.items() if ok}
    vanished = set()
    for src, runs in runs_of.items():
        for a, b in itertools.pairwise(sorted(runs)):
            next_keys = {n for _, n in present[(src, b)]}
            for search_key, number in present[(src, a)]:
                if number not in next_keys and (src, b, search_key) in ok_search:
                    vanished.add((src, number, a, b))
    got = {tuple(r) for r in reports.vanished_licensees_job(spark, root).collect()}
    assert got == vanished


def test_approx_distinct_licensees_within_promised_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    cap, reg = t.read_captures(spark, root), t.read_registries(spark, root)
    numbers = (listings.listing_records(cap, reg).select("source", "run_id", "licenseNumber")
               .unionByName(profiles.profile_records(cap).where("has_card").select("source", "run_id", "licenseNumber"))
               .where(F.col("licenseNumber").isNotNull() & (F.col("licenseNumber") != "")))
    exact = {(r.source, r.run_id): r.n for r in numbers.groupBy("source", "run_id")
             .agg(F.count_distinct("licenseNumber").alias("n")).collect()}
    approx = {(r.source, r.run_id): r.licensees for r in reports.approx_distinct_licensees_job(spark, root).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key
