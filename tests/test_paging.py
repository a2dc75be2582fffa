"""Pager graph and page-status reports: hand-built pages and a plain-Python recomputation."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq

from conftest import FAILED_PAGE, capture, captures_df, grid_page, listing_row
from recordsmith.functions.html import JS_TRIM_CHARS, page_features
from recordsmith.operators import extract as ex
from recordsmith.plans import captures as cp
from recordsmith.plans import listings, profiles

SRC = "reg.example"


def _page(n, pager):
    return capture(source=SRC, run_id=1, search_key="A", page_no=n, seconds=n,
                   html=grid_page([listing_row(f"Name {n}", f"{n:06d}")], pager=pager))


def _hand_built(spark):
    rows = [_page(1, ["2", "3", "..."]), _page(2, ["1", "3", "4"]), _page(3, ["1", "2", "5"]),
            _page(5, ["3", "6"]), _page(12, ["...", "11", "13"]),
            capture(source=SRC, run_id=1, search_key="A", page_no=7, html=FAILED_PAGE),
            capture(source=SRC, run_id=2, search_key="A", page_no=1, html=grid_page([listing_row("X", "1")]))]
    return captures_df(spark, rows)


def test_next_unvisited_first_new_link_of_latest_page(spark):
    got = [tuple(r) for r in cp.next_unvisited(_hand_built(spark)).select(
        "run_id", "from_page", "link_idx", "href", "number").collect()]
    assert got == [(1, 12, 1, "javascript:__doPostBack('p11','')", 11)]


def test_reachable_pages_hops_and_unreachable(spark):
    got = {(r.run_id, r.page_no): (r.reachable, r.hops) for r in cp.reachable_pages(_hand_built(spark)).collect()}
    assert got == {(1, 1): (True, 0), (1, 2): (True, 1), (1, 3): (True, 1), (1, 5): (True, 2),
                   (1, 7): (False, None), (1, 12): (False, None), (2, 1): (True, 0)}


def test_capture_coverage_missing_and_failed(spark):
    got = {r.run_id: (r.captured, r.max_offered, r.missing, r.failed)
           for r in cp.capture_coverage(_hand_built(spark)).collect()}
    assert got == {1: (6, 13, [4, 6, 8, 9, 10, 11, 13], [7]), 2: (1, 1, [], [])}


# -- plain-Python recomputation over the sf0.01 tables --------------------------

_LEAD = re.compile(r"^[+-]?[0-9]+")


def _lead(text):
    m = _LEAD.match((text or "").strip(JS_TRIM_CHARS))
    return int(m.group(0)) if m else None


def _expected(root):
    pages = {}
    for r in pq.read_table(os.path.join(root, "captures.parquet")).to_pylist():
        if r["kind"] == "listing":
            pages[(r["source"], r["run_id"], r["search_key"], r["page_no"])] = r
    feat = {k: (page_features(r["html"]) or {}) for k, r in pages.items()}
    links = {}
    for k, f in feat.items():
        if f.get("grid") is not None:
            numbered = [(i, a["href"], _lead(a["text"])) for i, a in enumerate(f["grid"]["links"])]
            links[k] = [x for x in numbered if x[2] is not None]
    status = {}
    for k, f in feat.items():
        g, a = f.get("grid"), f.get("action")
        count = max((g["tr_count"] if g else 0) - 1, 0) + (a["tbody_tr_count"] if a else 0)
        st = "ok" if count > 0 else ("empty" if f.get("no_results") else "failed")
        status[k] = (count, st, bool(f.get("next_enabled")) or any(n > k[3] for _, _, n in links.get(k, [])))
    searches = collections.defaultdict(list)
    for k in pages:
        searches[k[:3]].append(k[3])
    out = {"page_status": {k + v for k, v in status.items()},
           "pager_links": {k + x for k, xs in links.items() for x in xs},
           "failure_cutoff": set(), "next_unvisited": set(), "reachable_pages": set(),
           "capture_coverage": set(), "failed_pages_to_recapture": set()}
    for s, nums in searches.items():
        nodes = set(nums)
        if any(feat[s + (p,)].get("action") is not None or feat[s + (p,)].get("no_results") for p in nums):
            streak, hit = 0, False
            for p in sorted(nums):
                excluded = hit
                streak = streak + 1 if status[s + (p,)][1] == "failed" else 0
                hit = hit or streak >= 5
                out["failure_cutoff"].add(s + (p, status[s + (p,)][1], streak, excluded))
        latest = max(nums)
        fresh = [x for x in links.get(s + (latest,), []) if x[2] not in nodes]
        if fresh:
            out["next_unvisited"].add(s + (latest,) + fresh[0])
        hops = {1: 0} if 1 in nodes else {}
        frontier = list(hops)
        while frontier:
            nxt = []
            for p in frontier:
                for _, _, n in links.get(s + (p,), []):
                    if n in nodes and n not in hops:
                        hops[n] = hops[p] + 1
                        nxt.append(n)
            frontier = nxt
        out["reachable_pages"] |= {s + (p, p in hops, hops.get(p)) for p in nodes}
        offered = [n for p in nums for _, _, n in links.get(s + (p,), [])]
        top = max([max(nodes)] + offered)
        out["capture_coverage"].add(s + (len(nodes), top, tuple(p for p in range(1, top + 1) if p not in nodes),
                                         tuple(sorted(p for p in nodes if status[s + (p,)][1] == "failed"))))
    by_page = collections.defaultdict(list)
    for k, r in pages.items():
        by_page[(k[0], k[2], k[3])].append((k[1], r["captured_at"], r["url"], status[k][1]))
    for (src, key, p), caps in by_page.items():
        last = max(caps, key=lambda c: (c[0], c[1]))
        if last[3] == "failed":
            out["failed_pages_to_recapture"].add(
                (src, key, p, last[0], last[2], sum(1 for c in caps if c[3] == "failed")))
    return out


COLUMNS = {
    "page_status": ["source", "run_id", "search_key", "page_no", "row_count", "status", "has_next"],
    "pager_links": ["source", "run_id", "search_key", "page_no", "link_idx", "href", "number"],
    "failure_cutoff": ["source", "run_id", "search_key", "page_no", "status", "streak", "excluded"],
    "next_unvisited": ["source", "run_id", "search_key", "from_page", "link_idx", "href", "number"],
    "reachable_pages": ["source", "run_id", "search_key", "page_no", "reachable", "hops"],
    "capture_coverage": ["source", "run_id", "search_key", "captured", "max_offered", "missing", "failed"],
    "failed_pages_to_recapture": ["source", "search_key", "page_no", "last_run_id", "url", "failures"],
}

JOBS = {
    "page_status": profiles.page_status_job, "pager_links": listings.pager_links_job,
    "failure_cutoff": profiles.failure_cutoff_job, "next_unvisited": cp.next_unvisited_job,
    "reachable_pages": cp.reachable_pages_job, "capture_coverage": cp.capture_coverage_job,
    "failed_pages_to_recapture": cp.failed_pages_to_recapture_job,
}


def test_paging_reports_match_plain_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    want = _expected(root)
    for name, cols in COLUMNS.items():
        got = {tuple(tuple(v) if isinstance(v, list) else v for v in r)
               for r in JOBS[name](spark, root).select(*cols).collect()}
        assert got == want[name], name


def test_pager_links_need_no_cells(spark, monkeypatch):
    parse, parsed = ex.parsed_pages, []
    monkeypatch.setattr(ex, "parsed_pages", lambda *args, **more: parsed.append(parse(*args, **more)) or parsed[-1])
    assert listings.pager_links(_hand_built(spark)).count() == 12
    assert parsed[0].where("size(grid.rows) > 0").isEmpty()
