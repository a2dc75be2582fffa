"""The profile ingestion against a plain-Python computation over the sf0.01 tables.

Only the per-page HTML helper is shared.  Page failure, the five-failure
cutoff, the action-row to detail lookup, the labelled card values, the
history keys (with the licensee-name fallback of profile files) and the first
row per key are recomputed here row by row, without Spark.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

from recordsmith.functions.html import PROFILE_LABELS, page_features
from recordsmith.plans import profiles
from recordsmith.schemas import PROFILE

LIMIT = 5
FIELDS = ["fullName", "professionName", "licenseNumber", "expirationDate", "originalIssueDate",
          "currentDisciplineStatus", "previousDisciplinaryActions", "city", "state", "postalCode", "county"]


def _rows(root, name, columns):
    return pq.read_table(os.path.join(root, f"{name}.parquet"), columns=columns).to_pylist()


def _strict_json(line):
    try:
        obj = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _history_keys(root):
    keys = set()
    for r in _rows(root, "history_lines", ["file_path", "line"]):
        path = r["file_path"]
        if not path.startswith("history/") or not path.endswith(".jsonl"):
            continue
        obj = _strict_json(r["line"])
        if obj is None:
            continue
        number, name = obj.get("licenseNumber"), obj.get("licenseeName")
        key = number if isinstance(number, str) and number != "" else None
        if key is None and "profiles" in path.rsplit("/", 1)[-1] and isinstance(name, str) and name != "":
            key = name
        if key is not None:
            keys.add((path.split("/")[1], key))
    return keys


def _iso(ts):
    ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def _value(pairs, label):
    want = label.lower()
    for p in pairs:
        if want in re.sub(r"[ \t\n\r\f]+", " ", p["label"]).lower() and p["value"] is not None:
            return p["value"]
    return ""


_PROGRESS_FILE = re.compile(r"^progress/(.+?)(?:-([0-9]{2}))?\.json$")


def _progress(root):
    """Per source: list of (run suffix or None, file_path, lastPage, keys) of current documents."""
    out = {}
    for r in _rows(root, "progress_docs", ["file_path", "source", "doc"]):
        m = _PROGRESS_FILE.match(r["file_path"])
        if m is None or m.group(1) != r["source"]:
            continue
        obj = _strict_json(r["doc"]) or {}
        last = obj.get("lastPage")
        last = last if isinstance(last, int) and not isinstance(last, bool) else 0
        keys = obj.get("seenLicenses")
        keys = [k for k in keys if isinstance(k, str)] if isinstance(keys, list) else []
        suffix = int(m.group(2)) if m.group(2) else None
        out.setdefault(r["source"], []).append((suffix, r["file_path"], last, keys))
    return out


def _last_page(progress, source, run_id):
    docs = [d for d in progress.get(source, []) if d[0] is None or d[0] == run_id % 100]
    if not docs:
        return 0
    return max(docs, key=lambda d: (d[0] is not None, d[1]))[2]


def brute_force_ingest(root, with_progress=False):
    card_sources = {r["source"] for r in _rows(root, "registries", ["source", "layout"]) if r["layout"] == "cards"}
    listing, detail = {}, {}
    for r in _rows(root, "captures", ["source", "run_id", "search_key", "page_no", "kind", "row_idx",
                                      "url", "html", "captured_at"]):
        if r["source"] not in card_sources:
            continue
        page = (r["source"], r["run_id"], r["search_key"], r["page_no"])
        if r["kind"] == "listing":
            listing[page] = r
        else:
            detail[page + (r["row_idx"],)] = r
    searches = {}
    for page, r in listing.items():
        searches.setdefault(page[:3], []).append((page[3], page_features(r["html"]) or {}))
    seen = _history_keys(root)
    progress = _progress(root) if with_progress else {}
    for source, docs in progress.items():
        seen |= {(source, k) for d in docs for k in d[3] if k != ""}
    best = {}
    for (source, run_id, search_key), pages in searches.items():
        streak, stopped = 0, False
        done = _last_page(progress, source, run_id)
        for page_no, f in sorted(pages, key=lambda p: p[0]):
            if page_no <= done:
                continue
            if stopped:
                break
            action = f.get("action")
            ok = (action is not None and action["tbody_tr_count"] > 0) or f.get("no_results")
            streak = 0 if ok else streak + 1
            stopped = streak >= LIMIT
            for row in (action or {}).get("rows", []):
                d = detail.get((source, run_id, search_key, page_no, row["row_idx"]))
                df = page_features(d["html"]) if d is not None else None
                if not df or df["card_count"] == 0:
                    continue
                pairs = df["card"]["pairs"] if df["card"] is not None else None
                values = {f: (_value(pairs, lbl) if pairs is not None else "")
                          for f, lbl in zip(FIELDS, PROFILE_LABELS)}
                number = values["licenseNumber"]
                if number == "" or (source, number) in seen:
                    continue
                order = (run_id, search_key, page_no, row["row_idx"])
                if (source, number) in best and best[(source, number)][0] <= order:
                    continue
                rec = dict(values, profileLocation=f"{values['city']}, {values['state']}", sourceUrl=source,
                           currentPageUrl=d["url"], scrapedAt=_iso(d["captured_at"]))
                best[(source, number)] = (order, rec)
    return sorted((tuple(rec[f] for f in PROFILE) for _, rec in best.values()), key=repr)


def test_ingest_profiles_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = sorted((tuple(r) for r in profiles.ingest_profiles_job(spark, root).select(*PROFILE).collect()),
                 key=repr)
    want = brute_force_ingest(root)
    assert len(got) == len(want)
    assert got == want


def test_restart_profiles_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = sorted((tuple(r) for r in profiles.restart_profiles_job(spark, root).select(*PROFILE).collect()),
                 key=repr)
    want = brute_force_ingest(root, with_progress=True)
    assert len(got) == len(want)
    assert got == want


def brute_force_pages(root):
    """Per page read: status, table rows, label counts, rejects; in search and page order."""
    card_sources = {r["source"] for r in _rows(root, "registries", ["source", "layout"]) if r["layout"] == "cards"}
    listing, detail = {}, {}
    for r in _rows(root, "captures", ["source", "run_id", "search_key", "page_no", "kind", "row_idx", "html"]):
        if r["source"] in card_sources:
            page = (r["source"], r["run_id"], r["search_key"], r["page_no"])
            (listing.__setitem__(page, r) if r["kind"] == "listing"
             else detail.__setitem__(page + (r["row_idx"],), r))
    seen = _history_keys(root)
    accepted = set()
    pages, streaks = [], {}
    for page in sorted(listing, key=lambda p: (p[0], p[1], p[2], p[3])):
        search = page[:3]
        if streaks.get(search, (0, False))[1]:
            continue
        f = page_features(listing[page]["html"]) or {}
        action, grid = f.get("action"), f.get("grid")
        count = (action["tbody_tr_count"] if action else 0) + max((grid["tr_count"] if grid else 0) - 1, 0)
        status = "ok" if count > 0 else ("empty" if f.get("no_results") else "failed")
        streak = 0 if status != "failed" else streaks.get(search, (0, False))[0] + 1
        streaks[search] = (streak, streak >= LIMIT)
        labels, rejects = collections.Counter(), 0
        for row in (action or {}).get("rows", []):
            d = detail.get(page + (row["row_idx"],))
            df = page_features(d["html"]) if d is not None else None
            if not df or df["card_count"] == 0:
                rejects += 1
                continue
            pairs = df["card"]["pairs"] if df["card"] is not None else None
            number = _value(pairs, "License Number") if pairs is not None else ""
            if number == "":
                labels["missing_key"] += 1
            elif (page[0], number) in seen or (page[0], number) in accepted:
                labels["duplicate"] += 1
            else:
                labels["new"] += 1
                accepted.add((page[0], number))
        pages.append((*page, status, count, sum(labels.values()), labels["new"], labels["duplicate"],
                      labels["missing_key"], rejects, streak))
    return pages, seen


def test_page_statistics_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pages, seen = brute_force_pages(root)
    stat_cols = ["source", "run_id", "search_key", "page_no", "status", "table_rows", "extracted", "new",
                 "duplicate", "missing_key", "rejects"]
    got = {tuple(r) for r in profiles.page_stats_job(spark, root).select(*stat_cols).collect()}
    assert got == {p[:11] for p in pages}

    hist = collections.Counter(src for src, _ in seen)
    running, progress, summary, accepted_by_source = set(), set(), {}, collections.Counter()
    state = {}
    for p in pages:
        search = p[:3]
        total, last = state.get(search, (0, 0))
        total += p[7]
        last = max(last, p[3]) if p[4] in ("ok", "empty") else last
        state[search] = (total, last)
        accepted_by_source[p[0]] += p[7]
        running.add((*p[:4], total, last))
        progress.add((*p[:4], p[4], last, total, hist[p[0]] + accepted_by_source[p[0]]))
        s = summary.setdefault(search, {"new": 0, "good": 0, "limit": False, "last": None})
        s["new"] += p[7]
        s["good"] = last
        s["limit"] = s["limit"] or p[11] >= LIMIT
        s["last"] = p[3]
    got = {tuple(r) for r in profiles.running_progress_job(spark, root).select(
        "source", "run_id", "search_key", "page_no", "totalRecords", "lastPage").collect()}
    assert got == running
    got = {tuple(r) for r in profiles.write_progress_job(spark, root).select(
        "source", "run_id", "search_key", "page_no", "status", "lastPage", "totalRecords", "seen_keys").collect()}
    assert got == progress

    per_run = collections.defaultdict(int)
    for (src, run_id, _), s in summary.items():
        per_run[(src, run_id)] += s["new"]
    got = {(r.source, r.run_id, r.search_key): (r.records_added, r.known_keys, r.last_good_page, r.stop_reason)
           for r in profiles.run_summary_job(spark, root).collect()}
    for search, s in summary.items():
        known = hist[search[0]] + sum(n for (src, run), n in per_run.items() if src == search[0] and run <= search[1])
        assert got[search][:3] == (s["new"], known, s["good"]), search
        if s["limit"]:
            assert got[search][3] == "failure_limit", search
    assert set(got) == set(summary)


def test_profile_exports_render_brute_force_records(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    records = {(r[12], r[1]): dict(zip(PROFILE, r)) for r in brute_force_ingest(root)}
    jl = {(r.sourceUrl, r.licenseNumber): r.line for r in profiles.export_profile_jsonl_job(spark, root).collect()}
    cs = {(r.sourceUrl, r.licenseNumber): r.line for r in profiles.export_profile_csv_job(spark, root).collect()}
    assert set(jl) == set(records) == set(cs)
    for key, rec in records.items():
        obj = json.loads(jl[key])
        assert list(obj) == PROFILE and obj == rec
        assert jl[key] in [json.dumps(rec, ensure_ascii=a, separators=(",", ":")) for a in (False, True)]
        assert cs[key] == ",".join('"' + rec[f].replace('"', '""') + '"' for f in PROFILE)
