"""Extraction views (grid rows, listing and compact fields, action rows, card values,
label pairs, typed view, name search) against plain Python over the sf0.01 tables.

The per-page helper is shared; repeated captures, layout restriction, link
resolution, label matching, date parsing and flags are recomputed here.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

import test_profile_brute_force as pb
from recordsmith.functions.html import JS_TRIM_CHARS, PROFILE_LABELS, page_features
from recordsmith.functions.urls import resolve
from recordsmith.plans import listings, profiles, reports

KEY = ["source", "run_id", "search_key", "page_no"]


def _date(text):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _expected(root):
    reg = {r["source"]: r for r in pq.read_table(os.path.join(root, "registries.parquet")).to_pylist()}
    listing, detail = {}, {}
    for r in pq.read_table(os.path.join(root, "captures.parquet")).to_pylist():
        k = (r["source"], r["run_id"], r["search_key"], r["page_no"])
        if r["kind"] == "listing":
            listing[k] = r
        else:
            detail[k + (r["row_idx"],)] = r
    out = {n: set() for n in ["table_rows", "listing_records", "compact_records", "action_rows",
                              "profile_records", "card_label_pairs", "name_search", "typed_profiles"]}
    typed = []
    for k, r in listing.items():
        f = page_features(r["html"]) or {}
        out["action_rows"] |= {k + (a["row_idx"], a["name"], a["number"]) for a in (f.get("action") or {}).get("rows", [])}
        for row in (f.get("grid") or {}).get("rows", []):
            c = row["cells"]
            out["table_rows"].add(k + (row["row_pos"], tuple((x["text"], x["anchor_text"], x["href"]) for x in c)))

            def text(i, c=c):
                return (c[i]["text"] or None) if i < len(c) else None
            if reg[k[0]]["layout"] == "grid":
                a = c[0]
                name = (a["anchor_text"].strip(JS_TRIM_CHARS) or None) if a["anchor_text"] is not None else None
                url = resolve(a["href"], r["url"]) if a["anchor_text"] is not None else None
                out["listing_records"].add(k + (row["row_pos"], name, url, text(1), text(3), text(4), text(5),
                                                text(6), text(7)))
            elif reg[k[0]]["layout"] == "compact":
                s = [x["text"] or "" for x in c] + [""] * 7
                out["compact_records"].add(k + (row["row_pos"], s[0], s[1], s[2], s[3], f"{s[4]}, {s[5]}", s[6]))
    for k, r in detail.items():
        f = page_features(r["html"])
        if not f or f["card_count"] == 0:
            continue
        pairs = f["card"]["pairs"] if f["card"] else None
        v = {name: (pb._value(pairs, label) if pairs is not None else "")
             for name, label in zip(pb.FIELDS, PROFILE_LABELS)}
        out["profile_records"].add(k + (pairs is not None,) + tuple(v[n] for n in pb.FIELDS)
                                   + (f"{v['city']}, {v['state']}",))
        if pairs is None:
            continue
        for i, p in enumerate(pairs):
            label = re.sub(r"[ \t\n\r\f]+", " ", p["label"]).lower()
            out["card_label_pairs"].add(k + (i, p["label"], p["value"],
                                             next((x for x in PROFILE_LABELS if x.lower() in label), None)))
        if "aa" in v["fullName"].lower():
            out["name_search"].add(k + (v["fullName"], v["licenseNumber"]))
        actions, status = v["previousDisciplinaryActions"].strip().lower(), v["currentDisciplineStatus"]
        row = (v["licenseNumber"], _date(v["expirationDate"]), _date(v["originalIssueDate"]),
               True if actions == "yes" else False if actions == "no" else None,
               False if status == "None" else True if status != "" else None)
        out["typed_profiles"].add(k + row)
        if v["licenseNumber"] != "":
            typed.append((k, row, status, r["captured_at"]))
    first, first_dated = {}, {}
    for k, row, status, at in sorted(typed, key=lambda t: t[0]):
        first.setdefault((k[0], row[0]), (row, status))
        if row[1] is not None:
            first_dated.setdefault((k[0], row[0]), (row, at))
    out["discipline_report"] = {key + (row[4], row[3], len(status)) for key, (row, status) in first.items()
                                if row[4] or row[3]}
    out["expiring_licenses"] = set()
    for key, (row, at) in first_dated.items():
        days = (row[1] - at.astimezone(dt.timezone.utc).date()).days
        if 0 <= days <= 60:
            out["expiring_licenses"].add(key + (row[1], days))
    return out


def test_extraction_views_match_plain_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    want = _expected(root)
    jobs = {
        "table_rows": (listings.table_rows_job, KEY + ["row_pos", "cells"]),
        "listing_records": (listings.listing_records_job, KEY + [
            "row_pos", "fullName", "profileUrl", "licenseNumber", "profession", "licenseType", "licenseStatus",
            "city", "state"]),
        "compact_records": (listings.compact_records_job, KEY + [
            "row_pos", "fullName", "licenseNumber", "licenseType", "licenseStatus", "profileLocation", "profession"]),
        "action_rows": (profiles.action_rows_job, KEY + ["row_idx", "name", "number"]),
        "profile_records": (profiles.profile_records_job, KEY + ["row_idx", "has_card"] + pb.FIELDS + ["profileLocation"]),
        "card_label_pairs": (profiles.card_label_pairs_job, KEY + ["row_idx", "pos", "label", "value", "matched"]),
        "name_search": (reports.name_search_job, KEY + ["row_idx", "fullName", "licenseNumber"]),
        "typed_profiles": (reports.typed_profiles_job, KEY + [
            "row_idx", "licenseNumber", "expiration_date", "original_issue_date", "prior_actions", "disciplined"]),
        "discipline_report": (reports.discipline_report_job, [
            "source", "licenseNumber", "disciplined", "prior_actions", "status_length"]),
        "expiring_licenses": (reports.expiring_licenses_job, [
            "source", "licenseNumber", "expiration_date", "days_left"]),
    }

    def norm(v):
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return tuple(v) if hasattr(v, "asDict") else v
    for name, (job, cols) in jobs.items():
        got = {tuple(norm(v) for v in r) for r in job(spark, root).select(*cols).collect()}
        assert got == want[name], name
