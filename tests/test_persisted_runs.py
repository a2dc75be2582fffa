"""Persisted runs: what a run writes can be read back, and a later run adds only what is new."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import action_page, capture, captures_df, card_page, grid_page, lines_df, listing_row, registries_df
from recordsmith.plans import captures as cap_plans
from recordsmith.plans import listings, profiles, reports

SRC = "reg.example"


def _lines(path):
    return [line for name in sorted(os.listdir(path)) if name.startswith("part-")
            for line in open(os.path.join(path, name), encoding="utf-8").read().splitlines()]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_listing_runs_add_each_key_once(spark, scheme):
    folder = tempfile.mkdtemp(prefix="recordsmith-runs-")
    out = scheme + folder
    first = [capture(page_no=1, html=grid_page([listing_row("Ann", "000001"), listing_row("Bo", "000002")]))]
    later = first + [capture(page_no=2, html=grid_page([listing_row("Bo again", "000002"), listing_row("Cy", "000003")]))]
    reg, stored = registries_df(spark, [(SRC, "grid")]), lines_df(spark, [(f"history/{SRC}/a.jsonl", 1, '{"licenseNumber":"000001"}')])

    def run(rows, name):
        got = listings.run_listing_ingest(spark, captures_df(spark, rows), reg, stored, out + "/history", out, name)
        return sorted(r.licenseNumber for r in got.collect())

    def history():
        return sorted(r.licenseNumber for r in spark.read.parquet(out + "/history").collect())

    assert run(first, "one") == ["000002"]
    assert run(first, "one") == ["000002"]  # the same batch again
    assert run(first, "again") == []
    assert history() == ["000002"]
    assert run(later, "two") == ["000003"]
    assert history() == ["000002", "000003"]
    assert [line[:17] for line in _lines(f"{folder}/jsonl/source={SRC}/batch=two")] == ['{"fullName":"Cy",']
    assert [line[:8] for line in _lines(f"{folder}/csv/two")] == ["fullName", '"Cy","00']


def test_profile_run_stores_records_rejects_and_progress(spark):
    out = tempfile.mkdtemp(prefix="recordsmith-runs-")
    rows = [capture(source=SRC, page_no=1, html=action_page(3))] + [
        capture(source=SRC, page_no=1, kind="detail", row_idx=i, html=html)
        for i, html in enumerate([card_page("000101"), "<p>no card</p>"])]
    reg, stored = registries_df(spark, [(SRC, "cards")]), lines_df(spark, [("history/other/profiles.jsonl", 1, "{}")])
    for name, want in (("one", ["000101"]), ("two", [])):
        got = profiles.run_profile_ingest(spark, captures_df(spark, rows), reg, stored, f"{out}/history", out, name)
        assert [r.licenseNumber for r in got.collect()] == want
    assert [r.licenseNumber for r in spark.read.parquet(f"{out}/history").collect()] == ["000101"]
    rejects = spark.read.parquet(f"{out}/rejects").where("batch = 'one'").collect()
    assert {(r.row_idx, r.reason) for r in rejects} == {(1, "no_card"), (2, "no_detail")}
    progress = spark.read.parquet(f"{out}/progress").orderBy("batch").collect()
    assert [(r.lastPage, r.totalRecords, r.seen_keys) for r in progress] == [(1, 1, 1), (1, 0, 1)]
    assert len(_lines(f"{out}/jsonl/source={SRC}/batch=one")) == 1 and len(_lines(f"{out}/csv/one")) == 2


def test_invalid_captures_are_stored_apart(spark):
    out = tempfile.mkdtemp(prefix="recordsmith-runs-")
    cap_plans.quarantine_captures(spark, captures_df(spark, [capture(), capture(page_no=0), capture(page_no=2, html=None)]), out)
    assert [r.page_no for r in spark.read.parquet(f"{out}/captures_valid").collect()] == [1]
    assert {r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"bad_page", "no_html"}


def test_snapshot_keeps_newest_values_and_first_run(spark):
    out = tempfile.mkdtemp(prefix="recordsmith-runs-")
    reg = registries_df(spark, [(SRC, "grid")])

    def latest(run_id, status, *numbers):
        page = grid_page([listing_row("Ann", number, status=status) for number in numbers])
        return reports.latest_snapshot(captures_df(spark, [capture(run_id=run_id, html=page)]), reg)

    old = reports.merge_snapshot(spark, None, latest(1, "Active", "000001", "000002"), f"{out}/v1")
    new = reports.merge_snapshot(spark, old, latest(2, "Lapsed", "000001", "000003"), f"{out}/v2")
    assert sorted((r.licenseNumber, r.licenseStatus, r.first_run, r.last_run) for r in new.collect()) == [
        ("000001", "Lapsed", 1, 2), ("000002", "Active", 1, 1), ("000003", "Lapsed", 2, 2)]


def test_each_source_has_its_own_export(spark):
    out = tempfile.mkdtemp(prefix="recordsmith-runs-")
    reg, stored = registries_df(spark, [("a.example", "grid"), ("b.example", "grid")]), lines_df(spark, [("x.jsonl", 1, "{}")])
    for name, number in (("one", "1"), ("two", "2")):
        rows = [capture(source=source, html=grid_page([listing_row("Ann", number)])) for source in ("a.example", "b.example")]
        listings.run_listing_ingest(spark, captures_df(spark, rows), reg, stored, f"{out}/history", out, name)
    for source in ("a.example", "b.example"):
        export = spark.read.json(f"{out}/jsonl/source={source}").collect()
        assert sorted((r.sourceUrl, r.licenseNumber) for r in export) == [(source, "1"), (source, "2")]


@pytest.mark.parametrize("html, new_cards, want", [(None, 0, (7, 42)), (action_page(3), 3, (9, 45))])
def test_restart_goes_on_from_saved_progress(spark, html, new_cards, want):
    out = tempfile.mkdtemp(prefix="recordsmith-runs-")
    page_no = 9 if new_cards else 8
    rows = [capture(source=SRC, page_no=page_no, html=html)] + [
        capture(source=SRC, page_no=page_no, kind="detail", row_idx=i, html=card_page(f"{i}")) for i in range(new_cards)]
    doc = '{"lastPage": 7, "totalRecords": 42, "seenLicenses": ["x"]}'
    saved = spark.createDataFrame([(f"progress/{SRC}.json", SRC, "", None, doc)],
                                  "file_path string, source string, search_key string, saved_at timestamp, doc string")
    profiles.run_profile_ingest(spark, captures_df(spark, rows), registries_df(spark, [(SRC, "cards")]),
                                lines_df(spark, [("x.jsonl", 1, "{}")]), f"{out}/history", out, "one", saved)
    assert [(r.lastPage, r.totalRecords) for r in spark.read.parquet(f"{out}/progress").collect()] == [want]
