"""Licensee versions, discipline changes and refreshed history against plain recomputations."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import capture, captures_df, card_page, lines_df
from recordsmith.functions.columns import iso_timestamp
from recordsmith.plans import versions as v
from recordsmith.sources import history as hist, tables as t

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _all_captures(spark, root):
    return t.read_captures(spark, root).unionByName(t.read_rechecks(spark, root))


def states(records):
    """Versions of each licensee, one run after the other."""
    runs, out = defaultdict(dict), []
    for r in sorted(records, key=lambda r: (r["search_key"], r["page_no"], r["position"])):
        runs[r["source"], r["licenseNumber"]].setdefault(r["run_id"], dict(r))
    for key, by_run in runs.items():
        order = sorted(by_run)
        for name in v.VERSION_FIELDS:
            seen = [by_run[run][name] for run in order]
            for i, run in enumerate(order):
                earlier = [x for x in seen[:i + 1] if x is not None]
                later = [x for x in seen[i:] if x is not None]
                by_run[run][name] = earlier[-1] if earlier else later[0] if later else None
        found, last = [], None
        for run in order:
            values = [by_run[run][name] for name in v.VERSION_FIELDS]
            state = [x and x.lower() for x in values]
            if not found or state != last:
                found.append([*values, run, run, by_run[run]["captured_at"]])
            found[-1][-2], last = run, state
        for i, version in enumerate(found):
            out.append((*key, i + 1, *version, found[i + 1][-1] if i + 1 < len(found) else None))
    return out


def same_rows(got, expected):
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


@FOLDERS
def test_versions_equal_a_plain_recomputation(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    records = v.captured_records(_all_captures(spark, root), t.read_registries(spark, root)).cache()
    expected = states([r.asDict() for r in records.collect()])
    assert any(row[2] > 1 for row in expected)
    same_rows(v.licensee_versions(records).collect(), expected)


def test_versions_of_returning_and_missing_values(spark):
    names = ["source", "licenseNumber", "run_id", "search_key", "page_no", "position", "captured_at", *v.VERSION_FIELDS]
    at = capture()[8].replace(tzinfo=None)
    def row(run, name, city, page=1, number="1"):
        return ("s", number, run, "", page, 0, at, name, None, None, None, city, None, None, None)
    rows = [row(1, "Ann", None), row(2, "ANN", "Ulden"), row(4, "Bea", None), row(4, "late", "late", 2), row(7, "Ann", "ulden"),
            row(3, "Ann", "x", number="01")]
    schema = ("source string, licenseNumber string, run_id long, search_key string, page_no long, position long, "
              "captured_at timestamp, " + ", ".join(f"{f} string" for f in v.VERSION_FIELDS))
    got = v.licensee_versions(spark.createDataFrame(rows, schema)).where("licenseNumber = '1'").orderBy("version").collect()
    assert [(r.version, r.fullName, r.city, r.first_run, r.last_run) for r in got] == [
        (1, "Ann", "Ulden", 1, 2), (2, "Bea", "Ulden", 4, 4), (3, "Ann", "ulden", 7, 7)]
    same_rows([tuple(r) for r in got], [r for r in states([dict(zip(names, r)) for r in rows]) if r[1] == "1"])


def changes(cards):
    known, out = defaultdict(dict), []
    for r in sorted(cards, key=lambda r: (r.search_key, r.page_no, r.row_idx)):
        status, prior = r.currentDisciplineStatus.strip().lower(), r.previousDisciplinaryActions.strip().lower()
        values = {"disciplined": None if not status else status != "none", "prior_actions": {"yes": True, "no": False}.get(prior)}
        for field, value in values.items():
            if r.licenseNumber and value is not None:
                known[r.source, r.licenseNumber, field].setdefault(r.run_id, value)
    for key, by_run in known.items():
        order = sorted(by_run)
        out += [(*key, a, b, by_run[a], by_run[b]) for a, b in zip(order, order[1:]) if by_run[a] != by_run[b]]
    return out


@FOLDERS
def test_discipline_changes_equal_a_plain_recomputation(spark, data_dir, folder):
    captures = _all_captures(spark, os.path.join(data_dir, folder))
    expected = changes(v.profile_records(captures).collect())
    assert expected
    same_rows(v.discipline_changes(captures).collect(), expected)


def test_unknown_flags_are_no_change(spark):
    def card(run, status, prior):
        html = card_page("1").replace("<div>None</div>", f"<div>{status}</div>").replace("<div>No</div>", f"<div>{prior}</div>")
        return capture(run_id=run, kind="detail", row_idx=0, html=html)
    rows = [card(1, " NONE ", "no"), card(2, "", "-"), card(3, "Probation", "Unknown"), card(4, "probation, reworded", "YES")]
    got = v.discipline_changes(captures_df(spark, rows)).collect()
    assert {(r.field, r.from_run, r.to_run, r.old_value, r.new_value) for r in got} == {
        ("disciplined", 1, 3, False, True), ("prior_actions", 1, 4, False, True)}


def squeezed(text):
    return re.sub(r"[\s\ufeff]+", " ", text or "").strip() or None


@FOLDERS
def test_refreshed_history_equals_a_plain_recomputation_and_is_up_to_date(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    lines = t.read_history_lines(spark, root)
    records = v.captured_records(_all_captures(spark, root), t.read_registries(spark, root)).withColumn(
        "written", iso_timestamp(F.col("captured_at"))).cache()
    seen = defaultdict(list)
    for r in hist.import_history(lines).collect():
        if r.licenseNumber:
            values = {name: squeezed(r[name]) for name in v.REFRESHED}
            values["profession"] = squeezed(r.professionName) or values["profession"]
            good = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", r.scrapedAt or "")
            seen[r.source, r.licenseNumber].append((True, r.scrapedAt if good else "", "", values))
    for r in records.collect():
        seen[r.source, r.licenseNumber].append((False, r.written, str(r.captured_at), r.asDict()))

    def newest(rows, name):
        return max(((*at, values[name]) for _, *at, values in rows if values[name] is not None), default=(None,))[-1]

    expected = []
    for key, rows in seen.items():
        now, stored = {n: newest(rows, n) for n in v.REFRESHED}, [r for r in rows if r[0]]
        same = all((now[n] or "").lower() == (newest(stored, n) or "").lower() for n in v.REFRESHED if n != "profileUrl")
        outcome = "new" if not stored else "missing" if len(stored) == len(rows) else "same" if same else "updated"
        expected.append((*key, outcome, *now.values(), max(r[1] for r in rows) or None))
    refreshed = v.refresh_history(records, hist.import_history(lines))
    same_rows(refreshed.collect(), expected)

    v.write_refreshed_history(refreshed, lines, str(tmp_path / "lines"))
    again = spark.read.parquet(str(tmp_path / "lines"))
    outcomes = {r.outcome for r in v.refresh_history(records, hist.import_history(again)).select("outcome").distinct().collect()}
    assert outcomes <= {"same", "missing"}
    keyless = "coalesce(licenseNumber, '') = ''"
    assert hist.import_history(again).where(keyless).count() == hist.import_history(lines).where(keyless).count()


def test_no_rows(spark):
    none = captures_df(spark, [])
    records = v.captured_records(none, spark.createDataFrame([], "source string, layout string"))
    stored = hist.import_history(lines_df(spark, []))
    assert v.licensee_versions(records).count() == v.discipline_changes(none).count() == 0
    assert v.refresh_history(records, stored).count() == 0
