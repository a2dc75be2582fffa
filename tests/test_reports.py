"""Change reports against a brute-force computation over small invented rows."""

from __future__ import annotations

import itertools

from conftest import capture, captures_df, card_page
from recordsmith.plans import reports

FIELDS = ["status", "city"]
ORDER = ["search_key", "page_no", "row_idx"]


def _brute_force(rows):
    """Per key: the first row of each run by arrival order, then compare consecutive runs."""
    out = set()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["source"], r["licenseNumber"]), []).append(r)
    for key, rs in by_key.items():
        first = {}
        for r in sorted(rs, key=lambda r: (r["run_id"], *[r[c] for c in ORDER])):
            first.setdefault(r["run_id"], r)
        runs = sorted(first)
        for a, b in itertools.pairwise(runs):
            for f in FIELDS:
                if first[a][f] != first[b][f]:
                    out.add((*key, f, a, b, first[a][f], first[b][f]))
    return out


def test_value_changes_matches_brute_force(spark):
    cols = ["source", "licenseNumber", "run_id", "search_key", "page_no", "row_idx", "status", "city"]
    rows = [
        ("s", "001", 1, "", 1, 0, "Active", "Oak"),
        ("s", "001", 1, "", 2, 3, "Lapsed", "Elm"),     # later row of run 1: ignored
        ("s", "001", 2, "", 1, 4, "Active", None),
        ("s", "001", 2, "", 1, 4, "Active", None),      # delivered twice
        ("s", "001", 4, "", 3, 1, "Revoked", None),     # run 3 lacks the key: 2 -> 4 pair
        ("s", "002", 1, "", 1, 1, None, "Oak"),
        ("s", "002", 2, "", 1, 0, None, "Oak"),         # nulls compare equal
        ("t", "001", 1, "", 1, 0, "Active", "Oak"),      # same number, other source
        ("t", "001", 3, "", 1, 0, "active", "Oak"),      # case matters
    ]
    df = spark.createDataFrame(rows, "source string, licenseNumber string, run_id long, search_key string, "
                                     "page_no long, row_idx long, status string, city string")
    got = {tuple(r) for r in reports.value_changes(df, ["source", "licenseNumber"], ORDER, FIELDS).collect()}
    want = _brute_force([dict(zip(cols, r)) for r in rows])
    assert got == want
    assert ("s", "001", "city", 1, 2, "Oak", None) in got
    assert ("s", "001", "status", 2, 4, "Active", "Revoked") in got
    assert not any(g[1] == "002" for g in got)


def test_expiring_licenses_first_dated_profile(spark):
    def detail(run_id, number, expires):
        html = card_page(number).replace("3/4/2030", expires)
        return capture(source="c.example", run_id=run_id, page_no=1, kind="detail", row_idx=int(number),
                       html=html, seconds=run_id)
    rows = [detail(1, "000001", ""), detail(2, "000001", "4/15/2026"),       # first dated: run 2
            detail(1, "000002", "12/31/2027"), detail(2, "000002", "3/10/2026"),  # first dated is far off
            detail(1, "000003", "2/30/2026"), detail(3, "000003", "3/1/2026")]   # not a real date, then today
    got = {tuple(r) for r in reports.expiring_licenses(captures_df(spark, rows)).select(
        "licenseNumber", "days_left").collect()}
    assert got == {("000001", 45), ("000003", 0)}
