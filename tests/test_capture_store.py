"""Captures stored by registry and run: the same rows, and jobs over one layout read only its registries."""

from __future__ import annotations

import os

from conftest import capture, captures_df, grid_page, listing_row, registries_df
from recordsmith.plans import captures as cp, listings
from recordsmith.sources import tables as t


def test_jobs_read_only_the_registries_they_need(spark, tmp_path):
    rows = [capture(source=f"{layout}.example", run_id=run, search_key=key, html=grid_page([listing_row("Ann", f"{run}{key}")]))
            for layout in ("grid", "compact") for run in (1, 2) for key in "AB"]
    path = str(tmp_path / "captures.parquet")
    t.store_captures(captures_df(spark, rows[:5]), path)
    t.store_captures(captures_df(spark, rows[5:]), path)
    stored, plain = t.read_captures(spark, str(tmp_path)), captures_df(spark, rows)
    assert stored.schema == plain.schema and sorted(stored.collect()) == sorted(plain.collect())
    assert os.path.isdir(f"{path}/source=grid.example/run_id=2")
    registries = registries_df(spark, [("grid.example", "grid"), ("compact.example", "compact")])
    registries.write.parquet(str(tmp_path / "registries.parquet"))
    found = listings.listing_records(stored, t.read_registries(spark, str(tmp_path)))
    assert {(r.source, r.licenseNumber) for r in found.collect()} == {("grid.example", f"{run}{key}") for run in (1, 2) for key in "AB"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression(source" in plan


def test_stored_runs_equal_the_table(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {(r.source, r.run_id): r.captures for r in cp.store_captures_job(spark, root).collect()}
    assert got == {(r.source, r.run_id): r["count"] for r in t.read_captures(spark, root).groupBy("source", "run_id").count().collect()}
