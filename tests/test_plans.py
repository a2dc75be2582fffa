"""Physical plans: filters reach the scan, HTML of result grids never crosses a shuffle, pages and lines parse once."""

from __future__ import annotations

import os

from conftest import action_page, capture, captures_df, card_page, lines_df, registries_df
from recordsmith.plans import listings, profiles
from recordsmith.sources import history, tables as t


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges_carry_html(plan: str) -> bool:
    return any("Exchange" in line and "html" in line for line in plan.splitlines())


def test_listing_plan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = listings.ingest_listings(t.read_captures(spark, root), t.read_registries(spark, root),
                                  t.read_history_lines(spark, root))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,listing)" in plan
    assert plan.count("ArrowEvalPython") == 2          # page parse + link resolution
    assert not _exchanges_carry_html(plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_profile_plan_parses_each_page_kind_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    status = profiles.page_status_job(spark, root)
    plan = _plan(status)
    assert plan.count("ArrowEvalPython") == 1
    assert not _exchanges_carry_html(plan)


def test_pages_of_card_registries_are_dealt_out_before_they_are_parsed(spark):
    registries = registries_df(spark, [("reg.example", "cards")])
    captures = captures_df(spark, [capture(html=action_page(1)),
                                   capture(kind="detail", row_idx=0, html=card_page("000001"))]).coalesce(1)
    for pages in (profiles.listing_pages(captures, registries, "cards"), profiles.detail_pages(captures)):
        before_parsing = _plan(pages).split("ArrowEvalPython")[1]
        assert "Exchange hashpartitioning" in before_parsing
        assert pages.count() == 1


def test_history_lines_parse_once_whatever_fields_are_asked_for(spark):
    lines = lines_df(spark, [("history/a.example/profiles.jsonl", 1, '{"licenseeName":"Legacy Example"}')])
    assert _plan(history.history_keys(lines)).count("from_json(StructField(") == 1
    assert _plan(history.history_number_keys(lines)).count("from_json(StructField(") == 1
