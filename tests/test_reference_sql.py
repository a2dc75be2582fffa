"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables.

The SQL states each result from the raw tables without the Spark code, so
the two sides are independent implementations of one rule.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from recordsmith.plans import captures, history

TABLES = ["captures", "registries", "history_lines", "export_lines", "progress_docs"]

CASES = {
    "distinct_captures": (captures.distinct_captures_job, captures.DISTINCT_CAPTURES_SQL),
    "read_captures": (captures.read_captures_job, captures.READ_CAPTURES_SQL),
    "late_captures": (captures.late_captures_job, captures.LATE_CAPTURES_SQL),
    "import_history": (history.import_history_job, history.IMPORT_HISTORY_SQL),
    "history_rejects": (history.history_rejects_job, history.HISTORY_REJECTS_SQL),
    "history_keys": (history.history_keys_job, history.HISTORY_KEYS_SQL),
    "history_stats": (history.history_stats_job, history.HISTORY_STATS_SQL),
    "compact_history": (history.compact_history_job, history.COMPACT_HISTORY_SQL),
    "read_progress": (history.read_progress_job, history.READ_PROGRESS_SQL),
    "camel_case_field_names": (history.camel_case_field_names_job, history.CAMEL_CASE_FIELD_NAMES_SQL),
    "unify_history": (history.unify_history_job, history.UNIFY_HISTORY_SQL),
    "read_appended_csv": (history.read_appended_csv_job, history.READ_APPENDED_CSV_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    rel = con.sql(sql)
    cols = rel.columns
    prev_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = _rows(job(spark, root).select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev_zone)
    want = _rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
