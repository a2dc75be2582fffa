"""Listing pipelines: result grids to new, deduplicated listing records.

``ingest_listings`` answers "which licensees on these captured result pages
are not in our history yet?": grid rows become records, keyless rows are
dropped, the first row per ``(source, licenseNumber)`` in arrival order wins
and keys already stored for the source are removed.  The other functions are
views and reports built from the same steps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import extract as ex
from recordsmith.operators.dedup import drop_seen, first_per_key, require_key
from recordsmith.operators.records import with_provenance
from recordsmith.operators.sinks import add_to_history, csv_line, jsonl_line, stored_keys, write_outputs
from recordsmith.schemas import LISTING, LISTING_CSV, PAGE_KEY, SEARCH_KEY, COMPACT
from recordsmith.session import materialize, new_step_path
from recordsmith.sources import history as hist
from recordsmith.sources import tables as t

ARRIVAL = ["run_id", "search_key", "page_no", "row_pos"]
RECORD_KEY = ["source", "licenseNumber"]


def grid_pages(captures: DataFrame, registries: DataFrame, *layouts: str) -> DataFrame:
    """Parsed listing pages (grid part only) of registries with ``layouts``."""
    listing = captures.where(F.col("kind") == "listing")
    if layouts:
        listing = ex.restrict_to_layouts(listing, registries, *layouts)
    return ex.parsed_pages(listing, parts=("grid",))


def table_rows(captures: DataFrame) -> DataFrame:
    """Every result-grid row of every listing page, as positional cells."""
    rows = ex.table_rows(ex.parsed_pages(captures.where(F.col("kind") == "listing"), parts=("grid",)))
    return rows.select(*PAGE_KEY, "row_pos", "cells")


def listing_records(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """The eight listing fields of every grid row of grid-layout registries."""
    return ex.listing_fields(ex.table_rows(grid_pages(captures, registries, "grid")))


def with_listing_provenance(df: DataFrame) -> DataFrame:
    """Add sourceUrl (the registry), currentPageUrl and scrapedAt (UTC ISO text)."""
    return with_provenance(df)


def new_listing_records(captures: DataFrame, registries: DataFrame,
                        history_lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """New listing records with their position columns (source, run_id, ... row_pos).

    ``records`` may pass already extracted listing records of the captures.
    """
    if records is None:
        records = listing_records(captures, registries)
    recs = require_key(records, "licenseNumber")
    firsts = first_per_key(recs, RECORD_KEY, ARRIVAL)
    new = drop_seen(firsts, hist.history_number_keys(history_lines), RECORD_KEY)
    return with_listing_provenance(new)


def ingest_listings(captures: DataFrame, registries: DataFrame, history_lines: DataFrame) -> DataFrame:
    """New LISTING records: keyed, first in arrival order, not yet in history."""
    return new_listing_records(captures, registries, history_lines).select(*LISTING)


def compact_records(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """The six compact fields of every grid row of compact-layout registries."""
    return ex.compact_fields(ex.table_rows(grid_pages(captures, registries, "compact")))


def ingest_compact_listings(captures: DataFrame, registries: DataFrame,
                            history_lines: DataFrame) -> DataFrame:
    """New compact records: first row per new license number of compact registries."""
    recs = require_key(compact_records(captures, registries), "licenseNumber")
    firsts = first_per_key(recs.select(*RECORD_KEY, *ARRIVAL, *[c for c in COMPACT if c != "licenseNumber"]),
                           RECORD_KEY, ARRIVAL)
    new = drop_seen(firsts, hist.history_number_keys(history_lines), RECORD_KEY)
    return new.withColumn("sourceUrl", F.col("source")).select(*COMPACT, "sourceUrl")


def pager_links(captures: DataFrame) -> DataFrame:
    """Numbered postback pager links of every listing page, in document order."""
    return ex.pager_links(ex.parsed_pages(captures.where(F.col("kind") == "listing"), parts=("grid",), cells=False))


def export_listing_jsonl(new_records: DataFrame) -> DataFrame:
    """``(sourceUrl, licenseNumber, line)``: each new record as a compact JSON line."""
    return new_records.select("sourceUrl", "licenseNumber", jsonl_line(LISTING).alias("line"))


def export_listing_csv(new_records: DataFrame) -> DataFrame:
    """``(sourceUrl, licenseNumber, line)``: each new record as a listing-dialect CSV line."""
    return new_records.select("sourceUrl", "licenseNumber", csv_line(LISTING_CSV).alias("line"))


HISTORY_VIEW = ["sourceUrl", "licenseNumber", "fullName", "profileUrl", "profession",
                "licenseType", "licenseStatus", "city", "state", "currentPageUrl", "scrapedAt"]


def merge_new_into_history(registries: DataFrame, history_lines: DataFrame,
                           new_records: DataFrame) -> DataFrame:
    """Stored history of grid registries plus the new records (insert only).

    Old rows keep their stored values (absent fields null) even when a
    capture shows changed values; only keys absent from history are added.  Merging the result
    again adds nothing, because every new key is then in history.
    """
    grid_sources = t.sources_with_layout(registries, "grid")
    old = (hist.import_history(history_lines)
           .join(grid_sources, "source", "left_semi")
           .select(F.lit("history").alias("origin"), *HISTORY_VIEW))
    new = new_records.select(F.lit("new").alias("origin"), *HISTORY_VIEW)
    return old.unionByName(new)


def search_stats(captures: DataFrame, registries: DataFrame, history_lines: DataFrame) -> DataFrame:
    """Per search of grid registries: pages read, keyed rows and new records."""
    listing = ex.restrict_to_layouts(captures.where(F.col("kind") == "listing"), registries, "grid")
    pages = listing.groupBy(*SEARCH_KEY).agg(F.count_distinct("page_no").alias("pages"))
    records = materialize(listing_records(captures, registries), "listing_records")
    rows = (require_key(records, "licenseNumber")
            .groupBy(*SEARCH_KEY).agg(F.count("*").alias("record_rows")))
    new = (new_listing_records(captures, registries, history_lines, records)
           .groupBy(*SEARCH_KEY).agg(F.count("*").alias("new_records")))
    out = pages.join(rows, SEARCH_KEY, "left").join(new, SEARCH_KEY, "left")
    return out.select(*SEARCH_KEY, F.col("pages").cast("long"),
                      F.coalesce("record_rows", F.lit(0)).cast("long").alias("record_rows"),
                      F.coalesce("new_records", F.lit(0)).cast("long").alias("new_records"),
                      (F.coalesce("new_records", F.lit(0)) > 0).alias("any_new"))


def run_listing_ingest(spark: SparkSession, captures: DataFrame, registries: DataFrame, history_lines: DataFrame,
                       history_table: str, out_root: str, batch_name: str) -> DataFrame:
    """Ingest once and persist: store the new records, export them, then add them to history.

    A key is new when neither ``history_lines`` nor another batch of
    ``history_table`` holds it.  That Parquet table is made on first use and
    holds one partition per batch.  Both exports are written from the stored
    batch, which is returned with the position of each record.  Running a
    batch again under its name overwrites its files and adds nothing twice.
    """
    new = drop_seen(new_listing_records(captures, registries, history_lines),
                    stored_keys(spark, history_table, batch_name), RECORD_KEY)
    batch = write_outputs(spark, new.select("source", *LISTING, *ARRIVAL), out_root, batch_name, LISTING, LISTING_CSV,
                          order=ARRIVAL)
    add_to_history(batch.select("source", *LISTING), history_table, batch_name)
    return batch


# -- entry points over a folder of tables ------------------------------------

def _tables(spark: SparkSession, root: str):
    return t.read_captures(spark, root), t.read_registries(spark, root), t.read_history_lines(spark, root)


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    """The stored batch of new listing records; history, exports and batch lie in a new shared folder."""
    out = new_step_path(spark, "listing-ingest")
    return run_listing_ingest(spark, *_tables(spark, root), os.path.join(out, "history"), out, "captures")


def table_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return table_rows(t.read_captures(spark, root))


def listing_records_job(spark: SparkSession, root: str) -> DataFrame:
    cap, reg, _ = _tables(spark, root)
    return listing_records(cap, reg).select(*PAGE_KEY, "row_pos", *ex.LISTING_RECORD_COLS)


def compact_records_job(spark: SparkSession, root: str) -> DataFrame:
    cap, reg, _ = _tables(spark, root)
    return compact_records(cap, reg).select(*PAGE_KEY, "row_pos", *ex.COMPACT_RECORD_COLS)


def ingest_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root).select(*LISTING)


def ingest_compact_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_compact_listings(*_tables(spark, root))


def pager_links_job(spark: SparkSession, root: str) -> DataFrame:
    return pager_links(t.read_captures(spark, root))


def export_listing_jsonl_job(spark: SparkSession, root: str) -> DataFrame:
    return export_listing_jsonl(_ingested(spark, root))


def export_listing_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_listing_csv(_ingested(spark, root))


def merge_new_into_history_job(spark: SparkSession, root: str) -> DataFrame:
    cap, reg, hl = _tables(spark, root)
    return materialize(merge_new_into_history(reg, hl, new_listing_records(cap, reg, hl)), "merged-history")


def search_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return search_stats(*_tables(spark, root))
