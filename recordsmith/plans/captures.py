"""Capture-level views: repeated deliveries, validation, re-capture planning and pager navigation.

Repeated deliveries of the same capture are grouped on every capture column,
with the page HTML represented by its SHA-256 digest and byte length, so the
grouping shuffle never moves page bodies.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordsmith.operators import extract as ex
from recordsmith.operators import paging as pg
from recordsmith.plans import listings, profiles
from recordsmith.schemas import PAGE_KEY
from recordsmith.session import materialize, new_step_path, table_path
from recordsmith.sources import tables as t

META = ["source", "run_id", "search_key", "page_no", "kind", "row_idx", "url", "captured_at", "arrived_at"]


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per distinct capture row with its copy count and HTML byte length."""
    keyed = captures.select(*META, F.sha2(F.col("html"), 256).alias("_digest"),
                            F.octet_length("html").cast("long").alias("html_bytes"))
    return (keyed.groupBy(*META, "_digest", "html_bytes").agg(F.count("*").cast("long").alias("copies"))
            .select(*META, "html_bytes", "copies"))


def validate_captures(captures: DataFrame) -> DataFrame:
    """Distinct capture rows with ``valid`` and the first failing rule as ``reason``."""
    keyed = captures.select(*META, F.sha2(F.col("html"), 256).alias("_digest"),
                            F.col("html").isNull().alias("_no_html"))
    rows = (keyed.groupBy(*META, "_digest", "_no_html").agg(F.count("*").cast("long").alias("copies"))
            .withColumn("search_key", F.coalesce(F.col("search_key"), F.lit(""))))
    kind, row_idx = F.col("kind"), F.col("row_idx")
    reason = (F.when(F.col("source").isNull() | F.col("run_id").isNull() | F.col("page_no").isNull()
                     | kind.isNull() | F.col("captured_at").isNull(), "missing_field")
              .when(~kind.isin("listing", "detail"), "bad_kind")
              .when(((kind == "detail") & (row_idx.isNull() | (row_idx < 0)))
                    | ((kind == "listing") & row_idx.isNotNull()), "bad_row_idx")
              .when(F.col("page_no") < 1, "bad_page")
              .when(F.col("_no_html"), "no_html"))
    return rows.select("source", "run_id", "search_key", "page_no", "kind", "row_idx", "url",
                       "captured_at", "copies", reason.isNull().alias("valid"), reason.alias("reason"))


def quarantine_captures(spark: SparkSession, captures: DataFrame, out_root: str) -> DataFrame:
    """Write valid and invalid distinct captures to their own tables under ``out_root``.

    The validated rows are stored once, and both tables are written from that
    copy.  Returns the stored validation table.
    """
    stored_path = os.path.join(out_root, "validated")
    validate_captures(captures).write.mode("overwrite").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    stored.where("valid").write.mode("overwrite").parquet(os.path.join(out_root, "captures_valid"))
    stored.where("NOT valid").write.mode("overwrite").parquet(os.path.join(out_root, "quarantine"))
    return stored


def failed_pages_to_recapture(captures: DataFrame) -> DataFrame:
    """Listing pages whose latest capture failed, with how many runs failed on them."""
    status = profiles.page_status(captures)
    page = ["source", "search_key", "page_no"]
    latest = status.groupBy(*page).agg(
        F.max_by(F.struct("run_id", "url", "status"), F.struct("run_id", "captured_at")).alias("l"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failures"))
    return (latest.where(F.col("l.status") == "failed")
            .select(*page, F.col("l.run_id").alias("last_run_id"), F.col("l.url").alias("url"), "failures"))


def _overtaken_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """For each late row, the rows of this block from later runs that arrived before it."""
    times, counts = np.zeros(0, np.int64), np.zeros(len(block), np.int64)
    arrived = block["arrived_us"].to_numpy()
    for _, places in sorted(block.groupby("run_id").indices.items(), reverse=True):
        counts[places] = np.searchsorted(times, arrived[places], "left")
        times = np.sort(np.concatenate([times, arrived[places]]), kind="stable")
    return block.assign(inside=counts)[block["late"]]


def late_captures(captures: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Distinct captures that arrived more than ``delay_seconds`` after capture.

    ``overtaken`` counts distinct captures of the same source from later runs
    that arrived before it.  Captures are sorted by arrival into blocks of like
    size.  Whole earlier blocks count by their sums per run, and only a late
    capture's own block is compared row by row, so no task sees more than a block.
    """
    # Metadata only, stored once with the block of each row.
    delay = F.unix_micros("arrived_at") - F.unix_micros("captured_at")
    rows = materialize(
        distinct_captures(captures).select(*META, F.unix_micros("arrived_at").alias("arrived_us"),
                                           (delay > delay_seconds * 1_000_000).alias("late"))
        .repartitionByRange("source", "arrived_us").withColumn("block", F.spark_partition_id()), "distinct_captures")
    sums = rows.groupBy("source", "block", "run_id").agg(F.count("*").alias("n"))
    # For every block and run of a source: captures of later runs in earlier blocks.
    grid = (sums.select("source", "block").distinct().join(sums.select("source", "run_id").distinct(), "source")
            .join(sums, ["source", "block", "run_id"], "left"))
    earlier = Window.partitionBy("source", "run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("source", "block").orderBy(F.desc("run_id")).rowsBetween(Window.unboundedPreceding, -1)
    before = grid.withColumn("n", F.sum("n").over(earlier)).select(
        "source", "block", "run_id", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("outside"))
    schema = StructType([*rows.schema.fields, StructField("inside", LongType())])
    late = rows.groupBy("source", "block").applyInPandas(_overtaken_in_block, schema)
    return late.join(before, ["source", "block", "run_id"]).select(
        "source", "run_id", "search_key", "page_no", "kind", "row_idx", "captured_at", "arrived_at",
        (F.col("inside") + F.col("outside")).alias("overtaken"))


def listing_page_keys(captures: DataFrame) -> DataFrame:
    return captures.where(F.col("kind") == "listing").select(*PAGE_KEY).distinct()


def next_unvisited(captures: DataFrame) -> DataFrame:
    return pg.next_unvisited(listings.pager_links(captures), listing_page_keys(captures))


def reachable_pages(captures: DataFrame) -> DataFrame:
    return pg.reachable_pages(listing_page_keys(captures), listings.pager_links(captures))


def capture_coverage(captures: DataFrame) -> DataFrame:
    """Offered versus captured pages per search; listing pages are parsed once for links and status."""
    pages = materialize(profiles.listing_pages(captures), "listing_pages")
    return pg.coverage(listing_page_keys(captures), ex.pager_links(pages), ex.page_status(pages))


# -- entry points over a folder of tables ------------------------------------

def distinct_captures_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_captures(t.read_captures(spark, root)).select(
        "source", "run_id", "search_key", "page_no", "kind", "row_idx", "url", "captured_at",
        "arrived_at", "html_bytes", "copies")


def read_captures_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_captures(spark, t.read_captures(spark, root), new_step_path(spark, "validated"))


def store_captures_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the captures by registry and run in a new shared folder; returns what each run holds."""
    out = new_step_path(spark, "capture-store")
    t.store_captures(t.read_captures(spark, root), table_path(out, "captures"))
    return t.read_captures(spark, out).groupBy("source", "run_id").agg(
        F.count("*").alias("captures"), F.min("captured_at").alias("first_captured_at"),
        F.max("arrived_at").alias("last_arrived_at"))


def failed_pages_to_recapture_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_pages_to_recapture(t.read_captures(spark, root))


def late_captures_job(spark: SparkSession, root: str) -> DataFrame:
    return late_captures(t.read_captures(spark, root))


def next_unvisited_job(spark: SparkSession, root: str) -> DataFrame:
    return next_unvisited(t.read_captures(spark, root))


def reachable_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return reachable_pages(t.read_captures(spark, root))


def capture_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return capture_coverage(t.read_captures(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the capture-level queries return; tests compare the jobs with them.
DISTINCT_CAPTURES_SQL = """
SELECT source, run_id, search_key, page_no, kind, row_idx, url, captured_at, arrived_at,
       CAST(octet_length(encode(html)) AS BIGINT) AS html_bytes, CAST(count(*) AS BIGINT) AS copies
FROM captures
GROUP BY source, run_id, search_key, page_no, kind, row_idx, url, html, captured_at, arrived_at
"""

READ_CAPTURES_SQL = """
WITH d AS (
  SELECT source, run_id, coalesce(search_key, '') AS search_key, page_no, kind, row_idx, url,
         captured_at, html IS NULL AS no_html, CAST(count(*) AS BIGINT) AS copies
  FROM captures
  GROUP BY source, run_id, search_key, page_no, kind, row_idx, url, html, captured_at, arrived_at
), r AS (
  SELECT *, CASE
    WHEN source IS NULL OR run_id IS NULL OR page_no IS NULL OR kind IS NULL OR captured_at IS NULL
      THEN 'missing_field'
    WHEN kind NOT IN ('listing', 'detail') THEN 'bad_kind'
    WHEN (kind = 'detail' AND (row_idx IS NULL OR row_idx < 0)) OR (kind = 'listing' AND row_idx IS NOT NULL)
      THEN 'bad_row_idx'
    WHEN page_no < 1 THEN 'bad_page'
    WHEN no_html THEN 'no_html'
  END AS reason FROM d
)
SELECT source, run_id, search_key, page_no, kind, row_idx, url, captured_at, copies,
       reason IS NULL AS valid, reason
FROM r
"""

LATE_CAPTURES_SQL = """
WITH d AS (
  SELECT DISTINCT source, run_id, search_key, page_no, kind, row_idx, url, html, captured_at, arrived_at
  FROM captures
)
SELECT l.source, l.run_id, l.search_key, l.page_no, l.kind, l.row_idx, l.captured_at, l.arrived_at,
       (SELECT CAST(count(*) AS BIGINT) FROM d o
        WHERE o.source = l.source AND o.run_id > l.run_id AND o.arrived_at < l.arrived_at) AS overtaken
FROM d l
WHERE epoch_us(l.arrived_at) - epoch_us(l.captured_at) > 3600000000
"""
