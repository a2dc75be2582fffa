"""All registries in one run: captured pages of any layout to new records in one form.

Which elements are records and which cell or label fills a field is said by
``functions.layouts.LAYOUTS``, so another registry needs an entry there, not
new code.  Pages and rows that cannot be read are reported with a reason and
change no other row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsmith.functions.layouts import FIELDS, LAYOUTS, read_page
from recordsmith.operators.dedup import drop_seen, first_per_key, require_key
from recordsmith.operators.paging import failure_streaks
from recordsmith.operators.records import with_provenance
from recordsmith.operators.sinks import add_to_history, stored_keys, write_outputs
from recordsmith.schemas import CAPTURE_KEY, PAGE_KEY
from recordsmith.session import PARSE_TASKS, materialize, new_step_path, ship_package, write_partition
from recordsmith.sources import history as hist, tables as t

RECORD = [*FIELDS, "sourceUrl", "currentPageUrl", "scrapedAt"]
RECORD_KEY = ["source", "licenseNumber"]
ARRIVAL = ["run_id", "search_key", "page_no", "position"]


def read_pages(captures: DataFrame, registries: DataFrame, layouts: dict = LAYOUTS) -> DataFrame:
    """Every distinct capture as its registry's layout reads it, parsed once.

    Detail pages are read only where the layout takes its fields from them.  A
    registry whose layout has no entry gives pages with an error.
    """
    ship_package(captures.sparkSession)
    with_details = [name for name, layout in layouts.items() if "detail" in layout]
    pages = captures.join(registries.select("source", "layout").distinct(), "source").where(
        (F.col("kind") == "listing") | F.col("layout").isin(with_details))
    if tasks := captures.sparkSession.conf.get(PARSE_TASKS, None):
        pages = pages.repartition(int(tasks))
    page = read_page(layouts, F.col("layout"), F.col("kind"), F.col("html"), F.col("url"))
    return (pages.select(*CAPTURE_KEY, "layout", "url", "captured_at", page.alias("page"))
            .dropDuplicates(CAPTURE_KEY).withColumn("by_detail", F.col("layout").isin(with_details)))


def _rows(pages: DataFrame) -> DataFrame:
    return pages.select("*", F.explode("page.records").alias("row")).select(
        *PAGE_KEY, "url", "captured_at", "row.position", "row.opens", "row.values", F.col("row.error").alias("reason"))


def read_records(pages: DataFrame, limit: int = 5) -> tuple[DataFrame, DataFrame]:
    """Records of ``read_pages`` by position, and the pages and rows that gave none, with the reason.

    Where records lie on detail pages, result pages after a search's ``limit``-th
    failure in a row are not read.
    """
    listing = pages.where("kind = 'listing'")
    direct = _rows(listing.where("not by_detail"))
    openers = listing.where("by_detail")
    status = (F.when(F.col("page.count") > 0, "ok").when(F.coalesce("page.empty", F.lit(False)), "empty").otherwise("failed"))
    read = failure_streaks(openers.select(*PAGE_KEY, status.alias("status")), limit).where("not excluded")
    opened = _rows(openers.join(read, PAGE_KEY, "left_semi")).where("opens or reason is not null")
    details = pages.where("kind = 'detail'").select(
        *PAGE_KEY, F.col("row_idx").alias("position"), F.col("url").alias("detail_url"),
        F.col("captured_at").alias("detail_at"), F.get("page.records", F.lit(0))["values"].alias("found"),
        F.coalesce("page.error", F.get("page.records", F.lit(0))["error"],
                   F.when(F.col("page.count") == 0, "no record on the detail page")).alias("why"),
        F.lit(True).alias("captured"))
    joined = opened.join(details, [*PAGE_KEY, "position"], "left").select(
        *PAGE_KEY, "position", F.col("detail_url").alias("url"), F.col("detail_at").alias("captured_at"),
        F.col("found").alias("values"),
        F.coalesce("reason", "why", F.when(F.col("captured").isNull(), "no detail page")).alias("reason"))
    rows = direct.drop("opens").unionByName(joined)
    fields = [F.get("values", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)]
    records = rows.where("reason is null").select(*PAGE_KEY, "position", "url", "captured_at", *fields)
    unread = listing.where("page.count = 0 and not coalesce(page.empty, false)").select(
        *PAGE_KEY, F.lit(None).cast("long").alias("position"),
        F.coalesce("page.error", F.lit("no records on the page")).alias("reason"))
    return records, unread.unionByName(rows.where("reason is not null").select(*PAGE_KEY, "position", "reason"))


def new_records(records: DataFrame, known: DataFrame) -> DataFrame:
    """The first record of each license number in order of arrival, unless it is ``known``."""
    firsts = first_per_key(require_key(records, "licenseNumber"), RECORD_KEY, ARRIVAL)
    return with_provenance(drop_seen(firsts, known, RECORD_KEY))


def run_ingest(spark: SparkSession, captures: DataFrame, registries: DataFrame, history_lines: DataFrame,
               history_table: str, out_root: str, batch_name: str, layouts: dict = LAYOUTS) -> DataFrame:
    """Ingest all registries once and persist the run; returns the stored batch of new records.

    Under ``out_root`` lie the batch, its exports and ``rejects``.  The records
    are added to ``history_table`` last.  Running a batch again under its name
    replaces what it wrote.
    """
    pages = materialize(read_pages(captures, registries, layouts), "registry-pages")
    records, rejects = read_records(pages)
    known = hist.history_keys(history_lines).select("source", F.col("key").alias("licenseNumber"))
    new = new_records(records, known.unionByName(stored_keys(spark, history_table, batch_name)))
    batch = write_outputs(spark, new.select("source", *RECORD, *ARRIVAL), out_root, batch_name, RECORD, RECORD, order=ARRIVAL)
    write_partition(rejects, os.path.join(out_root, "rejects"), "batch", batch_name)
    add_to_history(batch.select("source", *RECORD), history_table, batch_name)
    return batch


def ingest_all_registries_job(spark: SparkSession, root: str) -> DataFrame:
    """New records of every registry; history, exports and rejects lie in a new shared folder."""
    out = new_step_path(spark, "registry-ingest")
    return run_ingest(spark, t.read_captures(spark, root), t.read_registries(spark, root), t.read_history_lines(spark, root),
                      os.path.join(out, "history"), out, "captures").select(
        *RECORD)
