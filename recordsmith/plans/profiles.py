"""Profile pipelines: action tables and detail cards to new PROFILE records.

The listing pages of a card registry are classified (``ok``, ``empty`` or
``failed``); pages after a search's fifth failure in a row are ignored.  Each
action row (a row with a View button) is joined with the detail capture opened
from it; its licensee card gives eleven labelled values.  Rows are labelled
``missing_key``, ``duplicate`` or ``new`` against the stored keys and earlier
rows in arrival order, and the new ones become PROFILE records.  Progress and
per-page, per-run statistics come from the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import extract as ex
from recordsmith.operators import paging as pg
from recordsmith.operators.dedup import label_records
from recordsmith.operators.records import PROFILE_CSV12_ALIASES, project_fields, with_provenance
from recordsmith.operators.scan import Running, prefix_scan
from recordsmith.operators.sinks import add_to_history, csv_line, jsonl_line, stored_keys, write_outputs
from recordsmith.schemas import PAGE_KEY, PROFILE, PROFILE_CSV12, SEARCH_KEY
from recordsmith.sources import history as hist
from recordsmith.sources import progress as prog
from recordsmith.sources import tables as t
from recordsmith.session import materialize, new_step_path, write_partition

ARRIVAL = ["run_id", "search_key", "page_no", "row_idx"]
ROW_KEY = PAGE_KEY + ["row_idx"]
LISTING_PARTS = ("grid", "action", "no_results", "next_enabled")


# -- page level ---------------------------------------------------------------

def listing_pages(captures: DataFrame, registries: DataFrame | None = None, *layouts: str,
                  cells: bool = False) -> DataFrame:
    """Parsed listing pages, by default without the cells of result grids."""
    listing = captures.where(F.col("kind") == "listing")
    if layouts:
        listing = ex.restrict_to_layouts(listing, registries, *layouts)
    return ex.parsed_pages(listing, parts=LISTING_PARTS, cells=cells, deal=layouts == ("cards",))


def detail_pages(captures: DataFrame, registries: DataFrame | None = None, *layouts: str) -> DataFrame:
    detail = captures.where(F.col("kind") == "detail")
    if layouts:
        detail = ex.restrict_to_layouts(detail, registries, *layouts)
    return ex.parsed_pages(detail, parts=("card_count", "card"), deal=True)


def page_status(captures: DataFrame) -> DataFrame:
    """Status, row count and next-page flag of every distinct listing page."""
    return ex.page_status(listing_pages(captures))


def failure_cutoff(captures: DataFrame, limit: int = 5) -> DataFrame:
    """Failure streak per listing page of searches that show action tables or
    no-results pages, with pages after the ``limit``-th failure in a row excluded."""
    # Stored once: every branch of the streak windows reads it, and parsing must not rerun per branch.
    status = materialize(page_status(captures), "page_status")
    searches = (status.where(F.col("has_action_table") | F.col("no_results"))
                .select(*SEARCH_KEY).distinct())
    return pg.failure_streaks(status.join(searches, SEARCH_KEY, "left_semi"), limit)


def cards_pages_read(captures: DataFrame, registries: DataFrame, progress: DataFrame | None = None,
                     limit: int = 5, listing: DataFrame | None = None) -> DataFrame:
    """Listing pages of card registries that ingestion reads.

    With ``progress`` (one row per search), pages up to its ``lastPage`` are
    skipped first, and the failure count starts at zero on the rest.
    ``listing`` may pass already parsed listing pages of the card registries.
    """
    if listing is None:
        listing = listing_pages(captures, registries, "cards")
    status = ex.page_status(listing)
    if progress is not None:
        status = pg.pages_after_progress(status, progress).drop("lastPage")
    return pg.failure_streaks(status, limit)


# -- row level ----------------------------------------------------------------

def detail_values(details: DataFrame) -> DataFrame:
    """Card values of every detail page that was captured, keyed by the row it was opened from."""
    return ex.card_values(details.where(~F.col("html_null"))).withColumnsRenamed(
        {"url": "detail_url", "captured_at": "detail_captured_at", "arrived_at": "detail_arrived_at"})


def attach(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Join action rows with the card values of their detail page (see :func:`detail_values`).

    ``outcome`` is ``ok`` (a card exists), ``no_detail`` (no capture, or only
    failed ones) or ``no_card`` (a page without any licensee card).
    """
    outcome = (F.when(F.col("card_count").isNull(), "no_detail")
               .when(F.col("card_count") == 0, "no_card").otherwise("ok"))
    return rows.join(values, ROW_KEY, "left").withColumn("outcome", outcome).drop("card_count")


def attach_details(captures: DataFrame) -> DataFrame:
    """Every action row with the outcome of its detail lookup (ok rows carry a licenseNumber)."""
    rows = ex.action_rows(listing_pages(captures))
    out = attach(rows, detail_values(detail_pages(captures)))
    return out.select(*ROW_KEY, "outcome",
                      F.when(F.col("outcome") == "ok", F.col("licenseNumber")).alias("licenseNumber"))


def store_attached(captures: DataFrame, out_root: str) -> DataFrame:
    """Store the outcome of every action row, and the rejected rows with their reason in a table of their own."""
    stored_path = os.path.join(out_root, "attached")
    attach_details(captures).write.mode("overwrite").parquet(stored_path)
    stored = captures.sparkSession.read.parquet(stored_path)
    (stored.where(F.col("outcome") != "ok").select(*ROW_KEY, F.col("outcome").alias("reason"))
     .write.mode("overwrite").parquet(os.path.join(out_root, "rejects")))
    return stored


def profile_rows(captures: DataFrame, registries: DataFrame, pages_read: DataFrame,
                 listing: DataFrame | None = None, details: DataFrame | None = None) -> DataFrame:
    """Attached action rows of the pages read (after the failure cutoff)."""
    kept = pages_read.where(~F.col("excluded")).select(*PAGE_KEY)
    if listing is None:
        listing = listing_pages(captures, registries, "cards")
    if details is None:
        details = detail_pages(captures, registries, "cards")
    return attach(ex.action_rows(listing.join(kept, PAGE_KEY, "left_semi")), detail_values(details))


def profile_history_keys(history_lines: DataFrame) -> DataFrame:
    """Stored keys per source (license number, else the legacy licensee name)."""
    return hist.history_keys(history_lines).select("source", F.col("key").alias("licenseNumber"))


def classify(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Label ``ok`` rows ``missing_key``, ``duplicate`` or ``new``."""
    ok = rows.where(F.col("outcome") == "ok")
    return label_records(ok, seen, "licenseNumber", ["source"], ARRIVAL)


def with_profile_provenance(df: DataFrame) -> DataFrame:
    """sourceUrl is the registry; currentPageUrl and scrapedAt come from the detail capture."""
    return with_provenance(df, page_url="detail_url", captured_at="detail_captured_at")


class ProfileRun:
    """One ingestion over card registries, optionally resumed from saved progress.

    The parsed pages and each intermediate table are stored once as Parquet
    in the session's shared checkpoint folder (``materialize``): the
    record, statistics and progress views then read stored rows instead of
    re-parsing pages, lineage stays short, and a lost executor costs only the
    step it was running.
    """

    def __init__(self, captures: DataFrame, registries: DataFrame, history_lines: DataFrame,
                 progress_docs: DataFrame | None = None, limit: int = 5, known: DataFrame | None = None):
        self.captures = captures
        self.registries = registries
        self.history_lines = history_lines
        self.progress_docs = progress_docs
        self.limit = limit

        progress = None
        seen = profile_history_keys(history_lines)
        if known is not None:
            seen = seen.unionByName(known)
        if progress_docs is not None:
            searches = (captures.where(F.col("kind") == "listing").select(*SEARCH_KEY).distinct())
            progress = prog.progress_for_searches(searches, progress_docs)
            progress_keys = (prog.current_progress(progress_docs)
                             .select("source", F.explode("seenLicenses").alias("licenseNumber"))
                             .where(F.col("licenseNumber") != ""))
            seen = seen.unionByName(progress_keys)
        self.seen = seen
        self.saved = progress
        listing = materialize(listing_pages(captures, registries, "cards"), "listing_pages")
        details = materialize(detail_pages(captures, registries, "cards"), "detail_pages")
        self.pages = materialize(cards_pages_read(captures, registries, progress, limit, listing),
                                 "pages_read")
        self.rows = materialize(profile_rows(captures, registries, self.pages, listing, details), "rows")
        self.labelled = materialize(classify(self.rows, seen), "labelled")

    def new_records(self) -> DataFrame:
        """New records with their arrival columns."""
        return with_profile_provenance(self.labelled.where(F.col("label") == "new"))

    def records(self) -> DataFrame:
        return self.new_records().select(*PROFILE)

    def page_stats(self) -> DataFrame:
        kept = self.pages.where(~F.col("excluded"))
        counts = self.labelled.groupBy(*PAGE_KEY).agg(
            F.count("*").alias("extracted"),
            F.count_if(F.col("label") == "new").alias("new"),
            F.count_if(F.col("label") == "duplicate").alias("duplicate"),
            F.count_if(F.col("label") == "missing_key").alias("missing_key"))
        rejects = (self.rows.where(F.col("outcome") != "ok").groupBy(*PAGE_KEY)
                   .agg(F.count("*").alias("rejects")))
        out = kept.join(counts, PAGE_KEY, "left").join(rejects, PAGE_KEY, "left")
        zero = F.lit(0)
        return out.select(
            *PAGE_KEY, "status", F.col("row_count").alias("table_rows"),
            *[F.coalesce(c, zero).cast("long").alias(c)
              for c in ("extracted", "new", "duplicate", "missing_key", "rejects")],
            "has_next", "streak")

    def running_progress(self) -> DataFrame:
        """Progress after each page read; it goes on from what was saved for the search."""
        running = pg.running_progress(materialize(self.page_stats(), "page_stats"))
        if self.saved is None:
            return running
        saved = self.saved.select(*SEARCH_KEY, F.col("lastPage").alias("_page"), F.col("totalRecords").alias("_records"))
        return (running.join(saved, SEARCH_KEY, "left")
                .withColumn("totalRecords", F.col("totalRecords") + F.coalesce("_records", F.lit(0)))
                .withColumn("lastPage", F.greatest("lastPage", "_page")).drop("_page", "_records"))

    def write_progress(self) -> DataFrame:
        """Progress to save after each page read: last good page, records so far, keys seen."""
        running = materialize(self.running_progress(), "running_progress")
        hist_count = self.seen.distinct().groupBy("source").agg(F.count("*").alias("_hist"))
        by_source = prefix_scan(running, ["source"], ["run_id", "search_key", "page_no"],
                                [Running("_accepted", F.col("new"))])
        return (by_source.join(hist_count, "source", "left")
                .select(*PAGE_KEY, "status", "lastPage", "totalRecords",
                        (F.coalesce("_hist", F.lit(0)) + F.col("_accepted")).cast("long").alias("seen_keys")))

    def run_summary(self) -> DataFrame:
        stats = self.page_stats()
        per_search = stats.groupBy(*SEARCH_KEY).agg(
            F.sum("new").cast("long").alias("records_added"),
            F.coalesce(F.max(F.when(F.col("status").isin(*pg.GOOD), F.col("page_no"))), F.lit(0))
            .cast("long").alias("last_good_page"),
            F.max(F.col("streak") >= self.limit).alias("_hit_limit"),
            F.max_by("has_next", "page_no").alias("_last_has_next"))
        per_run = per_search.groupBy("source", "run_id").agg(F.sum("records_added").alias("_run_new"))
        cum = prefix_scan(per_run, ["source"], ["run_id"], [Running("_cum_new", F.col("_run_new"))])
        hist_count = self.seen.distinct().groupBy("source").agg(F.count("*").alias("_hist"))
        out = (per_search.join(cum.select("source", "run_id", "_cum_new"), ["source", "run_id"])
               .join(hist_count, "source", "left"))
        reason = (F.when(F.col("_hit_limit"), "failure_limit")
                  .when(~F.col("_last_has_next"), "no_next").otherwise("incomplete"))
        return out.select(*SEARCH_KEY, "records_added",
                          (F.coalesce("_hist", F.lit(0)) + F.col("_cum_new")).cast("long").alias("known_keys"),
                          "last_good_page", reason.alias("stop_reason"))

    def seen_keys(self, progress_docs: DataFrame) -> DataFrame:
        """Distinct keys per source with the first origin holding each."""
        h = hist.history_keys(self.history_lines).select("source", "key", F.lit(1).alias("_o"))
        p = (prog.read_progress(progress_docs).where(~F.col("stale"))
             .select("source", F.explode("seenLicenses").alias("key"), F.lit(2).alias("_o")))
        n = self.new_records().select("source", F.col("licenseNumber").alias("key"), F.lit(3).alias("_o"))
        allk = h.unionByName(p).unionByName(n).where(F.col("key").isNotNull() & (F.col("key") != ""))
        first = allk.groupBy("source", "key").agg(F.min("_o").alias("_o"))
        return first.select("source", "key", F.element_at(
            F.array(F.lit("history"), F.lit("progress"), F.lit("new")), F.col("_o")).alias("origin"))


def run_profile_ingest(spark: SparkSession, captures: DataFrame, registries: DataFrame, history_lines: DataFrame,
                       history_table: str, out_root: str, batch_name: str,
                       progress_docs: DataFrame | None = None) -> DataFrame:
    """Ingest once and persist everything a later run needs; returns the stored batch of new records.

    Under ``out_root`` lie the batch, its two exports, ``rejects`` (rows
    without a detail page or card, with the reason) and ``progress`` (one row
    per page read).  The records are added to ``history_table`` last.  Running
    a batch again under its name overwrites its files and adds nothing twice.
    """
    run = ProfileRun(captures, registries, history_lines, progress_docs,
                     known=stored_keys(spark, history_table, batch_name))
    batch = write_outputs(spark, run.new_records().select("source", *PROFILE, *ARRIVAL), out_root, batch_name,
                          PROFILE, PROFILE, null_as_empty_quotes=True, order=ARRIVAL)
    rejects = run.rows.where(F.col("outcome") != "ok").select(*ROW_KEY, "name", "number", F.col("outcome").alias("reason"))
    write_partition(rejects, os.path.join(out_root, "rejects"), "batch", batch_name)
    write_partition(run.write_progress(), os.path.join(out_root, "progress"), "batch", batch_name)
    add_to_history(batch.select("source", *PROFILE), history_table, batch_name)
    return batch


def export_profile_jsonl(new_records: DataFrame) -> DataFrame:
    return new_records.select("sourceUrl", "licenseNumber", jsonl_line(PROFILE).alias("line"))


def export_profile_csv(new_records: DataFrame) -> DataFrame:
    return new_records.select("sourceUrl", "licenseNumber",
                              csv_line(PROFILE, null_as_empty_quotes=True).alias("line"))


def export_profile_csv12(new_records: DataFrame) -> DataFrame:
    """New profile records as lines of the twelve-column CSV preset (profile dialect).

    Its licenseeName, cityDetail and stateDetail columns are filled from the
    record's fullName, city and state.
    """
    row = project_fields(new_records, ["sourceUrl", *PROFILE_CSV12], PROFILE_CSV12_ALIASES)
    return row.select("sourceUrl", "licenseNumber",
                      csv_line(PROFILE_CSV12, null_as_empty_quotes=True).alias("line"))


def profile_records(captures: DataFrame) -> DataFrame:
    """The eleven card values of every detail capture that has a card."""
    return ex.profile_fields(detail_pages(captures))


def card_label_pairs(captures: DataFrame) -> DataFrame:
    return ex.card_label_pairs(detail_pages(captures))


def resume_pages(captures: DataFrame, progress_docs: DataFrame) -> DataFrame:
    """Distinct listing page keys after the saved progress of their search's source."""
    pages = (captures.where(F.col("kind") == "listing").select(*PAGE_KEY).distinct())
    searches = pages.select(*SEARCH_KEY).distinct()
    progress = prog.progress_for_searches(searches, progress_docs)
    return pg.pages_after_progress(pages, progress).select(*PAGE_KEY, "lastPage")


# -- entry points over a folder of tables ------------------------------------

def _run(spark: SparkSession, root: str) -> ProfileRun:
    return ProfileRun(t.read_captures(spark, root), t.read_registries(spark, root), t.read_history_lines(spark, root))


def _ingested(spark: SparkSession, root: str, out: str, with_progress: bool = False) -> DataFrame:
    """The stored batch of new profile records; everything the run writes lies under ``out``."""
    return run_profile_ingest(spark, t.read_captures(spark, root), t.read_registries(spark, root),
                              t.read_history_lines(spark, root), os.path.join(out, "history"), out, "captures",
                              t.read_progress_docs(spark, root) if with_progress else None)


def action_rows_job(spark: SparkSession, root: str) -> DataFrame:
    rows = ex.action_rows(listing_pages(t.read_captures(spark, root)))
    return rows.select(*ROW_KEY, "name", "number")


def profile_records_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_records(t.read_captures(spark, root)).select(
        *ROW_KEY, "has_card", *[c for c in ex.PROFILE_RECORD_COLS])


def card_label_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return card_label_pairs(t.read_captures(spark, root))


def page_status_job(spark: SparkSession, root: str) -> DataFrame:
    return page_status(t.read_captures(spark, root)).select(*PAGE_KEY, "row_count", "status", "has_next")


def failure_cutoff_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_cutoff(t.read_captures(spark, root)).select(*PAGE_KEY, "status", "streak", "excluded")


def attach_details_job(spark: SparkSession, root: str) -> DataFrame:
    return store_attached(t.read_captures(spark, root), new_step_path(spark, "attached"))


def classify_records_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).labelled.select(*ROW_KEY, "licenseNumber", "label")


def ingest_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, new_step_path(spark, "profile-ingest")).select(*PROFILE)


def restart_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, new_step_path(spark, "profile-restart"), with_progress=True).select(*PROFILE)


def export_profile_jsonl_job(spark: SparkSession, root: str) -> DataFrame:
    return export_profile_jsonl(_ingested(spark, root, new_step_path(spark, "profile-ingest")))


def export_profile_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_profile_csv(_ingested(spark, root, new_step_path(spark, "profile-ingest")))


def write_progress_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_step_path(spark, "profile-ingest")
    _ingested(spark, root, out)
    return spark.read.parquet(os.path.join(out, "progress")).drop("batch")


def page_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).page_stats().drop("has_next", "streak")


def running_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).running_progress().select(*PAGE_KEY, "totalRecords", "lastPage")


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).run_summary()


def seen_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).seen_keys(t.read_progress_docs(spark, root))


def resume_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return resume_pages(t.read_captures(spark, root), t.read_progress_docs(spark, root))
