"""Reports over extracted records: change tracking, snapshots, typed views and data quality.

Insert-only ingestion keeps the first record per key forever.  These reports
look at everything the captures show instead: values that changed between
runs, keys that disappeared, the latest state per licensee, typed dates and
flags, and name conflicts.  Per-key work is done on run-level rows (at most
one row per key and run), so no window sees more than the runs of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions.columns import collapse_ws, utc_date
from recordsmith.operators import extract as ex
from recordsmith.operators.dedup import first_per_key
from recordsmith.plans import listings, profiles
from recordsmith.schemas import PAGE_KEY
from recordsmith.session import materialize, new_step_path
from recordsmith.sources import tables as t

TRACKED = ["fullName", "licenseType", "licenseStatus", "city", "state", "profession"]
# Card fields whose changes between runs are reported.
PROFILE_TRACKED = ["fullName", "professionName", "expirationDate", "originalIssueDate",
                   "currentDisciplineStatus", "previousDisciplinaryActions", "city", "state",
                   "postalCode", "county"]
ROW_KEY = PAGE_KEY + ["row_idx"]


def keyed_listing_records(captures: DataFrame, registries: DataFrame) -> DataFrame:
    recs = listings.listing_records(captures, registries)
    return recs.where(F.col("licenseNumber").isNotNull())


def value_changes(recs: DataFrame, key: list, order: list, fields: list, run: str = "run_id") -> DataFrame:
    """Per key and field, each pair of consecutive runs whose value differs (nulls equal).

    A run's value is its first row by ``order``.  The first row per key and
    run is a hash aggregate, so the window that pairs consecutive runs sees
    at most one row per run of one key, however often the key was captured.
    """
    per_run = first_per_key(recs.select(*key, run, *order, *fields), key + [run], order)
    w = Window.partitionBy(*key).orderBy(run)
    with_prev = per_run.select(
        *key, F.lag(run).over(w).alias("from_run"), F.col(run).alias("to_run"),
        *[F.lag(f).over(w).alias(f"old_{f}") for f in fields], *fields)
    changes = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old_value"),
                                 F.col(f).alias("new_value")) for f in fields])
    exploded = (with_prev.where(F.col("from_run").isNotNull())
                .select(*key, "from_run", "to_run", F.explode(changes).alias("c")))
    return (exploded.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
            .select(*key, F.col("c.field").alias("field"), "from_run", "to_run",
                    F.col("c.old_value").alias("old_value"), F.col("c.new_value").alias("new_value")))


def record_changes(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """Listing keys whose values changed between consecutive runs that list them."""
    recs = keyed_listing_records(captures, registries)
    return value_changes(recs, ["source", "licenseNumber"], ["search_key", "page_no", "row_pos"], TRACKED)


def profile_changes(captures: DataFrame) -> DataFrame:
    """Card values (status, discipline, expiration, place) that changed between runs.

    Over detail captures with a licensee card and a license number; a run's
    value is its first card in arrival order (search, page, row).
    """
    recs = (profiles.profile_records(captures)
            .where(F.col("has_card") & (F.col("licenseNumber") != "")))
    return value_changes(recs, ["source", "licenseNumber"], ["search_key", "page_no", "row_idx"],
                         PROFILE_TRACKED)


def vanished_licensees(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """Keys listed in a run of a grid source but absent from its next run, when that
    next run read the key's search with at least one ok page."""
    # Grid pages are parsed once; records and page status both come from the stored parse.
    pages = materialize(profiles.listing_pages(captures, registries, "grid", cells=True), "grid_pages")
    recs = ex.listing_fields(ex.table_rows(pages)).where(F.col("licenseNumber").isNotNull())
    present = materialize(recs.select("source", "run_id", "search_key", "licenseNumber").distinct(), "present")
    runs = present.select("source", "run_id").distinct()
    grid_pages = ex.page_status(pages)
    runs = runs.unionByName(grid_pages.select("source", "run_id")).distinct()
    nxt = runs.withColumn("next_run", F.lead("run_id").over(Window.partitionBy("source").orderBy("run_id")))
    ok_searches = grid_pages.where(F.col("status") == "ok").select(
        "source", F.col("run_id").alias("next_run"), "search_key").distinct()
    candidates = (present.join(nxt.where(F.col("next_run").isNotNull()), ["source", "run_id"])
                  .join(ok_searches, ["source", "next_run", "search_key"], "left_semi"))
    in_next = present.select("source", F.col("run_id").alias("next_run"), "licenseNumber").distinct()
    gone = candidates.join(in_next, ["source", "next_run", "licenseNumber"], "left_anti")
    return gone.select("source", "licenseNumber", F.col("run_id").alias("last_run"), "next_run").distinct()


def latest_snapshot(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """Most recent captured values per key (largest run, latest capture, last row)."""
    recs = keyed_listing_records(captures, registries)
    order = F.struct("run_id", "captured_at", "search_key", "page_no", "row_pos")
    snap = recs.groupBy("source", "licenseNumber").agg(
        F.max_by(F.struct(*TRACKED), order).alias("v"),
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    return snap.select("source", "licenseNumber", "v.fullName", "v.profession", "v.licenseType",
                       "v.licenseStatus", "v.city", "v.state", "first_run", "last_run")


def merge_snapshot(spark: SparkSession, old_snapshot: DataFrame | None, latest: DataFrame,
                   out_path: str) -> DataFrame:
    """Upsert ``latest`` into a keyed snapshot and write the new version to ``out_path``.

    A key present in both keeps the newer values (by ``last_run``) and the
    smaller ``first_run``.  Writing a new version instead of updating in place
    keeps the old version readable until the new one is complete.
    """
    if old_snapshot is None:
        merged = latest
    else:
        both = old_snapshot.unionByName(latest)
        merged = both.groupBy("source", "licenseNumber").agg(
            F.max_by(F.struct(*TRACKED), F.col("last_run")).alias("v"),
            F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run")).select(
            "source", "licenseNumber", *[F.col(f"v.{f}").alias(f) for f in
                                         ["fullName", "profession", "licenseType", "licenseStatus",
                                          "city", "state"]], "first_run", "last_run")
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def status_counts(snapshot: DataFrame) -> DataFrame:
    return (snapshot.groupBy("source", "profession", "licenseStatus")
            .agg(F.count("*").cast("long").alias("licensees")))


def approx_distinct_licensees(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """Estimated distinct license numbers per source and run (HyperLogLog sketches).

    A sketch starts as a short list of hashes, so small counts are exact and
    cheap; it grows to 2^14 registers, an error of about 1%.
    """
    a = keyed_listing_records(captures, registries).select("source", "run_id", "licenseNumber")
    b = (profiles.profile_records(captures).where(F.col("has_card"))
         .select("source", "run_id", "licenseNumber"))
    both = a.unionByName(b).where(F.col("licenseNumber") != "")
    return both.groupBy("source", "run_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("licenseNumber", 14)).cast("long").alias("licensees"))


def typed_profiles(captures: DataFrame) -> DataFrame:
    """Card values with dates parsed and yes/no flags as booleans."""
    recs = profiles.profile_records(captures).where(F.col("has_card"))
    actions = F.lower(F.trim(F.col("previousDisciplinaryActions")))
    status = F.col("currentDisciplineStatus")
    return recs.select(
        *ROW_KEY, "licenseNumber",
        F.try_to_date(F.col("expirationDate"), "M/d/yyyy").alias("expiration_date"),
        F.try_to_date(F.col("originalIssueDate"), "M/d/yyyy").alias("original_issue_date"),
        F.when(actions == "yes", True).when(actions == "no", False).alias("prior_actions"),
        F.when(status == "None", False).when(status != "", True).alias("disciplined"),
        F.col("captured_at"), status.alias("currentDisciplineStatus"))


def _first_typed(captures: DataFrame, dated: bool = False) -> DataFrame:
    """First typed profile per key in arrival order; with ``dated``, among rows
    that have an expiration date."""
    typed = typed_profiles(captures).where(F.col("licenseNumber") != "")
    if dated:
        typed = typed.where(F.col("expiration_date").isNotNull())
    return first_per_key(typed, ["source", "licenseNumber"], ["run_id", "search_key", "page_no", "row_idx"])


def expiring_licenses(captures: DataFrame, days: int = 60) -> DataFrame:
    """Profiles whose license expires within ``days`` after the capture's UTC date.

    The first dated profile per key counts, so a later capture with a date
    stands in for an earlier one whose date was missing or unreadable.
    """
    first = _first_typed(captures.where(F.col("kind") == "detail"), dated=True)
    left = F.datediff(F.col("expiration_date"), utc_date(F.col("captured_at")))
    return (first.withColumn("days_left", left).where((F.col("days_left") >= 0) & (F.col("days_left") <= days))
            .select("source", "licenseNumber", "expiration_date", F.col("days_left").cast("int")))


def discipline_report(captures: DataFrame) -> DataFrame:
    """Licensees whose first profile shows a discipline status or prior actions."""
    first = _first_typed(captures)
    return (first.where(F.coalesce(F.col("disciplined"), F.lit(False))
                        | F.coalesce(F.col("prior_actions"), F.lit(False)))
            .select("source", "licenseNumber", "disciplined", "prior_actions",
                    F.char_length("currentDisciplineStatus").cast("long").alias("status_length")))


def key_conflicts(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """License numbers shown with two or more different names within one source."""
    a = keyed_listing_records(captures, registries).select("source", "licenseNumber", "fullName")
    b = (profiles.profile_records(captures).where(F.col("licenseNumber") != "")
         .select("source", "licenseNumber", "fullName"))
    # A listing row without a name anchor has a null name and takes no part; a
    # card without a name value shows the number with an empty name, which is
    # reported next to the names other captures show.
    names = (a.unionByName(b).select("source", "licenseNumber", collapse_ws(F.col("fullName")).alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    grouped = names.groupBy("source", "licenseNumber").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return grouped.where(F.size("names") >= 2)


def filter_professions(new_records: DataFrame, registries: DataFrame) -> DataFrame:
    """New listing records whose profession is one the registry is searched for (exact match)."""
    wanted = registries.select(F.col("source").alias("sourceUrl"),
                               F.explode("professions").alias("profession")).distinct()
    return new_records.join(wanted, ["sourceUrl", "profession"], "left_semi").select(*new_records.columns)


def prefix_search(new_records: DataFrame, registries: DataFrame) -> DataFrame:
    """Each new listing record tagged with every search letter its upper-cased name starts with."""
    keys = registries.select(F.col("source").alias("sourceUrl"), "search_keys")
    tagged = new_records.join(keys, "sourceUrl").select(
        "sourceUrl", "licenseNumber", "fullName",
        F.explode(F.filter("search_keys", lambda k: F.upper(F.col("fullName")).startswith(k))).alias("letter"))
    return tagged.where(F.col("fullName").isNotNull()).select("sourceUrl", "licenseNumber", "letter", "fullName")


def name_search(captures: DataFrame, text: str = "aa") -> DataFrame:
    """Profiles whose licensee name contains ``text``, ignoring case."""
    recs = profiles.profile_records(captures).where(F.col("has_card"))
    return (recs.where(F.lower(F.col("fullName")).contains(text.lower()))
            .select(*ROW_KEY, "fullName", "licenseNumber"))


# -- entry points over a folder of tables ------------------------------------

def _cr(spark, root):
    return t.read_captures(spark, root), t.read_registries(spark, root)


def record_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return record_changes(*_cr(spark, root))


def profile_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_changes(t.read_captures(spark, root))


def vanished_licensees_job(spark: SparkSession, root: str) -> DataFrame:
    return vanished_licensees(*_cr(spark, root))


def latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_snapshot(spark, None, latest_snapshot(*_cr(spark, root)), new_step_path(spark, "snapshot"))


def status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return status_counts(latest_snapshot(*_cr(spark, root)))


def approx_distinct_licensees_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_licensees(*_cr(spark, root))


def typed_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_profiles(t.read_captures(spark, root)).select(
        *ROW_KEY, "licenseNumber", "expiration_date", "original_issue_date", "prior_actions", "disciplined")


def expiring_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    return expiring_licenses(t.read_captures(spark, root))


def discipline_report_job(spark: SparkSession, root: str) -> DataFrame:
    return discipline_report(t.read_captures(spark, root))


def key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return key_conflicts(*_cr(spark, root))


def filter_professions_job(spark: SparkSession, root: str) -> DataFrame:
    cap, reg = _cr(spark, root)
    new = listings.ingest_listings(cap, reg, t.read_history_lines(spark, root))
    return filter_professions(new, reg)


def prefix_search_job(spark: SparkSession, root: str) -> DataFrame:
    cap, reg = _cr(spark, root)
    new = listings.ingest_listings(cap, reg, t.read_history_lines(spark, root))
    return prefix_search(new, reg)


def name_search_job(spark: SparkSession, root: str) -> DataFrame:
    return name_search(t.read_captures(spark, root))
