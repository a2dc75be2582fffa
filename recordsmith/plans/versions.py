"""What registries say about a licensee over time.

``licensee_versions`` lists every state and when it held, ``discipline_changes``
when a licensee came under discipline or left it, and ``refresh_history`` brings
stored records up to the newest captured values.  All of them read the pages of
the capture runs and of later rechecks together.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from recordsmith.functions.columns import iso_timestamp, squeeze
from recordsmith.functions.layouts import FIELDS
from recordsmith.operators.dedup import require_key
from recordsmith.operators.sinks import jsonl_line
from recordsmith.plans.profiles import profile_records
from recordsmith.plans.registries import read_pages
from recordsmith.schemas import PAGE_KEY
from recordsmith.session import materialize, new_step_path
from recordsmith.sources import history as hist, tables as t

LICENSEE = ["source", "licenseNumber"]
VERSION_FIELDS = ["fullName", "profession", "licenseType", "licenseStatus", "city", "state", "expirationDate",
                  "currentDisciplineStatus"]
REFRESHED = ["fullName", "profession", "licenseType", "licenseStatus", "city", "state", "postalCode", "county",
             "expirationDate", "originalIssueDate", "currentDisciplineStatus", "previousDisciplinaryActions", "profileUrl"]


def captured_records(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """Every record with a license number on any page, its text squeezed and blanks null, by its place in the run."""
    pages = read_pages(captures, registries).where("(kind = 'detail') = by_detail")
    rows = pages.select(*PAGE_KEY, "captured_at", "row_idx", F.explode("page.records").alias("row"))
    value = {name: F.get("row.values", F.lit(i)) for i, name in enumerate(FIELDS)}
    text = [(value[name] if name == "licenseNumber" else squeeze(value[name])).alias(name) for name in FIELDS]
    return require_key(rows.select(*PAGE_KEY, F.coalesce("row_idx", "row.position").alias("position"), "captured_at", *text),
                       "licenseNumber")


def _lower(fields: list[str]) -> Column:
    return F.struct(*[F.lower(name).alias(name) for name in fields])


def licensee_versions(records: DataFrame) -> DataFrame:
    """One row per state of a licensee: its fields, the runs it was seen in and the time it held.

    Of several records in a run the first counts.  A missing value is taken from
    the licensee's nearest earlier run that has one, else from the nearest later.
    Runs in a row that agree but for case are one version.
    """
    place = F.struct("search_key", "page_no", "position")
    runs = records.groupBy(*LICENSEE, "run_id").agg(
        F.min_by(F.struct("captured_at", *VERSION_FIELDS), place).alias("first")).select(*LICENSEE, "run_id", "first.*")
    by_run = Window.partitionBy(*LICENSEE).orderBy("run_id")
    before, after = by_run.rowsBetween(Window.unboundedPreceding, 0), by_run.rowsBetween(0, Window.unboundedFollowing)
    filled = runs.withColumns({name: F.coalesce(F.last(name, True).over(before), F.first(name, True).over(after))
                               for name in VERSION_FIELDS})
    state = _lower(VERSION_FIELDS)
    changed = F.when(F.lag(state).over(by_run).eqNullSafe(state), 0).otherwise(1)
    numbered = filled.withColumn("changed", changed).withColumn("version", F.sum("changed").over(before).cast("long"))
    versions = numbered.groupBy(*LICENSEE, "version").agg(
        F.min_by(F.struct(*VERSION_FIELDS, F.col("captured_at").alias("valid_from")), "run_id").alias("first"),
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    return versions.select(*LICENSEE, "version", *[f"first.{name}" for name in VERSION_FIELDS], "first_run", "last_run",
                           "first.valid_from", F.lead("first.valid_from").over(
                               Window.partitionBy(*LICENSEE).orderBy("version")).alias("valid_to"))


def discipline_changes(captures: DataFrame) -> DataFrame:
    """Runs in which a licensee's discipline status or prior-action flag differs from the last known one.

    Unknown values (a missing label, an unusual flag) are skipped, and new
    wording of an order is no change.
    """
    cards = require_key(profile_records(captures), "licenseNumber")
    status, prior = (F.lower(squeeze(F.col(name))) for name in ("currentDisciplineStatus", "previousDisciplinaryActions"))
    known = F.array(F.struct(F.lit("disciplined").alias("field"), (status != "none").alias("value")),
                    F.struct(F.lit("prior_actions").alias("field"),
                             F.when(prior == "yes", True).when(prior == "no", False).alias("value")))
    values = (cards.select(*LICENSEE, "run_id", "search_key", "page_no", "row_idx", F.inline(known))
              .where("value is not null").groupBy(*LICENSEE, "field", "run_id")
              .agg(F.min_by("value", F.struct("search_key", "page_no", "row_idx")).alias("new_value")))
    by_run = Window.partitionBy(*LICENSEE, "field").orderBy("run_id")
    return values.select(*LICENSEE, "field", F.lag("run_id").over(by_run).alias("from_run"), F.col("run_id").alias("to_run"),
                         F.lag("new_value").over(by_run).alias("old_value"), "new_value").where("old_value <> new_value")


_WRITTEN_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$"


def refresh_history(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Every captured or stored licensee with the newest value of each field, and what that changes.

    ``stored`` are records of ``import_history``.  ``outcome`` is ``new`` for
    licensees that are not stored, ``missing`` for those that no page shows,
    ``updated`` if a newer value differs by more than case, else ``same``.
    """
    written = F.when(F.col("scrapedAt").rlike(_WRITTEN_TIME), F.try_to_timestamp("scrapedAt"))
    profession = F.coalesce(squeeze(F.col("professionName")), squeeze(F.col("profession")))
    old = require_key(stored, "licenseNumber").select(
        *LICENSEE, F.lit(True).alias("stored"), written.alias("at"),
        *[(profession if name == "profession" else squeeze(F.col(name))).alias(name) for name in REFRESHED])
    new = records.select(*LICENSEE, F.lit(False).alias("stored"), F.col("captured_at").alias("at"), *REFRESHED)

    def newest(name: str, condition: Column) -> Column:
        return F.max(F.when(condition & F.col(name).isNotNull(), F.struct("at", name)))[name]

    every = F.lit(True)
    found = old.unionByName(new).groupBy(*LICENSEE).agg(
        F.bool_or("stored").alias("is_stored"), F.bool_or(~F.col("stored")).alias("is_captured"), F.max("at").alias("at"),
        F.struct(*[newest(name, every).alias(name) for name in REFRESHED]).alias("now"),
        F.struct(*[newest(name, F.col("stored")).alias(name) for name in REFRESHED]).alias("before"))
    compared = [name for name in REFRESHED if name != "profileUrl"]
    same = [F.lower(f"now.{name}").eqNullSafe(F.lower(f"before.{name}")) for name in compared]
    outcome = (F.when(~F.col("is_stored"), "new").when(~F.col("is_captured"), "missing")
               .when(F.forall(F.array(*same), lambda equal: equal), "same").otherwise("updated"))
    return found.select(*LICENSEE, outcome.alias("outcome"), "now.*", iso_timestamp(F.col("at")).alias("scrapedAt"))


def write_refreshed_history(refreshed: DataFrame, history_lines: DataFrame, path: str) -> None:
    """Store the refreshed history as a table of lines like ``history_lines``.

    It holds one line per licensee, and the stored lines of records without a
    license number.  Line numbers rise within a file, with gaps.
    """
    fields = ["licenseNumber", *REFRESHED, "scrapedAt"]
    lines = refreshed.select(F.concat(F.lit("history/"), "source", F.lit("/refreshed.jsonl")).alias("file_path"),
                             (F.monotonically_increasing_id() + 1).alias("line_no"), jsonl_line(fields).alias("line"))
    keyless = hist.import_history(history_lines).where("coalesce(licenseNumber, '') = ''").select("file_path", "line_no")
    kept = history_lines.join(keyless, ["file_path", "line_no"], "left_semi")
    kept.select("file_path", "line_no", "line").unionByName(lines).write.mode("errorifexists").parquet(path)


# -- entry points over a folder of tables ------------------------------------

def all_captures(spark: SparkSession, root: str) -> DataFrame:
    return t.read_captures(spark, root).unionByName(t.read_rechecks(spark, root))


def licensee_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return licensee_versions(captured_records(all_captures(spark, root), t.read_registries(spark, root)))


def discipline_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return discipline_changes(all_captures(spark, root))


def refresh_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the refreshed history in a new shared folder and return what it holds for each licensee."""
    lines = t.read_history_lines(spark, root)
    records = captured_records(all_captures(spark, root), t.read_registries(spark, root))
    refreshed = materialize(refresh_history(records, hist.import_history(lines)), "refreshed")
    write_refreshed_history(refreshed, lines, os.path.join(new_step_path(spark, "refresh"), "history_lines.parquet"))
    return refreshed
