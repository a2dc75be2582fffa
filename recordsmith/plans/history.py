"""Views over stored history, progress documents and CSV exports.

History files mix record generations: 17-field and 15-field profile lines,
PROFILE lines with ``professionName`` and ``profileLocation``, LISTING lines
and legacy lines with only ``licenseeName``.  These jobs read them tolerantly,
bring them to one shape, and report per-file statistics and rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions.columns import camel_case, fallback_key, null_to_blank
from recordsmith.schemas import HISTORY_FIELDS, PROFILE
from recordsmith.sources import csv_lines, history as hist, progress as prog
from recordsmith.sources import tables as t


def unify_history(history_lines: DataFrame) -> DataFrame:
    """One PROFILE-shaped row per parsed history line, with its schema generation."""
    recs = hist.import_history(history_lines, with_keys=True)
    def has(key):
        return F.array_contains(F.col("keys"), key)
    city, state = null_to_blank(F.col("city")), null_to_blank(F.col("state"))
    location = (F.when(F.coalesce(F.col("profileLocation"), F.lit("")) != "", F.col("profileLocation"))
                .when((city != "") | (state != ""), F.concat(city, F.lit(", "), state))
                .otherwise(F.lit("")))
    generation = (F.when(has("licenseType") & has("postalCode"), "H17")
                  .when(has("postalCode"), "H15")
                  .when(has("professionName"), "PROFILE")
                  .when(has("profileUrl"), "LISTING")
                  .otherwise("OTHER"))
    merged = {
        "fullName": F.coalesce(fallback_key(F.col("fullName"), F.col("licenseeName")), F.lit("")),
        "professionName": F.coalesce(fallback_key(F.col("professionName"), F.col("profession")), F.lit("")),
        "profileLocation": location,
        "sourceUrl": F.coalesce(F.nullif(F.col("sourceUrl"), F.lit("")), F.col("source")),
    }
    cols = [merged[f].alias(f) if f in merged else null_to_blank(F.col(f)).alias(f) for f in PROFILE]
    return recs.select("file_path", "line_no", generation.alias("generation"), *cols)


def compact_history(history_lines: DataFrame) -> DataFrame:
    """First stored row per key in each history file, with the key's copy count."""
    recs = hist.with_history_key(hist.import_history(history_lines)).where(F.col("key").isNotNull())
    unified = unify_history(history_lines).select("file_path", "line_no", "fullName", "scrapedAt")
    keyed = recs.select("file_path", "line_no", "key").join(unified, ["file_path", "line_no"])
    best = keyed.groupBy("file_path", "key").agg(
        F.min_by(F.struct("line_no", "fullName", "scrapedAt"), F.col("line_no")).alias("w"),
        F.count("*").cast("long").alias("copies"))
    return best.select("file_path", "key", "w.line_no", "copies", "w.fullName", "w.scrapedAt")


def camel_case_field_names(history_lines: DataFrame) -> DataFrame:
    """Every distinct top-level field name of parsed history lines with its camel-case form."""
    names = (hist.import_history(history_lines, with_keys=True)
             .select(F.explode("keys").alias("name")).distinct()
             .withColumn("camel", camel_case(F.col("name"))))
    clash = names.groupBy("camel").agg((F.count("*") > 1).alias("collides"))
    return names.join(clash, "camel").select("name", "camel", "collides")


def history_records(history_lines: DataFrame) -> DataFrame:
    return hist.import_history(history_lines).select("file_path", "line_no", "source", *HISTORY_FIELDS)


# -- reference SQL (DuckDB, over the raw ``history_lines`` and ``progress_docs``) --
# DuckDB's JSON reader is strict like JSON.parse: trailing text, glued objects
# and single quotes are invalid, so ``json_valid`` plus an OBJECT type check
# states "exactly one JSON object" independently of the Spark code.

_HISTORY_LINE_FLAGS = r"""
lines AS (
  SELECT file_path, line_no, line,
         regexp_matches(line, '[^ \t\n\r\f\x0B]') AS nonblank,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_record
  FROM history_lines WHERE file_path LIKE '%.jsonl'
)"""

_HISTORY_RECORDS = _HISTORY_LINE_FLAGS + """,
recs AS (
  SELECT file_path, line_no, nullif(regexp_extract(file_path, '^history/([^/]+)/', 1), '') AS source,
         """ + ",\n         ".join(f"json_extract_string(line, '$.{f}') AS {f}" for f in HISTORY_FIELDS) + """
  FROM lines WHERE is_record
),
keyed AS (
  SELECT *,
         CASE WHEN contains(regexp_extract(file_path, '([^/]*)$', 1), 'profiles')
              THEN coalesce(nullif(licenseNumber, ''), nullif(licenseeName, ''))
              ELSE nullif(licenseNumber, '') END AS key,
         nullif(licenseNumber, '') IS NULL AS from_name
  FROM recs
)"""

IMPORT_HISTORY_SQL = "WITH" + _HISTORY_RECORDS + """
SELECT file_path, line_no, source, """ + ", ".join(HISTORY_FIELDS) + """ FROM recs
"""

HISTORY_REJECTS_SQL = "WITH" + _HISTORY_LINE_FLAGS + """
SELECT file_path, line_no, position, line FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS BIGINT) AS position
  FROM lines WHERE nonblank)
WHERE NOT is_record
"""

HISTORY_KEYS_SQL = "WITH" + _HISTORY_RECORDS + """
SELECT source, key, bool_and(from_name) AS from_name FROM keyed WHERE key IS NOT NULL GROUP BY source, key
"""

HISTORY_STATS_SQL = "WITH" + _HISTORY_RECORDS + """
SELECT l.file_path, l.bytes, l.nonblank_lines, l.records, l.nonblank_lines - l.records AS rejects,
       coalesce(k.distinct_keys, 0) AS distinct_keys
FROM (SELECT file_path, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes,
             CAST(count(*) FILTER (WHERE nonblank) AS BIGINT) AS nonblank_lines,
             CAST(count(*) FILTER (WHERE is_record) AS BIGINT) AS records
      FROM lines GROUP BY file_path) l
LEFT JOIN (SELECT file_path, CAST(count(DISTINCT key) AS BIGINT) AS distinct_keys
           FROM keyed GROUP BY file_path) k USING (file_path)
"""

COMPACT_HISTORY_SQL = "WITH" + _HISTORY_RECORDS + """
SELECT file_path, key, min(line_no) AS line_no, CAST(count(*) AS BIGINT) AS copies,
       arg_min(coalesce(nullif(fullName, ''), nullif(licenseeName, ''), ''), line_no) AS fullName,
       arg_min(coalesce(scrapedAt, ''), line_no) AS scrapedAt
FROM keyed WHERE key IS NOT NULL GROUP BY file_path, key
"""

READ_PROGRESS_SQL = r"""
WITH d AS (
  SELECT *, coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS ok
  FROM progress_docs
)
SELECT file_path, source, search_key, saved_at,
       CASE WHEN ok AND json_type(doc, '$.lastPage') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(doc, '$.lastPage') AS BIGINT) ELSE 0 END AS lastPage,
       CASE WHEN ok AND json_type(doc, '$.totalRecords') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(doc, '$.totalRecords') AS BIGINT) ELSE 0 END AS totalRecords,
       CASE WHEN ok AND json_type(doc, '$.seenLicenses') = 'ARRAY'
            THEN list_transform(list_filter(json_extract(doc, '$.seenLicenses[*]'),
                                            lambda x: json_type(x) = 'VARCHAR'),
                                lambda x: json_extract_string(x, '$'))
            ELSE []::VARCHAR[] END AS seenLicenses,
       NOT ok AS corrupt,
       regexp_matches(file_path, '\.json.+$') AS stale
FROM d
"""


def _camel_case_sql(expr: str) -> str:
    """``expr`` with each ``_`` before a lower-case letter removed and the letter
    upper-cased: one replacement per letter, since an upper-case result never
    forms a new ``_x`` pair."""
    for ch in "abcdefghijklmnopqrstuvwxyz":
        expr = f"replace({expr}, '_{ch}', '{ch.upper()}')"
    return expr


CAMEL_CASE_FIELD_NAMES_SQL = "WITH" + _HISTORY_LINE_FLAGS + """,
names AS (SELECT DISTINCT unnest(json_keys(line)) AS name FROM lines WHERE is_record),
camel AS (SELECT name, """ + _camel_case_sql("name") + """ AS camel FROM names)
SELECT name, camel, count(*) OVER (PARTITION BY camel) > 1 AS collides FROM camel
"""

UNIFY_HISTORY_SQL = "WITH" + _HISTORY_RECORDS + """,
gen AS (
  SELECT r.*, json_keys(l.line) AS keys
  FROM recs r JOIN lines l USING (file_path, line_no)
)
SELECT file_path, line_no,
       CASE WHEN list_contains(keys, 'licenseType') AND list_contains(keys, 'postalCode') THEN 'H17'
            WHEN list_contains(keys, 'postalCode') THEN 'H15'
            WHEN list_contains(keys, 'professionName') THEN 'PROFILE'
            WHEN list_contains(keys, 'profileUrl') THEN 'LISTING'
            ELSE 'OTHER' END AS generation,
       coalesce(nullif(fullName, ''), nullif(licenseeName, ''), '') AS fullName,
       coalesce(licenseNumber, '') AS licenseNumber,
       coalesce(nullif(professionName, ''), nullif(profession, ''), '') AS professionName,
       coalesce(expirationDate, '') AS expirationDate,
       coalesce(originalIssueDate, '') AS originalIssueDate,
       coalesce(currentDisciplineStatus, '') AS currentDisciplineStatus,
       coalesce(previousDisciplinaryActions, '') AS previousDisciplinaryActions,
       CASE WHEN coalesce(profileLocation, '') <> '' THEN profileLocation
            WHEN coalesce(city, '') <> '' OR coalesce(state, '') <> ''
              THEN coalesce(city, '') || ', ' || coalesce(state, '')
            ELSE '' END AS profileLocation,
       coalesce(city, '') AS city, coalesce(state, '') AS state,
       coalesce(postalCode, '') AS postalCode, coalesce(county, '') AS county,
       coalesce(nullif(sourceUrl, ''), source) AS sourceUrl,
       coalesce(currentPageUrl, '') AS currentPageUrl, coalesce(scrapedAt, '') AS scrapedAt
FROM gen
"""

# RE2 (DuckDB's regex engine) runs in linear time, so the quoted field can be
# written in its plain form here.
READ_APPENDED_CSV_SQL = r"""
WITH h AS (
  SELECT file_path, arg_min(line, line_no) AS header, min(line_no) AS header_no
  FROM export_lines GROUP BY file_path
), l AS (
  SELECT e.file_path, e.line_no, e.line, string_split(h.header, ',') AS names,
         regexp_full_match(e.line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS tokenizes,
         regexp_extract_all(e.line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
  FROM export_lines e JOIN h USING (file_path)
  WHERE e.line_no <> h.header_no AND e.line <> h.header
), v AS (
  SELECT *, tokenizes AND len(raw) = len(names) AS good FROM l
)
SELECT file_path, line_no, NOT good AS is_reject,
       CASE WHEN good THEN map_from_entries(list_transform(list_zip(names, raw), lambda p: {
         'k': p[1],
         'v': CASE WHEN starts_with(p[2], '"') THEN replace(p[2][2:-2], '""', '"')
                   WHEN p[2] = '' THEN NULL ELSE p[2] END})) END AS "values"
FROM v
"""


# -- entry points over a folder of tables ------------------------------------

def import_history_job(spark: SparkSession, root: str) -> DataFrame:
    return history_records(t.read_history_lines(spark, root))


def history_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.history_rejects(t.read_history_lines(spark, root))


def history_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.history_keys(t.read_history_lines(spark, root))


def history_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return hist.history_stats(t.read_history_lines(spark, root))


def unify_history_job(spark: SparkSession, root: str) -> DataFrame:
    return unify_history(t.read_history_lines(spark, root))


def compact_history_job(spark: SparkSession, root: str) -> DataFrame:
    return compact_history(t.read_history_lines(spark, root))


def camel_case_field_names_job(spark: SparkSession, root: str) -> DataFrame:
    return camel_case_field_names(t.read_history_lines(spark, root))


def read_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return prog.read_progress(t.read_progress_docs(spark, root))


def read_appended_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.read_appended_csv(t.read_export_lines(spark, root))
