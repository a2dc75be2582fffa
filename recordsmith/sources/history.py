"""Tolerant scans of stored history JSON Lines and appended CSV exports.

History files are read line by line from a ``(file_path, line_no, line)``
table (``lines_from_files`` builds one from raw files).  A line counts as a
record only when it is exactly one JSON object; blank lines are skipped and
anything else is a reject with its position among the file's non-blank lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recordsmith.functions.columns import fallback_key, json_line_is_object
from recordsmith.operators.scan import Running, prefix_scan
from recordsmith.schemas import FILE_LINES, HISTORY_FIELDS

HISTORY_SCHEMA = StructType([StructField(f, StringType()) for f in HISTORY_FIELDS])
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_no, line)`` rows of text files under ``path``.

    Line numbers come from the line's byte offset order inside each file, so
    the numbering holds when a file is split across tasks.  A path where
    nothing was stored yet gives no rows.
    """
    try:
        text = spark.read.text(path, recursiveFileLookup=True)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILE_LINES)
    raw = (text
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_blk"),
                   F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")))
    ranked = prefix_scan(raw.withColumn("_one", F.lit(1)), ["file_path"], ["_blk", "_seq"],
                         [Running("line_no", F.col("_one"))])
    return ranked.select("file_path", F.col("line_no").cast("long"), "line")


def is_blank(line) -> F.Column:
    return ~F.coalesce(line.rlike(r"\S"), F.lit(False))


def source_of_path(path) -> F.Column:
    """Registry name of a ``history/<source>/...`` path, below any folder."""
    return F.nullif(F.regexp_extract(path, r"(?:^|/)history/([^/]+)/", 1), F.lit(""))


def jsonl_lines(history_lines: DataFrame) -> DataFrame:
    return history_lines.where(F.col("file_path").endswith(".jsonl"))


def classify_lines(history_lines: DataFrame) -> DataFrame:
    """JSON Lines rows with ``blank`` and ``is_record`` flags."""
    return (jsonl_lines(history_lines)
            .withColumn("blank", is_blank(F.col("line")))
            .withColumn("is_record", ~F.col("blank") & json_line_is_object(F.col("line"))))


def import_history(history_lines: DataFrame, with_keys: bool = False) -> DataFrame:
    """One row per line that is exactly one JSON object, fields as strings.

    Absent fields and JSON nulls are null; numbers keep their JSON text.
    With ``with_keys`` a ``keys`` column lists the object's top-level keys.
    """
    recs = classify_lines(history_lines).where("is_record")
    # As generated columns, so that conditions on several fields do not parse the line once for each.
    return recs.select(
        "file_path", "line_no", source_of_path(F.col("file_path")).alias("source"),
        F.inline(F.array(F.from_json("line", HISTORY_SCHEMA, JSON_OPTIONS))),
        *([F.json_object_keys("line").alias("keys")] if with_keys else []))


def history_rejects(history_lines: DataFrame) -> DataFrame:
    """Malformed lines with their 1-based position among the file's non-blank lines."""
    nonblank = classify_lines(history_lines).where(~F.col("blank"))
    ranked = prefix_scan(nonblank.withColumn("_one", F.lit(1)), ["file_path"], ["line_no"],
                         [Running("position", F.col("_one"))])
    return ranked.where(~F.col("is_record")).select(
        "file_path", "line_no", F.col("position").cast("long"), "line")


def is_profile_file(path) -> F.Column:
    """Profile history files have ``profiles`` in their file name."""
    return F.regexp_extract(path, r"([^/]*)$", 1).contains("profiles")


def with_history_key(records: DataFrame) -> DataFrame:
    """Add ``key`` and ``from_name``: the license number, or for profile files
    the licensee name when the number is empty (legacy lines)."""
    number = F.nullif(F.col("licenseNumber"), F.lit(""))
    profile = is_profile_file(F.col("file_path"))
    key = F.when(profile, fallback_key(F.col("licenseNumber"), F.col("licenseeName"))).otherwise(number)
    return (records.withColumn("key", key)
            .withColumn("from_name", number.isNull() & F.col("key").isNotNull()))


def history_keys(history_lines: DataFrame) -> DataFrame:
    """Distinct stored keys per source, with the legacy name fallback for profile files."""
    keyed = with_history_key(import_history(history_lines)).where(F.col("key").isNotNull())
    return (keyed.groupBy("source", "key")
            .agg(F.bool_and("from_name").alias("from_name")))


def history_number_keys(history_lines: DataFrame) -> DataFrame:
    """``(source, licenseNumber)`` of every stored record with a non-empty number."""
    return (import_history(history_lines)
            .where(F.col("licenseNumber").isNotNull() & (F.col("licenseNumber") != ""))
            .select("source", "licenseNumber").distinct())


def history_stats(history_lines: DataFrame) -> DataFrame:
    """Per history file: bytes, non-blank lines, records, rejects and distinct keys."""
    lines = classify_lines(history_lines)
    keyed = with_history_key(import_history(history_lines))
    per_line = (lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
        F.count_if(~F.col("blank")).cast("long").alias("nonblank_lines"),
        F.count_if("is_record").cast("long").alias("records")))
    keys = keyed.groupBy("file_path").agg(F.count_distinct("key").cast("long").alias("distinct_keys"))
    return (per_line.join(keys, "file_path", "left")
            .select("file_path", "bytes", "nonblank_lines", "records",
                    (F.col("nonblank_lines") - F.col("records")).alias("rejects"),
                    F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys")))
