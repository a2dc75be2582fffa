"""Readers for the input tables, always with their fixed schemas.

Reading with a declared schema keeps license numbers as text and lets the
Parquet scan prune columns and push filters down (``source``, ``kind``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith import schemas
from recordsmith.session import table_path


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """All captured pages: one row per capture, possibly delivered more than once.

    The table may be one that ``store_captures`` wrote; jobs then read only the
    registries and runs that they ask for.
    """
    return read_table(spark, root, "captures", schemas.CAPTURES).select(*schemas.CAPTURES.fieldNames())


def store_captures(captures: DataFrame, path: str) -> None:
    """Add captures to the table at ``path``, in one folder per registry and run.

    Captures of one folder are gathered before writing, so that it gets few
    files; a large registry is dealt to several tasks.
    """
    (captures.hint("rebalance", "source", "run_id").write.mode("append")
     .partitionBy("source", "run_id").parquet(path))


def read_rechecks(spark: SparkSession, root: str) -> DataFrame:
    """Detail pages of known licensees that were opened again after the last run; same columns as captures."""
    return read_table(spark, root, "rechecks", schemas.CAPTURES)


def read_registries(spark: SparkSession, root: str) -> DataFrame:
    """One row per registry (source) with its layout and search configuration."""
    return read_table(spark, root, "registries", schemas.REGISTRIES)


def read_history_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of stored history JSON Lines files as ``(file_path, line_no, line)``."""
    return read_table(spark, root, "history_lines", schemas.FILE_LINES)


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of appended CSV export files as ``(file_path, line_no, line)``."""
    return read_table(spark, root, "export_lines", schemas.FILE_LINES)


def read_progress_docs(spark: SparkSession, root: str) -> DataFrame:
    """Saved progress documents, one row per file."""
    return read_table(spark, root, "progress_docs", schemas.PROGRESS_DOCS)


def sources_with_layout(registries: DataFrame, *layouts: str) -> DataFrame:
    """Registry names of the given layouts.

    Registries are a dimension table (one row per registry): it grows with
    the number of registries, not pages, so the planner's size threshold
    normally broadcasts it.
    """
    return registries.where(F.col("layout").isin(*layouts)).select("source").distinct()
