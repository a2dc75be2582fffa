"""Spark session settings and helpers shared by every job.

The jobs never assume a particular cluster: they read what they need from the
session they are given.  ``ship_package`` makes the package importable on the
Python workers (Arrow UDFs are pickled by reference to this package), and
``checkpoint_root`` returns the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED_KEY = "recordsmith.shipped"

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions
# (one registry may hold a large share of all captures).  Arrow batches sent
# to the page parser are capped in bytes as well as rows, so a run of very
# large pages cannot build one oversized batch in a Python worker.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 * 1024 * 1024),
}


# Number of tasks that parse pages.  Unset, each scan task parses the pages it
# reads and no page body is shuffled, which is right for large capture tables.
# A small table may hold too few Parquet row groups to keep all cores busy; set
# this to deal its pages out to so many tasks first.
PARSE_TASKS = "spark.recordsmith.parseTasks"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "recordsmith", parse_tasks: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Used by tests and command-line runs.  A checkpoint folder is set only when
    the session has none.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if parse_tasks:
        builder = builder.config(PARSE_TASKS, str(parse_tasks))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder.
    Only when it is unset (local runs and tests) a fresh local folder is made.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="recordsmith-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_step_path(spark: SparkSession, name: str) -> str:
    """A new path, under the shared checkpoint folder, for one stored step of this application."""
    app = spark.sparkContext.applicationId
    return os.path.join(checkpoint_root(spark), "recordsmith-steps", app, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint, and the stored step is
    compressed and columnar: later steps read only the columns they use, the
    planner sees the stored size for its join choices, and the files stay
    readable by any Parquet tool when a run has to be inspected or resumed.
    A retried job writes to a new folder, so it never reads a half-written one.
    Small, hot-looped steps (such as BFS frontiers) keep ``checkpoint()``,
    whose fixed cost per step is lower.
    """
    path = new_step_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, on any file system; no rows when nothing was stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Store ``df`` as the partition ``column = value`` of the table at ``path``, in place of an earlier attempt."""
    (df.withColumn(column, F.lit(value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per application and add it to the workers' path."""
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_KEY, "") == "1" or getattr(sc, "_recordsmith_shipped", False):
        return
    out_dir = tempfile.mkdtemp(prefix="recordsmith-pkg-")
    zip_path = os.path.join(out_dir, "recordsmith.zip")
    parent = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zip_path)
    sc._recordsmith_shipped = True


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")
