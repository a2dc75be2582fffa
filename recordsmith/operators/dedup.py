"""Key filters, first-row-per-key and new/duplicate labelling.

First-row-per-key is a hash aggregate (``min_by`` over the arrival order),
not a ranking window: partial aggregation runs before the shuffle, so a key
that recurs on millions of pages costs one row per map task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is null or ``''`` (``'0'`` is a valid key)."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def drop_seen(df: DataFrame, seen: DataFrame, key: list) -> DataFrame:
    """Rows whose key is not among ``seen`` keys (insert-only: known keys never update)."""
    return df.join(seen.select(*key).distinct(), on=key, how="left_anti")


def first_per_key(df: DataFrame, key: list, order: list) -> DataFrame:
    """The first row per ``key`` by ``order`` (which must be unique within a key)."""
    payload = [c for c in df.columns if c not in key]
    won = df.groupBy(*key).agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_w"))
    return won.select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])


def label_records(rows: DataFrame, seen: DataFrame, key_col: str, scope: list, order: list,
                  label: str = "label") -> DataFrame:
    """Label each row ``missing_key``, ``duplicate`` or ``new``.

    A keyed row is a duplicate when its ``scope + [key_col]`` is in ``seen``
    or occurs on an earlier row by ``order``.  Keyless rows never take part in
    the comparison: they are split off before the shuffle on the key (where
    they would all land in one partition) and labelled directly.
    """
    keyed_cond = F.coalesce(F.col(key_col) != "", F.lit(False))
    keyed = rows.where(keyed_cond)
    keyless = rows.where(~keyed_cond)
    key = scope + [key_col]
    firsts = keyed.groupBy(*key).agg(F.min(F.struct(*order)).alias("_first"))
    known = seen.select(*key).distinct().withColumn("_seen", F.lit(True))
    labelled = (keyed.join(firsts, key, "inner").join(known, key, "left")
                .withColumn(label, F.when(F.col("_seen"), "duplicate")
                            .when(F.struct(*order) == F.col("_first"), "new")
                            .otherwise("duplicate"))
                .drop("_first", "_seen"))
    return labelled.unionByName(keyless.withColumn(label, F.lit("missing_key")))
