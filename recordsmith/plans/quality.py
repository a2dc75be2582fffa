"""``layout_drift`` flags captured pages whose structure no longer fits their registry's layout.

Extraction rules can then be fixed before records go missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import extract as ex
from recordsmith.schemas import CAPTURE_KEY, PROFILE_LABEL_FIELDS
from recordsmith.session import materialize
from recordsmith.sources import tables as t

# Cells per result-grid row for each grid layout.
GRID_CELLS = {"grid": 8, "compact": 7}


def layout_drift(captures: DataFrame, registries: DataFrame) -> DataFrame:
    """One row per page and issue: ``missing_grid``, ``header_changed``, ``cell_count``,
    ``missing_action_table``, ``no_licensee_card``, ``unknown_label`` or ``missing_label``.

    The expected grid header of a registry is its most frequent header.
    Single-cell rows (pager and section rows) are not counted as drift.
    """
    layouts = registries.select("source", "layout")
    pages = materialize(ex.parsed_pages(captures).where(~F.col("html_null")).join(layouts, "source"),
                        "drift_pages")
    base = [*CAPTURE_KEY, "layout"]
    is_grid = F.col("layout").isin(*GRID_CELLS)
    listing = F.col("kind") == "listing"
    no_results = F.coalesce(F.col("no_results"), F.lit(False))

    headers = (pages.where(listing & is_grid & F.col("grid").isNotNull())
               .groupBy("source", F.col("grid.header").alias("h")).count()
               .groupBy("source").agg(F.max_by("h", "count").alias("expected_header")))
    with_hdr = pages.join(headers, "source", "left")

    def issue(cond, name, detail):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), detail.cast("string").alias("detail")))

    expected_cells = F.when(F.col("layout") == "grid", 8).when(F.col("layout") == "compact", 7)
    bad_rows = F.size(F.filter(F.coalesce(F.col("grid.rows"), F.array()),
                               lambda r: (F.size(r.getField("cells")) != expected_cells)
                               & (F.size(r.getField("cells")) > 1)))
    labels = F.coalesce(F.col("card.pairs.label"), F.array().cast("array<string>"))
    known = [lbl.lower() for lbl, _ in PROFILE_LABEL_FIELDS]
    unknown = F.filter(labels, lambda l: ~F.exists(F.array(*[F.lit(k) for k in known]),
                                                  lambda k: F.lower(l).contains(k)))
    missing = F.filter(F.array(*[F.lit(k) for k in known]),
                       lambda k: ~F.exists(labels, lambda l: F.lower(l).contains(k)))
    issues = F.array(
        issue(listing & is_grid & F.col("grid").isNull() & ~no_results, "missing_grid", F.lit(None)),
        issue(listing & is_grid & F.col("grid").isNotNull()
              & (F.col("grid.header") != F.col("expected_header")), "header_changed",
              F.array_join(F.col("grid.header"), "|")),
        issue(listing & is_grid & (bad_rows > 0), "cell_count", bad_rows),
        issue(listing & (F.col("layout") == "cards") & F.col("action").isNull() & ~no_results,
              "missing_action_table", F.lit(None)),
        issue((F.col("kind") == "detail") & (F.col("card_count") > 0) & F.col("card").isNull(),
              "no_licensee_card", F.col("card_count")),
        issue((F.col("kind") == "detail") & F.col("card").isNotNull() & (F.size(unknown) > 0),
              "unknown_label", F.array_join(unknown, "|")),
        issue((F.col("kind") == "detail") & F.col("card").isNotNull() & (F.size(missing) > 0),
              "missing_label", F.array_join(missing, "|")),
    )
    out = with_hdr.select(*base, F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
    return out.select(*base, "i.issue", "i.detail")


def layout_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return layout_drift(t.read_captures(spark, root), t.read_registries(spark, root))
