"""Extraction jobs: captured pages to grid rows, records, pager links and cards.

Every job starts from :func:`parsed_pages`, which filters captures on the
Parquet scan (kind, registry layout), parses each page's HTML once in an Arrow
UDF, keeps only the parts of the result the caller asks for and then removes
repeated deliveries.  The deduplication shuffle therefore moves the small
parsed structs, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.columns import (blank_to_null, location_label, leading_int,
                                           null_to_blank, resolve_url, trim_text)
from recordsmith.functions.pages import parse_page
from recordsmith.schemas import CAPTURE_KEY, PAGE_KEY, PROFILE_LABEL_FIELDS
from recordsmith.session import PARSE_TASKS, ship_package
from recordsmith.sources.tables import sources_with_layout

PAGE_PARTS = ("grid", "action", "no_results", "next_enabled", "card_count", "card")


def restrict_to_layouts(captures: DataFrame, registries: DataFrame, *layouts: str) -> DataFrame:
    """Captures of registries with one of ``layouts``.

    No broadcast hint: the registry list (one row per registry) is broadcast
    by the planner only while its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
    the runtime size); a list past it is joined with a shuffle instead.
    """
    return captures.join(sources_with_layout(registries, *layouts), "source", "left_semi")


def parsed_pages(captures: DataFrame, kind: str | None = None, parts=PAGE_PARTS,
                 extra=("url", "captured_at", "arrived_at"), cells: bool = True, deal: bool = False) -> DataFrame:
    """One row per distinct capture with the requested parsed ``parts``.

    Jobs that read no grid rows leave out their ``cells``, most of what a
    result page holds: they are then neither extracted nor shuffled.

    ``deal`` spreads the pages over all tasks before they are parsed.  Scan
    tasks are cut by bytes of the stored files.  Short pages that are much
    alike, such as licensee cards, take few of those bytes, so that a few
    tasks would parse nearly all of them.

    ``html_null`` tells a failed capture (null HTML) apart from a page
    without the requested structures.
    """
    src = captures if kind is None else captures.where(F.col("kind") == kind)
    ship_package(src.sparkSession)
    tasks = src.sparkSession.conf.get(PARSE_TASKS, None)
    if tasks:
        src = src.repartition(int(tasks))
    elif deal:
        src = src.repartition(*CAPTURE_KEY)
    parsed = src.select(*CAPTURE_KEY, *extra, F.col("html").isNull().alias("html_null"),
                        parse_page(F.col("html"), cells).alias("_page"))
    parsed = parsed.select(*CAPTURE_KEY, *extra, "html_null",
                           *[F.col(f"_page.{p}").alias(p) for p in parts])
    return parsed.dropDuplicates(CAPTURE_KEY)


def table_rows(pages: DataFrame) -> DataFrame:
    """One row per result-grid row (first row and rows without cells dropped)."""
    return (pages.where(F.col("grid").isNotNull())
            .select(*PAGE_KEY, "url", "captured_at", "arrived_at",
                    F.explode("grid.rows").alias("r"))
            .select(*PAGE_KEY, "url", "captured_at", "arrived_at",
                    F.col("r.row_pos").alias("row_pos"), F.col("r.cells").alias("cells")))


def _cell_text(i: int) -> Column:
    return F.get(F.col("cells"), i).getField("text")


def listing_fields(rows: DataFrame) -> DataFrame:
    """The eight listing fields of grid rows; blank or absent cells are null.

    Name and profile link come from the first anchor of cell 0 and are both
    null without one.
    """
    first = F.get(F.col("cells"), 0)
    return rows.select(
        *PAGE_KEY, "row_pos", "url", "captured_at", "arrived_at",
        blank_to_null(trim_text(first.getField("anchor_text"))).alias("fullName"),
        resolve_url(first.getField("href"), F.col("url")).alias("profileUrl"),
        blank_to_null(_cell_text(1)).alias("licenseNumber"),
        blank_to_null(_cell_text(3)).alias("profession"),
        blank_to_null(_cell_text(4)).alias("licenseType"),
        blank_to_null(_cell_text(5)).alias("licenseStatus"),
        blank_to_null(_cell_text(6)).alias("city"),
        blank_to_null(_cell_text(7)).alias("state"),
    )


LISTING_RECORD_COLS = ["fullName", "profileUrl", "licenseNumber", "profession", "licenseType",
                       "licenseStatus", "city", "state"]


def compact_fields(rows: DataFrame) -> DataFrame:
    """The six compact fields of seven-cell grid rows; absent cells are ``''``."""
    c = [null_to_blank(_cell_text(i)) for i in range(7)]
    return rows.select(
        *PAGE_KEY, "row_pos", "url", "captured_at", "arrived_at",
        c[0].alias("fullName"), c[1].alias("licenseNumber"), c[2].alias("licenseType"),
        c[3].alias("licenseStatus"), location_label(c[4], c[5]).alias("profileLocation"),
        c[6].alias("profession"),
    )


COMPACT_RECORD_COLS = ["fullName", "licenseNumber", "licenseType", "licenseStatus",
                       "profileLocation", "profession"]


def pager_links(pages: DataFrame) -> DataFrame:
    """Numbered postback links of grid pages, in document order.

    ``link_idx`` counts all postback anchors, including the dropped ones
    whose text has no leading integer (such as ``...``).
    """
    return (pages.where(F.col("grid").isNotNull())
            .select(*PAGE_KEY, F.posexplode("grid.links").alias("link_idx", "l"))
            .select(*PAGE_KEY, F.col("link_idx").cast("long"), F.col("l.href").alias("href"),
                    leading_int(F.col("l.text")).alias("number"))
            .where(F.col("number").isNotNull()))


def action_rows(pages: DataFrame) -> DataFrame:
    """Rows of action tables whose sixth cell has a button, with their row index."""
    return (pages.where(F.col("action").isNotNull())
            .select(*PAGE_KEY, "url", "captured_at", "arrived_at",
                    F.explode("action.rows").alias("r"))
            .select(*PAGE_KEY, "url", "captured_at", "arrived_at",
                    F.col("r.row_idx").alias("row_idx"), F.col("r.name").alias("name"),
                    F.col("r.number").alias("number")))


def labelled_value(pairs: Column, label: str) -> Column:
    """Value of the first card label containing ``label`` (case-insensitive) that
    has a following value; ``''`` when none."""
    needle = label.lower()
    hit = F.filter(pairs, lambda p: F.lower(p.getField("label")).contains(needle)
                   & p.getField("value").isNotNull())
    return F.coalesce(F.get(hit, 0).getField("value"), F.lit(""))


def card_values(details: DataFrame) -> DataFrame:
    """The eleven card values of detail pages, with ``card_count``, the cards on the page.

    ``has_card`` is false when no card names the licensee; all values are
    then ``''``.
    """
    pairs = F.coalesce(F.col("card.pairs"), F.array().cast("array<struct<label:string,value:string>>"))
    fields = [labelled_value(pairs, label).alias(name) for label, name in PROFILE_LABEL_FIELDS]
    out = details.select(*PAGE_KEY, "row_idx", "url", "captured_at", "arrived_at", "card_count",
                         F.col("card").isNotNull().alias("has_card"), *fields)
    return out.withColumn("profileLocation", location_label(F.col("city"), F.col("state")))


def profile_fields(details: DataFrame) -> DataFrame:
    """The card values of detail pages that have at least one card."""
    return card_values(details.where(F.col("card_count") > 0)).drop("card_count")


PROFILE_RECORD_COLS = ["fullName", "professionName", "licenseNumber", "expirationDate",
                       "originalIssueDate", "currentDisciplineStatus",
                       "previousDisciplinaryActions", "city", "state", "postalCode", "county",
                       "profileLocation"]


def card_label_pairs(details: DataFrame) -> DataFrame:
    """Every label/value pair of the chosen card, with the expected label it matches."""
    exploded = (details.where(F.col("card").isNotNull())
                .select(*PAGE_KEY, "row_idx", F.posexplode("card.pairs").alias("pos", "p")))
    label = F.col("p.label")
    matched = F.lit(None).cast("string")
    for expected, _ in reversed(PROFILE_LABEL_FIELDS):
        matched = F.when(F.lower(label).contains(expected.lower()), F.lit(expected)).otherwise(matched)
    return exploded.select(*PAGE_KEY, "row_idx", F.col("pos").cast("long"), label.alias("label"),
                           F.col("p.value").alias("value"), matched.alias("matched"))


def page_status(listing_pages: DataFrame) -> DataFrame:
    """Per listing page: row count, ``ok``/``empty``/``failed`` and ``has_next``.

    Rows are action-table body rows plus grid rows below the header.  A next
    page is offered by an enabled next button or a pager link numbered above
    the page.
    """
    grid_rows = F.greatest(F.coalesce(F.col("grid.tr_count"), F.lit(0)) - 1, F.lit(0))
    action = F.coalesce(F.col("action.tbody_tr_count"), F.lit(0))
    row_count = (grid_rows + action).cast("long")
    links = F.coalesce(F.col("grid.links"), F.array().cast("array<struct<href:string,text:string>>"))
    higher = F.exists(links, lambda l: F.coalesce(
        leading_int(l.getField("text")) > F.col("page_no"), F.lit(False))
        & F.coalesce(l.getField("href").startswith("javascript:__doPostBack"), F.lit(False)))
    return listing_pages.select(
        *PAGE_KEY, "url", "captured_at", "arrived_at",
        row_count.alias("row_count"),
        F.when(row_count > 0, "ok").when(F.coalesce(F.col("no_results"), F.lit(False)), "empty")
        .otherwise("failed").alias("status"),
        (F.coalesce(F.col("next_enabled"), F.lit(False)) | higher).alias("has_next"),
        F.col("action").isNotNull().alias("has_action_table"),
        F.coalesce(F.col("no_results"), F.lit(False)).alias("no_results"),
    )
