"""Paging logic over page tables: failure streaks, progress, resume and pager navigation.

Searches are ``(source, run_id, search_key)``; pages are ordered by
``page_no`` within a search.  Running values use the two-level
:func:`recordsmith.operators.scan.prefix_scan`, so one very long search does
not end up in a single task.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from recordsmith.operators.scan import Running, prefix_scan
from recordsmith.schemas import PAGE_KEY, SEARCH_KEY
from recordsmith.session import checkpoint_root, materialize

GOOD = ("ok", "empty")


def failure_streaks(status: DataFrame, limit: int = 5) -> DataFrame:
    """Add ``streak`` (failed pages in a row ending here) and ``excluded``.

    A page is excluded when an earlier page of its search already reached
    ``limit`` failures in a row; the page that reaches it is kept.  The streak
    is the running failure count minus its value at the last good page.
    """
    failed = (F.col("status") == "failed").cast("int")
    s = prefix_scan(status.withColumn("_failed", failed), SEARCH_KEY, ["page_no"],
                    [Running("_cum_fail", F.col("_failed"))])
    s = prefix_scan(s, SEARCH_KEY, ["page_no"],
                    [Running("_good_fail", F.when(F.col("status") != "failed", F.col("_cum_fail")), "max")])
    s = s.withColumn("streak", (F.col("_cum_fail") - F.coalesce("_good_fail", F.lit(0))).cast("long"))
    cut = (s.where(F.col("streak") >= limit).groupBy(*SEARCH_KEY)
           .agg(F.min("page_no").alias("_cut_page")))
    return (s.join(cut, SEARCH_KEY, "left")
            .withColumn("excluded", F.coalesce(F.col("page_no") > F.col("_cut_page"), F.lit(False)))
            .drop("_failed", "_cum_fail", "_good_fail", "_cut_page"))


def streaks_on_delivery(pages: DataFrame, limit: int = 5) -> DataFrame:
    """Add ``streak`` and ``excluded`` as they stood when each page was delivered.

    Pages count in the order of ``batch_id``, ``arrived_us`` and ``page_no``.
    A streak looks only at lower pages delivered before; a page is excluded
    once its search has reached ``limit``.  For pages delivered in page order
    this equals :func:`failure_streaks`.  One task holds three numbers for
    each result page of a search, and a registry's pager bounds those.
    """
    def follow(search):
        search = search.sort_values(["batch_id", "arrived_us", "page_no"], kind="stable")
        good, failed, streaks, excluded, over = [], [], [], [], False
        for page, status in zip(search["page_no"], search["status"]):
            streak = 0
            if status == "failed":
                below = bisect_left(good, page)
                since = bisect_left(failed, good[below - 1]) if below else 0
                streak = bisect_left(failed, page) - since + 1
            insort(failed if status == "failed" else good, page)
            streaks.append(streak)
            excluded.append(over)
            over = over or streak >= limit
        return search.assign(streak=streaks, excluded=excluded)

    schema = StructType([*pages.schema.fields, StructField("streak", LongType()), StructField("excluded", BooleanType())])
    return pages.groupBy(*SEARCH_KEY).applyInPandas(follow, schema)


def running_progress(pages: DataFrame, new_col: str = "new") -> DataFrame:
    """Add ``totalRecords`` (running sum of ``new_col``) and ``lastPage``.

    ``lastPage`` is the largest ok or empty page so far (all-duplicate pages
    count, failed pages do not), 0 before the first.
    """
    s = prefix_scan(pages, SEARCH_KEY, ["page_no"], [
        Running("totalRecords", F.col(new_col)),
        Running("_last", F.when(F.col("status").isin(*GOOD), F.col("page_no")), "max"),
    ])
    return (s.withColumn("totalRecords", F.col("totalRecords").cast("long"))
            .withColumn("lastPage", F.coalesce(F.col("_last"), F.lit(0)).cast("long")).drop("_last"))


def pages_after_progress(pages: DataFrame, progress: DataFrame) -> DataFrame:
    """Pages with ``page_no`` after the search's saved ``lastPage`` (all without progress).

    ``progress`` has one row per search (see ``progress_for_searches``).
    """
    return (pages.join(progress.select(*SEARCH_KEY, "lastPage"), SEARCH_KEY, "left")
            .withColumn("lastPage", F.coalesce(F.col("lastPage"), F.lit(0)).cast("long"))
            .where(F.col("page_no") > F.col("lastPage")))


def next_unvisited(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Per search, the first link of the latest visited page to a page not visited yet."""
    latest = visited.groupBy(*SEARCH_KEY).agg(F.max("page_no").alias("from_page"))
    on_latest = links.join(latest, SEARCH_KEY).where(F.col("page_no") == F.col("from_page"))
    seen = visited.select(*SEARCH_KEY, F.col("page_no").alias("number")).distinct()
    fresh = on_latest.join(seen, SEARCH_KEY + ["number"], "left_anti")
    best = fresh.groupBy(*SEARCH_KEY, "from_page").agg(
        F.min_by(F.struct("link_idx", "href", "number"), F.col("link_idx")).alias("l"))
    return best.select(*SEARCH_KEY, "from_page", "l.link_idx", "l.href", "l.number")


def _by_search(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(search, page_no, hops) of the pages reached from page 1, found one hop at a time."""
    reached = nodes.where(F.col("page_no") == 1).select(*SEARCH_KEY, "page_no", F.lit(0).cast("long").alias("hops")).checkpoint()
    frontier, hops = reached, 0
    while not frontier.isEmpty():
        hops += 1
        frontier = (frontier.select(*SEARCH_KEY, F.col("page_no").alias("src")).join(edges, SEARCH_KEY + ["src"])
                    .select(*SEARCH_KEY, F.col("dst").alias("page_no")).distinct()
                    .join(reached, SEARCH_KEY + ["page_no"], "left_anti")
                    .withColumn("hops", F.lit(hops).cast("long"))).checkpoint()
        reached = reached.unionByName(frontier)
        if hops % 8 == 0:
            reached = reached.checkpoint()
    return reached


def _by_jumps(nodes: DataFrame, forward: DataFrame) -> DataFrame:
    """(search, page_no, hops) like ``_by_search``, for searches whose pagers leave no page out.

    There, the pages within some hops are always the first ones up to a place,
    and one more hop leads to the furthest place that any of them links to.
    Those jumps are followed in steps of 1, 2, 4, ... at once, so the rounds grow
    with the logarithm of the hops.
    """
    furthest = prefix_scan(nodes.join(forward, SEARCH_KEY + ["place"], "left"), SEARCH_KEY, ["place"],
                           [Running("to", F.col("furthest"), "max")])
    jumps = furthest.where(F.col("to") > F.col("place")).select(*SEARCH_KEY, "place", "to").checkpoint()
    stops = nodes.where(F.col("place") == 1).select(*SEARCH_KEY, "place").checkpoint()
    while True:
        found = stops.join(jumps, SEARCH_KEY + ["place"]).select(*SEARCH_KEY, F.col("to").alias("place")).checkpoint()
        if found.isEmpty():
            break
        stops = stops.unionByName(found)
        onward = jumps.select(*SEARCH_KEY, F.col("place").alias("to"), F.col("to").alias("end"))
        jumps = jumps.join(onward, SEARCH_KEY + ["to"]).select(*SEARCH_KEY, "place", F.col("end").alias("to")).checkpoint()
    last = stops.groupBy(*SEARCH_KEY).agg(F.max("place").alias("last"))
    marked = nodes.join(stops.withColumn("stop", F.lit(1)), SEARCH_KEY + ["place"], "left")
    counted = prefix_scan(marked, SEARCH_KEY, ["place"], [Running("hops", F.col("stop"), inclusive=False)])
    return (counted.join(last, SEARCH_KEY).where(F.col("place") <= F.col("last"))
            .select(*SEARCH_KEY, "page_no", F.col("hops").cast("long").alias("hops")))


def reachable_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Per captured page whether numbered pager links lead to it from page 1, and in how many hops.

    Most pagers show neighbouring pages without a gap; such searches need few
    rounds however many pages they have (see ``_by_jumps``).  The others are
    followed hop by hop.  Pages and links are stored once, and so is every
    round, in the shared checkpoint folder: a lost executor costs one round.
    """
    checkpoint_root(pages.sparkSession)
    # The links come from parsing pages, which must not rerun in every round.
    nodes = materialize(prefix_scan(pages.select(*SEARCH_KEY, "page_no").distinct(), SEARCH_KEY, ["page_no"],
                                    [Running("place", F.lit(1).cast("long"))]), "pager_nodes")
    target = nodes.select(*SEARCH_KEY, F.col("page_no").alias("dst"), F.col("place").alias("dst_place"))
    edges = materialize(
        links.select(*SEARCH_KEY, F.col("page_no").alias("src"), F.col("number").alias("dst")).distinct()
        .join(target, SEARCH_KEY + ["dst"])
        .join(nodes.withColumnRenamed("page_no", "src"), SEARCH_KEY + ["src"]), "pager_links")
    forward = edges.where(F.col("dst_place") > F.col("place")).groupBy(*SEARCH_KEY, "place").agg(
        F.max("dst_place").alias("furthest"), F.count("*").alias("links"))
    gaps = forward.where(F.col("links") < F.col("furthest") - F.col("place")).select(*SEARCH_KEY)
    late = nodes.where((F.col("place") == 1) & (F.col("page_no") != 1)).select(*SEARCH_KEY)
    other = materialize(gaps.unionByName(late).distinct(), "pagers_with_gaps")
    reached = _by_jumps(nodes.join(other, SEARCH_KEY, "left_anti"), forward.join(other, SEARCH_KEY, "left_anti"))
    if not other.isEmpty():
        reached = reached.unionByName(_by_search(nodes.join(other, SEARCH_KEY, "left_semi"),
                                                 edges.select(*SEARCH_KEY, "src", "dst")))
    out = nodes.join(reached, SEARCH_KEY + ["page_no"], "left")
    return out.select(*SEARCH_KEY, "page_no", F.col("hops").isNotNull().alias("reachable"), "hops")


def coverage(pages: DataFrame, links: DataFrame, status: DataFrame) -> DataFrame:
    """Per search: pages captured, largest page offered, missing and failed page lists.

    Missing numbers are generated and anti-joined as rows, then gathered per
    search only for the output arrays.
    """
    captured = pages.select(*SEARCH_KEY, "page_no").distinct()
    per_search = captured.groupBy(*SEARCH_KEY).agg(
        F.count("*").cast("long").alias("captured"), F.max("page_no").alias("_maxp"))
    offered = links.groupBy(*SEARCH_KEY).agg(F.max("number").alias("_maxl"))
    base = (per_search.join(offered, SEARCH_KEY, "left")
            .withColumn("max_offered", F.greatest("_maxp", F.coalesce("_maxl", "_maxp")).cast("long")))
    wanted = base.select(*SEARCH_KEY, F.explode(F.sequence(F.lit(1).cast("long"), F.col("max_offered")))
                         .alias("page_no"))
    missing = (wanted.join(captured, SEARCH_KEY + ["page_no"], "left_anti")
               .groupBy(*SEARCH_KEY).agg(F.array_sort(F.collect_list("page_no")).alias("missing")))
    failed = (status.where(F.col("status") == "failed").select(*SEARCH_KEY, "page_no").distinct()
              .groupBy(*SEARCH_KEY).agg(F.array_sort(F.collect_list("page_no")).alias("failed")))
    empty = F.array().cast("array<bigint>")
    return (base.join(missing, SEARCH_KEY, "left").join(failed, SEARCH_KEY, "left")
            .select(*SEARCH_KEY, "captured", "max_offered",
                    F.coalesce("missing", empty).alias("missing"),
                    F.coalesce("failed", empty).alias("failed")))
