"""Connected components of a graph of links, as repeated joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from recordsmith.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node its smallest neighbour or itself; counts combine before the shuffle."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two star steps: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows.  Every step keeps what is
    connected and shortens the paths, so the links end as one star per
    component after a few rounds, whatever the component's size.  Each round is
    stored, so a lost executor repeats one round at most.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # Every row of ``large`` now points from a node to a smaller one.
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lows.select("a", F.col("low").alias("b"))).distinct())
        links = materialize(small, "links")
        now = _fingerprint(links)
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
