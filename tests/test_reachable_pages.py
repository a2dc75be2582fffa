"""Hops from page 1 over pagers with and without gaps, against a plain search."""

from __future__ import annotations

import random

from recordsmith.operators.paging import reachable_pages

PAGES = "source string, run_id long, search_key string, page_no long"


def hops(pages, links):
    """Fewest links from page 1 to each page that can be reached."""
    after = {}
    for page, number in links:
        after.setdefault(page, []).append(number)
    found, front = ({1: 0}, [1]) if 1 in pages else ({}, [])
    for page in front:
        for number in after.get(page, ()):
            if number in pages and number not in found:
                found[number] = found[page] + 1
                front.append(number)
    return found


def compare(spark, searches):
    pages = [("s", run, "", page) for run, (nodes, _) in searches.items() for page in nodes]
    links = [("s", run, "", page, number) for run, (_, edges) in searches.items() for page, number in edges]
    got = reachable_pages(spark.createDataFrame(pages, PAGES), spark.createDataFrame(links, PAGES + ", number long")).collect()
    expected = {}
    for run, (nodes, edges) in searches.items():
        found = hops(nodes, edges)
        expected |= {(run, page): found.get(page) for page in nodes}
    assert len(got) == len(expected)
    assert {(r.run_id, r.page_no): r.hops for r in got} == expected
    assert all(r.reachable == (r.hops is not None) for r in got)


def test_random_pagers(spark):
    chance, searches = random.Random(3), {}
    for run in range(60):
        size, width = chance.randint(1, 40), chance.randint(1, 5)
        nodes = {page for page in range(1, size + 1) if run % 3 or chance.random() < 0.8}
        # Every second pager lacks some of its links; failed pages have none.
        edges = [(page, number) for page in nodes if chance.random() < 0.9
                 for number in range(max(1, page - width), page + width + 1) if run % 2 or chance.random() < 0.7]
        searches[run] = nodes or {2}, edges
    compare(spark, searches)


def test_a_long_sliding_pager_needs_few_rounds(spark, monkeypatch):
    rounds, frame = [], type(spark.range(1))
    store = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *more: rounds.append(1) or store(self, *more))
    nodes = set(range(1, 10_001))
    compare(spark, {1: (nodes, [(page, page + ahead) for page in nodes for ahead in range(-4, 6)])})
    # Two stored tables a round, for 2,000 hops.
    assert len(rounds) <= 2 * 13
