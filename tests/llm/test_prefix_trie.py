"""The trie of shared first turns, against a plain recomputation over all prefixes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from recordsmith.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def every_prefix(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations, extra=(), **options):
    """``conversations`` as a table in random order; ``extra`` rows come with it."""
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)] + list(extra)
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **options).collect()), key=str)


@pytest.mark.parametrize("block_turns", [1, 10, 10_000])
def test_nodes_equal_all_prefixes(spark, block_turns):
    """Invented turns of few words, many copies, and conversations that others go on from."""
    choose = random.Random(3)
    turns = [("user", "a b"), ("user", "a  b c\n"), ("assistant", ""), ("", "a b"), ("user", "é x y")]
    conversations = {c: tuple(choose.choice(turns) for _ in range(choose.choice([0, 1, 2, 3, 9]))) for c in range(120)}
    conversations |= {c: (turns[0],) * 3 for c in range(200, 260)}
    assert found(spark, conversations, block_turns=block_turns) == every_prefix(conversations)


def test_missing_values_and_ties(spark):
    conversations = {1: (("", ""), ("", "x")), 2: (("", ""),)}
    # A null turn comes first, null role and text are empty, turns without a conversation are left out.
    rows = [(1, None, None, None), (1, 4, None, "x"), (2, 0, "", None), (None, 0, "user", "lost")]
    assert found(spark, {}, rows) == every_prefix(conversations)
    repeated = {1: (("", "x"), ("", "x"))}
    assert found(spark, {}, [(1, 0, None, "x")] * 2) == every_prefix(repeated)


def test_no_turns(spark):
    assert found(spark, {}) == []
    assert found(spark, {7: (), 5: ()}) == every_prefix({7: (), 5: ()})
