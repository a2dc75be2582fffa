"""The trie of conversation prefixes: which first turns conversations share, and what sharing saves.

Conversations are sorted by their turns, so those with a common prefix lie side
by side, and neighbours are linked by the number of first turns they share.
Within a block of neighbours, union-find takes these links from the deepest on:
where it joins two groups of conversations, the trie branches.  A group that
reaches to an end of its block may go on in the next one.  Such open nodes are
reduced to their sums, a digest of their prefix and the link between the blocks,
and merged across blocks.

A turn is known by a 16-byte digest from the start: texts are neither sorted nor
shuffled.  A conversation is one row of 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from recordsmith.session import materialize

BLOCK_TURNS = 200_000
_DIGEST = 16
# Ids of conversations that end at an open node travel in rows of so many.
_IDS = 1000
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_ROW = pa.schema(
    [("kind", pa.string())]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                       "saved_tokens", "words_before", "part", "block", "piece")]
    + [("ends", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("first", pa.binary()), ("last", pa.binary()),
       ("first_words", pa.list_(pa.int32()))])
_ROW_SQL = ("kind string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
            "saved_tokens long, words_before long, part long, block long, piece long, ends string, node binary, "
            "parent binary, first binary, last binary, first_words array<int>")


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // _DIGEST
    at = 0
    while a[at:at + _DIGEST] == b[at:at + _DIGEST]:
        at += _DIGEST
    return at // _DIGEST


def _nodes(turns: bytes, depth: int) -> list[bytes]:
    """Digests of the prefixes of 0 to ``depth`` turns."""
    digest, found = hashlib.md5(), []
    for at in range(0, (depth + 1) * _DIGEST, _DIGEST):
        found.append(digest.digest())
        digest.update(turns[at:at + _DIGEST])
    return found


class _Block:
    """Neighbouring conversations in sorted order: their ids, turn digests and words per turn."""

    def __init__(self, ids: list[int], turns: list[bytes], words: list[np.ndarray]):
        self.ids, self.turns = ids, turns
        self.lengths = [len(t) // _DIGEST for t in turns]
        self.shared = [-1] + [_shared(a, b) for a, b in zip(turns, turns[1:])]
        self.starts = np.cumsum([0] + self.lengths)
        self.sums = np.r_[0, np.cumsum(np.concatenate(words), dtype=np.int64)]
        self.chains: list[tuple] = []

    def words(self, conversation, depth):
        """Words in the first ``depth`` turns of a conversation."""
        return self.sums[self.starts[conversation] + depth] - self.sums[self.starts[conversation]]

    def join(self) -> None:
        """Fill ``chains``: runs of nodes with the same conversations, from a branch (or an end) up to the next.

        A chain is (first conversation, lowest depth, highest depth, conversations, smallest id,
        leaves, words of all links, closed children of its deepest node, open), and ``above`` says
        for each chain which one its top hangs on.
        """
        ids, shared, count = self.ids, self.shared, len(self.ids)
        group = list(range(count))
        depth, low, size, words = list(self.lengths), list(ids), [1] * count, [0] * count
        # A conversation is a leaf if the next one does not go on from it; of the last one that is not known yet.
        leaves = [int(after < length) for length, after in zip(self.lengths, shared[1:])] + [0]
        children: list[list[int]] = [[] for _ in ids]
        self.above: dict[int, int] = {}

        def find(member: int) -> int:
            while group[member] != member:
                group[member] = group[group[member]]
                member = group[member]
            return member

        def close(one: int, to: int) -> None:
            number = len(self.chains)
            for child in children[one]:
                self.above[child] = number
            closed = sum(not self.chains[child][-1] for child in children[one])
            is_open = one == 0 or one + size[one] == count
            self.chains.append((one, to + 1, depth[one], size[one], low[one], leaves[one], words[one], closed, is_open))
            children[one], depth[one] = [number], to

        # A group is known by its first member.
        for link in sorted(range(1, count), key=shared.__getitem__, reverse=True):
            left, right, at = find(link - 1), find(link), shared[link]
            for one in (left, right):
                if depth[one] > at:
                    close(one, at)
            group[right] = left
            low[left] = min(low[left], low[right])
            size[left] += size[right]
            leaves[left] += leaves[right]
            words[left] += words[right] + int(self.words(link, at))
            if len(children[left]) < len(children[right]):
                children[left], children[right] = children[right], children[left]
            children[left] += children[right]
        close(0, -1)

    def ends(self, conversation: int, depth: int) -> list[int]:
        """Ids of the conversations from ``conversation`` on that have just its first ``depth`` turns."""
        last = conversation
        if self.lengths[conversation] != depth:
            return []
        while last + 1 < len(self.ids) and self.shared[last + 1] == self.lengths[last + 1] == depth:
            last += 1
        return self.ids[conversation:last + 1]

    def closed(self) -> pa.RecordBatch:
        """Nodes that lie within the block, complete but for parents that do not."""
        numbers = [i for i, chain in enumerate(self.chains) if not chain[-1]]
        first, start, top, size, low, leaves, words, children, _ = (
            np.array([self.chains[i][:-1] + (0,) for i in numbers], np.int64).reshape(-1, 9).T)
        length = top - start + 1
        last = np.cumsum(length) - 1
        chain = np.repeat(np.arange(len(numbers)), length)
        depth = np.arange(len(chain)) - (last - length + 1)[chain] + start[chain]
        n_children = np.ones(len(chain), np.int64)
        n_children[last] = children
        parents = [self.chains[self.above[i]] for i in numbers]
        parent_id = low[chain]
        parent_id[last - length + 1] = [parent[4] for parent in parents]
        ends, parent_nodes = [None] * len(chain), [None] * len(chain)
        for i, parent in enumerate(parents):
            if found := self.ends(int(first[i]), int(top[i])):
                ends[last[i]] = hashlib.sha256(",".join(map(str, found)).encode()).hexdigest()
            if parent[-1]:
                above = int(start[i]) - 1
                parent_nodes[last[i] - length[i] + 1] = hashlib.md5(self.turns[first[i]][:above * _DIGEST]).digest()
        columns = {"kind": ["closed"] * len(chain), "depth": depth, "conv_id": low[chain], "parent_conv_id": parent_id,
                   "n_convs": size[chain], "n_children": n_children, "n_leaves": leaves[chain],
                   "saved_tokens": words[chain] - (size[chain] - 1) * self.words(first[chain], depth - 1),
                   "ends": ends, "parent": parent_nodes}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(chain), f.type) for f in _ROW],
            schema=_ROW)

    def open(self, part: int, block: int) -> pa.RecordBatch:
        """This block's share of the nodes that may lie in others too, and what links the block to them."""
        rows = [{"kind": "block", "part": part, "block": block, "first": self.turns[0], "last": self.turns[-1],
                 "first_words": np.diff(self.sums[:self.lengths[0] + 1])}]
        for first, start, top, size, low, leaves, words, children, is_open in self.chains:
            if not is_open:
                continue
            nodes = _nodes(self.turns[first], top)
            for depth in range(start, top + 1):
                rows.append({
                    "kind": "open", "node": nodes[depth], "parent": nodes[depth - 1] if depth else None, "depth": depth,
                    "conv_id": low, "n_convs": size, "n_children": children if depth == top else 0, "n_leaves": leaves,
                    "saved_tokens": words, "words_before": int(self.words(first, depth - 1)) if depth else 0})
            ends = self.ends(first, top)
            for piece in range(0, len(ends), _IDS):
                rows.append({"kind": "ends", "node": nodes[top], "part": part, "block": block, "piece": piece,
                             "ends": ",".join(map(str, ends[piece:piece + _IDS]))})
        return pa.RecordBatch.from_pylist(rows, schema=_ROW)


def _in_blocks(block_turns: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, 0
        ids, turns, words = [], [], []
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy()
            flat = batch.column(2).values.to_numpy()
            for i, (conv_id, one) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                ids.append(conv_id)
                turns.append(one)
                words.append(flat[ends[i]:ends[i + 1]])
                held += 1 + len(one) // _DIGEST
                if held >= block_turns:
                    yield from done(_Block(ids, turns, words), part, number)
                    ids, turns, words, held, number = [], [], [], 0, number + 1
        if ids:
            yield from done(_Block(ids, turns, words), part, number)

    def done(block: _Block, part: int, number: int) -> Iterator[pa.RecordBatch]:
        block.join()
        yield block.closed()
        yield block.open(part, number)

    return blocks


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the links between blocks add to the nodes on both sides."""
    for batch in batches:
        for row in batch.to_pylist():
            first, last, before, after = row["first"], row["last"], row["before"], row["after"]
            rows = []
            if before is not None:
                shared = _shared(before, first)
                words = sum(row["first_words"][:shared])
                rows += [{"node": node, "n_leaves": 0, "saved_tokens": words} for node in _nodes(first, shared)]
            if after is None or _shared(last, after) < len(last) // _DIGEST:
                rows += [{"node": node, "n_leaves": 1, "saved_tokens": 0} for node in _nodes(last, len(last) // _DIGEST)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("node", pa.binary()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its ids, which come in order."""
    node, digest = None, None
    result = lambda: pa.RecordBatch.from_arrays(
        [pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends"])
    for batch in batches:
        for of, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if of == node:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    yield result()
                node, digest = of, hashlib.sha256(ids.encode())
    if digest:
        yield result()


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, words): digests of a conversation's turns, end to end, and each turn's words."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
            .select("conv_id", F.unhex(F.array_join("all.digest", "")).alias("turns"), F.col("all.words").alias("words")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    conversations without turns.  Turns are ordered by ``turn``, null first, and
    equal ones in a fixed order; repeated rows are turns of their own.  Null
    role or text counts as empty.  Turns without conv_id belong to no conversation.

    A node is known by ``depth`` and ``conv_id``, its smallest member.
    ``n_leaves`` and ``saved_tokens`` cover the node and all below it; a node
    saves the words of its last turn once for each member but one.
    ``ends_sha256`` is over the ascending ids of members that end there.
    """
    stored = materialize(
        sequences(turns, conversations).repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
        .mapInArrow(_in_blocks(block_turns), _ROW_SQL), "trie-blocks")
    order = Window.orderBy("part", "block")
    links = stored.where("kind = 'block'").select(
        "first", "first_words", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    shares = stored.where("kind = 'open'").unionByName(
        links.mapInArrow(_links, "node binary, n_leaves long, saved_tokens long"), allowMissingColumns=True)
    merged = materialize(shares.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("words_before").alias("words_before"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "trie-open-nodes")
    ends = (stored.where("kind = 'ends'").select("node", "ends", "part", "block", "piece").repartition("node")
            .sortWithinPartitions("node", "part", "block", "piece").select("node", "ends")
            .mapInArrow(_hash_ends, "node binary, ends string"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("open_children"))
    opened = (merged.join(parents, "parent", "left").join(below, "node", "left").join(ends, "node", "left")
              .withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0)))
              .withColumn("saved_tokens", F.col("saved_tokens") - (F.col("n_convs") - 1) * F.col("words_before")))
    closed = stored.where("kind = 'closed'")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return (closed.where("parent is null").select(*columns)
            .unionByName(closed.where("parent is not null").drop("parent_conv_id").join(parents, "parent").select(*columns))
            .unionByName(opened.select(*columns)))
