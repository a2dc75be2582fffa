"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of 0.8 or more.  Equal sets collapse into one *set* first, so thousands of
copies cost one row.  The join rests on prefix filters: when two sets are that
similar, they share a token among the first ``prefix_length`` ones of each, in
*every* global order of the tokens.

1. Shingle hashes travel once, packed as byte columns, to blocks by hash range.
   There each learns in how many sets it occurs.  Shingles of one set can never
   be shared: they count as the front of every order and are dropped.
2. A set can only have a partner if at least 80 % of its shingles are shared.
   The others leave; on ordinary text that is nearly all.
3. The rest are indexed under the first order (rare shingles first).  Before two
   sets are compared, they must also share a prefix shingle under two further
   orders.
4. Each set is compared with one leading set of its index entries.  Then, only
   where two sets of an entry are not connected yet, the remaining pairs whose
   sizes and positions allow the similarity are compared.  So a group of
   thousands of near copies needs about one comparison per member, and no link
   between different components goes untested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordsmith.operators.graph import connected_components
from recordsmith.llm.text import NO_ID, mix, read_table, shingle_set
from recordsmith.session import materialize

PERCENT = 80
# A shingle in so many sets is "common": common ones rank last, by hash alone.
COMMON = 64
_CHUNK = 500_000  # shingles gathered before a worker packs them
_LOW_BITS = np.uint64((1 << 40) - 1)
_MOST_BLOCKS = 1 << 16
_EXTRA_ORDERS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x2545F4914F6CDD1D))

_PACKED = "block int, kind string, sets binary, sizes binary, counts binary, low binary, high binary, tokens binary, ranks binary"
_SETS = "doc_id long, set_id long, n_shingles long, tokens binary"


def _pack(block: int, kind: str, **columns: np.ndarray) -> dict:
    row = dict.fromkeys(("sets", "sizes", "counts", "low", "high", "tokens", "ranks"))
    return row | {"block": block, "kind": kind} | {k: v.tobytes() for k, v in columns.items()}


_ARROW_PACKED = pa.schema([("block", pa.int32()), ("kind", pa.string())]
                          + [(c, pa.binary()) for c in ("sets", "sizes", "counts", "low", "high", "tokens", "ranks")])
_ARROW_SETS = pa.schema([("doc_id", pa.int64()), ("set_id", pa.int64()), ("n_shingles", pa.int64()),
                         ("tokens", pa.binary())])


def _set_id(shingles: np.ndarray) -> int:
    """Order-free 64-bit name of a set of shingles."""
    with np.errstate(over="ignore"):
        total = np.uint64(len(shingles)) + mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).astype(np.int64)[0])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.r_[starts, len(values)])


def _by_block(blocks: int, kind: str, of: np.ndarray, sets: np.ndarray, sizes: np.ndarray,
              **per_token: np.ndarray) -> list[dict]:
    """One packed row per block; ``of`` is each token's block, tokens of a set stay together."""
    order = np.argsort(of, kind="stable")
    starts, lengths = _runs(of[order])
    rows = []
    for start, length in zip(starts, lengths):
        at = order[start:start + length]
        firsts, counts = _runs(sets[at])
        rows.append(_pack(int(of[at[0]]), kind, sets=sets[at][firsts], sizes=sizes[at][firsts].astype(np.uint32),
                          counts=counts.astype(np.uint32), **{k: v[at] for k, v in per_token.items()}))
    return rows


def _packed_shingles(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Pack each document's shingles by hash range, and the documents themselves."""
    def flush() -> Iterator[pa.RecordBatch]:
        rows = [_pack(names[0] % blocks if names else 0, "docs", tokens=np.array(docs, np.int64),
                      sets=np.array(names, np.int64), sizes=np.array(lengths, np.uint32))]
        if found:
            tokens = np.concatenate(list(found.values()))
            each = np.fromiter(map(len, found.values()), np.int64, len(found))
            sets, sizes = np.repeat(np.fromiter(found, np.int64, len(found)), each), np.repeat(each, each)
            of = ((tokens >> np.uint64(48)) * np.uint64(blocks) >> np.uint64(16)).astype(np.uint16)
            tokens &= _LOW_BITS
            # A shingle that is common within this chunk needs no counting: its rows skip the
            # count, and one marker tells the other chunks.
            slot = (tokens & np.uint64(0xFFFFF)).astype(np.int64)
            maybe = np.flatnonzero(np.bincount(slot, minlength=1 << 20)[slot] >= COMMON)
            full = tokens[maybe] | of[maybe].astype(np.uint64) << np.uint64(40)
            values, inverse, counts = np.unique(full, return_inverse=True, return_counts=True)
            heavy = maybe[counts[inverse] >= COMMON]
            if len(heavy):
                values = values[counts >= COMMON]
                marked = (values >> np.uint64(40)).astype(np.uint16)
                rows += _by_block(blocks, "marks", marked, np.zeros(len(values), np.int64), np.zeros(len(values)),
                                  tokens=values)
                rows.append(_pack(names[-1] % blocks, "common", sets=sets[heavy], sizes=sizes[heavy].astype(np.uint32),
                                  tokens=tokens[heavy] | of[heavy].astype(np.uint64) << np.uint64(40)))
                keep = np.ones(len(tokens), bool)
                keep[heavy] = False
                tokens, of, sets, sizes = tokens[keep], of[keep], sets[keep], sizes[keep]
            rows += _by_block(blocks, "tokens", of, sets, sizes, low=tokens.astype(np.uint32),
                              high=(tokens >> np.uint64(32)).astype(np.uint8))
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_PACKED)

    docs, names, lengths, found, held = [], [], [], {}, 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = shingle_set(text.as_py())
            name = _set_id(shingles)
            docs.append(doc_id)
            names.append(name)
            lengths.append(len(shingles))
            if len(shingles) and name not in found:
                found[name] = shingles
                held += len(shingles)
            if held >= _CHUNK or len(docs) >= 100_000:
                yield from flush()
                docs, names, lengths, found, held = [], [], [], {}, 0
    if docs:
        yield from flush()


def _column(table: pa.Table, kind: str, name: str, dtype: type) -> np.ndarray:
    parts = [np.frombuffer(v, dtype) for k, v in zip(table["kind"].to_pylist(), table[name].to_pylist()) if k == kind]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _shared_shingles(table: pa.Table, blocks: int) -> pa.Table:
    """Within one hash range: the shingles found in two sets or more, sent on by set."""
    block = table["block"][0].as_py()
    sizes, counts = _column(table, "tokens", "sizes", np.uint32), _column(table, "tokens", "counts", np.uint32)
    sets, sizes = np.repeat(_column(table, "tokens", "sets", np.int64), counts), np.repeat(sizes, counts)
    tokens = (_column(table, "tokens", "low", np.uint32).astype(np.uint64)
              | _column(table, "tokens", "high", np.uint8).astype(np.uint64) << np.uint64(32))
    # The set's low bits break ties, so equal rows of one set (copies in several chunks) lie together.
    key = tokens << np.uint64(24) | sets.view(np.uint64) & np.uint64(0xFFFFFF)
    order = np.argsort(key)
    tokens, sets, sizes = tokens[order], sets[order], sizes[order]
    fresh = np.r_[True, (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])] if len(tokens) else np.zeros(0, bool)
    tokens, sets, sizes = tokens[fresh], sets[fresh], sizes[fresh]
    starts, lengths = _runs(tokens)
    tokens |= np.uint64(block) << np.uint64(40)
    marks = _column(table, "marks", "tokens", np.uint64)
    ranks = np.where(np.isin(tokens[starts], marks), COMMON, np.minimum(lengths, COMMON))
    ranks = np.repeat(ranks, lengths).astype(np.uint8)
    kept = ranks > 1
    common = _column(table, "common", "tokens", np.uint64)
    tokens = np.r_[tokens[kept], common]
    ranks = np.r_[ranks[kept], np.full(len(common), COMMON, np.uint8)]
    sizes = np.r_[sizes[kept], _column(table, "common", "sizes", np.uint32)]
    sets = np.r_[sets[kept], _column(table, "common", "sets", np.int64)]
    order = np.argsort(sets, kind="stable")
    sets = sets[order]
    rows = _by_block(blocks, "tokens", (sets % blocks).astype(np.uint16), sets, sizes[order], tokens=tokens[order],
                     ranks=ranks[order])
    docs = [row for row in table.to_pylist() if row["kind"] == "docs"]
    return pa.Table.from_pylist(rows + docs, schema=_ARROW_PACKED)


def _whole_sets(table: pa.Table) -> pa.Table:
    """Join each set's shared shingles; keep the sets that can have a partner, and all documents."""
    counts = _column(table, "tokens", "counts", np.uint32)
    sets = np.repeat(_column(table, "tokens", "sets", np.int64), counts)
    sizes = np.repeat(_column(table, "tokens", "sizes", np.uint32), counts)
    tokens, ranks = _column(table, "tokens", "tokens", np.uint64), _column(table, "tokens", "ranks", np.uint8)
    order = np.lexsort((tokens, ranks, sets))
    sets, sizes, tokens = sets[order], sizes[order], tokens[order]
    fresh = np.r_[True, (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])] if len(tokens) else np.zeros(0, bool)
    sets, sizes, tokens = sets[fresh], sizes[fresh].astype(np.int64), tokens[fresh]
    starts, lengths = _runs(sets)
    able = 100 * lengths >= PERCENT * sizes[starts]
    names, large = sets[starts][able], sizes[starts][able]
    whole = [tokens[s:s + n].tobytes() for s, n in zip(starts[able], lengths[able])]
    docs = _column(table, "docs", "tokens", np.int64)
    return pa.table([
        pa.array([None] * len(names) + docs.tolist(), pa.int64()),
        pa.array(np.r_[names, _column(table, "docs", "sets", np.int64)]),
        pa.array(np.r_[large, _column(table, "docs", "sizes", np.uint32).astype(np.int64)]),
        pa.array(whole + [None] * len(docs), pa.binary())], schema=_ARROW_SETS)


def prefix_length(size: int) -> int:
    """How many first tokens of a set must hold one that a similar enough set also has up front."""
    return size - -(-PERCENT * size // 100) + 1


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries (token, set, size, tokens from here on) under the rare-first order."""
    for batch in batches:
        rows = [[], [], [], []]
        for name, size, blob in zip(*(batch.column(i).to_pylist() for i in range(3))):
            tokens = np.frombuffer(blob, np.int64)
            first = tokens[:max(0, prefix_length(size) - (size - len(tokens)))]
            rows[0].append(first)
            rows[1].append(np.full(len(first), name, np.int64))
            rows[2].append(np.full(len(first), size, np.int64))
            rows[3].append(len(tokens) - np.arange(len(first), dtype=np.int64))
        if rows[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(r)) for r in rows],
                                             ["token", "set_id", "size", "rest"])


def similar(a: np.ndarray, size_a: int, b: np.ndarray, size_b: int) -> bool:
    """Whether two sets reach the similarity; ``a`` and ``b`` are their shared tokens.

    The cheap filters come first: under each further order the prefixes must meet.
    """
    for order in _EXTRA_ORDERS:
        fronts = []
        for tokens, size in ((a, size_a), (b, size_b)):
            keep = max(0, prefix_length(size) - (size - len(tokens)))
            with np.errstate(over="ignore"):
                fronts.append(np.sort(mix(tokens ^ order))[:keep])
        if not len(np.intersect1d(*fronts, assume_unique=True)):
            return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (size_a + size_b - both)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, size_a, size_b, whole_a, whole_b = (batch.column(i) for i in range(6))
        keep = [similar(np.frombuffer(x.as_py(), np.uint64), m.as_py(), np.frombuffer(y.as_py(), np.uint64), n.as_py())
                for x, m, y, n in zip(whole_a, size_a, whole_b, size_b)]
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the similarity."""
    one = sets.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("tokens").alias("whole_a"))
    two = sets.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("tokens").alias("whole_b"))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", "size_a", "size_b", "whole_a", "whole_b")
            .mapInArrow(_verified, "a long, b long"))


def _leading(entries: DataFrame, **columns: str) -> DataFrame:
    """Per token, values of its leading entry: the set with the fewest rare tokens of its own."""
    best = F.struct(F.col("rest") / F.col("size"), F.col("set_id"))
    return entries.groupBy("token").agg(*[F.max_by(v, best).alias(k) for k, v in columns.items()])


def _fits(size_a: str, rest_a: str, size_b: str, rest_b: str) -> str:
    """SQL: both sets still have as many tokens from here on as the similarity needs in common."""
    need = f"{PERCENT} * ({size_a} + {size_b})"
    return f"{100 + PERCENT} * {rest_a} >= {need} and {100 + PERCENT} * {rest_b} >= {need}"


def _size_step(size: Column) -> Column:
    """Number of a size class; a class spans 5 %."""
    return F.floor(F.log(size.cast("double")) / F.log(F.lit(1.05))).cast("int")


def _open_pairs(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that share an entry, may reach the similarity and are not connected yet."""
    placed = (entries.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    # Outside a token's main component: one of any two unconnected sets is there.
    outside = placed.join(_leading(placed, main="component"), "token").where("component <> main")
    most = F.floor((100 + PERCENT) * F.col("rest") / PERCENT) - F.col("size")
    outside = outside.where(100 * most >= PERCENT * F.col("size")).select(
        "token", F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("rest").alias("rest_a"),
        F.col("component").alias("component_a"),
        F.explode(F.sequence(_size_step(F.greatest(F.lit(1), F.floor(PERCENT * F.col("size") / 100))), _size_step(most))).alias("step"))
    inside = placed.select("token", F.col("set_id").alias("b"), F.col("size").alias("size_b"),
                           F.col("rest").alias("rest_b"), F.col("component").alias("component_b"),
                           _size_step(F.col("size")).alias("step"))
    return (outside.join(inside, ["token", "step"])
            .where(f"component_a <> component_b and {_fits('size_a', 'rest_a', 'size_b', 'rest_b')}")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Stored rows of two kinds: (doc_id, set_id, n_shingles) of every document, and, with
    ``tokens``, the sets that may have a partner."""
    spark = docs.sparkSession
    blocks = min(_MOST_BLOCKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    packed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.col("text").cast("string")).mapInArrow(
        lambda batches: _packed_shingles(batches, blocks), _PACKED)
    shared = packed.groupBy("block").applyInArrow(lambda table: _shared_shingles(table, blocks), _PACKED)
    whole = shared.groupBy("block").applyInArrow(_whole_sets, _SETS)
    return materialize(whole, "shingle-sets")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links.  Documents with
    fewer than five words are one shingle of all their words.  A null or
    wordless text has no shingles and links with nothing.  Rows that repeat a
    doc_id give one row each.  A null doc_id is kept; it takes part in links
    and gets the smallest id of its component, or null alone.
    """
    stored = shingle_sets(docs)
    sets = stored.where("tokens is not null").select("set_id", "n_shingles", "tokens")
    members = stored.where("tokens is null").select("doc_id", "set_id", "n_shingles")
    entries = materialize(sets.select("set_id", "n_shingles", "tokens").mapInArrow(
        _prefixes, "token long, set_id long, size long, rest long"), "index")

    leaders = _leading(entries, lead="set_id", lead_size="size", lead_rest="rest")
    led = (entries.join(leaders, "token")
           .where(f"lead <> set_id and {_fits('size', 'rest', 'lead_size', 'lead_rest')}")
           .groupBy("set_id", "lead").count()
           .groupBy("set_id").agg(F.max_by("lead", F.struct("count", "lead")).alias("lead"))
           .select(F.col("set_id").alias("a"), F.col("lead").alias("b")))
    first = materialize(_links(led, sets), "links")
    second = _links(_open_pairs(entries, connected_components(first)), sets)
    components = connected_components(first.unionByName(second))

    grouped = (members.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    own = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return grouped.join(smallest, "component").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif(own, F.lit(NO_ID)).alias("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that a smaller doc_id's document stands for.

    Rows that share a doc_id go only if each of them is such a copy, so a text
    that nothing else stands for is never lost.  Rows without a doc_id stay.
    """
    extra = (near_duplicates(docs).groupBy(F.col("doc_id").alias("_extra"))
             .agg(F.bool_and(F.expr("doc_id <> component_id")).alias("copies")).where("copies").select("_extra"))
    # The list of extra documents is far smaller than the texts; hashing it spares a sort of them.
    return docs.join(materialize(extra, "extra").hint("shuffle_hash"), F.col("doc_id") == F.col("_extra"), "left_anti")
