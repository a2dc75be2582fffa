"""Find benchmark passages inside documents.

A document's windows of an item's size (in words) are compared with the item:

1. Only windows that hold enough weight in benchmark shingles can be similar to
   an item; the others are left out, which loses nothing.
2. Each remaining window gets a SimHash fingerprint of its weighted shingles.
   Item fingerprints are indexed in eight blocks of eight bits.  Two
   fingerprints that differ in at most 23 bits differ in at most two bits of
   some block, so looking every block up with up to two bits flipped finds all
   items within that radius.
3. The weighted Jaccard similarity of the shingle sets decides exactly.

A shingle weighs less the more different texts of the benchmark hold it, so
stock phrases count little, and listing an item twice changes nothing.
The benchmark travels with the tasks in groups of bounded size, one at a time; a
larger benchmark takes more passes over the documents, each stored before the
next begins.  Only the weights of shared shingles go with every group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from recordsmith.llm.text import SHINGLE_WORDS, folded_words, read_table, window_hashes, word_hashes
from recordsmith.session import materialize

SIMILARITY = 0.8
RADIUS = 23
GROUP_CHARACTERS = 20_000_000
_BITS = np.arange(64, dtype=np.uint64)
_FLIPS = np.array([0] + [1 << i for i in range(8)] + [1 << i | 1 << j for i, j in combinations(range(8), 2)], np.uint8)
_MATCH = StructType([StructField("item_id", LongType()), StructField("start_word", LongType()),
                     StructField("n_words", LongType()), StructField("similarity", DoubleType())])
_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()),
                               ("similarity", pa.float64())]))


class Benchmark:
    """Items by size in words, with their fingerprints' block index.

    ``shared`` has the weights of the shingles that several texts of the whole
    benchmark hold; all others weigh 1.  So a match does not depend on which
    items are held together.
    """

    def __init__(self, items: list[tuple[int, str]], shared: dict[int, float]):
        parsed = [(item_id, words) for item_id, text in items if (words := folded_words(text))]
        shingles = [np.unique(window_hashes(word_hashes(words))) for _, words in parsed]
        self.hashes = np.unique(np.concatenate([np.fromiter(shared, np.uint64, len(shared)), *shingles]))
        self.weights = np.array([shared.get(h, 1.0) for h in self.hashes.tolist()], float)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64(0xFFFFF)] = True
        self.sizes: dict[int, dict] = {}
        by_size = defaultdict(list)
        for (item_id, words), own in zip(parsed, shingles):
            by_size[len(words)].append((item_id, own))
        for size, group in by_size.items():
            prints = np.concatenate([self.fingerprints(own, np.array([0]), len(own)) for _, own in group])
            index = np.zeros((8, 256, len(group)), bool)
            for item, blocks in enumerate(prints.view(np.uint8).reshape(-1, 8)):
                for block, value in enumerate(blocks):
                    index[block, value ^ _FLIPS, item] = True
            least = min(self.weigh(own).sum() for _, own in group)
            self.sizes[size] = {"items": group, "prints": prints, "index": index, "least": least}

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Weights of shingles; unknown ones weigh 1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.weights[at], 1.0)

    def fingerprints(self, hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
        """SimHash of ``count`` shingles from each start on."""
        votes = ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(float) * 2 - 1
        sums = np.vstack([np.zeros(64), np.cumsum(votes * self.weigh(hashes)[:, None], axis=0)])
        bits = sums[starts + count] - sums[starts] > 0
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()

    def similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        window = np.unique(window)
        both = self.weigh(np.intersect1d(window, item, assume_unique=True)).sum()
        return float(both / (self.weigh(window).sum() + self.weigh(item).sum() - both))

    def matches(self, text: str | None) -> list[dict]:
        """The best window per item that reaches the similarity, the first of equals."""
        words = word_hashes(folded_words(text))
        found = []
        for width in {min(size, SHINGLE_WORDS) for size in self.sizes}:
            if len(words) < width:
                continue
            shingles = window_hashes(words, width)
            hits = np.flatnonzero(self.maybe[shingles & np.uint64(0xFFFFF)])
            at = np.minimum(np.searchsorted(self.hashes, shingles[hits]), len(self.hashes) - 1)
            held = self.hashes[at] == shingles[hits]
            if held.any():
                known = np.zeros(len(shingles) + 1)
                known[hits[held] + 1] = self.weights[at[held]]
                found += [match for size, group in self.sizes.items() if min(size, SHINGLE_WORDS) == width
                          for match in self._of_size(shingles, np.cumsum(known), size, size - width + 1, group)]
        return sorted(found, key=lambda match: (match["start_word"], match["item_id"]))

    def _of_size(self, shingles: np.ndarray, known: np.ndarray, size: int, count: int, group: dict) -> list[dict]:
        """``known`` sums the weights of the shingles up to each place that some item holds."""
        if len(shingles) < count:
            return []
        starts = np.flatnonzero(known[count:] - known[:-count] > SIMILARITY * group["least"] - 1e-6)
        if not len(starts):
            return []
        best: dict[int, tuple[float, int]] = {}
        # Runs of windows are fingerprinted apart, so that a long text needs no table of all its votes.
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            for at in range(0, len(run), 10_000):
                part = run[at:at + 10_000]
                prints = self.fingerprints(shingles[part[0]:part[-1] + count], part - part[0], count)
                blocks = prints.view(np.uint8).reshape(-1, 8)
                near_block = np.logical_or.reduce([group["index"][b, blocks[:, b]] for b in range(8)])
                near = near_block & (np.bitwise_count(prints[:, None] ^ group["prints"]) <= RADIUS)
                for window, item in zip(*np.nonzero(near)):
                    start = int(part[window])
                    score = self.similarity(shingles[start:start + count], group["items"][item][1])
                    if score >= SIMILARITY and score > best.get(item, (0.0, 0))[0]:
                        best[item] = score, start
        return [{"item_id": group["items"][item][0], "start_word": start, "n_words": size, "similarity": score}
                for item, (score, start) in best.items()]


def _word_sets(texts: pa.Array) -> pa.Array:
    """One hash for all words of each text, and its shingles."""
    rows = []
    for text in texts:
        words = folded_words(text.as_py())
        rows.append({"words": xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63),
                     "shingles": np.unique(window_hashes(word_hashes(words))).view(np.int64)})
    return pa.array(rows, pa.struct([("words", pa.int64()), ("shingles", pa.list_(pa.int64()))]))


def shared_weights(items: DataFrame) -> dict[int, float]:
    """Weights of the shingles that more than one text holds: 1 / number of different texts."""
    texts = items.select(F.arrow_udf(_word_sets, "words long, shingles array<long>")("text").alias("own")).select("own.*")
    counts = texts.dropDuplicates(["words"]).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    return {row[0] % (1 << 64): 1 / row[1] for row in counts.where("count > 1").collect()}


def _finders(benchmark: DataFrame) -> list[Callable[[Column], Column]]:
    """For each group of items, a function that reads the group and finds its passages in a text.

    The result is an array of item_id, start_word, n_words, similarity.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text")).where(
        "text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = 1 + size // GROUP_CHARACTERS
    shared = shared_weights(items)

    def finder(group: int, text: Column) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        held = Benchmark([tuple(row) for row in rows], shared)

        def find(texts: pa.Array) -> pa.Array:
            return pa.array([held.matches(t.as_py()) if held.sizes else [] for t in texts], _MATCHES)

        return F.arrow_udf(find, ArrayType(_MATCH))(text.cast("string"))

    return [partial(finder, group) for group in range(groups)]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark item found in a document.

    Null and wordless texts, on either side, match nothing.  Null ids are kept;
    repeated rows give repeated matches.
    """
    def matches(find: Callable[[Column], Column]) -> DataFrame:
        return docs.select("doc_id", F.explode(find(F.col("text"))).alias("match")).select("doc_id", "match.*")

    *others, last = _finders(benchmark)
    stored = [materialize(matches(find), "passages") for find in others]
    return reduce(DataFrame.unionAll, [*stored, matches(last)])


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    *others, last = _finders(benchmark)
    for find in others:
        docs = materialize(docs.where(F.size(find(F.col("text"))) == 0), "clean")
    return docs.where(F.size(last(F.col("text"))) == 0)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents, with their place and similarity."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
