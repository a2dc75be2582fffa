"""Pack documents into training sequences of fixed length with little padding.

Documents are cut into pieces of at most one sequence.  Packing then works on
the histogram of piece lengths, whose size the sequence length bounds, not on
the pieces: lengths are placed longest first, each into the emptiest packs that
have room, and only the counts of packing patterns change.  The patterns give
every length a list of slots, and the pieces take them by their rank among
pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordsmith.llm.text import read_table
from recordsmith.llm.tokens import Encoder, definition, tokenizer_path
from recordsmith.session import materialize

SEQUENCE = 1024
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Every document's ids plus ``end_id``, cut into pieces of ``length`` and a rest."""
    source = definition(tokenizer)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(source)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(text.as_py() for text in batch.column(1))):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                                + (piece,) * with_ids)
            if rows:
                types = [pa.int64()] * 5 + [pa.binary()] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def packing_patterns(histogram: dict[int, int], length: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """(piece lengths, number of packs) that hold every piece of ``histogram`` exactly once."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free space
    spaces: list[int] = []

    def put(pattern: tuple[int, ...], count: int) -> None:
        free = length - sum(pattern)
        if count and free not in packs:
            packs[free] = []
            insort(spaces, free)
        if count:
            packs[free].append((pattern, count))

    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left and spaces and spaces[-1] >= size:
            free = spaces[-1]
            pattern, count = packs[free].pop()
            if not packs[free]:
                del packs[free]
                spaces.pop(bisect_left(spaces, free))
            # As many of this length as fit evenly, so that few patterns arise.
            each = min(free // size, max(1, left // count))
            used = min(count, left // each)
            put(pattern, count - used)
            put(pattern + (size,) * each, used)
            left -= used * each
        each = length // size
        put((size,) * each, left // each)
        put((size,) * (left % each), int(left % each > 0))
    return [entry for free in sorted(packs) for entry in packs[free]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset): which ranks sit where."""
    slots, taken, sequence = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for size in pattern:
            rank = taken.get(size, 0)
            slots.append((size, rank, rank + count, sequence, offset))
            taken[size] = rank + count
            offset += size
        sequence += count
    return slots


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, with a length spread over many groups."""
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.withColumn("place", F.row_number().over(within) - 1).join(counts, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before"))


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset (and ids).

    A null or empty text is its end id alone.  Repeated rows and null ids are
    packed like any other.  Offsets within a sequence run from 0 without gaps.
    """
    pieces = materialize(token_pieces(docs, tokenizer, length, with_ids=with_ids), "pieces")
    # At most ``length`` rows.
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(packing_patterns(histogram, length)),
        "size long, first_rank long, end_rank long, first_sequence long, offset long")
    # The sequence length bounds the number of patterns, so the slots are a small table.
    placed = _ranked(pieces).join(
        F.broadcast(slots), F.expr("length = size and rank >= first_rank and rank < end_rank"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                         "offset", *["ids"] * with_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from pieces packed with their ids: little-endian 32-bit, unpadded."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda piece: piece["ids"])
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda whole, piece: F.concat(whole, piece)).alias("ids"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
