"""A store of token ids: concatenated id arrays with Elias-Fano coded document ends.

A stored row is a *segment*: the ids of consecutive documents, end to end, as
little-endian integers of two or four bytes, and the places where documents
end.  Ends only grow, so each is split: the low bits are packed side by side,
the high bits become a bit vector with a one per document.  That takes about
two bits per document more than the low bits alone.  ``Ends.select`` finds one
end through sampled ones, without decoding the others.  Spark writes the
segments as Parquet, so a store can lie anywhere Spark can write, and a failed
task leaves nothing behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordsmith.llm.text import NO_ID, read_table
from recordsmith.llm.tokens import Encoder, definition, tokenizer_path
from recordsmith.session import new_step_path

SEGMENT_TOKENS = 2_000_000
END_ID = 2
_SAMPLE = 64

_SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("id_bytes", pa.int32()), ("ids", pa.binary()),
                      ("low_width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
_SEGMENT_SQL = ("part int, segment long, n_tokens long, doc_ids array<long>, id_bytes int, ids binary, "
                "low_width int, low binary, high binary, samples binary")


class Ends:
    """Elias-Fano coded non-decreasing numbers."""

    def __init__(self, count: int, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_width = count, low_width
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @staticmethod
    def encode(values: np.ndarray) -> dict:
        """Columns of a segment for ``values`` (at least one)."""
        width = max(0, int(values[-1]) // len(values)).bit_length()
        bits = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return {"low_width": width, "low": np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                "high": np.packbits(high, bitorder="little").tobytes(),
                "samples": ones[::_SAMPLE].astype("<u4").tobytes()}

    def _lows(self, first: int, last: int) -> np.ndarray:
        start, stop = first * self.low_width, last * self.low_width
        bits = np.unpackbits(self.low[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start]
        return bits.reshape(last - first, self.low_width) @ (1 << np.arange(self.low_width, dtype=np.int64))

    def select(self, index: int) -> int:
        """The number at ``index``, read from the sample before it on."""
        at, left = int(self.samples[index // _SAMPLE]), index % _SAMPLE
        byte = at // 8
        skipped = int(np.unpackbits(self.high[byte:byte + 1], bitorder="little")[:at % 8].sum())
        left += skipped
        while left >= (ones := int(self.high[byte]).bit_count()):
            left -= ones
            byte += 1
        one = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left]
        return int((byte * 8 + int(one) - index) << self.low_width | int(self._lows(index, index + 1)[0]))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return (ones - np.arange(self.count)) << self.low_width | self._lows(0, self.count)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every text, each closed by ``end_id``, to ``path`` in ascending doc_id order.

    Segments are ordered by (part, segment).  A null or empty text is its end id
    alone.  Null ids come last; rows that repeat an id follow each other, by text.
    """
    source = definition(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(source)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, pieces, held = [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // width
            row = {"part": part, "segment": number, "n_tokens": held, "doc_ids": doc_ids, "id_bytes": width,
                   "ids": b"".join(pieces)} | Ends.encode(np.cumsum(lengths))
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(text.as_py() for text in batch.column(1))):
                ids = np.frombuffer(ids + end_id.to_bytes(4, "little"), "<u4")
                doc_ids.append(None if doc_id == NO_ID else doc_id)
                pieces.append(ids.astype(f"<u{width}").tobytes())
                held += len(ids)
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, pieces, held, number = [], [], 0, number + 1
        if pieces:
            yield segment()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(segments, _SEGMENT_SQL).write.mode("errorifexists").parquet(path))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, and its ids if asked for.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    schema = "part int, segment long, doc_id long, within long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = Ends(len(row["doc_ids"]), row["low_width"], row["low"], row["high"], row["samples"]).all()
                starts = np.r_[0, ends[:-1]]
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                whole = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                count = len(whole)
                columns = [pa.array([row["part"]] * count, pa.int32()), pa.array([row["segment"]] * count, pa.int64()),
                           pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts),
                           pa.array(map(zlib.crc32, whole), pa.int64())] + [pa.array(whole, pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    stored = spark.read.parquet(path)
    # One total per task that wrote, then a running sum within each of those.
    sizes = stored.select("part", "segment", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.withColumn("segment_start", before(Window.partitionBy("part").orderBy("segment"))).join(
        parts, "part").select("part", "segment", (F.col("part_start") + F.col("segment_start")).alias("first"))
    return stored.mapInArrow(documents, schema).join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of every document and return where each lies, read back from the files."""
    path = new_step_path(spark, "token-store")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_tokens(spark, path)
