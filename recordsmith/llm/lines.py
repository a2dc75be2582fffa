"""Drop lines that an earlier document already holds.

Two lines are the same when they agree after ASCII white space is stripped at
both ends and ``A-Z`` are lower-cased.  Lines of ten characters or more that
occur in two documents or more stay only in the one with the smallest doc_id.

Line hashes are range-partitioned and sorted by (hash, document, position);
each task streams its range and notes who came first.  A very frequent line
spans several ranges: rows of a range's first hash wait until the first owners
of all ranges are known, which is one row per range.  What travels back to a
document is a compressed bitmap of the lines it keeps, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from recordsmith.llm.text import NO_ID, read_table
from recordsmith.session import materialize

LEAST_CHARACTERS = 10
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """What a line is compared by; none for one too short to be compared."""
    key = line.strip(_SPACE).lower()
    short = len(key) < LEAST_CHARACTERS or (
        len(key) < 4 * LEAST_CHARACTERS and len(key.decode("utf-8", "surrogatepass")) < LEAST_CHARACTERS)
    return None if short else key


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [[], [], [], [], []]
        for doc, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            for place, line in enumerate((text.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")):
                if key := line_key(line):
                    digest = xxhash.xxh3_128_digest(key)
                    for column, value in zip(rows, (int.from_bytes(digest[:8], "big", signed=True),
                                                    int.from_bytes(digest[8:], "big", signed=True), doc, version, place)):
                        column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows],
                                         ["hash", "more", "doc", "version", "place"])


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted range: rows whose line a smaller document holds.

    ``state`` is ``drop`` for those, ``open`` for rows of the range's first
    hash, whose first owner may lie in a range before, and ``last`` for one row
    that tells the ranges behind who owned the range's last hash first.
    """
    names = ["hash", "more", "doc", "version", "place", "owner", "state"]
    first = last = None  # (hash, more) of the range's first and current run
    owner = 0
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(5)]
        size = batch.num_rows
        if not size:
            continue
        new = np.r_[(columns[0][0], columns[1][0]) != last,
                    (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])]
        run = np.cumsum(new)
        owners = np.r_[owner, columns[2][new]][run]
        if first is None:
            first = columns[0][0], columns[1][0]
        opened = (columns[0] == first[0]) & (columns[1] == first[1])
        keep = opened | (owners < columns[2])
        state = np.where(opened, "open", "drop")[keep]
        last, owner = (columns[0][-1], columns[1][-1]), owners[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[keep]) for c in columns] + [pa.array(owners[keep]), pa.array(state, pa.string())], names)
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(v)]) for v in (*last, owner, 0, 0, owner)] + [pa.array(["last"])], names)


def keep_bitmap(dropped: list[int]) -> bytes:
    """One bit per line up to the last dropped one, set where the line stays; compressed."""
    keep = np.ones(-(-(max(dropped) + 1) // 8) * 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(bitmap: bytes | None, lines: list[str]) -> list[str]:
    """The lines whose bit is set, and those past the bitmap's end; all without a bitmap."""
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return [line for line, bit in zip(lines, keep) if bit] + lines[len(keep):]


@F.pandas_udf(StringType())
def _kept_text(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    return pd.Series([text if bitmap is None else "\n".join(kept_lines(bitmap, text.split("\n")))
                      for text, bitmap in zip(texts, bitmaps)], dtype=object)


# Marked so that Spark computes it once per text, however many columns use the result.
_kept_text = _kept_text.asNondeterministic()


def _identified(docs: DataFrame, *more: Column) -> DataFrame:
    """Documents by id and text hash: rows that repeat an id with another text share no bitmap."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(text).alias("version"), *(more or [text.alias("text")]))


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """(doc, version, n_dropped, bitmap) for the documents that lose a line."""
    order = "hash", "more", "doc", "place"
    found = _identified(docs).mapInArrow(_lines, "hash long, more long, doc long, version long, place long")
    later = materialize(
        found.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_later_lines, "hash long, more long, doc long, version long, place long, owner long, state string"),
        "later-lines")
    # Only first and last hashes of ranges: at most two rows per shuffle partition.
    owners = later.where("state <> 'drop'").groupBy("hash", "more").agg(F.min("owner").alias("first_owner"))
    waiting = later.where("state = 'open'").join(F.broadcast(owners), ["hash", "more"]).where("first_owner < doc")
    dropped = later.where("state = 'drop'").select("doc", "version", "place").unionByName(
        waiting.select("doc", "version", "place"))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, places), pa.int64()),
                 pa.array(map(keep_bitmap, places), pa.binary())], ["doc", "version", "n_dropped", "bitmap"])

    return (dropped.groupBy("doc", "version").agg(F.collect_set("place").alias("places"))
            .mapInArrow(bitmaps, "doc long, version long, n_dropped long, bitmap binary"))


def drop_repeated_lines(docs: DataFrame, counts: bool = False) -> DataFrame:
    """``docs`` with each text reduced to the lines it keeps, and ``n_chars`` (if there) brought up to date.

    A null text stays null.  A null doc_id counts as larger than all others.
    Rows that repeat a doc_id are one document: neither loses a line to the
    other.  With ``counts``, the result is (doc_id, text, n_lines, n_dropped).
    """
    rows = _identified(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # The bitmaps are the smaller side by far; hashing them spares a sort of all texts.
    joined = rows.join(keep_bitmaps(docs).hint("shuffle_hash"), ["doc", "version"], "left")
    text = F.when(F.col("bitmap").isNull(), F.col("row.text")).otherwise(_kept_text("row.text", "bitmap"))
    kept = joined.withColumn("kept", text)
    if counts:
        return kept.select("row.doc_id", F.col("kept").alias("text"),
                           F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long").alias("n_lines"),
                           F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("bitmap").isNull(), F.col("row.n_chars")).otherwise(F.length("kept"))
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c)
                         for c in docs.columns])


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many it loses to earlier documents, and a digest of the rest."""
    return drop_repeated_lines(read_table(spark, folder, "documents"), counts=True).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
