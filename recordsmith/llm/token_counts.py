"""Token counts of parts of documents, from one encoding of the whole document.

Encoding sections apart would give other tokens at their edges.  So each document
is encoded once, and its tokens' character spans are joined with the spans of
its sections.  A token that lies across a boundary counts for the section that
holds most of its characters, and for the earlier one of equals.  Tokens that
touch no section count for section -1, so counts always add up to the whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from recordsmith.llm.text import read_table
from recordsmith.llm.tokens import PART, definition, tokenizer_path

_MOST_PARTS = 1_000_000

class _Spans:
    """Character spans of a text's tokens; a worker process remembers those of the parts between spaces."""
    _made: dict[str, _Spans] = {}

    def __new__(cls, definition: str) -> _Spans:
        if definition not in cls._made:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cls._made[definition] = super().__new__(cls)
            cls._made[definition].tokenizer, cls._made[definition].known = Tokenizer.from_str(definition), {}
        return cls._made[definition]

    def of(self, text: str) -> np.ndarray:
        first, *parts = PART.split(text)
        known = self.known
        if len(known) > _MOST_PARTS:
            known.clear()
        if new := list(set(parts).difference(known)):
            # One encoding for all of them; a token belongs to the part that it starts in.
            spans, starts = self._encode(" " + " ".join(new)), _starts(new)
            bounds = np.searchsorted(spans[:, 0], starts)
            spans = (spans - np.repeat(starts, np.diff(bounds, append=len(spans)))[:, None]).astype(np.int32).tobytes()
            ends = [*(bounds * 8).tolist(), len(spans)]
            known.update(zip(new, map(spans.__getitem__, map(slice, ends, ends[1:]))))
        pieces = list(map(known.__getitem__, parts))
        tokens = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 8
        spans = np.frombuffer(b"".join(pieces), np.int32).reshape(-1, 2)
        return np.concatenate([self._encode(first), spans + np.repeat(len(first) + _starts(parts), tokens)[:, None]])

    def _encode(self, text: str) -> np.ndarray:
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets if text else []
        return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


def _starts(parts: list[str]) -> np.ndarray:
    """Where each part starts, with the space before it, when all follow each other."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    return np.cumsum(lengths) - lengths


def allocate(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The section of each token span, or -1; sections are in order and do not overlap."""
    if not len(starts):
        return np.full(len(spans), -1)
    first = np.searchsorted(ends, spans[:, 0], "right")
    last = np.searchsorted(starts, spans[:, 1], "left") - 1
    chosen = np.where(first <= last, first, -1)
    for token in np.flatnonzero(first < last):
        sections = np.arange(first[token], last[token] + 1)
        held = np.minimum(ends[sections], spans[token, 1]) - np.maximum(starts[sections], spans[token, 0])
        chosen[token] = sections[np.argmax(held)]
    return chosen


def line_sections(text: Column) -> Column:
    """Sections of a text: its lines, each with the newline that ends it, as their lengths."""
    return F.transform(F.split(text, "\n"), lambda line: F.length(line) + 1)


def section_tokens(docs: DataFrame, lengths: Column, tokenizer: str) -> DataFrame:
    """(doc_id, section, start, length, n_tokens) for each section of each document.

    ``lengths`` cuts the column ``text`` into consecutive sections, given by
    their lengths in characters; one past the text's end is shortened.  A null
    text counts as empty.  A document without sections has no rows unless it
    has tokens.  Repeated rows and null ids are counted like any other.
    """
    source = definition(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Spans(source)
        for batch in batches:
            columns = [[], [], [], [], []]
            for doc_id, text, lengths in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ends = np.minimum(np.cumsum(np.array(lengths.as_py() or [], np.int64)), len(text))
                starts = np.r_[0, ends[:-1]] if len(ends) else ends
                counts = np.bincount(allocate(encoder.of(text), starts, ends) + 1, minlength=len(ends) + 1)
                sections = np.arange(-1 if counts[0] else 0, len(ends))
                for column, values in zip(columns, (
                        [doc_id] * len(sections), sections, np.r_[0, starts][sections + 1],
                        np.r_[0, ends - starts][sections + 1], counts[sections + 1])):
                    column.append(pa.array(values, pa.int64()))
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns],
                                                 ["doc_id", "section", "start", "length", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       lengths.alias("lengths")).mapInArrow(
        count, "doc_id long, section long, start long, length long, n_tokens long")


def line_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = read_table(spark, folder, "documents")
    return section_tokens(docs, line_sections(F.coalesce("text", F.lit(""))), tokenizer_path("byte_bpe_50k.json"))
