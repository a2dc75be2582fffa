"""Arrow UDF that parses each captured page once into a typed struct.

The struct carries everything the extraction jobs need (grid rows and pager
links, action-table rows, page markers and the chosen licensee card), so each
page's HTML crosses into Python exactly once and can be dropped right after,
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType)

def _s(*fields):
    return StructType([StructField(n, t) for n, t in fields])


CELL_TYPE = _s(("text", StringType()), ("anchor_text", StringType()), ("href", StringType()))
PAGE_TYPE = _s(
    ("grid", _s(
        ("tr_count", IntegerType()),
        ("rows", ArrayType(_s(("row_pos", LongType()), ("cells", ArrayType(CELL_TYPE))))),
        ("links", ArrayType(_s(("href", StringType()), ("text", StringType())))),
        ("header", ArrayType(StringType())),
    )),
    ("action", _s(
        ("tbody_tr_count", IntegerType()),
        ("rows", ArrayType(_s(("row_idx", LongType()), ("name", StringType()), ("number", StringType())))),
    )),
    ("no_results", BooleanType()),
    ("next_enabled", BooleanType()),
    ("card_count", IntegerType()),
    ("card", _s(("pairs", ArrayType(_s(("label", StringType()), ("value", StringType())))))),
    ("error", StringType()),
)
_ARROW_TYPE = to_arrow_type(PAGE_TYPE)
# What a page holds takes far more memory as Python objects than in Arrow, so
# only so many pages are turned into objects at a time, however large a batch is.
PAGES_AT_ONCE = 64
# So many pages go back to Spark together; what was read from the rest of a batch need not wait in memory.
PAGES_SENT = 512


def _features(html: str | None, cells: bool = True) -> dict | None:
    """What a page holds; one that cannot be parsed holds nothing and says why, so that the others are still read."""
    from recordsmith.functions.html import page_features
    try:
        return page_features(html, cells)
    except Exception as error:
        return {"no_results": False, "next_enabled": False, "card_count": 0, "error": f"{type(error).__name__}: {error}"[:200]}


def read_rows(read: Callable, kind: pa.DataType, *columns: pa.Array) -> pa.Array:
    """``read(*row)`` of every row as an array of type ``kind``, with few results held as Python objects at a time."""
    parts = [pa.array([read(*row) for row in zip(*[c.slice(start, PAGES_AT_ONCE).to_pylist() for c in columns])], type=kind)
             for start in range(0, len(columns[0]), PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], type=kind)


def in_parts(read: Callable, *columns: pa.Array) -> Iterator[pa.Array]:
    """``read(*columns)`` of few pages at a time, so that memory does not grow with the batches that Spark sends."""
    for start in range(0, len(columns[0]), PAGES_SENT):
        yield read(*[column.slice(start, PAGES_SENT) for column in columns])


def _parse_batch(html: pa.Array, cells: bool = True) -> pa.Array:
    return read_rows(lambda page: _features(page, cells), _ARROW_TYPE, html)


def parse_page(html: Column, cells: bool = True) -> Column:
    """Column of page features (see :func:`recordsmith.functions.html.page_features`)."""
    @F.arrow_udf(PAGE_TYPE)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from in_parts(lambda part: _parse_batch(part, cells), pages)

    return parse(html)
