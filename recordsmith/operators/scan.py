"""Running (prefix) sums and maxima that stay parallel inside one large group.

A plain ``Window.partitionBy(group).orderBy(pos)`` sends a whole group to one
task.  One registry, run or history file may hold a large share of all rows,
so running values are computed in two levels instead:

1. rows are cut into blocks of ``block_size`` consecutive positions and each
   block is aggregated (a hash aggregate with map-side combine);
2. a window over the much smaller block table gives each block the running
   value of all blocks before it (the carry);
3. the carry is joined back and a window partitioned by block finishes the
   running value inside each block.

Both windows therefore see at most ``block_size`` rows or one row per block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


@dataclass(frozen=True)
class Running:
    """A running value: ``op`` ('sum' or 'max') of ``value`` over earlier rows.

    ``inclusive`` includes the current row; otherwise only strictly earlier rows.
    Sums over no rows are 0; maxima over no rows are null.
    """
    name: str
    value: Column
    op: str = "sum"
    inclusive: bool = True


def _agg(op: str, c: Column) -> Column:
    return F.sum(c) if op == "sum" else F.max(c)


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    return F.greatest(carry, local)


def prefix_scan(df: DataFrame, by: list, order: list, specs: list,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add each :class:`Running` column of ``specs`` to ``df``.

    ``by`` are the group columns; ``order`` the ordering columns, the last of
    which must be an integer position (for example ``page_no`` or
    ``line_no``).  Rows must be unique on ``by + order``.
    """
    pos = order[-1]
    outer = list(order[:-1])
    blk = "__blk"
    vals = {s.name: f"__v_{i}" for i, s in enumerate(specs)}
    base = df.withColumn(blk, F.floor(F.col(pos) / F.lit(block_size)))
    for s in specs:
        base = base.withColumn(vals[s.name], s.value)
    block_keys = by + outer + [blk]

    blocks = base.groupBy(*block_keys).agg(
        *[_agg(s.op, F.col(vals[s.name])).alias(vals[s.name]) for s in specs])
    before = Window.partitionBy(*by).orderBy(*outer, blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = blocks.select(*block_keys, *[
        _agg(s.op, F.col(vals[s.name])).over(before).alias(f"__c_{i}") for i, s in enumerate(specs)])

    joined = base.join(carries, on=block_keys, how="left")
    inside = Window.partitionBy(*block_keys).orderBy(pos)
    out = joined
    for i, s in enumerate(specs):
        frame = inside.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        local = _agg(s.op, F.col(vals[s.name])).over(frame)
        out = out.withColumn(s.name, _combine(s.op, F.col(f"__c_{i}"), local))
    return out.drop(blk, *vals.values(), *[f"__c_{i}" for i in range(len(specs))])
