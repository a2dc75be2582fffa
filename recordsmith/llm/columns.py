"""Column helpers for operators that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda word: word != "")


_RUN = 1000


def running_sums(numbers: Column) -> Column:
    """Sums of an array's first 1, 2, ... numbers, in runs so that long arrays stay cheap."""
    def sums(run: Column) -> Column:
        return F.aggregate(run, F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums")),
                           lambda sofar, n: F.struct((sofar["total"] + n).alias("total"),
                                                     F.array_append(sofar["sums"], sofar["total"] + n).alias("sums")))

    def joined(runs: Column) -> Column:
        before = sums(F.transform(runs, lambda run: run["total"]))["sums"]
        return let(before, lambda ends: F.flatten(F.transform(runs, lambda run, i: F.transform(
            run["sums"], lambda n: n + F.coalesce(F.get(ends, i - 1), F.lit(0))))))

    return let(numbers, lambda all_: F.when(F.size(all_) == 0, F.array().cast("array<int>")).otherwise(let(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _RUN).cast("int")),
                    lambda i: sums(F.slice(all_, i * _RUN + 1, F.lit(_RUN)))), joined)))
