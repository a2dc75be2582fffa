"""Comparing names of persons that may be written differently or mistyped."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def _without_marks(text: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_normalize(text, form="NFD"), r"\p{Mn}+", "")


def name_form(name: Column) -> Column:
    """A name in the one form in which names are compared: ``'LÓN-Abt,  Ivo'`` is ``'ivo lon abt'``.

    What follows the first comma goes in front; case, accents and punctuation do not count.
    """
    comma = F.instr(name, ",")
    turned = F.when(comma > 0, F.concat(F.substring(name, comma + 1, F.length(name)), F.lit(" "),
                                        F.substring(name, F.lit(1), comma - 1))).otherwise(name)
    return F.trim(F.regexp_replace(_without_marks(F.lower(turned)), r"[^\p{L}\p{Nd}]+", " "))


def _with_openings(texts: DataFrame, name: str) -> DataFrame:
    """Each text beside the hash of itself and of every text that lacks one of its characters."""
    text = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return texts.select(name, F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))).alias("key"))


def one_edit_apart(texts: DataFrame, others: DataFrame) -> DataFrame:
    """(text, other, edits): which of ``others`` equal a text or become it by one added, removed or replaced character.

    Both tables have one string column, without nulls or empty strings; repeated
    rows count once.  Two texts one edit apart become equal when at most one
    character is left out of each, so they are joined on what is left.  A key
    therefore gathers only texts with at most one more character than itself,
    however many texts there are.
    """
    text = texts.toDF("text").distinct()
    other = others.toDF("other").distinct()
    equal = text.join(other, F.col("text") == F.col("other")).select("text", "other", F.lit(0).cast("long").alias("edits"))
    # The planner sizes the openings like the texts they are made from and would broadcast them, many times larger.
    near = (_with_openings(text, "text").join(_with_openings(other, "other").hint("merge"), "key")
            .where((F.col("text") != F.col("other")) & (F.levenshtein("text", "other", 1) == 1))
            .select("text", "other").distinct())
    return equal.unionByName(near.withColumn("edits", F.lit(1).cast("long")))
