"""Quality rules as a ledger: every rule is evaluated once, its failure kept as a bit.

``ledger`` reads each text once and stores measurements and the failure bits.
Policies are named sets of rules; applying another one, or asking what each of
its rules costs (``ablations``), reads only the bits.  All of it is Spark column
work.

Null and empty texts have no words and zero measurements, so they fail
``few_words``.  Rows are treated one by one: repeated rows and null ids stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordsmith.llm.columns import SPACE, let, words_of
from recordsmith.llm.text import read_table
from recordsmith.session import materialize

WINDOW = 5

# Rule name -> SQL over the measurements that is true when a text fails.  A
# rule's place is its bit: add new rules at the end, never reuse a place.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "shouting": "100 * n_upper > 40 * n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2024-1": ("few_words", "repeated_words", "symbols", "repeated_lines"),
    "2024-2": tuple(RULES),
}
CURRENT = "2024-2"


def mask(policy: str) -> int:
    return sum(1 << place for place, rule in enumerate(RULES) if rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Words inside a 5-word window that the text holds twice or more."""
    def covered(windows: Column) -> Column:
        def in_order(ranked: Column) -> Column:
            twin = lambda entry, at: F.coalesce(F.get(ranked, at)["hash"] == entry["hash"], F.lit(False))
            places = F.transform(F.filter(ranked, lambda x, i: twin(x, i - 1) | twin(x, i + 1)), lambda x: x["at"])
            start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
            step = lambda sofar, at: F.struct(
                at.alias("last"), (sofar["total"] + F.least(F.lit(WINDOW), at - sofar["last"])).alias("total"))
            return F.aggregate(F.sort_array(places), start, step, lambda sofar: sofar["total"])

        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(ranked, in_order))

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(hashes, covered))


def measurements(text: Column) -> Column:
    """Struct of counts (long) that the rules judge."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    return let(F.struct(words_of(text).alias("words"), lines.alias("lines")), lambda v: F.struct(*[
        value.cast("long").alias(name) for name, value in {
            "n_words": F.size(v["words"]),
            "word_chars": F.length(F.array_join(v["words"], "")),
            "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(v["lines"]) - F.size(F.array_distinct(v["lines"])),
            "n_repeat_words": _repeated_words(v["words"]),
            "n_lines": F.size(v["lines"]),
            "n_letters": F.regexp_count(whole, F.lit(r"\p{L}")),
            "n_upper": F.regexp_count(whole, F.lit(r"\p{Lu}")),
        }.items()]))


# The failures as bits, over the measurements.
_BITS = " | ".join(f"(case when {test} then {1 << place}L else 0L end)" for place, test in enumerate(RULES.values()))


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures``, one bit per rule."""
    return (docs.select("doc_id", measurements(F.col("text")).alias("measured"))
            .select("doc_id", "measured.*").withColumn("failures", F.expr(_BITS)))


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row has none of the policy's rules among its failures."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those only it rejects."""
    chosen = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    counts = rows.groupBy(chosen.alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << p).cast("long").alias("bit"))
                      for p, r in enumerate(RULES) if r in POLICIES[policy]])
    return (counts.select("bits", "count", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.expr("if(bits & r.bit <> 0, count, 0)")).alias("failed"),
                 F.sum(F.expr("if(bits = r.bit, count, 0)")).alias("only_this")))


def keep_good(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    measured = docs.select(row.alias("row"), measurements(F.col("text")).alias("measured"))
    return measured.select("row", "measured.*").withColumn("failures", F.expr(_BITS)).where(passes(policy)).select("row.*")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, whether it fails the base rules, and whether it is kept."""
    return materialize(ledger(read_table(spark, folder, "documents")), "quality-ledger").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes().alias("kept"), "failures")
