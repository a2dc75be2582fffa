"""Quality measurements against plain Python, and the bit ledger's policies."""

import re
from collections import Counter

from pyspark.sql import functions as F

from recordsmith.llm import quality

# Invented texts, odd ones included.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x " * 400,
    "Some plain words of text that nobody wrote before, set in one line.\nAnd another line\nAnd another line\n\n",
    "#### **** $5 %% & | < > done " * 3, "SHOUTED WORDS ALL OVER THE PLACE AND NOTHING ELSE HERE",
    "tab\tseparated\x0bwords\x0cin\rone\nline é ü ß \x1c not\xa0space \U0001F600",
    " ".join(f"w{i % 37}" for i in range(90)), "one two three four five six one two three four five seven",
    "a line\n a line\na line \na line\n" * 2, " ".join(f"word{i}" for i in range(20000)),
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measurements_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words long")
    rows = quality.ledger(docs).withColumn("failed", ~quality.passes("base")).orderBy("doc_id").collect()
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed"
    assert [tuple(row[n] for n in names) for row in rows] == [expected(t) for t in TEXTS]


def test_policies_and_ablations_read_the_bits(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 4), (4, 5), (5, 16)], "doc_id long, failures long")
    assert [r.doc_id for r in rows.where(quality.passes("base")).collect()] == [1, 3, 5]
    found = {r.rule: (r.failed, r.only_this) for r in quality.ablations(rows, "2024-1").collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (0, 0), "symbols": (2, 1), "repeated_lines": (0, 0)}


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, t, 5, "a") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_words long, `odd.name` string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    passed = quality.ledger(docs).where(quality.passes()).select("doc_id")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in passed.collect()} == {7, 10, 14}
    assert quality.keep_good(docs.where(F.lit(False))).count() == 0
