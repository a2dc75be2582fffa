"""Line dedup against plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from recordsmith.llm.lines import drop_repeated_lines, keep_bitmap, kept_lines


def expected(rows):
    owners = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    last = 1 << 63
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(last if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == (last if doc_id is None else doc_id)]
        found.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(found, key=str)


def made_up_documents():
    rng = random.Random(4)
    lines = [f"made up line number {i}" for i in range(60)] + ["short", "", " ", "exactly 10", "exactly 9", "äöüäöüäöüä", "äöüäöüäöü"]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(lines))
                       for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    texts = [t + "\na very common line of text\r" if i % 3 else t for i, t in enumerate(texts)]
    rows = [(500 - 2 * i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (None, texts[0]), (None, "\n")]
    return rows + [(500, texts[0]), (500, texts[0]), (500, "another text under this id\nexactly 10"),
                   (902, "\n".join(f"{i} of a long document" for i in range(5000)))]


@pytest.mark.parametrize("partitions", [3, 40])
def test_kept_lines_match_plain_python(spark, partitions):
    rows = made_up_documents()
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, hash int").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # so that common lines span several ranges
    try:
        found = drop_repeated_lines(docs, counts=True).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    digests = [(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in found]
    assert sorted(digests, key=str) == expected(rows)


def test_other_columns_stay(spark):
    rows = [(1, "one line of text\nown", "a", 20), (2, "own line\nONE line of text", "b", 25), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, n_chars long")
    found = drop_repeated_lines(docs)
    assert found.schema == docs.schema
    assert sorted(map(tuple, found.collect())) == [rows[0], (2, "own line", "b", 8), rows[2]]
    assert drop_repeated_lines(docs.where("doc_id > 9")).count() == 0


def test_bitmap_round_trip():
    lines = [str(i) for i in range(30)]
    assert kept_lines(keep_bitmap([0, 9, 16]), lines) == [x for x in lines if x not in ("0", "9", "16")]
    assert kept_lines(None, lines) == lines
