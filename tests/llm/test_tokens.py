"""Packing and the token store against whole-text encodings, and exact round trips."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordsmith.llm import packing, token_store
from recordsmith.llm.tokens import Encoder, definition, tokenizer_path

# Invented texts with white space, marks and special-token strings in odd places.
TEXTS = [
    None, "", " ", "  two  spaces  ", "a b", " a", "a ", "x \n y\n z\n\n  q \t r", "it's we'll don't 's", "<|endoftext|> a<|endoftext|>",
    "Ünï çødé \U0001F600   nbsp em  \x1c x \x85y", "e ́ é İ", "1234 56.78 ,,, ... !!", "word " * 3000, "z" * 5000,
    "tab\ttab \t tab\r\nline \r\n x",
]


def whole(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_encode_like_the_whole_text(name):
    rng, encode = random.Random(5), whole(name)
    texts = TEXTS + ["".join(rng.choice(" \n\t ́ab.'s1é") for _ in range(rng.randrange(40))) for _ in range(3000)]
    # Letters that change case, join or fall apart when texts are normalised, in words of their own.
    texts += ["İstanbul ΑΣ ẞ ŉ ǆ ﬁn Kelvin e\u0301te\u0301", "don't DON'T. end's'", "a_b c__ (d) e-f.### g!?", "ab\ncd.\n\nEf \nG"]
    encoder = Encoder(definition(tokenizer_path(name)))
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encode(text), repr(text)


def test_packs_hold_every_piece_once(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS * 3)] + [(None, "no id"), (0, "id again"), (0, "id again")]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("length", F.lit("x"))
    path = tokenizer_path("byte_bpe_50k.json")
    packed = packing.pack(docs, path, with_ids=True).cache()
    encode = whole("byte_bpe_50k.json")
    expected = sorted(((r[0], encode(r[1]) + [0]) for r in rows), key=str)
    pieces, packs = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length and zlib.crc32(row.ids) == row.ids_crc32
        pieces[row.doc_id, row.doc_tokens].append((row.start, ids))
        packs[row.sequence_id].append((row.offset, row.length, row.ids))
    for pack in packs.values():
        ends = [0] + [offset + length for offset, length, _ in sorted(pack)]
        assert [offset for offset, _, _ in sorted(pack)] == ends[:-1] and ends[-1] <= 1024
    assert sum(len(i) for p in pieces.values() for _, i in p) == sum(len(i) for _, i in expected)
    for doc_id, ids in expected:
        assert all(piece == ids[start:start + len(piece)] for start, piece in pieces[doc_id, len(ids)]
                   if (doc_id, len(ids)) != (0, 1))
    assert sorted(packs) == list(range(len(packs)))
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert joined == {k: b"".join(i for _, _, i in sorted(v)) for k, v in packs.items()}


def test_patterns_use_each_length_exactly_and_pad_little():
    rng = random.Random(1)
    for histogram in ({}, {1024: 7}, {1: 5}, {10: 1000}, {700: 50, 300: 70, 20: 900},
                      {n: rng.randrange(1, 1600 - n) for n in range(1, 1025)}, {1000: 3, 30: 1}):
        used, patterns = defaultdict(int), packing.packing_patterns(histogram)
        for pattern, count in patterns:
            assert sum(pattern) <= 1024
            for size in pattern:
                used[size] += count
        assert used == histogram
        tokens = sum(k * v for k, v in histogram.items())
        if len(histogram) > 1000:
            assert sum(c for _, c in patterns) * 1024 < 1.005 * tokens


def test_ends_round_trip():
    rng = np.random.default_rng(2)
    for values in ([1], [0, 0, 0], [5, 5, 900_000], np.cumsum(rng.integers(0, 3000, 1000)), np.arange(1, 400)):
        values = np.array(values, np.int64)
        ends = token_store.Ends(len(values), **token_store.Ends.encode(values))
        assert ends.all().tolist() == values.tolist()
        assert [ends.select(i) for i in range(len(values))] == values.tolist()


def test_store_round_trip(spark, tmp_path):
    rows = [(40 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "b"), (3, "a a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1)).repartition(4)
    token_store.write_tokens(docs, str(tmp_path / "store"), tokenizer_path("word_bpe_49k.json"))
    encode = whole("word_bpe_49k.json")
    found = token_store.read_tokens(spark, str(tmp_path / "store"), with_ids=True).orderBy("start").collect()
    ids = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(ids, key=str) == sorted(((d, encode(t) + [2]) for d, t in rows), key=str)
    assert [d for d, _ in ids] == sorted((d for d, _ in rows if d is not None)) + [None]
    assert [r.start for r in found] == np.cumsum([0] + [len(i) for _, i in ids])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.n_tokens * 4 == len(r.ids) for r in found)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    token_store.write_tokens(none, os.path.join(tmp_path, "empty"), tokenizer_path("word_bpe_49k.json"))
    assert token_store.read_tokens(spark, os.path.join(tmp_path, "empty")).count() == 0
