"""Personal data against plain Python patterns, and the classifier on held-out spans."""

import hashlib
import random
import re
import uuid

from pyspark.sql import functions as F

from recordsmith.llm import pii
from recordsmith.llm.columns import running_sums

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        twice = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(twice)) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def expected(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m.group())]


def made_up_texts():
    """Invented personal data, whole and broken, and random strings of its characters."""
    rng = random.Random(6)
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1112", "41111111111111110000"]
    texts = [None, "", "\U0001F600 é a.b@c.d_e@f.g x@y @z.z a@b@c.d", "1.2.3.4.5.6.7.8 300.1.1.1 0001.02.3.255 1.2.3",
             "+1 (555) 000-1234, +12, +1234567890123456, ++49 30 1234567-", *cards, " ".join(cards), "1" * 5000, "a" * 5000 + "@b.c",
             " ".join(f"u{i}@x.example" for i in range(2500))]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
              for alphabet in ("ab@.-_ ", "012.", "04 -", "+12 ()-.", "a1@.+ -") for _ in range(300)]
    return texts


def test_exact_kinds_match_plain_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a@b.c", 1)],
                                 "doc_id long, text string, spans int")
    rows = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "secret"]
            for r in pii.find_personal_data(docs).collect()}
    assert rows.pop(None) == ["email:0:5"]
    for i, text in enumerate(texts):
        assert rows[i] == expected(text), text


def test_classifier_takes_secrets_and_leaves_product_names(spark):
    # Invented access tokens and product numbers; the kinds are known here, but not to the classifier.
    rng = random.Random(2)
    secret = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    texts = [(i, f'set the token = "{secret()}" here' if i % 2 else f"take the model-number-{rng.randrange(99)} now")
             for i in range(400)]
    found = pii.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sum((len(r.spans) == 1) == bool(r.doc_id % 2) for r in found) >= 396


def test_secrets_are_found_among_many_exact_spans(spark):
    # Invented addresses, numbers, tokens, passwords and keys; every kind of secret must be found, alone and mixed.
    rng = random.Random(4)
    digest = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    exact = [f"write to u{i}@x.example or 10.0.0.{i % 250} or +1 555 000 {1000 + i} now" for i in range(300)]
    tokens = [f'set token = "{digest()}" here' for _ in range(60)]
    others = [f"the password={digest()[:18]} here" for _ in range(60)]
    others += ["then AKIA" + "".join(rng.choice("ABCDEFGHJKLMNPQR2345") for _ in range(14)) + "7Q ends" for _ in range(60)]
    for secrets in (tokens, tokens + others):
        docs = spark.createDataFrame(list(enumerate(secrets + exact)), "doc_id long, text string")
        found = {r.doc_id: [s.kind for s in r.spans] for r in pii.find_personal_data(docs).collect()}
        assert [found[i] for i in range(len(secrets))] == [["secret"]] * len(secrets)
        assert all(found[i] == ["email", "ip", "phone"] for i in range(len(secrets), len(found)))


def test_other_identifiers_are_no_secrets(spark):
    # Invented commit hashes, row ids and access tokens, alone and mixed.
    rng = random.Random(9)
    digest = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    hashes = [f"fixed in commit {digest()} last week" for _ in range(300)]
    uuids = [f"row {uuid.UUID(int=rng.getrandbits(128))} was read" for _ in range(300)]
    bare = [f"see {digest()} for more" for _ in range(100)]
    tokens = [f'set token = "{digest()}" here' for _ in range(60)] + [f"the password={digest()[:18]} here" for _ in range(60)]
    for others, secrets in ((hashes, []), (uuids, []), (bare, []), (hashes + uuids + bare, []), (hashes[:100] + uuids[:100], tokens[:60]),
                            (hashes + uuids + bare, tokens)):
        docs = spark.createDataFrame(list(enumerate(secrets + others)), "doc_id long, text string")
        found = {r.doc_id for r in pii.find_personal_data(docs).collect() if r.spans}
        assert len(found.intersection(range(len(secrets)))) >= 0.95 * len(secrets)
        assert len(found) - len(secrets) <= 0.05 * len(others)


def test_reliable_labelers_are_told_from_noise():
    rng = random.Random(1)
    votes = {}
    for _ in range(5000):
        true = rng.random() < .4
        bits = sum((rng.random() < (good if true else 1 - good)) << k for k, good in enumerate((.95, .9, .85, .8, .5)))
        votes[bits, False] = votes.get((bits, False), 0) + 1
    _, rates = pii.reliabilities(votes)
    for (yes, no), good in zip(rates, (.95, .9, .85, .8, .5)):
        assert abs(yes - good) < .06 and abs(no - (1 - good)) < .06


def test_no_documents(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_running_sums(spark):
    rows = spark.createDataFrame([([],), ([3],), (list(range(2500)),)], "n array<int>").select(running_sums(F.col("n"))).collect()
    assert [r[0] for r in rows] == [[], [3], [sum(range(i + 1)) for i in range(2500)]]
