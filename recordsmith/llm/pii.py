"""Personal data in texts: exact patterns, and a classifier trained by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow exact patterns
and always count, and so do keys of a known format.  For other identifying
strings (access tokens, passwords, identity numbers) no pattern is exact.
Several labelers vote on each candidate: by its shape, by gazetteers of words
in front of it, and by its context.  One of them votes against: a string that the
text calls a commit, a row or an order is an identifier, but no secret.  Expectation-maximisation estimates how
reliable each labeler is from how their votes on these candidates agree,
without labelled data; its verdicts then train the classifier that decides.
Exact matches take no part in this: they look unlike the rest, so that their
votes would say nothing about it.  Each text is read once; training reads only counts of vote
patterns, whose number the labelers bound.  All of it is Spark column work.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordsmith.llm.columns import let, running_sums
from recordsmith.llm.text import read_table
from recordsmith.session import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
# Each pattern finds what the plain one in its comment finds, from left to right, but never
# retries inside a run of characters that failed, and never backtracks into a repeat.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?={_LOCAL})(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Strings of letters and digits, or three groups of digits, that belong to none of the above.
    "secret": (rf"(?<![A-Za-z0-9._%+@/-])(?:(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{{12,}}+"
               rf"|[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?!{_LOCAL}*+@)(?![0-9-])"),
}
BASE = ("email", "ip", "card", "phone")
# A text without this cannot match.
_NEEDS = {"email": "@", "phone": "+"}
# Keys that their issuers mark with a fixed prefix.
_KEY_FORMATS = ("^(?:A[KS]IA[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}"
                "|AIza[A-Za-z0-9_-]{35}|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,})$")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Labeler -> SQL over a candidate c (kind, value, before).  A labeler's place is its bit.
LABELERS = {
    "exact pattern": f"c.kind <> 'secret' or c.value rlike '{_KEY_FORMATS}'",
    "random characters": "regexp_count(c.value, '[0-9][A-Za-z]|[A-Za-z][0-9]') >= 4",
    "gazetteer": r"lower(c.before) rlike '(token|key|secret|passw|pwd|auth|bearer|credential|ssn|passport|iban|account"
                 r"|card|phone|mobile|tel|mail|call|contact)[a-z]*[^a-z0-9]*$'",
    "assigned": r"""c.before rlike '[=:][ ]?[\"\']?$'""",
    "identifier": r"lower(c.before) rlike '(^|[^a-z])(commit|revision|version|build|release|row|record|entry|order|invoice|ticket|case"
                  r"|batch|job|file|document|page|object|image|item|article|product|model|part|node|request|message|checksum|hash"
                  r"|digest|sha1|sha256|md5|uuid|guid|id|number)s?[^a-z0-9]*$'",
}
_AGAINST = 1 << list(LABELERS).index("identifier")
# Assumed before any agreement is seen: how often a labeler votes for a true and for a false span.
_RATES = [(0.05, 0.5) if 1 << place == _AGAINST else (0.8, 0.2) for place in range(len(LABELERS))]
_EXACT = 1  # the first labeler's bit
_SHAPES = 4  # by share of digits
_ROUNDS = 50


def _luhn(value: Column) -> Column:
    digits = F.filter(F.split(F.reverse(value), ""), lambda c: c.rlike("[0-9]"))
    each = F.transform(digits, lambda c, i: (c.cast("int") * (1 + i % 2)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.regexp_count(value, F.lit("[0-9]")).between(8, 15)
    return F.lit(True)


def spans_of(text: Column, kind: str) -> Column:
    """Array of kind, start, end (in characters), value and the text before it, of one pattern's valid matches."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def placed(found: Column) -> Column:
        between = F.split(text, PATTERNS[kind])
        def with_ends(gaps: Column) -> Column:
            lengths = F.transform(found, lambda value, i: F.length(F.get(gaps, i)) + F.length(value))
            return let(running_sums(lengths), lambda ends: F.transform(found, lambda value, i: F.struct(
                F.lit(kind).alias("kind"), (F.get(ends, i) - F.length(value)).alias("start"),
                F.get(ends, i).alias("end"), value.alias("value"), F.right(F.get(gaps, i), F.lit(24)).alias("before"))))

        return F.when(F.size(found) == 0, none).otherwise(
            F.filter(let(between, with_ends), lambda span: _valid(kind, span["value"])))

    possible = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]")
    return F.when(possible, let(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), placed)).otherwise(none)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): every match of every pattern, with its votes as bits and its shape."""
    votes = " | ".join(f"(case when {test} then {1 << place} else 0 end)" for place, test in enumerate(LABELERS.values()))
    shape = f"cast(least({_SHAPES - 1}, floor({_SHAPES} * regexp_count(c.value, '[0-9]') / length(c.value))) as int)"
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = text.select("doc_id", F.concat(*[spans_of(F.col("text"), kind) for kind in PATTERNS]).alias("found"))
    return found.select("doc_id", F.expr(
        f"transform(found, c -> struct(c.kind, c.start, c.end, {votes} as votes, {shape} as shape))").alias("spans"))


def reliabilities(votes: dict[tuple[int, bool], int]) -> tuple[dict[int, float], list[tuple[float, float]]]:
    """Estimate by expectation-maximisation how often each labeler votes for true and for false spans.

    ``votes`` counts spans by (vote bits, known to be true); only the undecided
    ones are used.  Returns the probability that such a span is true, by its
    votes, and each labeler's two rates.  Where all have the same votes, there is
    no agreement to learn from, and two votes without one against make a span true.
    """
    places = range(len(LABELERS))
    undecided = {bits: count for (bits, known), count in votes.items() if not known}
    true = {bits: 0.9 if bits.bit_count() >= 2 and not bits & _AGAINST else 0.1 for bits in undecided}
    rates = _RATES
    if len(undecided) < 2:
        return true, rates
    # A weak belief that labelers are better than chance.  It grows with the number of spans, or
    # else one kind of true spans would be split off as false where no span is false.
    belief = max(1.0, 0.02 * sum(undecided.values()))
    for _ in range(_ROUNDS):
        sums = [1.0, 1.0]
        hits = [[yes * belief, no * belief] for yes, no in _RATES]
        for bits, count in undecided.items():
            for side, part in enumerate((true[bits], 1 - true[bits])):
                sums[side] += count * part
                for place in places:
                    hits[place][side] += count * part * (bits >> place & 1)
        rates = [(hit[0] / (sums[0] - 1 + belief), hit[1] / (sums[1] - 1 + belief)) for hit in hits]
        for bits in true:
            odds = log(sums[0] / sums[1])
            for place, (yes, no) in enumerate(rates):
                odds += log(yes / no) if bits >> place & 1 else log((1 - yes) / (1 - no))
            true[bits] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
    return true, rates


def train(found: DataFrame) -> str:
    """SQL over a span s that is true when the classifier takes it for personal data."""
    spans = found.select(F.explode("spans").alias("s")).select("s.votes", "s.shape").where(f"votes & {_EXACT} = 0")
    # At most 2 ** labelers * shapes rows.
    counts = {(r.votes, r.shape): r["count"] for r in spans.groupBy("votes", "shape").count().collect()}
    patterns: dict[tuple[int, bool], int] = {}
    for (votes, _), count in counts.items():
        patterns[votes, False] = patterns.get((votes, False), 0) + count
    true, _ = reliabilities(patterns)
    # Naive Bayes on what is left to decide, with the estimated truth as labels.
    features = [f"s.votes & {1 << place} <> 0" for place in range(len(LABELERS))] + [f"s.shape = {n}" for n in range(_SHAPES)]
    sums, hits = [1.0, 1.0], [[0.5, 0.5] for _ in features]
    for (votes, shape), count in counts.items():
        present = [votes >> place & 1 for place in range(len(LABELERS))] + [shape == n for n in range(_SHAPES)]
        for side, part in enumerate((true[votes], 1 - true[votes])):
            sums[side] += count * part
            for hit, value in zip(hits, present):
                hit[side] += count * part * value
    terms = [f"{log(sums[0] / sums[1])!r}D"]
    for test, (yes, no) in zip(features, hits):
        there, absent = log(yes / sums[0]) - log(no / sums[1]), log(1 - yes / sums[0]) - log(1 - no / sums[1])
        terms.append(f"(case when {test} then {there!r}D else {absent!r}D end)")
    return " + ".join(terms) + " > 0"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of ``docs``: kind, start and end of each span, by kind and start.

    A null or empty text has no spans.  Repeated rows and null ids stay.
    """
    found = materialize(candidates(docs), "pii")
    kept = F.expr(f"filter(spans, s -> s.votes & {_EXACT} <> 0 or {train(found)})")
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed("filter(spans, s -> s.kind <> 'secret')"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
