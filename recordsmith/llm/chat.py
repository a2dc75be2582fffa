"""Recover who speaks in plain-text transcripts, and render them in one chat format.

Transcripts mark speakers in many ways, or not at all.  A hidden Markov model
reads a transcript line by line.  Its states say which role speaks and whether
the line opens a turn; it sees each line's speaker marker, length, first and
last character and whether a blank line precedes it.  ``fit`` counts both over
labelled transcripts.  ``parse`` finds the likeliest roles (Viterbi), so that a
clear marker also settles the unmarked lines around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROLES = ("system", "user", "assistant")
# Speaker names in front of a colon or the like, in lower case.
SPEAKERS = {
    "system": ("system", "instructions", "instruction", "context", "sys"),
    "user": ("user", "human", "customer", "question", "q", "prompter", "me", "you"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "model", "agent", "response"),
}
_SPEAKER = {name: role for role, names in SPEAKERS.items() for name in names}
_MARKER = re.compile(r"\s*(?:[#*<\[|>-]+\s*)?([^\W\d_][\w' -]{0,24}?)\s*(?:[|\]>*]*\s*:\s*[*]*|[|\]>]+)\s*")
_STATES = [(role, opens) for role in ROLES for opens in (True, False)]
_TURNS = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))
_ARROW_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

Model = dict[tuple, float]


def _marker(line: str) -> tuple[str, int]:
    """The role a line's marker names (``other`` for unknown speakers), and where the text starts."""
    found = _MARKER.match(line)
    if not found:
        return "none", 0
    role = _SPEAKER.get(found[1].lower())
    return (role, found.end()) if role else ("other", 0)


def features(line: str, before: str | None) -> tuple:
    """What the model sees of a line; ``before`` is the line before it."""
    text = line.strip()
    shape = lambda c: "upper" if c.isupper() else "lower" if c.islower() else "digit" if c.isdigit() else c if c in "?!.:" else "mark"
    return (("marker", _marker(line)[0]), ("length", min(10, len(text).bit_length())),
            ("first", shape(text[0]) if text else ""), ("last", shape(text[-1]) if text else ""),
            ("blank before", before is not None and not before.strip()))


def _observations(lines: list[str]) -> Iterator[tuple]:
    return (features(line, before) for line, before in zip(lines, [None, *lines]))


def fit(transcripts: DataFrame) -> Model:
    """Count states and features over ``transcripts`` (text, turns).

    ``turns`` is an array of (role, n_lines), in order, covering the text's
    lines.  The counts, not the texts, reach the driver: their number depends
    on the features alone.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                states = [(t["role"], n == 0) for t in turns or [] for n in range(t["n_lines"]) if t["role"] in ROLES]
                lines, last = (text or "").split("\n"), None
                if len(states) != len(lines):
                    continue
                for state, seen_features in zip(states, _observations(lines)):
                    seen[repr(("next", last, state))] += 1
                    seen.update(repr((state, *feature)) for feature in seen_features)
                    last = state
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             ["event", "count"])

    rows = transcripts.select(F.col("text").cast("string"), F.expr(
        "transform(turns, t -> named_struct('role', t.role, 'n_lines', cast(t.n_lines as int)))").alias("turns"))
    counted = rows.mapInArrow(count, "event string, count long").groupBy("event").agg(F.sum("count").alias("count"))
    return {row["event"]: row["count"] for row in counted.collect()}


class Parser:
    """Viterbi decoding with a fitted model."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}
        total = lambda state: sum(model.get(repr((state, "blank before", b)), 0) for b in (True, False))
        self.totals = {state: total(state) for state in _STATES}
        self.steps = {}
        for last in (None, *_STATES):
            counts = {s: model.get(repr(("next", last, s)), 0) + 0.1 for s in _STATES if s[1] or last and last[0] == s[0]}
            self.steps[last] = {s: log(n / sum(counts.values())) for s, n in counts.items()}

    def _seen(self, observation: tuple) -> list[float]:
        if observation not in self.known:
            self.known[observation] = [sum(
                log((self.model.get(repr((state, *feature)), 0) + 0.1) / (self.totals[state] + 1.2)) for feature in observation)
                for state in _STATES]
        return self.known[observation]

    def states(self, lines: list[str]) -> list[tuple[str, bool]]:
        best, back = {None: 0.0}, []
        for observation in _observations(lines):
            seen, now, origin = self._seen(observation), {}, {}
            for state, fits in zip(_STATES, seen):
                score, last = max(((value + self.steps[last][state], last) for last, value in best.items()
                                   if state in self.steps[last]), key=lambda found: found[0], default=(None, None))
                if score is not None:
                    now[state], origin[state] = score + fits, last
            best = now
            back.append(origin)
        state, path = max(best, key=best.get), []
        for origin in reversed(back):
            path.append(state)
            state = origin[state]
        return path[::-1]

    def turns(self, text: str | None) -> list[dict]:
        """Role and text of each turn; a marker that names a role is not part of the text."""
        if not text or not text.strip():
            return []
        lines, turns = text.split("\n"), []
        for (role, opens), line in zip(self.states(lines), lines):
            if opens:
                marker, end = _marker(line)
                turns.append((role, [line[end:] if marker != "other" else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(found).strip()} for role, found in turns]


def parse(text: Column, model: Model) -> Column:
    """Array of (role, text), one entry per turn; empty for a null or blank transcript."""
    def turns(texts: pa.Array) -> pa.Array:
        parser = Parser(model)
        return pa.array([parser.turns(t.as_py()) for t in texts], _ARROW_TURNS)

    return F.arrow_udf(turns, _TURNS)(text.cast("string"))


def render(turns: Column) -> Column:
    """Turns in the canonical format: a role line, the text, an end line."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n<|end|>\n"))), "")
