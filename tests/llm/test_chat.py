"""Roles recovered from made-up transcripts, on held-out ones."""

import random

from pyspark.sql import functions as F

from recordsmith.llm import chat

STYLES = [{"system": "System: ", "user": "User: ", "assistant": "Assistant: "}, {"system": "[system] ", "user": "Q: ", "assistant": "A: "},
          {"system": "### Instructions: ", "user": "**Human:** ", "assistant": "**AI:** "}]


def transcript(rng):
    """An invented chat; a fifth of its speaker markers are missing."""
    style, turns, lines = rng.choice(STYLES), [], []
    roles = ["system"] * (rng.random() < .3) + ["user", "assistant"] * rng.randrange(1, 5)
    for role in roles:
        words = lambda n: " ".join(rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(n)).capitalize()
        text = [words(9) + "?"] if role == "user" else [words(25) + "." for _ in range(rng.randrange(1, 4))]
        mark = style[role] if rng.random() < .8 else ""
        lines += [mark + text[0], *text[1:]]
        turns.append((role, "\n".join(text)))
    return "\n".join(lines), turns


def test_roles_on_held_out_transcripts(spark):
    rng = random.Random(9)
    rows = [transcript(rng) for _ in range(600)]
    labelled = spark.createDataFrame([(text, [(r, t.count("\n") + 1) for r, t in turns], 0) for text, turns in rows[:300]],
                                     "text string, turns array<struct<role:string,n_lines:int>>, event int")
    parser = chat.Parser(chat.fit(labelled))
    right = total = 0
    for text, turns in rows[300:]:
        found = [(t["role"], t["text"]) for t in parser.turns(text)]
        right += sum(a == b for a, b in zip(found, turns))
        total += len(turns)
    assert right / total > .95


def test_odd_transcripts_and_rendering(spark):
    shown = ("User: hi\n\nAssistant: Hello\nand welcome", [("user", 2), ("assistant", 2)])
    labelled = spark.createDataFrame([shown] * 5 + [(None, None), ("x", [("other", 1)])],
                                     "text string, turns array<struct<role:string,n_lines:int>>")
    model = chat.fit(labelled)
    rows = spark.createDataFrame([(1, "User: one\n\nAssistant: two\nand more"), (2, None), (3, " \n"), (4, "word " * 50_000)],
                                 "id long, text string")
    found = {r.id: r.out for r in rows.select("id", chat.render(chat.parse(F.col("text"), model)).alias("out")).collect()}
    assert found[1] == "<|user|>\none\n<|end|>\n<|assistant|>\ntwo\nand more\n<|end|>\n"
    assert found[2] == found[3] == "" and found[4].count("word") == 50_000
