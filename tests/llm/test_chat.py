"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from rallylog.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_made_up_turns(spark):
    # Turns made up from pieces of the grammar's own marks.
    rng = random.Random(3)
    parts = ["<s>", "</s>", "<\\s>", "<\\\\/s>", "<br>", "<\\br>", "\\", "<", "/s>", "s>", "\n", "é🙂", "a", "assistant", ""]
    some = lambda n: "".join(rng.choice(parts) for _ in range(rng.randint(0, n)))
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", some(3)]), some(8), "x")
            for conv in range(200) for turn in range(rng.randint(1, 5))]
    found = {r.conv_id: r for r in chat.read_back(
        chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv in range(200):
        turns = [(role, text) for c, _, role, text, _ in rows if c == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert found[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(turns), len(learnt))
        assert found[conv].loss_sha256 == sha(learnt)


def test_only_conflicting_texts_are_escaped(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "plain <b>text</b> <br>", ""), (1, 1, "assistant", "x</s>y", "")]
    df = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    text = df.select(chat.formatted_text(F.col("segments"))).first()[0]
    assert text == "<s>user\nplain <b>text</b> <br></s><s>assistant\nx<\\/s>y</s>"


def test_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, 2, "user", "b", ""), (1, 2, "user", "b", ""), (1, 2, "user", "a", ""),
            (2, 0, "assistant", "long " * 20000, "")]
    found = {r.conv_id: r for r in chat.read_back(
        chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found[1].n_turns == 4 and found[1].loss_chars == 0
    assert found[1].turns_sha256 == sha("\n\nuser\na\nuser\nb\nuser\nb\n")
    assert found[2].loss_chars == 100000
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
