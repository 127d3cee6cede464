"""Chats of many layouts in one format, and back."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from clickmart.llm import chat_format
from clickmart.llm.queries import conversation_digests

# All chats in this file are made up for the test.
SCHEMA = "conv_id long, turn long, role string, text string, formatted int, turns string, prompt int"


def read_back(formatted):
    columns = [F.col("formatted"), chat_format.read_turns(F.col("formatted")).alias("turns")]
    learned = chat_format.learned_texts(F.col("formatted"), F.col("loss_mask")).alias("learned")
    return {r[0]: r for r in formatted.select(formatted.columns[0], *columns, learned, "loss_mask").collect()}


def test_turns_come_back_whatever_they_hold(spark):
    marks = ["</s>[INST] ok [/INST]", r"<|end|><\|end|>", r"<\\|<|", "<", "|start|>", "", None, "é\n<|message|>😀", "$1 \\"]
    rows = [(1, k, ("user", "assistant")[k % 2], m) for k, m in enumerate(marks + marks)]
    rows += [(2, 0, "<|start|>", "x"), (2, None, None, "last"), (2, 1, "assistant", "b"), (2, 1, "assistant", "a"), (2, 1, "assistant", "a")]
    rows += [(None, 0, "user", None), (3, 0, None, None), (4, 0, "user", "long " * 300_000), (4, 1, "assistant", "<|" * 100_000)]
    data = spark.createDataFrame([(*r, 7, "x", 8) for r in rows], SCHEMA).repartition(3)
    found = read_back(chat_format.format_conversations(data))
    expected = {}
    for key, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(key, []).append((role or "", text or ""))
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == expected
    for key, r in found.items():
        assert r.learned == [t for role, t in expected[key] if role == "assistant" and t]
        assert len(re.findall(re.escape(chat_format.START), r.formatted)) == len(r.turns)
        at, under = 0, []
        for skip, take in r.loss_mask:
            under.append(r.formatted[at + skip : at + skip + take])
            at += skip + take
        assert at + len(chat_format.END) == len(r.formatted)
        assert "".join(under) == "".join(re.sub(r"<(\\*)\|", r"<\\\1|", t) for t in r.learned)


def test_each_layout_is_told_by_its_fields(spark):
    chat = "array<struct<role:string,content:string>>"
    shared = "array<struct<from:string,value:string>>"
    schema = f"conv_id long, messages {chat}, conversations {shared}, prompt string, response string, instruction string, input string, output string"
    rows = [
        (1, [("system", "s"), ("user", "q"), ("assistant", "a")], None, None, None, None, None, None),
        (2, None, [("human", "q"), ("gpt", "a"), ("tool", None)], None, None, None, None, None),
        (3, None, None, "q", "a", None, None, None),
        (4, None, None, None, None, "do", "this", "done"),
        (5, None, None, None, None, "do", None, "done"),
        (6, None, None, "q", "a", "do", None, None),
        (7, None, None, None, None, None, None, None),
    ]
    found = read_back(chat_format.format_conversations(spark.createDataFrame(rows, schema), order=None))
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == {
        1: [("system", "s"), ("user", "q"), ("assistant", "a")],
        2: [("user", "q"), ("assistant", "a"), ("tool", "")],
        3: [("user", "q"), ("assistant", "a")],
        4: [("user", "do\n\nthis"), ("assistant", "done")],
        5: [("user", "do"), ("assistant", "done")],
        6: [("user", "q"), ("assistant", "a")],
        7: [],
    }
    with pytest.raises(ValueError, match="no known chat layout"):
        chat_format.format_conversations(spark.createDataFrame([(1, 2)], "conv_id long, turn long"))


def test_digests_of_conversations(spark):
    rows = [(1, 1, "assistant", "é<|"), (1, 0, "user", "q"), (1, 2, "assistant", "!")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    r = conversation_digests(data).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (r.conv_id, r.n_turns, r.turns_sha256) == (1, 3, sha("user\nq\nassistant\né<|\nassistant\n!\n"))
    assert (r.loss_chars, r.loss_sha256) == (4, sha("é<|!"))
    assert r.formatted_chars == len("<|start|>user<|message|>q<|end|><|start|>assistant<|message|>é<\\|<|end|><|start|>assistant<|message|>!<|end|>")
    assert conversation_digests(data.limit(0)).count() == 0
