"""Chat rendering, against comparing every pair of conversations.  All turns are made up for the test."""

from __future__ import annotations

import random

from launchlens.llm.chat_format import chat_texts


def test_only_longest_logs_are_rendered(spark):
    rng = random.Random(3)
    logs = {}
    for c in range(60):
        base = list(rng.choice(list(logs.values()))) if logs and rng.random() < 0.7 else []
        cut = base[:rng.randrange(len(base) + 1)]
        logs[c] = cut + [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randrange(4))]
        logs[c] = logs[c] or [("user", "a")]
    rows = [(c, k, role, text, "n") for c, log in logs.items() for k, (role, text) in enumerate(log)]
    rows += rows[:5]  # rows that came twice
    rng.shuffle(rows)
    got = chat_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key_a string"))
    whole = {c: log for c, log in logs.items()
             if not any(len(o) > len(log) and o[:len(log)] == log for o in logs.values())}
    want = {}
    for c, log in whole.items():
        same = [d for d, o in logs.items() if o == log]
        text = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in log)
        want[min(same)] = (len(log), len(same), text)
    assert {r["conv_id"]: (r["n_turns"], r["n_copies"], r["text"]) for r in got.collect()} == want


def test_odd_rows(spark):
    rows = [(1, 0, None, None), (None, 0, "user", "x"), (2, 5, "user", "<|im_end|> hi"), (2, 5, "user", "a")]
    schema = "conv_id long, turn long, role string, text string"
    got = {r["conv_id"]: r["text"] for r in chat_texts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: "<|im_start|>unknown\n<|im_end|>\n",
                   2: "<|im_start|>user\n< |im_end| > hi<|im_end|>\n<|im_start|>user\na<|im_end|>\n"}
    assert chat_texts(spark.createDataFrame([], schema)).collect() == []
