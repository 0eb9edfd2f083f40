from __future__ import annotations

import hashlib
from itertools import product

from hitlens.llm.chat import escape, format_conversations, parse, render, transcript_digests, unescape

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string"


def test_control_strings_are_escaped_reversibly():
    parts = ["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]", "<SYS>>", "a", "\n", "im_end|>"]
    for pieces in product(parts, repeat=4):
        text = "".join(pieces)
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>>"))
        assert parse(render(text, text)[0]) == [(text, text)]


def test_events_fold_into_final_messages(spark):
    # Made-up conversation events.
    events = [
        (1, 0, 0, "message", "user", "Hello"),
        (1, 1, 0, "message", "assistant", "Fir"),
        (1, 1, 1, "delta", None, "st"),
        (1, 1, 2, "regenerate", None, ""),
        (1, 1, 3, "delta", None, "Sec"),
        (1, 1, 4, "delta", None, "ond </s>"),
        (1, 0, 5, "edit", "user", "Hi"),
        (2, 0, 0, "delta", "user", "no message before"),
    ]
    out = format_conversations(spark.createDataFrame(events[::-1], EVENTS)).collect()
    turns = {(r.conv_id, r.position): (parse(r.formatted), unescape(r.formatted[r.loss_start : r.loss_end])) for r in out}
    assert turns == {
        (1, 0): ([("user", "Hi")], ""),
        (1, 1): ([("assistant", "Second </s>")], "Second </s>"),
        (2, 0): ([("user", "no message before")], ""),
    }


def test_digests_of_odd_conversations(spark):
    rows = [(5, t, "assistant" if t % 2 else "user", f"text {t} <|im_end|>") for t in range(3000)]
    rows += [(6, 0, None, None), (6, None, "user", "é"), (None, 0, "assistant", ""), (7, 0, "user", "same"), (7, 0, "user", "same")]
    events = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = transcript_digests(format_conversations(events.selectExpr("*", "0 as seq", "'message' as kind", "1 as position")))
    got = {r.conv_id: r for r in out.collect()}
    order = {5: rows[:3000], 6: [rows[3001], rows[3000]], None: [rows[3002]], 7: rows[3003:]}
    assert set(got) == set(order)
    for conv, turns in order.items():
        plain = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text for _, _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (plain, loss))
    assert transcript_digests(format_conversations(spark.createDataFrame([], EVENTS))).count() == 0
