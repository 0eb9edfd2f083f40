from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from hitlens.llm.conversation_repair import repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string"


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and repaired text of a conversation, by trying all edits."""
    must_go = [not re.search("[^\x20\x09-\x0d]", text) or (role, text) in turns[:i] for i, (role, text) in enumerate(turns)]
    cut_off = [not re.search("[.!?][\x20\x09-\x0d]*\\Z", text) for _, text in turns]
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str, tuple]:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        names = {"u": "user", "a": "assistant"}
        for c in "ua":
            if c in follows[last] and inserted < 3:
                cost, edits, rest = best(i, c, inserted + 1)
                found.append((cost + 5, "I" + edits, (f"{names[c]}:", *rest)))
        if i < len(turns):
            role, text = turns[i]
            cost, edits, rest = best(i + 1, last, 0)
            found.append((cost + 2, "D" + edits, rest))
            for c in "" if must_go[i] else follows[last]:
                for letter, own, name in [("K", 0, role)] * (role[:1] == c) + [("R", 1, names.get(c))] * (c != "s"):
                    cost, edits, rest = best(i + 1, c, 0)
                    found.append((cost + own + 5 * cut_off[i], letter + edits, (f"{name}:{text}", *rest)))
        return min(found, default=(10**6, "", ()))

    cost, edits, rest = best(0, "", 0)
    return cost, edits, "\n".join(rest)


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    # Made-up turns, many of them damaged.
    rng = random.Random(3)
    talks = {}
    for conv in range(600):
        roles = ["system", "user", "assistant", "assistant", "user", "tool", ""]
        texts = ["Yes.", "No!", "Why? \n", "cut off", "", " \t\x0b", "a.b", "é.", "Ünd?", "𝐀."]
        talks[conv] = [(rng.choice(roles), rng.choice(texts) + rng.choice(["", "", str(rng.randint(0, 9)) + "."])) for _ in range(rng.randint(1, 11))]
    rows = [(conv, t, role, text) for conv, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    edits = repair_conversations(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as at", "2 as fault"))
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_report(edits).collect()}
    for conv, turns in talks.items():
        cost, audit, text = plain_repair(turns)
        assert got[conv] == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_odd_rows_have_defined_repairs(spark):
    # Made-up turns.
    rows = [
        (1, None, "user", "Hi."), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 7, None, "x"),
        (2, 0, None, None),
        (None, 9007199254740993, "user", "Alone?"),
        *((3, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(25_000)),
    ]
    edits = repair_conversations(spark.createDataFrame(rows, TURNS)).persist()
    out = {r.conv_id: r for r in repair_report(edits).collect()}
    one = out[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 2, 4, "KKDD")
    assert (out[2].blank, out[2].audit, out[2].repaired_sha256) == (1, "D", hashlib.sha256(b"").hexdigest())
    assert (out[None].cost, out[None].audit) == (2, "D")
    assert (out[3].cost, out[3].audit) == (0, "K" * 25_000)
    assert edits.where("conv_id is null").first().turn == 9007199254740993
    assert repair_report(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
