"""Cheapest repair of damaged conversations, turn by turn.

A sound conversation is empty, or is an optional system message followed by
pairs of a user's and an assistant's turn. Edits have costs: keep a turn (0),
give it another role (1), delete it (2), insert an empty turn (5), and 5 more
for a cut-off turn that stays. Blank and repeated turns must go.

The least cost to finish from each state of the dialogue is a vector of four
numbers, and only few vectors occur once the smallest number is subtracted.
``Tables`` therefore holds, for every such vector and every block of four
turns, the vector before the block. A conversation is read backward, one lookup
a block; then it is read forward, each block is expanded again from the vector
after it, and the edits are chosen. Both passes stream over sorted rows, so a
conversation may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 4
WHITE_SPACE = " \t\n\u000b\f\r"

RETYPE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5

# States of a dialogue: nothing yet, after the system message, after a user's turn, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ALTERNATE = (USER, USER, ASSISTANT, USER)
"""The turn that may follow each state, apart from the first system message."""

# Symbols: the kind of role (system, user, assistant, other), plus 4 if cut off; 8 must be deleted.
OTHER, CUT_OFF, UNUSABLE, SYMBOLS = 3, 4, 8, 9
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

Costs = tuple[int, ...]


def options(symbol: int, state: int, after: Costs, before: list[int]) -> Iterator[tuple[str, int, int]]:
    """(edit, next state, least total cost) at one turn, in ASCII order; an insertion stays at the turn.

    ``after`` has the costs to finish behind the turn and ``before`` those in front of it.
    """
    turn = ALTERNATE[state]
    yield "D", state, DELETE_COST + after[state]
    yield "I", turn, INSERT_COST + before[turn]
    if symbol != UNUSABLE:
        kind, stays = symbol % CUT_OFF, CUT_OFF_COST * (symbol >= CUT_OFF)
        kept = SYSTEM if kind == 0 and state == START else turn if kind == turn - 1 else None
        if kept is not None:
            yield "K", kept, stays + after[kept]
        yield "R", turn, RETYPE_COST + stays + after[turn]


def costs_before(symbol: int, after: Costs) -> list[int]:
    """The least cost to finish from each state in front of a turn."""
    before = [DELETE_COST + c for c in after]
    for _ in range(3):  # insertions lead on to other states, three at most
        before = [min(before[s], *(cost for _, _, cost in options(symbol, s, after, before))) for s in range(4)]
    return before


class Tables:
    """All normalised cost vectors, and the transitions over single turns and over blocks."""

    def __init__(self) -> None:
        # At the end, an open dialogue still needs an answer, or a question and an answer.
        self.vectors: list[Costs] = [(0, 2 * INSERT_COST, INSERT_COST, 0)]
        index, steps = {self.vectors[0]: 0}, []
        for after in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                before = costs_before(symbol, after)
                vector = tuple(c - min(before) for c in before)
                if vector not in index:
                    index[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append(index[vector])
            steps.append(row)
        self.step = np.array(steps, np.int32)
        self.block = self.step
        for _ in range(BLOCK_TURNS - 1):  # the code of a block: its symbols as digits, the last turn first
            self.block = self.step[self.block].reshape(len(steps), -1)

    @lru_cache(maxsize=None)
    def edits(self, symbol: int, state: int, after: int) -> tuple[tuple[str, int], ...]:
        """The edits of least cost at one turn, the first in ASCII order, with the state after each."""
        costs = self.vectors[after]
        before, chosen = costs_before(symbol, costs), []
        while not chosen or chosen[-1][0] == "I":
            edit = next(o for o in options(symbol, state, costs, before) if o[2] == before[state])
            state = edit[1]
            chosen.append(edit[:2])
        return tuple(chosen)


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


EDITS = "conv_id long, step long, edit string, cost int, role string, text string, turn long, old_role string, fault string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired_sha256 string"
)


def _fields(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(","))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Returns conv_id, step (from 0), edit (K keep, R other role, D delete,
    I insert), its cost, role and text after it (null if deleted), and of the
    turn that it concerns turn, old_role and fault: blank (only white space),
    duplicate (role and text seen earlier in the conversation) or truncated (no
    sentence mark at its end); all null for an insertion. Of several cheapest
    repairs, the one whose edits come first in ASCII order is chosen.

    A role counts by its first letter: s, u or a. Turns are ordered by number,
    null first, then by role and text. Null roles and texts count as empty.
    Rows without a conv_id form a conversation. Other columns are not read. A
    conversation is one sorted stream of one task, which holds a block of it at
    a time.
    """
    conversation = Window.partitionBy("conv_id")
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    first = F.substring("role", 1, 1)
    kind = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(OTHER)
    rows = (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
        )
        .repartition("conv_id")
        .withColumn("at", F.row_number().over(conversation.orderBy("turn", "role", "text")))
        .withColumn("copies", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")))
        .withColumn(
            "fault",
            F.when(trimmed == "", "blank")
            .when(F.col("copies") > 1, "duplicate")
            .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
        .withColumn(
            "symbol",
            F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE)
            .when(F.col("fault") == "truncated", kind + CUT_OFF)
            .otherwise(kind),
        )
        .select("conv_id", "at", "turn", "role", "text", "fault", "symbol")
    )
    with_costs = [*rows.schema.fieldNames(), "block", "after"]

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each turn's block and the cost vector behind that block."""
        table, conv, block, length, code, after, vector = tables().block, None, 0, 0, 0, 0, 0
        begun = False
        for batch in batches:
            blocks, afters = [], []
            for conv_id, symbol in zip(batch["conv_id"].to_pylist(), batch["symbol"].to_pylist(), strict=True):
                if not begun or conv_id != conv:
                    begun, conv, block, length, code, after = True, conv_id, 0, 0, 0, 0
                elif length == BLOCK_TURNS:
                    after = int(table[after, code])
                    block, length, code = block + 1, 0, 0
                length, code = length + 1, code * SYMBOLS + symbol
                blocks.append(block)
                afters.append(after)
            columns = [*batch.columns, pa.array(blocks, pa.int64()), pa.array(afters, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, with_costs)

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand each block from the vector behind it and choose the edits."""
        known, schema = tables(), _fields(EDITS)
        block, state, step, done = [], START, 0, []

        def add(edit: str, cost: int, row: dict | None) -> None:
            nonlocal step
            gone, kept = edit == "D", edit == "K"
            done.append(
                {
                    "conv_id": block[0]["conv_id"],
                    "step": step,
                    "edit": edit,
                    "cost": cost,
                    "role": None if gone else row["role"] if kept else ROLE_NAMES[state],
                    "text": None if gone else row["text"] if row else "",
                    "turn": row and row["turn"],
                    "old_role": row and row["role"],
                    "fault": row and row["fault"],
                }
            )
            step += 1

        def trace() -> None:
            nonlocal state
            behind = [block[-1]["after"]]
            for row in block[:0:-1]:
                behind.append(int(known.step[behind[-1], row["symbol"]]))
            for row, after in zip(block, reversed(behind), strict=True):
                for edit, reached in known.edits(row["symbol"], state, after):
                    state = reached
                    own = {"K": 0, "R": RETYPE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
                    stays = CUT_OFF_COST if edit in "KR" and row["fault"] == "truncated" else 0
                    add(edit, own + stays, None if edit == "I" else row)

        def close() -> None:
            nonlocal state, step
            while state in (SYSTEM, USER):
                state = ALTERNATE[state]
                add("I", INSERT_COST, None)
            state, step = START, 0

        for batch in batches:
            for row in batch.to_pylist():
                if block and (row["conv_id"], row["block"]) != (block[0]["conv_id"], block[0]["block"]):
                    trace()
                    if row["conv_id"] != block[0]["conv_id"]:
                        close()
                    block = []
                block.append(row)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if block:
            trace()
            close()
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = "conv_id long, at int, turn long, role string, text string, fault string, symbol int, block long, after int"
    costs = rows.sortWithinPartitions("conv_id", F.desc("at")).mapInArrow(backward, schema)
    return costs.sortWithinPartitions("conv_id", "at").mapInArrow(forward, EDITS)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from the edits of ``repair_conversations``, which leaves them in order.

    Returns conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns with that fault), illegal
    (neighbours before the repair whose roles don't follow each other), cost,
    audit (the edits' letters) and repaired_sha256 (of ``role:text`` of each
    repaired turn, joined by line breaks).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, report = _fields(REPORT), [], None
        audit, text, last, turn, empty = [], hashlib.sha256(), None, None, True

        def close() -> None:
            done.append(report | {"audit": "".join(audit), "repaired_sha256": text.hexdigest()})

        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("conv_id", "edit", "cost", "role", "text", "turn", "old_role", "fault"))
            for conv_id, edit, cost, role, body, number, old_role, fault in zip(*columns, strict=True):
                if report is None or conv_id != report["conv_id"]:
                    if report is not None:
                        close()
                    report = {"conv_id": conv_id} | dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
                    audit, text, last, turn, empty = [], hashlib.sha256(), None, None, True
                audit.append(edit)
                report["cost"] += cost
                if edit != "D":
                    text.update(f"{'' if empty else chr(10)}{role}:{body}".encode())
                    empty = False
                if edit == "I":
                    continue
                if fault:
                    report[fault] += 1
                report["illegal"] += last is not None and last + old_role[:1] not in ("su", "ua", "au")
                last = old_role[:1]
                if number is not None:
                    report["gaps"] += 0 if turn is None else max(0, number - turn - 1)
                    turn = number
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if report is not None:
            close()
            yield pa.RecordBatch.from_pylist(done, schema)

    return edits.mapInArrow(digest, REPORT)
