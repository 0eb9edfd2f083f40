"""Chat transcripts from conversation logs, with the text to learn marked.

A log is a series of events. ``message`` opens a message with its role and
text; ``delta`` adds streamed text to it; ``edit`` puts another text in its
place; ``regenerate`` drops its text, and what follows is the new answer. Each
partition holds whole conversations in order and is folded as a stream, one
message in memory at a time, so a conversation may have any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, HEADER_END, END = "<|im_start|>", "\n", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(START) + r"(.*?)" + HEADER_END + r"(.*?)" + re.escape(END), re.DOTALL)

FORMATTED_SCHEMA = "conv_id long, position long, formatted string, loss_start int, loss_end int"
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """Put a backslash into each control string of common chat templates, so that text can't act as one."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and where the text to learn begins and ends in it."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    body = escape(text)
    start = len(START) + len(name) + len(HEADER_END)
    end = start + len(body) if role == LEARNED_ROLE else start
    return f"{START}{name}{HEADER_END}{body}{END}", start, end


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted transcript."""
    newline = {"\\n": "\n", "\\\\": "\\"}
    return [
        (re.sub(r"\\[n\\]", lambda m: newline[m[0]], unescape(name)), unescape(body))
        for name, body in _TURN.findall(formatted)
    ]


def _no_missing(values: pd.Series) -> list:
    return [None if pd.isna(v) else v for v in values.tolist()]


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, position, formatted, loss_start, loss_end): every final message, in order.

    ``events`` has conv_id, turn, seq, kind, role and text. Events are folded in
    the order of turn and seq; equal ones in that of role and text. An event
    other than ``message`` changes the latest message of its turn, and opens one
    if there is none. The transcript of a conversation is its ``formatted``
    texts joined in order; the characters from loss_start to loss_end are to be
    learned. Null roles and texts count as empty; null turns come first; rows
    without a conv_id form a conversation. Repeated messages are repeated turns.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        message, place, position = None, None, 0
        for pdf in batches:
            done = []

            def close() -> None:
                role, parts = message
                done.append((place[0], position, *render(role, "".join(parts))))

            columns = (_no_missing(pdf[c]) for c in ("conv_id", "turn", "kind", "role", "text"))
            for conv_id, turn, kind, role, text in zip(*columns, strict=True):
                at, role, text = (conv_id, turn), role or "", text or ""
                if message is None or place != at or kind == "message":
                    if message is not None:
                        close()
                        position = position + 1 if place[0] == conv_id else 0
                    message, place = (role, [text]), at
                elif kind == "delta":
                    message[1].append(text)
                else:  # an edit's text, or the start of a new answer
                    message[1][:] = [text]
            yield pd.DataFrame(done, columns=["conv_id", "position", "formatted", "loss_start", "loss_end"]).astype(
                {"conv_id": "Int64"}
            )
        if message is not None:
            row = (place[0], position, *render(message[0], "".join(message[1])))
            yield pd.DataFrame([row], columns=["conv_id", "position", "formatted", "loss_start", "loss_end"]).astype(
                {"conv_id": "Int64"}
            )

    ordered = events.select(F.col("conv_id").cast("long"), "turn", "seq", "kind", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "seq", "role", "text").mapInPandas(fold, FORMATTED_SCHEMA)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its formatted messages.

    ``formatted`` comes from ``format_conversations``, which leaves each
    conversation's messages together and in order. Returns conv_id, n_turns,
    turns_sha256 (of role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (the text to learn) and formatted_chars.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, turns, loss = None, None, None
        counts = [0, 0, 0]

        def row() -> tuple:
            return conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for pdf in batches:
            done = []
            columns = (_no_missing(pdf[c]) for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, text, start, end in zip(*columns, strict=True):
                if turns is None or conv_id != conv:
                    if turns is not None:
                        done.append(row())
                    conv, turns, loss, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, body in parse(text):
                    turns.update(f"{role}\n{body}\n".encode())
                    counts[0] += 1
                learned = unescape(text[start:end])
                loss.update(learned.encode())
                counts[1] += len(learned)
                counts[2] += len(text)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if turns is not None:
            yield pd.DataFrame([row()], columns=names).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(digest, DIGEST_SCHEMA)
