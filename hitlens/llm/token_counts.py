"""Counting the tokens of whole texts with a tokenizer's own library."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALL_CHARS = 1_000_000
"""Characters encoded in one call; bounds the ids held at a time."""

PIECE_CHARS = 50_000
"""Longer texts are split at the next safe boundary."""

WORD_START = "▁"
"""The mark that sentencepiece puts in place of a space."""


@lru_cache(maxsize=4)
def _encoder(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """The function that gives texts' token counts, and whether texts may be split at single spaces."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        # A space is written as a mark in front of the next word, and each text gets
        # one in front. So a text split at a space has the same tokens, if no token
        # goes on over the mark.
        words = all(WORD_START not in model.id_to_piece(i).lstrip(WORD_START) for i in range(model.get_piece_size()))
        dummy = model.encode("a", out_type=str)[0].startswith(WORD_START)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], words and dummy
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)], False


def safe_pieces(text: str, size: int) -> Iterator[str]:
    """Cut a text at single spaces between words, after ``size`` characters or more each."""
    boundary, at = re.compile(f"(?<![ {WORD_START}]) (?![ {WORD_START}])(?!$)"), 0
    while len(text) - at > size and (found := boundary.search(text, at + size)):
        yield text[at : found.start()]
        at = found.end()
    yield text[at:]


def count_batch(texts: list[str | None], path: str, piece: int = PIECE_CHARS, call: int = CALL_CHARS) -> list[int]:
    """Token counts of texts, encoded in calls of about ``call`` characters."""
    count, may_split = _encoder(path)
    totals, parts, owners, held = [0] * len(texts), [], [], 0

    def flush() -> None:
        for owner, n in zip(owners, count(parts), strict=True):
            totals[owner] += n
        parts.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for part in safe_pieces(text, piece) if text and may_split else [text or ""]:
            parts.append(part)
            owners.append(i)
            held += len(part)
            if held >= call:
                flush()
                held = 0
    flush()
    return totals


def token_count(text: Column | str, path: str) -> Column:
    """The number of tokens of a text column; 0 for null.

    ``path`` is a sentencepiece ``.model`` or a tokenizers ``.json`` file that
    every worker can open. No begin, end or other special tokens are added;
    nothing is truncated or padded. Only the counts leave the Python workers.
    """

    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        return pd.Series(count_batch(texts.tolist(), path), dtype="int64")

    return lengths(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    A null text counts as empty: no bytes and no tokens. Repeated rows and rows
    without an id are counted like others.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
