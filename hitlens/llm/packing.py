"""Packing tokenized documents into training sequences of one length.

Documents are cut where they fill a whole sequence; what remains of each is
combined by minimum bin slack: for the largest piece left, a subset-sum program
over bit sets finds the lengths that fill its sequence closest to capacity. The
program sees only how many pieces there are of each length, so its work depends
on the sequence length, not on the number of documents. Spark then numbers the
pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.ranking import numbered
from hitlens.session import stored

PIECE_SCHEMA = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"
BLOCK_ROWS = 200_000
"""Pieces numbered in one task."""


class WordIds:
    """Token ids, as little-endian 32-bit bytes, by white-space-separated word.

    For a tokenizer that drops white space and never joins tokens over it, a
    text's ids are its words' ids in order. Words repeat, so most are looked up;
    new ones are encoded together. At ``most`` words it starts afresh, which
    bounds its memory.
    """

    LETTERS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]*)")  # no apostrophe: it may start a contraction

    def __init__(self, path: str, most: int = 1_200_000):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.known: dict[str, bytes] = {}
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: set[str]) -> None:
        """Encode new words: runs of letters in one call, cut after each word's last token."""
        known = self.known
        split = {w: m.groups() for w in words if (m := self.LETTERS.fullmatch(w))}
        runs = sorted({letters for letters, _ in split.values()}.difference(known))
        ids = self.encode(" ".join(runs))
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) == len(runs):
            data, at = ids.tobytes(), 0
            for word, cut in zip(runs, (4 * cuts).tolist(), strict=True):
                known[word], at = data[at:cut], cut
        else:  # a letter that becomes several characters in lower case may end a token early
            known.update((w, self.encode(w).tobytes()) for w in runs)
        for word, (letters, tail) in split.items():
            if tail:
                if tail not in known:
                    known[tail] = self.encode(tail).tobytes()
                known[word] = known[letters] + known[tail]
        for word in words.difference(known):
            known[word] = self.encode(word).tobytes()

    def of_texts(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self.learn(set().union(*split).difference(self.known))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table for each worker process, kept between tasks."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's tokens and its end mark, cut at multiples of ``capacity``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for pdf in batches:
            rows, ids, texts = [], pdf["doc_id"].tolist(), [t or "" for t in pdf["text"]]
            for at in range(0, len(texts), 128):
                for doc, data in zip(ids[at : at + 128], known.of_texts(texts[at : at + 128]), strict=True):
                    data += end
                    n = len(data) // 4
                    rows += [
                        (doc, s, min(capacity, n - s), zlib.crc32(data[4 * s : 4 * (s + capacity)]), n)
                        for s in range(0, n, capacity)
                    ]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECE_SCHEMA)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The largest length left, with the others that fill its window closest to ``capacity``.

    ``counts`` has the number of pieces by length, longest first. Bit i of
    ``sums`` tells whether chosen pieces can add up to i; the sums before each
    piece lead back from the best one to the pieces that make it.
    """
    first = next(iter(counts))
    room, sums, steps = capacity - first, 1, []
    for length, count in counts.items():
        if length > room or sums >> room:
            continue
        for _ in range(min(count - (length == first), room // length)):
            steps.append((length, sums))
            sums |= (sums << length) & ((2 << room) - 1)
            if sums >> room or sums == steps[-1][1]:
                break
    total, chosen = sums.bit_length() - 1, {first: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Windows as (pieces by length, times): each filling repeats while its lengths last."""
    left, plan = {n: c for n, c in sorted(counts.items(), reverse=True) if c}, []
    while left:
        chosen = fill_window(left, capacity)
        times = min(left[n] // c for n, c in chosen.items())
        plan.append((chosen, times))
        for n, c in chosen.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens.

    One row for each piece of a document: doc_id, start (the document's tokens
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens (the document's, with its end mark), sequence_id and offset in
    that sequence. A null or empty text is an end mark alone. Repeated rows and
    rows without an id are packed like others. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token_pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    keys, places, used, sequence = [], [], dict.fromkeys(counts, 0), 0
    for chosen, times in plan_windows(counts, capacity):
        offset = 0
        for length, each in chosen.items():
            keys.append((length << 48) + used[length])
            places.append((used[length], each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    starts = np.array(keys, np.int64)[order]
    plan = np.array(places, np.int64).reshape(-1, 4)[order]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            length, nth = pdf["length"].to_numpy(np.int64), pdf.pop("nth").to_numpy(np.int64)
            first, each, sequence, offset = plan[np.searchsorted(starts, (length << 48) + nth, "right") - 1].T
            turn, slot = np.divmod(nth - first, each)
            yield pdf.assign(sequence_id=sequence + turn, offset=offset + slot * length)

    blocks = sum(counts.values()) // BLOCK_ROWS + 1
    ranked = numbered(pieces, "length", ["doc_id", "start", "ids_crc32"], "nth", blocks)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    out = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.select(*columns, "nth").withColumn("length", F.col("length").cast("long")).mapInPandas(place, out)
