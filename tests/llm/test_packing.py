from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from hitlens.llm.packing import WordIds, fill_window, pack, plan_windows

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_best(counts: dict[int, int], capacity: int) -> int:
    """The fullest window that holds the largest piece, by trying all sums."""
    first = max(counts)
    sums = {0}
    for length, count in counts.items():
        for _ in range(count - (length == first)):
            sums |= {s + length for s in sums if s + length <= capacity - first}
    return first + max(sums)


def test_windows_are_filled_as_well_as_possible():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 60): rng.randint(1, 4) for _ in range(rng.randint(1, 8))}
        ordered = dict(sorted(counts.items(), reverse=True))
        chosen = fill_window(ordered, 64)
        assert all(c <= counts[n] for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == plain_best(ordered, 64)
        total = defaultdict(int)
        for window, times in plan_windows(counts, 64):
            assert sum(n * c for n, c in window.items()) <= 64
            for n, c in window.items():
                total[n] += c * times
        assert total == counts


def test_word_by_word_ids_are_the_library_s(tokenizer):
    known = WordIds(tokenizer)
    # Made up to hold contractions, marks, digits, several scripts and special strings.
    texts = [
        "", " ", "\n", "It's John's, isn't it? l'été 'tis", "ABC abc! AbC!! x%%% | y,", "3.14 a1b2 10,000", "İstanbul ΟΔΟΣ ǅ ﬁ é é ́x",
        "<|endoftext|> a<|startoftext|>b", "tab\tnbsp thin end\r\nx\x0by", "日本語 テキスト。 한국어", "a_b __ _x_ don't.", "𝐀𝐛 ½ ²", "   wide   gaps   ",
    ]
    got = [np.frombuffer(b, "<u4").tolist() for b in known.of_texts(texts)]
    assert got == [known.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_token_lies_in_one_place(spark, tokenizer):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["red", "green", "blue"]) for _ in range(rng.randint(0, 120)))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "no id"), (7, rows[7][1])]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as length", "2 as nth", "3 as start")
    out = pack(docs, tokenizer, capacity=64).collect()
    library = WordIds(tokenizer).tokenizer
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, parts in pieces.items():
        expected = [(s, min(64, len(ids[i]) - s)) for s in range(0, len(ids[i]), 64)]
        assert sorted(parts) == sorted(expected * (2 if i == 7 else 1))
    assert set(pieces) == set(ids) and sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    tokens = sum(r.length for r in out)
    assert tokens >= 0.96 * 64 * len(sequences)  # few short pieces leave more gaps than a corpus does
    assert pack(spark.createDataFrame([], DOCS), tokenizer).count() == 0
