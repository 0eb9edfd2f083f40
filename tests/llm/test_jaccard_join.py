from __future__ import annotations

import random
import re

import numpy as np

from hitlens.llm import jaccard_join
from hitlens.llm.jaccard_join import block_keys, linked_rows, shingle_set, similar_documents

DOCS = "doc_id long, text string"


def plain_set(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def plain_groups(sets: list, percent: int = 85) -> list[int]:
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def texts_near_the_limit(rng: random.Random) -> list[str]:
    """Copies with changed words, most of them close to the least similarity, and texts with a common passage."""
    words = [f"w{i}" for i in range(400)]
    passage, out = " ".join(rng.choices(words, k=60)), []
    for length in (5, 8, 9, 12, 20, 40, 90, 300, 1500):
        source = rng.choices(words, k=length)
        out.append(" ".join(source))
        for _ in range(12):
            copy = list(source)
            for _ in range(rng.randint(1, max(1, length // 45))):
                copy[rng.randrange(length)] = "new"
            out.append(" ".join(copy[rng.randint(0, length // 20) :]))
    out += [" ".join(rng.choices(words, k=50)) + " " + passage for _ in range(40)]
    return out + ["One two", "one TWO", "one", "", " \n", "a b c d", "a b c d e", "É ü ß  x\x0by"] * 2


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(11)
    texts = texts_near_the_limit(rng) + [None]
    rng.shuffle(texts)
    sets = [plain_set(t) for t in texts]
    expected = plain_groups(sets)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "1 as node", "'x' as set_id")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert out == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_linked_sets_share_at_least_the_expected_keys():
    rng = np.random.default_rng(4)
    for size in (7, 14, 40, 64, 200, 1000, 5000):
        for _ in range(60):
            union = np.unique(rng.integers(0, 2**64, size, np.uint64))
            own = rng.permutation(np.arange(size) < size * 15 // 100)
            side = rng.random(size) < rng.random()
            a, b = union[~(own & side)], union[~(own & ~side)]
            keys = [set(block_keys(s).tolist()) for s in (a, b)]
            shared = len(keys[0] & keys[1])
            assert all(100 * shared >= 15 * len(k) for k in keys) and shared


def test_blocks_larger_than_a_task_lose_no_link(spark, monkeypatch):
    rng = random.Random(2)
    source = [f"v{rng.randrange(200)}" for _ in range(120)]
    texts = []
    for _ in range(90):
        copy = list(source)
        for _ in range(3):
            copy[rng.randrange(120)] = f"n{rng.randrange(9)}"
        texts.append(" ".join(copy))
    expected = plain_groups([plain_set(t) for t in texts])
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 20)
    out = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert [out[i] for i in range(len(texts))] == expected


def test_product_of_one_block_matches_all_pairs():
    rng = random.Random(9)
    texts = [t for t in texts_near_the_limit(rng) if t.split()]
    for percent in (50, 85, 100):
        label = list(range(len(texts)))
        for a, b in linked_rows([shingle_set(t) for t in texts], percent):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
        assert label == plain_groups([plain_set(t) for t in texts], percent)


def test_odd_rows_have_defined_groups(spark):
    same = "some words that stand in two rows of this table"
    rows = [(7, same), (3, same.upper()), (None, same), (9, None), (4, ""), (5, "alone here"), (5, "alone here"), (5, same + " x"), (None, "no id")]
    out = similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in out) == [
        (-1, 1, -1), (-1, 7, 3), (3, 7, 3), (4, 0, 4), (5, 1, 5), (5, 1, 5), (5, 8, 3), (7, 7, 3), (9, 0, 9),
    ]
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0
