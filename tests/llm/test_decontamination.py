from __future__ import annotations

import random
from collections import Counter

import numpy as np

from hitlens.llm.decontamination import FingerprintIndex, benchmark_matches


def plain_similarity(a: list[str], b: list[str]) -> float:
    left, right = (Counter(tuple(x[i : i + 5]) for i in range(len(x) - 4)) for x in (a, b))
    return (left & right).total() / (left | right).total()


def test_matches_are_those_of_all_windows(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: text(rng.choice([12, 30, 30, 60, 120])) for i in range(12)}
    docs = {}
    for d in range(90):
        words = text(rng.randint(0, 150))
        if d % 2:
            part = list(items[d % 12])
            for _ in range(rng.randint(0, 3)):  # some copies are changed too much to count
                part[rng.randrange(len(part))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs[d] = words
    for i, item in items.items():  # documents shorter than the item, some by too much
        docs |= {1000 + 10 * i + cut: item[cut // 2 : len(item) - (cut + 1) // 2] for cut in (1, 2, 5, 9)}
    expected = {}
    for d, words in docs.items():
        for i, item in items.items():
            best = max((plain_similarity(words[a : a + len(item)], item) for a in range(max(1, len(words) - len(item) + 1))), default=0)
            if best >= 0.8:
                expected[d, i] = round(best, 9)
    rows = [(d, " ".join(w).upper() + ".") for d, w in docs.items()]
    out = benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()], "item_id long, text string"),
    ).collect()
    assert len(expected) > 15 and sum(d >= 1000 for d, _ in expected) > 15
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in out} == expected


def test_index_finds_all_items_within_the_radius():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    for radius in (3, 24):
        index = FingerprintIndex(prints, radius)
        for probe in prints[:40] ^ np.uint64(0b1011):
            assert index.near(int(probe)) == np.flatnonzero(np.bitwise_count(prints ^ probe) <= radius).tolist()


def test_repetitive_items_are_found_whatever_their_fingerprints(spark):
    texts = {1: ["yes", "no"] * 30 + ["yes"], 2: ["no", "yes"] * 30 + ["no"], 3: ["one", "two", "three"] * 20}
    items = {7: texts[1], 8: ["two", "three", "one"] * 20, 9: ["yes", "yes", "no"] * 20}
    expected = {(d, i) for d, a in texts.items() for i, b in items.items() if plain_similarity(a, b) >= 0.8}
    docs, benchmark = (
        spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{name} long, text string")
        for rows, name in ((texts, "doc_id"), (items, "item_id"))
    )
    assert expected >= {(2, 7), (3, 8)}
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "say hello world now"), (None, "hello world"), (3, "say hello world now")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Hello, world!"), (7, "Hello, world!"), (8, None), (9, " "), (10, "not there")], "item_id long, text string")
    out = benchmark_matches(docs.selectExpr("*", "1 as item_id"), items.selectExpr("*", "1 as doc_id")).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.similarity) for r in out) == [(0, 7, 1.0), (3, 7, 1.0), (3, 7, 1.0)]
    assert benchmark_matches(docs, items.limit(0)).count() == benchmark_matches(docs.limit(0), items).count() == 0
