from __future__ import annotations

import re

import numpy as np
import xxhash

from hitlens.llm.near_duplicates import bucket_keys, fingerprint_links, near_duplicates, simhash
from hitlens.operators.components import connected_components

DOCS = "doc_id long, text string"


def plain_simhash(text: str | None, n: int) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps: list[int], most: int) -> list[int]:
    label = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= most and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_simhash_follows_its_definition():
    texts = [None, "", " \n\t ", "One", "one TWO three", "a b c d", "a b c d e e e e e e", "É Ü  x\x0by z ß " * 9]
    for text in texts:
        assert simhash(text, 4) % (1 << 64) == plain_simhash(text, 4)


def test_all_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(5)
    fps = rng.integers(-(1 << 63), (1 << 63) - 1, 3000, dtype=np.int64)
    near = fps.copy()
    for i in range(len(fps)):
        for b in rng.choice(64, i % 5, replace=False):
            near[i] ^= np.int64(np.uint64(1 << int(b)).astype(np.int64))
    keys = []
    for values in (fps, near):
        at, key = bucket_keys(values)
        keys.append([set(key[at == i].tolist()) for i in range(len(values))])
    assert all(a & b for a, b in zip(*keys, strict=True))
    assert max(map(len, keys[0])) <= 60


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(7)
    # One dense cloud around a fingerprint, chains of near ones, and unrelated ones.
    fps = [int(x) for x in rng.integers(0, 1 << 62, 60)]
    for _ in range(150):
        fps.append(fps[0] ^ sum(1 << int(b) for b in rng.choice(62, 3, replace=False)))
    for _ in range(100):
        fps.append(fps[-1] ^ sum(1 << int(b) for b in rng.choice(62, 4, replace=False)))
    fps = sorted(set(fps))
    expected = plain_groups(fps, 4)
    for bucket_rows in (16_384, 20):
        links = fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"), 4, bucket_rows)
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert [fps.index(found.get(f, f)) for f in fps] == expected


def test_odd_rows_have_defined_groups(spark):
    same = "some words that stand in two rows of this table"
    rows = [(7, same), (3, same), (9, None), (4, ""), (5, "alone among all of these rows here"), (None, same), (5, "alone among all of these rows here")]
    out = near_duplicates(spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' as fingerprint", "1 as fp")).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in out) == [(-1, 3), (3, 3), (4, 4), (5, 5), (5, 5), (7, 3), (9, 4)]
    assert {r.fingerprint for r in out if r.doc_id in (4, 9)} == {"0" * 16}
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
