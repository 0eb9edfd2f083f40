from __future__ import annotations

import random
import zlib
from collections import defaultdict

from hitlens.llm.sharding import balanced_shards, schedule

DOCS = "doc_id long, text string"


def test_schedule_gives_the_next_size_to_the_least_loaded_shard():
    assert schedule([5, 7, 3, 4, 6], 2) == [1, 0, 0, 0, 1]
    assert schedule([], 3) == []


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 300) + str(i % 700)) for i in range(2000)]
    rows += [(3000 + i, "the same text in many rows") for i in range(200)]
    rows += [(9000, None), (9001, ""), (None, "no id"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "7 as shard", "'x' as size")
    for units in (65_536, 64):
        out = balanced_shards(docs, 8, units).collect()
        texts = {i: t or "" for i, t in rows}
        load, slots, shard_of = [0] * 8, defaultdict(list), {}
        for r in out:
            text = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
            assert shard_of.setdefault(text, r.shard) == r.shard
            load[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert len(out) == len(rows)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        hot = 200 * 27
        assert max(load) - min(load) <= (700 if units > 64 else hot)
    assert balanced_shards(docs.limit(0)).count() == 0
