from __future__ import annotations

import random
import zlib

from hitlens.llm.quality_classifier import score_quality


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    rows, labels = [], []
    for i in range(1500):
        text = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        good = rng.random() < 0.8
        if not good:
            text = [w + "!!" for w in text] if i % 2 else [w for w in text for _ in range(4)]
        rows.append((i, " ".join(text)))
        labels.append((i, int(good)))
    odd = [(2001, None), (2002, ""), (None, "no id"), (3, rows[3][1])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "'x' as score", "0 as quality")
    table = spark.createDataFrame(labels + [(5000, None), (None, 1), (4, labels[4][1])], "doc_id long, quality int")
    out = score_quality(docs, table).collect()
    assert len(out) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in out)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in out)
    assert all(r.predicted == int(r.score >= 0.3) for r in out)
    truth = dict(labels)
    tested = [(r.score, truth[r.doc_id]) for r in out if r.held_out and r.doc_id in truth]
    good, bad = ([s for s, y in tested if y == k] for k in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.97 * len(good) * len(bad)
    assert {r.score for r in score_quality(docs, table.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), table).count() == 0
