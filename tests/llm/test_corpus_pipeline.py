from __future__ import annotations

import os

from corpus_pipeline import COLUMNS, STAGES, keep_one_of_each_group, run


def test_every_stage_works_on_what_the_one_before_kept(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    total = docs.count()
    for name, stage in STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == COLUMNS, name
        assert after.join(docs, "doc_id", "left_anti").isEmpty() and after.select("doc_id").distinct().count() == after.count()
        assert 0 < after.count() <= docs.count()
        docs = after
    assert docs.count() > total / 2
    packed = run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_and_empty_tables_pass(spark, odd_dir):
    odd = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).selectExpr("*", "'x' as fp", "1 as kept")
    for docs in (odd, odd.limit(0)):
        for _, stage in STAGES:
            docs = stage(spark, docs, odd_dir).cache()
            docs.count()


def test_repeated_ids_and_texts_leave_one_row(spark, odd_dir):
    same, other = "some words that stand in many rows of this table", "quite another text with words of its own here"
    rows = [(3, same), (3, same), (5, same), (None, same), (7, other), (7, other), (8, "alone among all of the rows here"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'web' as source", "1L as n_chars")
    out = [(r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs, odd_dir).collect()]
    assert sorted(out, key=str) == sorted({(3, same), (7, other), rows[6], (None, same), (None, "no id")}, key=str)
