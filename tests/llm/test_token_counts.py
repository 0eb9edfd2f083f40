from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from hitlens.llm.token_counts import count_batch, count_tokens


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_match_the_library_on_odd_rows(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [None, "", " ", "a </s> b <s> <|endoftext|>", "word " * 5000, "x" * 3000, "two  spaces \n new\tline ▁ mark"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id"), (1, "")], "doc_id long, text string")
    out = count_tokens(docs.selectExpr("*", "'x' as n_tokens"), path, limit=4096).collect()
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        expected = {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert len(out) == len(texts) + 2
    for r in out:
        if r.doc_id is not None:
            assert r.n_tokens == expected[r.doc_id]
            assert r.n_bytes == len((texts[r.doc_id] or "").encode())
            assert r.over_limit == (r.n_tokens > 4096)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_splitting_long_texts_does_not_change_counts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=path), random.Random(2)
    parts = ["a", "Haus", " ", "  ", "▁", "\n", "é", ".", "</s>", " x ", "the ", "日本"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    expected = [len(model.encode(t)) for t in texts]
    assert count_batch(texts, path, piece=5, call=40) == expected
