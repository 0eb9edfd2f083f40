"""Table-level jobs: read the tables of a folder and apply one operator with its usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hitlens.llm.decontamination import benchmark_matches
from hitlens.llm.jaccard_join import similar_documents
from hitlens.llm.near_duplicates import near_duplicates
from hitlens.llm.packing import pack
from hitlens.llm.pseudonyms import replace_personal_data
from hitlens.llm.quality_classifier import score_quality
from hitlens.llm.quality_rules import quality_report
from hitlens.llm.sharding import balanced_shards
from hitlens.llm.token_counts import count_tokens


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names; every worker opens it under the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the session's pseudonyms; set hitlens.pseudonym.key to keep them between runs of your own."""
    return spark.conf.get("hitlens.pseudonym.key", "hitlens")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return balanced_shards(read_table(spark, tables_dir, "documents"), shards=16)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    documents = read_table(spark, tables_dir, "documents")
    return pack(documents, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their near-duplicate group: 4-word shingles, 4 differing bits at most."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of those that share at least 85 % of their 4-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 4096 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, text, n_replaced): all documents with personal values replaced by pseudonyms."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, pseudonym_key(spark))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for all documents."""
    return quality_report(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that are not held out."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
