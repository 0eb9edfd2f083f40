"""From raw documents to packed training sequences, one stored table after each stage.

Every stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and returns the columns of ``documents``; the last returns
the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.decontamination import benchmark_matches
from hitlens.llm.jobs import pseudonym_key, read_table, tokenizer_file
from hitlens.llm.near_duplicates import near_duplicates
from hitlens.llm.packing import pack
from hitlens.llm.pseudonyms import replace_personal_data
from hitlens.llm.quality_rules import with_quality
from hitlens.session import new_run_dir, remove_run_dir, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the given ids; rows without an id stay.

    The ids are stored first: Spark then knows their size, and few ids go to
    the texts instead of all texts to the ids.
    """
    gone = stored(ids.select("doc_id").distinct(), "removed_ids")
    return docs.join(gone, "doc_id", "left_anti").select(*COLUMNS)


def clean_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines, and documents that the quality rules reject."""
    return _documents(with_quality(docs).where("kept").withColumn("text", F.col("clean_text")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id.

    Of rows that repeat an id and its text, or a text without an id, one stays.
    """
    groups = stored(near_duplicates(docs).select("doc_id", "component_id"), "document_groups")
    kept = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return kept
    same_id = kept["doc_id"].eqNullSafe(repeated["doc_id"])
    once = kept.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same_id, "left_anti").unionByName(once)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return _without(docs, benchmark_matches(docs, read_table(spark, tables_dir, "benchmark")))


def replace_private_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return _documents(replace_personal_data(docs, pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all that is left into sequences of 4096 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)


STAGES = [
    ("quality rules", clean_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", replace_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read again by the next.

    A stage's texts are deleted as soon as the next stage is stored, since the
    earlier ones still hold personal data.
    """
    docs, earlier = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "_"))
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if earlier:
            remove_run_dir(spark, earlier)
        earlier = path
    return docs
