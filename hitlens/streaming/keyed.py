"""Exactly-once keyed results written from streaming micro-batches.

A keyed table is a log: each micro-batch writes its changed keys to a folder of
its own and then names itself in the ledger, a single file. Readers merge the
changes of all finished batches, so a batch that stops part-way is never seen,
and its replay simply writes its folder again. Nothing written earlier is
touched, and a batch costs as much as it changes, not as much as the table
holds. Now and then a batch also writes the merged table, from which readers
then start.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGE_EVERY = 50
"""Batches after which the merged table is written, so that readers need not go further back."""

LEDGER = "merged long, keys array<string>, measures array<string>, fields string, _batch long"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _last_batch(spark: SparkSession, target: str, before: int | None) -> Row | None:
    """The ledger entry of the latest finished batch, or of the latest one before another."""
    if not path_exists(spark, f"{target}/ledger"):
        return None
    entries = spark.read.schema(LEDGER).parquet(f"{target}/ledger")
    if before is not None:
        entries = entries.where(F.col("_batch") < before)
    return entries.orderBy(F.desc("_batch")).first()


def _merged(spark: SparkSession, target: str, entry: Row) -> DataFrame:
    """All keys as the given batch left them."""
    fields = StructType.fromJson(json.loads(entry.fields))
    dated = StructType(fields.fields).add("_batch", "long")
    rows = spark.read.schema(dated).parquet(f"{target}/changes").where(F.col("_batch") <= entry["_batch"])
    if entry.merged is not None:
        merged = spark.read.schema(dated).parquet(f"{target}/merged").where(F.col("_batch") == entry.merged)
        rows = rows.where(F.col("_batch") > entry.merged).unionByName(merged)
    if entry.measures:
        return rows.groupBy(*entry["keys"]).agg(*(F.sum(m).alias(m) for m in entry.measures)).select(*fields.names)
    latest = F.max_by(F.struct(*fields.names), "_batch").alias("row")
    return rows.groupBy(*entry["keys"]).agg(latest).select("row.*")


def _save(rows: DataFrame, batch_id: int, target: str, keys: list[str], measures: list[str]) -> None:
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{target}/changes/_batch={batch_id}")
    last = _last_batch(spark, target, batch_id)
    entry = Row(merged=last and last.merged, keys=keys, measures=measures, fields=rows.schema.json(), _batch=batch_id)
    if batch_id - (entry.merged or 0) >= MERGE_EVERY:
        _merged(spark, target, entry).write.mode("overwrite").parquet(f"{target}/merged/_batch={batch_id}")
        entry = Row(**(entry.asDict() | {"merged": batch_id}))
    ledger = spark.createDataFrame([entry], LEDGER).drop("_batch")
    ledger.coalesce(1).write.mode("overwrite").parquet(f"{target}/ledger/_batch={batch_id}")


def replace_keys(batch: DataFrame, batch_id: int, target: str, keys: list[str]) -> None:
    """Replace the rows of the batch's keys with the batch's rows (upsert); a batch has one row for a key."""
    _save(batch, batch_id, target, keys, [])


def add_to_keys(deltas: DataFrame, batch_id: int, target: str, keys: list[str], measures: list[str]) -> None:
    """Add per-key deltas to the totals of those keys (keys new to the table start at 0)."""
    totals = deltas.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    _save(totals, batch_id, target, keys, measures)


def has_batches(spark: SparkSession, target: str, before: int | None = None) -> bool:
    """Whether a batch of the table is finished, or one before another."""
    return _last_batch(spark, target, before) is not None


def read_keyed(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The current rows of a keyed table, or those from before a batch, as its replay must see them."""
    entry = _last_batch(spark, target, before)
    if entry is None:
        raise ValueError(f"no finished batch at {target}")
    return _merged(spark, target, entry)
