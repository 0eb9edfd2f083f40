"""Tables kept by day in versions, so that days of several tables change in one step.

A write puts new versions of some days beside the older ones. Readers turn to
all of them at once when the write's entry, a single file, appears in the
store's ledger; a write that fails at any point leaves the store as it was.
Write to one store from one job at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEDGER = "name string, day string, version string, number long"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(f"{root}/ledger")


def create_store(spark: SparkSession, root: str) -> None:
    """An empty store at ``root``, which must not hold one."""
    spark.createDataFrame([], LEDGER).write.parquet(f"{root.rstrip('/')}/ledger")


def next_write(spark: SparkSession, root: str) -> int:
    """The number that the next write to the store gets; numbers only grow."""
    return _ledger(spark, root.rstrip("/")).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1


def write_days(tables: dict[str, DataFrame], days: DataFrame, root: str, by_day: tuple[str, ...] = ()) -> None:
    """Replace the given ``days`` (one column, day) in each of ``tables``, whose rows hold these days only.

    A day without rows becomes empty. Every table has a column ``day``. Tables
    in ``by_day`` hold the rows of a day in few partitions and are written as they are.
    """
    root, version, entry = root.rstrip("/"), uuid.uuid4().hex, None
    number = next_write(days.sparkSession, root)
    for name, rows in tables.items():
        placed = rows if name in by_day else rows.hint("rebalance", "day")
        placed.write.partitionBy("day").parquet(f"{root}/{name}/version={version}")
        part = days.select(F.lit(name).alias("name"), "day", F.lit(version).alias("version"), F.lit(number).alias("number"))
        entry = part if entry is None else entry.unionByName(part)
    entry.distinct().coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def read_days(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """A table of the store, each day as the latest finished write left it; ``schema`` includes day."""
    root = root.rstrip("/")
    latest = _ledger(spark, root).where(F.col("name") == name).groupBy("day").agg(F.max_by("version", "number").alias("version"))
    if latest.isEmpty():
        return spark.createDataFrame([], schema)
    stored = StructType([f for f in schema.fields if f.name != "day"]).add("version", "string").add("day", "string")
    rows = spark.read.schema(stored).parquet(f"{root}/{name}")
    current = (rows["version"] == latest["version"]) & rows["day"].eqNullSafe(latest["day"])
    return rows.join(latest, current, "left_semi").select(*schema.fieldNames())


def replaced_days(spark: SparkSession, root: str) -> DataFrame:
    """(name, day, version): what later writes replaced. The files stay until their owner deletes them."""
    newest = Window.partitionBy("name", "day").orderBy(F.desc("number"))
    ranked = _ledger(spark, root.rstrip("/")).withColumn("age", F.row_number().over(newest))
    return ranked.where("age > 1").select("name", "day", "version")
