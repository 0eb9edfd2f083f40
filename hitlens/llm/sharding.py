"""Dealing documents to shards of near equal size, with equal texts kept together."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.ranking import numbered
from hitlens.session import stored

UNITS = 65_536
"""Small groups are bundled into so many units; larger ones are scheduled on their own."""

BLOCK_ROWS = 200_000
"""Documents numbered in one task."""


def schedule(sizes: list[int], shards: int) -> list[int]:
    """Longest processing time first: the shard of each size, always the least loaded one."""
    loads, placed = [(0, s) for s in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], shard))
        placed[i] = shard
    return placed


def balanced_shards(docs: DataFrame, shards: int = 16, units: int = UNITS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard, with near equal bytes in each.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``bytes``), shard, slot (0, 1, 2, ... in each shard) and grown_shard (null:
    this law moves documents when the number of shards changes).

    Rows with equal texts form a group that stays together; null and empty texts
    are one group. The groups are scheduled largest first. Groups above a
    ``units``-th of all bytes, of which there are ``units`` at most, are
    scheduled one by one; smaller ones are bundled by hash into ``units``
    bundles. So the schedule has at most twice ``units`` entries for any input,
    and shards differ by about one entry. A group larger than a shard's share
    makes its shard larger.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_group"),
        ),
        "document_sizes",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    alone = F.col("size") * units >= total
    bundle = F.pmod("text_group", F.lit(units))
    loads = (
        rows.groupBy("text_group")
        .agg(F.sum("size").alias("size"))
        .groupBy(alone.alias("alone"), F.when(alone, F.col("text_group")).otherwise(bundle).alias("unit"))
        .agg(F.sum("size").alias("size"))
        .toPandas()
        .sort_values(["size", "alone", "unit"], ascending=False)
    )
    loads["shard"] = pd.Series(schedule(loads["size"].tolist(), shards), index=loads.index, dtype="int32")
    spark = docs.sparkSession

    def table(part: pd.DataFrame, key: str, shard: str) -> DataFrame:
        entries = list(zip(part["unit"].tolist(), part["shard"].tolist(), strict=True))
        # Bounded by the number of units, so it may go to every executor.
        return F.broadcast(spark.createDataFrame(entries, f"{key} long, {shard} int"))

    is_alone = loads["alone"].astype(bool)
    placed = (
        rows.withColumn("bundle", bundle)
        .join(table(loads[is_alone], "text_group", "own_shard"), "text_group", "left")
        .join(table(loads[~is_alone], "bundle", "bundle_shard"), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot", count // BLOCK_ROWS + 1).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
