"""Graph views of traffic: page importance within a site and sites sharing visitors."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.keys import join_on_keys
from hitlens.operators.components import connected_components
from hitlens.session import new_run_dir, remove_run_dir

DAMPING = 0.85

RANK_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rank", T.DoubleType()),
    ]
)


def page_move_edges(hits: DataFrame) -> DataFrame:
    """(app_id, src, dst, w): logged page-to-page moves per site, counted."""
    moves = hits.filter(F.col("path_duration").isNotNull() & (F.col("path_duration") != "null"))
    return moves.groupBy("app_id", F.col("path_duration").alias("src"), F.col("path").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def _solve_block(damping: float, tol: float = 1e-13):
    """Ranks of one block of pages, given the rank that reaches them from other blocks.

    A row with a source is a link inside the block; ``share`` is the part of the
    source's rank that it passes on. A row without one names a page and the rank
    flowing into it from outside.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        inside = pdf["src"].notna().to_numpy()
        pages = pd.Index(pd.unique(pd.concat([pdf["dst"], pdf["src"][inside]], ignore_index=True)))
        n = len(pages)
        dst, share = pages.get_indexer(pdf["dst"]), pdf["share"].to_numpy()
        base = 1 + damping * np.bincount(dst[~inside], weights=share[~inside], minlength=n)
        src, dst, share = pages.get_indexer(pdf["src"][inside]), dst[inside], share[inside]
        rank, change = base, np.inf
        while change > tol * rank.sum():  # damping shrinks every change, so it ends
            following = base + damping * np.bincount(dst, weights=rank[src] * share, minlength=n)
            rank, change = following, np.abs(following - rank).sum()
        return pd.DataFrame({"app_id": pdf["app_id"].iloc[0], "path": pages.astype(object), "rank": rank})

    return solve


def page_rank_by_site(
    hits: DataFrame, damping: float = DAMPING, block_moves: int = 500_000, tol: float = 1e-10
) -> DataFrame:
    """(app_id, path, rank): PageRank of each site's graph of logged moves; ranks sum to 1 per site.

    Each site's pages are dealt to blocks, one for every ``block_moves`` distinct
    moves. A task solves a block for the rank that flows in from the others, and
    the flows between blocks are summed by Spark, until no site's total grows by
    more than ``tol`` of itself. Most sites are one block and done at once.

    Pages without a way out spread their rank evenly, as random jumps do, so they
    only scale all ranks of a site alike: they are left out and the sum set to 1.
    Ranks start from no inflow and only grow, so the totals show how far they are.
    """
    spark = hits.sparkSession
    run = new_run_dir(spark, "page_rank")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    moves = saved(page_move_edges(hits), "moves")
    blocks = moves.groupBy("app_id").agg(F.ceil(F.count(F.lit(1)) / block_moves).alias("blocks"))
    leaving = moves.groupBy("app_id", "src").agg(F.sum("w").alias("leaving"))
    # Moves have no NULL site or page, so plain joins keep them all.
    links = saved(
        moves.join(leaving, ["app_id", "src"])
        .join(blocks, "app_id")
        .select(
            "app_id",
            F.pmod(F.xxhash64("src"), "blocks").alias("from_block"),
            F.pmod(F.xxhash64("dst"), "blocks").alias("block"),
            "src",
            "dst",
            (F.col("w") / F.col("leaving")).alias("share"),
        ),
        "links",
    )
    within = links.where("from_block = block").drop("from_block")
    between = links.where("from_block != block")

    def solved(rows: DataFrame, name: str) -> DataFrame:
        ranks = rows.groupBy("app_id", "block").applyInPandas(_solve_block(damping), RANK_SCHEMA)
        return saved(ranks, name)

    no_page, none = F.lit(None).cast("string").alias("src"), F.lit(0.0).alias("share")
    ends = between.select("app_id", F.col("from_block").alias("block"), no_page, F.col("src").alias("dst"), none).union(
        between.select("app_id", "block", no_page, "dst", none)
    )
    ranks = solved(within.union(ends.distinct()), "ranks-0")
    totals = ranks.groupBy("app_id").agg(F.sum("rank").alias("total"))
    if not between.isEmpty():
        for i in count(1):
            flows = (
                between.join(ranks.withColumnRenamed("path", "src"), ["app_id", "src"])
                .groupBy("app_id", "block", "dst")
                .agg(F.sum(F.col("rank") * F.col("share")).alias("share"))
                .select("app_id", "block", no_page, "dst", "share")
            )
            ranks = solved(within.union(ends.distinct()).union(flows), f"ranks-{i}")
            before, totals = totals, ranks.groupBy("app_id").agg(F.sum("rank").alias("total"))
            growth = totals.join(before.withColumnRenamed("total", "before"), "app_id").agg(
                F.max(F.col("total") / F.col("before") - 1)
            )
            grown = growth.first()[0]
            remove_run_dir(spark, f"{run}/ranks-{i - 1}")
            if grown <= tol:
                break
    return ranks.join(totals, "app_id").select("app_id", "path", (F.col("rank") / F.col("total")).alias("rank"))


def site_audience_components(hits: DataFrame) -> DataFrame:
    """(app_id, component, sites): sites linked by a shared visitor ID, transitively.

    Each visitor links its sites to its least site (a star, never all pairs),
    giving a small site graph. component is the least app_id that a site can
    reach, in binary order, over chains of any length.
    """
    visits = hits.select("id", "app_id").distinct()
    least = visits.groupBy("id").agg(F.min("app_id").alias("hub"))
    star = join_on_keys(visits, least, ["id"]).select("app_id", "hub")
    linked = connected_components(star).toDF("app_id", "component")
    labels = (
        visits.select("app_id")
        .distinct()
        .join(linked, "app_id", "left")
        .select("app_id", F.coalesce("component", "app_id").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("sites"))
    return join_on_keys(labels, sizes, ["component"]).select("app_id", "component", "sites")


SITE_AUDIENCE_COMPONENTS_SQL = """
with recursive v as (select distinct id, app_id from hits),
e as (select distinct a.app_id as a, b.app_id as b from v a join v b on a.id = b.id),
r(a, b) as (select a, b from e union select r.a, e.b from r join e on r.b = e.a),
c as (select a as app_id, min(b) as component from r group by a)
select app_id, component, count(*) over (partition by component) as sites from c
"""
