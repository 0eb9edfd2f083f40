"""Pages that are viewed in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys
from hitlens.session import stored

RELATED_PAGES = 5

SESSION_PAGES = 1000
"""Pages of one session that a single join key pairs up; larger sessions are cut into parts."""


def related_pages(hits: DataFrame, top: int = RELATED_PAGES, session_pages: int = SESSION_PAGES) -> DataFrame:
    """(app_id, path, rank, related_path, shared_sessions, share): for each page, those most often seen with it.

    Two pages of a site are related if a session (app_id, idvisit) has rows of
    both. A page's related pages are ranked by shared_sessions, the fewer
    sessions of their own, then path; share is shared_sessions as a part of the
    page's sessions. Repeated rows change nothing.

    A crawler's session holds so many pages that its pairs outnumber all
    others. Its pages are cut into parts, and each part meets the session's
    pages under a key of its own, so the pairs spread over many tasks.
    """
    views = hits.select("app_id", "idvisit", "path").distinct()
    # Pages are numbered in the order of their paths: pairs carry numbers, and ties need no text.
    counted = views.groupBy("app_id", "path").agg(F.count(F.lit(1)).alias("page_sessions"))
    pages = stored(
        counted.repartitionByRange("app_id", "path")
        .sortWithinPartitions("app_id", "path")
        .withColumn("page", F.monotonically_increasing_id()),
        "pages",
    )
    seen = stored(
        join_on_keys(views, pages.select("app_id", "path", "page"), ["app_id", "path"]).select("app_id", "idvisit", "page"),
        "session_pages",
    )
    large = (
        seen.groupBy("app_id", "idvisit")
        .count()
        .where(F.col("count") > session_pages)
        .select("app_id", "idvisit", F.ceil(F.col("count") / session_pages).cast("int").alias("parts"))
    )
    sized = join_on_keys(seen, large, ["app_id", "idvisit"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one_part = sized.withColumn("part", F.pmod(F.xxhash64("page"), F.col("parts")).cast("int"))
    all_parts = sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    other = all_parts.select("app_id", "idvisit", "part", F.col("page").alias("other"))
    pairs = (
        join_on_keys(one_part, other, ["app_id", "idvisit", "part"])
        .where("page < other")
        .groupBy("page", "other")
        .agg(F.count(F.lit(1)).alias("shared_sessions"))
    )
    both = pairs.unionByName(pairs.select(F.col("other").alias("page"), F.col("page").alias("other"), "shared_sessions"))
    sizes = pages.select(F.col("page").alias("other"), F.col("page_sessions").alias("other_sessions"))
    order = Window.partitionBy("page").orderBy(F.desc("shared_sessions"), "other_sessions", "other")
    best = both.join(sizes, "other").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = pages.select(F.col("page").alias("other"), F.col("path").alias("related_path"))
    return (
        best.join(pages, "page")
        .join(names, "other")
        .select(
            "app_id",
            "path",
            "rank",
            "related_path",
            "shared_sessions",
            (F.col("shared_sessions") / F.col("page_sessions")).alias("share"),
        )
    )


RELATED_PAGES_SQL = """
with v as (select distinct app_id, idvisit, path from hits),
n as (select app_id, path, count(*) as sessions from v group by all),
p as (select a.app_id, a.path, b.path as related_path, count(*) as shared_sessions
  from v a join v b on a.app_id = b.app_id and a.idvisit = b.idvisit and a.path <> b.path group by all),
r as (select p.*, row_number() over (partition by p.app_id, p.path
    order by shared_sessions desc, n.sessions, related_path) as rank
  from p join n on n.app_id = p.app_id and n.path = p.related_path)
select r.app_id, r.path, cast(rank as integer) as rank, related_path, shared_sessions, shared_sessions / n.sessions as share
from r join n on n.app_id = r.app_id and n.path = r.path where rank <= 5
"""
