"""Per-page metrics, keyed by (app_id, path); a page is the full URL as logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys, zero_fill
from hitlens.operators.sessions import flag_hits

PAGE_METRICS = ["pageviews", "unique_pageviews", "bounces", "entrances", "exits", "total_time_on_page"]


def page_views(hits: DataFrame) -> DataFrame:
    """(app_id, path, pageviews, unique_pageviews): hits and distinct sessions per page."""
    return hits.groupBy("app_id", "path").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_distinct("idvisit").alias("unique_pageviews"),
    )


def page_time(hits: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """(app_id, path, total_time_on_page): logged seconds summed by the previous page.

    Each hit logs the time spent on the page before it (path_duration), so
    time is credited to path_duration, including the text 'null' and pages
    the site never showed. The sum is NULL when all durations are NULL.
    """
    return hits.groupBy(*(scope or []), "app_id", F.col("path_duration").alias("path")).agg(
        F.sum("duration").cast("bigint").alias("total_time_on_page")
    )


def page_flag_counts(hits: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Views, distinct sessions and flag counts per (*scope, app_id, path), in one flagged pass."""
    scope = list(scope or [])
    flagged = flag_hits(hits, scope=scope)
    return flagged.groupBy(*scope, "app_id", "path").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_distinct("idvisit").alias("unique_pageviews"),
        F.sum("is_bounce").cast("bigint").alias("bounces"),
        F.sum("is_entrance").cast("bigint").alias("entrances"),
        F.sum("is_exit").cast("bigint").alias("exits"),
    )


def _flag_count(hits: DataFrame, flag: str, name: str) -> DataFrame:
    flagged = flag_hits(hits).filter(F.col(flag) == 1)
    return flagged.groupBy("app_id", "path").agg(F.count(F.lit(1)).alias(name))


def page_bounces(hits: DataFrame) -> DataFrame:
    """(app_id, path, bounces): hits of one-row sessions; pages without any are absent."""
    return _flag_count(hits, "is_bounce", "bounces")


def page_entrances(hits: DataFrame) -> DataFrame:
    """(app_id, path, entrances): hits at their session's first time, ties included."""
    return _flag_count(hits, "is_entrance", "entrances")


def page_exits(hits: DataFrame) -> DataFrame:
    """(app_id, path, exits): hits at their session's last time, ties included."""
    return _flag_count(hits, "is_exit", "exits")


def session_entry_pages(hits: DataFrame) -> DataFrame:
    """(app_id, path, entrances, sessions, bounces, bounce_rate) per landing page.

    Every hit at its session's first time is an entrance, so a session can enter
    on several pages. A session bounces if it has one hit over all sites.
    """
    entries = flag_hits(hits).filter(F.col("is_entrance") == 1)
    return (
        entries.groupBy("app_id", "path")
        .agg(
            F.count(F.lit(1)).alias("entrances"),
            F.count_distinct("idvisit").alias("sessions"),
            F.sum("is_bounce").cast("bigint").alias("bounces"),
        )
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def page_overview_metrics(
    hits: DataFrame, scope: list[str] | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """page_overview without the run stamp: every page, counts zero-filled.

    Time credited to a path that has no view of its own in the site is left
    out here (a left join from viewed pages), but stays in the site total.
    ``counts`` are page_flag_counts of the same hits, if they are at hand.
    """
    scope = list(scope or [])
    counts = page_flag_counts(hits, scope) if counts is None else counts
    times = page_time(hits, scope)
    joined = join_on_keys(counts, times, [*scope, "app_id", "path"], "left")
    return zero_fill(joined.select(*scope, "app_id", "path", *PAGE_METRICS), PAGE_METRICS)


def page_overview(hits: DataFrame, run_ts: str) -> DataFrame:
    """Published per-page report, stamped with run_ts as date_tracking."""
    m = page_overview_metrics(hits)
    return m.select("app_id", "path", F.lit(run_ts).alias("date_tracking"), *PAGE_METRICS)


def top_pages_per_site(hits: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed pages of each site, ranked 1..k.

    Order: pageviews desc, unique_pageviews desc, path ascending (binary).
    The rank window runs over per-page aggregates, not hits, so even the
    largest site holds only its page count in one window partition.
    """
    pv = page_views(hits)
    w = Window.partitionBy("app_id").orderBy(
        F.col("pageviews").desc(), F.col("unique_pageviews").desc(), F.col("path").asc_nulls_first()
    )
    return (
        pv.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("app_id", F.col("rank").cast("int"), "path", "pageviews", "unique_pageviews")
    )


def page_transitions(hits: DataFrame) -> DataFrame:
    """Logged moves path_duration -> path within a site, with moves, sessions and seconds."""
    moves = hits.filter(F.col("path_duration").isNotNull() & (F.col("path_duration") != "null"))
    return moves.groupBy("app_id", F.col("path_duration").alias("from_path"), F.col("path").alias("to_path")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("idvisit").alias("sessions"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("seconds"),
    )


PAGE_VIEWS_SQL = """
select app_id, path, count(*) as pageviews, count(distinct idvisit) as unique_pageviews
from hits group by app_id, path
"""

PAGE_TIME_SQL = """
select app_id, path_duration as path, cast(sum(duration) as bigint) as total_time_on_page
from hits group by app_id, path_duration
"""

# Aggregate-and-join form: session sets first, then hits joined to them.
PAGE_BOUNCES_SQL = """
with b as (select idvisit from hits group by idvisit having count(*) = 1)
select h.app_id, h.path, count(*) as bounces
from hits h join b on h.idvisit = b.idvisit group by h.app_id, h.path
"""

PAGE_ENTRANCES_SQL = """
with s as (select idvisit, min(idtscr) as mintime from hits group by idvisit)
select h.app_id, h.path, count(*) as entrances
from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.mintime group by h.app_id, h.path
"""

PAGE_EXITS_SQL = """
with s as (select idvisit, max(idtscr) as maxtime from hits group by idvisit)
select h.app_id, h.path, count(*) as exits
from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.maxtime group by h.app_id, h.path
"""

PAGE_OVERVIEW_SQL = """
with pv as (
  select app_id, path, count(*) as pageviews, count(distinct idvisit) as unique_pageviews
  from hits group by app_id, path),
b as (select idvisit from hits group by idvisit having count(*) = 1),
s as (select idvisit, min(idtscr) as mintime, max(idtscr) as maxtime from hits group by idvisit),
pb as (select h.app_id, h.path, count(*) as n from hits h join b on h.idvisit = b.idvisit group by 1, 2),
pe as (select h.app_id, h.path, count(*) as n from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.mintime group by 1, 2),
px as (select h.app_id, h.path, count(*) as n from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.maxtime group by 1, 2),
pt as (select app_id, path_duration as path, sum(duration) as t from hits group by 1, 2)
select pv.app_id, pv.path, '{run_ts}' as date_tracking,
  cast(pv.pageviews as bigint) as pageviews, cast(pv.unique_pageviews as bigint) as unique_pageviews,
  cast(coalesce(pb.n, 0) as bigint) as bounces, cast(coalesce(pe.n, 0) as bigint) as entrances,
  cast(coalesce(px.n, 0) as bigint) as exits, cast(coalesce(pt.t, 0) as bigint) as total_time_on_page
from pv
left join pb on pv.app_id = pb.app_id and pv.path = pb.path
left join pe on pv.app_id = pe.app_id and pv.path = pe.path
left join px on pv.app_id = px.app_id and pv.path = px.path
left join pt on pv.app_id = pt.app_id and pv.path = pt.path
"""

TOP_PAGES_PER_SITE_SQL = """
with pv as (
  select app_id, path, count(*) as pageviews, count(distinct idvisit) as unique_pageviews
  from hits group by app_id, path),
r as (select *, row_number() over (partition by app_id order by pageviews desc,
        unique_pageviews desc, path asc nulls first) as rank from pv)
select app_id, cast(rank as integer) as rank, path, pageviews, unique_pageviews from r where rank <= 10
"""

PAGE_TRANSITIONS_SQL = """
select app_id, path_duration as from_path, path as to_path, count(*) as moves,
  count(distinct idvisit) as sessions, cast(coalesce(sum(duration), 0) as bigint) as seconds
from hits where path_duration is not null and path_duration <> 'null'
group by app_id, path_duration, path
"""

SESSION_ENTRY_PAGES_SQL = """
with s as (select idvisit, min(idtscr) as t0, count(*) as n from hits group by idvisit)
select app_id, path, count(*) as entrances, count(distinct h.idvisit) as sessions,
       count(distinct case when n = 1 then h.idvisit end) as bounces,
       count(distinct case when n = 1 then h.idvisit end) / count(distinct h.idvisit) as bounce_rate
from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.t0 group by app_id, path
"""
