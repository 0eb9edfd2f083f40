"""Per-site (app) metrics and the published per-site report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys
from hitlens.operators.pages import page_flag_counts
from hitlens.operators.visitors import new_visitor_column, visitor_counts

APP_METRICS = [
    "sessions",
    "pageviews",
    "unique_pageviews",
    "new_visitor",
    "return_visitor",
    "bounces",
    "entrances",
    "exits",
    "total_session_duration",
]


def app_traffic(hits: DataFrame) -> DataFrame:
    """(app_id, sessions, pageviews); a session on two sites counts in each."""
    return hits.groupBy("app_id").agg(
        F.count_distinct("idvisit").alias("sessions"), F.count(F.lit(1)).alias("pageviews")
    )


def app_unique_pageviews(hits: DataFrame) -> DataFrame:
    """(app_id, unique_pageviews): distinct (path, idvisit) pairs per site."""
    pairs = hits.select("app_id", "path", "idvisit").distinct()
    return pairs.groupBy("app_id").agg(
        F.count_if(F.col("idvisit").isNotNull()).alias("unique_pageviews")
    )


def app_session_duration(hits: DataFrame) -> DataFrame:
    """(app_id, total_session_duration): all logged seconds of the site, 0 when all NULL.

    Summed from hits directly, so time credited to pages the site never
    showed is included (it is missing from page_overview).
    """
    return hits.groupBy("app_id").agg(
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_session_duration")
    )


def _app_flag_sum(hits: DataFrame, metric: str) -> DataFrame:
    pages = page_flag_counts(hits)
    return (
        pages.groupBy("app_id")
        .agg(F.sum(metric).cast("bigint").alias(metric))
        .filter(F.col(metric) > 0)
    )


def app_bounces(hits: DataFrame) -> DataFrame:
    """(app_id, bounces) for sites with at least one bounce hit."""
    return _app_flag_sum(hits, "bounces")


def app_entrances(hits: DataFrame) -> DataFrame:
    """(app_id, entrances) for sites with at least one entrance hit."""
    return _app_flag_sum(hits, "entrances")


def app_exits(hits: DataFrame) -> DataFrame:
    """(app_id, exits) for sites with at least one exit hit."""
    return _app_flag_sum(hits, "exits")


def app_overview_metrics(
    hits: DataFrame,
    fix_new_visitors: bool = False,
    scope: list[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The per-site report without the run stamp, every count zero-filled.

    Three aggregates meet on app_id: site totals straight from hits, page
    flag counts rolled up to the site, and visitor counts. Each has one row
    per site, so adaptive execution broadcasts them at run time by their
    measured size; nothing is broadcast by assumption. ``counts`` are
    page_flag_counts of the same hits, if they are at hand.
    """
    scope = list(scope or [])
    keys = [*scope, "app_id"]
    totals = hits.groupBy(*keys).agg(
        F.count_distinct("idvisit").alias("sessions"),
        F.count(F.lit(1)).alias("pageviews"),
        F.sum("duration").cast("bigint").alias("total_session_duration"),
    )
    pages = (
        (page_flag_counts(hits, scope) if counts is None else counts)
        .groupBy(*keys)
        .agg(
            F.sum("unique_pageviews").cast("bigint").alias("unique_pageviews"),
            F.sum("bounces").cast("bigint").alias("bounces"),
            F.sum("entrances").cast("bigint").alias("entrances"),
            F.sum("exits").cast("bigint").alias("exits"),
        )
    )
    visitors = visitor_counts(hits, scope)
    j = join_on_keys(join_on_keys(totals, pages, keys, "left"), visitors, keys, "left")
    zero = F.lit(0).cast("bigint")
    cols = {
        "sessions": F.col("sessions"),
        "pageviews": F.col("pageviews"),
        "unique_pageviews": F.col("unique_pageviews"),
        "new_visitor": new_visitor_column("total_visitor", "return_visitor", fix_new_visitors),
        "return_visitor": F.col("return_visitor"),
        "bounces": F.col("bounces"),
        "entrances": F.col("entrances"),
        "exits": F.col("exits"),
        "total_session_duration": F.col("total_session_duration"),
    }
    return j.select(*keys, *[F.coalesce(c.cast("bigint"), zero).alias(n) for n, c in cols.items()])


def app_overview(hits: DataFrame, run_ts: str, fix_new_visitors: bool = False) -> DataFrame:
    """Published per-site report stamped with run_ts as date_tracking.

    By default new_visitor is 0 for a site without any returning visitor,
    as the published report defines it; fix_new_visitors=True reports all
    of that site's visitors as new instead.
    """
    m = app_overview_metrics(hits, fix_new_visitors)
    return m.select("app_id", F.lit(run_ts).alias("date_tracking"), *APP_METRICS)


APP_TRAFFIC_SQL = """
select app_id, count(distinct idvisit) as sessions, count(*) as pageviews from hits group by app_id
"""

APP_UNIQUE_PAGEVIEWS_SQL = """
with pv as (select app_id, path, count(distinct idvisit) as u from hits group by app_id, path)
select app_id, cast(sum(u) as bigint) as unique_pageviews from pv group by app_id
"""

APP_SESSION_DURATION_SQL = """
select app_id, cast(coalesce(sum(duration), 0) as bigint) as total_session_duration from hits group by app_id
"""

APP_BOUNCES_SQL = """
with b as (select idvisit from hits group by idvisit having count(*) = 1)
select h.app_id, count(*) as bounces from hits h join b on h.idvisit = b.idvisit group by h.app_id
"""

APP_ENTRANCES_SQL = """
with s as (select idvisit, min(idtscr) as mintime from hits group by idvisit)
select h.app_id, count(*) as entrances
from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.mintime group by h.app_id
"""

APP_EXITS_SQL = """
with s as (select idvisit, max(idtscr) as maxtime from hits group by idvisit)
select h.app_id, count(*) as exits
from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.maxtime group by h.app_id
"""

_APP_OVERVIEW_TEMPLATE = """
with a as (select app_id, count(distinct idvisit) as sessions, count(*) as pageviews,
           sum(duration) as dur from hits group by app_id),
u as (select app_id, sum(n) as unique_pageviews from
      (select app_id, path, count(distinct idvisit) as n from hits group by app_id, path) group by app_id),
tv as (select app_id, count(distinct id) as total from hits group by app_id),
rv as (select app_id, count(*) as ret from
       (select app_id, id from hits group by app_id, id having min(new_visitor) = 0) group by app_id),
b as (select idvisit from hits group by idvisit having count(*) = 1),
s as (select idvisit, min(idtscr) as mintime, max(idtscr) as maxtime from hits group by idvisit),
ab as (select h.app_id, count(*) as n from hits h join b on h.idvisit = b.idvisit group by 1),
ae as (select h.app_id, count(*) as n from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.mintime group by 1),
ax as (select h.app_id, count(*) as n from hits h join s on h.idvisit = s.idvisit and h.idtscr = s.maxtime group by 1)
select a.app_id, '{{run_ts}}' as date_tracking,
  cast(a.sessions as bigint) as sessions, cast(a.pageviews as bigint) as pageviews,
  cast(coalesce(u.unique_pageviews, 0) as bigint) as unique_pageviews,
  cast({new_visitor} as bigint) as new_visitor,
  cast(coalesce(rv.ret, 0) as bigint) as return_visitor,
  cast(coalesce(ab.n, 0) as bigint) as bounces, cast(coalesce(ae.n, 0) as bigint) as entrances,
  cast(coalesce(ax.n, 0) as bigint) as exits, cast(coalesce(a.dur, 0) as bigint) as total_session_duration
from a
left join u on a.app_id = u.app_id
left join tv on a.app_id = tv.app_id
left join rv on a.app_id = rv.app_id
left join ab on a.app_id = ab.app_id
left join ae on a.app_id = ae.app_id
left join ax on a.app_id = ax.app_id
"""

APP_OVERVIEW_SQL = _APP_OVERVIEW_TEMPLATE.format(
    new_visitor="case when coalesce(rv.ret, 0) > 0 then tv.total - rv.ret else 0 end"
)

APP_OVERVIEW_FIXED_NEW_VISITORS_SQL = _APP_OVERVIEW_TEMPLATE.format(
    new_visitor="coalesce(tv.total, 0) - coalesce(rv.ret, 0)"
)

# The same report over hits with exact copies removed.
DEDUPLICATED_APP_OVERVIEW_SQL = APP_OVERVIEW_SQL.replace(" from hits", " from (select distinct * from hits)")
