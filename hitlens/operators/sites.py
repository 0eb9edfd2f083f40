"""Reports that combine hits with the site registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.time import zoned_day
from hitlens.operators.apps import APP_OVERVIEW_SQL, app_overview_metrics

DIRECTORY_METRICS = ["sessions", "pageviews", "new_visitor", "return_visitor", "bounces"]


def site_directory_overview(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Every registered site with name, domain, status and its report figures (0 without hits).

    Figures are computed over all hits first, so session flags are judged
    over all sites; unregistered site IDs then drop out in the join. IDs
    match exactly, with no trimming.
    """
    m = app_overview_metrics(hits)
    reg = sites.select("app_id", "site_name", "domain", "status")
    j = reg.join(m, "app_id", "left")
    return j.select(
        "app_id",
        "site_name",
        "domain",
        "status",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in DIRECTORY_METRICS],
    )


def unknown_site_hits(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Hits whose app_id is not in the registry, per app_id: hits, sessions, first_hit, last_hit."""
    unknown = hits.join(sites.select("app_id"), "app_id", "left_anti")
    return unknown.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("idvisit").alias("sessions"),
        F.min("idtscr").alias("first_hit"),
        F.max("idtscr").alias("last_hit"),
    )


def weekly_site_digest(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """A summary of each active site for each week with hits, to send to the site's owner.

    Columns: app_id, week (its Monday), site_name, pageviews, sessions, visitors,
    previous_pageviews (of the week before, 0 if none), top_page (most hits) and
    top_referrer (most sessions). Weeks follow the site's own time zone, UTC if
    it has none. The site's own pages are no referrers, nor is the text 'null'.
    Ties go to the first text in code point order.
    """
    active = sites.where("status = 'active'").select("app_id", "site_name", "domain", "time_zone")
    local_day = zoned_day("idtscr", F.coalesce("time_zone", F.lit("UTC"))).cast("date")
    dated = hits.select("app_id", "idtscr", "idvisit", "id", "path", "url_ref").join(active, "app_id")
    dated = dated.withColumn("week", F.trunc(local_day, "week"))
    keys = ["app_id", "week"]
    most = F.struct(-F.col("n"), F.col("text"))
    views = dated.groupBy(*keys, F.col("path").alias("text")).agg(F.count(F.lit(1)).alias("n"))
    top_pages = views.groupBy(*keys).agg(F.sum("n").alias("pageviews"), F.min(most)["text"].alias("top_page"))
    referred = dated.where(~F.contains("url_ref", "domain") & (F.col("url_ref") != "null"))
    sources = referred.groupBy(*keys, F.col("url_ref").alias("text")).agg(F.count_distinct("idvisit").alias("n"))
    top_referrers = sources.groupBy(*keys).agg(F.min(most)["text"].alias("top_referrer"))
    audience = dated.groupBy(*keys).agg(
        F.count_distinct("idvisit").alias("sessions"), F.count_distinct("id").alias("visitors")
    )
    before = top_pages.select("app_id", F.date_add("week", 7).alias("week"), F.col("pageviews").alias("previous_pageviews"))
    return (
        top_pages.join(audience, keys)
        .join(before, keys, "left")
        .join(top_referrers, keys, "left")
        .join(active, "app_id")
        .fillna(0, ["previous_pageviews"])
        .select(
            "app_id", F.col("week").cast("string").alias("week"), "site_name", "pageviews", "sessions", "visitors",
            "previous_pageviews", "top_page", "top_referrer",
        )
    )


WEEKLY_SITE_DIGEST_SQL = """
with h as (select h.*, site_name, domain,
    date_trunc('week', timezone(coalesce(time_zone, 'UTC'), to_timestamp(idtscr)))::date as week
  from hits h join sites s on h.app_id = s.app_id where status = 'active'),
w as (select app_id, week, any_value(site_name) as site_name, count(*) as pageviews, count(distinct idvisit) as sessions,
  count(distinct id) as visitors from h group by all),
p as (select app_id, week, path, row_number() over (partition by app_id, week order by count(*) desc, path) as place
  from h group by app_id, week, path),
r as (select app_id, week, url_ref, row_number() over (partition by app_id, week order by count(distinct idvisit) desc, url_ref) as place
  from h where url_ref <> 'null' and not contains(url_ref, domain) group by app_id, week, url_ref)
select w.app_id, w.week::varchar as week, w.site_name, w.pageviews, w.sessions, w.visitors,
  coalesce(b.pageviews, 0) as previous_pageviews, p.path as top_page, r.url_ref as top_referrer
from w left join w b on b.app_id = w.app_id and b.week = w.week - 7
join p on p.app_id = w.app_id and p.week = w.week and p.place = 1
left join r on r.app_id = w.app_id and r.week = w.week and r.place = 1
"""

UNKNOWN_SITE_HITS_SQL = """
select app_id, count(*) as hits, count(distinct idvisit) as sessions, min(idtscr) as first_hit,
  max(idtscr) as last_hit
from hits where app_id not in (select app_id from sites where app_id is not null) group by app_id
"""

SITE_DIRECTORY_OVERVIEW_SQL = (
    "with o as (" + APP_OVERVIEW_SQL.format(run_ts="") + ") "
    "select s.app_id, s.site_name, s.domain, s.status, "
    "coalesce(o.sessions, 0) as sessions, coalesce(o.pageviews, 0) as pageviews, "
    "coalesce(o.new_visitor, 0) as new_visitor, coalesce(o.return_visitor, 0) as return_visitor, "
    "coalesce(o.bounces, 0) as bounces from sites s left join o on s.app_id = o.app_id"
)
