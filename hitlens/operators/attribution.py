"""Which referrers and campaigns bring visitors, and which of them led to a goal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys
from hitlens.operators.funnel import section
from hitlens.operators.sessions import bounce_sessions


def goal_attribution(hits: DataFrame, sites: DataFrame, goal: str = "shop") -> DataFrame:
    """(app_id, source, first_touch, last_touch, shared_credit): converted visitors credited to each referrer.

    A visitor of a site converts once, at its first hit in the section ``goal``.
    Its touches are the times and referrers of its hits up to that second,
    without the site's own pages and the text 'null'; repeated hits are one
    touch. The first and the last touch get the visitor whole, all touches share
    it evenly. Ties go to the first referrer in code point order. Visitors
    without a touch count for the source null, so each column sums up to the
    site's converted visitors.

    Touches are summed by referrer before they meet in one visitor, so a visitor
    with very many hits is no burden for a single task.
    """
    visitor = ["app_id", "id"]
    converted = hits.where(section("path") == goal).groupBy(*visitor).agg(F.min("idtscr").alias("goal_at"))
    domains = sites.select("app_id", "domain")
    external = hits.where("url_ref <> 'null'").select(*visitor, "idtscr", "url_ref").join(domains, "app_id", "left")
    external = external.where(F.col("domain").isNull() | ~F.contains("url_ref", "domain"))
    touches = join_on_keys(external.drop("domain"), converted, visitor).where("idtscr <= goal_at")
    sources = touches.groupBy(*visitor, F.col("url_ref").alias("source")).agg(
        F.count_distinct("idtscr").alias("touches"), F.min("idtscr").alias("first"), F.max("idtscr").alias("last")
    )
    ends = sources.groupBy(*visitor).agg(
        F.sum("touches").alias("all_touches"),
        F.min(F.struct("first", "source"))["source"].alias("first_source"),
        F.min(F.struct(-F.col("last"), F.col("source")))["source"].alias("last_source"),
    )
    credited = join_on_keys(join_on_keys(converted, ends, visitor, "left"), sources, visitor, "left")
    return credited.groupBy("app_id", "source").agg(
        F.count_if(F.col("source").eqNullSafe(F.col("first_source"))).alias("first_touch"),
        F.count_if(F.col("source").eqNullSafe(F.col("last_source"))).alias("last_touch"),
        F.sum(F.coalesce(F.col("touches") / F.col("all_touches"), F.lit(1.0))).alias("shared_credit"),
    )


def first_touch_referrers(hits: DataFrame) -> DataFrame:
    """(app_id, source, visitors, returned, sessions): the referrers that first brought a site's visitors.

    A visitor's source is the referrer of its first hit, the first one in code
    point order if hits tie, and null if none of these has one; the text 'null'
    is none. returned are the visitors with two sessions or more.
    """
    referrer = F.nullif("url_ref", F.lit("null"))
    first = F.min(F.struct(F.col("idtscr"), referrer.isNull().alias("none"), referrer.alias("source")))
    visitors = hits.groupBy("app_id", "id").agg(first["source"].alias("source"), F.count_distinct("idvisit").alias("visits"))
    return visitors.groupBy("app_id", "source").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("visits") > 1).alias("returned"), F.sum("visits").alias("sessions")
    )


def campaign_traffic(hits: DataFrame) -> DataFrame:
    """(app_id, source, pageviews, sessions, visitors, bounces): traffic by the utm_source tag of the URLs viewed.

    Only the first tag of a URL counts, as it is written; hits with no tag or an
    empty one are left out. Bounces are hits whose session has no other hit.
    """
    query = F.regexp_extract("path", r"^[^?]*\?([^#]*)", 1)
    source = F.regexp_extract(query, "(?:^|&)utm_source=([^&]*)", 1)
    tagged = hits.select("app_id", "idvisit", "id", source.alias("source")).where("source <> ''")
    alone = bounce_sessions(hits).select("idvisit", F.lit(True).alias("alone"))
    return join_on_keys(tagged, alone, ["idvisit"], "left").groupBy("app_id", "source").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_distinct("idvisit").alias("sessions"),
        F.count_distinct("id").alias("visitors"),
        F.count_if("alone").alias("bounces"),
    )


FIRST_TOUCH_REFERRERS_SQL = """
with f as (select *, idtscr = min(idtscr) over (partition by app_id, id) as is_first from hits),
v as (select app_id, id, min(url_ref) filter (is_first and url_ref <> 'null') as source, count(distinct idvisit) as n from f group by all)
select app_id, source, count(*) as visitors, count(*) filter (n > 1) as returned, sum(n)::bigint as sessions from v group by all
"""

CAMPAIGN_TRAFFIC_SQL = """
with q as (select *, count(*) over (partition by idvisit) as n,
  string_split(string_split(substr(path, nullif(strpos(path, '?'), 0) + 1), '#')[1], '&') as parameters from hits),
s as (select *, substr(list_filter(parameters, lambda p: starts_with(p, 'utm_source='))[1], 12) as source from q)
select app_id, source, count(*) as pageviews, count(distinct idvisit) as sessions, count(distinct id) as visitors,
  count(*) filter (n = 1) as bounces from s where source <> '' group by all
"""

GOAL_ATTRIBUTION_SQL = r"""
with g as (select app_id, id, min(idtscr) as goal_at from hits
  where regexp_extract(path, '^[^:/?#]+://[^/?#]*/([^/?#]*)', 1) = 'shop' group by all),
t as (select distinct g.app_id, g.id, idtscr, url_ref as source from g join hits h on h.app_id = g.app_id and h.id = g.id
  left join sites s on s.app_id = g.app_id
  where idtscr <= goal_at and url_ref <> 'null' and (domain is null or not contains(url_ref, domain))),
c as (select app_id, source, 1.0::double / count(*) over v as part,
    row_number() over (v order by idtscr, source) as from_first, row_number() over (v order by idtscr desc, source) as from_last
  from t window v as (partition by app_id, id)
  union all select app_id, null, 1, 1, 1 from g where (app_id, id) not in (select (app_id, id) from t))
select app_id, source, count(*) filter (from_first = 1) as first_touch, count(*) filter (from_last = 1) as last_touch,
  sum(part) as shared_credit from c group by all
"""
