"""Where visits come from: referring hosts and what their visitors do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys

URL_AUTHORITY = r"^\s*[A-Za-z0-9+.-]+://([^/?#\s]*)"
LOGIN_OR_PORT = r"^.*@|:[0-9]*$"


def referrer_host(url: Column) -> Column:
    """The host of a URL in lower case, without login and port; null for text that is no URL with a host."""
    host = F.lower(F.regexp_replace(F.regexp_extract(url, URL_AUTHORITY, 1), LOGIN_OR_PORT, ""))
    return F.when(host != "", host)


def referrer_domains(hits: DataFrame) -> DataFrame:
    """(app_id, host, sessions, bounces, bounce_rate) per site and referring host.

    Every hit counts with its own referrer. A session bounces if it has one hit
    over all sites; that hit names its site and host, so bounces need no join
    back to the hits.
    """
    referred = hits.select("app_id", "idvisit", referrer_host(F.col("url_ref")).alias("host"))
    sessions = (
        referred.filter(F.col("host").isNotNull()).groupBy("app_id", "host").agg(F.count_distinct("idvisit").alias("sessions"))
    )
    single = (
        referred.filter(F.col("idvisit").isNotNull())
        .groupBy("idvisit")
        .agg(F.count(F.lit(1)).alias("hits"), F.min(F.struct("app_id", "host")).alias("hit"))
        .filter((F.col("hits") == 1) & F.col("hit.host").isNotNull())
    )
    bounces = single.groupBy("hit.app_id", "hit.host").agg(F.count(F.lit(1)).alias("bounces"))
    counted = join_on_keys(sessions, bounces, ["app_id", "host"], "left").withColumn("bounces", F.coalesce("bounces", F.lit(0).cast("bigint")))
    return counted.withColumn("bounce_rate", F.try_divide("bounces", "sessions"))


REFERRER_DOMAINS_SQL = r"""
with a as (
  select app_id, idvisit, regexp_extract(url_ref, '^\s*[A-Za-z0-9+.-]+://([^/?#\s]*)', 1) as authority from hits
), h as (
  select app_id, idvisit, lower(regexp_replace(regexp_replace(authority, '^.*@', ''), ':[0-9]*$', '')) as host from a
), s as (select idvisit from hits group by idvisit having count(*) = 1)
select app_id, host, count(distinct h.idvisit) as sessions, count(distinct s.idvisit) as bounces,
       count(distinct s.idvisit) / count(distinct h.idvisit) as bounce_rate
from h left join s on h.idvisit = s.idvisit where host <> '' group by app_id, host
"""
