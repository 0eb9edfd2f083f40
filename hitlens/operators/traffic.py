"""Traffic over time: hourly and daily series, local calendars, lateness and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys
from hitlens.functions.time import epoch_seconds, hour_start, utc_day, zoned_day
from hitlens.operators.apps import APP_METRICS, app_overview_metrics


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """(app_id, hour_start, pageviews, sessions, visitors) per UTC hour of hit time."""
    return hits.groupBy("app_id", hour_start("idtscr").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_distinct("idvisit").alias("sessions"),
        F.count_distinct("id").alias("visitors"),
    )


def daily_app_overview(hits: DataFrame, fix_new_visitors: bool = False) -> DataFrame:
    """The per-site report per UTC day of hit time, each day treated as its own input.

    The day joins the session key, so a session spanning midnight is a
    session on both days with flags judged within each.
    """
    m = app_overview_metrics(hits.withColumn("day", utc_day("idtscr")), fix_new_visitors, ["day"])
    return m.select("day", "app_id", *APP_METRICS)


def site_local_daily_traffic(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """(app_id, local_day, pageviews, sessions) by calendar day in each site's zone.

    The zone comes from the registry (UTC when missing or unknown). The
    registry is one row per site; the join is left to adaptive execution,
    which broadcasts it when its measured size is small.
    """
    zones = sites.select("app_id", F.col("time_zone")).dropDuplicates(["app_id"])
    j = hits.select("app_id", "idtscr", "idvisit").join(zones, "app_id", "left")
    zone = F.coalesce(F.col("time_zone"), F.lit("UTC"))
    return j.groupBy("app_id", zoned_day("idtscr", zone).alias("local_day")).agg(
        F.count(F.lit(1)).alias("pageviews"), F.count_distinct("idvisit").alias("sessions")
    )


def late_arrivals(hits: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """(app_id, day, hits, late_hits, max_delay_seconds); delay = received_at - idtscr, floored."""
    delay = F.floor(epoch_seconds("received_at") - F.col("idtscr")).cast("bigint")
    return (
        hits.select("app_id", utc_day("idtscr").alias("day"), delay.alias("delay"))
        .groupBy("app_id", "day")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("delay") > threshold_seconds).alias("late_hits"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def hourly_traffic_anomalies(hits: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Site hours whose page views lie more than `threshold` MADs from the site's median hour.

    Exact medians over the per-hour series (hours x sites rows, small
    next to hits): median and MAD are Spark's exact percentile aggregates.
    """
    hourly = hits.groupBy("app_id", hour_start("idtscr").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    med = hourly.groupBy("app_id").agg(F.median("pageviews").alias("median"))
    dev = join_on_keys(hourly, med, ["app_id"], "inner")
    mad = dev.groupBy("app_id").agg(F.median(F.abs(F.col("pageviews") - F.col("median"))).alias("mad"))
    j = join_on_keys(dev, mad, ["app_id"], "inner")
    return j.filter(
        (F.col("mad") > 0) & (F.abs(F.col("pageviews") - F.col("median")) > F.lit(threshold) * F.col("mad"))
    ).select(
        "app_id",
        "hour_start",
        "pageviews",
        F.col("median").cast("double"),
        F.col("mad").cast("double"),
        ((F.col("pageviews") - F.col("median")) / F.col("mad")).cast("double").alias("score"),
    )


HOURLY_TRAFFIC_SQL = """
select app_id, idtscr - ((idtscr % 3600) + 3600) % 3600 as hour_start, count(*) as pageviews,
  count(distinct idvisit) as sessions, count(distinct id) as visitors
from hits group by 1, 2
"""

LATE_ARRIVALS_SQL = """
with h as (select app_id, strftime(to_timestamp(idtscr) at time zone 'UTC', '%Y-%m-%d') as day,
  cast(floor(epoch_us(received_at) / 1000000.0 - idtscr) as bigint) as delay from hits)
select app_id, day, count(*) as hits, count(*) filter (where delay > 3600) as late_hits,
  max(delay) as max_delay_seconds from h group by app_id, day
"""

HOURLY_TRAFFIC_ANOMALIES_SQL = """
with h as (select app_id, idtscr - ((idtscr % 3600) + 3600) % 3600 as hour_start, count(*) as pageviews
           from hits group by 1, 2),
m as (select app_id, median(pageviews) as med from h group by app_id),
d as (select h.*, m.med from h join m on h.app_id is not distinct from m.app_id),
a as (select app_id, median(abs(pageviews - med)) as mad from d group by app_id)
select d.app_id, d.hour_start, d.pageviews, cast(d.med as double) as median, cast(a.mad as double) as mad,
  cast((d.pageviews - d.med) / a.mad as double) as score
from d join a on d.app_id is not distinct from a.app_id
where a.mad > 0 and abs(d.pageviews - d.med) > 5 * a.mad
"""

SITE_LOCAL_DAILY_TRAFFIC_SQL = """
with z as (select app_id, any_value(time_zone) as tz from sites group by app_id),
h as (select h.app_id, h.idvisit,
  strftime(timezone(coalesce(z.tz, 'UTC'), to_timestamp(h.idtscr)), '%Y-%m-%d') as local_day
  from hits h left join z on h.app_id = z.app_id)
select app_id, local_day, count(*) as pageviews, count(distinct idvisit) as sessions from h group by 1, 2
"""

# Per-day report: the day is part of every session and visitor key.
DAILY_APP_OVERVIEW_SQL = """
with h as (select *, strftime(to_timestamp(idtscr) at time zone 'UTC', '%Y-%m-%d') as day from hits),
a as (select day, app_id, count(distinct idvisit) as sessions, count(*) as pageviews, sum(duration) as dur
      from h group by day, app_id),
u as (select day, app_id, sum(n) as unique_pageviews from
      (select day, app_id, path, count(distinct idvisit) as n from h group by 1, 2, 3) group by 1, 2),
tv as (select day, app_id, count(distinct id) as total from h group by 1, 2),
rv as (select day, app_id, count(*) as ret from
       (select day, app_id, id from h group by 1, 2, 3 having min(new_visitor) = 0) group by 1, 2),
b as (select day, idvisit from h group by 1, 2 having count(*) = 1),
s as (select day, idvisit, min(idtscr) as mintime, max(idtscr) as maxtime from h group by 1, 2),
ab as (select h.day, h.app_id, count(*) as n from h join b on h.day = b.day and h.idvisit = b.idvisit group by 1, 2),
ae as (select h.day, h.app_id, count(*) as n from h join s on h.day = s.day and h.idvisit = s.idvisit
       and h.idtscr = s.mintime group by 1, 2),
ax as (select h.day, h.app_id, count(*) as n from h join s on h.day = s.day and h.idvisit = s.idvisit
       and h.idtscr = s.maxtime group by 1, 2)
select a.day, a.app_id, a.sessions, a.pageviews, cast(coalesce(u.unique_pageviews, 0) as bigint) as unique_pageviews,
  cast(case when coalesce(rv.ret, 0) > 0 then tv.total - rv.ret else 0 end as bigint) as new_visitor,
  cast(coalesce(rv.ret, 0) as bigint) as return_visitor, cast(coalesce(ab.n, 0) as bigint) as bounces,
  cast(coalesce(ae.n, 0) as bigint) as entrances, cast(coalesce(ax.n, 0) as bigint) as exits,
  cast(coalesce(a.dur, 0) as bigint) as total_session_duration
from a
left join u on a.day = u.day and a.app_id = u.app_id
left join tv on a.day = tv.day and a.app_id = tv.app_id
left join rv on a.day = rv.day and a.app_id = rv.app_id
left join ab on a.day = ab.day and a.app_id = ab.app_id
left join ae on a.day = ae.day and a.app_id = ae.app_id
left join ax on a.day = ax.day and a.app_id = ax.app_id
"""
