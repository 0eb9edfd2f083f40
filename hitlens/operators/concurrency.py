"""How many sessions are open at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys
from hitlens.functions.time import SECONDS_PER_DAY, utc_day


def peak_concurrent_sessions(hits: DataFrame) -> DataFrame:
    """(app_id, day, peak_sessions, peak_at): the most sessions open at one second of each day with hits.

    A session (app_id, idvisit) is open from its first to its last hit, both
    seconds included, also over midnight. peak_at is the earliest second of the
    UTC day with that number. Repeated rows change nothing.

    Starts and ends are summed by second, and the running sum is taken within
    each day on top of the sessions still open from the days before. So no task
    orders more of a site than the seconds of one day.
    """
    day = F.floor(F.col("at") / SECONDS_PER_DAY)
    sessions = hits.groupBy("app_id", "idvisit").agg(F.min("idtscr").alias("first"), F.max("idtscr").alias("last"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(False).alias("has_hits"))
    changes = sessions.select("app_id", F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1))))
    # A day's first second can hold its peak without any start or end.
    midnights = hits.select(
        "app_id", (F.floor(F.col("idtscr") / SECONDS_PER_DAY) * SECONDS_PER_DAY).alias("at")
    ).distinct()
    moments = (
        changes.unionByName(midnights.select("app_id", "at", F.lit(0).alias("change"), F.lit(True).alias("has_hits")))
        .groupBy("app_id", "at")
        .agg(F.sum("change").alias("change"), F.max("has_hits").alias("has_hits"))
        .withColumn("day", day)
    )
    days = moments.groupBy("app_id", "day").agg(F.sum("change").alias("change"), F.max("has_hits").alias("has_hits"))
    before = Window.partitionBy("app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.coalesce(F.sum("change").over(before), F.lit(0))).where("has_hits")
    within = Window.partitionBy("app_id", "day").orderBy("at")
    counted = join_on_keys(
        moments.select("app_id", "day", "at", F.sum("change").over(within).alias("more")),
        carried.select("app_id", "day", "carried"),
        ["app_id", "day"],
    )
    peak = F.max(F.struct((F.col("carried") + F.col("more")).alias("sessions"), (-F.col("at")).alias("earliest")))
    return (
        counted.groupBy("app_id", "day")
        .agg(peak.alias("peak"))
        .select(
            "app_id",
            utc_day(-F.col("peak.earliest")).alias("day"),
            F.col("peak.sessions").alias("peak_sessions"),
            (-F.col("peak.earliest")).alias("peak_at"),
        )
    )


PEAK_CONCURRENT_SESSIONS_SQL = """
with s as (select app_id, min(idtscr) as a, max(idtscr) as b from hits group by app_id, idvisit),
d as (select distinct app_id, idtscr // 86400 as d from hits),
t as (select app_id, d, d * 86400 as t from d
  union select app_id, d, a from d join s using (app_id) where a // 86400 = d),
n as (select t.app_id, t.d, t.t, count(s.a) as sessions
  from t left join s on s.app_id = t.app_id and t.t between s.a and s.b group by all)
select app_id, strftime(date '1970-01-01' + cast(d as integer), '%Y-%m-%d') as day,
  max(sessions) as peak_sessions, arg_min(t, (-sessions, t)) as peak_at
from n group by app_id, d
"""
