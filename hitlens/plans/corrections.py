"""Daily site figures that are published on time and corrected later, for late hits and for erased visitors."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitlens.functions.keys import join_on_keys
from hitlens.functions.time import SECONDS_PER_DAY, utc_day
from hitlens.schema import STORED_HIT_SCHEMA
from hitlens.session import stored
from hitlens.sources.day_store import read_days, write_days

PUBLISH_AFTER = 3600
"""Seconds after the end of a day until its figures are published."""

ID_SLOTS = 1 << 22
"""Slots by which hits of visitors who are surely not listed are told apart."""

FIGURES = ("pageviews", "sessions", "visitors", "bounces")
FIGURES_SCHEMA = StructType().add("day", "string").add("app_id", "string")
for _name in FIGURES:
    FIGURES_SCHEMA.add(_name, "long")
DAY_HITS_SCHEMA = StructType(list(STORED_HIT_SCHEMA.fields)).add("day", "string")


def daily_figures(hits: DataFrame) -> DataFrame:
    """(day, app_id, pageviews, sessions, visitors, bounces) of hits with a column ``day``.

    A bounce is a hit whose session has no other on that day, on any site.
    """
    sessions = hits.groupBy("day", "app_id", "idvisit").agg(F.count(F.lit(1)).alias("rows"))
    by_site = sessions.groupBy("day", "app_id").agg(F.sum("rows").alias("pageviews"), F.count("idvisit").alias("sessions"))
    alone = sessions.groupBy("day", "idvisit").agg(F.sum("rows").alias("rows"), F.min("app_id").alias("app_id"))
    bounces = alone.where("rows = 1").groupBy("day", "app_id").agg(F.count(F.lit(1)).alias("bounces"))
    visitors = hits.groupBy("day", "app_id").agg(F.count_distinct("id").alias("visitors"))
    figures = join_on_keys(join_on_keys(by_site, visitors, ["day", "app_id"]), bounces, ["day", "app_id"], "left")
    return figures.fillna(0, ["bounces"]).select("day", "app_id", *FIGURES)


def _on_time() -> Column:
    """Whether a hit was received before its day's figures are published."""
    day_end = (F.floor(F.col("idtscr") / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    return F.coalesce(F.unix_micros("received_at") < (day_end + PUBLISH_AFTER) * 1_000_000, F.lit(False))


def publish_days(hits: DataFrame, root: str) -> None:
    """Store the figures of all days of ``hits``, from those received before the day is published."""
    on_time = hits.where(_on_time()).withColumn("day", utc_day("idtscr"))
    write_days({"figures": daily_figures(on_time)}, hits.select(utc_day("idtscr").alias("day")).distinct(), root)


def restate_days(hits: DataFrame, root: str) -> DataFrame:
    """Store the figures of days with late hits anew, from all ``hits``, and list what changed.

    Returns, and keeps at ``root``/changes, one row for each (day, app_id) with
    a changed figure: the published and the restated value of pageviews,
    sessions and bounces, 0 for a site without hits. Days without late hits are
    neither read again nor written.
    """
    spark, names = hits.sparkSession, ("pageviews", "sessions", "bounces")
    dated = hits.withColumn("day", utc_day("idtscr"))
    days = stored(dated.where(~_on_time()).select("day").distinct(), "late_days")
    published = join_on_keys(read_days(spark, root, "figures", FIGURES_SCHEMA), days, ["day"], "left_semi")
    restated = stored(daily_figures(join_on_keys(dated, days, ["day"], "left_semi")), "restated_figures")
    both = join_on_keys(
        published.select("day", "app_id", *(F.col(n).alias(f"published_{n}") for n in names)),
        restated.select("day", "app_id", *(F.col(n).alias(f"restated_{n}") for n in names)),
        ["day", "app_id"],
        "full",
    ).fillna(0)
    pairs = [f"{version}_{n}" for n in names for version in ("published", "restated")]
    differs = " or ".join(f"published_{n} <> restated_{n}" for n in names)
    path = f"{root.rstrip('/')}/changes/{uuid.uuid4().hex}"
    changes = both.where(differs).select("day", "app_id", *pairs)
    changes.write.parquet(path)  # read from the published figures, so written before these are replaced
    write_days({"figures": restated}, days, root)
    return spark.read.schema(changes.schema).parquet(path)


def store_hits(hits: DataFrame, root: str) -> None:
    """Store hits by UTC day of hit time, with each day's figures."""
    dated = hits.withColumn("day", utc_day("idtscr"))
    write_days({"hits": dated, "figures": daily_figures(dated)}, dated.select("day").distinct(), root)


def maybe_listed(hits: DataFrame, listed: DataFrame, how: str = "left_semi") -> DataFrame:
    """Hits whose id may be one of ``listed``, or with ``how`` "left_anti" those whose id surely isn't.

    Ids are compared by a slot number of their hash. There are so few slots that
    they fit in every task, however long the list is, so no hit is moved for this.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS))
    slots = listed.select(slot.alias("slot")).distinct()
    return hits.join(F.broadcast(slots), F.pmod(F.xxhash64(hits["id"]), F.lit(ID_SLOTS)) == slots["slot"], how)


def erase_visitors(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Remove all stored hits of the visitors in ``ids`` (one column, id) and correct the figures.

    Returns, and keeps at ``root``/erasures, one row for each (day, app_id) that
    lost hits: erased_hits, and the pageviews, sessions and visitors that
    remain. It names no visitor. Only days that lose hits are written again;
    their hits and figures change in one step, and a failed run changes
    nothing. Unknown, repeated and null ids don't matter. The replaced files
    still hold the erased hits: ``day_store.replaced_days`` lists them for
    deletion.
    """
    hits = read_days(spark, root, "hits", DAY_HITS_SCHEMA)
    listed = ids.select("id").distinct()
    erased = stored(
        maybe_listed(hits, listed).join(listed, "id", "left_semi").groupBy("day", "app_id").agg(F.count(F.lit(1)).alias("erased_hits")),
        "erased_hits",
    )
    days = erased.select("day").distinct()
    affected = join_on_keys(hits, F.broadcast(days), ["day"], "left_semi").select(*DAY_HITS_SCHEMA.fieldNames())
    checked = maybe_listed(affected, listed).join(listed, "id", "left_anti").select(*DAY_HITS_SCHEMA.fieldNames())
    others = maybe_listed(affected, listed, "left_anti")
    figures = stored(daily_figures(others.unionByName(checked)), "kept_figures")
    # The other hits are read by day already, so only the checked ones have to be brought together by day.
    kept = others.unionByName(checked.hint("rebalance", "day"))
    write_days({"hits": kept, "figures": figures}, days, root, by_day=("hits",))
    remaining = figures.select("day", "app_id", "pageviews", "sessions", "visitors")
    audit = join_on_keys(erased, remaining, ["day", "app_id"], "left").fillna(0)
    path = f"{root.rstrip('/')}/erasures/{uuid.uuid4().hex}"
    audit.write.parquet(path)
    return spark.read.schema(audit.schema).parquet(path)


RESTATE_DAILY_REPORTS_SQL = """
with h as (select app_id, idvisit, idtscr // 86400 as d,
    epoch_us(received_at) < ((idtscr // 86400 + 1) * 86400 + 3600) * 1000000 as on_time from hits),
v as (select *, 'p' as version from h where on_time union all select *, 'r' from h),
n as (select *, count(*) over (partition by version, d, idvisit) as alone from v),
f as (select d, app_id, count(*) filter (version = 'p') as pp, count(*) filter (version = 'r') as rp,
    count(distinct idvisit) filter (version = 'p') as ps, count(distinct idvisit) filter (version = 'r') as rs,
    count(*) filter (version = 'p' and alone = 1) as pb, count(*) filter (version = 'r' and alone = 1) as rb
  from n group by d, app_id)
select strftime(date '1970-01-01' + cast(d as integer), '%Y-%m-%d') as day, app_id, pp as published_pageviews,
  rp as restated_pageviews, ps as published_sessions, rs as restated_sessions, pb as published_bounces, rb as restated_bounces
from f where pp <> rp or ps <> rs or pb <> rb
"""
