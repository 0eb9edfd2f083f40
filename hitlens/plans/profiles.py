"""One profile for each visitor of a site, kept up to date as each day's hits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hitlens.functions.keys import join_on_keys
from hitlens.session import stored
from hitlens.sources.day_store import next_write, read_days, write_days

VISITOR = ["app_id", "id"]


def _columns(**types: str | StructType) -> StructType:
    return StructType([StructField(name, StructType().add("_", t)["_"].dataType) for name, t in types.items()])


PROFILE_SCHEMA = _columns(
    app_id="string", id="string", first_seen="long", last_seen="long", pageviews="long", sessions="long",
    logged_seconds="long", entry_path="string", last_location="string", usual_device="string",
)
WRITTEN_SCHEMA = StructType(list(PROFILE_SCHEMA.fields)).add("written", "long").add("day", "string")
VISITS_SCHEMA = _columns(
    day="string", app_id="string", id="string", idvisit="string", device_type="string", pageviews="long",
    logged_seconds="long", last_seen="long", entry=_columns(at="long", path="string"),
    place=_columns(before="long", location="string"),
)
"""What a day's hits say about a session on one kind of device. ``place`` holds the negated time, so that the least is last."""


def day_visits(hits: DataFrame) -> DataFrame:
    """Hits with a column ``day`` summed up by day, session and device (``VISITS_SCHEMA``)."""
    located = F.when(F.col("location").isNotNull(), F.struct((-F.col("idtscr")).alias("before"), "location"))
    return hits.groupBy("day", *VISITOR, "idvisit", "device_type").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.coalesce(F.sum("duration"), F.lit(0)).alias("logged_seconds"),
        F.max("idtscr").alias("last_seen"),
        F.min(F.struct(F.col("idtscr").alias("at"), "path")).alias("entry"),
        F.min(located).alias("place"),
    )


def visitor_profiles(visits: DataFrame) -> DataFrame:
    """(app_id, id, ...): the profile of each visitor in a table of ``VISITS_SCHEMA``.

    entry_path is the page of the first hit, last_location the city of the last
    hit that has one, usual_device the kind of device with most hits. Ties go to
    the least text in code point order; null is no city or device.
    """
    devices = visits.where("device_type is not null").groupBy(*VISITOR, "device_type").agg(F.sum("pageviews").alias("rows"))
    usual = devices.groupBy(*VISITOR).agg(F.min(F.struct(-F.col("rows"), "device_type"))["device_type"].alias("usual_device"))
    profiles = visits.groupBy(*VISITOR).agg(
        F.min("entry")["at"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("pageviews").alias("pageviews"),
        F.count_distinct("idvisit").alias("sessions"),
        F.sum("logged_seconds").alias("logged_seconds"),
        F.min("entry")["path"].alias("entry_path"),
        F.min("place")["location"].alias("last_location"),
    )
    return join_on_keys(profiles, usual, VISITOR, "left").select(*PROFILE_SCHEMA.fieldNames())


def update_profiles(hits: DataFrame, root: str) -> None:
    """Take all hits that arrived on some days (column ``day``) into the profiles of the store at ``root``.

    Days may come in any order. A day that comes again replaces what it said
    before, so it counts once. Only profiles of visitors seen on these days are
    worked out again, from the stored sums. Sums and profiles change in one
    step: a failed update leaves both as they were. ``day_store.create_store``
    makes an empty store.
    """
    spark = hits.sparkSession
    visits = stored(day_visits(hits), "profile_visits")
    days = visits.select("day").distinct()
    earlier = read_days(spark, root, "visits", VISITS_SCHEMA)
    touched = visits.select("day", *VISITOR)
    for kept in (earlier, read_days(spark, root, "profiles", WRITTEN_SCHEMA)):
        touched = touched.unionByName(join_on_keys(kept, days, ["day"], "left_semi").select("day", *VISITOR))
    touched = touched.groupBy(*VISITOR).agg(F.min("day").alias("day"))
    known = join_on_keys(earlier, days, ["day"], "left_anti").unionByName(visits, allowMissingColumns=True)
    profiles = visitor_profiles(join_on_keys(known, touched.drop("day"), VISITOR, "left_semi"))
    changed = join_on_keys(profiles, touched, VISITOR).withColumn("written", F.lit(next_write(spark, root)))
    write_days({"visits": visits, "profiles": changed}, days, root)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profiles as the latest finished update left them."""
    rows = read_days(spark, root, "profiles", WRITTEN_SCHEMA)
    latest = F.max_by(F.struct(*PROFILE_SCHEMA.fieldNames()), "written").alias("profile")
    return rows.groupBy(*VISITOR).agg(latest).select("profile.*")


VISITOR_PROFILES_SQL = """
with d as (select app_id, id, device_type, count(*) as n from hits where device_type is not null group by all),
u as (select app_id, id, first(device_type order by n desc, device_type) as usual_device from d group by all)
select h.app_id, h.id, min(idtscr) as first_seen, max(idtscr) as last_seen, count(*) as pageviews, count(distinct idvisit) as sessions,
  cast(coalesce(sum(duration), 0) as bigint) as logged_seconds, first(path order by idtscr, path) as entry_path,
  first(location order by idtscr desc, location) filter (location is not null) as last_location, any_value(usual_device) as usual_device
from hits h left join u on h.app_id = u.app_id and h.id = u.id group by h.app_id, h.id
"""
