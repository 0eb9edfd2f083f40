"""Visitor metrics; a visitor is a distinct (app_id, id)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys
from hitlens.functions.time import SECONDS_PER_DAY, utc_day, week_monday


def visitor_flags(hits: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """(*scope, app_id, id, min_flag): the least non-null new_visitor flag of each visitor."""
    return hits.groupBy(*(scope or []), "app_id", "id").agg(F.min("new_visitor").alias("min_flag"))


def returning_visitors(hits: DataFrame) -> DataFrame:
    """Visitors whose least flag is 0: {1, 0} qualify, {-1, 0} and {1} do not."""
    return visitor_flags(hits).filter(F.col("min_flag") == 0).select("app_id", "id")


def visitor_counts(hits: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """(*scope, app_id, total_visitor, return_visitor) from one visitor-level aggregate."""
    return visitor_flags(hits, scope).groupBy(*(scope or []), "app_id").agg(
        F.count("id").alias("total_visitor"),
        F.count_if(F.col("min_flag") == 0).alias("return_visitor"),
    )


def app_total_visitors(hits: DataFrame) -> DataFrame:
    """(app_id, total_visitor): distinct visitor IDs per site."""
    return visitor_counts(hits).select("app_id", "total_visitor")


def app_return_visitors(hits: DataFrame) -> DataFrame:
    """(app_id, return_visitor) for sites with at least one returning visitor."""
    return (
        returning_visitors(hits).groupBy("app_id").agg(F.count(F.lit(1)).alias("return_visitor"))
    )


def new_visitor_column(total: str, returning: str, fix_new_visitors: bool):
    """New visitors as published: total minus returning, but 0 when a site has
    no returning visitor, unless fix_new_visitors corrects that to the total."""
    t = F.coalesce(F.col(total), F.lit(0))
    r = F.coalesce(F.col(returning), F.lit(0))
    if fix_new_visitors:
        return (t - r).cast("bigint")
    return F.when(r > 0, t - r).otherwise(F.lit(0)).cast("bigint")


def app_new_visitors(hits: DataFrame, fix_new_visitors: bool = False) -> DataFrame:
    """(app_id, new_visitor) per site (see new_visitor_column)."""
    return visitor_counts(hits).select(
        "app_id", new_visitor_column("total_visitor", "return_visitor", fix_new_visitors).alias("new_visitor")
    )


def visitor_frequency(hits: DataFrame) -> DataFrame:
    """Loyalty histogram: (app_id, session_count, visitors)."""
    per_visitor = hits.groupBy("app_id", "id").agg(F.count_distinct("idvisit").alias("session_count"))
    return per_visitor.groupBy("app_id", "session_count").agg(F.count(F.lit(1)).alias("visitors"))


def visitor_retention_cohorts(hits: DataFrame) -> DataFrame:
    """Weekly retention: (app_id, cohort_week, week_offset, visitors).

    Visitors are reduced to their distinct active weeks first, so the
    cohort lookup is a join of two visitor-level tables, never of raw hits.
    """
    weeks = hits.select("app_id", "id", F.col("idtscr")).groupBy("app_id", "id").agg(
        F.min("idtscr").alias("first_t")
    )
    active = hits.select("app_id", "id", week_monday("idtscr").alias("week")).distinct()
    cohort = weeks.select("app_id", "id", week_monday("first_t").alias("cohort_week"))
    j = join_on_keys(active, cohort, ["app_id", "id"], "inner")
    offset = (F.datediff(F.to_date("week"), F.to_date("cohort_week")) / F.lit(7)).cast("int")
    return (
        j.select("app_id", "cohort_week", offset.alias("week_offset"), "id")
        .groupBy("app_id", "cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


ACTIVE_DAYS = (1, 7, 28)


def rolling_active_visitors(hits: DataFrame) -> DataFrame:
    """(app_id, day, active_1d, active_7d, active_28d): distinct visitors of the days up to and including each UTC day.

    A site has a row for every day on which one of the last 28 days had a hit,
    up to the latest day in ``hits`` of any site. Repeated rows change nothing.

    A visitor seen on a day counts from then on until the window has passed or
    the visitor comes again. Adding up these starts and ends gives all windows
    from one row for each visitor and day.
    """
    seen = hits.select("app_id", "id", F.floor(F.col("idtscr") / SECONDS_PER_DAY).cast("int").alias("at")).distinct()
    again = F.lead("at").over(Window.partitionBy("app_id", "id").orderBy("at"))

    def change(at: Column, by: int, *windows: int) -> Column:
        """One visitor more or less from a day on, in some of the windows."""
        return F.struct(at.alias("at"), *(F.lit(by if n in windows else 0).alias(f"active_{n}d") for n in ACTIVE_DAYS))

    ends = [change(F.least(F.col("at") + n, F.col("again")), -1, n) for n in ACTIVE_DAYS]
    changes = seen.withColumn("again", again).select("app_id", F.inline(F.array(change(F.col("at"), 1, *ACTIVE_DAYS), *ends)))
    names = [f"active_{n}d" for n in ACTIVE_DAYS]
    by_day = changes.groupBy("app_id", "at").agg(*(F.sum(c).alias(c) for c in names))
    site = Window.partitionBy("app_id").orderBy("at")
    counted = by_day.select("app_id", "at", F.lead("at").over(site).alias("until"), *(F.sum(c).over(site).alias(c) for c in names))
    # The figures hold until the next change; after the last one nobody is active.
    days = counted.where(f"active_{max(ACTIVE_DAYS)}d > 0").withColumn("at", F.explode(F.sequence("at", F.col("until") - 1)))
    latest = hits.select(F.floor(F.max("idtscr") / SECONDS_PER_DAY)).scalar()
    day = utc_day(F.col("at").cast("long") * SECONDS_PER_DAY)
    return days.where(F.col("at") <= latest).select("app_id", day.alias("day"), *names)


def weekly_visitor_lifecycle(hits: DataFrame) -> DataFrame:
    """(app_id, week, visitors, new_, kept_, regained_ and lost_visitors): why a site's weekly audience changes.

    Weeks are UTC, named by their Monday. Visitors of a week are new in their
    first week, kept if they also came the week before, and regained otherwise;
    lost are those of the week before who stayed away. A site has a row for each
    week with visitors or losses, up to the latest week of all ``hits``.
    """
    weeks = hits.select("app_id", "id", F.to_date(week_monday("idtscr")).alias("week"))
    visits = weeks.distinct()
    by_time = Window.partitionBy("app_id", "id").orderBy("week")
    before, after = F.lag("week").over(by_time), F.lead("week").over(by_time)
    next_week = F.date_add("week", 7)
    seen = visits.select(
        "app_id",
        "week",
        F.when(before.isNull(), "new").when(F.date_add(before, 7) == F.col("week"), "kept").otherwise("regained").alias("state"),
        F.coalesce(after != next_week, F.lit(True)).alias("leaves"),
    )
    latest = weeks.agg(F.max("week")).scalar()
    lost = seen.where("leaves").select("app_id", next_week.alias("week"), F.lit("lost").alias("state")).where(F.col("week") <= latest)
    return (
        seen.drop("leaves")
        .unionByName(lost)
        .groupBy("app_id", F.col("week").cast("string").alias("week"))
        .agg(
            F.count_if(F.col("state") != "lost").alias("visitors"),
            *(F.count_if(F.col("state") == name).alias(f"{name}_visitors") for name in ("new", "kept", "regained", "lost")),
        )
    )


WEEKLY_VISITOR_LIFECYCLE_SQL = """
with v as (select distinct app_id, id, date_trunc('week', make_timestamp(idtscr * 1000000))::date as week from hits),
f as (select app_id, id, min(week) as first_week from v group by all),
w as (select app_id, week from v union select app_id, week + 7 from v where week + 7 <= (select max(week) from v)),
a as (select v.app_id, v.week, count(*) as visitors, count(*) filter (v.week = first_week) as new_visitors,
    count(b.id) as kept_visitors from v join f on f.app_id = v.app_id and f.id = v.id
  left join v b on b.app_id = v.app_id and b.id = v.id and b.week = v.week - 7 group by all)
select w.app_id, w.week::varchar as week, coalesce(a.visitors, 0) as visitors, coalesce(a.new_visitors, 0) as new_visitors,
  coalesce(a.kept_visitors, 0) as kept_visitors, coalesce(a.visitors - a.new_visitors - a.kept_visitors, 0) as regained_visitors,
  coalesce(p.visitors, 0) - coalesce(a.kept_visitors, 0) as lost_visitors
from w left join a on a.app_id = w.app_id and a.week = w.week left join a p on p.app_id = w.app_id and p.week = w.week - 7
"""

RETURNING_VISITORS_SQL = """
select app_id, id from hits group by app_id, id having min(new_visitor) = 0
"""

APP_TOTAL_VISITORS_SQL = """
select app_id, count(distinct id) as total_visitor from hits group by app_id
"""

APP_RETURN_VISITORS_SQL = """
with r as (select app_id, id from hits group by app_id, id having min(new_visitor) = 0)
select app_id, count(id) as return_visitor from r group by app_id
"""

APP_NEW_VISITORS_SQL = """
with t as (select app_id, count(distinct id) as total from hits group by app_id),
r as (select app_id, count(*) as ret from
      (select app_id, id from hits group by app_id, id having min(new_visitor) = 0) group by app_id)
select t.app_id, cast(case when r.ret > 0 then t.total - r.ret else 0 end as bigint) as new_visitor
from t left join r on t.app_id is not distinct from r.app_id
"""

VISITOR_FREQUENCY_SQL = """
with v as (select app_id, id, count(distinct idvisit) as session_count from hits group by app_id, id)
select app_id, session_count, count(*) as visitors from v group by app_id, session_count
"""

VISITOR_RETENTION_COHORTS_SQL = """
with h as (select app_id, id, idtscr,
   cast(date '1970-01-01' + cast(floor(idtscr / 86400) as integer)
        - cast(((cast(floor(idtscr / 86400) as bigint) + 3) % 7 + 7) % 7 as integer) as date) as wk
   from hits),
cw as (select app_id, id, min(wk) as cohort from h group by app_id, id),
a as (select distinct app_id, id, wk from h)
select a.app_id, strftime(cw.cohort, '%Y-%m-%d') as cohort_week,
  cast((a.wk - cw.cohort) / 7 as integer) as week_offset, count(*) as visitors
from a join cw on a.app_id is not distinct from cw.app_id and a.id is not distinct from cw.id
group by 1, 2, 3
"""

ROLLING_ACTIVE_VISITORS_SQL = """
with v as (select distinct app_id, id, idtscr // 86400 as d from hits),
c as (select distinct app_id, d + i as d from v, range(28) r(i) where d + i <= (select max(d) from v))
select c.app_id, strftime(date '1970-01-01' + cast(c.d as integer), '%Y-%m-%d') as day,
  count(distinct id) filter (where v.d = c.d) as active_1d,
  count(distinct id) filter (where v.d > c.d - 7) as active_7d, count(distinct id) as active_28d
from c join v on v.app_id = c.app_id and v.d between c.d - 27 and c.d group by c.app_id, c.d
"""
