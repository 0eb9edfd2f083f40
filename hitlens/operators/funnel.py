"""How far sessions get through an ordered series of site sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys

STEPS = ("search", "product", "shop")
SECTION = r"^[^:/?#]+://[^/?#]*/([^/?#]*)"
"""The first part of a URL's path, behind scheme and host."""


def section(path: Column | str) -> Column:
    """The site section of a URL; null if it has no host with a slash behind it."""
    path = F.col(path) if isinstance(path, str) else path
    return F.when(path.rlike(SECTION), F.regexp_extract(path, SECTION, 1))


def section_funnel(hits: DataFrame, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """(app_id, step, section, sessions, share): sessions of each site that reach each of the ``steps`` in order.

    A session (app_id, idvisit) reaches a step at its first hit in that section
    that is not before the time it reached the step before. share is the part
    of the sessions of step 1, null where that has none. Every site of ``hits``
    has all steps. Repeated rows change nothing.

    Each step joins one row a session to the times in the next section, so that
    Spark can split a session with very many hits.
    """
    keys = ["app_id", "idvisit"]
    visited = hits.select(*keys, "idtscr", section("path").alias("section"))
    reached, counts = None, []
    for number, name in enumerate(steps, start=1):
        times = visited.where(F.col("section") == name)
        if reached is not None:
            times = join_on_keys(times.select(*keys, "idtscr").distinct(), reached, keys).where("idtscr >= reached")
        reached = times.groupBy(*keys).agg(F.min("idtscr").alias("reached"))
        counts.append(reached.groupBy("app_id").agg(F.count(F.lit(1)).alias(f"step_{number}")))
    sites = hits.select("app_id").distinct()
    for count in counts:
        sites = join_on_keys(sites, count, ["app_id"], "left")
    sites = sites.fillna(0)
    rows = [
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("section"), F.col(f"step_{i}").alias("sessions"))
        for i, name in enumerate(steps, start=1)
    ]
    share = F.when(F.col("step_1") > 0, F.col("sessions") / F.col("step_1"))
    return sites.select("app_id", "step_1", F.inline(F.array(*rows))).select(
        "app_id", "step", "section", "sessions", share.alias("share")
    )


SECTION_FUNNEL_SQL = r"""
with v as (select app_id, idvisit, idtscr, regexp_extract(path, '^[^:/?#]+://[^/?#]*/([^/?#]*)', 1) as section from hits),
a as (select app_id, idvisit, min(idtscr) as t from v where section = 'search' group by all),
b as (select v.app_id, v.idvisit, min(idtscr) as t from v join a using (app_id, idvisit)
  where section = 'product' and idtscr >= a.t group by all),
c as (select v.app_id, v.idvisit, min(idtscr) as t from v join b using (app_id, idvisit)
  where section = 'shop' and idtscr >= b.t group by all),
r as (select *, 1 as step from a union all select *, 2 from b union all select *, 3 from c),
s as (select * from (select distinct app_id from hits), (values (1, 'search'), (2, 'product'), (3, 'shop')) x(step, section)),
n as (select s.app_id, s.step, s.section, count(r.step) as sessions
  from s left join r on r.app_id = s.app_id and r.step = s.step group by all)
select app_id, step, section, sessions,
  sessions / nullif(first_value(sessions) over (partition by app_id order by step), 0) as share from n
"""
