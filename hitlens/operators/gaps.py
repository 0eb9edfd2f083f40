"""Sessions re-derived from hit times: a new session after more than `gap` seconds idle.

A visitor's hits are ordered in time chunks of `chunk` seconds, not as one
window over the visitor: a crawler with a third of all hits would otherwise
put all of them in one task. Each chunk is split into local sessions by the
gaps inside it; the few local sessions of a visitor are then stitched in
order, and each hit joins its final session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.keys import join_on_keys

DEFAULT_GAP = 1800


def assign_gap_sessions(
    hits: DataFrame, gap: int = DEFAULT_GAP, chunk: int | None = None, keys: tuple[str, ...] = ("app_id", "id")
) -> DataFrame:
    """Hits with `session_start`, the first hit time of their gap-based session.

    A hit starts a session when it is the visitor's first or comes more than
    `gap` seconds after the previous hit; ties and gaps of exactly `gap`
    stay in the session.
    """
    chunk = chunk or gap
    keys = list(keys)
    h = hits.withColumn("_c", F.floor(F.col("idtscr") / F.lit(chunk)))
    w = Window.partitionBy(*keys, "_c").orderBy("idtscr")
    prev = F.lag("idtscr").over(w)
    h = h.withColumn("_brk", (prev.isNull() | ((F.col("idtscr") - prev) > gap)).cast("int"))
    # Tied hits: the one that opens a session sorts first among its ties.
    w_run = (
        Window.partitionBy(*keys, "_c")
        .orderBy("idtscr", F.col("_brk").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    h = h.withColumn("_local", F.sum("_brk").over(w_run))
    local = h.groupBy(*keys, "_c", "_local").agg(F.min("idtscr").alias("_s"), F.max("idtscr").alias("_e"))
    w2 = Window.partitionBy(*keys).orderBy("_c", "_local")
    prev_end = F.lag("_e").over(w2)
    start_here = prev_end.isNull() | ((F.col("_s") - prev_end) > gap)
    stitched = local.withColumn("_start_here", start_here).select(
        *keys,
        "_c",
        "_local",
        F.last(F.when(F.col("_start_here"), F.col("_s")), ignorenulls=True)
        .over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("session_start"),
    )
    j = join_on_keys(h.drop("_brk"), stitched, [*keys, "_c", "_local"], "inner")
    return j.drop("_c", "_local")


def gap_sessions(hits: DataFrame, gap: int = DEFAULT_GAP, chunk: int | None = None) -> DataFrame:
    """(app_id, id, session_start, session_end, hits, pages, logged_sessions) per derived session."""
    s = assign_gap_sessions(hits.select("app_id", "id", "idtscr", "path", "idvisit"), gap, chunk)
    return s.groupBy("app_id", "id", "session_start").agg(
        F.max("idtscr").alias("session_end"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("path").alias("pages"),
        F.count_distinct("idvisit").alias("logged_sessions"),
    )


GAP_SESSIONS_SQL = """
with o as (select app_id, id, idtscr, path, idvisit,
   case when lag(idtscr) over w is null or idtscr - lag(idtscr) over w > 1800 then 1 else 0 end as brk
   from hits window w as (partition by app_id, id order by idtscr)),
n as (select *, sum(brk) over (partition by app_id, id order by idtscr, brk desc
        rows between unbounded preceding and current row) as sno from o)
select app_id, id, min(idtscr) as session_start, max(idtscr) as session_end, count(*) as hits,
  count(distinct path) as pages, count(distinct idvisit) as logged_sessions
from n group by app_id, id, sno
"""
