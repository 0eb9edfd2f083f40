"""Session-level metrics over the logged session ID (idvisit).

A session is an idvisit value taken over all sites together: an ID logged
under two sites is one session for bounce, entrance and exit flags, while
per-site session counts still count it once in each site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def session_stats(hits: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """(*scope, idvisit, hits, mintime, maxtime): one row per session, skew-safe.

    A plain aggregate, so Spark combines map-side before the shuffle and a
    huge crawler session costs one row per input partition. `scope` adds
    columns (such as a day) that split sessions further.
    """
    return hits.groupBy(*(scope or []), "idvisit").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("idtscr").alias("mintime"),
        F.max("idtscr").alias("maxtime"),
    )


def session_bounds(hits: DataFrame) -> DataFrame:
    """First and last hit time of every session: (idvisit, mintime, maxtime)."""
    return session_stats(hits).select("idvisit", "mintime", "maxtime")


def bounce_sessions(hits: DataFrame) -> DataFrame:
    """Sessions with exactly one hit row; a repeated row makes two, so no bounce."""
    return session_stats(hits).filter(F.col("hits") == 1).select("idvisit")


SPAN = 600
"""Seconds of a session whose hits are compared with its first and last time in one place."""


def _span(time: Column) -> Column:
    return F.floor(time / SPAN)


def _boundary_marks(hits: DataFrame, scope: list[str]) -> DataFrame:
    """Per session, the spans that hold its first and its last hit time: (*scope, idvisit, span, single, first, last).

    Both are in one row when they fall in the same span. ``single`` says that the session has one hit.
    """
    low, high = F.col("mintime"), F.col("maxtime")
    together = _span(low) == _span(high)
    # Both marks come from one aggregate (one scan, one shuffle).
    begin = F.struct(_span(low).alias("span"), (F.col("hits") == 1).alias("single"), low.alias("first"), F.when(together, high).alias("last"))
    end = F.struct(_span(high).alias("span"), F.lit(False).alias("single"), F.lit(None).cast("long").alias("first"), high.alias("last"))
    marks = F.when(together, F.array(begin)).otherwise(F.array(begin, end))
    return session_stats(hits, scope).select(*scope, "idvisit", F.inline(marks))


def flag_hits(hits: DataFrame, keep: list[str] | None = None, scope: list[str] | None = None) -> DataFrame:
    """Hits with int flags is_bounce, is_entrance and is_exit.

    A hit is an entrance (exit) when its idtscr equals the least (greatest)
    idtscr of its session; every tied hit counts. It is a bounce when its
    session has one row. The marks are joined on idvisit and a span of ten
    minutes, not on idvisit alone: the hits of one giant session spread over
    as many join keys as it has spans, so no single task receives it whole,
    while those of an ordinary session stay together and take less to move.
    """
    scope = list(scope or [])
    keep = keep or ["app_id", "path", "idvisit", "idtscr"]
    cols = list(dict.fromkeys(scope + keep + ["idvisit", "idtscr"]))
    marks = _boundary_marks(hits, scope)
    h = hits.select(*cols)
    cond = (h["idvisit"] == marks["idvisit"]) & (_span(h["idtscr"]) == marks["span"])
    for c in scope:
        cond = cond & h[c].eqNullSafe(marks[c])
    enters, leaves = h["idtscr"] == marks["first"], h["idtscr"] == marks["last"]
    flags = {"is_bounce": enters & marks["single"], "is_entrance": enters, "is_exit": leaves}
    return h.join(marks, cond, "left").select(
        *[h[c] for c in cols], *[F.coalesce(flag.cast("int"), F.lit(0)).alias(name) for name, flag in flags.items()]
    )


def cross_site_sessions(hits: DataFrame) -> DataFrame:
    """Session IDs logged under two or more sites.

    Columns: idvisit, sites (distinct app_id), hits (rows) and first_site,
    the app_id of the earliest hit (ties to the smallest app_id).
    """
    per_site = hits.groupBy("idvisit", "app_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("idtscr").alias("t0")
    )
    return (
        per_site.groupBy("idvisit")
        .agg(
            F.count(F.lit(1)).alias("sites"),
            F.sum("n").alias("hits"),
            # Smallest (first time, app_id) pair; NULL times sort last like min() ignores them.
            F.min(F.struct(F.col("t0").isNull().alias("nt"), F.col("t0"), F.col("app_id"))).alias("first"),
        )
        .filter(F.col("sites") >= 2)
        .select("idvisit", "sites", F.col("hits").cast("bigint").alias("hits"), F.col("first.app_id").alias("first_site"))
    )


def session_depth_histogram(hits: DataFrame) -> DataFrame:
    """Per site, how many of its sessions have 1, 2, 3, ... hits: (app_id, depth, sessions)."""
    depth = hits.groupBy("app_id", "idvisit").agg(F.count(F.lit(1)).alias("depth"))
    return depth.groupBy("app_id", "depth").agg(F.count(F.lit(1)).alias("sessions"))


def visits(parsed: DataFrame) -> DataFrame:
    """One row for each session (idvisit) of parsed log lines, with its entry, exit and totals.

    Hits equal in all logged fields count once; the copy with the first
    source_file, then line_no, stays. A session's hits are ordered by idtscr,
    source_file and line_no: the first gives id, app_id, url_ref, ref_type,
    device_type and entry_path, the last exit_path. pages counts distinct
    (app_id, path). Everything is an aggregate that Spark combines before the
    shuffle, so a session of any size is one row of each task.
    """
    fields = [c for c in parsed.columns if c not in ("source_file", "line_no")]
    line = F.min(F.struct("source_file", "line_no")).alias("line")
    hits = parsed.groupBy(*fields).agg(line)
    place = [F.col("idtscr"), F.col("line.source_file").alias("source_file"), F.col("line.line_no").alias("line_no")]
    at_entry = ["id", "app_id", "path", "url_ref", "ref_type", "device_type"]
    return (
        hits.groupBy("idvisit")
        .agg(
            F.min(F.struct(*place, *at_entry)).alias("entry"),
            F.max(F.struct(*place, "path")).alias("exit"),
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("app_id", "path").alias("pages"),
            F.sum("duration").cast("bigint").alias("logged_seconds"),
        )
        .select(
            "idvisit",
            "entry.id",
            "entry.app_id",
            F.col("entry.idtscr").alias("session_start"),
            F.col("exit.idtscr").alias("session_end"),
            "hits",
            "pages",
            F.col("entry.path").alias("entry_path"),
            F.col("exit.path").alias("exit_path"),
            "entry.url_ref",
            "entry.ref_type",
            "entry.device_type",
            "logged_seconds",
        )
    )


SESSION_BOUNDS_SQL = """
select idvisit, min(idtscr) as mintime, max(idtscr) as maxtime
from hits group by idvisit
"""

BOUNCE_SESSIONS_SQL = """
select idvisit from hits group by idvisit having count(*) = 1
"""

CROSS_SITE_SESSIONS_SQL = """
with per_site as (
  select idvisit, app_id, count(*) as n, min(idtscr) as t0 from hits group by idvisit, app_id
)
select idvisit, count(*) as sites, cast(sum(n) as bigint) as hits,
       arg_min(app_id, (t0 is null, t0, app_id)) as first_site
from per_site group by idvisit having count(*) >= 2
"""

SESSION_DEPTH_HISTOGRAM_SQL = """
with d as (select app_id, idvisit, count(*) as depth from hits group by app_id, idvisit)
select app_id, depth, count(*) as sessions from d group by app_id, depth
"""
