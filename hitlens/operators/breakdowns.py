"""Session breakdowns: distinct sessions per site and per value of a hit attribute.

Each hit counts with its own value, so a session that shows two browsers
counts under both, and a site's rows need not add up to its sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Breakdown name -> (report name, columns grouped besides app_id).
BREAKDOWNS: dict[str, tuple[str, list[str]]] = {
    "os_type": ("os", ["os_type"]),
    "browser_type": ("browser", ["browser_type"]),
    "device_type": ("device", ["device_type"]),
    "location": ("location", ["location"]),
    "language": ("language", ["language"]),
    "referrer": ("referal", ["url_ref", "ref_type"]),
}


def sessions_by(hits: DataFrame, *dimensions: str) -> DataFrame:
    """(app_id, *dimensions, sessions): distinct idvisit per site and value."""
    return hits.groupBy("app_id", *dimensions).agg(F.count_distinct("idvisit").alias("sessions"))


def sessions_by_os(hits: DataFrame) -> DataFrame:
    return sessions_by(hits, "os_type")


def sessions_by_browser(hits: DataFrame) -> DataFrame:
    return sessions_by(hits, "browser_type")


def sessions_by_device(hits: DataFrame) -> DataFrame:
    return sessions_by(hits, "device_type")


def sessions_by_location(hits: DataFrame) -> DataFrame:
    """Sessions per city; the geographic code ct_code is ignored."""
    return sessions_by(hits, "location")


def sessions_by_language(hits: DataFrame) -> DataFrame:
    return sessions_by(hits, "language")


def sessions_by_referrer(hits: DataFrame) -> DataFrame:
    """Sessions per (url_ref, ref_type); the text 'null' is an ordinary referrer."""
    return sessions_by(hits, "url_ref", "ref_type")


def sessions_by_dimensions(hits: DataFrame) -> DataFrame:
    """All six breakdowns in one long table (dimension, app_id, value, ref_type, sessions).

    One scan: hits are first cut to their distinct (site, session, values)
    combinations, which are few per session, then each combination is
    stacked into six (dimension, value) rows and sessions are counted once
    per dimension value. The combinations of a session are brought together
    before they are stacked, so that the six times as many rows stay in place.
    """
    dims = ["os_type", "browser_type", "device_type", "location", "language"]
    combos = hits.select("app_id", "idvisit", *dims, "url_ref", "ref_type").distinct()
    combos = combos.repartition("app_id", "idvisit")
    null_int = F.lit(None).cast("int")
    stacked = combos.select(
        "app_id",
        "idvisit",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), null_int.alias("ref_type"))
                    for d in dims
                ],
                F.struct(
                    F.lit("referrer").alias("dimension"),
                    F.col("url_ref").alias("value"),
                    F.col("ref_type").alias("ref_type"),
                ),
            )
        ).alias("d"),
    ).select("d.dimension", "app_id", "d.value", "d.ref_type", "idvisit")
    return stacked.groupBy("dimension", "app_id", "value", "ref_type").agg(
        F.count_distinct("idvisit").alias("sessions")
    )


def _breakdown_sql(col: str) -> str:
    return f"select app_id, {col}, count(distinct idvisit) as sessions from hits group by app_id, {col}"


SESSIONS_BY_OS_SQL = _breakdown_sql("os_type")
SESSIONS_BY_BROWSER_SQL = _breakdown_sql("browser_type")
SESSIONS_BY_DEVICE_SQL = _breakdown_sql("device_type")
SESSIONS_BY_LOCATION_SQL = _breakdown_sql("location")
SESSIONS_BY_LANGUAGE_SQL = _breakdown_sql("language")
SESSIONS_BY_REFERRER_SQL = _breakdown_sql("url_ref, ref_type")

SESSIONS_BY_DIMENSIONS_SQL = " union all ".join(
    [
        f"select '{d}' as dimension, app_id, {d} as value, cast(null as integer) as ref_type, "
        f"count(distinct idvisit) as sessions from hits group by app_id, {d}"
        for d in ["os_type", "browser_type", "device_type", "location", "language"]
    ]
    + [
        "select 'referrer' as dimension, app_id, url_ref as value, ref_type, "
        "count(distinct idvisit) as sessions from hits group by app_id, url_ref, ref_type"
    ]
)
