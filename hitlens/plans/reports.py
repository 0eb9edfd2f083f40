"""The eight published reports, their stamped layouts and the stacked long form."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.keys import zero_fill
from hitlens.operators.apps import app_overview_metrics
from hitlens.operators.breakdowns import BREAKDOWNS, sessions_by_dimensions
from hitlens.operators.pages import page_flag_counts, page_overview_metrics
from hitlens.schema import HIT_COLUMNS, REPORT_COLUMNS, REPORT_NAMES, REPORTS
from hitlens.session import stored

# The hit columns any report reads; everything else is pruned.
REPORT_INPUT_COLUMNS = [
    "id",
    "app_id",
    "path",
    "ref_type",
    "url_ref",
    "idtscr",
    "idvisit",
    "new_visitor",
    "location",
    "language",
    "browser_type",
    "os_type",
    "device_type",
    "duration",
    "path_duration",
]


def run_stamp(now: datetime | None = None) -> str:
    """One processing time for a whole run, UTC, 'yyyy-MM-dd HH:mm:ss.SSS'."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.") + f"{now.microsecond // 1000:03d}"


def zero_fill_metrics(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL counts and sums (left by outer joins) with 0, as bigint.

    Without `columns`, every integer column except ref_type is filled.
    """
    numeric = {"bigint", "int", "smallint", "tinyint"}
    cols = columns or [
        f.name for f in df.schema.fields if f.dataType.simpleString() in numeric and f.name != "ref_type"
    ]
    return zero_fill(df, cols)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose hits and report tables to Spark SQL under their names (temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def stamp_run(df: DataFrame, run_ts: str) -> DataFrame:
    """Add date_tracking = run_ts to every row."""
    return df.withColumn("date_tracking", F.lit(run_ts))


def report_layout(df: DataFrame, name: str) -> DataFrame:
    """Select a report's published columns in published order."""
    return df.select(*REPORT_COLUMNS[name])


def compute_report_metrics(hits: DataFrame, fix_new_visitors: bool = False) -> dict[str, DataFrame]:
    """The eight reports without the run stamp, keyed by report name.

    What several reports need is computed once and stored: the page counts, with
    their session flags, and the breakdowns. Both are far smaller than the hits.
    """
    counts = stored(page_flag_counts(hits), "page_counts")
    breakdowns = stored(sessions_by_dimensions(hits), "session_breakdowns")
    out = {
        "app_overview": app_overview_metrics(hits, fix_new_visitors, counts=counts),
        "page_overview": page_overview_metrics(hits, counts=counts),
    }
    for dimension, (report, cols) in BREAKDOWNS.items():
        values = [F.col(stacked).alias(c) for stacked, c in zip(("value", "ref_type"), cols)]
        out[report] = breakdowns.filter(F.col("dimension") == dimension).select("app_id", *values, "sessions")
    return out


def compute_reports(
    hits: DataFrame, run_ts: str, fix_new_visitors: bool = False
) -> dict[str, DataFrame]:
    """The eight published reports, stamped and in published column order."""
    m = compute_report_metrics(hits, fix_new_visitors)
    return {name: report_layout(stamp_run(df, run_ts), name) for name, df in m.items()}


def stack_report(df: DataFrame, name: str, scope: list[str] | None = None) -> DataFrame:
    """One report in long form: (*scope, report, app_id, key1, key2, date_tracking, metric, value)."""
    scope = list(scope or [])
    keys, metrics = REPORTS[name]
    extra = [k for k in keys if k != "app_id"]
    key1 = F.col(extra[0]).cast("string") if len(extra) >= 1 else F.lit(None).cast("string")
    key2 = F.col(extra[1]).cast("string") if len(extra) >= 2 else F.lit(None).cast("string")
    stamp = F.col("date_tracking") if "date_tracking" in df.columns else F.lit(None).cast("string")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])
    )
    return df.select(
        *scope,
        F.lit(name).alias("report"),
        F.col("app_id"),
        key1.alias("key1"),
        key2.alias("key2"),
        stamp.alias("date_tracking"),
        pairs.alias("_mv"),
    ).select(*scope, "report", "app_id", "key1", "key2", "date_tracking", "_mv.metric", "_mv.value")


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports stacked into one long table."""
    parts = [stack_report(reports[name], name) for name in REPORT_NAMES if name in reports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _input_columns_check() -> None:
    missing = [c for c in REPORT_INPUT_COLUMNS if c not in HIT_COLUMNS]
    assert not missing, missing


_input_columns_check()
