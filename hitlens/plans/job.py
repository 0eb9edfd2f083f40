"""The whole report job and its scheduled, incremental and idempotent variants.

The job reads raw hit-log lines, parses and checks them in one pass that
writes accepted hits and quarantined lines as tables in the shared folder,
computes the eight reports from the written hits and appends them, stamped
with one run time. Writing the parsed hits cuts the lineage: later stages
and any retry after a lost executor read the table, not the raw log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.time import utc_day
from hitlens.operators.apps import app_overview_metrics
from hitlens.operators.breakdowns import BREAKDOWNS
from hitlens.operators.pages import page_overview_metrics
from hitlens.operators.sessions import visits
from hitlens.plans.reports import (
    REPORT_INPUT_COLUMNS,
    compute_reports,
    stack_report,
    stamp_run,
)
from hitlens.session import new_run_dir
from hitlens.sources.hitlog import (
    RejectedLinesError,
    parsed_file_schema,
    read_hit_log,
    read_parsed_hits,
    read_quarantine,
    write_parsed,
)
from hitlens.sources.report_store import append_reports, read_run
from hitlens.schema import HIT_COLUMNS, REPORT_NAMES

ON_ERROR_MODES = ("fail", "quarantine")


def _lines_of(spark: SparkSession, log: str | list[str] | DataFrame | None) -> DataFrame:
    if log is None or (isinstance(log, (str, list)) and not log):
        raise ValueError("a log path is required")
    if isinstance(log, DataFrame):
        return log.select("source_file", "line_no", "value")
    return read_hit_log(spark, log)


def ingest_log(
    spark: SparkSession,
    log: str | list[str] | DataFrame,
    work_dir: str | None = None,
    on_error: str = "fail",
) -> tuple[DataFrame, DataFrame, str]:
    """Parse a log into written tables; returns (hits, quarantine, work_dir).

    on_error='fail' (the default) raises RejectedLinesError
    when any line is rejected; the quarantine table is still written so the
    bad lines can be traced to their file and line.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    lines = _lines_of(spark, log)
    work_dir = work_dir or new_run_dir(spark, "ingest")
    write_parsed(lines, f"{work_dir}/parsed")
    hits = read_parsed_hits(spark, f"{work_dir}/parsed")
    rejects = read_quarantine(spark, f"{work_dir}/parsed")
    if on_error == "fail":
        bad = rejects.limit(1).count()
        if bad:
            raise RejectedLinesError(f"rejected log lines; see quarantine under {work_dir}/parsed")
    return hits, rejects, work_dir


def analyze(
    spark: SparkSession,
    log: str | list[str] | DataFrame,
    run_ts: str,
    on_error: str = "fail",
    fix_new_visitors: bool = False,
    work_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Turn a hit log into the eight stamped reports."""
    hits, _, _ = ingest_log(spark, log, work_dir, on_error)
    return compute_reports(hits.select(*REPORT_INPUT_COLUMNS), run_ts, fix_new_visitors)


def hits_to_reports(hits: DataFrame, run_ts: str, report_root: str, fix_new_visitors: bool = False) -> DataFrame:
    """Compute the eight reports of a hits table and append each to its own table.

    Returns this run's rows read back from the report store, stacked in one long table.
    """
    append_reports(compute_reports(hits.select(*REPORT_INPUT_COLUMNS), run_ts, fix_new_visitors), report_root)
    return read_run(hits.sparkSession, report_root, run_ts)


def log_to_reports(
    spark: SparkSession,
    log: str | list[str] | DataFrame,
    run_ts: str,
    report_root: str,
    on_error: str = "fail",
    fix_new_visitors: bool = False,
) -> DataFrame:
    """The whole job: parse, check, compute and append the eight reports.

    In strict mode a single rejected line fails the run before anything is
    appended. Returns this run's rows read back from the report store.
    """
    reports = analyze(spark, log, run_ts, on_error, fix_new_visitors)
    append_reports(reports, report_root)
    return read_run(spark, report_root, run_ts)


def log_to_sessions(
    spark: SparkSession, log: str | list[str] | DataFrame, target: str, on_error: str = "quarantine"
) -> DataFrame:
    """Parse a hit log and write its sessions as a table at ``target``; returns the table.

    Rejected lines go to the quarantine table beside it. Reading a file twice, or in another order, changes nothing.
    """
    hits, _, _ = ingest_log(spark, log, f"{target.rstrip('/')}/ingest", on_error)
    sessions = visits(hits)
    sessions.write.parquet(f"{target.rstrip('/')}/sessions")
    return spark.read.schema(sessions.schema).parquet(f"{target.rstrip('/')}/sessions")


def file_day(source_file: str = "source_file"):
    """The YYYY-MM-DD part of a collector file name (its arrival day)."""
    return F.regexp_extract(F.col(source_file), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)


def scoped_reports(hits: DataFrame, scope: list[str], run_ts: str) -> DataFrame:
    """The eight stacked reports computed separately per value of `scope` columns.

    Each scope value (for example a day) is treated as its own input:
    sessions, flags and distinct counts never cross scope values. All
    values are computed in one Spark job rather than one job per value.
    """
    parts = {
        "app_overview": app_overview_metrics(hits, False, scope),
        "page_overview": page_overview_metrics(hits, scope),
    }
    for _, (report, cols) in BREAKDOWNS.items():
        parts[report] = hits.groupBy(*scope, "app_id", *cols).agg(
            F.count_distinct("idvisit").alias("sessions")
        )
    stacked = None
    for name in REPORT_NAMES:
        s = stack_report(stamp_run(parts[name], run_ts), name, scope)
        stacked = s if stacked is None else stacked.unionByName(s)
    return stacked


def daily_log_reports(
    spark: SparkSession,
    log: str | list[str] | DataFrame,
    run_ts: str,
    out_root: str,
    on_error: str = "quarantine",
) -> DataFrame:
    """The report job run once per arrival day of log files, each day kept apart.

    Lines are parsed once; quarantine and reports are written partitioned by
    day, so each day's rows are their own partition and rerunning a day
    replaces only that day. Returns the stacked rows with their day.
    """
    lines = _lines_of(spark, log).withColumn("day", file_day())
    work = f"{out_root.rstrip('/')}"
    hits, rejects, _ = ingest_log(spark, lines.drop("day"), f"{work}/_ingest/{uuid.uuid4().hex}", on_error)
    hits = hits.withColumn("day", file_day())
    (
        rejects.withColumn("day", file_day())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{work}/quarantine")
    )
    stacked = scoped_reports(hits.select("day", *REPORT_INPUT_COLUMNS), ["day"], run_ts)
    (
        stacked.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{work}/reports")
    )
    # Partition values are read back as dates; the report's day is text.
    return spark.read.parquet(f"{work}/reports").select(
        F.col("day").cast("string").alias("day"), "report", "app_id", "key1", "key2", "date_tracking", "metric", "value"
    )


# ---------------------------------------------------------------- incremental


def ingest_new_files(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """Parse and append the lines of files not yet recorded as done; returns the batch's file count.

    A batch writes its parsed hits and rejects under a fresh batch folder,
    then records its files in the ledger. Readers only see batches named in
    the ledger, so a batch that fails part-way leaves no visible rows, and a
    restarted run picks its files up again.
    """
    store = store.rstrip("/")
    done = done_files(spark, store)
    new = lines.join(done, "source_file", "left_anti") if done is not None else lines
    files = new.select("source_file").distinct()
    batch_id = uuid.uuid4().hex
    batch_dir = f"{store}/batches/batch_id={batch_id}"
    write_parsed(new.select("source_file", "line_no", "value"), batch_dir)
    ledger = files.withColumn("batch_id", F.lit(batch_id))
    # The ledger is the commit point of the batch: one file of names, so that all
    # of them become visible by one rename.
    ledger.coalesce(1).write.mode("append").parquet(f"{store}/ledger")
    return spark.read.parquet(f"{store}/ledger").filter(F.col("batch_id") == batch_id).count()


def done_files(spark: SparkSession, store: str) -> DataFrame | None:
    """Files recorded as done in the store's ledger, or None before the first batch."""
    path = f"{store.rstrip('/')}/ledger"
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).select("source_file").distinct()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def committed_hits(spark: SparkSession, store: str) -> DataFrame:
    """Accepted hits of all committed batches."""
    store = store.rstrip("/")
    ledger = spark.read.parquet(f"{store}/ledger").select("batch_id").distinct()
    schema = parsed_file_schema().add("batch_id", "string")
    data = (
        spark.read.schema(schema)
        .option("basePath", f"{store}/batches")
        .parquet(f"{store}/batches")
        .filter(F.col("outcome") == "accepted")
    )
    return data.join(ledger, "batch_id", "left_semi").select(*HIT_COLUMNS, "source_file", "line_no")


# ---------------------------------------------------------------- daily page report merge


DAILY_PAGE_METRICS = ["pageviews", "unique_pageviews", "bounces", "entrances", "exits", "total_time_on_page"]
DAILY_PAGE_SCHEMA = (
    "app_id string, path string, " + ", ".join(f"{m} long" for m in DAILY_PAGE_METRICS) + ", merge_id string, day string"
)
MERGE_SCHEMA = "day string, merge_id string, version long"


def merge_daily_page_overview(hits: DataFrame, target: str) -> None:
    """Merge the per-day page report of `hits` into a target keyed by (day, app_id, path).

    Every UTC day present in `hits` is recomputed from those rows alone and
    takes the place of that day's earlier report: its keys are updated, new
    ones inserted and vanished ones deleted, while other days stay. The days
    are written beside the older ones; readers turn to all of them at once
    when the merge's entry, a single file, appears in the target's ledger. So
    a merge that fails at any point leaves the table as it was. Merge into one
    target from one job at a time. Replaced days stay on disk.
    """
    spark, target, merge_id = hits.sparkSession, target.rstrip("/"), uuid.uuid4().hex
    daily = page_overview_metrics(hits.withColumn("day", utc_day("idtscr")), ["day"])
    daily.write.partitionBy("day").parquet(f"{target}/days/merge_id={merge_id}")
    version = 0
    if _exists(spark, f"{target}/merges"):
        version = spark.read.schema(MERGE_SCHEMA).parquet(f"{target}/merges").agg(F.max("version")).first()[0] or 0
    days = _merged_days(spark, target).where(F.col("merge_id") == merge_id).select("day", "merge_id").distinct()
    entry = days.withColumn("version", F.lit(version + 1).cast("long"))
    entry.coalesce(1).write.mode("append").parquet(f"{target}/merges")


def _merged_days(spark: SparkSession, target: str) -> DataFrame:
    """The days of all merges, finished or not."""
    return spark.read.schema(DAILY_PAGE_SCHEMA).parquet(f"{target}/days")


def read_daily_page_overview(spark: SparkSession, target: str) -> DataFrame:
    """The merged per-day page report: each day as its latest finished merge left it."""
    target = target.rstrip("/")
    merges = spark.read.schema(MERGE_SCHEMA).parquet(f"{target}/merges")
    latest = merges.groupBy("day").agg(F.max_by("merge_id", "version").alias("merge_id"))
    rows = _merged_days(spark, target)
    current = (rows["merge_id"] == latest["merge_id"]) & rows["day"].eqNullSafe(latest["day"])
    return rows.join(latest, current, "left_semi").select("day", "app_id", "path", *DAILY_PAGE_METRICS)
