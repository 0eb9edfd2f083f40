"""A file-based store of report tables: one Parquet table per report.

Each report table is partitioned by its run stamp (date_tracking), so a
run's rows are one partition: appends add partitions, a rerun of the same
run can replace exactly its own partition, and reading one run prunes to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hitlens.plans.reports import stack_reports
from hitlens.schema import REPORT_COLUMNS, REPORT_NAMES, report_schema


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def append_reports(reports: dict[str, DataFrame], root: str) -> None:
    """Append each report to its own table; earlier rows, same run included, stay."""
    for name in REPORT_NAMES:
        reports[name].write.mode("append").partitionBy("date_tracking").parquet(_table_path(root, name))


def replace_run(reports: dict[str, DataFrame], root: str, run_ts: str) -> None:
    """Write each report so that the rows of run ``run_ts`` end up exactly once.

    Dynamic partition overwrite replaces only this run's partition: an earlier
    partial or complete attempt is replaced, other runs are untouched. A report
    without rows has no partition to write, so a row that holds nothing but the
    run stamp takes the place of earlier ones; ``read_report`` leaves it out.
    """
    for name in REPORT_NAMES:
        written = Observation()
        _overwrite_run(reports[name].observe(written, F.count(F.lit(1)).alias("rows")), root, name)
        if written.get["rows"] == 0:
            nothing = [
                F.lit(run_ts if f.name == "date_tracking" else None).cast(f.dataType).alias(f.name)
                for f in report_schema(name)
            ]
            _overwrite_run(reports[name].sparkSession.range(1).select(*nothing), root, name)


def _overwrite_run(report: DataFrame, root: str, name: str) -> None:
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_tracking")
        .parquet(_table_path(root, name))
    )


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One report table, all runs, in published column order."""
    return (
        spark.read.schema(report_schema(name))
        .parquet(_table_path(root, name))
        .select(*REPORT_COLUMNS[name])
        .dropna("all", subset=[c for c in REPORT_COLUMNS[name] if c != "date_tracking"])
    )


def read_run(spark: SparkSession, root: str, run_ts: str) -> DataFrame:
    """The stacked rows of one run, read back from all eight tables (partition-pruned)."""
    reports = {
        name: read_report(spark, root, name).filter(F.col("date_tracking") == run_ts) for name in REPORT_NAMES
    }
    return stack_reports(reports)
