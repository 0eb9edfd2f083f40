"""Reports appended to a relational database over JDBC.

The caller supplies the connection (URL and properties with user, password
and driver); nothing here starts or assumes a particular database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.plans.reports import stack_reports
from hitlens.schema import REPORT_NAMES


def write_reports_jdbc(
    reports: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    tables: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Append each of the eight reports to its own table (same name by default).

    Any failed append raises. Appends are independent, one per table:
    rows already written by earlier tables of a failed run stay, and
    the run stamp (date_tracking) identifies them. num_partitions caps
    concurrent connections per table.
    """
    tables = tables or {}
    for name in REPORT_NAMES:
        df = reports[name]
        if num_partitions:
            df = df.coalesce(num_partitions)
        df.write.jdbc(url, tables.get(name, name), mode="append", properties=properties)


def read_run_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    run_ts: str,
    tables: dict[str, str] | None = None,
) -> DataFrame:
    """The rows one run appended, read back from the eight tables and stacked."""
    tables = tables or {}
    escaped = run_ts.replace("'", "''")
    reports = {
        name: spark.read.jdbc(
            url, tables.get(name, name), predicates=[f"date_tracking = '{escaped}'"], properties=properties
        )
        for name in REPORT_NAMES
    }
    return stack_reports(reports)
