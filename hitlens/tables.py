"""Reading the input tables of a folder: hits, hit_log and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hitlens.schema import LOG_LINE_SCHEMA, STORED_HIT_SCHEMA

SITES_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The typed hits table (23 log fields plus received_at), with its declared schema."""
    return spark.read.schema(STORED_HIT_SCHEMA).parquet(_path(folder, "hits"))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw collector lines as a table: (source_file, line_no, value)."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(_path(folder, "hit_log"))


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The site registry."""
    return spark.read.schema(SITES_SCHEMA).parquet(_path(folder, "sites"))
