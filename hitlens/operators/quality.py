"""Data-quality views of hits and log files: column profile, copies, spelling variants, missing hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


FEW_VALUED = (
    "app_id", "ref_type", "idvc", "res", "java", "fla", "new_visitor", "ct_code", "location", "language",
    "browser_type", "os_type", "device_type", "duration",
)
"""Columns whose values are so few that one scan counts all of them before the shuffle."""


def _figures(is_null_text: Column) -> list[Column]:
    """A column's figures from its values and their numbers of rows."""
    sums = {
        "rows": F.sum("n"),
        "nulls": F.sum(F.when(F.col("value").isNull(), F.col("n"))),
        "null_text": F.sum(F.when(is_null_text, F.col("n"))),
        "distinct_values": F.count("value"),
    }
    return [F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in sums.items()]


def hit_column_profile(hits: DataFrame) -> DataFrame:
    """Per column: rows, nulls, null_text, distinct_values, repeated_rows.

    Columns with few values are counted in one scan. Each other one is counted
    from a scan of that column alone, and equal values meet before the shuffle.
    Only the count of repeated rows groups whole rows.
    """
    together = [c for c in hits.columns if c in FEW_VALUED]
    value_of = lambda name, value, n: F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"), F.lit(n).alias("n"))
    profile = None
    if together:
        values = hits.select(F.inline(F.array(*(value_of(c, F.col(c), 1) for c in together))))
        # A table without rows has these columns too.
        named = hits.sparkSession.range(1).select(F.inline(F.array(*(value_of(c, F.lit(None), 0) for c in together))))
        counted = values.unionByName(named).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
        profile = counted.groupBy("column_name").agg(*_figures(F.col("value") == "null"))
    for field in hits.schema.fields:
        if field.name not in together:
            values = hits.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            is_null_text = F.col("value") == "null" if isinstance(field.dataType, T.StringType) else F.lit(False)
            column = values.agg(*_figures(is_null_text)).select(F.lit(field.name).alias("column_name"), "*")
            profile = column if profile is None else profile.union(column)
    copies = hits.groupBy(*hits.columns).agg((F.count(F.lit(1)) - 1).alias("copies"))
    repeated = copies.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")).scalar()
    return profile.withColumn("repeated_rows", repeated)


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Hits with exact copies (equal in every column, NULLs equal) kept once.

    A distinct over all columns: copies are combined map-side, so even a
    burst of collector retries never piles up in one task.
    """
    return hits.dropDuplicates()


def hit_column_profile_sql(columns: list[tuple[str, bool]]) -> str:
    """DuckDB restatement: one select per column, stacked."""
    all_cols = ", ".join(c for c, _ in columns)
    parts = []
    for c, is_text in columns:
        null_text = f"count(*) filter (where {c} = 'null')" if is_text else "0"
        parts.append(
            f"select '{c}' as column_name, count(*) as rows, count(*) - count({c}) as nulls, "
            f"cast({null_text} as bigint) as null_text, count(distinct {c}) as distinct_values, "
            f"count(*) - (select count(*) from (select distinct {all_cols} from hits)) as repeated_rows from hits"
        )
    return " union all ".join(parts)


_HITS_PROFILE_COLUMNS = [
    ("id", True), ("app_id", True), ("action_name", True), ("path", True), ("ref_type", False),
    ("url_ref", True), ("idvc", False), ("viewts", False), ("idts", False), ("idtscr", False),
    ("idvisit", True), ("res", True), ("java", False), ("fla", False), ("new_visitor", False),
    ("ct_code", True), ("location", True), ("language", True), ("browser_type", True),
    ("os_type", True), ("device_type", True), ("duration", False), ("path_duration", True),
    ("received_at", False),
]

SPELLED_DIMENSIONS = ("os_type", "browser_type", "device_type", "location", "language")


def plain_spelling(value: Column) -> Column:
    """A value without outer white space, in lower case and with '_' for '-'."""
    return F.lower(F.translate(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""), "-", "_"))


def spelling_variants(hits: DataFrame) -> DataFrame:
    """(dimension, value, standard_value, hits): values of a breakdown that differ only in spelling.

    Values are alike if ``plain_spelling`` makes them equal; accents matter, and
    null is no value. standard_value is the spelling that most rows hold, ties
    going to the first in code point order; hits are the value's own rows.
    """
    counted = None
    for name in SPELLED_DIMENSIONS:
        values = hits.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("hits"))
        values = values.select(F.lit(name).alias("dimension"), "value", "hits")
        counted = values if counted is None else counted.unionByName(values)
    alike = Window.partitionBy("dimension", plain_spelling(F.col("value")))
    best_first = F.struct((-F.col("hits")).alias("rows"), F.col("value"))
    return (
        counted.select("*", F.count(F.lit(1)).over(alike).alias("spellings"), F.min(best_first).over(alike).alias("best"))
        .where("spellings > 1")
        .select("dimension", "value", F.col("best.value").alias("standard_value"), "hits")
    )


LOG_FILE = r"(?s)^(.+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([01][0-9]|2[0-3])\.log$"


def missing_log_hours(lines: DataFrame) -> DataFrame:
    """(collector, first_missing, last_missing, hours): the runs of hours for which a collector has no log file.

    Files are named COLLECTOR/yyyy-MM-dd/HH.log, in UTC; other names are passed
    over. Only hours between a collector's first and last file can be missing.
    How many lines a file has, and how often it was read, does not matter.
    """
    part = lambda i: F.regexp_extract("source_file", LOG_FILE, i)
    days = F.datediff(part(2).try_cast("date"), F.lit("1970-01-01").cast("date"))
    files = lines.select("source_file").distinct().where(F.col("source_file").rlike(LOG_FILE))
    hours = files.select(part(1).alias("collector"), (days * 24 + part(3).cast("int")).alias("hour")).where("hour is not null")
    before = F.lag("hour").over(Window.partitionBy("collector").orderBy("hour"))

    def as_text(hour: Column) -> Column:
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour / 24).cast("int"))
        return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.lpad(F.pmod(hour, F.lit(24)).cast("string"), 2, "0"))

    return (
        hours.withColumn("before", before)
        .where("hour > before + 1")
        .select(
            "collector",
            as_text(F.col("before") + 1).alias("first_missing"),
            as_text(F.col("hour") - 1).alias("last_missing"),
            (F.col("hour") - F.col("before") - 1).cast("bigint").alias("hours"),
        )
    )


HIT_COLUMN_PROFILE_SQL = hit_column_profile_sql(_HITS_PROFILE_COLUMNS)

SPELLING_VARIANTS_SQL = """
with v as (unpivot (select os_type, browser_type, device_type, location, language from hits)
  on os_type, browser_type, device_type, location, language into name dimension value value),
n as (select dimension, value, lower(replace(trim(value), '-', '_')) as spelling, count(*) as hits from v group by all)
select dimension, value, first_value(value) over (partition by dimension, spelling order by hits desc, value) as standard_value, hits
from n window w as (partition by dimension, spelling) qualify count(*) over w > 1
"""

MISSING_LOG_HOURS_SQL = r"""
with f as (select distinct regexp_extract(source_file, '^(.+)/([0-9-]{10})/([0-9]{2})[.]log$', ['c', 'd', 'h']) as p from hit_log),
h as (select p.c as collector, try_cast(p.d || ' ' || p.h || ':00:00' as timestamp) as hour from f),
g as (select *, lag(hour) over (partition by collector order by hour) as before from h where hour is not null)
select collector, strftime(before + interval 1 hour, '%Y-%m-%d %H') as first_missing,
  strftime(hour - interval 1 hour, '%Y-%m-%d %H') as last_missing, date_diff('hour', before, hour) - 1 as hours
from g where hour > before + interval 1 hour
"""
