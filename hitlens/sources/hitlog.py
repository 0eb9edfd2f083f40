"""Raw hit-log lines: reading, parsing into typed hits, quarantine and export.

A line is accepted when it holds a run of 23 non-whitespace tokens joined by
single spaces (the leftmost such run; text around it is ignored) and its
number fields are plain ASCII integers that fit their type. The parse is a
single regular-expression pass evaluated inside Spark's generated code; no
Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.tokens import is_int32_text, is_int64_text
from hitlens.schema import HIT_COLUMNS, HIT_FIELDS, PARSED_HIT_SCHEMA

# Leftmost run of 23 tokens of non-whitespace characters joined by single spaces.
# Java's \S excludes exactly space, tab, LF, VT, FF and CR. The quantifiers are
# possessive: giving characters back could never let a following space match,
# so results are the same and lines without a run fail without backtracking.
LINE_PATTERN = r"(\S++(?: \S++){22})"

# 1-based positions of the number fields in a line.
INT32_FIELDS = [5, 7, 13, 14, 15, 22]
INT64_FIELDS = [8, 9, 10]
REPORTED_INT32_FIELDS = [5, 15, 22]
"""Referrer kind, visitor flag and duration: with the hit time, the numbers that reports need."""

REJECT_SHAPE = "shape"
REJECT_NUMBER = "number"


class RejectedLinesError(RuntimeError):
    """Raised in strict mode when any log line fails to parse."""


def read_hit_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan log files (a file, folder or glob) as (source_file, line_no, value).

    line_no is the 1-based position of the line in its file.
    """
    paths = [path] if isinstance(path, str) else list(path or [])
    if not paths or not all(paths):
        raise ValueError("a log path is required")
    lines = spark.read.text(paths).select(F.input_file_name().alias("source_file"), "value")
    return number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add line_no, the 1-based position of each line within its source_file.

    A file's lines are contiguous within a scan partition and its splits
    come in partition order, so a line's number is the count of the file's
    lines in earlier partitions plus its offset in its own. Only the small
    (file, partition) count table is windowed: no file is ever gathered
    into one task, however large.
    """
    from pyspark.sql import Window

    pos = lines.select(
        "source_file",
        "value",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    pieces = pos.groupBy("source_file", "_pid").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("source_file").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "source_file", "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    j = pos.join(offsets, ["source_file", "_pid"])
    return j.select(
        "source_file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Add `_tok`, the 23 tokens of the leftmost valid run (or [''] when none)."""
    run = F.regexp_extract(F.coalesce(F.col("value"), F.lit("")), LINE_PATTERN, 1)
    return lines.withColumn("_tok", F.split(run, " ", -1))


def _tok(i: int) -> Column:
    return F.col("_tok").getItem(i - 1)


def classify(lines: DataFrame) -> DataFrame:
    """Parse each line into the 23 typed hit columns plus `reason`.

    reason is NULL for an accepted line, 'shape' when no 23-token run
    exists, and 'number' when a number field of the run is not a plain
    integer of its width. Typed columns are NULL on rejected lines.

    The regular expression and the number checks are each evaluated once
    per line: tokens, then the reason, then typed columns by reference.
    A one-row generator closes the parse, so a later filter on reason or
    outcome is not pushed down into (and copied through) the parse.
    """
    others = [c for c in lines.columns if c != "_tok"]
    t = tokenize(lines)
    shape_ok = F.size("_tok") == 23
    num_ok = F.lit(True)
    for i in INT32_FIELDS:
        num_ok = num_ok & is_int32_text(_tok(i))
    for i in INT64_FIELDS:
        num_ok = num_ok & is_int64_text(_tok(i))
    reason = F.when(~shape_ok, F.lit(REJECT_SHAPE)).when(~num_ok, F.lit(REJECT_NUMBER))
    with_reason = t.select(*others, "_tok", reason.alias("reason"))
    typed = []
    for pos, (name, dtype) in enumerate(HIT_FIELDS, start=1):
        tok = _tok(pos)
        val = tok if isinstance(dtype, T.StringType) else tok.try_cast(dtype)
        typed.append(F.when(F.col("reason").isNull(), val).alias(name))
    parsed = with_reason.select(*others, "reason", *typed)
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def parse_hits(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed hits, keeping source_file and line_no when present."""
    c = classify(lines)
    keep = [x for x in ("source_file", "line_no") if x in lines.columns]
    return c.filter(F.col("reason").isNull()).select(*HIT_COLUMNS, *keep)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason: (source_file, line_no, value, reason)."""
    c = classify(lines)
    return c.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "value", "reason")


def recovered_hits(rejected: DataFrame) -> DataFrame:
    """Read rejected lines again by looser rules: add the 23 typed hit columns and ``usable``.

    Any white space separates tokens. A line is usable if it has exactly 23 of
    them and the numbers that reports count with are integers; the other
    numbers become NULL where they are not.
    """
    text = F.regexp_replace(F.coalesce("value", F.lit("")), r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$", "")
    tokens = rejected.withColumn("_tok", F.split(text, r"[ \t\n\r\x0B\f]+", -1))
    usable = (F.size("_tok") == 23) & is_int64_text(F.get("_tok", F.lit(9)))
    for i in REPORTED_INT32_FIELDS:
        usable = usable & is_int32_text(F.get("_tok", F.lit(i - 1)))
    typed = []
    for i, (name, dtype) in enumerate(HIT_FIELDS):
        token = F.get("_tok", F.lit(i))
        if not isinstance(dtype, T.StringType):
            token = F.when(is_int64_text(token), token.try_cast(dtype))
        typed.append(token.alias(name))
    return tokens.select(*rejected.columns, *typed, usable.alias("usable"))


def write_parsed(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Parse once and write accepted hits and quarantined lines in the same job.

    One pass over the log produces `out_dir/outcome=accepted` (typed hits
    with source_file and line_no) and `out_dir/outcome=rejected` (the raw
    line and its reason); a partitioned write splits them without reading
    or parsing the log twice.
    """
    parsed_with_outcome(lines).write.mode(mode).partitionBy("outcome").parquet(out_dir)


def parsed_with_outcome(lines: DataFrame) -> DataFrame:
    """Typed columns for accepted lines, raw value and reason for rejected ones, and `outcome`."""
    c = classify(lines)
    accepted = F.col("reason").isNull()
    return c.select(
        *HIT_COLUMNS,
        "source_file",
        "line_no",
        F.when(~accepted, F.col("value")).alias("value"),
        "reason",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def read_parsed_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted hits written by write_parsed."""
    return (
        spark.read.schema(parsed_file_schema())
        .option("basePath", out_dir)
        .parquet(out_dir)
        .filter(F.col("outcome") == "accepted")
        .select(*PARSED_HIT_SCHEMA.fieldNames())
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines written by write_parsed: (source_file, line_no, value, reason)."""
    return (
        spark.read.schema(parsed_file_schema())
        .option("basePath", out_dir)
        .parquet(out_dir)
        .filter(F.col("outcome") == "rejected")
        .select("source_file", "line_no", "value", "reason")
    )


def parsed_file_schema() -> T.StructType:
    return T.StructType(
        list(PARSED_HIT_SCHEMA.fields)
        + [
            T.StructField("value", T.StringType(), True),
            T.StructField("reason", T.StringType(), True),
            T.StructField("outcome", T.StringType(), True),
        ]
    )


def log_validation_summary(lines: DataFrame) -> DataFrame:
    """Per source_file: lines, accepted, rejected_shape, rejected_number, repeated_rows.

    repeated_rows is rows minus distinct (source_file, line_no, value) rows:
    a per-line pre-aggregate counts copies, so no file is collected whole.
    """
    c = classify(lines)
    per_line = c.groupBy("source_file", "line_no", "value").agg(
        F.count(F.lit(1)).alias("n"), F.first("reason").alias("reason")
    )
    return per_line.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(F.col("reason") == REJECT_SHAPE, F.col("n")).otherwise(0)).cast("bigint").alias("rejected_shape"),
        F.sum(F.when(F.col("reason") == REJECT_NUMBER, F.col("n")).otherwise(0)).cast("bigint").alias("rejected_number"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def format_hit_lines(hits: DataFrame) -> DataFrame:
    """Hits as 23-field log lines: (value); integers in decimal, NULL written as null."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in HIT_COLUMNS]
    return hits.select(F.concat_ws(" ", *parts).alias("value"))


def export_hit_log(hits: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write hits as headerless log text, one line per hit, no row left out."""
    format_hit_lines(hits).write.mode(mode).text(path)


# DuckDB restatements used as checks. The regex is the same leftmost-run rule.
_DUCK_TOKENS = r"""
with t as (
  select source_file, line_no, value,
    string_split(regexp_extract(coalesce(value, ''), '([^ \t\n\r\x0B\f]+( [^ \t\n\r\x0B\f]+){22})', 1), ' ') as tok
  from hit_log),
c as (
  select *, case
    when len(tok) <> 23 then 'shape'
    when not (regexp_full_match(tok[5], '[+-]?[0-9]+') and try_cast(tok[5] as integer) is not null
          and regexp_full_match(tok[7], '[+-]?[0-9]+') and try_cast(tok[7] as integer) is not null
          and regexp_full_match(tok[13], '[+-]?[0-9]+') and try_cast(tok[13] as integer) is not null
          and regexp_full_match(tok[14], '[+-]?[0-9]+') and try_cast(tok[14] as integer) is not null
          and regexp_full_match(tok[15], '[+-]?[0-9]+') and try_cast(tok[15] as integer) is not null
          and regexp_full_match(tok[22], '[+-]?[0-9]+') and try_cast(tok[22] as integer) is not null
          and regexp_full_match(tok[8], '[+-]?[0-9]+') and try_cast(tok[8] as bigint) is not null
          and regexp_full_match(tok[9], '[+-]?[0-9]+') and try_cast(tok[9] as bigint) is not null
          and regexp_full_match(tok[10], '[+-]?[0-9]+') and try_cast(tok[10] as bigint) is not null)
      then 'number' end as reason
  from t)
"""

PARSE_HIT_LOG_SQL = _DUCK_TOKENS + """
select tok[1] as id, tok[2] as app_id, tok[3] as action_name, tok[4] as path,
  cast(tok[5] as integer) as ref_type, tok[6] as url_ref, cast(tok[7] as integer) as idvc,
  cast(tok[8] as bigint) as viewts, cast(tok[9] as bigint) as idts, cast(tok[10] as bigint) as idtscr,
  tok[11] as idvisit, tok[12] as res, cast(tok[13] as integer) as java, cast(tok[14] as integer) as fla,
  cast(tok[15] as integer) as new_visitor, tok[16] as ct_code, tok[17] as location, tok[18] as language,
  tok[19] as browser_type, tok[20] as os_type, tok[21] as device_type, cast(tok[22] as integer) as duration,
  tok[23] as path_duration, source_file, line_no
from c where reason is null
"""

HIT_LOG_REJECTS_SQL = _DUCK_TOKENS + """
select source_file, line_no, value, reason from c where reason is not null
"""

RECOVER_REJECTED_LINES_SQL = _DUCK_TOKENS + r"""
, r as (select source_file, line_no, regexp_extract_all(value, '[^ \t\n\r\x0B\f]+') as t from c where reason is not null),
n as (select *, list_transform(t, lambda x: case when regexp_full_match(x, '[+-]?[0-9]+') then try_cast(x as bigint) end) as i from r where len(t) = 23)
select t[1] as id, t[2] as app_id, t[3] as action_name, t[4] as path, try_cast(i[5] as integer) as ref_type, t[6] as url_ref,
  try_cast(i[7] as integer) as idvc, i[8] as viewts, i[9] as idts, i[10] as idtscr, t[11] as idvisit, t[12] as res,
  try_cast(i[13] as integer) as java, try_cast(i[14] as integer) as fla, try_cast(i[15] as integer) as new_visitor,
  t[16] as ct_code, t[17] as location, t[18] as language, t[19] as browser_type, t[20] as os_type, t[21] as device_type,
  try_cast(i[22] as integer) as duration, t[23] as path_duration, source_file, line_no
from n where ref_type is not null and new_visitor is not null and duration is not null and idtscr is not null
"""

LOG_VALIDATION_SUMMARY_SQL = _DUCK_TOKENS + """
select source_file, count(*) as lines,
  count(*) filter (where reason is null) as accepted,
  count(*) filter (where reason = 'shape') as rejected_shape,
  count(*) filter (where reason = 'number') as rejected_number,
  count(*) - (select count(*) from (select distinct source_file as f, line_no, value from hit_log) d
              where d.f = c.source_file) as repeated_rows
from c group by source_file
"""

EXPORT_HIT_LOG_SQL = """
select concat_ws(' ', coalesce(cast(id as varchar), 'null'), coalesce(cast(app_id as varchar), 'null'),
  coalesce(cast(action_name as varchar), 'null'), coalesce(cast(path as varchar), 'null'),
  coalesce(cast(ref_type as varchar), 'null'), coalesce(cast(url_ref as varchar), 'null'),
  coalesce(cast(idvc as varchar), 'null'), coalesce(cast(viewts as varchar), 'null'),
  coalesce(cast(idts as varchar), 'null'), coalesce(cast(idtscr as varchar), 'null'),
  coalesce(cast(idvisit as varchar), 'null'), coalesce(cast(res as varchar), 'null'),
  coalesce(cast(java as varchar), 'null'), coalesce(cast(fla as varchar), 'null'),
  coalesce(cast(new_visitor as varchar), 'null'), coalesce(cast(ct_code as varchar), 'null'),
  coalesce(cast(location as varchar), 'null'), coalesce(cast(language as varchar), 'null'),
  coalesce(cast(browser_type as varchar), 'null'), coalesce(cast(os_type as varchar), 'null'),
  coalesce(cast(device_type as varchar), 'null'), coalesce(cast(duration as varchar), 'null'),
  coalesce(cast(path_duration as varchar), 'null')) as value
from hits
"""

LOG_TO_SESSIONS_SQL = _DUCK_TOKENS + """
, h as (select tok, min((source_file, line_no)) as line from c where reason is null group by tok),
o as (select tok[11] as idvisit, tok, (cast(tok[10] as bigint), line) as place from h)
select idvisit, arg_min(tok[1], place) as id, arg_min(tok[2], place) as app_id,
  min(cast(tok[10] as bigint)) as session_start, max(cast(tok[10] as bigint)) as session_end,
  count(*) as hits, count(distinct (tok[2], tok[4])) as pages, arg_min(tok[4], place) as entry_path,
  arg_max(tok[4], place) as exit_path, arg_min(tok[6], place) as url_ref,
  cast(arg_min(tok[5], place) as integer) as ref_type, arg_min(tok[21], place) as device_type,
  cast(sum(cast(tok[22] as bigint)) as bigint) as logged_seconds
from o group by idvisit
"""
