"""Reports staged as headerless, space-delimited text and loaded back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that would split a text value into two tokens.
_WHITESPACE = "[ \t\n\r\u000b\u000c]"

# An empty token is NULL, so empty text has a token of its own; a backslash that
# begins a value is doubled to keep the two apart.
_EMPTY_TEXT = r"\e"


def format_report_lines(df: DataFrame) -> DataFrame:
    """Rows as lines: columns in order joined by single spaces.

    NULL is written as an empty token, empty text as a backslash and 'e', and
    whitespace inside a text value as '_', so every line keeps one token per column and reads back; values
    without whitespace are written unchanged (the text 'null' included).
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            text = F.regexp_replace(F.regexp_replace(c, _WHITESPACE, "_"), r"^\\", r"\\\\")
            c = F.when(c == "", F.lit(_EMPTY_TEXT)).otherwise(text)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return df.select(F.concat_ws(" ", *parts).alias("value"))


def export_report_text(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a report as text, one line per row, no header.

    single_file=True funnels all rows through one task and is meant for
    small reports handed to tools that need one file.
    """
    lines = format_report_lines(df)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def import_report_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load staged report text with an explicit schema, failing on malformed lines.

    No quoting and no header; an empty token is NULL, while the token null
    stays text, since reports' text values may legitimately be 'null'.
    """
    loaded = (
        spark.read.schema(schema)
        .option("sep", " ")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )

    def unescaped(name: str):
        c = F.col(name)
        return F.when(c == _EMPTY_TEXT, F.lit("")).otherwise(F.regexp_replace(c, r"^\\\\", r"\\"))

    return loaded.withColumns({f.name: unescaped(f.name) for f in schema.fields if isinstance(f.dataType, T.StringType)})
