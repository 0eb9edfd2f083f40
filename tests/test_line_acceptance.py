"""Which raw log lines are accepted, and what they parse to."""

from __future__ import annotations

import pytest
from fixtures import BASE_LINE

from hitlens.sources import hitlog


def _with(field: int, value: str) -> str:
    toks = BASE_LINE.split(" ")
    toks[field - 1] = value
    return " ".join(toks)


# Deliberately malformed log lines, made up for the test.
CASES = [
    ("24th token ignored", BASE_LINE + " extra", None),
    ("outer spaces", "  " + BASE_LINE + "  ", None),
    ("junk and tab prefix", "junk\t" + BASE_LINE, None),
    ("literal quote", _with(3, '"a'), None),
    ("plus sign", _with(22, "+5"), None),
    ("minus sign", _with(22, "-5"), None),
    ("trailing carriage return", BASE_LINE + "\r", None),
    ("blank", "", "shape"),
    ("spaces only", "   ", "shape"),
    ("22 tokens", " ".join(BASE_LINE.split(" ")[:22]), "shape"),
    ("doubled space", BASE_LINE.replace(" ", "  ", 1), "shape"),
    ("tabs as separators", BASE_LINE.replace(" ", "\t"), "shape"),
    ("junk and space prefix", "junk " + BASE_LINE, "number"),
    ("space inside title", _with(3, "a b"), "number"),
    ("null number", _with(22, "null"), "number"),
    ("decimal", _with(22, "1.0"), "number"),
    ("exponent", _with(22, "1e3"), "number"),
    ("int overflow", _with(22, "2147483648"), "number"),
    ("unqueried field", _with(13, "x"), "number"),
    ("non-ASCII digit", _with(22, "٥"), "number"),
    ("control prefix", _with(22, "\u00015"), "number"),
    ("bigint ok", _with(10, "9223372036854775807"), None),
    ("bigint overflow", _with(10, "9223372036854775808"), "number"),
]


@pytest.mark.parametrize("label,line,reason", CASES, ids=[c[0] for c in CASES])
def test_line_reason(spark, label, line, reason):
    lines = spark.createDataFrame([("f.log", 1, line)], "source_file string, line_no bigint, value string")
    got = hitlog.classify(lines).select("reason").collect()[0].reason
    assert got == reason


def test_parsed_values(spark):
    line = "junk\t" + _with(22, "+5") + " tail"
    lines = spark.createDataFrame([("f.log", 7, line)], "source_file string, line_no bigint, value string")
    row = hitlog.parse_hits(lines).collect()[0]
    assert row.id == "v1" and row.duration == 5 and row.url_ref == "null" and row.path_duration == "null"
    assert row.source_file == "f.log" and row.line_no == 7 and row.idtscr == 100


def test_export_then_parse_is_identity(spark, sf_dir):
    from hitlens.schema import HIT_COLUMNS
    from hitlens.tables import read_hits

    from functools import reduce

    from pyspark.sql import functions as F

    hits = read_hits(spark, sf_dir).select(*HIT_COLUMNS)
    text = [f.name for f in hits.schema.fields if f.dataType.simpleString() == "string"]
    no_space = reduce(lambda a, b: a & b, [~F.col(c).rlike(r"\s") & (F.col(c) != "") for c in text])
    clean = hits.dropna().filter(no_space)
    lines = hitlog.format_hit_lines(clean).selectExpr("'f' as source_file", "cast(0 as bigint) as line_no", "value")
    back = hitlog.parse_hits(lines).select(*HIT_COLUMNS)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
