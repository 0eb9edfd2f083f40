"""Small hit tables built from compact text, with every unlisted field taken from a base line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hitlens.schema import HIT_COLUMNS, HIT_FIELDS, STORED_HIT_SCHEMA

BASE_LINE = "v1 a t /x 0 null 1 0 0 100 s1 1x1 0 0 1 cc city en br os1 dev 0 null"

# Hits made up for the tests. Eleven sessions in five sites: single-hit
# sessions, a page seen twice in a session, a visitor flagged both new and
# returning, a session under two referrers.
GOLDEN = """
id app_id path ref_type url_ref idtscr idvisit new_visitor language browser_type os_type device_type duration path_duration
v1 1 /A 2 search1 61 s1 1 en b1 o1 d1 0 null
v2 1 /B 0 null 71 s2 1 en b1 o1 d1 10 /A
v3 1 /C 0 null 86 s3 1 en b1 o1 d1 15 /B
v2 1 /B 1 site1 90 s4 0 vi b2 o2 d2 0 null
v2 1 /C 0 null 100 s5 0 vi b2 o2 d2 0 null
v2 1 /A 0 null 120 s5 0 vi b2 o2 d2 20 /C
v4 2 /C 2 search2 61 s6 0 en b1 o2 d2 0 null
v4 2 /A 0 null 62 s6 0 en b1 o2 d2 10 /C
v4 2 /B 0 null 63 s6 0 en b1 o2 d2 10 /A
v4 2 /C 0 null 64 s6 0 en b1 o2 d2 10 /B
v5 3 /B 1 site1 65 s7 1 vi b2 o2 d1 0 null
v5 3 /A 0 null 66 s7 0 vi b2 o2 d1 10 /B
v5 3 /A 0 null 67 s7 0 vi b2 o2 d1 15 /B
v6 4 /A 0 null 67 s8 1 vi b2 o2 d1 0 null
v6 4 /B 1 site2 990 s9 0 vi b3 o1 d3 0 null
v6 4 /A 0 null 991 s9 0 vi b3 o1 d3 10 /B
v6 4 /A 0 null 992 s9 0 vi b3 o1 d3 15 /A
v7 5 /B 2 search2 71 s10 0 en b1 o1 d2 0 null
v7 5 /C 0 null 72 s10 0 en b1 o1 d2 15 /B
v7 5 /C 0 null 73 s11 0 en b1 o1 d2 0 null
v7 5 /A 0 null 74 s11 0 en b1 o1 d2 20 /C
"""

# Hits made up for the tests, for cases the golden table misses: a site without returning visitors, a tie
# on a session's time, a session ID under two sites, time credited to an
# unviewed page and to 'null', flags {1,0} and {-1,0}, a repeated line.
EDGE = """
id app_id path idvisit idtscr new_visitor duration path_duration os_type
v1 a /x s1 100 1 0 null os1
v2 a /x s2 100 1 0 null os1
v2 a /y s2 100 1 5 /x os2
v3 b /x s3 200 1 0 null os1
v3 b /y s3 210 0 7 /gone os1
v4 b /x s4 300 1 3 null os1
v4 c /z s4 310 0 10 /x os1
v5 c /z s5 400 1 0 null os1
v5 c /z s5 400 1 0 null os1
v6 c /w s6 500 -1 0 null os1
v6 c /w s7 600 0 0 null os1
"""


def parse_table(text: str) -> list[dict[str, str]]:
    lines = [ln.split(" ") for ln in text.strip().splitlines()]
    header, rows = lines[0], lines[1:]
    return [dict(zip(header, r)) for r in rows]


def hit_rows(text: str) -> list[tuple]:
    base = dict(zip(HIT_COLUMNS, BASE_LINE.split(" ")))
    out = []
    for r in parse_table(text):
        rec = {**base, **r}
        row = []
        for name, dtype in HIT_FIELDS:
            v = rec[name]
            row.append(v if isinstance(dtype, T.StringType) else int(v))
        out.append(tuple(row) + (None,))
    return out


def hits_df(spark: SparkSession, text: str) -> DataFrame:
    return spark.createDataFrame(hit_rows(text), STORED_HIT_SCHEMA)
