"""Visitor profiles, clean hits and recovered log lines: hand-worked rows, repeated runs and late days."""

from __future__ import annotations

from hitlens.functions.time import utc_day
from hitlens.plans.cleaning import QUARANTINE, clean_hits, read_clean_hits, recover_rejected_lines, store_log, stored_log_hits
from hitlens.plans.profiles import VISITOR_PROFILES_SQL, read_profiles, update_profiles
from hitlens.schema import STORED_HIT_SCHEMA
from hitlens.sources.day_store import create_store, read_days
from hitlens.tables import read_hits
from pyspark.sql import functions as F
from table_helpers import assert_same_rows, duck

VIEWS = "day string, app_id string, id string, idvisit string, idtscr long, path string, duration int, location string, device_type string"


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_profiles_follow_each_day_once(spark, scratch):
    first = [("1", "a", "v", "s1", 50, "/b", 3, "Rome", "Mobile"), ("1", "a", "v", "s1", 60, "/c", None, None, None)]
    second = [("2", "a", "v", "s1", 50, "/a", 4, "Oslo", "Desktop"), ("2", "a", "w", "s2", 9, "/", None, None, None)]
    create_store(spark, scratch + "/p")

    def update(views):
        update_profiles(spark.createDataFrame(views, VIEWS), scratch + "/p")
        return rows(read_profiles(spark, scratch + "/p"))

    only_second = {("a", "v", 50, 50, 1, 1, 4, "/a", "Oslo", "Desktop"), ("a", "w", 9, 9, 1, 1, 0, "/", None, None)}
    both = {("a", "v", 50, 60, 3, 1, 7, "/a", "Oslo", "Desktop"), ("a", "w", 9, 9, 1, 1, 0, "/", None, None)}
    assert update(second) == only_second
    assert update(first) == both
    assert update(second) == both
    # The first day comes again without this visitor, whose profile it had written last.
    assert update([("1", "b", "x", "s3", 1, "/", 1, None, None)]) == only_second | {("b", "x", 1, 1, 1, 1, 1, "/", None, None)}


def test_profiles_match_sql(spark, small_dir, scratch):
    create_store(spark, scratch + "/p")
    hits = read_hits(spark, small_dir).withColumn("day", utc_day(F.unix_seconds("received_at")))
    for part in ("day > '2026-03-20'", "day <= '2026-03-20'"):
        update_profiles(hits.where(part), scratch + "/p")
    assert_same_rows(read_profiles(spark, scratch + "/p").toPandas(), duck(small_dir).execute(VISITOR_PROFILES_SQL).df())


def test_clean_hits_stay_as_they_are(spark, small_dir, scratch):
    hits, sites = read_hits(spark, small_dir), spark.createDataFrame([("101",), ("103",), ("103",)], "app_id string")
    clean = clean_hits(hits, sites, scratch + "/once")
    assert clean.count() + read_clean_hits(spark, scratch + "/once", registered=False).count() == hits.drop("received_at").distinct().count()
    again = clean_hits(clean, sites, scratch + "/twice")
    assert clean.schema == STORED_HIT_SCHEMA and not clean.exceptAll(again).count() and clean.count() == again.count()


def test_recovered_lines_leave_the_quarantine_once(spark, scratch):
    tokens = ["v", "7", "t", "/p", "1", "null", "2", "5", "5", "90", "s", "r", "0", "0", "1", "c", "l", "en", "b", "o", "d", "3", "null"]

    def line(at=None, token="", gap=" "):
        return gap.join(token if i == at else t for i, t in enumerate(tokens, start=1))

    values = [line(), line(gap="  "), "\t" + line(7, "x", gap="\t"), line(8, "1e3"), line(10, "x"), line(22, "1.0"), line() + " \tmore", "", None]
    lines = [(f"c/2026-03-0{1 + i % 2}/01.log", i, v) for i, v in enumerate(values)] + [("odd name", 1, line(13, "null")), ("odd name", 2, "x")]
    root = scratch + "/log"
    create_store(spark, root)
    store_log(spark.createDataFrame(lines, "source_file string, line_no long, value string"), root)
    before = rows(read_days(spark, root, "quarantine", QUARANTINE).select("source_file", "line_no"))
    found = recover_rejected_lines(spark, root)
    assert rows(found.select("source_file", "line_no", "idvc", "viewts", "java", "url_ref")) == {
        ("c/2026-03-02/01.log", 1, 2, 5, 0, "null"), ("c/2026-03-01/01.log", 2, None, 5, 0, "null"),
        ("c/2026-03-02/01.log", 3, 2, None, 0, "null"), ("odd name", 1, 2, 5, None, "null"),
    }
    left = rows(read_days(spark, root, "quarantine", QUARANTINE).select("source_file", "line_no"))
    assert left == before - rows(found.select("source_file", "line_no"))
    stored = rows(stored_log_hits(spark, root))
    assert rows(found) < stored and len(stored) == 4 + len(lines) - len(before)
    assert recover_rejected_lines(spark, root).count() == 0 and rows(stored_log_hits(spark, root)) == stored
