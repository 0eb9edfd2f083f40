"""The whole job and its stores: stacking, strict mode, text staging, partitioned hits, daily runs."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from table_helpers import assert_same_rows
from pyspark.sql import functions as F

from hitlens import jobs
from hitlens.plans import job, reports
from hitlens.schema import HIT_COLUMNS, REPORT_NAMES
from hitlens.session import new_run_dir
from hitlens.sources import hitlog, report_store
from hitlens.tables import read_hits, read_log_lines

R = jobs.RUN_TS


def test_hits_to_reports_stacks_each_report(spark, sf_dir):
    hits = read_hits(spark, sf_dir)
    stacked = jobs.hits_to_reports(spark, sf_dir).toPandas()
    assert set(stacked.report) == set(REPORT_NAMES)
    po = jobs.page_overview(spark, sf_dir).toPandas()
    sub = stacked[(stacked.report == "page_overview") & (stacked.metric == "exits")]
    want = po[["app_id", "path", "exits"]].rename(columns={"path": "key1", "exits": "value"})
    got = sub[["app_id", "key1", "value"]]
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, want.values.tolist()))
    ref = stacked[stacked.report == "referal"]
    assert ref.key2.dropna().map(lambda v: v.isdigit()).all()
    assert (stacked.date_tracking == R).all()
    assert len(stacked[stacked.report == "os"]) == jobs.sessions_by_os(spark, sf_dir).count()
    hits.unpersist()


def test_log_to_reports_equals_reports_of_parsed_hits(spark, sf_dir):
    got = jobs.log_to_reports(spark, sf_dir).toPandas()
    parsed = jobs.parse_hit_log(spark, sf_dir)
    want = reports.stack_reports(reports.compute_reports(parsed, R)).toPandas()
    assert_same_rows(got, want)


def test_strict_mode_fails_before_appending(spark, sf_dir):
    root = f"{new_run_dir(spark, 'strict')}/reports"
    with pytest.raises(hitlog.RejectedLinesError):
        job.log_to_reports(spark, read_log_lines(spark, sf_dir), R, root, on_error="fail")
    assert not os.path.exists(root.replace("file:", ""))


def test_missing_log_path_fails_at_once(spark):
    with pytest.raises(ValueError):
        job.log_to_reports(spark, None, R, "/nonexistent")
    with pytest.raises(ValueError):
        job.log_to_reports(spark, [], R, "/nonexistent")


def test_report_text_roundtrip_law(spark, odd_dir):
    from collections import Counter

    from table_helpers import rows_of

    got = jobs.report_text_roundtrip(spark, odd_dir).toPandas()
    want = jobs.hits_to_reports(spark, odd_dir).toPandas()
    assert len(got) == len(want)

    def has_space_or_empty(v):
        return v is not None and (v == "" or any(ch.isspace() for ch in v))

    clean = want[~want.app_id.map(has_space_or_empty) & ~want.key1.map(has_space_or_empty) & want.app_id.notna()]
    missing = Counter(rows_of(clean)) - Counter(rows_of(got))
    assert not missing


def test_daily_log_reports_equal_single_day_runs(spark, sf_dir):
    daily = jobs.daily_log_reports(spark, sf_dir)
    day = daily.agg(F.min("day")).collect()[0][0]
    lines = read_log_lines(spark, sf_dir).filter(F.col("source_file").contains(f"/{day}/"))
    root = f"{new_run_dir(spark, 'one_day')}/reports"
    one = job.log_to_reports(spark, lines, R, root, on_error="quarantine").toPandas()
    got = daily.filter(F.col("day") == day).drop("day").toPandas()
    assert_same_rows(got, one)


def test_read_hit_log_numbers_lines(spark, scratch):
    path = os.path.join(scratch, "collector-a", "2026-03-01")
    os.makedirs(path)
    with open(os.path.join(path, "00.log"), "w") as f:
        f.write("\n".join(f"line {i}" for i in range(1, 2001)) + "\n")
    with open(os.path.join(path, "01.log"), "w") as f:
        f.write("first\nsecond\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = hitlog.read_hit_log(spark, os.path.join(scratch, "collector-a", "*", "*.log")).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = lines[lines.source_file.str.endswith("00.log")].sort_values("line_no")
    assert list(big.line_no) == list(range(1, 2001))
    assert list(big.value) == [f"line {i}" for i in range(1, 2001)]
    small = lines[lines.source_file.str.endswith("01.log")].sort_values("line_no")
    assert list(small.value) == ["first", "second"]


def test_store_append_keeps_every_run(spark, small_dir):
    hits = read_hits(spark, small_dir)
    root = f"{new_run_dir(spark, 'store')}/reports"
    reps = reports.compute_reports(hits, R)
    report_store.append_reports(reps, root)
    report_store.append_reports(reps, root)
    n = reports.stack_reports(reps).count()
    assert report_store.read_run(spark, root, R).count() == 2 * n
    report_store.replace_run(reps, root, R)
    assert report_store.read_run(spark, root, R).count() == n


def test_gap_sessions_split_hot_visitor_across_chunks(spark):
    from hitlens.operators import gaps

    # Made-up traffic for the test: one visitor hitting every 20 minutes for two days, then a 31-minute gap.
    times = [1772323200 + i * 1200 for i in range(144)] + [1772323200 + 143 * 1200 + 1860]
    rows = [("a", "v", t, "/p", "s1") for t in times]
    df = spark.createDataFrame(rows, "app_id string, id string, idtscr bigint, path string, idvisit string")
    got = gaps.gap_sessions(df, chunk=600).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.hits) for r in got] == [
        (times[0], times[143], 144),
        (times[144], times[144], 1),
    ]


def test_parse_keeps_repeats(spark, odd_dir):
    lines = read_log_lines(spark, odd_dir)
    parsed = hitlog.parse_hits(lines)
    rejected = hitlog.rejected_lines(lines)
    assert parsed.count() + rejected.count() == lines.count()
    cols = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in HIT_COLUMNS])
    assert parsed.filter(~cols).count() == 0


def test_register_views_and_zero_fill(spark, small_dir):
    hits = read_hits(spark, small_dir)
    reps = reports.compute_reports(hits, R)
    reports.register_views({"hits": hits, **reps})
    n = spark.sql("select count(*) as n from page_overview where exits > 0").collect()[0].n
    assert n == reps["page_overview"].filter("exits > 0").count()
    filled = reports.zero_fill_metrics(spark.createDataFrame([("a", None, 3)], "app_id string, bounces bigint, ref_type int"))
    assert filled.collect()[0].asDict() == {"app_id": "a", "bounces": 0, "ref_type": 3}
