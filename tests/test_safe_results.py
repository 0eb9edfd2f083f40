"""Results that must survive stopped commits, empty batches, long chains and other time zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.time import zoned_day
from hitlens.plans.job import merge_daily_page_overview, read_daily_page_overview
from hitlens.plans.reports import compute_reports
from hitlens.operators.components import connected_components
from hitlens.operators.graph import site_audience_components
from hitlens.schema import STORED_HIT_SCHEMA
from hitlens.sources.report_store import read_run, replace_run
from hitlens.sources.report_text import export_report_text, import_report_text
from hitlens.streaming import jobs as streams
from hitlens.streaming import keyed
from hitlens.streaming.keyed import add_to_keys, read_keyed, replace_keys
from hitlens.tables import read_hits

ROWS = "k string, v long"


def table(spark, v: int):
    return spark.createDataFrame([(f"k{i}", v) for i in range(12)], ROWS)


def apply(df, batch_id: int, target: str, add: bool) -> None:
    if add:
        add_to_keys(df, batch_id, target, ["k"], ["v"])
    else:
        replace_keys(df, batch_id, target, ["k"])


@pytest.mark.parametrize("add", [False, True])
def test_a_replay_completes_a_commit_that_stopped_part_way(spark, scratch, add):
    def rows() -> set:
        return {tuple(r) for r in read_keyed(spark, scratch).select("k", "v").collect()}

    apply(table(spark, 1), 0, scratch, add)
    # A batch whose files are all or partly there, but which never reached the ledger.
    table(spark, 5).limit(7).write.parquet(f"{scratch}/changes/_batch=1")
    assert rows() == {(f"k{i}", 1) for i in range(12)}
    for _ in range(2):  # the second replay changes nothing
        apply(table(spark, 5), 1, scratch, add)
        assert rows() == {(f"k{i}", 6 if add else 5) for i in range(12)}


@pytest.mark.parametrize("add", [False, True])
def test_keyed_tables_stay_right_when_merged(spark, scratch, monkeypatch, add):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 3)
    want: dict = {None: 0}
    for batch in range(8):
        keys = [None, f"k{batch % 4}", "all"]
        apply(spark.createDataFrame([(k, batch) for k in keys], ROWS), batch, scratch, add)
        want |= {k: (want.get(k, 0) if add else 0) + batch for k in keys}
        assert dict(map(tuple, read_keyed(spark, scratch).collect())) == want
    assert dict(map(tuple, read_keyed(spark, scratch, before=1).collect())) == {None: 0, "k0": 0, "all": 0}


def test_an_empty_first_batch_leaves_the_table_usable(spark, scratch):
    target = f"{scratch}/t"
    replace_keys(table(spark, 1).limit(0), 0, target, ["k"])
    replace_keys(table(spark, 2), 1, target, ["k"])
    assert read_keyed(spark, target).count() == 12


def test_a_long_chain_of_sites_is_one_audience(spark):
    sites = [f"s{i:03d}" for i in range(150)]
    hits = [(f"v{i}", s) for i, pair in enumerate(zip(sites, sites[1:])) for s in pair] + [("alone", "z")]
    out = site_audience_components(spark.createDataFrame(hits, "id string, app_id string"))
    assert {tuple(r) for r in out.collect()} == {(s, "s000", 150) for s in sites} | {("z", "z", 1)}
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_zoned_days_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(t,) for t in range(1_772_900_000, 1_773_100_000, 1777)], "t long")
    days, zone = [], spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session)
            days.append([r[0] for r in df.select(zoned_day("t", F.lit("America/New_York"))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days[0] == days[1] == days[2] and len(set(days[0])) > 2


def test_empty_text_null_and_backslashes_survive_staging(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()), T.StructField("b", T.StringType())])
    rows = [("", 1, None), (None, None, ""), ("\\e", 2, "\\\\e"), ("null", 3, "a\\b"), ("\\", 4, "x")]
    export_report_text(spark.createDataFrame(rows, schema), f"{scratch}/text")
    assert {tuple(r) for r in import_report_text(spark, f"{scratch}/text", schema).collect()} == set(rows)


def test_a_rerun_without_rows_replaces_the_earlier_attempt(spark, small_dir, scratch):
    first, second = "2026-04-01 00:00:00.000", "2026-04-02 00:00:00.000"
    hits = read_hits(spark, small_dir)
    for run_ts in (first, second):
        replace_run(compute_reports(hits, run_ts), scratch, run_ts)
    kept = read_run(spark, scratch, second).count()
    replace_run(compute_reports(hits.limit(0), first), scratch, first)
    assert read_run(spark, scratch, first).count() == 0 and read_run(spark, scratch, second).count() == kept > 0


def test_a_merge_that_stops_leaves_the_daily_report_as_it_was(spark, small_dir, scratch):
    def rows() -> set:
        return {tuple(r) for r in read_daily_page_overview(spark, scratch).collect()}

    hits = read_hits(spark, small_dir)
    merge_daily_page_overview(hits, scratch)
    before = rows()
    page = hits.select("path").first()[0]
    broken = F.when(F.col("path") == page, F.raise_error(F.lit("stopped"))).otherwise(F.col("path"))
    with pytest.raises(Exception, match="stopped"):
        merge_daily_page_overview(hits.withColumn("path", broken), scratch)
    # Days written by a merge that never reached its ledger entry.
    unfinished = read_daily_page_overview(spark, scratch).withColumn("pageviews", F.lit(0).cast("long"))
    unfinished.write.partitionBy("day").parquet(f"{scratch}/days/merge_id=unfinished")
    assert rows() == before
    merge_daily_page_overview(hits.where(F.col("path") != page), scratch)
    assert rows() and page not in {r[2] for r in rows()}


def land_and_run(spark, parts, start, scratch) -> None:
    """Land each part in a watched folder and let a query, started anew each time, take it in."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        query = start(f"{scratch}/source", f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()


def test_hits_that_arrive_out_of_order_are_kept_once(spark, small_dir, scratch):
    hits = read_hits(spark, small_dir)
    middle = hits.approxQuantile("idtscr", [0.5], 0.01)[0]
    late, early = hits.where(F.col("idtscr") >= middle), hits.where(F.col("idtscr") < middle)
    unstamped = late.limit(3).withColumn("received_at", F.lit(None).cast("timestamp"))
    parts = [late.union(unstamped), early.union(late.limit(50)).union(unstamped)]
    land_and_run(spark, parts, lambda src, ck: streams.start_dedup_hits(spark, src, f"{scratch}/out", ck), scratch)
    got, want = streams.read_dedup_hits(spark, f"{scratch}/out"), hits.union(unstamped).distinct()
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_a_closed_hour_is_emitted_once(spark, small_dir, scratch):
    hits = read_hits(spark, small_dir)
    cuts = hits.select(F.unix_seconds("received_at").alias("t")).approxQuantile("t", [0.3, 0.6], 0.01)
    at = F.unix_seconds("received_at")
    parts = [hits.where(at < cuts[0]), hits.where((at >= cuts[0]) & (at < cuts[1])), hits.where(at >= cuts[1])]
    closed, seen = f"{scratch}/out/closed", {}
    for part in parts:
        land_and_run(spark, [part], lambda src, ck: streams.start_hourly_traffic(spark, src, f"{scratch}/out", ck), scratch)
        now = {(r["app_id"], r["hour_start"]): (r["pageviews"], r["_batch"]) for r in spark.read.parquet(f"{closed}/changes").collect()}
        assert seen.items() <= now.items() and len(now) > len(seen)
        seen = now


def test_a_hit_dated_far_ahead_closes_no_other_session(spark, scratch):
    # Made-up hits: one visitor's clock runs ten days ahead.
    start, day = 1_772_323_200, 86_400
    hits = [("ahead", start + 10 * day, start), ("v", start + 60, start + 60), ("v", start + 900, start + 80_000)]
    hits += [("v", start + 2 * day, start + 2 * day), ("w", start, start + 2 * day + 1), (None, start + 40 * day, start + 40 * day)]

    def batch(id_: str | None, t: int, arrival: int):
        values = {"id": id_, "app_id": "a", "path": id_ and f"/{t}", "idvisit": id_, "idtscr": t}
        row = [values.get(c) for c in STORED_HIT_SCHEMA.names]
        return spark.createDataFrame([row], STORED_HIT_SCHEMA).withColumn("received_at", F.timestamp_seconds(F.lit(arrival)))

    parts = [batch(*h) for h in hits]
    land_and_run(spark, parts, lambda src, ck: streams.start_gap_sessions(spark, src, f"{scratch}/out", ck), scratch)
    got = {(r.id, r.session_start - start, r.session_end - start, r.hits, r.pages) for r in streams.read_gap_sessions(spark, f"{scratch}/out").collect()}
    assert got == {("ahead", 10 * day, 10 * day, 1, 1), ("v", 60, 900, 2, 2), ("v", 2 * day, 2 * day, 1, 1)}
