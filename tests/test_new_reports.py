"""Hand-worked cases of related pages, open sessions, active visitors, funnels, visits, spellings and log hours."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from hitlens.operators.attribution import campaign_traffic, first_touch_referrers, goal_attribution
from hitlens.operators.concurrency import peak_concurrent_sessions
from hitlens.operators.funnel import section_funnel
from hitlens.operators.quality import missing_log_hours, spelling_variants
from hitlens.operators.related import related_pages
from hitlens.operators.sites import weekly_site_digest
from hitlens.operators.visitors import rolling_active_visitors, weekly_visitor_lifecycle
from hitlens.plans.corrections import DAY_HITS_SCHEMA, FIGURES_SCHEMA, daily_figures, erase_visitors, publish_days, restate_days, store_hits
from hitlens.sources.day_store import create_store, read_days, replaced_days
from fixtures import GOLDEN, hits_df

DAY = 86400


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("session_pages", [1000, 3])
def test_a_session_cut_into_parts_relates_the_same_pages(spark, session_pages):
    rng = random.Random(8)
    views = [("a", "crawler", f"/{i}") for i in range(40)] + [("a", f"s{rng.randrange(30)}", f"/{rng.randrange(12)}") for _ in range(150)]
    shared, sessions = Counter(), defaultdict(set)
    for _, session, path in set(views):
        sessions[path].add(session)
    for a in sessions:
        for b in sessions:
            if a != b and sessions[a] & sessions[b]:
                shared[a, b] = len(sessions[a] & sessions[b])
    expected = set()
    for a in sessions:
        best = sorted((-n, len(sessions[b]), b) for (x, b), n in shared.items() if x == a)[:5]
        expected |= {("a", a, i, b, -n, -n / len(sessions[a])) for i, (n, _, b) in enumerate(best, start=1)}
    hits = spark.createDataFrame(views + views[:9], "app_id string, idvisit string, path string")
    assert rows(related_pages(hits, session_pages=session_pages)) == expected


def test_sessions_open_over_midnight_count_on_both_days(spark):
    times = [("a", "s1", DAY - 10), ("a", "s1", DAY + 5), ("a", "s2", DAY - 3), ("a", "s2", DAY - 1), ("a", "s3", DAY + 5),
             ("a", "s4", DAY + 9), ("a", "s5", 4 * DAY), ("b", "s1", 7), ("b", "s1", 7)]
    out = rows(peak_concurrent_sessions(spark.createDataFrame(times, "app_id string, idvisit string, idtscr long")))
    assert out == {("a", "1970-01-01", 2, DAY - 3), ("a", "1970-01-02", 2, DAY + 5), ("a", "1970-01-05", 1, 4 * DAY), ("b", "1970-01-01", 1, 7)}


def test_visitors_stay_active_for_the_whole_window(spark):
    seen = [("a", "v", 0), ("a", "v", 3), ("a", "w", 3), ("a", "v", 40), ("b", "x", 41)]
    hits = spark.createDataFrame([(a, i, d * DAY + 5) for a, i, d in seen * 2], "app_id string, id string, idtscr long")
    expected = set()
    for app in "ab":
        for d in range(42):
            active = [len({i for a, i, t in seen if a == app and d - n < t <= d}) for n in (1, 7, 28)]
            if active[2]:
                expected.add((app, str(date(1970, 1, 1) + timedelta(d)), *active))
    assert rows(rolling_active_visitors(hits)) == expected


def test_funnel_steps_follow_each_other_in_time(spark):
    url = "https://h.example/"
    views = [
        ("a", "s1", 1, url + "search?q=shop"), ("a", "s1", 1, url + "product/7"), ("a", "s1", 2, url + "shop"),
        ("a", "s2", 5, url + "shop/"), ("a", "s2", 6, url + "search/x"), ("a", "s2", 7, url + "product#shop"),
        ("a", "s3", 1, url + "product"), ("a", "s3", 2, url + "Search"), ("b", "s1", 1, "search/product"), ("b", "s9", 1, "https://search"),
    ]
    out = rows(section_funnel(spark.createDataFrame(views + views, "app_id string, idvisit string, idtscr long, path string")))
    assert out == {
        ("a", 1, "search", 2, 1.0), ("a", 2, "product", 2, 1.0), ("a", 3, "shop", 1, 0.5),
        ("b", 1, "search", 0, None), ("b", 2, "product", 0, None), ("b", 3, "shop", 0, None),
    }


def test_variants_take_the_most_common_spelling(spark):
    values = ["en_US"] * 2 + ["en-us", "EN_US ", "fr", "Fr", "é", "e", None]
    hits = spark.createDataFrame([(v,) for v in values], "language string").selectExpr(
        "language", *(f"'x' as {c}" for c in ("os_type", "browser_type", "device_type", "location"))
    )
    assert rows(spelling_variants(hits)) == {
        ("language", "en_US", "en_US", 2), ("language", "en-us", "en_US", 1), ("language", "EN_US ", "en_US", 1),
        ("language", "fr", "Fr", 1), ("language", "Fr", "Fr", 1),
    }


def test_missing_hours_are_runs_between_the_first_and_last_file(spark):
    names = ["c/2026-02-28/22.log", "c/2026-03-01/02.log", "c/2026-03-01/03.log", "c/2026-03-01/05.log", "c/2026-03-01/05.log",
             "c/2026-02-30/10.log", "c/2026-03-01/24.log", "c/2026-03-02/01.txt", "x/c/2026-03-01/07.log"]
    out = rows(missing_log_hours(spark.createDataFrame([(n,) for n in names], "source_file string")))
    assert out == {("c", "2026-02-28 23", "2026-03-01 01", 3), ("c", "2026-03-01 04", "2026-03-01 04", 1)}


def test_erasing_is_one_step_and_repeatable(spark, scratch):
    hits = hits_df(spark, GOLDEN)
    create_store(spark, scratch + "/s")
    root = scratch + "/s"
    store_hits(hits, root)
    audit = rows(erase_visitors(spark, root, spark.createDataFrame([("v5",), ("v5",), ("v7",), ("gone",), (None,)], "id string")))
    assert audit == {("1970-01-01", "3", 3, 0, 0, 0), ("1970-01-01", "5", 4, 0, 0, 0)}
    left = read_days(spark, root, "hits", DAY_HITS_SCHEMA)
    assert rows(left.drop("day")) == rows(hits.where("id not in ('v5', 'v7')"))
    assert rows(read_days(spark, root, "figures", FIGURES_SCHEMA)) == rows(daily_figures(left))
    assert {r.name for r in replaced_days(spark, root).collect()} == {"hits", "figures"}
    # A write that never reached the ledger stays invisible.
    left.limit(1).write.partitionBy("day").parquet(f"{root}/hits/version=unfinished")
    assert read_days(spark, root, "hits", DAY_HITS_SCHEMA).count() == left.count()
    assert erase_visitors(spark, root, spark.createDataFrame([("v5",)], "id string")).count() == 0


def test_late_hits_restate_only_their_days(spark, scratch):
    views = [("a", "s1", 100, 100), ("b", "s2", 200, 89_999), ("c", "s2", 300, 90_000), ("a", "s3", DAY + 5, DAY + 5)]
    hits = spark.createDataFrame(views, "app_id string, idvisit string, idtscr long, at long").selectExpr(
        "*", "idvisit as id", "timestamp_seconds(at) as received_at"
    )
    root = f"{scratch}/figures"
    create_store(spark, root)
    publish_days(hits, root)
    # The late hit on site c belongs to a session that was a bounce on site b.
    assert rows(restate_days(hits, root)) == {("1970-01-01", "b", 1, 1, 1, 1, 1, 0), ("1970-01-01", "c", 0, 1, 0, 1, 0, 0)}
    assert [r.day for r in replaced_days(spark, root).collect()] == ["1970-01-01"]
    assert restate_days(hits, root).count() == 0


def test_referrers_share_a_converted_visitor(spark):
    shop, page = "https://www.a.example/shop/1", "https://www.a.example/"
    views = [
        ("a", "v", 1, page, "bing"), ("a", "v", 1, page, "ask"), ("a", "v", 5, page, "bing"), ("a", "v", 5, shop, "https://a.example/x"),
        ("a", "v", 6, shop, "late"), ("a", "w", 3, shop, "null"), ("a", "x", 3, page, "bing"), ("b", "v", 9, shop, "https://a.example/x"),
    ]
    hits = spark.createDataFrame(views + views[:3], "app_id string, id string, idtscr long, path string, url_ref string")
    got = goal_attribution(hits, spark.createDataFrame([("a", "a.example")], "app_id string, domain string"))
    assert {(*r[:4], round(r[4], 9)) for r in got.collect()} == {
        ("a", "ask", 1, 0, round(1 / 3, 9)), ("a", "bing", 0, 1, round(2 / 3, 9)), ("a", None, 1, 1, 1.0), ("b", "https://a.example/x", 1, 1, 1.0),
    }


def test_visitors_come_stay_and_leave_by_week(spark):
    weeks = [("a", "v", 0), ("a", "v", 1), ("a", "v", 4), ("a", "w", 0), ("b", "x", 3)]
    hits = spark.createDataFrame([(a, i, (4 + 7 * w) * DAY) for a, i, w in weeks * 2], "app_id string, id string, idtscr long")
    assert rows(weekly_visitor_lifecycle(hits)) == {
        ("a", "1970-01-05", 2, 2, 0, 0, 0), ("a", "1970-01-12", 1, 0, 1, 0, 1), ("a", "1970-01-19", 0, 0, 0, 0, 1),
        ("a", "1970-02-02", 1, 0, 0, 1, 0), ("b", "1970-01-26", 1, 1, 0, 0, 0), ("b", "1970-02-02", 0, 0, 0, 0, 1),
    }


def test_digest_weeks_follow_the_zone_of_the_site(spark):
    sunday_night = 11 * DAY - 1800
    views = [("a", "s1", "v", sunday_night, "/b", "https://www.a.example/"), ("a", "s1", "v", sunday_night - 7 * DAY, "/a", "x"),
             ("b", "s2", "w", sunday_night, "/z", "null"), ("b", "s2", "w", sunday_night, "/y", None), ("c", "s3", "w", 0, "/", "x")]
    hits = spark.createDataFrame(views, "app_id string, idvisit string, id string, idtscr long, path string, url_ref string")
    registered = [("a", "A", "a.example", "Europe/Rome", "active"), ("b", "B", "b.example", None, "active"), ("c", "C", "c.example", None, "paused")]
    sites = spark.createDataFrame(registered, "app_id string, site_name string, domain string, time_zone string, status string")
    assert rows(weekly_site_digest(hits, sites)) == {
        ("a", "1970-01-12", "A", 1, 1, 1, 1, "/b", None), ("a", "1970-01-05", "A", 1, 1, 1, 0, "/a", "x"),
        ("b", "1970-01-05", "B", 2, 1, 1, 0, "/y", None),
    }


def test_first_referrer_and_campaign_of_a_visitor(spark):
    views = [
        ("a", "v", "s1", 1, "/?x=1&utm_source=news&utm_source=b", "null"), ("a", "v", "s1", 1, "/#?utm_source=n%20l?#utm_source=z", "b"),
        ("a", "v", "s2", 1, "/?utm_source=&utm_source=c", "a"), ("a", "v", "s2", 2, "/?my_utm_source=c", "A"),
        ("a", "w", "s3", 1, "/?utm_source=news", None), ("a", "w", "s4", 2, "/utm_source=x", "late"),
    ]
    hits = spark.createDataFrame(views, "app_id string, id string, idvisit string, idtscr long, path string, url_ref string")
    assert rows(first_touch_referrers(hits.union(hits))) == {("a", "a", 1, 1, 2), ("a", None, 1, 1, 2)}
    assert rows(campaign_traffic(hits)) == {("a", "news", 2, 2, 2, 1), ("a", "n%20l?", 1, 1, 1, 0)}
