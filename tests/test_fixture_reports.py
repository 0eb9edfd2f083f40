"""The published reports on hand-built hit tables with known answers."""

from __future__ import annotations

import pytest
from fixtures import EDGE, GOLDEN, hits_df, parse_table

from hitlens.operators import apps, breakdowns, pages, sessions, visitors
from hitlens.plans.reports import compute_reports

RUN = "2026-01-01 00:00:00.000"


def table(text: str) -> list[tuple]:
    rows = parse_table(text)
    return sorted(tuple(int(v) if v.lstrip("-").isdigit() and k != "app_id" else v for k, v in r.items()) for r in rows)


def collect(df, cols) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


GOLDEN_APPS = """
app_id sessions pageviews unique_pageviews new_visitor return_visitor bounces entrances exits total_session_duration
1 5 6 6 2 1 4 5 5 45
2 1 4 3 0 1 0 1 1 30
3 1 3 2 0 1 0 1 1 25
4 2 4 3 0 1 1 2 2 25
5 2 4 4 0 1 0 2 2 35
"""

GOLDEN_PAGES = """
app_id path pageviews unique_pageviews bounces entrances exits total_time_on_page
1 /A 2 2 1 1 2 10
1 /B 2 2 2 2 2 15
1 /C 2 2 1 2 1 20
2 /A 1 1 0 0 0 10
2 /B 1 1 0 0 0 10
2 /C 2 1 0 1 1 10
3 /A 2 1 0 0 1 0
3 /B 1 1 0 1 0 25
4 /A 3 2 1 1 2 15
4 /B 1 1 0 1 0 10
5 /A 1 1 0 0 1 0
5 /B 1 1 0 1 0 15
5 /C 2 2 0 1 1 20
"""

EDGE_APPS = """
app_id sessions pageviews unique_pageviews new_visitor return_visitor bounces entrances exits total_session_duration
a 2 3 3 0 0 1 3 3 5
b 2 3 3 1 1 0 2 1 10
c 4 5 4 2 1 2 4 5 10
"""

EDGE_PAGES = """
app_id path pageviews unique_pageviews bounces entrances exits total_time_on_page
a /x 2 2 1 2 2 5
a /y 1 1 0 1 1 0
b /x 2 2 0 2 0 0
b /y 1 1 0 0 1 0
c /w 2 2 2 2 2 0
c /z 3 2 0 2 3 0
"""

APP_COLS = apps.APP_METRICS
PAGE_COLS = pages.PAGE_METRICS


@pytest.fixture(scope="module")
def golden(spark):
    return hits_df(spark, GOLDEN)


@pytest.fixture(scope="module")
def edge(spark):
    return hits_df(spark, EDGE)


def test_golden_app_overview(golden):
    assert collect(apps.app_overview(golden, RUN), ["app_id", *APP_COLS]) == table(GOLDEN_APPS)


def test_golden_page_overview(golden):
    assert collect(pages.page_overview(golden, RUN), ["app_id", "path", *PAGE_COLS]) == table(GOLDEN_PAGES)


def test_edge_app_overview_both_new_visitor_modes(edge):
    assert collect(apps.app_overview(edge, RUN), ["app_id", *APP_COLS]) == table(EDGE_APPS)
    fixed = collect(apps.app_overview(edge, RUN, fix_new_visitors=True), ["app_id", "new_visitor"])
    assert fixed == [("a", 2), ("b", 1), ("c", 2)]


def test_edge_page_overview(edge):
    assert collect(pages.page_overview(edge, RUN), ["app_id", "path", *PAGE_COLS]) == table(EDGE_PAGES)


def test_edge_os_breakdown(edge):
    got = collect(breakdowns.sessions_by_os(edge), ["app_id", "os_type", "sessions"])
    assert got == [("a", "os1", 2), ("a", "os2", 1), ("b", "os1", 2), ("c", "os1", 4)]


GOLDEN_BREAKDOWNS = {
    "os": "1 o1 3|1 o2 2|2 o2 1|3 o2 1|4 o1 1|4 o2 1|5 o1 2",
    "browser": "1 b1 3|1 b2 2|2 b1 1|3 b2 1|4 b2 1|4 b3 1|5 b1 2",
    "device": "1 d1 3|1 d2 2|2 d2 1|3 d1 1|4 d1 1|4 d3 1|5 d2 2",
    "location": "1 city 5|2 city 1|3 city 1|4 city 2|5 city 2",
    "language": "1 en 3|1 vi 2|2 en 1|3 vi 1|4 vi 2|5 en 2",
}


def test_golden_breakdowns(golden):
    reports = compute_reports(golden, RUN)
    for name, expected in GOLDEN_BREAKDOWNS.items():
        col = reports[name].columns[2]
        got = collect(reports[name], ["app_id", col, "sessions"])
        want = sorted((a, v, int(n)) for a, v, n in (x.split(" ") for x in expected.split("|")))
        assert got == want, name
    ref = collect(reports["referal"], ["app_id", "url_ref", "ref_type", "sessions"])
    assert ref == sorted(
        [
            ("1", "null", 0, 3), ("1", "search1", 2, 1), ("1", "site1", 1, 1),
            ("2", "null", 0, 1), ("2", "search2", 2, 1),
            ("3", "null", 0, 1), ("3", "site1", 1, 1),
            ("4", "null", 0, 2), ("4", "site2", 1, 1),
            ("5", "null", 0, 2), ("5", "search2", 2, 1),
        ]
    )


def test_report_layouts_are_published_order(golden):
    reports = compute_reports(golden, RUN)
    assert reports["app_overview"].columns[:2] == ["app_id", "date_tracking"]
    assert reports["page_overview"].columns[:3] == ["app_id", "path", "date_tracking"]
    assert reports["referal"].columns == ["app_id", "date_tracking", "url_ref", "ref_type", "sessions"]
    assert {r.date_tracking for r in reports["os"].collect()} == {RUN}


def test_returning_visitor_flags(edge):
    assert collect(visitors.returning_visitors(edge), ["app_id", "id"]) == [("b", "v3"), ("c", "v4")]


def test_repeated_row_is_not_a_bounce(edge):
    assert "s5" not in {r.idvisit for r in sessions.bounce_sessions(edge).collect()}


def test_page_laws(spark, sf_dir):
    from hitlens.tables import read_hits

    po = pages.page_overview_metrics(read_hits(spark, sf_dir)).toPandas()
    assert (po.bounces <= po.entrances).all() and (po.bounces <= po.exits).all()
    assert (po.unique_pageviews <= po.pageviews).all()


def test_empty_input_gives_typed_empty_reports(spark, golden):
    empty = golden.limit(0)
    reports = compute_reports(empty, RUN)
    assert len(reports) == 8
    for name, df in reports.items():
        assert df.count() == 0, name
