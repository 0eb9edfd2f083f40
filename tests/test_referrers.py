"""Referring hosts and landing pages on rows worked by hand."""

from __future__ import annotations

from hitlens.operators.pages import session_entry_pages
from hitlens.operators.referrers import referrer_domains


def test_hosts_ignore_case_port_login_and_page(spark):
    # Made-up referrers for the test.
    rows = [
        ("a", "s1", " HTTPS://User:pw@x@News.Example:8080/a?b=c://d"),
        ("a", "s2", "http://news.example#top"),
        ("a", "s2", "null"),
        ("a", "s3", "http://www.news.example:"),
        ("b", "s4", "http:///no-host"),
        ("b", "s5", "google"),
        ("b", "s6", None),
    ]
    got = referrer_domains(spark.createDataFrame(rows, "app_id string, idvisit string, url_ref string"))
    assert sorted(map(tuple, got.collect())) == [("a", "news.example", 2, 1, 0.5), ("a", "www.news.example", 1, 1, 1.0)]


def test_tied_first_hits_enter_on_each_page(spark):
    rows = [("a", "/x", "s1", 5), ("a", "/y", "s1", 5), ("b", "/z", "s1", 6), ("a", "/x", "s2", 9)]
    got = session_entry_pages(spark.createDataFrame(rows, "app_id string, path string, idvisit string, idtscr bigint"))
    assert sorted(map(tuple, got.collect())) == [("a", "/x", 2, 2, 1, 0.5), ("a", "/y", 1, 1, 0, 0.0)]
