"""hitlens: web-traffic analytics on Spark.

Turns raw page-hit logs, or any DataFrame of hits, into per-site and
per-page reports (page views, unique page views, sessions, new and
returning visitors, bounces, entrances, exits, time on page, and session
breakdowns by system, browser, device, city, locale and referrer), plus
traffic series, data-quality views, approximate and learned views, and
streaming versions of ingest and live reports.
"""

__version__ = "0.1.0"
