"""Properties: results do not depend on partitioning, and page figures add up to site figures."""

from __future__ import annotations

from table_helpers import assert_same_rows
from pyspark.sql import functions as F

from hitlens.operators import apps, gaps, pages
from hitlens.tables import read_hits


def test_results_ignore_partitioning(spark, odd_dir):
    hits = read_hits(spark, odd_dir)
    shuffled = hits.repartition(13, "path").sortWithinPartitions(F.rand(5))
    for fn in (pages.page_overview_metrics, apps.app_overview_metrics, gaps.gap_sessions):
        assert_same_rows(fn(hits).toPandas(), fn(shuffled).toPandas())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert_same_rows(pages.page_overview_metrics(hits).toPandas(), pages.page_overview_metrics(shuffled).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_page_figures_add_up_to_site_figures(spark, odd_dir):
    hits = read_hits(spark, odd_dir)
    per_page = pages.page_overview_metrics(hits).groupBy("app_id").agg(
        *[F.sum(c).alias(c) for c in ("pageviews", "unique_pageviews", "bounces", "entrances", "exits")]
    )
    site = apps.app_overview_metrics(hits).select(
        "app_id", "pageviews", "unique_pageviews", "bounces", "entrances", "exits"
    )
    got = per_page.toPandas().set_index("app_id").sort_index()
    want = site.toPandas().set_index("app_id").sort_index()
    assert (got.astype("int64") == want.astype("int64")).all().all()
    # Site time is the sum over every previous-page group, viewed in the site or not.
    by_prev = pages.page_time(hits).groupBy("app_id").agg(F.coalesce(F.sum("total_time_on_page"), F.lit(0)).alias("t"))
    total = apps.app_overview_metrics(hits).select("app_id", "total_session_duration")
    j = by_prev.join(total, "app_id").toPandas()
    assert len(j) == total.count() and (j.t.astype("int64") == j.total_session_duration.astype("int64")).all()
