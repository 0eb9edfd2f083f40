"""Plan checks: report queries stay in the JVM, never pair all rows, never window without a key."""

from __future__ import annotations

import pytest

from hitlens import jobs

QUERIES = [
    jobs.page_overview,
    jobs.app_overview,
    jobs.sessions_by_dimensions,
    jobs.daily_app_overview,
    jobs.gap_sessions,
    jobs.top_pages_per_site,
    jobs.visitor_retention_cohorts,
    jobs.hit_column_profile,
    jobs.cross_site_sessions,
    jobs.hourly_traffic_anomalies,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_plan_shape(spark, sf_dir, fn):
    plan = fn(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    # A window without a partition key needs all rows in one partition.
    assert not ("Window [" in plan and "SinglePartition" in plan)


def test_window_check_catches_unkeyed_window(spark, sf_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from hitlens.tables import read_hits

    df = read_hits(spark, sf_dir).withColumn("n", F.row_number().over(Window.orderBy("idtscr")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window [" in plan and "SinglePartition" in plan


def test_scan_prunes_columns(spark, sf_dir):
    plan = jobs.page_views(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<app_id:string,path:string,idvisit:string>" in plan
