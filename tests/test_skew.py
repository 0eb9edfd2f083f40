"""A session with a large share of all hits is spread over many tasks, not one."""

from __future__ import annotations

from pyspark.sql import functions as F

from hitlens.operators import sessions


def test_hot_session_spreads_over_join_tasks(spark):
    # Made-up traffic for the test: one crawler session with half of all hits, plus many small sessions.
    hot = spark.range(20000).select(
        F.lit("a").alias("app_id"), F.concat(F.lit("/p"), (F.col("id") % 50).cast("string")).alias("path"),
        F.lit("crawler").alias("idvisit"), (F.lit(1772323200) + F.col("id")).alias("idtscr"),
    )
    rest = spark.range(20000).select(
        F.lit("a").alias("app_id"), F.lit("/x").alias("path"),
        F.concat(F.lit("s"), (F.col("id") % 7000).cast("string")).alias("idvisit"),
        (F.lit(1772323200) + F.col("id")).alias("idtscr"),
    )
    hits = hot.unionByName(rest)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    # At test size adaptive execution would merge all shuffle partitions into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flagged = sessions.flag_hits(hits)
        per_task = (
            flagged.filter(F.col("idvisit") == "crawler")
            .groupBy(F.spark_partition_id().alias("p"))
            .count()
            .collect()
        )
        assert len(per_task) >= 4
        assert max(r["count"] for r in per_task) < 0.5 * 20000
        marks = flagged.filter(F.col("idvisit") == "crawler").agg(F.sum("is_entrance"), F.sum("is_exit")).collect()[0]
        assert tuple(marks) == (1, 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
