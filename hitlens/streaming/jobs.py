"""Streaming versions of ingest and live reports.

Each start_* function starts a Structured Streaming query over a folder of
Parquet files that grows as data arrives, with its own checkpoint, and
returns the StreamingQuery (or queries). read_* functions read the
results. Stopping a query and starting it again with the same checkpoint
resumes where it left off; sinks are exactly-once (the file sink's commit
log, or keyed tables that recognise replayed batches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitlens.functions.keys import join_on_keys
from hitlens.functions.time import epoch_seconds, hour_start, utc_day
from hitlens.operators.gaps import assign_gap_sessions
from hitlens.schema import LOG_LINE_SCHEMA, STORED_HIT_SCHEMA
from hitlens.session import stored
from hitlens.sources.hitlog import parsed_with_outcome, read_parsed_hits, read_quarantine
from hitlens.streaming.keyed import add_to_keys, has_batches, path_exists, read_keyed, replace_keys


def _read(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


# ---------------------------------------------------------------- log ingest


def start_log_ingest(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Parse log lines as their files arrive; accepted hits and rejects go to one file sink.

    The sink is partitioned by outcome (accepted / rejected), so one pass
    writes both tables, and the sink's commit log makes every line appear
    exactly once across restarts.
    """
    lines = _read(spark, source, LOG_LINE_SCHEMA, max_files)
    return (
        parsed_with_outcome(lines)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
        .start(out_dir)
    )


def read_ingested_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_parsed_hits(spark, out_dir)


def read_ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_quarantine(spark, out_dir)


# ---------------------------------------------------------------- live site counters


def start_app_traffic(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> list[StreamingQuery]:
    """Live per-site page views and exact distinct sessions.

    Page views are a running count per site. Sessions are counted after a
    streaming de-duplication of (app_id, idvisit), whose state holds each
    site-session pair once; changed sites are upserted after each batch.
    """
    hits = _read(spark, source, STORED_HIT_SCHEMA, max_files)
    views = hits.groupBy("app_id").agg(F.count(F.lit(1)).alias("pageviews"))
    sessions = (
        hits.select("app_id", "idvisit").dropDuplicates().groupBy("app_id").agg(F.count(F.lit(1)).alias("sessions"))
    )
    q1 = (
        views.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/pageviews")
        .foreachBatch(lambda df, bid: replace_keys(df, bid, f"{out_dir}/pageviews", ["app_id"]))
        .start()
    )
    q2 = (
        sessions.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/sessions")
        .foreachBatch(lambda df, bid: replace_keys(df, bid, f"{out_dir}/sessions", ["app_id"]))
        .start()
    )
    return [q1, q2]


def read_app_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    v = read_keyed(spark, f"{out_dir}/pageviews")
    s = read_keyed(spark, f"{out_dir}/sessions")
    return v.join(s, v["app_id"].eqNullSafe(s["app_id"]), "full").select(
        F.coalesce(v["app_id"], s["app_id"]).alias("app_id"),
        F.coalesce(s["sessions"], F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(v["pageviews"], F.lit(0)).cast("bigint").alias("pageviews"),
    )


# ---------------------------------------------------------------- hourly traffic with a lateness cut-off


def start_hourly_traffic(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    allowed_lateness: int = 7200,
    max_files: int | None = None,
) -> StreamingQuery:
    """Live page views per (app_id, hour_start); hits arriving too late are dropped and counted.

    A hit is on time when it arrives before its hour ends plus
    allowed_lateness seconds. After each batch, changed hours are upserted,
    and hours whose cut-off has passed on the arrival clock (the newest
    received_at so far) are emitted once to `closed`: their page views can
    no longer change.
    """
    hits = _read(spark, source, STORED_HIT_SCHEMA, max_files)
    h = hits.select(
        "app_id",
        hour_start("idtscr").alias("hour_start"),
        (epoch_seconds("received_at") < hour_start("idtscr") + 3600 + allowed_lateness).alias("on_time"),
        "received_at",
    )
    agg = h.groupBy("app_id", "hour_start").agg(
        F.count_if("on_time").alias("pageviews"),
        F.count_if(~F.col("on_time")).alias("dropped"),
        F.max("received_at").alias("last_arrival"),
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        spark_ = df.sparkSession
        replace_keys(df.drop("last_arrival"), batch_id, f"{out_dir}/hours", ["app_id", "hour_start"])
        # Every hit of the batch updates its hour, so the updated rows carry
        # the batch's newest arrival; the clock keeps the newest so far.
        batch_clock = df.agg(F.max("last_arrival").alias("clock")).withColumn("k", F.lit(0))
        clock_path = f"{out_dir}/clock"
        if has_batches(spark_, clock_path, batch_id):
            old = read_keyed(spark_, clock_path, batch_id).withColumnRenamed("clock", "old")
            batch_clock = batch_clock.join(old, "k", "left").select(
                "k", F.greatest("clock", "old").alias("clock")
            )
        replace_keys(batch_clock, batch_id, clock_path, ["k"])
        now = read_keyed(spark_, clock_path).select(epoch_seconds("clock").alias("t"))
        hours = read_keyed(spark_, f"{out_dir}/hours")
        closed = hours.join(now, hours["hour_start"] + 3600 + allowed_lateness <= now["t"], "inner")
        closed = closed.select("app_id", "hour_start", "pageviews")
        if has_batches(spark_, f"{out_dir}/closed", batch_id):
            emitted = read_keyed(spark_, f"{out_dir}/closed", batch_id)
            same_hour = [closed[c].eqNullSafe(emitted[c]) for c in ("app_id", "hour_start")]
            closed = closed.join(emitted, same_hour, "left_anti")
        replace_keys(closed, batch_id, f"{out_dir}/closed", ["app_id", "hour_start"])

    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/hours")
        .foreachBatch(sink)
        .start()
    )


def read_closed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hours whose on-time page views are final, as emitted."""
    return read_keyed(spark, f"{out_dir}/closed")


def read_hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, f"{out_dir}/hours").select(
        "app_id", "hour_start", F.col("pageviews").cast("bigint"), F.col("dropped").cast("bigint")
    )


# ---------------------------------------------------------------- de-duplicated hits


def start_dedup_hits(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Append each distinct hit once; collector retries (rows equal in every column) are dropped.

    Copies carry the same arrival time, so a batch is compared with the stored
    hits of its own arrival days and nothing else. No hit is ever too late, in
    whatever order files arrive, and no state grows with the stream. Each batch
    has its own partitions, which a replay of the batch overwrites.
    """
    hits = _read(spark, source, STORED_HIT_SCHEMA, max_files)

    def sink(df: DataFrame, batch_id: int) -> None:
        day = F.coalesce(utc_day(epoch_seconds("received_at")), F.lit("none"))
        batch = df.dropDuplicates().withColumns({"_day": day, "_batch": F.lit(batch_id).cast("long")}).persist()
        new = batch
        if path_exists(df.sparkSession, out_dir):
            days = [r["_day"] for r in batch.select("_day").distinct().collect()]  # as many as calendar days
            stored = _stored_hits(df.sparkSession, out_dir).where(F.col("_day").isin(days) & (F.col("_batch") < batch_id))
            equal = [batch[c].eqNullSafe(stored[c]) for c in STORED_HIT_SCHEMA.names]
            new = batch.join(stored, equal, "left_anti")
        (
            new.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_day", "_batch")
            .parquet(out_dir)
        )
        batch.unpersist()

    return hits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def _stored_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    partitions = [T.StructField("_day", T.StringType()), T.StructField("_batch", T.LongType())]
    return spark.read.schema(T.StructType([*STORED_HIT_SCHEMA.fields, *partitions])).parquet(out_dir)


def read_dedup_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    return _stored_hits(spark, out_dir).select(*STORED_HIT_SCHEMA.names)


# ---------------------------------------------------------------- gap sessions


OPEN_HITS = "app_id string, id string, idtscr long, path string, idvisit string, first long, hits long"
PROGRESS = "closed_until long, carried long, _batch long"


def is_clock_tick():
    """Marker rows that only say how far the arrival time has got: no visitor, session or page."""
    return F.col("id").isNull() & F.col("idvisit").isNull() & F.col("path").isNull()


def start_gap_sessions(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    gap: int = 1800,
    max_delay: int = 86400,
    max_files: int | None = None,
) -> StreamingQuery:
    """Emit gap-based sessions once closed; hits arriving more than max_delay seconds late are ignored.

    Hits arrive in the order of received_at. Once the newest arrival is
    max_delay past a hit time, no more hits of that time can count, and all
    sessions that ended more than `gap` before it are emitted, each once. Only
    arrival times move this clock, so a hit dated far ahead holds up nobody but
    its own session. Clock-tick rows (see is_clock_tick) move it at the end of
    input, so that the last sessions close.

    Hits wait in a table by hour of hit time and are read once, when their hour
    is complete. Of sessions that are still open then, only distinct pages and
    session IDs are carried on. A replayed batch writes its own folders again.
    """
    hits = _read(spark, source, STORED_HIT_SCHEMA, max_files)

    def sink(df: DataFrame, batch_id: int) -> None:
        _store_waiting_hits(df, batch_id, f"{out_dir}/waiting", max_delay)
        clock = df.agg(F.floor(F.max(epoch_seconds("received_at")))).first()[0]
        _close_sessions(df.sparkSession, batch_id, out_dir, gap, None if clock is None else clock - max_delay - 1)

    return hits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def _store_waiting_hits(hits: DataFrame, batch_id: int, path: str, max_delay: int) -> None:
    on_time = F.coalesce(epoch_seconds("received_at") - F.col("idtscr") <= max_delay, F.lit(False))
    rows = hits.where(~is_clock_tick() & on_time).select("app_id", "id", "idtscr", "path", "idvisit")
    rows = rows.withColumns({"first": F.col("idtscr"), "hits": F.lit(1).cast("long")})
    placed = rows.withColumns({"_hour": hour_start("idtscr"), "_batch": F.lit(batch_id).cast("long")})
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("_hour", "_batch").parquet(path)


def _close_sessions(spark: SparkSession, batch_id: int, out_dir: str, gap: int, complete: int | None) -> None:
    """Emit the sessions that no hit after ``complete``, the last second whose hits are all there, can join."""
    done, carried = None, None
    if path_exists(spark, f"{out_dir}/progress"):
        progress = spark.read.schema(PROGRESS).parquet(f"{out_dir}/progress").where(F.col("_batch") < batch_id)
        done, carried, _ = progress.orderBy(F.desc("_batch")).first() or (None, None, None)
    if complete is not None and (done is None or complete > done):
        waiting = spark.read.schema(f"{OPEN_HITS}, _hour long, _batch long").parquet(f"{out_dir}/waiting")
        due = waiting.where((F.col("idtscr") <= complete) & (F.col("_hour") <= complete) & (F.col("_batch") <= batch_id))
        if done is not None:
            due = due.where((F.col("idtscr") > done) & (F.col("_hour") > done - 3600))
        due = due.drop("_hour", "_batch")
        if carried is not None:
            due = due.unionByName(spark.read.schema(OPEN_HITS).parquet(f"{out_dir}/carried/_batch={carried}"))
        keys = ["app_id", "id", "session_start"]
        rows = stored(assign_gap_sessions(due, gap), "gap_sessions")
        sessions = rows.groupBy(*keys).agg(
            F.min("first").alias("first"),
            F.max("idtscr").alias("session_end"),
            F.sum("hits").alias("hits"),
            F.count_distinct("path").alias("pages"),
            F.count_distinct("idvisit").alias("logged_sessions"),
        )
        is_open = F.col("session_end") + gap > complete
        closed = sessions.where(~is_open).withColumn("session_start", F.col("first")).drop("first")
        closed.write.mode("overwrite").parquet(f"{out_dir}/sessions/_batch={batch_id}")
        # One row for each page and session ID of an open session, dated at the session's latest hit.
        open_now = sessions.where(is_open).select(*keys, "session_end", F.col("first").alias("begun"))
        left = join_on_keys(rows, open_now, keys).groupBy("app_id", "id", "path", "idvisit", "session_end", "begun")
        left = left.agg(F.sum("hits").alias("hits")).withColumnsRenamed({"session_end": "idtscr", "begun": "first"})
        left.write.mode("overwrite").parquet(f"{out_dir}/carried/_batch={batch_id}")
        done, carried = complete, batch_id
    entry = spark.createDataFrame([(done, carried)], "closed_until long, carried long")
    entry.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/progress/_batch={batch_id}")


def read_gap_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/sessions").select(
        "app_id", "id", "session_start", "session_end", "hits", "pages", "logged_sessions"
    )


# ---------------------------------------------------------------- page report upsert

_PAGE_COUNTS = ["pageviews", "unique_pageviews", "bounces", "entrances", "exits", "total_time_on_page"]
_VIEW_KEYS = ["idvisit", "app_id", "path", "idtscr"]


def _update_pages(hits: DataFrame, batch_id: int, target: str) -> None:
    """Add to each page what the batch's hits change about the sessions they belong to.

    The views of a changed session before the batch count with sign -1, those
    after it with 1, so the sum over both is the change of a page's figures.
    """
    spark, seen = hits.sparkSession, f"{target}/views"
    fresh = hits.groupBy(*_VIEW_KEYS).agg(F.count(F.lit(1)).alias("views"))
    views = fresh.withColumn("sign", F.lit(1))
    if has_batches(spark, seen, batch_id):
        earlier = join_on_keys(read_keyed(spark, seen, batch_id), hits.select("idvisit").distinct(), ["idvisit"], "left_semi")
        views = views.unionByName(earlier.withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1)))))
    visits = views.groupBy("sign", "idvisit").agg(
        F.sum("views").alias("hits"), F.min("idtscr").alias("first"), F.max("idtscr").alias("last")
    )

    def counted(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("views")).otherwise(0)) * F.col("sign")

    pages = (
        join_on_keys(views, visits, ["sign", "idvisit"])
        .groupBy("sign", "idvisit", "app_id", "path")
        .agg(
            counted("true").alias("pageviews"),
            F.first("sign").alias("unique_pageviews"),
            counted("hits = 1").alias("bounces"),
            counted("idtscr = first").alias("entrances"),
            counted("idtscr = last").alias("exits"),
        )
        .drop("sign", "idvisit")
    )
    time = hits.select("app_id", F.col("path_duration").alias("path"), F.col("duration").alias("total_time_on_page"))
    changes = pages.unionByName(time, allowMissingColumns=True).fillna(0, _PAGE_COUNTS)
    add_to_keys(changes, batch_id, f"{target}/pages", ["app_id", "path"], _PAGE_COUNTS)
    add_to_keys(fresh, batch_id, seen, _VIEW_KEYS, ["views"])


def start_page_report_upsert(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Keep a per-page report keyed by (app_id, path) equal to page_overview of all hits so far.

    A hit that joins a known session can turn that session's earlier hits into
    other than bounces, entrances or exits. So the views of all sessions are kept
    beside the report, and each batch works out anew those of its own sessions.
    """
    hits = _read(spark, source, STORED_HIT_SCHEMA, max_files).select(*_VIEW_KEYS, "duration", "path_duration")
    return (
        hits.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _update_pages(df, bid, target))
        .start()
    )


def read_page_report(spark: SparkSession, target: str) -> DataFrame:
    """The upserted report: pages with at least one view."""
    return read_keyed(spark, f"{target}/pages").where("pageviews > 0").select("app_id", "path", *_PAGE_COUNTS)
