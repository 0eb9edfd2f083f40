"""Table-level jobs: each reads the tables of a folder and returns one result table.

Every function takes (spark, tables_dir), where tables_dir holds
hits.parquet, hit_log.parquet and sites.parquet. Jobs that write tables
put them in a fresh folder under the cluster's shared folder
(spark.checkpoint.dir) and return what they read back.

Report stamps: run_ts defaults to RUN_TS, a fixed stamp, so rerunning a
job over the same tables reproduces identical rows (and an idempotent
append replaces them); pass run_stamp() for a wall-clock stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import (
    apps,
    approx,
    attribution,
    breakdowns,
    concurrency,
    funnel,
    gaps,
    graph,
    models,
    pages,
    quality,
    referrers,
    related,
    sessions,
    sites,
    traffic,
    visitors,
)
from hitlens.plans import cleaning, corrections, job, reports
from hitlens.schema import REPORT_NAMES, STORED_HIT_SCHEMA, report_schema
from hitlens.session import new_run_dir
from hitlens.sources import hitlog, report_text
from hitlens.sources.day_store import create_store
from hitlens.tables import read_hits, read_log_lines, read_sites

RUN_TS = "2026-03-29 00:00:00.000"


# ---------------------------------------------------------------- sessions and flags


def session_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_bounds(read_hits(spark, tables_dir))


def bounce_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.bounce_sessions(read_hits(spark, tables_dir))


def cross_site_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.cross_site_sessions(read_hits(spark, tables_dir))


def session_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_depth_histogram(read_hits(spark, tables_dir))


def gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.gap_sessions(read_hits(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_sessions(read_hits(spark, tables_dir))


def section_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.section_funnel(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- pages


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_views(read_hits(spark, tables_dir))


def page_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_time(read_hits(spark, tables_dir))


def page_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_bounces(read_hits(spark, tables_dir))


def page_entrances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_entrances(read_hits(spark, tables_dir))


def session_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.session_entry_pages(read_hits(spark, tables_dir))


def referrer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrers.referrer_domains(read_hits(spark, tables_dir))


def page_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_exits(read_hits(spark, tables_dir))


def page_overview(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    return pages.page_overview(read_hits(spark, tables_dir), run_ts)


def top_pages_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.top_pages_per_site(read_hits(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_transitions(read_hits(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related.related_pages(read_hits(spark, tables_dir))


def page_rank_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.page_rank_by_site(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- sites


def app_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.app_traffic(read_hits(spark, tables_dir))


def app_unique_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.app_unique_pageviews(read_hits(spark, tables_dir))


def app_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.app_session_duration(read_hits(spark, tables_dir))


def app_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.app_bounces(read_hits(spark, tables_dir))


def app_entrances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.app_entrances(read_hits(spark, tables_dir))


def app_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.app_exits(read_hits(spark, tables_dir))


def app_overview(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    return apps.app_overview(read_hits(spark, tables_dir), run_ts)


def app_overview_fixed_new_visitors(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    return apps.app_overview(read_hits(spark, tables_dir), run_ts, fix_new_visitors=True)


def site_directory_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.site_directory_overview(read_hits(spark, tables_dir), read_sites(spark, tables_dir))


def weekly_site_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.weekly_site_digest(read_hits(spark, tables_dir), read_sites(spark, tables_dir))


def unknown_site_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.unknown_site_hits(read_hits(spark, tables_dir), read_sites(spark, tables_dir))


def site_audience_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.site_audience_components(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- visitors


def returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.returning_visitors(read_hits(spark, tables_dir))


def app_total_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.app_total_visitors(read_hits(spark, tables_dir))


def app_return_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.app_return_visitors(read_hits(spark, tables_dir))


def app_new_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.app_new_visitors(read_hits(spark, tables_dir))


def visitor_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_frequency(read_hits(spark, tables_dir))


def weekly_visitor_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.weekly_visitor_lifecycle(read_hits(spark, tables_dir))


def first_touch_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.first_touch_referrers(read_hits(spark, tables_dir))


def campaign_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.campaign_traffic(read_hits(spark, tables_dir))


def goal_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.goal_attribution(read_hits(spark, tables_dir), read_sites(spark, tables_dir))


def visitor_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_retention_cohorts(read_hits(spark, tables_dir))


def rolling_active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.rolling_active_visitors(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- breakdowns


def sessions_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.sessions_by_os(read_hits(spark, tables_dir))


def sessions_by_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.sessions_by_browser(read_hits(spark, tables_dir))


def sessions_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.sessions_by_device(read_hits(spark, tables_dir))


def sessions_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.sessions_by_location(read_hits(spark, tables_dir))


def sessions_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.sessions_by_language(read_hits(spark, tables_dir))


def sessions_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.sessions_by_referrer(read_hits(spark, tables_dir))


def sessions_by_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.sessions_by_dimensions(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- time series


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic(read_hits(spark, tables_dir))


def daily_app_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_app_overview(read_hits(spark, tables_dir))


def site_local_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.site_local_daily_traffic(read_hits(spark, tables_dir), read_sites(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_arrivals(read_hits(spark, tables_dir))


def hourly_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic_anomalies(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- approximate


def approx_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_visitors(read_hits(spark, tables_dir))


def approx_time_on_page_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_time_on_page_quantiles(read_hits(spark, tables_dir))


def heavy_hitter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_pages(read_hits(spark, tables_dir))


def sampled_app_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_app_overview(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- models


def bounce_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.bounce_prediction(read_hits(spark, tables_dir))


def daily_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_traffic_forecast(read_hits(spark, tables_dir))


def crawler_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.crawler_detection(read_hits(spark, tables_dir))


def visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.visitor_segments(read_hits(spark, tables_dir))


# ---------------------------------------------------------------- quality


def hit_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hit_column_profile(read_hits(spark, tables_dir))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.spelling_variants(read_hits(spark, tables_dir))


def missing_log_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_log_hours(read_log_lines(spark, tables_dir))


def deduplicated_app_overview(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Per-site report over hits with exact copies removed; the de-duplicated hits are written first."""
    out = f"{new_run_dir(spark, 'deduplicated_hits')}/hits"
    quality.deduplicate_hits(read_hits(spark, tables_dir)).write.parquet(out)
    deduped = spark.read.schema(STORED_HIT_SCHEMA).parquet(out)
    return apps.app_overview(deduped, run_ts)


# ---------------------------------------------------------------- log ingest


def parse_hit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hits of all accepted log lines; rejects go to the quarantine table beside them."""
    hits, _, _ = job.ingest_log(spark, read_log_lines(spark, tables_dir), on_error="quarantine")
    return hits


def hit_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of a parse: rejected lines with their reason."""
    _, rejects, _ = job.ingest_log(spark, read_log_lines(spark, tables_dir), on_error="quarantine")
    return rejects


def log_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hitlog.log_validation_summary(read_log_lines(spark, tables_dir))


def export_hit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits written as log text, read back as lines."""
    out = f"{new_run_dir(spark, 'export_hit_log')}/log"
    hitlog.export_hit_log(read_hits(spark, tables_dir), out)
    return spark.read.text(out)


def log_to_reports(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """The whole job over all log lines, bad lines quarantined; this run's rows read back."""
    root = f"{new_run_dir(spark, 'log_to_reports')}/reports"
    return job.log_to_reports(spark, read_log_lines(spark, tables_dir), run_ts, root, on_error="quarantine")


def log_to_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session table of all log lines, bad lines quarantined."""
    return job.log_to_sessions(spark, read_log_lines(spark, tables_dir), new_run_dir(spark, "log_to_sessions"))


def recover_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All log lines stored, then the hits that looser rules find among the rejected ones."""
    root = new_run_dir(spark, "recover_rejected_lines")
    create_store(spark, root)
    cleaning.store_log(read_log_lines(spark, tables_dir), root)
    return cleaning.recover_rejected_lines(spark, root)


def clean_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of registered sites without retries, each value spelled one way."""
    out = f"{new_run_dir(spark, 'clean_hits')}/hits"
    return cleaning.clean_hits(read_hits(spark, tables_dir), read_sites(spark, tables_dir), out)


def daily_log_reports(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    root = new_run_dir(spark, "daily_log_reports")
    return job.daily_log_reports(spark, read_log_lines(spark, tables_dir), run_ts, root)


# ---------------------------------------------------------------- reports


def hits_to_reports(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    root = f"{new_run_dir(spark, 'hits_to_reports')}/reports"
    return job.hits_to_reports(read_hits(spark, tables_dir), run_ts, root)


def restate_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's site figures published on time, then restated with late hits; returns what changed."""
    root, hits = new_run_dir(spark, "daily_figures"), read_hits(spark, tables_dir)
    create_store(spark, root)
    corrections.publish_days(hits, root)
    return corrections.restate_days(hits, root)


def report_text_roundtrip(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """The eight reports staged as text (one folder each) and loaded back typed."""
    root = new_run_dir(spark, "report_text")
    metrics = reports.compute_report_metrics(read_hits(spark, tables_dir))
    loaded = {}
    for name in REPORT_NAMES:
        schema = report_schema(name, with_stamp=False)
        report_text.export_report_text(metrics[name].select(*schema.fieldNames()), f"{root}/{name}")
        loaded[name] = reports.stamp_run(report_text.import_report_text(spark, f"{root}/{name}", schema), run_ts)
    return reports.stack_reports(loaded)


def partition_hits_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits written partitioned by (day, app_id) and read back with the day."""
    from hitlens.sources.partitioned import read_hits_by_day, write_hits_by_day

    out = f"{new_run_dir(spark, 'hits_by_day')}/hits"
    write_hits_by_day(read_hits(spark, tables_dir), out)
    return read_hits_by_day(spark, out)


