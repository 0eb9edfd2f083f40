"""Each query against an independent DuckDB statement of what it returns.

The statements use the aggregate-and-join form (session sets first, then
joins back to hits), independent of the flag joins the Spark code uses.
"""

from __future__ import annotations

import os

import pytest
from table_helpers import assert_same_rows, data_root, duck

from hitlens import jobs
from hitlens.operators import (
    apps, attribution, breakdowns, concurrency, funnel, gaps, pages, quality, referrers, related, sessions, sites, traffic, visitors,
)
from hitlens.plans import cleaning, corrections
from hitlens.sources import hitlog

R = jobs.RUN_TS

CASES = {
    "session_bounds": (jobs.session_bounds, sessions.SESSION_BOUNDS_SQL),
    "bounce_sessions": (jobs.bounce_sessions, sessions.BOUNCE_SESSIONS_SQL),
    "cross_site_sessions": (jobs.cross_site_sessions, sessions.CROSS_SITE_SESSIONS_SQL),
    "session_depth_histogram": (jobs.session_depth_histogram, sessions.SESSION_DEPTH_HISTOGRAM_SQL),
    "gap_sessions": (jobs.gap_sessions, gaps.GAP_SESSIONS_SQL),
    "page_views": (jobs.page_views, pages.PAGE_VIEWS_SQL),
    "page_time": (jobs.page_time, pages.PAGE_TIME_SQL),
    "page_bounces": (jobs.page_bounces, pages.PAGE_BOUNCES_SQL),
    "page_entrances": (jobs.page_entrances, pages.PAGE_ENTRANCES_SQL),
    "page_exits": (jobs.page_exits, pages.PAGE_EXITS_SQL),
    "page_overview": (jobs.page_overview, pages.PAGE_OVERVIEW_SQL.format(run_ts=R)),
    "session_entry_pages": (jobs.session_entry_pages, pages.SESSION_ENTRY_PAGES_SQL),
    "referrer_domains": (jobs.referrer_domains, referrers.REFERRER_DOMAINS_SQL),
    "top_pages_per_site": (jobs.top_pages_per_site, pages.TOP_PAGES_PER_SITE_SQL),
    "page_transitions": (jobs.page_transitions, pages.PAGE_TRANSITIONS_SQL),
    "app_traffic": (jobs.app_traffic, apps.APP_TRAFFIC_SQL),
    "app_unique_pageviews": (jobs.app_unique_pageviews, apps.APP_UNIQUE_PAGEVIEWS_SQL),
    "app_session_duration": (jobs.app_session_duration, apps.APP_SESSION_DURATION_SQL),
    "app_bounces": (jobs.app_bounces, apps.APP_BOUNCES_SQL),
    "app_entrances": (jobs.app_entrances, apps.APP_ENTRANCES_SQL),
    "app_exits": (jobs.app_exits, apps.APP_EXITS_SQL),
    "app_overview": (jobs.app_overview, apps.APP_OVERVIEW_SQL.format(run_ts=R)),
    "app_overview_fixed_new_visitors": (
        jobs.app_overview_fixed_new_visitors,
        apps.APP_OVERVIEW_FIXED_NEW_VISITORS_SQL.format(run_ts=R),
    ),
    "site_directory_overview": (jobs.site_directory_overview, sites.SITE_DIRECTORY_OVERVIEW_SQL),
    "unknown_site_hits": (jobs.unknown_site_hits, sites.UNKNOWN_SITE_HITS_SQL),
    "returning_visitors": (jobs.returning_visitors, visitors.RETURNING_VISITORS_SQL),
    "app_total_visitors": (jobs.app_total_visitors, visitors.APP_TOTAL_VISITORS_SQL),
    "app_return_visitors": (jobs.app_return_visitors, visitors.APP_RETURN_VISITORS_SQL),
    "app_new_visitors": (jobs.app_new_visitors, visitors.APP_NEW_VISITORS_SQL),
    "visitor_frequency": (jobs.visitor_frequency, visitors.VISITOR_FREQUENCY_SQL),
    "visitor_retention_cohorts": (jobs.visitor_retention_cohorts, visitors.VISITOR_RETENTION_COHORTS_SQL),
    "sessions_by_os": (jobs.sessions_by_os, breakdowns.SESSIONS_BY_OS_SQL),
    "sessions_by_browser": (jobs.sessions_by_browser, breakdowns.SESSIONS_BY_BROWSER_SQL),
    "sessions_by_device": (jobs.sessions_by_device, breakdowns.SESSIONS_BY_DEVICE_SQL),
    "sessions_by_location": (jobs.sessions_by_location, breakdowns.SESSIONS_BY_LOCATION_SQL),
    "sessions_by_language": (jobs.sessions_by_language, breakdowns.SESSIONS_BY_LANGUAGE_SQL),
    "sessions_by_referrer": (jobs.sessions_by_referrer, breakdowns.SESSIONS_BY_REFERRER_SQL),
    "sessions_by_dimensions": (jobs.sessions_by_dimensions, breakdowns.SESSIONS_BY_DIMENSIONS_SQL),
    "hourly_traffic": (jobs.hourly_traffic, traffic.HOURLY_TRAFFIC_SQL),
    "daily_app_overview": (jobs.daily_app_overview, traffic.DAILY_APP_OVERVIEW_SQL),
    "site_local_daily_traffic": (jobs.site_local_daily_traffic, traffic.SITE_LOCAL_DAILY_TRAFFIC_SQL),
    "late_arrivals": (jobs.late_arrivals, traffic.LATE_ARRIVALS_SQL),
    "hourly_traffic_anomalies": (jobs.hourly_traffic_anomalies, traffic.HOURLY_TRAFFIC_ANOMALIES_SQL),
    "hit_column_profile": (jobs.hit_column_profile, quality.HIT_COLUMN_PROFILE_SQL),
    "deduplicated_app_overview": (jobs.deduplicated_app_overview, apps.DEDUPLICATED_APP_OVERVIEW_SQL.format(run_ts=R)),
    "parse_hit_log": (jobs.parse_hit_log, hitlog.PARSE_HIT_LOG_SQL),
    "hit_log_rejects": (jobs.hit_log_rejects, hitlog.HIT_LOG_REJECTS_SQL),
    "log_validation_summary": (jobs.log_validation_summary, hitlog.LOG_VALIDATION_SUMMARY_SQL),
    "related_pages": (jobs.related_pages, related.RELATED_PAGES_SQL),
    "peak_concurrent_sessions": (jobs.peak_concurrent_sessions, concurrency.PEAK_CONCURRENT_SESSIONS_SQL),
    "rolling_active_visitors": (jobs.rolling_active_visitors, visitors.ROLLING_ACTIVE_VISITORS_SQL),
    "section_funnel": (jobs.section_funnel, funnel.SECTION_FUNNEL_SQL),
    "spelling_variants": (jobs.spelling_variants, quality.SPELLING_VARIANTS_SQL),
    "missing_log_hours": (jobs.missing_log_hours, quality.MISSING_LOG_HOURS_SQL),
    "log_to_sessions": (jobs.log_to_sessions, hitlog.LOG_TO_SESSIONS_SQL),
    "restate_daily_reports": (jobs.restate_daily_reports, corrections.RESTATE_DAILY_REPORTS_SQL),
    "weekly_site_digest": (jobs.weekly_site_digest, sites.WEEKLY_SITE_DIGEST_SQL),
    "weekly_visitor_lifecycle": (jobs.weekly_visitor_lifecycle, visitors.WEEKLY_VISITOR_LIFECYCLE_SQL),
    "first_touch_referrers": (jobs.first_touch_referrers, attribution.FIRST_TOUCH_REFERRERS_SQL),
    "campaign_traffic": (jobs.campaign_traffic, attribution.CAMPAIGN_TRAFFIC_SQL),
    "goal_attribution": (jobs.goal_attribution, attribution.GOAL_ATTRIBUTION_SQL),
    "clean_hits": (jobs.clean_hits, cleaning.CLEAN_HITS_SQL),
    "recover_rejected_lines": (jobs.recover_rejected_lines, hitlog.RECOVER_REJECTED_LINES_SQL),
    "export_hit_log": (jobs.export_hit_log, hitlog.EXPORT_HIT_LOG_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    actual = fn(spark, d).toPandas()
    expected = duck(d).execute(sql).df()
    assert_same_rows(actual, expected)
