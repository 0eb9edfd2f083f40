"""Column layouts of hits, raw log lines and the eight published reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of one hit-log line, in log order, with their types.
HIT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("app_id", T.StringType()),
    ("action_name", T.StringType()),
    ("path", T.StringType()),
    ("ref_type", T.IntegerType()),
    ("url_ref", T.StringType()),
    ("idvc", T.IntegerType()),
    ("viewts", T.LongType()),
    ("idts", T.LongType()),
    ("idtscr", T.LongType()),
    ("idvisit", T.StringType()),
    ("res", T.StringType()),
    ("java", T.IntegerType()),
    ("fla", T.IntegerType()),
    ("new_visitor", T.IntegerType()),
    ("ct_code", T.StringType()),
    ("location", T.StringType()),
    ("language", T.StringType()),
    ("browser_type", T.StringType()),
    ("os_type", T.StringType()),
    ("device_type", T.StringType()),
    ("duration", T.IntegerType()),
    ("path_duration", T.StringType()),
]

HIT_COLUMNS: list[str] = [name for name, _ in HIT_FIELDS]

HIT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HIT_FIELDS])

# A stored hits table also carries the collector's arrival time.
STORED_HIT_SCHEMA = T.StructType(
    list(HIT_SCHEMA.fields) + [T.StructField("received_at", T.TimestampType(), True)]
)

# Raw log lines as collectors' files are read.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# Parsed hits keep where they came from.
PARSED_HIT_SCHEMA = T.StructType(
    list(HIT_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
)

REJECT_SCHEMA = T.StructType(
    list(LOG_LINE_SCHEMA.fields) + [T.StructField("reason", T.StringType(), False)]
)

# Published report layouts: name -> (key columns, metric columns), in column order.
# date_tracking sits after the keys, except in page_overview where it follows path.
REPORTS: dict[str, tuple[list[str], list[str]]] = {
    "app_overview": (
        ["app_id"],
        [
            "sessions",
            "pageviews",
            "unique_pageviews",
            "new_visitor",
            "return_visitor",
            "bounces",
            "entrances",
            "exits",
            "total_session_duration",
        ],
    ),
    "page_overview": (
        ["app_id", "path"],
        ["pageviews", "unique_pageviews", "bounces", "entrances", "exits", "total_time_on_page"],
    ),
    "os": (["app_id", "os_type"], ["sessions"]),
    "browser": (["app_id", "browser_type"], ["sessions"]),
    "device": (["app_id", "device_type"], ["sessions"]),
    "location": (["app_id", "location"], ["sessions"]),
    "language": (["app_id", "language"], ["sessions"]),
    "referal": (["app_id", "url_ref", "ref_type"], ["sessions"]),
}

REPORT_NAMES: list[str] = list(REPORTS)

# Published column order of each report, with the run stamp.
REPORT_COLUMNS: dict[str, list[str]] = {
    "app_overview": ["app_id", "date_tracking"] + REPORTS["app_overview"][1],
    "page_overview": ["app_id", "path", "date_tracking"] + REPORTS["page_overview"][1],
    "os": ["app_id", "date_tracking", "os_type", "sessions"],
    "browser": ["app_id", "date_tracking", "browser_type", "sessions"],
    "device": ["app_id", "date_tracking", "device_type", "sessions"],
    "location": ["app_id", "date_tracking", "location", "sessions"],
    "language": ["app_id", "date_tracking", "language", "sessions"],
    "referal": ["app_id", "date_tracking", "url_ref", "ref_type", "sessions"],
}


def report_schema(name: str, with_stamp: bool = True) -> T.StructType:
    """Typed schema of one report; counts and durations are 64-bit."""
    fields = []
    for col in REPORT_COLUMNS[name]:
        if col == "date_tracking":
            if with_stamp:
                fields.append(T.StructField(col, T.StringType(), True))
        elif col == "ref_type":
            fields.append(T.StructField(col, T.IntegerType(), True))
        elif col in REPORTS[name][1]:
            fields.append(T.StructField(col, T.LongType(), True))
        else:
            fields.append(T.StructField(col, T.StringType(), True))
    return T.StructType(fields)


# Stacked (long) form shared by every multi-report output.
STACKED_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("app_id", T.StringType(), True),
        T.StructField("key1", T.StringType(), True),
        T.StructField("key2", T.StringType(), True),
        T.StructField("date_tracking", T.StringType(), True),
        T.StructField("metric", T.StringType(), False),
        T.StructField("value", T.LongType(), True),
    ]
)
