"""Column-level helpers built from Spark's own expressions (no Python UDFs)."""

from hitlens.functions.keys import join_on_keys
from hitlens.functions.time import epoch_seconds, hour_start, utc_day, week_monday, zoned_day
from hitlens.functions.tokens import is_int32_text, is_int64_text

__all__ = [
    "epoch_seconds",
    "hour_start",
    "is_int32_text",
    "is_int64_text",
    "join_on_keys",
    "utc_day",
    "week_monday",
    "zoned_day",
]
