"""Strict integer tokens as the hit log writes them: ASCII digits with an optional sign."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"


def is_int32_text(tok: Column) -> Column:
    """True when tok is a signed 32-bit integer in plain ASCII decimal."""
    return F.coalesce(tok.rlike(_INT_TEXT) & tok.try_cast("int").isNotNull(), F.lit(False))


def is_int64_text(tok: Column) -> Column:
    """True when tok is a signed 64-bit integer in plain ASCII decimal."""
    return F.coalesce(tok.rlike(_INT_TEXT) & tok.try_cast("bigint").isNotNull(), F.lit(False))
