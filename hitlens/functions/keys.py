"""Joins whose keys match NULL to NULL, since reports treat SQL NULL as its own group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` with NULL-safe equality, keeping one copy of each key column.

    Spark plans `<=>` keys as ordinary hash/sort-merge join keys, so this costs
    nothing over a plain equi-join. For left/inner joins the left key wins; for
    full joins the key is coalesced from both sides.
    """
    lk = left.alias("_l")
    rk = right.alias("_r")
    cond = reduce(lambda a, b: a & b, [lk[k].eqNullSafe(rk[k]) for k in keys])
    joined = lk.join(rk, cond, how)
    if how in ("full", "outer", "full_outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    elif how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    if how in ("left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti"):
        rest_cols = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    else:
        rest_cols = [F.col(f"_l.{c}") for c in left.columns if c not in keys] + [
            F.col(f"_r.{c}") for c in right.columns if c not in keys
        ]
    return joined.select(*key_cols, *rest_cols)


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULLs in count and sum columns with 0 (as bigint)."""
    zero = F.lit(0).cast("bigint")
    return df.select(*[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) if c in columns else F.col(c) for c in df.columns])
