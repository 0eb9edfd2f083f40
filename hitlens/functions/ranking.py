"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, order: list[str], name: str, blocks: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    A group's rows are dealt by hash of ``order`` to ``blocks`` blocks, each
    block is numbered on its own, and the sizes of the blocks before it are
    added. So one group may hold most of the table: no task sorts more than a
    block of it. ``df`` is read twice; give a stored table. ``group`` must not
    be null. Rows equal in ``order`` are numbered in any sequence.
    """
    block, before = f"{name}_block", f"{name}_before"
    dealt = df.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(group, block).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    inner = Window.partitionBy(group, block).orderBy(*order)
    return (
        dealt.withColumn(name, F.row_number().over(inner).cast("long") - 1)
        .join(starts, [group, block])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(block, before)
    )
