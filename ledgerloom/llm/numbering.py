"""Gapless numbers within groups, with the work of a large group split over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, order: Sequence[str], out: str, buckets: int = 64) -> DataFrame:
    """Number the rows of each ``group`` from 0, in an arbitrary but repeatable order.

    Rows are numbered inside hash buckets of their group; a bucket starts where
    the group's earlier ones end.  The table of starts has ``buckets`` rows per
    group: use it where the number of groups doesn't grow with the data.
    """
    parts = df.withColumn("_bucket", F.expr(f"pmod(xxhash64({', '.join(order)}), {buckets})"))
    counts = parts.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_n")
    starts = counts.select(group, "_bucket", before.alias("_start"))
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        parts.withColumn("_local", local)
        .join(F.broadcast(starts), [group, "_bucket"])
        .withColumn(out, (F.col("_start") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_start", "_local", "_n")
    )
