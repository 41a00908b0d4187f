"""Lookup joins against small, bounded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_label(values: DataFrame, value_col: str, bands: DataFrame, label_out: str) -> DataFrame:
    """Label each row with every band ``min_val <= v < max_val`` it falls in.

    A row matching no band (or with a NULL value, or facing NULL bounds) keeps
    one row with a NULL label; overlapping bands give one row per band.  The
    band table is a hand-kept presentation list of a few rows, so it is
    broadcast and the range condition runs as a nested loop on each task.
    """
    b = bands.select(F.col("min_val").alias("_lo"), F.col("max_val").alias("_hi"), F.col("value").alias(label_out))
    cond = (F.col(value_col) >= F.col("_lo")) & (F.col(value_col) < F.col("_hi"))
    return values.join(F.broadcast(b), cond, "left").drop("_lo", "_hi")
