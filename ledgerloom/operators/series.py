"""Time-series operators: spines, running totals, carry-forward and gap patches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import days_between, month_starts_between


def month_spine(lo: Column, hi: Column, name: str) -> Column:
    """Generator column: one row per month start between two bounds."""
    return F.explode(month_starts_between(lo, hi)).alias(name)


def day_spine(lo: Column, hi: Column, name: str) -> Column:
    return F.explode(days_between(lo, hi)).alias(name)


def running_total(value: Column, partition: Sequence[str], order: str) -> Column:
    """Sum of ``value`` over the partition's rows up to and including this one."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def carry_forward(df: DataFrame, order: str, payload: Column, present: Column, out: str) -> DataFrame:
    """Attach ``out``: ``payload`` of this row if ``present``, else of the latest
    earlier row where it was present (NULL before the first).

    The payload is carried as one struct, so a row's columns travel together,
    NULL fields included.  The window is ordered over the whole frame, so
    use it on calendars (bounded by their day count), not on facts.
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = F.when(present, payload)
    return df.withColumn(out, F.last(tagged, ignorenulls=True).over(w))


def gap_rows(df: DataFrame, month_col: str, anchor: dt.date, gap_months: Sequence[dt.date]) -> DataFrame:
    """Copies of the ``anchor`` month's rows, one per gap month.

    The gap months are a small literal list, so this is a generator over the
    anchor month's rows, not a join.
    """
    months = F.array(*[F.lit(m) for m in gap_months])
    others = [c for c in df.columns if c != month_col]
    return df.where(F.col(month_col) == F.lit(anchor)).select(*others, F.explode(months).alias(month_col))
