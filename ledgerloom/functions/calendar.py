"""Calendar expressions: month boundaries and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def next_month_start(d: Column) -> Column:
    return F.add_months(F.trunc(d, "month"), 1)


def label_year(d: Column, iso_year: bool = True) -> Column:
    """The year label of a report row.

    With ``iso_year`` it is the ISO 8601 week-numbering year, so 2024-12-31
    (in week 1 of 2025) is labelled ``'2025'``.
    """
    year = F.extract(F.lit("YEAROFWEEK"), d) if iso_year else F.year(d)
    return year.cast("string")


def calendar_labels(d: Column, month_number_as_text: bool, iso_year: bool = True) -> list[Column]:
    """month_number, month_name, short_month_name, year and yyyymm of a date."""
    month_number = F.date_format(d, "MM") if month_number_as_text else F.month(d).cast("bigint")
    year = label_year(d, iso_year)
    return [
        month_number.alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("short_month_name"),
        year.alias("year"),
        F.concat(year, F.date_format(d, "MM")).alias("yyyymm"),
    ]


def month_starts_between(lo: Column, hi: Column) -> Column:
    """Array of month starts from ``lo``'s month to ``hi``'s month inclusive.

    Empty when ``hi`` precedes ``lo`` (Spark's ``sequence`` would count down
    or fail), NULL when either bound is NULL.
    """
    lo_m, hi_m = month_start(lo), month_start(hi)
    return F.when(
        lo_m <= hi_m, F.sequence(lo_m, hi_m, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def days_between(lo: Column, hi: Column) -> Column:
    """Array of every day from ``lo`` to ``hi`` inclusive (empty if reversed)."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
