"""Declarative data checks, evaluated as Spark aggregations.

A check names a column (or a tuple of columns) and a rule; its result is the
number of violating rows.  Row-level rules of one table (``not_null``,
``positive``, ``non_negative``) are evaluated together in a single aggregate
pass; each uniqueness rule is one ``groupBy`` whose partial aggregation keeps
hot keys cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_RULES = ("not_null", "positive", "non_negative")


@dataclass(frozen=True)
class Check:
    test: str
    columns: tuple[str, ...]

    @property
    def label(self) -> str:
        return ",".join(self.columns)


def _violates(check: Check) -> Column:
    c = F.col(check.columns[0])
    if check.test == "not_null":
        return c.isNull()
    if check.test == "positive":
        return c <= 0
    if check.test == "non_negative":
        return c < 0
    raise ValueError(check.test)


def _repeated_rows(df: DataFrame, cols: Sequence[str], drop_nulls: bool) -> Column:
    """Scalar: rows whose value (tuple) occurs more than once."""
    base = df.where(F.col(cols[0]).isNotNull()) if drop_nulls else df
    counts = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return F.coalesce(counts.select(F.sum("_n")).scalar(), F.lit(0))


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check: model, test, columns, failures."""
    row_checks = [c for c in checks if c.test in ROW_RULES]
    rows: list[DataFrame] = []
    if row_checks:
        agg = df.agg(*[F.count_if(_violates(c)).alias(f"_c{i}") for i, c in enumerate(row_checks)])
        entries = [
            F.struct(F.lit(c.test).alias("test"), F.lit(c.label).alias("columns"), F.col(f"_c{i}").alias("failures"))
            for i, c in enumerate(row_checks)
        ]
        rows.append(agg.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*"))
    for c in checks:
        if c.test in ("unique", "unique_combination"):
            failures = _repeated_rows(df, list(c.columns), drop_nulls=c.test == "unique")
            one = df.sparkSession.range(1).select(
                F.lit(c.test).alias("test"), F.lit(c.label).alias("columns"), failures.alias("failures")
            )
            rows.append(one)
    out = reduce(DataFrame.unionByName, rows)
    return out.select(F.lit(model).alias("model"), "test", "columns", F.col("failures").cast("bigint").alias("failures"))


def violating_rows(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The rows behind each check's failures: model, test, columns and the row's values as text.

    Timestamps are left out.  A repeated value returns every row that has it.
    """
    values = F.array(*[F.col(n).cast("string") for n, kind in df.dtypes if kind != "timestamp"]).alias("row_values")

    def label(c: Check) -> Column:
        return F.struct(F.lit(c.test).alias("test"), F.lit(c.label).alias("columns"))

    failed = [F.when(_violates(c), label(c)) for c in checks if c.test in ROW_RULES]
    parts = [df.select(F.explode(F.array_compact(F.array(*failed))).alias("_c"), values)] if failed else []
    for c in checks:
        if c.test not in ROW_RULES:
            base = df.where(F.col(c.columns[0]).isNotNull()) if c.test == "unique" else df
            repeated = base.groupBy(*[F.col(n).alias(f"_{n}") for n in c.columns]).count().where("count > 1")
            same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in c.columns]
            parts.append(base.join(repeated, same, "left_semi").select(label(c).alias("_c"), values))
    return reduce(DataFrame.unionByName, parts).select(F.lit(model).alias("model"), "_c.test", "_c.columns", "row_values")
