"""What assets were worth in months nobody valued them, and what they may be worth later."""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_cents
from ledgerloom.operators.series import month_spine
from ledgerloom.plans.reviews import return_groups

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # for executors without this package

YEARS = (1, 5, 10, 20)
QUANTILES = (0.1, 0.5, 0.9)
PATHS = 100_000  # their quantiles lie within half a percentage point of the true ones, at three deviations


def _net_flows(cashflows: DataFrame) -> DataFrame:
    paid = F.coalesce(F.col("inflow"), F.lit(0)) - F.coalesce(F.col("outflow"), F.lit(0))
    return cashflows.groupBy("entity_name", "first_day_of_month").agg(F.sum(paid).cast("decimal(18,2)").alias("paid"))


def estimated_valuations(values: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Every asset's value in each month from its first to its last valuation.

    Months between two valuations start from the earlier one and the money paid in
    and out since; what is then missing to the later one is a gain that spreads
    evenly over the months between.  So a deposit counts in its own month.
    """
    value = round_cents(F.sum("value") / F.count("value"))
    known = values.where("value is not null").groupBy("entity_name", "first_day_of_month").agg(value.alias("known"))
    span = known.groupBy("entity_name").agg(F.min("first_day_of_month").alias("lo"), F.max("first_day_of_month").alias("hi"))
    months = span.select("entity_name", month_spine(F.col("lo"), F.col("hi"), "first_day_of_month"))
    keys = ["entity_name", "first_day_of_month"]
    rows = months.join(known, keys, "left").join(_net_flows(cashflows), keys, "left")

    so_far = Window.partitionBy("entity_name").orderBy("first_day_of_month").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("entity_name").orderBy("first_day_of_month").rowsBetween(0, Window.unboundedFollowing)
    at = F.year("first_day_of_month") * 12 + F.month("first_day_of_month")
    rows = rows.withColumn("_paid", F.sum(F.coalesce("paid", F.lit(0))).over(so_far).cast("decimal(18,2)"))
    rows = rows.withColumn("_point", F.when(F.col("known").isNotNull(), F.struct(at.alias("at"), "known", "_paid")))
    rows = rows.withColumns({"a": F.last("_point", True).over(so_far), "b": F.first("_point", True).over(ahead)})
    k, n = ((x - F.col("a.at")).cast("decimal(6,0)") for x in (at, F.col("b.at")))
    gain = (F.col("b.known") - F.col("a.known") - (F.col("b._paid") - F.col("a._paid"))).cast("decimal(18,2)")
    estimate = F.col("a.known") + F.col("_paid") - F.col("a._paid") + gain * k / F.when(n > 0, n)
    return rows.select(
        *keys,
        F.coalesce("known", F.greatest(round_cents(estimate), F.lit(0).cast("decimal(18,2)"))).alias("value"),
        F.col("known").isNull().alias("estimated"),
    )


def _project(rows: pd.DataFrame) -> pd.DataFrame:
    """Draw many futures of one entity; its monthly returns are in random order in each."""
    first = rows.iloc[0]
    draws = np.random.default_rng(zlib.crc32(f"{first['scope']}:{first['entity_name']}".encode()))
    growth, paid = 1 + rows["monthly_return"].to_numpy(), float(first["monthly_payment"])
    value, out = np.full(PATHS, float(first["start_value"])), []
    for month in range(1, 12 * max(YEARS) + 1):
        value = np.maximum((value + paid) * growth[draws.integers(len(growth), size=PATHS)], 0)
        if month % 12 == 0 and month // 12 in YEARS:
            out.append((first["scope"], first["entity_name"], month // 12, first["start_value"], first["monthly_payment"], *np.quantile(value, QUANTILES)))
    return pd.DataFrame(out, columns=["scope", "entity_name", "years", "start_value", "monthly_payment", "low_value", "middle_value", "high_value"])


def portfolio_projection(index: DataFrame, estimates: DataFrame, cashflows: DataFrame, products: DataFrame) -> DataFrame:
    """The range of what the portfolio, each company and each underlying may be worth in 1 to 20 years.

    Every future month brings the mean payment of the last twelve and one of the
    entity's own past returns, all equally likely.  The result has the value that one,
    five and nine in ten of the drawn futures stay below.  ``index`` is the portfolio's
    return index; an entity counts if it has a return in its latest month.
    """
    returns = index.where("scope != 'asset' and monthly_return is not null")
    latest = index.select(F.max("first_day_of_month")).scalar()
    current = returns.where(F.col("first_day_of_month") == latest).select("scope", "entity_name")
    worth = estimates.where(F.col("first_day_of_month") == latest).select("entity_name", "value", F.lit(0).cast("decimal(18,2)").alias("paid"))
    year = F.col("first_day_of_month").between(F.add_months(latest, -11), latest)
    paid = _net_flows(cashflows).where(year).select("entity_name", F.lit(0).cast("decimal(18,2)").alias("value"), "paid")
    state = (
        return_groups(worth.unionByName(paid), products)
        .groupBy("scope", F.col("entity").alias("entity_name"))
        .agg(F.sum("value").cast("decimal(18,2)").alias("start_value"), round_cents(F.sum("paid") / 12).alias("monthly_payment"))
    )
    drawn = returns.select("scope", "entity_name", "monthly_return").join(current.join(state, ["scope", "entity_name"]), ["scope", "entity_name"])
    schema = "scope string, entity_name string, years int, start_value decimal(18,2), monthly_payment decimal(18,2), low_value double, middle_value double, high_value double"
    return drawn.groupBy("scope", "entity_name").applyInPandas(_project, schema)
