"""Annualized internal rate of return of each investment series.

The monthly series (value at month start, money paid in and taken out during
the previous month) becomes investor cash flows: the first value is bought
(negative), each later month's flows are money put in (negative) or taken out
(positive), and the last value is sold (positive).  The monthly rate solving
``NPV = 0`` is found per series with a bracketing root search; each series
has at most one row per month, so every group is bounded by the calendar and
the solver runs on Arrow batches per group (``applyInPandas``).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so the solver
# runs on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = (
    "scope string, entity_name string, first_month date, last_month date, months int, "
    "irr_monthly double, irr_annualized double"
)


def series_cash_flows(values: np.ndarray, inflows: np.ndarray, outflows: np.ndarray) -> np.ndarray:
    """Investor cash flows, one per month, from a value/flow series."""
    cf = outflows - inflows
    cf[0] = -values[0]
    cf[-1] += values[-1]
    return cf


def value_sign(log_rate: float, cf: np.ndarray, t: np.ndarray) -> float:
    """The net present value of flows ``cf`` at month offsets ``t``, scaled so
    that no series is too long for it; its sign and zeros are the value's."""
    powers = -t * log_rate
    return float(np.sum(cf * np.exp(powers - powers.max())))


def monthly_irr(cf: np.ndarray, t: np.ndarray, tol: float = 1e-13) -> float:
    """The monthly rate with zero net present value, found between two rates
    around 0 that are moved apart until the value changes its sign between
    them; NaN when it never does (e.g. all flows have one sign)."""
    if len(cf) < 2 or not np.all(np.isfinite(cf)):
        return float("nan")
    for width in 0.001 * 1.4 ** np.arange(32):
        lo, hi = -width, width
        if value_sign(lo, cf, t) * value_sign(hi, cf, t) <= 0:
            break
    else:
        return float("nan")
    rising = value_sign(hi, cf, t) > value_sign(lo, cf, t)
    while hi - lo > tol:
        mid = (lo + hi) / 2
        if mid in (lo, hi):
            break
        if (value_sign(mid, cf, t) > 0) == rising:
            hi = mid
        else:
            lo = mid
    return float(np.expm1((lo + hi) / 2))


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    whole = pdf.sort_values("first_day_of_month")
    valued = np.flatnonzero(whole["value"].astype(float).fillna(0.0).to_numpy() > 0)
    known = np.flatnonzero(whole["value"].notna().to_numpy())
    # The investment runs from the first positive value to the last known one.
    pdf = whole.iloc[valued[0] : known[-1] + 1] if len(valued) else whole
    months = pd.to_datetime(pdf["first_day_of_month"])
    index = (months.dt.year * 12 + months.dt.month).to_numpy()
    t = (index - index[0]).astype(float)
    values = pdf["value"].astype(float).to_numpy()
    inflows = pdf["inflow"].astype(float).fillna(0.0).to_numpy()
    outflows = pdf["outflow"].astype(float).fillna(0.0).to_numpy()
    rate = float("nan")
    if len(pdf) >= 2 and np.isfinite(values[0]) and np.isfinite(values[-1]) and values[0] > 0:
        rate = monthly_irr(series_cash_flows(values, inflows, outflows), t)
    annual = (1.0 + rate) ** 12 - 1.0 if np.isfinite(rate) else float("nan")
    return pd.DataFrame(
        {
            "scope": [pdf["scope"].iloc[0]],
            "entity_name": [pdf["entity_name"].iloc[0]],
            "first_month": [pdf["first_day_of_month"].iloc[0]],
            "last_month": [pdf["first_day_of_month"].iloc[-1]],
            "months": [len(pdf)],
            "irr_monthly": [rate],
            "irr_annualized": [annual],
        }
    )


def irr_per_entity(series: DataFrame) -> DataFrame:
    """IRR per (scope, entity) of stacked series (scope, entity_name,
    first_day_of_month, value, inflow, outflow).

    Months repeated within a series (an appended gap month that also had
    real valuations) count once, with their largest value.  A series starts at
    its first positive value.  One without any, or worth nothing at any rate,
    gets a NaN rate.  The NULL company is a series like any other.
    """
    monthly = series.groupBy("scope", "entity_name", "first_day_of_month").agg(
        F.max("value").cast("double").alias("value"),
        F.max("inflow").cast("double").alias("inflow"),
        F.max("outflow").cast("double").alias("outflow"),
    )
    return monthly.groupBy("scope", "entity_name").applyInPandas(_solve, RESULT_SCHEMA)
