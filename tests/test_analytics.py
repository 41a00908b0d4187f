"""Rate of return, forecasts, anomalies and the category model against
independent computations on rows the tests build, and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import anomalies, forecasting, returns
from ledgerloom.sources.readers import Sources


def _month(i: int) -> dt.date:
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def test_irr_recovers_known_rates_with_flows_and_gaps(spark):
    rows = []
    # Grows 1% a month, no flows.
    rows += [("steady", _month(i), round(1000 * 1.01**i, 2), 0.0, 0.0) for i in range(24)]
    # Grows 2% a month with 100 paid in every other month (dated the next
    # month), and a month without flows missing from the series.
    value, grow = 500.0, []
    for i in range(18):
        inflow = 100.0 if i > 0 and i % 2 == 0 else 0.0
        value = value * 1.02 + inflow if i > 0 else value
        grow.append(("flows", _month(i), value, inflow, 0.0))
    rows += [r for r in grow if r[1] != _month(7)]
    df = spark.createDataFrame(
        rows, "entity_name string, first_day_of_month date, value double, inflow double, outflow double"
    )
    got = {r.entity_name: r for r in returns.irr_per_entity(df.withColumn("scope", F.lit("asset"))).collect()}
    assert got["steady"].irr_monthly == pytest.approx(0.01, abs=1e-5)
    assert got["steady"].irr_annualized == pytest.approx(1.01**12 - 1, abs=1e-4)
    # Independent check: the NPV of the investor's flows at the found rate is ~0.
    f = [r for r in rows if r[0] == "flows"]
    t = np.array([(r[1].year - 2020) * 12 + r[1].month - 1 for r in f], dtype=float)
    cf = np.array([r[4] - r[3] for r in f])
    cf[0] = -f[0][2]
    cf[-1] += f[-1][2]
    r = got["flows"].irr_monthly
    assert abs(np.sum(cf / (1 + r) ** t)) < 1e-6 * abs(cf[0])
    assert r == pytest.approx(0.02, abs=2e-3)


def test_forecast_is_exact_for_constant_growth(spark):
    rows = [(name, _month(i), 1000 * 1.02**i) for name in "ab" for i in range(20)] + [("c", _month(3), 0.0), ("d", _month(5), None)]
    rows = spark.createDataFrame(rows, "entity_name string, first_day_of_month date, value double")
    found = {r.entity_name: r for r in forecasting.valuation_forecast(rows).collect()}
    r = found["a"]
    assert r.forecast_month == _month(20) and r.backtest_months == 19
    assert r.forecast_value == pytest.approx(1000 * 1.02**20, rel=1e-9)
    assert r.backtest_error == pytest.approx(0.0, abs=1e-9)
    assert r.no_change_error == pytest.approx(0.02 / 1.02, rel=1e-6)
    assert found["c"].forecast_value == 0 and found["d"].forecast_value is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_no_change(spark, sf01, odd, folder):
    found = jobs.valuation_forecast(spark, odd if folder == "odd" else sf01)
    ours, none = found.agg(F.median("backtest_error"), F.median("no_change_error")).first()
    assert ours < 0.98 * none


def test_irr_of_long_and_late_series(spark):
    month = lambda i: dt.date(2000 + i // 12, i % 12 + 1, 1)
    rows = [("long", month(i), 1000 * 1.005**i, 0.0, 0.0) for i in range(240)]
    rows += [("late", month(i), None if i == 0 else 0.0 if i == 1 else 100 * 1.03**i, 0.0, 0.0) for i in range(12)]
    rows += [(None, month(i), 100 * 1.02**i, 0.0, 0.0) for i in range(3)]
    df = spark.createDataFrame(rows, "entity_name string, first_day_of_month date, value double, inflow double, outflow double")
    got = {r.entity_name: r.irr_monthly for r in returns.irr_per_entity(df.withColumn("scope", F.lit("asset"))).collect()}
    assert got == {"long": pytest.approx(0.005), "late": pytest.approx(0.03), None: pytest.approx(0.02)}


def brute_force_anomalies(buys: pd.DataFrame) -> set:
    buys = buys.assign(m=buys.transaction_date.map(lambda d: d.year * 12 + d.month), x=buys.amount.astype(float))
    flagged = set()
    every = {m: buys[(buys.m >= m - 12) & (buys.m <= m)].x for m in buys.m.unique()}
    for _, g in buys.groupby("account_id"):
        for _, row in g.iterrows():
            base = g[(g.m >= row.m - 12) & (g.m <= row.m - 1)].x
            base = base if len(base) >= anomalies.MIN_BASELINE else every[row.m]
            mean, std = base.mean(), math.sqrt(max((base**2).mean() - base.mean() ** 2, 0.0))
            if (row.x - mean) / max(std, anomalies.LEAST_SPREAD * abs(mean), 0.01) > anomalies.THRESHOLD:
                flagged.add(row.transaction_id)
    return flagged


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anomalies_match_brute_force(spark, folder):
    from tests.conftest import data_root

    s = Sources.read(spark, f"{data_root()}/{folder}")
    buys = anomalies.purchases(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types)
    got = {r.transaction_id for r in anomalies.spending_anomalies(buys).collect()}
    assert got == brute_force_anomalies(buys.toPandas())


def test_planted_anomaly_is_flagged(spark):
    # Made-up purchases: a steady account, then one purchase far above its past year.
    rows = [(i, 7, _month(i // 4), 20.0 + (i % 3)) for i in range(48)] + [(999, 7, _month(12), 500.0)]
    buys = spark.createDataFrame(rows, "transaction_id long, account_id long, transaction_date date, amount double")
    buys = buys.withColumn("_m", F.year("transaction_date") * 12 + F.month("transaction_date"))
    assert [r.transaction_id for r in anomalies.spending_anomalies(buys).collect()] == [999]


def test_steady_payments_have_a_spread(spark):
    # Made-up purchases: 24 equal monthly payments, then a hundredfold one.
    rows = [(i, 7, _month(i), 500.0) for i in range(24)] + [(999, 7, _month(24), 50_000.0)]
    buys = spark.createDataFrame(rows, "transaction_id long, account_id long, transaction_date date, amount double")
    buys = buys.withColumn("_m", F.year("transaction_date") * 12 + F.month("transaction_date"))
    assert [r.transaction_id for r in anomalies.spending_anomalies(buys).collect()] == [999]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_model_beats_majority_on_held_out(spark, folder):
    from tests.conftest import data_root

    df = jobs.transaction_category_model(spark, f"{data_root()}/{folder}").cache()
    n = df.count()
    accuracy = df.where(F.col("actual_category") == F.col("predicted_category")).count() / n
    majority = df.groupBy("actual_category").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority + 0.15
    assert df.where(F.col("transaction_id") % 5 != 0).count() == 0
