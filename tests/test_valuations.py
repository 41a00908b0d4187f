"""Estimated values, projections and the feed of changed legs, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import valuations
from ledgerloom.plans.merges import LegStore
from ledgerloom.sources.warehouse import Warehouse

MONTHS = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(40)]


def test_estimates_beat_the_last_known_value(spark, sf01):
    m = jobs.models(spark, sf01)
    values = m["asset_values"].where("value > 0").groupBy("entity_name", "first_day_of_month").agg(F.first("value").alias("value"))
    hidden = F.pmod(F.xxhash64("entity_name", "first_day_of_month"), F.lit(4)) == 0
    estimated = valuations.estimated_valuations(values.where(~hidden), m["asset_cashflows"]).where("estimated").withColumnRenamed("value", "guess")
    known = values.where(~hidden).selectExpr("entity_name", "first_day_of_month as m", "value as last")
    true = values.where(hidden).join(estimated, ["entity_name", "first_day_of_month"]).join(known, "entity_name").where("m < first_day_of_month")
    true = true.groupBy("entity_name", "first_day_of_month", "value", "guess").agg(F.max_by("last", "m").alias("last"))
    miss, carried = true.agg(*(F.median(F.abs(F.col(c) / F.col("value") - 1)) for c in ("guess", "last"))).first()
    assert true.count() > 500 and miss < 0.9 * carried


def test_deposits_count_in_their_own_month(spark):
    values = spark.createDataFrame([("a", MONTHS[0], 100), ("a", MONTHS[4], 190), ("b", MONTHS[3], 5), ("c", MONTHS[0], 10), ("c", MONTHS[2], 0), ("d", MONTHS[0], None)], "entity_name string, first_day_of_month date, value int")
    flows = spark.createDataFrame([("a", MONTHS[0], 7, 7), ("a", MONTHS[2], 50, None), ("c", MONTHS[1], 0, 40), ("c", MONTHS[2], 40, 0)], "entity_name string, first_day_of_month date, inflow int, outflow int")
    money = [values.withColumn("value", F.col("value").cast("decimal(18,2)")), flows.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("inflow", "outflow")})]
    got = {(r.entity_name, MONTHS.index(r.first_day_of_month)): (float(r.value), r.estimated) for r in valuations.estimated_valuations(*money).collect()}
    assert got == {
        ("a", 0): (100, False), ("a", 1): (110, True), ("a", 2): (170, True), ("a", 3): (180, True), ("a", 4): (190, False),
        ("b", 3): (5, False), ("c", 0): (10, False), ("c", 1): (0, True), ("c", 2): (0, False),
    }


def test_projection_matches_the_known_distribution(spark):
    index = [("portfolio", "Total Portfolio", m, 0.1 if k % 2 else -0.05) for k, m in enumerate(MONTHS)] + [("company", "gone", MONTHS[3], 0.5), ("asset", "a", MONTHS[-1], 0.1)]
    index = spark.createDataFrame(index, "scope string, entity_name string, first_day_of_month date, monthly_return double")
    worth = spark.createDataFrame([("a", MONTHS[-1], 1000), ("a", MONTHS[-2], 7)], "entity_name string, first_day_of_month date, value int")
    flows = spark.createDataFrame([("a", MONTHS[-12], 120, 120), ("a", MONTHS[-13], 99, None)], "entity_name string, first_day_of_month date, inflow int, outflow int")
    products = spark.createDataFrame([("a", None, None)], "product_name string, company_name string, underlying_product_name string")
    got = valuations.portfolio_projection(index, worth.withColumn("value", F.col("value").cast("decimal(18,2)")), flows, products).collect()
    assert sorted(r.years for r in got) == [1, 5, 10, 20] and {r.scope for r in got} == {"portfolio"}
    for r in got:
        n, below = 12 * r.years, 0.0
        assert (float(r.start_value), float(r.monthly_payment)) == (1000, 0)
        for k in range(n + 1):  # good months; each number of them has one value
            value, chance = 1000 * 1.1**k * 0.95 ** (n - k), math.comb(n, k) / 2**n
            for name, q in (("low_value", 0.1), ("middle_value", 0.5), ("high_value", 0.9)):
                if math.isclose(value, r[name], rel_tol=1e-9):
                    assert below - 0.01 <= q <= below + chance + 0.01
            below += chance


def test_changes_may_arrive_in_any_order_and_twice(spark, tmp_path):
    columns = "change_id long, leg_id long, operation string, delivered_on date, transaction_id long, account_id long, entry_type_id long, amount int"
    batches = [
        [(1, 1, "insert", MONTHS[0], 5, 5, 1, 10), (2, 2, "INSERT", MONTHS[0], 5, 6, 2, 10), (9, 3, "check", MONTHS[0], 5, 6, 2, 10)],
        [(4, 1, "Delete", MONTHS[1], None, None, None, None), (3, 1, "update", MONTHS[1], 5, 5, 1, 11), (5, 4, "update", MONTHS[1], 7, None, 1, None)],
        [(6, 2, "update", MONTHS[2], 5, 8, 2, 12), (6, 2, "update", MONTHS[2], 5, 7, 2, 99), (7, 5, None, MONTHS[2], 1, 1, 1, 1), (8, 6, "insert", MONTHS[2], 5, 6, 2, 10)],
    ]
    frames = [spark.createDataFrame(b, columns) for b in batches]
    for k, order in enumerate([*permutations((0, 1, 2)), (0, 1, 2, 1, 0, 2, 2, 1, 0)]):
        store = LegStore(Warehouse.of(spark, str(tmp_path / str(k))), "raw", "quarantine")
        store.create(frames[0])
        for b in order:
            store.merge(frames[b])
        assert sorted(map(tuple, store.read().collect())) == [(2, 5, 8, 2, 12), (4, 7, None, 1, None), (6, 5, 6, 2, 10)]
        assert sorted(r.change_id for r in store.rejected.read().collect()) == [7, 9]


@pytest.mark.parametrize("job", [jobs.estimated_valuations, jobs.portfolio_projection])
def test_odd_tables_give_one_row_per_key(spark, odd, job):
    rows = job(spark, odd)
    keys = [c for c in ("scope", "entity_name", "years", "first_day_of_month") if c in rows.columns]
    assert rows.count() == rows.select(*keys).distinct().count() > 0
