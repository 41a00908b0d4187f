"""Plan shapes: no Cartesian products, no per-row Python, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerloom import jobs
from ledgerloom.plans.models import PUBLISHED

# Queries whose plans are pure JVM expressions (the rest run Spark ML or
# write tables first).
PURE = [*PUBLISHED, "trial_balance_as_of", "daily_account_balances", "monthly_flow_matrix", "unbalanced_transactions",
        "hierarchy_rollup_balances", "spending_anomalies", "approx_expense_quantiles", "rolling_year_expenses"]


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_no_cartesian_product_or_python(spark, sf001, name):
    # A model's own plan; the query of one that is a table stores it first.
    df = jobs.models(spark, sf001)[name] if name in PUBLISHED else getattr(jobs, name)(spark, sf001)
    plan = physical(df)
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only nested-loop join allowed is the range lookup of the bands.
    if "BroadcastNestedLoopJoin" in plan:
        assert name == "current_company_assets_value"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical(jobs.trial_balance_as_of(spark, sf001))
    ledger_scan = [line for line in plan.splitlines() if "ledger_entries.parquet" in line][0]
    assert "ReadSchema: struct<transaction_id:bigint,account_id:bigint,entry_type_id:bigint,amount:decimal(18,2)>" in ledger_scan
    tx_scan = [line for line in plan.splitlines() if "transactions.parquet" in line][0]
    assert "transaction_description" not in tx_scan
    assert "LessThanOrEqual(transaction_date" in tx_scan


def test_lookup_joins_are_broadcast(spark, sf001):
    plan = physical(jobs.models(spark, sf001)["gl_monthly_periodic_snapshot"])
    assert plan.count("BroadcastHashJoin") >= 4


def test_legs_are_summed_before_accounts_join(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(jobs.models(spark, sf001)["monthly_legs"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The plan is printed from the result down: the sums stand below the join that reads the accounts.
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate(keys=[account_id") < plan.index("ledger_entries.parquet")
    assert plan.count("ledger_entries.parquet") == 1


@pytest.mark.parametrize("broadcast", ["-1", "10485760"])
def test_legs_are_read_once_for_both_sides_of_a_flow(spark, sf001, broadcast):
    changed = {"spark.sql.autoBroadcastJoinThreshold": broadcast, "spark.sql.adaptive.enabled": "false"}  # adaptive plans show reuse only once run
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        plan = physical(jobs.models(spark, sf001)["journal_flows"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("ledger_entries.parquet") == 1 and "ReusedExchange" in plan
