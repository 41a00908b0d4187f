"""Work on the ledger is cut into tasks by rows, however few bytes these take in files."""

from __future__ import annotations

import re
from pathlib import Path
from uuid import uuid4

import pytest

from ledgerloom import jobs
from ledgerloom.config import BuildConfig
from ledgerloom.operators import rows
from ledgerloom.plans.merges import SnapshotStore
from ledgerloom.plans.reference_sql import reference_sql
from ledgerloom.sources.readers import Sources
from ledgerloom.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, duck
from tests.test_plans import physical


def planned(spark, sf_dir: str, name: str):
    return jobs.models(spark, sf_dir)[name] if name == "journal_flows" else getattr(jobs, name)(spark, sf_dir)


@pytest.mark.parametrize("name", ["account_activity_summary", "recurring_payments", "journal_flows", "unbalanced_transactions"])
def test_legs_are_dealt_out_by_their_number(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(rows, "TASK_ROWS", 100)
    legs = Sources.read(spark, sf001).ledger_entries.count()
    df = planned(spark, sf001, name)
    parts = [int(n) for n in re.findall(r"hashpartitioning\(transaction_id#\d+L, (\d+)\), REPARTITION_BY_NUM", physical(df))]
    assert parts and min(parts) >= legs // 100
    assert_same_rows(df, duck(sf001), reference_sql(name))


def test_stored_movements_are_spread_over_files(spark, sf001):
    m, cfg = jobs.models(spark, sf001), BuildConfig()
    store = SnapshotStore(Warehouse.of(spark), f"spread_{uuid4().hex[:8]}")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.build(m["enriched_legs"], m.src.accounts, m.src.transactions, m["account_dimension"], m["euro_exchange_rates"], cfg.run_ts)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = store.movements.read()
    assert len(stored.inputFiles()) > 4 and stored.groupBy("account_name", "date", "batch").count().where("count > 1").isEmpty()
