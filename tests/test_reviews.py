"""Daily merges of the account dimension, rows behind failing checks, and ranks."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerloom import jobs
from ledgerloom.operators.quality import Check, run_checks, violating_rows
from ledgerloom.operators.rows import nearest_rank
from ledgerloom.plans.reviews import payee_name
from ledgerloom.sources.warehouse import Warehouse
from tests.conftest import data_root


def test_account_keys_last_over_three_days(spark):
    merged = jobs.account_dimension_merge(spark, f"{data_root()}/sf0.001")
    rows = {r.natural_key: r for r in merged.collect()}
    assert len(rows) == merged.count() == len({r.account_id for r in rows.values()})
    assert any(not r.is_current for r in rows.values())
    warehouse = Warehouse.of(spark)
    days = list(warehouse._complete("merged_tier3_domain", "account_dimension", "version"))[:3]
    for day in days:
        for r in spark.read.parquet(day).collect():
            assert rows[r.natural_key].account_id == r.account_id


def test_violating_rows_are_those_counted(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (None, 2), (None, 2), (3, -1)], "a int, b int")
    checks = [Check("not_null", ("a",)), Check("non_negative", ("b",)), Check("unique", ("a",)), Check("unique_combination", ("a", "b"))]
    counted = {(r.test, r.columns): r.failures for r in run_checks("m", df, checks).collect() if r.failures}
    found = violating_rows("m", df, checks).collect()
    assert Counter((r.test, r.columns) for r in found) == counted
    assert [r.row_values for r in found if r.test == "non_negative"] == [["3", "-1"]]


@pytest.mark.parametrize("ids", [[5], [1, 2, 3], [7, 7, 7, 9], [*range(0, 5000, 3), 10**12]])
def test_nearest_rank(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    assert nearest_rank(df, "id", 90) == sorted(ids)[-(-90 * len(ids) // 100) - 1]


def test_payee_names(spark):
    # Made-up bank memos.
    memos = {
        "Card payment to Corner Shop on 14": "CORNER SHOP",
        " dd Water Board REF 123456 ": "WATER BOARD",
        "Café Zoë 654321 -- shared with a friend": "CAFÉ ZOË",
        "Studio 54": "STUDIO 54",
        "Shop REF 123456 ON 02": "SHOP REF 123456",
        "  ": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(m,) for m in memos], "memo string")
    assert {r.memo: r.payee for r in df.select("memo", payee_name(df.memo).alias("payee")).collect()} == memos
