"""Approximate aggregates stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from ledgerloom import jobs
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_accounts_within_two_percent(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    got = {r.month_start: r for r in jobs.approx_active_accounts_monthly(spark, d).collect()}
    exact = duck(d).execute(
        "SELECT CAST(date_trunc('month', t.transaction_date) AS DATE), count(DISTINCT le.account_id), "
        "count(DISTINCT le.transaction_id) FROM ledger_entries le JOIN transactions t USING (transaction_id) GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for m, accounts, txs in exact:
        assert abs(got[m].active_accounts - accounts) <= 0.02 * accounts
        assert abs(got[m].active_transactions - txs) <= 0.02 * txs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expense_quantiles_within_rank_error(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    got = {(r.account_id, r.year): r for r in jobs.approx_expense_quantiles(spark, d).collect()}
    groups = duck(d).execute(
        "SELECT le.account_id, year(t.transaction_date), list(le.amount ORDER BY le.amount) "
        "FROM ledger_entries le JOIN transactions t USING (transaction_id) "
        "JOIN entry_types et USING (entry_type_id) JOIN accounts a USING (account_id) "
        "JOIN account_types aty ON aty.account_type_id = a.account_type_id "
        "WHERE upper(et.entry_type_name) = 'DEBIT' AND upper(aty.account_type_name) = 'EXPENSE' "
        "AND le.amount IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert set(got) == {(a, y) for a, y, _ in groups}
    for a, y, amounts in groups:
        n = len(amounts)
        row = got[(a, y)]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            exact_pos = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(amounts) if v == value]
            assert positions and min(abs(p - exact_pos) for p in positions) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_descriptions_meet_support(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    got = {r.description: r.estimated_count for r in jobs.approx_frequent_descriptions(spark, d).collect()}
    counts = dict(
        duck(d).execute(
            "SELECT lower(trim(transaction_description)) k, count(*) FROM transactions "
            "WHERE transaction_description IS NOT NULL AND trim(transaction_description) <> '' GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    for k, c in counts.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.0001 * n
