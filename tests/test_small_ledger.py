"""A made-up household's books whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.config import BuildConfig
from ledgerloom.plans.models import Models
from ledgerloom.sources.readers import Sources
from ledgerloom.sources.schemas import SCHEMAS

day = dt.date.fromisoformat
NOV, DEC, JAN, FEB = (day(f"{m}-01") for m in ("2024-11", "2024-12", "2025-01", "2025-02"))
ENDS = (day("2024-11-30"), day("2024-12-31"), day("2025-01-31"))


@pytest.fixture(scope="module")
def books(spark) -> Models:
    types = {"Asset": 1, "Revenue": 3, "Expense": 4}
    accounts = {"Assets": (1, 1, None), "Income": (2, 3, None), "Costs": (3, 4, None), "Bank": (4, 1, 1), "FundE": (5, 1, 1), "ShareP": (6, 1, 1), "Salary": (7, 3, 2), "Food": (8, 4, 3)}

    def product(name, family, category, currency, company, underlying, pension):
        return (name, underlying, "Asset", "Assets", "Asset", family, category, None, currency, company, None, None, None, pension, None)

    legs = [
        ("2024-11-05", [("Salary", 1000)], [("Bank", 1000)]),
        ("2024-11-10", [("Bank", 200)], [("FundE", 200)]),
        ("2024-11-12", [("Bank", 100)], [("ShareP", 100)]),
        ("2024-12-10", [("ShareP", 130)], [("Bank", 130)]),
        ("2024-12-15", [("Bank", 50)], [("Salary", 50)]),
        ("2025-01-08", [("Bank", 90)], [("Food", 60), ("FundE", 30)]),
    ]
    quotes = [("2024-11-01", "GBP", "0.70", 0), ("2024-11-01", "GBP", "0.80", 1), ("2024-11-01", "USD", "1.10", 0), ("2024-12-02", "GBP", "0.85", 0), ("2024-12-02", "USD", "1.05", 0)]
    values = {"Bank": (700, 780, None), "FundE": (210, 220, 260), "ShareP": (110, 0, None), "House": (None, None, 5000)}
    rows = {
        "account_types": [(n, name) for name, n in types.items()],
        "entry_types": [(1, "Debit"), (2, "Credit")],
        "accounts": [(k, name, kind, father, True, False) for name, (k, kind, father) in accounts.items()],
        "transactions": [(k, day(date), f"memo {k}") for k, (date, _, _) in enumerate(legs, 1)],
        "ledger_entries": [(k, accounts[name][0], side, Decimal(amount)) for k, (_, credit, debit) in enumerate(legs, 1) for side, part in ((2, credit), (1, debit)) for name, amount in part],
        "asset_products": [
            product("Bank", "Bank Account", None, "Pound", "Alpha", None, False),
            product("FundE", "Stock Market", "Investment Fund", "Euro", "Beta", "World", True),
            product("ShareP", "Stock Market", "Shares", "Pound", "Beta", None, False),
            product("House", None, None, "Pound", None, None, False),
        ],
        "asset_valuations": [(name, month, Decimal(v)) for name, series in values.items() for month, v in zip((DEC, JAN, FEB), series, strict=True) if v is not None],
        "exchange_rates": [(day(d), "EUR", to, Decimal(rate), "ECB API", dt.datetime.fromisoformat(d) + dt.timedelta(days=later, hours=16)) for d, to, rate, later in quotes],
        "mm_presentation_ranges": [(Decimal(0), Decimal(260), "low"), (Decimal(260), Decimal(1000), "mid")],
    }
    frames = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}
    return Models(Sources(**frames), BuildConfig(gap=None))


def pick(df, *columns) -> set[tuple]:
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()}


def test_rates_and_flows(books):
    rates = books["euro_exchange_rates"]
    assert rates.count() == 397 and rates.where("source = 'ECB'").count() == 2
    assert pick(rates.where("date in (date'2024-12-01', date'2024-12-02')"), "date", "ratio_to_gbp") == {(DEC, 0.8), (day("2024-12-02"), 0.85)}
    names = {r.account_id: r.account_name for r in books["account_dimension"].collect()}
    assert sorted(names.values()) == ["Bank", "Food", "FundE", "House", "Salary", "ShareP"]
    flows = {(names[a], names[b], e, p) for a, b, e, p in pick(books["flow_fact"], "from_account_id", "to_account_id", "transaction_amount_euros", "transaction_amount_pounds")}
    assert flows == {
        ("Salary", "Bank", 1250, 1000), ("Bank", "FundE", 200, 160), ("Bank", "ShareP", 125, 100), ("ShareP", "Bank", 152.94, 130),
        ("Salary", "Bank", 58.82, 50), ("Bank", "Food", 105.88, 90), ("Bank", "FundE", 90, 76.5),
    }


def test_monthly_books(books):
    names = {r.account_id: r.account_name for r in books["account_dimension"].collect()}

    def by_account(model):
        rows = books[model].where("ledger_book_name = 'Accounting App'")
        return {(names[a], d): v for a, d, v in pick(rows, "account_id", "date", "end_balance_amount_pounds")}

    moved = {"Bank": (700, 80, -90), "FundE": (160, None, 25.5), "ShareP": (100, -130, None), "Salary": (1000, 50, None), "Food": (None, None, 60)}
    held = {"Bank": (700, 780, 690), "FundE": (160, 170, 195.5), "ShareP": (100, -30, -30), "Salary": (1000, 1050, 1050), "Food": (0, 0, 60)}
    for model, want in (("gl_monthly_periodic_snapshot", moved), ("gl_monthly_accumulating_snapshot", held)):
        assert by_account(model) == {(name, end): v for name, series in want.items() for end, v in zip(ENDS, series, strict=True) if v is not None}
    assert books["gl_monthly_periodic_snapshot"].count() == 18
    assert pick(books["monthly_periodic_revenues"].where("month_number = '12'"), "year", "yyyymm") == {("2025", "202512")}


def test_investments(books):
    assert pick(books["asset_values"], "entity_name", "first_day_of_month", "value") == {("FundE", DEC, 168), ("FundE", JAN, 187), ("FundE", FEB, 221), ("ShareP", DEC, 110), ("ShareP", JAN, 0)}
    assert pick(books["asset_cashflows"], "entity_name", "first_day_of_month", "inflow", "outflow") == {("FundE", DEC, 160, 0), ("FundE", FEB, 25.5, 0), ("ShareP", DEC, 100, 0), ("ShareP", JAN, 0, 130)}
    assert pick(books["asset_profits"], "first_day_of_month", "entity_name", "profit") == {(JAN, "ShareP", 30)}
    assert pick(books["profit_consolidated_all"], "first_day_of_month", "profit_accumulated") == {(DEC, 0), (JAN, 30), (FEB, 30)}
    series = ("first_day_of_month", "value", "inflow", "outflow")
    assert pick(books["irr_total_portfolio"], *series) == {(DEC, 278, 260, 0), (JAN, 217, 0, 130), (FEB, 251, 25.5, 0)}
    assert pick(books["irr_total_shares"], *series) >= {(DEC, 110, 100, 0), (JAN, 30, 0, 130)}
    assert books["cashflows"].count() == 22
    invested = books["monthly_values_invested_assets_portfolio"]
    assert pick(invested, "account_name", "month_start", "value_pounds", "invested_pounds") == {
        ("FundE", DEC, 168, 160), ("FundE", JAN, 187, 170), ("FundE", FEB, 221, 195.5), ("ShareP", DEC, 110, 100), ("ShareP", JAN, 0, -30), ("ShareP", FEB, 0, -30),
    }
    held = books["current_company_assets_value"].collect()
    assert len(held) == 1 and {"Euro", "Beta", "mid"} <= set(map(str, held[0]))
