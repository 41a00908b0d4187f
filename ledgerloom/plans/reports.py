"""Published reports over the ledger snapshots, the flow fact and the
investment series, plus monthly spending, saving and wealth analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import GapPatch
from ledgerloom.functions.calendar import calendar_labels, month_end, month_start
from ledgerloom.functions.money import safe_fraction, to_money
from ledgerloom.operators.lookup import band_label
from ledgerloom.plans.ledger import ASSET_BOOK, LEDGER_BOOK

HIER = [
    "account_type_name",
    "is_physical",
    "is_archived",
    "father_account_name",
    "father_account_type_name",
    "father_account_is_physical",
    "father_account_is_archived",
]
HIER2 = [
    "is_physical",
    "is_archived",
    "account_type_name",
    "father_account_name",
    "father_account_type_name",
    "father_account_is_physical",
    "father_account_is_archived",
]
PROD = [
    "account_family",
    "account_category",
    "investment_fund_type",
    "account_currency",
    "company_name",
    "company_type",
    "company_webpage",
    "company_country",
    "pension_plan",
    "fixed_yield",
]
PROD_NO_COMPANY_TYPE = [c for c in PROD if c != "company_type"]
BAL = ["end_balance_amount_pounds", "end_balance_amount_euros"]


def _with_dimension(facts: DataFrame, dimension: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    """Inner-join fact rows to the dimension row of their ``account_id``."""
    d = dimension.select(F.col("account_id").alias("_dim_id"), *dim_cols)
    return facts.join(d, F.col("account_id") == F.col("_dim_id")).drop("_dim_id")


def monthly_periodic_by_parent_type(
    snapshot: DataFrame, dimension: DataFrame, parent_type: str, iso_year: bool = True
) -> DataFrame:
    """Ledger-book movements of accounts whose parent's type is ``parent_type``
    (any case), with calendar labels."""
    dim = dimension.where(F.upper(F.col("father_account_type_name")) == parent_type.upper())
    j = _with_dimension(
        snapshot.where(F.col("ledger_book_name") == LEDGER_BOOK), dim, ["account_name", "underlying_product_name", *HIER]
    )
    return j.select(
        "date", *calendar_labels(F.col("date"), False, iso_year), "account_name", "underlying_product_name", *HIER, *BAL
    )


def monthly_periodic_revenues_and_expenses(revenues: DataFrame, expenses: DataFrame) -> DataFrame:
    """Monthly revenue and expense totals side by side, for months with revenue.

    Both reports are stacked and aggregated once by date, instead of
    aggregating each and joining the totals.
    """
    both = revenues.select("date", *BAL, F.lit(True).alias("_rev")).unionByName(
        expenses.select("date", *BAL, F.lit(False).alias("_rev"))
    )
    rev, exp = F.col("_rev"), ~F.col("_rev")
    return (
        both.groupBy("date")
        .agg(
            F.max(F.col("_rev").cast("int")).alias("_has_rev"),
            to_money(F.sum(F.when(rev, F.col("end_balance_amount_pounds")))).alias("revenues_pounds"),
            to_money(F.sum(F.when(exp, F.col("end_balance_amount_pounds")))).alias("expenses_pounds"),
            to_money(F.sum(F.when(rev, F.col("end_balance_amount_euros")))).alias("revenues_euros"),
            to_money(F.sum(F.when(exp, F.col("end_balance_amount_euros")))).alias("expenses_euros"),
        )
        .where(F.col("_has_rev") == 1)
        .drop("_has_rev")
    )


def monthly_periodic_asset_portfolio(snapshot: DataFrame, dimension: DataFrame, iso_year: bool = True) -> DataFrame:
    """Every asset-book valuation with its account attributes and labels."""
    j = _with_dimension(
        snapshot.where(F.col("ledger_book_name") == ASSET_BOOK),
        dimension,
        ["account_name", "underlying_product_name", *HIER, *PROD],
    )
    return j.select(
        month_start(F.col("date")).alias("month_start"),
        *calendar_labels(F.col("date"), True, iso_year),
        "account_name",
        "underlying_product_name",
        *HIER,
        *BAL,
        *PROD,
    )


def monthly_periodic_accumulating_stock_market(accumulating: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cumulative net amount invested per stock-market account at each month end."""
    dim = dimension.where(F.col("account_family") == "Stock Market")
    j = _with_dimension(accumulating, dim, ["account_name", "underlying_product_name", *HIER2, *PROD_NO_COMPANY_TYPE])
    return j.select("account_name", "underlying_product_name", "date", *BAL, *HIER2, *PROD_NO_COMPANY_TYPE)


def monthly_values_invested_assets_portfolio(
    invested: DataFrame, portfolio: DataFrame, gap: GapPatch | None
) -> DataFrame:
    """Amount invested at each month end beside the valuation at the next
    month start (0 if none); gap months take the anchor month's valuation and
    are not capped at the latest valuation month."""
    s = F.date_add(F.col("date"), 1)
    latest = portfolio.select(F.max("month_start")).scalar()
    if gap is not None:
        in_gap = s.isin(gap.months())
        match_month = F.when(in_gap, F.lit(gap.anchor)).otherwise(s)
        keep = in_gap | (s <= latest)
    else:
        match_month, keep = s, s <= latest
    inv = invested.where(keep).withColumn("month_start", s).withColumn("_match", match_month)
    vals = portfolio.select(
        F.col("account_name").alias("_vname"),
        F.col("month_start").alias("_vmonth"),
        F.col("end_balance_amount_pounds").alias("_vp"),
        F.col("end_balance_amount_euros").alias("_ve"),
    )
    j = inv.join(vals, (F.col("account_name") == F.col("_vname")) & (F.col("_match") == F.col("_vmonth")), "left")
    zero = F.lit(0).cast("decimal(18,2)")
    return j.select(
        "account_name",
        "underlying_product_name",
        "month_start",
        F.coalesce(F.col("_vp"), zero).alias("value_pounds"),
        F.coalesce(F.col("_ve"), zero).alias("value_euros"),
        F.col("end_balance_amount_pounds").alias("invested_pounds"),
        F.col("end_balance_amount_euros").alias("invested_euros"),
        *HIER2,
        *PROD_NO_COMPANY_TYPE,
    )


def monthly_percentage_portfolio_and_wealth(snapshot: DataFrame, dimension: DataFrame, iso_year: bool = True) -> DataFrame:
    """Each non-debt valuation's share of its date's gross wealth and of the
    stock portfolio, with the totals.

    Totals are one aggregate row per date (bounded by the calendar) joined
    back by date, rather than a window partitioned by date: month-start dates
    hold most valuations, so a per-date window would pile them into one task.
    """
    j = _with_dimension(snapshot, dimension, ["account_name", "underlying_product_name", *HIER, *PROD])
    stock = F.coalesce(F.col("account_family") == "Stock Market", F.lit(False))
    bank = F.coalesce(F.col("account_family") == "Bank Account", F.lit(False))
    pounds = F.col("end_balance_amount_pounds")
    totals = (
        j.groupBy(F.col("date").alias("_tdate"))
        .agg(
            to_money(F.sum(pounds)).alias("gross_wealth_pounds"),
            to_money(F.sum(F.when(stock, pounds))).alias("total_porfolio_pounds"),
            to_money(F.sum(F.when(bank, pounds))).alias("total_bank_accounts_and_equivalents"),
            F.max(stock.cast("int")).alias("_has_stock"),
            F.max(bank.cast("int")).alias("_has_bank"),
        )
        .where((F.col("_has_stock") == 1) & (F.col("_has_bank") == 1))
    )
    rows = j.where(
        (F.col("ledger_book_name") == ASSET_BOOK) & ~F.coalesce(F.col("account_family") == "Debt", F.lit(False))
    )
    k = rows.join(F.broadcast(totals), F.col("date") == F.col("_tdate"))
    return k.select(
        month_start(F.col("date")).alias("month_start"),
        *calendar_labels(F.col("date"), True, iso_year),
        "account_name",
        "underlying_product_name",
        *HIER,
        *PROD,
        "end_balance_amount_pounds",
        safe_fraction(pounds, F.col("gross_wealth_pounds")).alias("percentage_wealth_gross"),
        F.when(stock, safe_fraction(pounds, F.col("total_porfolio_pounds"))).otherwise(F.lit(0.0)).alias("percentage_portfolio"),
        "gross_wealth_pounds",
        "total_porfolio_pounds",
        "total_bank_accounts_and_equivalents",
    )


COMPANY_KEY = ["account_currency", "company_name", "company_type", "company_webpage", "company_country"]


def current_company_assets_value(snapshot: DataFrame, dimension: DataFrame, bands: DataFrame) -> DataFrame:
    """Presentation band of each company's euro holdings per currency in the
    latest valuation month."""
    assets = snapshot.where(F.col("ledger_book_name") == ASSET_BOOK)
    latest_month = month_start(assets.select(F.max("date")).scalar())
    dim = dimension.where(F.col("company_name").isNotNull())
    recent = assets.where(month_start(F.col("date")) == latest_month)
    j = _with_dimension(recent, dim, COMPANY_KEY)
    totals = j.groupBy(*COMPANY_KEY).agg(to_money(F.sum("end_balance_amount_euros")).alias("_t"))
    labelled = band_label(totals, "_t", bands, "value")
    return labelled.select(latest_month.alias("month_start"), *COMPANY_KEY, "value")


def imaginary_cash_accounts(
    accumulating: DataFrame, dimension: DataFrame, names: Sequence[str], iso_year: bool = True
) -> DataFrame:
    """Month-end running balances of the budget-envelope accounts."""
    dim = dimension.where(F.col("account_name").isin(list(names)))
    j = _with_dimension(accumulating, dim, ["account_name", *HIER])
    return j.select("date", *calendar_labels(F.col("date"), False, iso_year), "account_name", *HIER, *BAL)


def transactions_imaginary_accounts(
    flows: DataFrame, dimension: DataFrame, destinations: Sequence[str], excluded_origins: Sequence[str]
) -> DataFrame:
    """Flows into budget envelopes, from revenue or to expenses, except from
    the excluded origin accounts."""
    src = dimension.select(
        F.col("account_id").alias("_fid"), F.col("account_name").alias("from_account_name"),
        F.col("account_type_name").alias("_ftype"),
    )
    dst = dimension.select(
        F.col("account_id").alias("_tid"), F.col("account_name").alias("to_account_name"),
        F.col("account_type_name").alias("_ttype"),
    )
    j = flows.join(src, F.col("from_account_id") == F.col("_fid")).join(dst, F.col("to_account_id") == F.col("_tid"))
    wanted = (
        F.col("to_account_name").isin(list(destinations)) | (F.col("_ftype") == "Revenue") | (F.col("_ttype") == "Expense")
    ) & ~F.col("from_account_name").isin(list(excluded_origins))
    return j.where(wanted).select(
        "transaction_date",
        month_end(F.col("transaction_date")).alias("transaction_month_end"),
        "from_account_name",
        "to_account_name",
        "transaction_amount_euros",
        "transaction_amount_pounds",
    )


# ----------------------------------------------------------- further analyses


def yearly_expenses_by_category(expenses: DataFrame) -> DataFrame:
    """Calendar-year spending per expense category."""
    return expenses.groupBy(F.year("date").alias("year"), "father_account_name").agg(
        to_money(F.sum("end_balance_amount_pounds")).alias("pounds_total"),
        to_money(F.sum("end_balance_amount_euros")).alias("euros_total"),
        F.count_distinct("account_name").alias("accounts"),
    )


def top_expense_accounts_monthly(expenses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest expense rows of each month in pounds.

    ``row_number`` with a rank filter plans as a partial top-k per map task
    before the shuffle, so a busy month ships only ``k`` rows per task.
    """
    w = Window.partitionBy("date").orderBy(F.col("end_balance_amount_pounds").desc(), F.col("account_name").asc())
    return (
        expenses.where(F.col("end_balance_amount_pounds").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "account_name", "father_account_name", "end_balance_amount_pounds")
    )


def rolling_year_expenses(expenses: DataFrame) -> DataFrame:
    """Trailing twelve-month spending per expense category at each month end.

    Rows are first reduced to one per (category, month); the window then
    ranges over a month index, so months without rows simply add nothing.
    """
    monthly = expenses.groupBy("father_account_name", "date").agg(
        F.sum("end_balance_amount_pounds").alias("_p"), F.sum("end_balance_amount_euros").alias("_e")
    ).withColumn("_m", F.year("date") * 12 + F.month("date"))
    w = Window.partitionBy("father_account_name").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select(
        "father_account_name",
        "date",
        to_money(F.sum("_p").over(w)).alias("trailing_12m_pounds"),
        to_money(F.sum("_e").over(w)).alias("trailing_12m_euros"),
    )


def savings_rate_monthly(revenues_and_expenses: DataFrame) -> DataFrame:
    """Net savings (revenue minus expenses) and savings rate per month."""
    net = to_money(F.col("revenues_pounds") - F.coalesce(F.col("expenses_pounds"), F.lit(0)))
    return revenues_and_expenses.select(
        "date", net.alias("net_pounds"), safe_fraction(net, F.col("revenues_pounds")).alias("savings_rate")
    )


def wealth_by_family_monthly(portfolio: DataFrame) -> DataFrame:
    """Monthly valuation totals per product family."""
    return portfolio.groupBy("month_start", "account_family").agg(
        to_money(F.sum("end_balance_amount_pounds")).alias("pounds_total"),
        to_money(F.sum("end_balance_amount_euros")).alias("euros_total"),
        F.count_distinct("account_name").alias("accounts"),
    )


def currency_exposure_monthly(portfolio: DataFrame) -> DataFrame:
    """Monthly stock-market holdings per currency and their share of the month."""
    per_currency = (
        portfolio.where(F.col("account_family") == "Stock Market")
        .groupBy("month_start", "account_currency")
        .agg(to_money(F.sum("end_balance_amount_pounds")).alias("pounds_total"))
    )
    month_total = F.sum("pounds_total").over(Window.partitionBy("month_start"))
    return per_currency.select(
        "month_start", "account_currency", "pounds_total", safe_fraction(F.col("pounds_total"), month_total).alias("share")
    )


def asset_monthly_gain(values: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Monthly gain of each asset: change in value net of money paid in and out.

    Only months whose value and previous month's value are each a single
    non-NULL valuation take part.
    """
    single = (
        values.groupBy("entity_name", "first_day_of_month")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("value", ignorenulls=True).alias("_v"))
        .where((F.col("_n") == 1) & F.col("_v").isNotNull())
        .drop("_n")
    )
    cur = single.alias("c")
    prev = single.select(
        F.col("entity_name").alias("_pe"), F.add_months(F.col("first_day_of_month"), 1).alias("_pm"), F.col("_v").alias("_open")
    )
    j = cur.join(prev, (F.col("entity_name") == F.col("_pe")) & (F.col("first_day_of_month") == F.col("_pm")))
    j = j.join(cashflows, ["entity_name", "first_day_of_month"], "left")
    inflow = F.coalesce(F.col("inflow"), F.lit(0).cast("decimal(18,2)"))
    outflow = F.coalesce(F.col("outflow"), F.lit(0).cast("decimal(18,2)"))
    gain = to_money(F.col("_v") - F.col("_open") - inflow + outflow)
    base = F.col("_open") + inflow
    return j.select(
        "entity_name",
        "first_day_of_month",
        F.col("_open").alias("opening_value"),
        F.col("_v").alias("closing_value"),
        inflow.alias("inflow"),
        outflow.alias("outflow"),
        gain.alias("gain"),
        F.when(base > 0, gain.cast("double") / base.cast("double")).alias("simple_return"),
    )
