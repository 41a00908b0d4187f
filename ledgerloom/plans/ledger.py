"""General-ledger models: journal legs, flows, the account dimension, the flow
fact and the two monthly ledger snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_end
from ledgerloom.functions.ledger import signed_amount
from ledgerloom.functions.money import to_money, two_currencies
from ledgerloom.operators.rows import dealt_out, dense_sequence
from ledgerloom.operators.series import month_spine

SYSTEM = "SYSTEM"

PRODUCT_ATTRIBUTES = [
    ("product_family", "account_family"),
    ("product_category", "account_category"),
    ("investment_fund_type", "investment_fund_type"),
    ("product_currency", "account_currency"),
    ("company_name", "company_name"),
    ("company_type", "company_type"),
    ("company_webpage", "company_webpage"),
    ("company_country", "company_country"),
    ("pension_plan", "pension_plan"),
    ("fixed_yield", "fixed_yield"),
]

DIMENSION_COLUMNS = [
    "account_id",
    "original_account_id",
    "account_name",
    "underlying_product_name",
    "is_physical",
    "is_archived",
    "account_type_name",
    "father_account_name",
    "father_account_type_name",
    "father_account_is_physical",
    "father_account_is_archived",
    *[out for _, out in PRODUCT_ATTRIBUTES],
    "created_date",
    "created_by",
]

SNAPSHOT_COLUMNS = [
    "ledger_book_name",
    "date",
    "account_id",
    "end_balance_amount_pounds",
    "end_balance_amount_euros",
    "created_date",
    "created_by",
]

LEDGER_BOOK = "Accounting App"
ASSET_BOOK = "Asset Accounting"
GRID_MONTHS = 256  # rows of an account in the month grid, movements included, for sizing tasks only


def run_stamp(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


# --------------------------------------------------------------------------- legs


def enriched_legs(
    ledger_entries: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    entry_types: DataFrame,
    account_types: DataFrame,
    rows: int | None = None,
) -> DataFrame:
    """Journal legs whose transaction, account, entry type and account type exist.

    Inner equi-joins, so NULL ids never match.  The two type lookups are a
    handful of rows and are broadcast; the leg-to-header join is the big one
    and is planned by adaptive execution (sort-merge, with skew splitting).
    It comes last: descriptions are shuffled once, per transaction, and the legs
    are left dealt out by transaction, as the pairing into flows needs them.  ``rows``,
    the number of legs and transactions where these are many, keeps the tasks small.
    """
    le = ledger_entries.alias("le")
    typed = (
        le.join(accounts.alias("a"), F.col("le.account_id") == F.col("a.account_id"))
        .join(F.broadcast(entry_types.alias("et")), F.col("le.entry_type_id") == F.col("et.entry_type_id"))
        .join(F.broadcast(account_types.alias("at")), F.col("a.account_type_id") == F.col("at.account_type_id"))
    )
    if rows:
        typed, transactions = dealt_out(typed, rows, "le.transaction_id"), dealt_out(transactions, rows, "transaction_id")
    return (
        typed.join(transactions.alias("t"), F.col("le.transaction_id") == F.col("t.transaction_id"))
        .select(
            F.col("le.transaction_id").alias("transaction_id"),
            F.col("t.transaction_date").alias("transaction_date"),
            F.col("t.transaction_description").alias("transaction_description"),
            F.col("le.account_id").alias("account_id"),
            F.col("a.account_name").alias("account_name"),
            F.col("a.father_account_id").alias("father_account_id"),
            F.col("at.account_type_name").alias("account_type_name"),
            F.col("et.entry_type_name").alias("entry_type_name"),
            F.col("le.amount").alias("amount"),
        )
    )


def ledger_legs(
    ledger_entries: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    entry_types: DataFrame,
    account_types: DataFrame,
) -> DataFrame:
    """Legs whose transaction, account and entry type exist, with a signed amount.

    Unlike :func:`enriched_legs` the account's type may be missing (the leg
    is kept and counts as non-revenue).
    """
    le = ledger_entries.alias("le")
    return (
        le.join(transactions.alias("t"), F.col("le.transaction_id") == F.col("t.transaction_id"))
        .join(accounts.alias("a"), F.col("le.account_id") == F.col("a.account_id"))
        .join(F.broadcast(entry_types.alias("et")), F.col("le.entry_type_id") == F.col("et.entry_type_id"))
        .join(F.broadcast(account_types.alias("at")), F.col("a.account_type_id") == F.col("at.account_type_id"), "left")
        .select(
            F.col("le.transaction_id").alias("transaction_id"),
            F.col("t.transaction_date").alias("transaction_date"),
            F.col("le.account_id").alias("account_id"),
            F.col("a.account_name").alias("account_name"),
            F.col("at.account_type_name").alias("account_type_name"),
            F.col("et.entry_type_name").alias("entry_type_name"),
            F.col("le.amount").alias("amount"),
            signed_amount(F.col("le.amount"), F.col("et.entry_type_name"), F.col("at.account_type_name")).alias("signed"),
        )
    )


def summed_legs(
    ledger_entries: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    entry_types: DataFrame,
    account_types: DataFrame,
    day: Column | None = None,
    typed: bool = False,
) -> DataFrame:
    """Legs added up per account, entry type and transaction date, for reports that don't need single ones.

    The sums are formed before the accounts join, so an account that holds a large
    share of all legs reaches that join as a few rows.  ``day`` replaces the date,
    by the month's end for instance.  ``typed`` leaves out accounts without a type.
    """
    dated = ledger_entries.join(transactions.select("transaction_id", "transaction_date"), "transaction_id")
    date = F.col("transaction_date") if day is None else day
    sums = dated.groupBy("account_id", "entry_type_id", date.alias("transaction_date")).agg(to_money(F.sum("amount")).alias("amount"))
    rows = (
        sums.join(F.broadcast(entry_types.select("entry_type_id", "entry_type_name")), "entry_type_id")
        .join(accounts.select("account_id", "account_name", "father_account_id", "account_type_id"), "account_id")
        .join(F.broadcast(account_types.select("account_type_id", "account_type_name")), "account_type_id", "inner" if typed else "left")
    )
    signed = signed_amount(F.col("amount"), F.col("entry_type_name"), F.col("account_type_name"))
    return rows.drop("entry_type_id", "account_type_id").withColumn("signed", signed)


# ---------------------------------------------------------------- journal flows


def journal_flows(legs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """From-to flows: each origin leg paired with every other-named leg.

    A transaction with a ``Revenue`` leg originates at its revenue legs, any other at
    its ``Credit`` legs.  ``carry`` names origin-leg columns to keep in front of the flow
    columns.

    Both sides of the pairing read the legs whole, as one struct that a window makes.
    They then need the same columns of the same shuffle, so Spark reads and shuffles the
    legs once for both.
    """
    tx = Window.partitionBy("transaction_id")
    this_row = tx.orderBy("transaction_id").rowsBetween(Window.currentRow, Window.currentRow)
    needed = dict.fromkeys([*carry, "transaction_date", "transaction_description", "account_name", "account_type_name", "entry_type_name", "amount"])
    whole = legs.select("transaction_id", F.first(F.struct(*needed)).over(this_row).alias("leg"))
    is_revenue = F.coalesce(F.col("leg.account_type_name") == "Revenue", F.lit(False))
    whole = whole.select("transaction_id", "leg", F.max(is_revenue).over(tx).alias("_revenue"))
    is_origin = F.when(F.col("_revenue"), F.col("leg.account_type_name") == "Revenue").otherwise(F.col("leg.entry_type_name") == "Credit")
    o, d = whole.where(is_origin).alias("o"), whole.select("transaction_id", "leg").alias("d")
    paired = (F.col("o.transaction_id") == F.col("d.transaction_id")) & (F.col("o.leg.account_name") != F.col("d.leg.account_name"))
    return o.join(d, paired).select(
        *[F.col(f"o.leg.{c}").alias(c) for c in carry],
        F.col("o.leg.transaction_date").alias("transaction_date"),
        F.col("o.leg.transaction_description").alias("transaction_description"),
        F.col("o.leg.account_name").alias("from_account_name"),
        F.col("d.leg.account_name").alias("to_account_name"),
        F.col("o.leg.account_type_name").alias("from_account_type_name"),
        F.col("d.leg.account_type_name").alias("to_account_type_name"),
        F.col("o.leg.amount").alias("amount"),
    )


# ----------------------------------------------------------- account dimension


def account_dimension(
    accounts: DataFrame, account_types: DataFrame, asset_products: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Non-root accounts with type, parent and product attributes, plus
    products without an account, numbered by a stable surrogate key.

    The key orders rows by name, original id (NULL last) and then every other
    column, so a rebuild of the same input reproduces it exactly.
    """
    a, p = accounts.alias("a"), accounts.alias("p")
    at, pt = F.broadcast(account_types.alias("at")), F.broadcast(account_types.alias("pt"))
    prod = asset_products.alias("ap")
    branch1 = (
        a.where(F.col("a.father_account_id").isNotNull())
        .join(at, F.col("a.account_type_id") == F.col("at.account_type_id"))
        .join(p, F.col("a.father_account_id") == F.col("p.account_id"))
        .join(pt, F.col("p.account_type_id") == F.col("pt.account_type_id"))
        .join(prod, F.col("ap.product_name") == F.col("a.account_name"), "left")
        .select(
            F.col("a.account_id").alias("original_account_id"),
            F.col("a.account_name").alias("account_name"),
            F.col("ap.underlying_product_name").alias("underlying_product_name"),
            F.col("a.is_physical").alias("is_physical"),
            F.col("a.is_archived").alias("is_archived"),
            F.col("at.account_type_name").alias("account_type_name"),
            F.col("p.account_name").alias("father_account_name"),
            F.col("pt.account_type_name").alias("father_account_type_name"),
            F.col("p.is_physical").alias("father_account_is_physical"),
            F.col("p.is_archived").alias("father_account_is_archived"),
            *[F.col(f"ap.{src}").alias(out) for src, out in PRODUCT_ATTRIBUTES],
        )
    )
    unmatched = prod.join(accounts.select("account_name"), F.col("ap.product_name") == F.col("account_name"), "left_anti")
    branch2 = unmatched.select(
        F.lit(None).cast("bigint").alias("original_account_id"),
        F.col("product_name").alias("account_name"),
        "underlying_product_name",
        F.lit(True).alias("is_physical"),
        F.lit(False).alias("is_archived"),
        "account_type_name",
        "father_account_name",
        "father_account_type_name",
        F.lit(True).alias("father_account_is_physical"),
        F.lit(False).alias("father_account_is_archived"),
        *[F.col(src).alias(out) for src, out in PRODUCT_ATTRIBUTES],
    )
    rows = branch1.unionByName(branch2)
    order = [F.col("account_name").asc(), F.col("original_account_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in rows.columns if c not in ("account_name", "original_account_id")
    ]
    numbered = dense_sequence(rows, order, accounts.select("account_name"), "account_id")
    return numbered.select(
        *[F.col(c) for c in DIMENSION_COLUMNS if c not in ("created_date", "created_by")],
        run_stamp(run_ts).alias("created_date"),
        F.lit(SYSTEM).alias("created_by"),
    )


# ------------------------------------------------------------------- flow fact


def flow_fact(flows: DataFrame, dimension: DataFrame, rates: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Each flow with both account keys, in euros and pounds at the day's rate.

    The amount is in euros when the destination account is held in euros,
    otherwise in pounds; the other currency is converted at that day's rate.
    The rate calendar has one row per day and is broadcast.
    """
    src = dimension.select(F.col("account_name").alias("_from_name"), F.col("account_id").alias("from_account_id"))
    dst = dimension.select(
        F.col("account_name").alias("_to_name"),
        F.col("account_id").alias("to_account_id"),
        F.col("account_currency").alias("_to_currency"),
    )
    r = rates.select(F.col("date").alias("_rate_date"), F.col("ratio_to_gbp").alias("_r"))
    j = (
        flows.join(src, F.col("from_account_name") == F.col("_from_name"))
        .join(dst, F.col("to_account_name") == F.col("_to_name"))
        .join(F.broadcast(r), F.col("transaction_date") == F.col("_rate_date"), "left")
    )
    in_euros = F.coalesce(F.col("_to_currency") == "Euro", F.lit(False))
    pounds, euros = two_currencies(F.col("amount"), F.col("_r"), ~in_euros, in_euros)
    return j.select(
        "transaction_date",
        "transaction_description",
        "from_account_id",
        "to_account_id",
        euros.alias("transaction_amount_euros"),
        pounds.alias("transaction_amount_pounds"),
        run_stamp(run_ts).alias("created_date"),
        F.lit(SYSTEM).alias("created_by"),
    )


# ------------------------------------------------------------ ledger snapshots


def monthly_movements_by_name(legs: DataFrame, negate_revenue_debits: bool = False) -> DataFrame:
    """Signed net movement per month end and exact account name, over legs of
    accounts that have a parent.  Map-side partial aggregation collapses a hot
    account's legs before the shuffle."""
    return (
        legs.where(F.col("father_account_id").isNotNull())
        .withColumn(
            "_signed",
            signed_amount(F.col("amount"), F.col("entry_type_name"), F.col("account_type_name"), negate_revenue_debits),
        )
        .groupBy(month_end(F.col("transaction_date")).alias("date"), "account_name")
        .agg(to_money(F.sum("_signed")).alias("movement"))
    )


def _dimension_by_upper_name(dimension: DataFrame) -> DataFrame:
    return dimension.select(
        F.upper("account_name").alias("_dim_key"),
        F.col("account_id"),
        (F.coalesce(F.col("account_family") == "Stock Market", F.lit(False))
         & F.coalesce(F.col("account_currency") == "Euro", F.lit(False))).alias("_euro_stock"),
    )


def ledger_book_rows(
    amounts: DataFrame, amount_col: str, dimension: DataFrame, rates: DataFrame, run_ts, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Attach dimension rows by upper-cased name and convert at the date's rate."""
    dim = _dimension_by_upper_name(dimension)
    r = rates.select(F.col("date").alias("_rate_date"), F.col("ratio_to_gbp").alias("_r"))
    j = amounts.join(dim, F.upper(F.col("account_name")) == F.col("_dim_key"), "left").join(
        F.broadcast(r), F.col("date") == F.col("_rate_date"), "left"
    )
    euro_stock = F.coalesce(F.col("_euro_stock"), F.lit(False))
    pounds, euros = two_currencies(F.col(amount_col), F.col("_r"), ~euro_stock, euro_stock)
    return j.select(
        *carry,
        F.lit(LEDGER_BOOK).alias("ledger_book_name"),
        F.col("date"),
        F.col("account_id"),
        pounds.alias("end_balance_amount_pounds"),
        euros.alias("end_balance_amount_euros"),
        run_stamp(run_ts).alias("created_date"),
        F.lit(SYSTEM).alias("created_by"),
    )


def asset_book_rows(
    asset_valuations: DataFrame, asset_products: DataFrame, dimension: DataFrame, rates: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Every valuation at its own date, per product row and dimension row of
    its exact name, in pounds and euros from the product's currency."""
    prod = asset_products.select(F.col("product_name").alias("_pname"), F.col("product_currency").alias("_cur"))
    dim = dimension.select(F.col("account_name").alias("_dname"), "account_id")
    r = rates.select(F.col("date").alias("_rate_date"), F.col("ratio_to_gbp").alias("_r"))
    j = (
        asset_valuations.join(prod, F.col("product_name") == F.col("_pname"), "left")
        .join(dim, F.col("_pname") == F.col("_dname"), "left")
        .join(F.broadcast(r), F.col("date") == F.col("_rate_date"), "left")
    )
    pounds, euros = two_currencies(F.col("value"), F.col("_r"), F.col("_cur") == "Pound", F.col("_cur") == "Euro")
    return j.select(
        F.lit(ASSET_BOOK).alias("ledger_book_name"),
        F.col("date"),
        F.col("account_id"),
        pounds.alias("end_balance_amount_pounds"),
        euros.alias("end_balance_amount_euros"),
        run_stamp(run_ts).alias("created_date"),
        F.lit(SYSTEM).alias("created_by"),
    )


def gl_monthly_periodic_snapshot(
    legs: DataFrame,
    asset_valuations: DataFrame,
    asset_products: DataFrame,
    dimension: DataFrame,
    rates: DataFrame,
    run_ts: dt.datetime,
    negate_revenue_debits: bool = False,
) -> DataFrame:
    """Monthly signed movement per account (ledger book) stacked with every
    asset valuation (asset book), in pounds and euros."""
    movements = monthly_movements_by_name(legs, negate_revenue_debits)
    ledger = ledger_book_rows(movements, "movement", dimension, rates, run_ts)
    assets = asset_book_rows(asset_valuations, asset_products, dimension, rates, run_ts)
    return ledger.unionByName(assets)


def running_balances_by_name(movements: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Running balance per exact account name (accounts with a parent) at every
    month end from the first to the last transaction month.

    The month bounds are scalar subqueries over the headers, and each name
    explodes its own month list, so the dense grid is generated per name in
    parallel instead of by a Cartesian product.  Movements stand between the
    month ends as rows of their own, so one window per name adds them up without
    a join.
    """
    size = accounts.count() * GRID_MONTHS
    lo = transactions.select(F.min("transaction_date")).scalar()
    hi = transactions.select(F.max("transaction_date")).scalar()
    names = accounts.where(F.col("father_account_id").isNotNull()).select("account_name").distinct()
    grid = names.select("account_name", month_spine(lo, hi, "_month")).select(
        "account_name", month_end(F.col("_month")).alias("date")
    )
    none = F.lit(0).cast("decimal(18,2)")
    moved = movements.where(F.col("account_name").isNotNull() & F.col("date").isNotNull())
    rows = grid.select("account_name", "date", none.alias("movement"), F.lit(True).alias("_end")).unionByName(
        moved.select("account_name", "date", F.coalesce("movement", none).alias("movement"), F.lit(False).alias("_end"))
    )
    rows = dealt_out(rows, size, "account_name")
    by_date = Window.partitionBy("account_name").orderBy("date")
    in_month = F.sum("movement").over(by_date.rangeBetween(Window.currentRow, Window.currentRow))
    so_far = F.sum("movement").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    totals = rows.select("account_name", "date", to_money(in_month).alias("movement"), to_money(so_far).alias("balance"), "_end")
    return totals.where("_end").drop("_end")


def gl_monthly_accumulating_snapshot(
    legs: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    dimension: DataFrame,
    rates: DataFrame,
    run_ts: dt.datetime,
    negate_revenue_debits: bool = False,
) -> DataFrame:
    """Running balance of every non-root account at every month end of the
    ledger's span, converted after accumulating at the month-end rate."""
    movements = monthly_movements_by_name(legs, negate_revenue_debits)
    balances = running_balances_by_name(movements, accounts, transactions)
    return ledger_book_rows(balances, "balance", dimension, rates, run_ts)

