"""Reviews of the household books: envelopes, late entries, valuations against
the ledger, investment returns, recurring payments and payees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_end, month_start
from ledgerloom.functions.ledger import is_credit, is_debit
from ledgerloom.functions.money import times_rate, to_money
from ledgerloom.operators.rows import dealt_out
from ledgerloom.operators.series import running_total
from ledgerloom.plans.ledger import monthly_movements_by_name, running_balances_by_name


def _sum(amount: Column) -> Column:
    return to_money(F.coalesce(F.sum(amount), F.lit(0)))


def budget_envelope_flows_monthly(
    flows: DataFrame, legs: DataFrame, accounts: DataFrame, transactions: DataFrame, names: Sequence[str]
) -> DataFrame:
    """What each budget envelope took in and gave out per month, beside its balance.

    ``unexplained`` is what the flows leave open: those of a split transaction
    each carry its whole amount.
    """
    named = F.col("account_name").isin(list(names))
    nothing = F.lit(0).cast("decimal(18,2)")
    balances = running_balances_by_name(monthly_movements_by_name(legs.where(named)), accounts.where(named), transactions)
    sides = F.array(
        F.struct(F.col("to_account_name").alias("account_name"), F.col("amount").alias("_in"), nothing.alias("_out")),
        F.struct(F.col("from_account_name").alias("account_name"), nothing.alias("_in"), F.col("amount").alias("_out")),
    )
    moved = (
        flows.where(F.col("to_account_name").isin(list(names)) | F.col("from_account_name").isin(list(names)))
        .select(month_end(F.col("transaction_date")).alias("date"), F.inline(sides))
        .groupBy("account_name", "date")
        .agg(_sum(F.col("_in")).alias("_in"), _sum(F.col("_out")).alias("_out"))
    )
    moved_in, moved_out = F.coalesce("_in", nothing), F.coalesce("_out", nothing)
    return balances.join(moved, ["account_name", "date"], "left").select(
        "account_name",
        F.col("date").alias("month_end"),
        to_money(F.col("balance") - F.col("movement")).alias("opening_balance"),
        moved_in.alias("moved_in"),
        moved_out.alias("moved_out"),
        F.col("balance").alias("closing_balance"),
        to_money(F.col("movement") - moved_in + moved_out).alias("unexplained"),
    )


def restated_balances(legs: DataFrame, transactions: DataFrame, last_id: int) -> DataFrame:
    """Closed months that legs keyed after transaction ``last_id`` changed.

    Months are closed before the latest month that was known at ``last_id``.
    """
    known = transactions.where(F.col("transaction_id") <= last_id).select(F.max("transaction_date")).scalar()
    late = F.col("transaction_id") > last_id
    months = (
        legs.where(F.col("transaction_date") < month_start(known))
        .groupBy("account_id", month_end(F.col("transaction_date")).alias("month_end"))
        .agg(
            F.count_if(late).alias("late_legs"),
            _sum(F.when(~late, F.col("signed"))).alias("previous_movement"),
            _sum(F.col("signed")).alias("current_movement"),
        )
        .where(F.col("late_legs") > 0)
    )
    change = running_total(F.col("current_movement") - F.col("previous_movement"), ["account_id"], "month_end")
    return months.withColumn("balance_change", to_money(change))


def valuation_ledger_reconciliation(
    valuations: DataFrame, products: DataFrame, legs: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Bank and debt valuations beside what the ledger held before that day.

    Legs are summed by day first; one running sum per name over these sums and
    the valuations then finds every balance, without a join on date ranges.
    """
    kept = products.where(F.col("product_family").isin("Bank Account", "Debt")).select(
        "product_name", "product_family", "product_currency"
    )
    names = accounts.select(F.col("account_name").alias("product_name"))
    marks = valuations.join(kept, "product_name").join(names, "product_name", "left_semi").select(
        *kept.columns, "date", "value"
    ).distinct()
    daily = (
        legs.groupBy(F.col("account_name").alias("product_name"), F.col("transaction_date").alias("date"))
        .agg(F.sum("signed").alias("_moved"))
        .join(kept, "product_name", "left_semi")
        .withColumn("_is_leg", F.lit(True))
    )
    before = Window.partitionBy("product_name").orderBy("date", "_is_leg").rowsBetween(Window.unboundedPreceding, 0)
    held = (
        marks.withColumn("_is_leg", F.lit(False))
        .unionByName(daily, allowMissingColumns=True)
        .withColumn("_held", F.coalesce(F.sum("_moved").over(before), F.lit(0)))
        .where(~F.col("_is_leg"))
    )
    ratio = rates.select("date", "ratio_to_gbp")
    pounds = F.when(F.col("product_currency") == "Pound", F.col("value")).otherwise(times_rate(F.col("value"), F.col("ratio_to_gbp")))
    balance = to_money(F.when(F.col("product_family") == "Debt", -F.col("_held")).otherwise(F.col("_held")))
    return held.join(F.broadcast(ratio), "date", "left").select(
        *kept.columns, "date", "value", pounds.alias("valuation_pounds"), balance.alias("ledger_balance_pounds"),
        to_money(pounds - balance).alias("difference"),
    )


def return_groups(rows: DataFrame, products: DataFrame) -> DataFrame:
    """``rows`` of assets once for each group they count in: ``scope`` and ``entity`` are added.

    These are the asset itself, the portfolio, and the companies and underlyings of its product.
    """
    def scope(name: str, entity: Column) -> Column:
        return F.struct(F.lit(name).alias("scope"), entity.alias("entity"))

    groups = F.array(scope("company", F.col("company_name")), scope("underlying", F.col("underlying_product_name")))
    member = (
        products.select(F.col("product_name").alias("entity_name"), F.explode(groups).alias("_group"))
        .where(F.col("_group.entity").isNotNull())
        .groupBy("entity_name")
        .agg(F.collect_set("_group").alias("_groups"))
    )
    own = F.array(scope("asset", F.col("entity_name")), scope("portfolio", F.lit("Total Portfolio")))
    every = F.concat(own, F.coalesce("_groups", F.filter(own, lambda _: F.lit(False))))
    others = [c for c in rows.columns if c != "entity_name"]
    return rows.join(member, "entity_name", "left").select(*others, F.inline(every))


def portfolio_return_index(gains: DataFrame, products: DataFrame) -> DataFrame:
    """Growth of one pound per asset, company, underlying and in the whole portfolio.

    Each month's return is the gain over what was invested, so deposits and
    withdrawals leave the index alone; ``drawdown`` is the fall from its peak.
    """
    invested = gains.withColumn("_invested", F.col("opening_value") + F.col("inflow")).where(F.col("_invested") > 0)
    months = (
        return_groups(invested.select("entity_name", "first_day_of_month", "gain", "_invested"), products)
        .groupBy("scope", F.col("entity").alias("entity_name"), "first_day_of_month")
        .agg((F.sum("gain").cast("double") / F.sum("_invested").cast("double")).alias("monthly_return"))
    )
    so_far = Window.partitionBy("scope", "entity_name").orderBy("first_day_of_month").rowsBetween(Window.unboundedPreceding, 0)
    grown = months.withColumn("growth_index", F.product(1 + F.col("monthly_return")).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("growth_index").over(so_far))
    return grown.withColumn("drawdown", F.col("growth_index") / peak - 1)


def recurring_payments(
    entries: DataFrame, transactions: DataFrame, entry_types: DataFrame, least_months: int = 6
) -> DataFrame:
    """Runs of months with exactly one payment each between the same two accounts."""
    def month_number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    kind, rows = F.col("entry_type_name"), entries.count() + transactions.count()
    dated = ["transaction_id", "transaction_date"]
    sides = (
        dealt_out(entries, rows, "transaction_id")
        .join(dealt_out(transactions.select(*dated), rows, "transaction_id"), "transaction_id")
        .join(F.broadcast(entry_types), "entry_type_id")
        .groupBy(*dated, "account_id")
        .agg(
            F.bool_or(is_credit(kind)).alias("_pays"),
            F.bool_or(is_debit(kind)).alias("_receives"),
            _sum(F.when(is_debit(kind), F.col("amount"))).alias("amount"),
        )
    )
    payer = sides.where("_pays").select(*dated, F.col("account_id").alias("from_account_id"))
    receiver = sides.where("_receives").select(*dated, F.col("account_id").alias("to_account_id"), "amount")
    pair = ["from_account_id", "to_account_id"]
    single = (
        dealt_out(payer, rows, *dated)
        .join(dealt_out(receiver, rows, *dated), dated)
        .where(F.col("from_account_id") != F.col("to_account_id"))
        .groupBy(*pair, month_number(F.col("transaction_date")).alias("_month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("transaction_date").alias("_date"), F.max("amount").alias("amount"))
        .where(F.col("_n") == 1)
    )
    run = F.col("_month") - F.row_number().over(Window.partitionBy(*pair).orderBy("_month"))
    latest = transactions.select(F.max("transaction_date")).scalar()
    return (
        single.withColumn("_run", run)
        .groupBy(*pair, "_run")
        .agg(
            F.min("_date").alias("first_date"),
            F.max("_date").alias("last_date"),
            F.count(F.lit(1)).alias("payments"),
            F.min("amount").alias("lowest_amount"),
            F.max("amount").alias("highest_amount"),
            to_money(F.sum("amount")).alias("total_amount"),
        )
        .where(F.col("payments") >= least_months)
        .drop("_run")
        .withColumn("still_running", month_number(F.col("last_date")) >= month_number(latest) - 1)
    )


def payee_name(memo: Column) -> Column:
    """The payee that a bank memo names, without notes, payment kind, day or reference number; null if none is left."""
    name = F.trim(F.substring_index(F.upper(memo), " -- ", 1))
    name = F.regexp_replace(name, r"^(CARD PAYMENT TO |DD )", "")
    name = F.trim(F.regexp_replace(name, r"( ON [0-9]{2}| REF [0-9]{6}| [0-9]{6})\z", ""))
    return F.when(name != "", name)


def payee_spending(
    entries: DataFrame, transactions: DataFrame, accounts: DataFrame, entry_types: DataFrame, account_types: DataFrame
) -> DataFrame:
    """Purchases per payee; memos that differ in case, blanks or reference numbers are one payee.

    Purchases are debits to expense accounts.  Those without a memo come under
    a null payee.
    """
    debit = entry_types.where(is_debit(F.col("entry_type_name"))).select("entry_type_id")
    expense = account_types.where(F.upper("account_type_name") == "EXPENSE").select("account_type_id")
    bought_on = accounts.join(F.broadcast(expense), "account_type_id").select("account_id")
    memos = transactions.select("transaction_id", "transaction_date", payee_name(F.col("transaction_description")).alias("payee"))
    return (
        entries.join(F.broadcast(debit), "entry_type_id")
        .join(bought_on, "account_id")
        .join(memos, "transaction_id")
        .groupBy("payee")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            _sum(F.col("amount")).alias("total_amount"),
            F.count_distinct("account_id").alias("accounts"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
