"""Purchases that are unusual for their account.

A purchase is a debit leg with an amount on an expense account.  Its
baseline is the account's purchases of the twelve months before the
purchase's month: their count, mean and standard deviation.  An account with
too few of them takes the baseline of all expense accounts, with the current
month, so every purchase is judged.  A purchase is flagged when its amount lies
more than ``threshold`` spreads above the mean; the spread is the standard
deviation, but at least a tenth of the mean, so that steady payments have one.

Baselines are built from one row of count, sum and sum of squares per
(account, month), so an account holding a large share of all legs is
pre-aggregated map-side; purchases meet their baseline with an equi-join on
(account, month), never a window over all of an account's purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_BASELINE = 8
THRESHOLD = 4.0
LEAST_SPREAD = 0.1


def purchases(
    ledger_entries: DataFrame, transactions: DataFrame, accounts: DataFrame, entry_types: DataFrame, account_types: DataFrame
) -> DataFrame:
    debit = entry_types.where(F.upper("entry_type_name") == "DEBIT").select("entry_type_id")
    expense = account_types.where(F.upper("account_type_name") == "EXPENSE").select("account_type_id")
    expense_accounts = accounts.join(F.broadcast(expense), "account_type_id").select("account_id")
    return (
        ledger_entries.where(F.col("amount").isNotNull())
        .join(F.broadcast(debit), "entry_type_id")
        .join(expense_accounts, "account_id")
        .join(transactions.select("transaction_id", "transaction_date"), "transaction_id")
        .select("transaction_id", "account_id", "transaction_date", "amount")
        .withColumn("_m", F.year("transaction_date") * 12 + F.month("transaction_date"))
    )


def spending_anomalies(buys: DataFrame, min_baseline: int = MIN_BASELINE, threshold: float = THRESHOLD) -> DataFrame:
    x = F.col("amount").cast("double")
    monthly = buys.groupBy("account_id", "_m").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_s"), F.sum(x * x).alias("_ss")
    )
    prior = Window.partitionBy("account_id").orderBy("_m").rangeBetween(-12, -1)
    own = monthly.select("account_id", "_m", *(F.sum(c).over(prior).alias(f"own{c}") for c in ("_n", "_s", "_ss")))
    # One row per month, so the window over all of them stays small.
    months = monthly.groupBy("_m").agg(*(F.sum(c).alias(c) for c in ("_n", "_s", "_ss")))
    year = Window.orderBy("_m").rangeBetween(-12, 0)
    wide = months.select("_m", *(F.sum(c).over(year).alias(f"all{c}") for c in ("_n", "_s", "_ss")))
    enough = F.coalesce(F.col("own_n") >= min_baseline, F.lit(False))
    n, total, squares = (F.when(enough, F.col(f"own{c}")).otherwise(F.col(f"all{c}")) for c in ("_n", "_s", "_ss"))
    mean = total / n
    deviation = F.sqrt(F.greatest(squares / n - mean * mean, F.lit(0.0)))
    stats = own.join(F.broadcast(wide), "_m").select(
        "account_id",
        "_m",
        F.when(enough, "account").otherwise("all accounts").alias("baseline"),
        n.alias("baseline_purchases"),
        mean.alias("baseline_mean"),
        F.greatest(deviation, LEAST_SPREAD * F.abs(mean), F.lit(0.01)).alias("baseline_spread"),
    )
    return (
        buys.join(stats, ["account_id", "_m"])
        .withColumn("z_score", (x - F.col("baseline_mean")) / F.col("baseline_spread"))
        .where(F.col("z_score") > threshold)
        .select(
            "transaction_id", "account_id", "transaction_date", "amount", "baseline", "baseline_purchases",
            "baseline_mean", "baseline_spread", "z_score",
        )
    )
