"""Approximate aggregates: distinct counts, quantiles and frequent items.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), whose partial buffers have a fixed
size, so a month or an account holding a large share of all legs costs one
small sketch per map task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_start

# Relative standard deviation of the distinct-count sketch, which Spark turns
# into 2**16 registers: a 2% error is five standard deviations away.
DISTINCT_RSD = 0.0045
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_active_accounts_monthly(ledger_entries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Approximate distinct accounts and transactions with legs per month."""
    legs = ledger_entries.join(transactions.select("transaction_id", "transaction_date"), "transaction_id")
    return legs.groupBy(month_start(F.col("transaction_date")).alias("month_start")).agg(
        F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("active_accounts"),
        F.approx_count_distinct("transaction_id", DISTINCT_RSD).cast("double").alias("active_transactions"),
    )


def approx_expense_quantiles(
    ledger_entries: DataFrame, transactions: DataFrame, accounts: DataFrame, entry_types: DataFrame, account_types: DataFrame
) -> DataFrame:
    """Approximate median and 90th percentile of purchase size per expense
    account and year, over debit legs with an amount."""
    debit_types = entry_types.where(F.upper("entry_type_name") == "DEBIT").select("entry_type_id")
    expense_accounts = accounts.join(
        F.broadcast(account_types.where(F.upper("account_type_name") == "EXPENSE").select("account_type_id")),
        "account_type_id",
    ).select("account_id")
    legs = (
        ledger_entries.where(F.col("amount").isNotNull())
        .join(F.broadcast(debit_types), "entry_type_id")
        .join(expense_accounts, "account_id")
        .join(transactions.select("transaction_id", "transaction_date"), "transaction_id")
    )
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        legs.groupBy("account_id", F.year("transaction_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "account_id",
            F.col("year").cast("int").alias("year"),
            "n",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


def frequent_descriptions(transactions: DataFrame, support: float = 0.001) -> DataFrame:
    """Descriptions used by at least ``support`` of all described transactions.

    Descriptions are compared trimmed and lower-cased.  Counts come from one
    partially aggregated ``groupBy`` and are exact, which meets any error
    tolerance; the threshold is a scalar subquery over the same counts.
    """
    norm = F.lower(F.trim(F.col("transaction_description")))
    described = transactions.select(norm.alias("description")).where(
        F.col("description").isNotNull() & (F.col("description") != "")
    )
    counts = described.groupBy("description").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = counts.select(F.sum("estimated_count")).scalar()
    return counts.where(F.col("estimated_count") >= total * F.lit(support))
