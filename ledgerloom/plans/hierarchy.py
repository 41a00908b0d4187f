"""Account-hierarchy models: full ancestry paths and roll-up balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_end
from ledgerloom.functions.money import to_money
from ledgerloom.operators.hierarchy import account_paths


def account_hierarchy_paths(accounts: DataFrame) -> DataFrame:
    """Root, depth and name path of every account, flagging broken chains."""
    return account_paths(accounts).drop("ancestor_ids")


def hierarchy_rollup_balances(legs: DataFrame, paths: DataFrame) -> DataFrame:
    """Monthly signed movement of every account, own and rolled up through
    all levels above it.

    Legs are reduced to one row per (account, month) first; each such row is
    then sent to the account and each of its ancestors (at most the tree's
    depth), and summed per (ancestor, month).  Accounts on broken chains take
    no part.
    """
    own = legs.groupBy("account_id", month_end(F.col("transaction_date")).alias("month_end")).agg(
        to_money(F.coalesce(F.sum("signed"), F.lit(0))).alias("_own")
    )
    lines = paths.where(~F.col("broken")).select("account_id", "ancestor_ids")
    to_ancestors = own.join(lines, "account_id").select(
        F.explode("ancestor_ids").alias("_anc"), "month_end", "_own", (F.col("account_id")).alias("_src")
    )
    rolled = to_ancestors.groupBy(F.col("_anc").alias("account_id"), "month_end").agg(
        to_money(F.sum("_own")).alias("rolled_movement"),
        to_money(F.coalesce(F.sum(F.when(F.col("_src") == F.col("_anc"), F.col("_own"))), F.lit(0))).alias("own_movement"),
    )
    return rolled.select("account_id", "month_end", "own_movement", "rolled_movement")
