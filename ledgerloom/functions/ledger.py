"""Ledger expressions: the signed amount of a journal leg."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_credit(entry_type_name: Column) -> Column:
    return F.coalesce(F.upper(entry_type_name) == "CREDIT", F.lit(False))


def is_debit(entry_type_name: Column) -> Column:
    return F.coalesce(F.upper(entry_type_name) == "DEBIT", F.lit(False))


def is_revenue_type(account_type_name: Column) -> Column:
    """Case-insensitive test; a missing type is not revenue."""
    return F.coalesce(F.upper(account_type_name) == "REVENUE", F.lit(False))


def signed_amount(
    amount: Column, entry_type_name: Column, account_type_name: Column, negate_revenue_debits: bool = False
) -> Column:
    """Credits to non-revenue accounts are negative, every other leg positive.

    By default revenue debits are positive too, so a reversal of income adds
    to revenue: the published ledger only negates credits outside revenue.
    ``negate_revenue_debits`` gives double-entry signs instead, where a debit
    to a revenue account reduces it.
    """
    negative = is_credit(entry_type_name) & ~is_revenue_type(account_type_name)
    if negate_revenue_debits:
        negative = negative | (is_debit(entry_type_name) & is_revenue_type(account_type_name))
    return F.when(negative, -amount).otherwise(amount)
