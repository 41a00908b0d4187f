"""Money arithmetic as Spark column expressions.

Amounts are ``decimal(18,2)`` and rates ``decimal(12,6)``.  A product of the
two is exact in ``decimal(31,8)``; Spark's quotient carries 15 fractional
digits, which is enough to round to cents exactly: a quotient that is not on a
half-cent boundary is at least ``0.01 / (2 * 10**12)`` away from one, far more
than the error at the 15th digit.  ``round`` on decimals rounds half away from
zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import MONEY


def to_money(c: Column) -> Column:
    """Cast a (wider) decimal back to ``decimal(18,2)``, e.g. after ``sum``."""
    return c.cast(MONEY)


def round_cents(c: Column) -> Column:
    """Round half away from zero to cents, as ``decimal(18,2)``."""
    return F.round(c, 2).cast(MONEY)


def usable_rate(rate: Column) -> Column:
    """The rate, or NULL when it is NULL or zero (no conversion possible)."""
    return F.when(rate != 0, rate)


def times_rate(amount: Column, rate: Column) -> Column:
    return round_cents(to_money(amount) * usable_rate(rate))


def over_rate(amount: Column, rate: Column) -> Column:
    return round_cents(to_money(amount) / usable_rate(rate))


def two_currencies(amount: Column, rate: Column, in_pounds: Column, in_euros: Column) -> tuple[Column, Column]:
    """State ``amount`` in pounds and euros given pounds per euro ``rate``.

    ``in_pounds`` / ``in_euros`` say whether the amount is already in that
    currency; otherwise it is converted (``x rate`` to pounds, ``/ rate`` to
    euros) and rounded to cents.  A NULL predicate counts as false.
    """
    amount = to_money(amount)
    pounds = F.when(F.coalesce(in_pounds, F.lit(False)), round_cents(amount)).otherwise(times_rate(amount, rate))
    euros = F.when(F.coalesce(in_euros, F.lit(False)), round_cents(amount)).otherwise(over_rate(amount, rate))
    return pounds, euros


def safe_fraction(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a NULL or zero divisor."""
    return F.try_divide(numerator.cast("double"), F.when(denominator != 0, denominator).cast("double"))
