"""ledgerloom: double-entry ledger and portfolio analytics on Apache Spark.

Every model is a function from DataFrames to a DataFrame, built from Spark's
built-in expressions so that Catalyst can prune, push down and plan it.  The
entry points per model live in :mod:`ledgerloom.jobs`; the reusable pieces are
in :mod:`ledgerloom.operators` and :mod:`ledgerloom.functions`.
"""

from ledgerloom.config import BuildConfig, GapPatch

__all__ = ["BuildConfig", "GapPatch"]
