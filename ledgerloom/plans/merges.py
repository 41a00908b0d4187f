"""Incremental maintenance of stored models, instead of full rebuilds.

* :class:`RateCalendarStore` keeps the daily rate calendar and the newest
  revision of every quote.  Merging new quotes recomputes the calendar only
  from the earliest day a quote changed, and rewrites only the days whose
  values change.
* :class:`SnapshotStore` keeps what each batch of journal legs moved per account
  name and month, and the native month-end balances, beside the published
  accumulating snapshot.  Merging late legs changes the affected accounts'
  months and every later month, widens the month range when needed, and
  rewrites only changed rows.
* :class:`LegStore` keeps the raw journal legs current from a feed of changes.
* :func:`merge_account_dimension` keeps surrogate keys stable across rebuilds
  of the account dimension.

Merging the same batch again changes nothing.  Each merge writes the table its
changes are found by last, so one that stopped midway can simply be repeated.
State tables are :class:`KeyedTable` stores: a merge appends changed rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_end
from ledgerloom.functions.money import to_money
from ledgerloom.operators.rows import dealt_out, dense_sequence
from ledgerloom.operators.series import month_spine, running_total
from ledgerloom.plans import fx
from ledgerloom.plans.ledger import (
    DIMENSION_COLUMNS,
    SNAPSHOT_COLUMNS,
    ledger_book_rows,
    monthly_movements_by_name,
    running_balances_by_name,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.keyed_table import FOLD_AFTER, KeyedTable

CALENDAR_COLUMNS = ["date", "ratio_to_gbp", "ratio_to_dollar", "source", "extraction_date"]


def _changed(new: DataFrame, old: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``new`` with no identical row (NULLs equal) in ``old``."""
    cond = [new[c].eqNullSafe(old[c]) for c in cols]
    return new.join(old.select(*cols), cond, "left_anti")


class RateCalendarStore:
    def __init__(self, warehouse: Warehouse, layer: str, name: str = "euro_exchange_rates"):
        self.quotes = KeyedTable(warehouse, layer, f"{name}__quotes", ("date", "_cur"))
        self.calendar = KeyedTable(warehouse, layer, name, ("date",))

    def build(self, gbp: DataFrame, usd: DataFrame, run_ts: dt.datetime) -> None:
        """Build the calendar from scratch and store it with its quotes."""
        kept = self.quotes.overwrite(fx.kept_quotes(gbp, usd))
        self.calendar.overwrite(fx.calendar_from_kept(kept, run_ts))

    def merge(self, gbp: DataFrame, usd: DataFrame, run_ts: dt.datetime) -> None:
        """Merge newly arrived quotes (new days and revisions)."""
        arrived = fx.kept_quotes(gbp, usd)
        stored = self.quotes.read()
        old = stored.join(arrived.select("date", "_cur"), ["date", "_cur"], "left_semi")
        newest = fx.newest_revision(old.unionByName(arrived), ["date", "_cur"])
        changed = self.quotes.stage(_changed(newest, old, ["date", "_cur", "exchange_rate", "creation_date"]), "changed")
        first = changed.select(F.min("date")).first()[0]
        if first is None:
            return
        kept = fx.newest_revision(stored.unionByName(changed), ["date", "_cur"])
        seed = kept.where(F.col("date") < F.lit(first)).select(F.max("date")).scalar()
        tail = kept.where(F.col("date") >= F.coalesce(seed, F.lit(first)))
        # An estimated day is dated by the run that last changed it, a quoted one by its quotes.
        quoted_at = F.when(F.col("source") == "ECB", F.col("extraction_date"))
        recomputed = fx.calendar_from_kept(tail, run_ts).where(F.col("date") >= F.lit(first)).withColumn("_at", quoted_at)
        before = self.calendar.read().where(F.col("date") >= F.lit(first)).withColumn("_at", quoted_at)
        self.calendar.replace(
            _changed(recomputed, before, ["date", "ratio_to_gbp", "ratio_to_dollar", "source", "_at"]).drop("_at")
        )
        self.quotes.replace(changed)

    def read(self) -> DataFrame:
        return self.calendar.read().select(*CALENDAR_COLUMNS)


class SnapshotStore:
    """The accumulating ledger snapshot with its native running balances."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str = "gl_monthly_accumulating_snapshot"):
        self.movements = KeyedTable(warehouse, layer, f"{name}__movements", ("account_name", "date", "batch"))
        self.balances = KeyedTable(warehouse, layer, f"{name}__balances", ("account_name", "date"))
        self.snapshot = KeyedTable(warehouse, layer, name, ("_name", "date"))

    def _publish(self, balances: DataFrame, dimension: DataFrame, rates: DataFrame, run_ts: dt.datetime) -> DataFrame:
        named = balances.withColumn("_name", F.col("account_name"))
        return ledger_book_rows(named, "balance", dimension, rates, run_ts, carry=("_name",))

    def build(self, legs: DataFrame, accounts: DataFrame, transactions: DataFrame, dimension: DataFrame,
              rates: DataFrame, run_ts: dt.datetime) -> None:
        moves = self.movements.overwrite(monthly_movements_by_name(legs).withColumn("batch", F.lit("")))
        balances = self.balances.overwrite(
            running_balances_by_name(moves.drop("batch"), accounts, transactions).drop("movement")
        )
        self.snapshot.overwrite(self._publish(balances, dimension, rates, run_ts))

    def merge(self, batch: str, legs: DataFrame, transactions: DataFrame, dimension: DataFrame, rates: DataFrame,
              run_ts: dt.datetime) -> None:
        """Merge the late legs of a batch (``legs`` enriched against all
        headers known now; ``transactions`` all headers known now).

        ``batch`` names the legs, by their range of ids for instance: a name
        merged before replaces what it moved then instead of adding to it.
        """
        stored = self.balances.read()
        self.movements.replace(monthly_movements_by_name(legs).withColumn("batch", F.lit(batch)))
        every = self.movements.read()
        lo = month_end(transactions.select(F.min("transaction_date")).scalar())
        hi = month_end(transactions.select(F.max("transaction_date")).scalar())
        old_lo = stored.select(F.min("date")).scalar()
        old_hi = stored.select(F.max("date")).scalar()

        # Affected names: their whole series over the (possibly wider) range.
        # Names are dealt out for the months that each of them stands for.
        size = stored.count()
        affected = dealt_out(every.where(F.col("batch") == batch).select("account_name"), size, "account_name").distinct()
        grid = affected.select("account_name", month_spine(lo, hi, "_m")).select(
            "account_name", month_end(F.col("_m")).alias("date")
        )
        moved = (
            every.join(affected, "account_name", "left_semi")
            .groupBy("account_name", "date")
            .agg(to_money(F.sum("movement")).alias("movement"))
        )
        recomputed = grid.join(moved, ["account_name", "date"], "left").select(
            "account_name", "date",
            to_money(running_total(F.coalesce(F.col("movement"), F.lit(0)), ["account_name"], "date")).alias("balance"),
        )

        # Other names: only months outside the old range, if it widened.
        last = Window.partitionBy("account_name").orderBy(F.col("date").desc())
        closing = (
            stored.join(affected, "account_name", "left_anti")
            .withColumn("_r", F.row_number().over(last))
            .where(F.col("_r") == 1)
            .select("account_name", F.col("balance").alias("_closing"))
        )
        widened = dealt_out(closing, size, "account_name").select("account_name", "_closing", month_spine(lo, hi, "_m")).select(
            "account_name", month_end(F.col("_m")).alias("date"), "_closing"
        ).where((F.col("date") < old_lo) | (F.col("date") > old_hi))
        extended = widened.select(
            "account_name",
            "date",
            F.when(F.col("date") > old_hi, F.col("_closing")).otherwise(F.lit(0)).cast("decimal(18,2)").alias("balance"),
        )
        # Stored balances take little room in files, so Spark would broadcast more of them than a task can hold.
        before = stored.hint("merge")
        changed = self.balances.stage(
            _changed(recomputed.unionByName(extended), before, ["account_name", "date", "balance"]), "changed"
        )
        if changed.isEmpty():
            return
        self.snapshot.replace(self._publish(changed, dimension, rates, run_ts))
        self.balances.replace(changed)

    def read(self) -> DataFrame:
        return self.snapshot.read().select(*SNAPSHOT_COLUMNS)


LEG_COLUMNS = ["leg_id", "transaction_id", "account_id", "entry_type_id", "amount"]


class LegStore:
    """Journal legs by ``leg_id``, kept current from the accounting app's changes.

    Of a leg's changes the one with the highest ``change_id`` decides, whenever it
    was delivered, so merges may come in any order and be repeated.  A merge appends
    what decides within its batch and reads nothing stored; readers settle the rest in
    one aggregation.  Deleted legs are kept as such, or an older change delivered
    later would revive them.
    """

    def __init__(self, warehouse: Warehouse, layer: str, quarantine: str, name: str = "ledger_entries"):
        self.warehouse, self.layer, self.name = warehouse, layer, name
        self.rejected = KeyedTable(warehouse, quarantine, f"{name}__changes", ("change_id", "delivered_on"))

    @staticmethod
    def _deciding(changes: DataFrame) -> DataFrame:
        # Changes that share their id differ by mistake: a delete wins, then the highest values.
        last = F.max(F.struct("change_id", "deleted", *LEG_COLUMNS[1:])).alias("_last")
        return changes.groupBy("leg_id").agg(last).select("leg_id", "_last.*")

    def create(self, changes: DataFrame) -> None:
        """Start without legs; ``changes`` only lends its columns."""
        kinds = dict(changes.dtypes)
        none = changes.limit(0).select("leg_id", "change_id", F.lit(False).alias("deleted"), *LEG_COLUMNS[1:])
        self.warehouse.store(self.layer, self.name, none)
        self.rejected.overwrite(changes.limit(0).select(*kinds))

    def merge(self, batch: DataFrame) -> None:
        """Merge changes; those that are neither insert, update nor delete go to quarantine."""
        operation = F.lower("operation")
        known = F.coalesce(operation.isin("insert", "update", "delete"), F.lit(False))
        rejected = batch.where(~known)
        if not rejected.isEmpty():
            self.rejected.replace(rejected)
        changes = self._deciding(batch.where(known).withColumn("deleted", operation == "delete"))
        self.warehouse.append_change(self.layer, self.name, changes)
        appended = self.warehouse.changes(self.layer, self.name)
        if len(appended) % FOLD_AFTER == 0 and sum(map(self.warehouse.size, appended)) >= self.warehouse.size(self.warehouse.version(self.layer, self.name)):
            self.warehouse.store(self.layer, self.name, self._stored())

    def _stored(self) -> DataFrame:
        folders = [self.warehouse.version(self.layer, self.name), *self.warehouse.changes(self.layer, self.name)]
        return self._deciding(self.warehouse.spark.read.parquet(*folders))

    def read(self) -> DataFrame:
        return self._stored().where("not deleted").select(*LEG_COLUMNS)


def natural_keys(dimension: DataFrame) -> DataFrame:
    """A key that survives renames: the source account id, or the product
    name for products without an account, plus an ordinal among rows that
    share it (an account matching several product rows)."""
    base = F.coalesce(F.col("original_account_id").cast("string"), F.concat(F.lit("product:"), F.col("account_name")))
    attrs = [c for c in DIMENSION_COLUMNS if c not in ("account_id", "created_date", "created_by")]
    ordinal = F.row_number().over(Window.partitionBy(base).orderBy(*[F.col(c).asc_nulls_first() for c in attrs]))
    return dimension.withColumn("natural_key", F.concat_ws("#", base, ordinal.cast("string")))


def merge_account_dimension(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Upsert a freshly built dimension into the stored one.

    Rows keep the surrogate key of their natural key; new rows are numbered
    after the largest key in use, in name order; rows that disappeared stay
    with ``is_current`` false, so facts keyed on them still resolve.
    """
    fresh_k = natural_keys(fresh.drop("account_id"))
    if stored is None:
        first = natural_keys(fresh).withColumn("is_current", F.lit(True))
        return first
    old = stored.select("natural_key", F.col("account_id").alias("_old_id"))
    matched = fresh_k.join(old, "natural_key", "left")
    top = stored.select(F.max("account_id")).scalar()
    new_rows = matched.where(F.col("_old_id").isNull()).drop("_old_id")
    names = ["account_name", "natural_key"]
    numbered_new = dense_sequence(new_rows, [F.col(c) for c in names], fresh_k.select(names), "_seq")
    numbered_new = numbered_new.withColumn("account_id", (F.col("_seq") + F.coalesce(top, F.lit(0))).cast("bigint")).drop("_seq")
    kept = matched.where(F.col("_old_id").isNotNull()).withColumnRenamed("_old_id", "account_id")
    gone = stored.join(fresh_k.select("natural_key"), "natural_key", "left_anti").withColumn("is_current", F.lit(False))
    cols = [*DIMENSION_COLUMNS, "natural_key"]
    current = kept.select(*cols).unionByName(numbered_new.select(*cols)).withColumn("is_current", F.lit(True))
    return current.unionByName(gone.select(*cols, "is_current"))
