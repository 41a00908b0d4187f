"""Source intake: load reports and validation of the raw sources.

The quarantine split treats exact repeats without a window over identical
rows: rows are grouped with their copy count (a partial aggregation, so a
row copied a million times collapses map-side), every check runs once per
distinct row, and the copies are expanded again only for the quarantine
output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import replicate
from ledgerloom.sources.readers import Sources


def load_report(name: str, df: DataFrame) -> DataFrame:
    """One row: source, rows, NULL cells over all columns, repeated rows."""
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells")).select(
        F.lit(name).alias("source"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_cells").cast("bigint").alias("null_cells"),
        (F.col("rows") - distinct_rows).cast("bigint").alias("repeated_rows"),
    )


@dataclass(frozen=True)
class Split:
    """Clean rows (one per distinct clean row and its first copy) and
    rejected rows with their reason, for one source."""

    source: str
    clean: DataFrame
    rejected: DataFrame


def _split(name: str, df: DataFrame, reason_of: Callable[[DataFrame], tuple[DataFrame, Column]], repeats: bool) -> Split:
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    checked, reason = reason_of(grouped)
    checked = checked.withColumn("_reason", reason)
    clean_copies = F.when(F.col("_reason").isNull(), F.lit(1) if repeats else F.col("_copies")).otherwise(F.lit(0))
    rejected_copies = F.col("_copies") - clean_copies
    rejected_reason = F.coalesce(F.col("_reason"), F.lit("repeated"))
    clean = replicate(checked.select(*cols, clean_copies.alias("_c")), F.col("_c")).drop("_c")
    rejected = replicate(
        checked.select(*cols, rejected_reason.alias("reason"), rejected_copies.alias("_c")), F.col("_c")
    ).drop("_c")
    return Split(name, clean, rejected)


def quarantine_splits(s: Sources) -> list[Split]:
    """Validate legs, valuations, rates and accounts; first failing reason wins
    and later copies of an exactly repeated row fail ``repeated``."""
    tx_ids = s.transactions.select(F.col("transaction_id").alias("_tx")).distinct()
    acct_ids = s.accounts.select(F.col("account_id").alias("_acc")).distinct()
    et_ids = s.entry_types.select(F.col("entry_type_id").alias("_et")).distinct()
    aty_ids = s.account_types.select(F.col("account_type_id").alias("_aty")).distinct()
    products = s.asset_products.select(F.col("product_name").alias("_prod")).distinct()

    def legs(g: DataFrame):
        j = (
            g.join(F.broadcast(et_ids), F.col("entry_type_id") == F.col("_et"), "left")
            .join(tx_ids, F.col("transaction_id") == F.col("_tx"), "left")
            .join(acct_ids, F.col("account_id") == F.col("_acc"), "left")
        )
        reason = (
            F.when(F.col("amount").isNull(), "missing_amount")
            .when(F.col("amount") <= 0, "non_positive_amount")
            .when(F.col("_et").isNull(), "missing_entry_type")
            .when(F.col("_tx").isNull(), "dangling_transaction")
            .when(F.col("_acc").isNull(), "dangling_account")
        )
        return j, reason

    def valuations(g: DataFrame):
        j = g.join(products, F.col("product_name") == F.col("_prod"), "left")
        reason = (
            F.when(F.col("value").isNull(), "missing_value")
            .when(F.col("value") < 0, "negative_value")
            .when(F.col("_prod").isNull(), "unknown_product")
        )
        return j, reason

    def rates(g: DataFrame):
        reason = F.when(F.col("exchange_rate").isNull(), "missing_rate").when(F.col("exchange_rate") <= 0, "non_positive_rate")
        return g, reason

    def accounts(g: DataFrame):
        parents = acct_ids.select(F.col("_acc").alias("_parent"))
        j = g.join(F.broadcast(aty_ids), F.col("account_type_id") == F.col("_aty"), "left").join(
            parents, F.col("father_account_id") == F.col("_parent"), "left"
        )
        reason = F.when(F.col("_aty").isNull(), "missing_type").when(
            F.col("father_account_id").isNotNull() & F.col("_parent").isNull(), "dangling_parent"
        )
        return j, reason

    return [
        _split("ledger_entries", s.ledger_entries, legs, repeats=True),
        _split("asset_valuations", s.asset_valuations, valuations, repeats=True),
        _split("exchange_rates", s.exchange_rates, rates, repeats=True),
        _split("accounts", s.accounts, accounts, repeats=False),
    ]


def reject_counts(rejected: dict[str, DataFrame]) -> DataFrame:
    """One row per (source, reason) with its rejected row count."""
    parts = [df.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows")).select(
        F.lit(name).alias("source"), "reason", "rejected_rows") for name, df in rejected.items()]
    return reduce(DataFrame.unionByName, parts)


SHEET_SOURCES = ("asset_products", "asset_valuations", "mm_presentation_ranges")


def import_sheets(spark, csv_paths: dict[str, str], warehouse, layer: str) -> dict[str, DataFrame]:
    """Read sheet exports with their declared schemas and store them as raw
    tables; a row that does not parse fails the import."""
    from ledgerloom.sources.sheets import read_sheet_csv

    return {name: warehouse.write_table(layer, name, read_sheet_csv(spark, path, name)) for name, path in csv_paths.items()}


def sheet_import_report(imported: dict[str, DataFrame], originals: dict[str, DataFrame]) -> DataFrame:
    """Per source: rows imported and rows paired one-to-one with equal
    original rows (equal to both counts when the round trip is exact)."""
    from ledgerloom.sources.sheets import bag_overlap

    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"),
            F.col("row_count").cast("bigint").alias("row_count"),
            bag_overlap(df, originals[name]).select("rows_matching").scalar().alias("rows_matching"),
        )
        for name, df in imported.items()
    ]
    return reduce(DataFrame.unionByName, parts)
