"""The daily full rebuild and the data-quality suite run on its results.

The build computes the 35 published models in dependency order with one run
timestamp.  All are written in full to their layer and read back, views too, so
every later model reads the stored rows instead of recomputing their lineage.  At
the end all of them are published at once, so that readers never see models of two
builds side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.quality import Check, run_checks, violating_rows
from ledgerloom.plans.models import PUBLISHED, Models
from ledgerloom.sources.warehouse import Warehouse


# Intermediate results read by several published models, stored once per
# build (before the first model that reads them) in a scratch layer.
SHARED = {
    "monthly_legs": "gl_monthly_periodic_snapshot",
    "asset_values": "asset_profits",
    "asset_cashflows": "asset_profits",
    "scoped_profits": "profit_consolidated_all",
    "scoped_series": "irr_total_portfolio",
}
SCRATCH_LAYER = "build_scratch"


def build_all(models: Models, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Materialize every published model and publish them together; returns the
    model name to its stored rows."""
    out: dict[str, DataFrame] = {}
    folders: dict[str, str] = {}
    for name, (layer, kind) in PUBLISHED.items():
        for shared, first_reader in SHARED.items():
            if first_reader == name:
                stored = warehouse.write_table(models.cfg.layer(SCRATCH_LAYER), shared, models[shared])
                models.override(shared, stored)
        target_layer = models.cfg.layer(layer)
        folder = folders[f"{target_layer}.{name}"] = warehouse.store(target_layer, name, models[name])
        out[name] = warehouse.spark.read.parquet(folder)
        models.override(name, out[name])
        if kind == "view":
            out[name].createOrReplaceTempView(f"{target_layer}__{name}")
    warehouse.publish(folders)
    return out


def catalog(warehouse: Warehouse, models: Models) -> DataFrame:
    """Name, columns and row count of every published model, as this warehouse's session reads them."""
    folders = warehouse.published()  # one build's, however many are published meanwhile
    parts = []
    for layer, name in ((models.cfg.layer(layer), name) for name, (layer, _) in PUBLISHED.items()):
        stored = warehouse.spark.read.parquet(folders[f"{layer}.{name}"])
        columns = F.array(*map(F.lit, stored.columns)).alias("column_names")
        counted = stored.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(f"{layer}.{name}").alias("name"), columns, "row_count"))
    return reduce(DataFrame.unionByName, parts)


# What every build writes anew: times of the run, and keys that follow the names' order.
RENEWED = ("created_date", "extraction_date", "account_id", "from_account_id", "to_account_id")


def compare_builds(previous: dict[str, DataFrame], current: dict[str, DataFrame]) -> DataFrame:
    """Per model, how many rows only one of two builds has.

    Rows match one to one on all columns but the ``RENEWED`` ones, NULLs included.
    Both builds' rows are counted together in one aggregation per model, so the many
    that are alike cancel out before anything is compared.
    """
    parts = []
    for name, rows in current.items():
        columns = [c for c in rows.columns if c not in RENEWED]
        both = previous[name].select(*columns, F.lit(0).alias("_now")).unionByName(rows.select(*columns, F.lit(1).alias("_now")))
        counts = both.groupBy(*columns).agg(F.count_if(F.col("_now") == 0).alias("_before"), F.sum("_now").alias("_after"))
        more = F.col("_after") - F.col("_before")
        totals = {"previous_rows": F.col("_before"), "current_rows": F.col("_after"), "rows_added": F.greatest(more, F.lit(0)), "rows_removed": F.greatest(-more, F.lit(0))}
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(label) for label, c in totals.items()]
        parts.append(counts.agg(*sums).select(F.lit(name).alias("model"), *totals))
    return reduce(DataFrame.unionByName, parts)


def build_report(models: Models, built: dict[str, DataFrame]) -> DataFrame:
    """One row per published model: model, layer, kind and its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"),
            F.lit(models.cfg.layer(PUBLISHED[name][0])).alias("layer"),
            F.lit(PUBLISHED[name][1]).alias("kind"),
            "row_count",
        )
        for name, df in built.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _nn(*cols: str) -> list[Check]:
    return [Check("not_null", (c,)) for c in cols]


def _series_checks(*measures: str) -> list[Check]:
    return [
        *_nn("entity_name", "first_day_of_month"),
        Check("unique_combination", ("entity_name", "first_day_of_month")),
        *[Check("non_negative", (m,)) for m in measures],
    ]


def declared_checks() -> dict[str, list[Check]]:
    """The data tests declared on the published models."""
    rate_staging = [*_nn("creation_date", "exchange_rate", "date"), Check("positive", ("exchange_rate",))]
    profit_total = [*_nn("first_day_of_month", "profit_accumulated"), Check("unique", ("first_day_of_month",))]
    checks = {
        "gbp_ecb_exchange_rates": rate_staging,
        "usd_ecb_exchange_rates": rate_staging,
        "euro_exchange_rates": [
            *_nn("date", "ratio_to_gbp", "ratio_to_dollar", "source", "extraction_date"),
            Check("positive", ("ratio_to_gbp",)),
            Check("positive", ("ratio_to_dollar",)),
            Check("unique", ("date",)),
        ],
        "journal_flows": [
            *_nn("transaction_date", "from_account_name", "to_account_name", "from_account_type_name",
                 "to_account_type_name", "amount"),
            Check("positive", ("amount",)),
        ],
        "gl_monthly_periodic_snapshot": [Check("unique_combination", ("ledger_book_name", "date", "account_id"))],
        "gl_monthly_accumulating_snapshot": [Check("unique_combination", ("ledger_book_name", "date", "account_id"))],
        "asset_values": _series_checks("value"),
        "asset_cashflows": _series_checks("inflow", "outflow"),
        "asset_profits": [*_nn("first_day_of_month", "entity_name", "profit"), Check("unique", ("entity_name",))],
        "profit_consolidated_all": profit_total,
        "profit_consolidated_funds": profit_total,
        "profit_consolidated_shares": profit_total,
        "profit_consolidated_privatepension": profit_total,
        "profit_consolidated_per_company": [
            *_nn("first_day_of_month", "company_name", "profit_accumulated"),
            Check("unique_combination", ("company_name", "first_day_of_month")),
        ],
        "profit_consolidated_per_underlying": [
            *_nn("first_day_of_month", "underlying_product_name", "profit_accumulated"),
            Check("unique_combination", ("underlying_product_name", "first_day_of_month")),
        ],
    }
    for name in ("irr_all_accounts", "irr_total_portfolio", "irr_total_funds", "irr_total_shares",
                 "irr_total_privatepension", "irr_per_company", "irr_per_underlying", "cashflows"):
        checks[name] = _series_checks("value", "inflow", "outflow")
    return checks


def quality_report(built: dict[str, DataFrame]) -> DataFrame:
    """Failing row counts of every declared test; a failing test does not
    stop the others."""
    parts = [run_checks(model, built[model], checks) for model, checks in declared_checks().items()]
    return reduce(DataFrame.unionByName, parts)


def quality_violations(built: dict[str, DataFrame]) -> DataFrame:
    """The rows behind every failing data test."""
    parts = [violating_rows(model, built[model], checks) for model, checks in declared_checks().items()]
    return reduce(DataFrame.unionByName, parts)
