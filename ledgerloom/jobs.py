"""One entry point per query: ``job(spark, source_dir) -> DataFrame``.

Each job reads the raw sources under ``source_dir`` with their declared
schemas and returns the query's result as a lazy DataFrame.  Jobs that store
state (merges, streams, builds) write under the session's warehouse folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import BuildConfig
from ledgerloom.operators.hierarchy import account_paths
from ledgerloom.operators.rows import nearest_rank
from ledgerloom.plans import (
    anomalies,
    approx,
    audits,
    build,
    categorize,
    forecasting,
    fx,
    hierarchy,
    intake,
    ledger,
    merges,
    portfolio,
    reports,
    returns,
    reviews,
    valuations,
)
from ledgerloom.plans.models import PUBLISHED, Models
from ledgerloom.sources.readers import Sources, conform, source_path
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import ledger_streams


def models(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> Models:
    return Models(Sources.read(spark, source_dir), config)


def _model(name: str):
    layer, kind = PUBLISHED[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        m = models(spark, source_dir)
        return Warehouse.of(spark).write_table(m.cfg.layer(layer), name, m[name]) if kind == "table" else m[name]

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"The ``{name}`` model over the sources in ``source_dir``" + (f", stored in {layer}." if kind == "table" else ".")
    return job


gbp_ecb_exchange_rates = _model("gbp_ecb_exchange_rates")
usd_ecb_exchange_rates = _model("usd_ecb_exchange_rates")
euro_exchange_rates = _model("euro_exchange_rates")
journal_flows = _model("journal_flows")
account_dimension = _model("account_dimension")
flow_fact = _model("flow_fact")
gl_monthly_periodic_snapshot = _model("gl_monthly_periodic_snapshot")
gl_monthly_accumulating_snapshot = _model("gl_monthly_accumulating_snapshot")
asset_values = _model("asset_values")
asset_cashflows = _model("asset_cashflows")
asset_profits = _model("asset_profits")
profit_consolidated_all = _model("profit_consolidated_all")
profit_consolidated_funds = _model("profit_consolidated_funds")
profit_consolidated_shares = _model("profit_consolidated_shares")
profit_consolidated_privatepension = _model("profit_consolidated_privatepension")
profit_consolidated_per_company = _model("profit_consolidated_per_company")
profit_consolidated_per_underlying = _model("profit_consolidated_per_underlying")
irr_all_accounts = _model("irr_all_accounts")
irr_total_portfolio = _model("irr_total_portfolio")
irr_total_funds = _model("irr_total_funds")
irr_total_shares = _model("irr_total_shares")
irr_total_privatepension = _model("irr_total_privatepension")
irr_per_company = _model("irr_per_company")
irr_per_underlying = _model("irr_per_underlying")
cashflows = _model("cashflows")
monthly_periodic_expenses = _model("monthly_periodic_expenses")
monthly_periodic_revenues = _model("monthly_periodic_revenues")
monthly_periodic_revenues_and_expenses = _model("monthly_periodic_revenues_and_expenses")
monthly_periodic_asset_portfolio = _model("monthly_periodic_asset_portfolio")
monthly_periodic_accumulating_stock_market = _model("monthly_periodic_accumulating_stock_market")
monthly_values_invested_assets_portfolio = _model("monthly_values_invested_assets_portfolio")
monthly_percentage_portfolio_and_wealth = _model("monthly_percentage_portfolio_and_wealth")
current_company_assets_value = _model("current_company_assets_value")
imaginary_cash_accounts = _model("imaginary_cash_accounts")
transactions_imaginary_accounts = _model("transactions_imaginary_accounts")


# ------------------------------------------------------------ report analyses


def yearly_expenses_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-year spending per expense category in pounds and euros."""
    return reports.yearly_expenses_by_category(models(spark, source_dir)["monthly_periodic_expenses"])


def top_expense_accounts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest expense rows of each month in pounds."""
    return reports.top_expense_accounts_monthly(models(spark, source_dir)["monthly_periodic_expenses"])


def rolling_year_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month spending per expense category at each month end."""
    return reports.rolling_year_expenses(models(spark, source_dir)["monthly_periodic_expenses"])


def savings_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net savings and savings rate."""
    return reports.savings_rate_monthly(models(spark, source_dir)["monthly_periodic_revenues_and_expenses"])


def wealth_by_family_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly valuation totals per product family."""
    return reports.wealth_by_family_monthly(models(spark, source_dir)["monthly_periodic_asset_portfolio"])


def currency_exposure_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly stock-market holdings per currency and their share."""
    return reports.currency_exposure_monthly(models(spark, source_dir)["monthly_periodic_asset_portfolio"])


def asset_monthly_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly investment gain of each asset net of flows."""
    m = models(spark, source_dir)
    return reports.asset_monthly_gain(m["asset_values"], m["asset_cashflows"])


# -------------------------------------------------------- ledger analyses, audits

TRIAL_BALANCE_CUTOFF = dt.date(2024, 6, 30)


def trial_balance_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = TRIAL_BALANCE_CUTOFF) -> DataFrame:
    """Trial balance at a cut-off date."""
    m = models(spark, source_dir)
    return audits.trial_balance_as_of(m["daily_legs"], m.src.accounts, m.src.account_types, as_of)


def daily_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running balance of every account on each day it moves."""
    return audits.daily_account_balances(models(spark, source_dir)["daily_legs"])


def account_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity profile of every account."""
    s = Sources.read(spark, source_dir)
    return audits.account_activity_summary(s.ledger_entries, s.transactions, s.accounts, s.entry_types)


def monthly_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals of money moved between each pair of accounts."""
    return audits.monthly_flow_matrix(models(spark, source_dir)["journal_flows"])


def unbalanced_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose debits and credits do not balance."""
    s = Sources.read(spark, source_dir)
    return audits.unbalanced_transactions(s.ledger_entries, s.transactions, s.entry_types)


def orphan_ledger_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legs the ledger models drop, with the reason; stored as a quarantine table."""
    s = Sources.read(spark, source_dir)
    orphans = audits.orphan_ledger_entries(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types)
    return Warehouse.of(spark).write_table("quarantine", "orphan_ledger_entries", orphans)


def account_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose names collide once upper-cased."""
    return audits.account_name_collisions(Sources.read(spark, source_dir).accounts)


def unmatched_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuation names matching no product, with their likely product."""
    s = Sources.read(spark, source_dir)
    return audits.unmatched_valuations(s.asset_valuations, s.asset_products)


def valuation_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-months with more than one valuation."""
    return audits.valuation_conflicts(Sources.read(spark, source_dir).asset_valuations)


def rate_revision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how far each quoted day's ECB rate was revised."""
    return fx.rate_revision_audit(Sources.read(spark, source_dir).exchange_rates)


# ------------------------------------------------------------------ hierarchy


def account_hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full ancestry of every account: root, depth and name path."""
    return hierarchy.account_hierarchy_paths(Sources.read(spark, source_dir).accounts)


def hierarchy_rollup_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly movement of every account rolled up through the hierarchy."""
    m = models(spark, source_dir)
    return hierarchy.hierarchy_rollup_balances(m["daily_legs"], account_paths(m.src.accounts))


# ---------------------------------------------------------- approximate queries


def approx_active_accounts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of active accounts and transactions per month."""
    s = Sources.read(spark, source_dir)
    return approx.approx_active_accounts_monthly(s.ledger_entries, s.transactions)


def approx_expense_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile purchase size per expense account and year."""
    s = Sources.read(spark, source_dir)
    return approx.approx_expense_quantiles(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types)


def approx_frequent_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequent transaction descriptions (recurring payees, standing orders)."""
    return approx.frequent_descriptions(Sources.read(spark, source_dir).transactions)


# ------------------------------------------------------- intake, build, quality


def source_load(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> DataFrame:
    """Load the nine sources with declared schemas into the raw layer and
    report rows, NULL cells and repeated rows of each."""
    cfg = config or BuildConfig()
    wh = Warehouse.of(spark)
    parts = [intake.load_report(name, wh.write_table(cfg.layer("raw"), name, df))
             for name, df in Sources.read(spark, source_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def source_quarantine(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> DataFrame:
    """Split legs, valuations, rates and accounts into clean and quarantined
    rows (both stored) and count the rejects per reason."""
    cfg = config or BuildConfig()
    wh = Warehouse.of(spark)
    rejected = {}
    for split in intake.quarantine_splits(Sources.read(spark, source_dir)):
        wh.write_table(cfg.layer("clean"), split.source, split.clean)
        rejected[split.source] = wh.write_table(cfg.layer("quarantine"), split.source, split.rejected)
    return intake.reject_counts(rejected)


def daily_build(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> DataFrame:
    """Rebuild all published models in dependency order; report their row counts."""
    m = models(spark, source_dir, config)
    built = build.build_all(m, Warehouse.of(spark))
    return build.build_report(m, built)


def published_catalog(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> DataFrame:
    """Build and publish all models, then list them as a session of its own finds them."""
    m = models(spark, source_dir, config)
    build.build_all(m, Warehouse.of(spark))
    return build.catalog(Warehouse.of(spark.newSession(), Warehouse.of(spark).root), m)


def quality_suite(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> DataFrame:
    """Rebuild the models, then run every declared data test on them."""
    m = models(spark, source_dir, config)
    return build.quality_report(build.build_all(m, Warehouse.of(spark)))


def quality_violations(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> DataFrame:
    """Rebuild the models, then return the rows behind every failing data test."""
    m = models(spark, source_dir, config)
    return build.quality_violations(build.build_all(m, Warehouse.of(spark)))


def build_comparison(spark: SparkSession, source_dir: str, config: BuildConfig | None = None) -> DataFrame:
    """Rebuild everything on the charts of accounts of the last two days and of today,
    keep the last two builds and count the rows in which they differ, per model."""
    warehouse, builds = Warehouse.of(spark), []
    for chart in ("accounts_day1", "accounts_day2", "accounts"):
        accounts = conform(spark.read.parquet(source_path(source_dir, chart)), "accounts")
        m = Models(Sources.read(spark, source_dir).replace(accounts=accounts), config)
        builds = [*builds[-1:], build.build_all(m, warehouse)]
    warehouse.drop_superseded(keep=2)
    return build.compare_builds(*builds)


BACKLOG_DAYS = 31


def ledger_entries_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The journal legs after merging the accounting app's changes in order of delivery.

    The feed grows by a day at a time.  Days that have waited are merged together,
    ``BACKLOG_DAYS`` at most.
    """
    feed, cfg = spark.read.parquet(source_path(source_dir, "ledger_changes")), BuildConfig()
    legs = merges.LegStore(Warehouse.of(spark), cfg.layer("merged_raw"), cfg.layer("quarantine"))
    legs.create(feed)
    day, last = feed.agg(F.min("delivered_on"), F.max("delivered_on")).first()
    while day and day <= last:
        after = day + dt.timedelta(days=BACKLOG_DAYS)
        legs.merge(feed.where((F.col("delivered_on") >= F.lit(day)) & (F.col("delivered_on") < F.lit(after))))
        day = after
    return legs.read()


def account_dimension_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account dimension after merging the charts of accounts of the last two
    days and today's, one by one; accounts keep their key, removed ones stay."""
    s, cfg, stored = Sources.read(spark, source_dir), BuildConfig(), None
    for chart in ("accounts_day1", "accounts_day2", "accounts"):
        accounts = conform(spark.read.parquet(source_path(source_dir, chart)), "accounts")
        fresh = ledger.account_dimension(accounts, s.account_types, s.asset_products, cfg.run_ts)
        merged = merges.merge_account_dimension(stored, fresh)
        stored = Warehouse.of(spark).write_table(cfg.layer("merged_tier3_domain"), "account_dimension", merged)
    return stored


# -------------------------------------------------------------------- reviews


def budget_envelope_flows_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money moved into and out of each budget envelope per month, beside its balance."""
    m = models(spark, source_dir)
    return reviews.budget_envelope_flows_monthly(
        m["journal_flows"], m["enriched_legs"], m.src.accounts, m.src.transactions, m.cfg.envelope_accounts
    )


def restated_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed months that the newest tenth of the transaction ids changed."""
    m = models(spark, source_dir)
    last_id = nearest_rank(m.src.transactions, "transaction_id", 90)
    return reviews.restated_balances(m["ledger_legs"], m.src.transactions, last_id or 0)


def valuation_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank and debt valuations beside the ledger's balance before that day."""
    m = models(spark, source_dir)
    return reviews.valuation_ledger_reconciliation(
        m.src.asset_valuations, m.src.asset_products, m["ledger_legs"], m.src.accounts, m["euro_exchange_rates"]
    )


def portfolio_return_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth of one pound per asset, company and underlying and in the whole portfolio."""
    return reviews.portfolio_return_index(asset_monthly_gain(spark, source_dir), Sources.read(spark, source_dir).asset_products)


def recurring_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular monthly payments, and whether they still run."""
    s = Sources.read(spark, source_dir)
    return reviews.recurring_payments(s.ledger_entries, s.transactions, s.entry_types)


def payee_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spending per payee, however the bank worded its memos."""
    s = Sources.read(spark, source_dir)
    return reviews.payee_spending(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types)


# ------------------------------------------------------------------ streaming


def stream_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's balance, kept current as journal legs stream in."""
    spec = ledger_streams.stream_spec(spark, source_dir, "ledger_entries", "account_balances")
    return ledger_streams.run_account_balances(spark, spec, Sources.read(spark, source_dir))


def stream_ledger_monthly_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's monthly signed movement, kept current as legs stream in."""
    spec = ledger_streams.stream_spec(spark, source_dir, "ledger_entries", "ledger_monthly_movements")
    return ledger_streams.run_ledger_monthly_movements(spark, spec, Sources.read(spark, source_dir))


def stream_latest_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current ECB rate per quoted day and currency as quotes stream in."""
    spec = ledger_streams.stream_spec(spark, source_dir, "exchange_rates", "latest_rates")
    return ledger_streams.run_latest_rates(spark, spec)


def stream_unbalanced_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for transactions whose streamed legs do not balance."""
    spec = ledger_streams.stream_spec(spark, source_dir, "ledger_entries", "unbalanced_alerts")
    return ledger_streams.run_unbalanced_alerts(spark, spec, Sources.read(spark, source_dir))


def stream_journal_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """From-to flows derived continuously as journal legs stream in."""
    spec = ledger_streams.stream_spec(spark, source_dir, "ledger_entries", "journal_flows")
    return ledger_streams.run_journal_flows(spark, spec, Sources.read(spark, source_dir))


# ---------------------------------------------------------------- analytics


def estimated_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every asset's value in each month, also where nobody valued it."""
    m = _one_row_per_product(spark, source_dir)
    return valuations.estimated_valuations(m["asset_values"], m["asset_cashflows"])


def portfolio_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the portfolio, each company and each underlying may be worth in the coming years."""
    m = _one_row_per_product(spark, source_dir)
    estimates = valuations.estimated_valuations(m["asset_values"], m["asset_cashflows"])
    return valuations.portfolio_projection(portfolio_return_index(spark, source_dir), estimates, m["asset_cashflows"], m.src.asset_products)


def _one_row_per_product(spark: SparkSession, source_dir: str) -> Models:
    """The models over a product sheet without the rows that were entered twice."""
    sources = Sources.read(spark, source_dir)
    return Models(sources.replace(asset_products=sources.asset_products.distinct()))


def irr_per_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualized internal rate of return of every investment series."""
    m = models(spark, source_dir)
    per_asset = m["irr_all_accounts"].withColumn("scope", F.lit("asset"))
    # Realized profit is in the flows already, so the values here are without it.
    no_profit = m["scoped_profits"].where(F.lit(False))
    scoped = portfolio.scoped_series(m["asset_values"], m["asset_cashflows"], m.src.asset_products, no_profit, m.cfg.gap)
    return returns.irr_per_entity(per_asset.unionByName(scoped))


def valuation_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's valuation of each asset, with backtest errors."""
    return forecasting.valuation_forecast(estimated_valuations(spark, source_dir).where("not estimated"))


def spending_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases far above their account's spending of the past year."""
    s = Sources.read(spark, source_dir)
    return anomalies.spending_anomalies(
        anomalies.purchases(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types)
    )


def transaction_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense category of held-out purchases, predicted from description and amount."""
    s = Sources.read(spark, source_dir)
    return categorize.transaction_category_model(s.ledger_entries, s.transactions, s.accounts, s.entry_types)
