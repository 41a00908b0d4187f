"""The published models of one build, wired in dependency order.

:class:`Models` turns nine source DataFrames and a :class:`BuildConfig` into
every model, each built once per instance and shared by the models that read
it.  A model can be replaced by a stored table (``overrides``), which is how a
full build reads its own written tables back instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import BuildConfig
from ledgerloom.functions.calendar import month_end
from ledgerloom.plans import fx, ledger, portfolio, reports
from ledgerloom.sources.readers import Sources

# Every published model with its warehouse layer and how it is materialized.
PUBLISHED: dict[str, tuple[str, str]] = {
    "gbp_ecb_exchange_rates": ("tier2_staging", "view"),
    "usd_ecb_exchange_rates": ("tier2_staging", "view"),
    "euro_exchange_rates": ("tier3_domain", "table"),
    "journal_flows": ("tier2_staging", "view"),
    "account_dimension": ("tier3_domain", "table"),
    "flow_fact": ("tier3_domain", "table"),
    "gl_monthly_periodic_snapshot": ("tier3_domain", "table"),
    "gl_monthly_accumulating_snapshot": ("tier3_domain", "table"),
    "asset_values": ("tier2_staging", "view"),
    "asset_cashflows": ("tier2_staging", "view"),
    "asset_profits": ("tier2_staging", "view"),
    "profit_consolidated_all": ("tier2_staging", "view"),
    "profit_consolidated_funds": ("tier2_staging", "view"),
    "profit_consolidated_shares": ("tier2_staging", "view"),
    "profit_consolidated_privatepension": ("tier2_staging", "view"),
    "profit_consolidated_per_company": ("tier2_staging", "table"),
    "profit_consolidated_per_underlying": ("tier2_staging", "table"),
    "irr_all_accounts": ("tier2_staging", "view"),
    "irr_total_portfolio": ("tier2_staging", "view"),
    "irr_total_funds": ("tier2_staging", "view"),
    "irr_total_shares": ("tier2_staging", "view"),
    "irr_total_privatepension": ("tier2_staging", "view"),
    "irr_per_company": ("tier2_staging", "table"),
    "irr_per_underlying": ("tier2_staging", "table"),
    "cashflows": ("tier2_staging", "table"),
    "monthly_periodic_expenses": ("tier4_publishing", "view"),
    "monthly_periodic_revenues": ("tier4_publishing", "view"),
    "monthly_periodic_revenues_and_expenses": ("tier4_publishing", "view"),
    "monthly_periodic_asset_portfolio": ("tier4_publishing", "view"),
    "monthly_periodic_accumulating_stock_market": ("tier4_publishing", "view"),
    "monthly_values_invested_assets_portfolio": ("tier4_publishing", "view"),
    "monthly_percentage_portfolio_and_wealth": ("tier4_publishing", "view"),
    "current_company_assets_value": ("tier4_publishing", "view"),
    "imaginary_cash_accounts": ("tier4_publishing", "view"),
    "transactions_imaginary_accounts": ("tier4_publishing", "view"),
}


class Models:
    """Lazily built, memoized models of one build over one set of sources."""

    def __init__(self, sources: Sources, config: BuildConfig | None = None, overrides: dict[str, DataFrame] | None = None):
        self.src = sources
        self.cfg = config or BuildConfig()
        self._built: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            builder: Callable[[], DataFrame] = getattr(self, f"_build_{name}")
            self._built[name] = builder()
        return self._built[name]

    def override(self, name: str, df: DataFrame) -> None:
        self._built[name] = df

    # ------------------------------------------------------------ shared inputs

    def _build_enriched_legs(self) -> DataFrame:
        s = self.src
        rows = s.ledger_entries.count() + s.transactions.count()
        return ledger.enriched_legs(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types, rows)

    def _build_ledger_legs(self) -> DataFrame:
        s = self.src
        return ledger.ledger_legs(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types)

    def _build_daily_legs(self) -> DataFrame:
        """Legs added up per day, for balances."""
        s = self.src
        return ledger.summed_legs(s.ledger_entries, s.transactions, s.accounts, s.entry_types, s.account_types)

    def _monthly_legs(self, accounts: DataFrame) -> DataFrame:
        s, month = self.src, month_end(F.col("transaction_date"))
        return ledger.summed_legs(s.ledger_entries, s.transactions, accounts, s.entry_types, s.account_types, month, typed=True)

    def _build_monthly_legs(self) -> DataFrame:
        """Legs added up per month, for the ledger snapshots."""
        return self._monthly_legs(self.src.accounts)

    # ------------------------------------------------------------------- rates

    def _build_gbp_ecb_exchange_rates(self) -> DataFrame:
        return fx.gbp_ecb_exchange_rates(self.src.exchange_rates)

    def _build_usd_ecb_exchange_rates(self) -> DataFrame:
        return fx.usd_ecb_exchange_rates(self.src.exchange_rates)

    def _build_euro_exchange_rates(self) -> DataFrame:
        # One row per calendar day, read by most models: cached once rather
        # than rebuilt from the quote feed at every use.
        rates = fx.euro_exchange_rates(self["gbp_ecb_exchange_rates"], self["usd_ecb_exchange_rates"], self.cfg.run_ts)
        return rates.persist()

    # ------------------------------------------------------------------ ledger

    def _build_journal_flows(self) -> DataFrame:
        return ledger.journal_flows(self["enriched_legs"])

    def _build_account_dimension(self) -> DataFrame:
        s = self.src
        return ledger.account_dimension(s.accounts, s.account_types, s.asset_products, self.cfg.run_ts)

    def _build_flow_fact(self) -> DataFrame:
        return ledger.flow_fact(self["journal_flows"], self["account_dimension"], self["euro_exchange_rates"], self.cfg.run_ts)

    def _build_gl_monthly_periodic_snapshot(self) -> DataFrame:
        s = self.src
        return ledger.gl_monthly_periodic_snapshot(
            self["monthly_legs"], s.asset_valuations, s.asset_products, self["account_dimension"],
            self["euro_exchange_rates"], self.cfg.run_ts, self.cfg.negate_revenue_debits,
        )

    def _accumulating_snapshot(self, legs: DataFrame, accounts: DataFrame) -> DataFrame:
        return ledger.gl_monthly_accumulating_snapshot(
            legs, accounts, self.src.transactions, self["account_dimension"],
            self["euro_exchange_rates"], self.cfg.run_ts, self.cfg.negate_revenue_debits,
        )

    def _build_gl_monthly_accumulating_snapshot(self) -> DataFrame:
        return self._accumulating_snapshot(self["monthly_legs"], self.src.accounts)

    def _balances_of(self, selected: Column) -> DataFrame:
        """The accumulating snapshot for some accounts of the dimension at least.

        Where it isn't built already, the others are left out before their months are laid out.
        """
        if "gl_monthly_accumulating_snapshot" in self._built:
            return self["gl_monthly_accumulating_snapshot"]
        names = self["account_dimension"].where(selected).select(F.upper("account_name").alias("_name")).distinct()
        accounts = self.src.accounts.join(names, F.upper("account_name") == F.col("_name"), "left_semi")
        return self._accumulating_snapshot(self._monthly_legs(accounts), accounts)

    # --------------------------------------------------------------- portfolio

    def _build_asset_values(self) -> DataFrame:
        return portfolio.asset_values(self.src.asset_valuations, self.src.asset_products, self["euro_exchange_rates"])

    def _build_asset_cashflows(self) -> DataFrame:
        """Only stock-market accounts' legs are looked up in the transactions."""
        s = self.src
        stocks = s.asset_products.where(F.col("product_family") == portfolio.STOCK_MARKET)
        accounts = s.accounts.join(stocks, F.col("account_name") == F.col("product_name"), "left_semi")
        legs = ledger.enriched_legs(s.ledger_entries, s.transactions, accounts, s.entry_types, s.account_types)
        return portfolio.asset_cashflows(legs, s.asset_products, self["euro_exchange_rates"])

    def _build_asset_profits(self) -> DataFrame:
        return portfolio.asset_profits(self["asset_values"], self["asset_cashflows"])

    def _build_scoped_profits(self) -> DataFrame:
        return portfolio.scoped_profits(self["asset_profits"], self["asset_values"], self.src.asset_products)

    def _build_scoped_series(self) -> DataFrame:
        return portfolio.scoped_series(
            self["asset_values"], self["asset_cashflows"], self.src.asset_products, self["scoped_profits"], self.cfg.gap
        )

    def _profit(self, scope: str) -> DataFrame:
        p = self["scoped_profits"].where(F.col("scope") == scope)
        if scope in portfolio.KEYED_SCOPES:
            key = portfolio.KEYED_SCOPES[scope]
            return p.select("first_day_of_month", F.col("entity").alias(key), "profit_accumulated")
        return p.select("first_day_of_month", "profit_accumulated")

    def _build_profit_consolidated_all(self) -> DataFrame:
        return self._profit(portfolio.PORTFOLIO)

    def _build_profit_consolidated_funds(self) -> DataFrame:
        return self._profit("funds")

    def _build_profit_consolidated_shares(self) -> DataFrame:
        return self._profit("shares")

    def _build_profit_consolidated_privatepension(self) -> DataFrame:
        return self._profit("pension")

    def _build_profit_consolidated_per_company(self) -> DataFrame:
        return self._profit("company")

    def _build_profit_consolidated_per_underlying(self) -> DataFrame:
        return self._profit("underlying")

    def _build_irr_all_accounts(self) -> DataFrame:
        return portfolio.irr_all_accounts(
            self["asset_values"], self["asset_cashflows"], self.cfg.gap, self.cfg.excluded_asset_months
        )

    def _series(self, scope: str) -> DataFrame:
        return self["scoped_series"].where(F.col("scope") == scope).select(*portfolio.SERIES_COLUMNS)

    def _build_irr_total_portfolio(self) -> DataFrame:
        return self._series(portfolio.PORTFOLIO)

    def _build_irr_total_funds(self) -> DataFrame:
        return self._series("funds")

    def _build_irr_total_shares(self) -> DataFrame:
        return self._series("shares")

    def _build_irr_total_privatepension(self) -> DataFrame:
        return self._series("pension")

    def _build_irr_per_company(self) -> DataFrame:
        return self._series("company")

    def _build_irr_per_underlying(self) -> DataFrame:
        return self._series("underlying")

    def _build_cashflows(self) -> DataFrame:
        """Per-asset series stacked with every scope's series, read once."""
        return portfolio.stack_series([self["irr_all_accounts"], self["scoped_series"]])

    # ----------------------------------------------------------------- reports

    def _build_monthly_periodic_expenses(self) -> DataFrame:
        return reports.monthly_periodic_by_parent_type(
            self["gl_monthly_periodic_snapshot"], self["account_dimension"], "EXPENSE", self.cfg.iso_year
        )

    def _build_monthly_periodic_revenues(self) -> DataFrame:
        return reports.monthly_periodic_by_parent_type(
            self["gl_monthly_periodic_snapshot"], self["account_dimension"], "REVENUE", self.cfg.iso_year
        )

    def _build_monthly_periodic_revenues_and_expenses(self) -> DataFrame:
        return reports.monthly_periodic_revenues_and_expenses(
            self["monthly_periodic_revenues"], self["monthly_periodic_expenses"]
        )

    def _build_monthly_periodic_asset_portfolio(self) -> DataFrame:
        return reports.monthly_periodic_asset_portfolio(
            self["gl_monthly_periodic_snapshot"], self["account_dimension"], self.cfg.iso_year
        )

    def _build_monthly_periodic_accumulating_stock_market(self) -> DataFrame:
        balances = self._balances_of(F.col("account_family") == portfolio.STOCK_MARKET)
        return reports.monthly_periodic_accumulating_stock_market(balances, self["account_dimension"])

    def _build_monthly_values_invested_assets_portfolio(self) -> DataFrame:
        return reports.monthly_values_invested_assets_portfolio(
            self["monthly_periodic_accumulating_stock_market"], self["monthly_periodic_asset_portfolio"], self.cfg.gap
        )

    def _build_monthly_percentage_portfolio_and_wealth(self) -> DataFrame:
        return reports.monthly_percentage_portfolio_and_wealth(
            self["gl_monthly_periodic_snapshot"], self["account_dimension"], self.cfg.iso_year
        )

    def _build_current_company_assets_value(self) -> DataFrame:
        return reports.current_company_assets_value(
            self["gl_monthly_periodic_snapshot"], self["account_dimension"], self.src.mm_presentation_ranges
        )

    def _build_imaginary_cash_accounts(self) -> DataFrame:
        balances = self._balances_of(F.col("account_name").isin(list(self.cfg.envelope_accounts)))
        return reports.imaginary_cash_accounts(balances, self["account_dimension"], self.cfg.envelope_accounts, self.cfg.iso_year)

    def _build_transactions_imaginary_accounts(self) -> DataFrame:
        return reports.transactions_imaginary_accounts(
            self["flow_fact"], self["account_dimension"], self.cfg.envelope_flow_destinations,
            self.cfg.envelope_flow_excluded_origins,
        )
