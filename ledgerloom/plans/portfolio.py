"""Investment models: asset values and cash flows, realized profit and the
monthly value/inflow/outflow series that feed a rate-of-return calculation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import GapPatch
from ledgerloom.functions.calendar import month_start, next_month_start
from ledgerloom.functions.ledger import is_credit, is_revenue_type
from ledgerloom.functions.money import round_cents, to_money
from ledgerloom.operators.series import gap_rows, month_spine, running_total

STOCK_MARKET = "Stock Market"
SERIES_COLUMNS = ["entity_name", "first_day_of_month", "value", "inflow", "outflow"]


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def _rates(rates: DataFrame) -> DataFrame:
    return F.broadcast(rates.select(F.col("date").alias("_rate_date"), F.col("ratio_to_gbp").alias("_r")))


def asset_values(asset_valuations: DataFrame, asset_products: DataFrame, rates: DataFrame) -> DataFrame:
    """Valuations of stock-market products at their month start, euro products
    converted to pounds at the month-start rate.  No deduplication."""
    prod = asset_products.where(F.col("product_family") == STOCK_MARKET).select(
        F.col("product_name").alias("_pname"), F.col("product_currency").alias("_cur")
    )
    v = asset_valuations.join(prod, F.col("product_name") == F.col("_pname")).withColumn(
        "first_day_of_month", month_start(F.col("date"))
    )
    v = v.join(_rates(rates), F.col("first_day_of_month") == F.col("_rate_date"), "left")
    value = F.when(F.col("_cur") == "Euro", round_cents(F.col("value") * F.col("_r"))).otherwise(F.col("value"))
    return v.select(F.col("product_name").alias("entity_name"), "first_day_of_month", value.alias("value"))


def asset_cashflows(legs: DataFrame, asset_products: DataFrame, rates: DataFrame) -> DataFrame:
    """Money paid into and taken out of each stock-market account per month.

    Flows are dated the first day of the following month, so they line up with
    the next month-start valuation.  Euro legs are converted one by one at the
    transaction date's rate.
    """
    prod = asset_products.where(F.col("product_family") == STOCK_MARKET).select(
        F.col("product_name").alias("_pname"), F.col("product_currency").alias("_cur")
    )
    j = legs.join(prod, F.col("account_name") == F.col("_pname")).join(
        _rates(rates), F.col("transaction_date") == F.col("_rate_date"), "left"
    )
    value = F.when(F.col("_cur") == "Euro", round_cents(F.col("amount") * F.col("_r"))).otherwise(F.col("amount"))
    outgoing = is_credit(F.col("entry_type_name")) & ~is_revenue_type(F.col("account_type_name"))
    return j.groupBy(
        F.col("account_name").alias("entity_name"), next_month_start(F.col("transaction_date")).alias("first_day_of_month")
    ).agg(
        to_money(F.sum(F.when(outgoing, _zero()).otherwise(value))).alias("inflow"),
        to_money(F.sum(F.when(outgoing, value).otherwise(_zero()))).alias("outflow"),
    )


def asset_profits(values: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Lifetime profit (outflow minus inflow) of each asset whose last
    valuation month is before the latest valuation month overall."""
    latest = values.select(F.max("first_day_of_month")).scalar()
    last_month = values.groupBy("entity_name").agg(F.max("first_day_of_month").alias("first_day_of_month"))
    ended = last_month.where(F.col("first_day_of_month") < latest)
    profit = cashflows.groupBy("entity_name").agg(to_money(F.sum(F.col("outflow") - F.col("inflow"))).alias("profit"))
    return ended.join(profit, "entity_name").select("first_day_of_month", "entity_name", "profit")


def irr_all_accounts(
    values: DataFrame, cashflows: DataFrame, gap: GapPatch | None, excluded: Sequence[tuple] = ()
) -> DataFrame:
    """Per-asset monthly value with that month's flows; gap months replaced by
    the anchor month's value."""
    rows = values
    if gap is not None:
        gap_months = gap.months()
        rows = values.where(~F.col("first_day_of_month").isin(gap_months)).unionByName(
            gap_rows(values, "first_day_of_month", gap.anchor, gap_months)
        )
    for entity, month in excluded:
        rows = rows.where(~((F.col("entity_name") == entity) & (F.col("first_day_of_month") == F.lit(month))))
    j = rows.join(cashflows, ["entity_name", "first_day_of_month"], "left")
    return j.select(
        "first_day_of_month",
        "entity_name",
        "value",
        F.coalesce(F.col("inflow"), _zero()).alias("inflow"),
        F.coalesce(F.col("outflow"), _zero()).alias("outflow"),
    )


def stack_series(series: Sequence[DataFrame]) -> DataFrame:
    """Bag union of series, each projected onto the common columns."""
    return reduce(DataFrame.unionByName, [s.select(*SERIES_COLUMNS) for s in series])



# ------------------------------------------------------ all scopes in one pass

PORTFOLIO = "portfolio"
GLOBAL_SCOPES = {
    PORTFOLIO: "Total Portfolio",
    "funds": "Total Investment Funds",
    "shares": "Total Shares",
    "pension": "Total Pension Plan",
}
KEYED_SCOPES = {"company": "company_name", "underlying": "underlying_product_name"}


def scope_members(products: DataFrame) -> DataFrame:
    """Every (product_name, scope, entity) membership of each product row.

    A product row belongs to the portfolio, to the funds, shares or pension
    totals when its category or flag says so, to its company (a NULL company
    included) and to its underlying product when it has one.  Exploding the
    memberships lets every scope be aggregated in one ``groupBy``.
    """
    member = lambda scope, entity: F.struct(F.lit(scope).alias("scope"), entity.cast("string").alias("entity"))
    memberships = F.array(
        member(PORTFOLIO, F.lit(GLOBAL_SCOPES[PORTFOLIO])),
        F.when(F.col("product_category") == "Investment Fund", member("funds", F.lit(GLOBAL_SCOPES["funds"]))),
        F.when(F.col("product_category") == "Shares", member("shares", F.lit(GLOBAL_SCOPES["shares"]))),
        F.when(F.col("pension_plan"), member("pension", F.lit(GLOBAL_SCOPES["pension"]))),
        member("company", F.col("company_name")),
        F.when(F.col("underlying_product_name").isNotNull(), member("underlying", F.col("underlying_product_name"))),
    )
    return products.select(
        F.col("product_name").alias("_pname"), F.explode(F.filter(memberships, lambda m: m.isNotNull())).alias("_m")
    ).select("_pname", F.col("_m.scope").alias("scope"), F.col("_m.entity").alias("entity"))


def _scoped(df: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of an asset-level frame, once per scope membership of their name;
    the portfolio total takes every row once, matched to a product or not."""
    whole = df.withColumn("scope", F.lit(PORTFOLIO)).withColumn("entity", F.lit(GLOBAL_SCOPES[PORTFOLIO]))
    matched = df.join(members.where(F.col("scope") != PORTFOLIO), F.col("entity_name") == F.col("_pname")).drop("_pname")
    return whole.unionByName(matched)


def scoped_profits(profits: DataFrame, values: DataFrame, products: DataFrame) -> DataFrame:
    """Cumulative realized profit of every scope and entity per month.

    Global scopes run over the whole valuation span, keyed scopes over each
    entity's own span of matched valuations.  Each profit counts once per
    matching product row.
    """
    members = scope_members(products)
    monthly = (
        profits.join(members, F.col("entity_name") == F.col("_pname"))
        .groupBy("scope", "entity", "first_day_of_month")
        .agg(to_money(F.sum("profit")).alias("_p"))
    )
    bounds = values.agg(F.min("first_day_of_month").alias("_lo"), F.max("first_day_of_month").alias("_hi"))
    labels = F.array(*[F.struct(F.lit(s).alias("scope"), F.lit(e).alias("entity")) for s, e in GLOBAL_SCOPES.items()])
    global_spans = bounds.select(F.explode(labels).alias("_s"), "_lo", "_hi").select("_s.scope", "_s.entity", "_lo", "_hi")
    keyed_spans = (
        values.join(members.where(F.col("scope").isin(list(KEYED_SCOPES))), F.col("entity_name") == F.col("_pname"))
        .where(F.col("entity").isNotNull())
        .groupBy("scope", "entity")
        .agg(F.min("first_day_of_month").alias("_lo"), F.max("first_day_of_month").alias("_hi"))
    )
    spine = global_spans.unionByName(keyed_spans).select(
        "scope", "entity", month_spine(F.col("_lo"), F.col("_hi"), "first_day_of_month")
    )
    dense = spine.join(monthly, ["scope", "entity", "first_day_of_month"], "left").withColumn(
        "_p", F.coalesce(F.col("_p"), _zero())
    )
    return dense.select(
        "scope",
        "entity",
        "first_day_of_month",
        to_money(running_total(F.col("_p"), ["scope", "entity"], "first_day_of_month")).alias("profit_accumulated"),
    )


def scoped_series(
    values: DataFrame, cashflows: DataFrame, products: DataFrame, profit: DataFrame, gap: GapPatch | None
) -> DataFrame:
    """Monthly value (plus cumulative realized profit) and flows of every
    total, company and underlying product, in one aggregation per input.

    Gap months are appended with the anchor month's sum.  Flows and profit
    join on (scope, entity, month) with ``=``, so a NULL company reads 0.
    """
    members = scope_members(products)
    sums = (
        _scoped(values, members)
        .groupBy("scope", "entity", "first_day_of_month")
        .agg(to_money(F.sum("value")).alias("_v"))
    )
    rows = sums if gap is None else sums.unionByName(gap_rows(sums, "first_day_of_month", gap.anchor, gap.months()))
    flows = (
        _scoped(cashflows, members)
        .groupBy("scope", "entity", "first_day_of_month")
        .agg(to_money(F.sum("inflow")).alias("_in"), to_money(F.sum("outflow")).alias("_out"))
    )
    keys = ["scope", "entity", "first_day_of_month"]

    def on(other: DataFrame, prefix: str) -> DataFrame:
        return other.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys], *[c for c in other.columns if c not in keys])

    prof = on(profit, "_p_")
    fl = on(flows, "_f_")
    j = rows.join(prof, [rows[k] == prof[f"_p_{k}"] for k in keys], "left").join(
        fl, [rows[k] == fl[f"_f_{k}"] for k in keys], "left"
    )
    return j.select(
        F.col("scope"),
        F.col("entity").alias("entity_name"),
        F.col("first_day_of_month"),
        to_money(F.col("_v") + F.coalesce(F.col("profit_accumulated"), _zero())).alias("value"),
        F.coalesce(F.col("_in"), _zero()).alias("inflow"),
        F.coalesce(F.col("_out"), _zero()).alias("outflow"),
    )
