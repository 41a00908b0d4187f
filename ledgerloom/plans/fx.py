"""Exchange-rate models: staging lists of ECB quotes and the daily rate calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import latest_per_key
from ledgerloom.operators.series import carry_forward, day_spine

ECB_SOURCE = "ECB API"


def ecb_quotes(exchange_rates: DataFrame, quote_currency: str) -> DataFrame:
    """Every euro-based ECB quote of one currency, revisions and repeats kept."""
    return exchange_rates.where(
        (F.col("base_currency") == "EUR") & (F.col("quote_currency") == quote_currency) & (F.col("source") == ECB_SOURCE)
    ).select("creation_date", "exchange_rate", "date")


def gbp_ecb_exchange_rates(exchange_rates: DataFrame) -> DataFrame:
    return ecb_quotes(exchange_rates, "GBP")


def usd_ecb_exchange_rates(exchange_rates: DataFrame) -> DataFrame:
    return ecb_quotes(exchange_rates, "USD")


def newest_revision(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest revision per key: latest creation_date, then the higher rate."""
    return latest_per_key(quotes, keys, [F.col("creation_date").desc(), F.col("exchange_rate").desc_nulls_last()])


def kept_quotes(gbp: DataFrame, usd: DataFrame) -> DataFrame:
    """The newest revision of each (date, currency) quote: columns date,
    ``_cur`` (``GBP`` or ``USD``), exchange_rate and creation_date."""
    quotes = gbp.withColumn("_cur", F.lit("GBP")).unionByName(usd.withColumn("_cur", F.lit("USD")))
    return newest_revision(quotes, ["date", "_cur"]).select("date", "_cur", "exchange_rate", "creation_date")


def euro_exchange_rates(gbp: DataFrame, usd: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Gap-free daily calendar of pounds and dollars per euro (see
    :func:`calendar_from_kept`)."""
    return calendar_from_kept(kept_quotes(gbp, usd), run_ts)


def calendar_from_kept(kept: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Gap-free daily calendar of pounds and dollars per euro.

    Quoted days carry that day's newest revision of each currency (source
    ``ECB``); every other day, up to a year past the last quote, copies the
    pair of the latest earlier quoted day (source ``Estimation``).  The
    calendar has one row per day, so its single ordered window is bounded by
    the number of days, not by the data volume.
    """
    is_gbp, is_usd = F.col("_cur") == "GBP", F.col("_cur") == "USD"
    quoted = kept.groupBy("date").agg(
        F.max(F.when(is_gbp, F.col("exchange_rate"))).alias("gbp"),
        F.max(F.when(is_usd, F.col("exchange_rate"))).alias("usd"),
        F.max(F.when(is_gbp, F.col("creation_date"))).alias("gbp_created"),
        F.max(F.when(is_usd, F.col("creation_date"))).alias("usd_created"),
    )
    days = quoted.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).select(
        day_spine(F.col("_lo"), F.add_months(F.col("_hi"), 12), "date")
    )
    cal = days.join(quoted.withColumn("_quoted", F.lit(True)), "date", "left")
    cal = carry_forward(
        cal,
        "date",
        F.struct(F.col("gbp").alias("gbp"), F.col("usd").alias("usd")),
        F.col("_quoted").isNotNull(),
        "_pair",
    )
    quoted_day = F.col("_quoted").isNotNull()
    return cal.select(
        "date",
        F.col("_pair.gbp").alias("ratio_to_gbp"),
        F.col("_pair.usd").alias("ratio_to_dollar"),
        F.when(quoted_day, F.lit("ECB")).otherwise(F.lit("Estimation")).alias("source"),
        F.when(
            quoted_day,
            F.when(F.col("gbp_created").isNotNull() & F.col("usd_created").isNotNull(), F.least("gbp_created", "usd_created")),
        )
        .otherwise(F.lit(run_ts).cast("timestamp"))
        .alias("extraction_date"),
    )


def rate_revision_audit(exchange_rates: DataFrame) -> DataFrame:
    """How often and how far each quoted day's ECB rate changed after first publication.

    One row per (date, quote currency) with more than one feed row.  First and
    final rates are picked with ``min_by``/``max_by`` over a composite ordering
    key, so the whole audit is one partially-aggregated ``groupBy``.
    """
    ecb = exchange_rates.where((F.col("base_currency") == "EUR") & (F.col("source") == ECB_SOURCE))
    # Ordering keys: (creation_date, rate) with a NULL rate lowest.  For the
    # first rate the lowest rate wins ties, for the final rate the highest.
    order = F.struct(F.col("creation_date"), F.struct(F.col("exchange_rate").isNotNull(), F.col("exchange_rate")))
    agg = (
        ecb.groupBy("date", "quote_currency")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("exchange_rate").alias("distinct_rates"),
            F.min_by("exchange_rate", order).alias("first_rate"),
            F.max_by("exchange_rate", order).alias("final_rate"),
            F.min("creation_date").alias("first_created"),
            F.max("creation_date").alias("last_created"),
        )
        .where(F.col("rows") > 1)
    )
    return agg.select(
        "date",
        "quote_currency",
        "rows",
        "distinct_rates",
        "first_rate",
        "final_rate",
        "first_created",
        "last_created",
        (F.col("final_rate") - F.col("first_rate")).cast("decimal(13,6)").alias("change"),
    )
