"""Next-month valuation forecasts of each asset, with a rolling backtest.

Monthly valuations move by several percent either way, so little of the next change
can be known but its mean: what the holding gains and what is usually paid in.  One
asset's own months say little about it.  The forecast therefore takes the mean
relative change of all assets' earlier months and moves it towards the asset's own as
that gathers history.  Each past month is forecast by the same rule from the months
before it, beside a forecast of no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHERS_WEIGH = 240  # months of its own after which an asset's mean counts as much as everyone's
LARGEST_CHANGE = 0.2  # of a month's log value that the means count; what is above is a payment


def valuation_forecast(values: DataFrame) -> DataFrame:
    """Per asset: last value, forecast for the month after and backtest errors.

    ``values`` has one row per valued month: entity_name, first_day_of_month, value.
    Every month that follows a valued one is scored, the first ones included.  An asset
    that was last worth nothing stays so.
    """
    month = F.year("first_day_of_month") * 12 + F.month("first_day_of_month")
    by_asset = Window.partitionBy("entity_name").orderBy("_m")
    rows = values.select("entity_name", "first_day_of_month", F.col("value").cast("double").alias("value"), month.alias("_m"))
    rows = rows.withColumn("_before", F.when(F.lag("_m").over(by_asset) == F.col("_m") - 1, F.lag("value").over(by_asset)))
    change = F.when((F.col("value") > 0) & (F.col("_before") > 0), F.log(F.col("value") / F.col("_before")))
    limited = F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), "_log"))
    rows = rows.withColumn("_log", change).withColumn("_change", F.when(F.col("_log").isNotNull(), limited))

    # One row per calendar month: the mean change of everyone's months up to it.
    all_so_far = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    months = rows.groupBy("_m").agg(F.sum("_change").alias("_sum"), F.count("_change").alias("_n"))
    mean = F.try_divide(F.sum("_sum").over(all_so_far), F.sum("_n").over(all_so_far))
    everyone = months.select("_m", F.coalesce(mean, F.lit(0.0)).alias("_everyone"))

    so_far = by_asset.rowsBetween(Window.unboundedPreceding, 0)
    own, n = F.coalesce(F.sum("_change").over(so_far), F.lit(0.0)), F.count("_change").over(so_far)
    rows = rows.join(F.broadcast(everyone), "_m").withColumn("expected_growth", F.expm1((own + OTHERS_WEIGH * F.col("_everyone")) / (n + OTHERS_WEIGH)))
    rows = rows.withColumn("forecast_value", F.col("value") * (1 + F.col("expected_growth")))
    rows = rows.withColumn("_forecast", F.lag("forecast_value").over(by_asset))

    def error(guess: str):
        return F.when(F.col("_before").isNotNull() & (F.col("value") != 0), F.abs(F.col(guess) / F.col("value") - 1))

    return rows.groupBy("entity_name").agg(
        F.max("first_day_of_month").alias("last_month"),
        F.max_by("value", "_m").alias("last_value"),
        F.add_months(F.max("first_day_of_month"), 1).alias("forecast_month"),
        F.max_by("forecast_value", "_m").alias("forecast_value"),
        F.max_by("expected_growth", "_m").alias("expected_growth"),
        F.count(error("_forecast")).alias("backtest_months"),
        F.median(error("_forecast")).alias("backtest_error"),
        F.median(error("_before")).alias("no_change_error"),
    )
