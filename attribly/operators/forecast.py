"""Revenue forecast per ecommerce and message type from the report history.

Each (ecommerce, type) series of monthly report revenue becomes one array from
its first month to the report's last month, months without rows counting as 0.
Its last months are held out to choose between a least-squares trend and
repeating the last value; the better one, fitted on all months, gives the forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.plans.storage import materialize


def monthly_series(report: DataFrame) -> DataFrame:
    """Revenue per (ecommerce, type, month), NULL revenue counted as 0."""
    return report.where(F.col("date").isNotNull()).groupBy("ecommerce", "type", F.col("date").alias("month")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue")
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _trend(values: Column) -> tuple[Column, Column]:
    """Value at position 0 and slope of the least-squares line through ``values``."""
    n = F.size(values).cast("double")
    times, squares = n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    total = _total(values)
    slope = F.when(n > 1, (n * _total(F.transform(values, lambda y, t: y * t)) - times * total) / (n * squares - times * times)).otherwise(0.0)
    return (total - slope * times) / n, slope


def revenue_forecast(report: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast revenue per ecommerce and type for the ``horizon`` months after
    the report's last month.

    ``method`` is ``trend`` or ``last_value``, whichever missed the last
    ``horizon`` months by less; series under twice that length repeat their last
    value.  Forecasts are never negative.  An empty report has no forecasts.
    """
    series = materialize(monthly_series(report), "monthly_series")
    last = F.lit(series.agg(F.max("month")).first()[0]).cast("date")
    known = F.map_from_entries(F.collect_list(F.struct("month", "revenue")))
    months = F.sequence(F.min("month"), last, F.expr("interval 1 month"))
    grouped = series.groupBy("ecommerce", "type").agg(known.alias("known"), months.alias("months"))
    history = grouped.select("ecommerce", "type", F.transform("months", lambda m: F.coalesce(F.element_at("known", m), F.lit(0.0))).alias("values"))

    n = F.size("values")
    history = history.withColumn("past", F.slice("values", 1, F.greatest(n - horizon, F.lit(1))))
    start, slope = _trend(F.col("past"))
    full_start, full_slope = _trend(F.col("values"))
    fitted = history.select(
        "*", start.alias("past_start"), slope.alias("past_slope"), full_start.alias("start"), full_slope.alias("slope"), n.alias("n")
    )
    held_out = F.slice("values", F.size("past") + 1, horizon)
    trend_miss = _total(F.transform(held_out, lambda y, k: F.abs(y - F.greatest(F.lit(0.0), F.col("past_start") + F.col("past_slope") * (F.size("past") + k)))))
    last_miss = _total(F.transform(held_out, lambda y: F.abs(y - F.element_at("past", -1))))
    method = F.when((F.col("n") >= 2 * horizon) & (trend_miss < last_miss), "trend").otherwise("last_value")
    steps = fitted.withColumn("method", method).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    value = F.when(F.col("method") == "trend", F.col("start") + F.col("slope") * (F.col("n") + F.col("horizon") - 1)).otherwise(F.element_at("values", -1))
    return steps.select(
        "ecommerce",
        "type",
        F.add_months(last, F.col("horizon")).alias("month"),
        "horizon",
        F.greatest(F.lit(0.0), value).alias("forecast_revenue"),
        F.col("n").cast("bigint").alias("history_months"),
        "method",
    )
