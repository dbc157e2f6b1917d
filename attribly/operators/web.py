"""Web analytics: monthly traffic and the order-to-code map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.functions import month_of_date, normalize_code


def web_monthly(web_tracking: DataFrame) -> DataFrame:
    """Visits and unsubscribes per normalised code and month; every hit counts,
    repeated and late ones included."""
    return (
        web_tracking.select(
            normalize_code("tracking_code").alias("code"),
            month_of_date("date").alias("month"),
            "unsubscribe",
            "visits",
        )
        .groupBy("code", "month")
        .agg(F.sum("unsubscribe").alias("unsubscribe"), F.sum("visits").alias("visits"))
    )


def order_code_map(web_tracking: DataFrame) -> DataFrame:
    """Distinct (web order id, normalised code) pairs, NULLs kept as values."""
    return web_tracking.select("order_id_string", normalize_code("tracking_code").alias("code")).distinct()


def order_code_pairs(web_tracking: DataFrame) -> DataFrame:
    """(web order id, normalised code) of every hit, repeats included: the
    input of the order match, which de-duplicates per order map-side."""
    return web_tracking.select("order_id_string", normalize_code("tracking_code").alias("code"))
