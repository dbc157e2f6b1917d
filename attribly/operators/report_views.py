"""Views over the finished report for dashboards and comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attribly.config import ALL_MEASURES, MEASURE_DDL


def _sum0(col: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MEASURE_DDL)


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def top_campaigns_by_revenue(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Per month, the ``top_n`` campaigns by revenue; ties broken by campaign
    in code-point order so ranks are unique.  ``row_number() <= n`` lets Spark
    keep only the top rows per month before the shuffle."""
    totals = report.where(F.col("campaign").isNotNull()).groupBy("date", "campaign").agg(_sum0("revenue").alias("revenue"))
    w = Window.partitionBy("date").orderBy(F.col("revenue").desc(), F.col("campaign").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("date", F.col("rank").cast("int").alias("rank"), "campaign", "revenue")
    )


def campaign_funnel_rates(report: DataFrame) -> DataFrame:
    """Open, click and revenue rates per month and campaign."""
    g = report.groupBy("date", "campaign").agg(
        _sum0("delivered").alias("delivered"),
        _sum0("unique_opened").alias("unique_opened"),
        _sum0("unique_click").alias("unique_click"),
        _sum0("revenue").alias("revenue"),
    )
    d, o, c, r = F.col("delivered"), F.col("unique_opened"), F.col("unique_click"), F.col("revenue")
    return g.select(
        "date",
        "campaign",
        "delivered",
        "unique_opened",
        "unique_click",
        "revenue",
        _ratio(o, d).alias("open_rate"),
        _ratio(c, d).alias("click_rate"),
        _ratio(c, o).alias("click_to_open"),
        F.when(d != 0, F.lit(1000.0) * r.cast("double") / d.cast("double")).alias("revenue_per_thousand"),
    )


def channel_country_mix(report: DataFrame) -> DataFrame:
    """Share of each country and type in a month's delivered messages and
    revenue.  The month totals come from the already aggregated groups (a few
    per month), so the window is over small rows."""
    g = report.groupBy("date", "country", "type").agg(
        _sum0("delivered").alias("delivered"), _sum0("revenue").alias("revenue")
    )
    month = Window.partitionBy("date")
    return g.select(
        "date",
        "country",
        "type",
        "delivered",
        "revenue",
        _ratio(F.col("delivered"), F.sum("delivered").over(month)).alias("delivered_share"),
        _ratio(F.col("revenue"), F.sum("revenue").over(month)).alias("revenue_share"),
    )


def untracked_share(report_with_origin: DataFrame) -> DataFrame:
    """Share of cookieless conversions in each ecommerce's monthly revenue;
    ``untracked`` marks rows appended from the untracked conversions."""
    g = report_with_origin.groupBy("ecommerce", "date").agg(
        _sum0("revenue").alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("untracked"), F.col("revenue"))), F.lit(0)).cast(MEASURE_DDL).alias("untracked_revenue"),
    )
    return g.withColumn("untracked_share", _ratio(F.col("untracked_revenue"), F.col("total_revenue")))


def unmapped_dimensions(report: DataFrame) -> DataFrame:
    """Per month, report rows whose country, type, ecommerce or campaign is unresolved."""
    return report.groupBy("date").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.when(F.col("country").isNull() | F.col("country").isin("NOT SET", "Not Set"), 1)).alias("no_country"),
        F.count(F.when(F.col("type").isNull(), 1)).alias("no_type"),
        F.count(F.when(F.col("ecommerce").isNull(), 1)).alias("no_ecommerce"),
        F.count(F.when(F.col("campaign").isNull(), 1)).alias("no_campaign"),
    )


def _measure_sums():
    return [F.sum(m).cast(MEASURE_DDL).alias(m) for m in ALL_MEASURES] + [
        F.count(F.lit(1)).alias("report_rows")
    ]


def campaign_monthly_summary(report: DataFrame) -> DataFrame:
    """One row per month, campaign, brand and country with the measures summed."""
    return report.groupBy("date", "campaign", "brand", "country").agg(*_measure_sums())


def report_monthly_rollup(report: DataFrame) -> DataFrame:
    """Measures per ecommerce, month and message type."""
    return report.groupBy("ecommerce", "date", "type").agg(*_measure_sums())


def report_restatements(then: DataFrame, now: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Delivered, revenue and visits per ecommerce, month and type in two states of the
    report, of the months that had ended at ``as_of``, and whether they differ."""
    measures = ("delivered", "revenue", "visits")
    sides = [
        report_monthly_rollup(report).select("ecommerce", "date", "type", *measures, F.lit(side).alias("side"))
        for side, report in (("then", then), ("now", now))
    ]
    ended = F.add_months("date", 1).cast("timestamp_ntz") <= F.lit(as_of.isoformat(" ")).cast("timestamp_ntz")
    rows = sides[0].unionByName(sides[1]).where(ended).groupBy("ecommerce", "date", "type").agg(
        *[F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{m}_{side}") for m in measures for side in ("then", "now")]
    )
    same = [F.col(f"{m}_then").eqNullSafe(F.col(f"{m}_now")) for m in measures]
    return rows.withColumn("changed", ~(same[0] & same[1] & same[2]))
