"""Legacy campaign tool: migrated-campaign filter and monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, ReportConfig
from attribly.functions import as_measure, average_rate, channel_type_legacy, convert_to_euro, country_from_name
from attribly.operators.sets import bounded_broadcast, where_not_in

# Legacy text measures and the report measure each one feeds.
LEGACY_MEASURES = (
    ("adobe_campaign_delivered", "delivered"),
    ("adobe_campaign_opened", "opened"),
    ("adobe_campaign_unique_open", "unique_opened"),
    ("adobe_campaign_clicked", "clicked"),
    ("adobe_campaign_unique_click", "unique_click"),
)


def exclude_migrated(
    legacy_campaigns: DataFrame, labels: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Legacy rows the report still needs: named campaigns before the cutover,
    and rows from the cutover on whose upper-cased label is ``NOT IN`` the
    current CRM's labels.  The two month conditions exclude each other, so the
    result is the union of two disjoint halves; a NULL month passes neither."""
    cut = F.lit(config.cutover)
    before = legacy_campaigns.where(F.col("campaign").isNotNull() & (F.col("month") < cut))
    after = legacy_campaigns.where(F.col("month") >= cut)
    after = where_not_in(after, F.upper("delivery_label"), labels, "delivery_label")
    return before.unionByName(after)


def legacy_monthly(
    kept: DataFrame, rates: DataFrame, config: ReportConfig = DEFAULT_CONFIG, rates_row_bound: int | None = None
) -> DataFrame:
    """Monthly legacy funnel and converted revenue, grouped by month, campaign,
    brand, label, stored code, country and type.  Each row joins every FX row
    of its country code; the revenue is the local sum over the group's average
    rate, or the local sum when no row has a rate."""
    r = rates.select("sigla_country", as_measure("cambio").alias("rate"))
    if rates_row_bound is not None:
        r = bounded_broadcast(r, rates_row_bound, config.broadcast_row_limit)
    j = kept.join(r, kept["country_code"] == r["sigla_country"], "left")
    grouped = j.groupBy(
        F.col("month").alias("date"),
        F.upper("campaign").alias("campaign"),
        F.col("brand"),
        F.upper("delivery_label").alias("delivery_label"),
        F.col("tracking_code"),
        country_from_name("country", "campaign").alias("country"),
        channel_type_legacy("flag_campaign").alias("type"),
    )
    local = F.sum(as_measure("revenue"))
    return grouped.agg(
        *[F.sum(as_measure(src)).alias(dst) for src, dst in LEGACY_MEASURES],
        convert_to_euro(local, average_rate(F.sum("rate"), F.count("rate"))).alias("revenue"),
        local.alias("revenue_local"),
        F.sum(as_measure("orders")).alias("orders"),
        F.sum(as_measure("unsubscribe")).alias("unsubscribe"),
        F.sum(as_measure("visits")).alias("visits"),
    )
