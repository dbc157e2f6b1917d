"""The three revenue attribution branches of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, TX_SUBSEQUENT, ReportConfig
from attribly.functions import (
    channel_type_current,
    channel_type_legacy,
    country_from_affixes,
    country_from_name,
    legacy_join_code,
    round_to_long,
)

BRANCH_COLUMNS = (
    "date", "campaign", "brand", "delivery_label", "tracking_code", "country", "type",
    "delivered", "opened", "unique_opened", "clicked", "unique_click",
    "revenue", "revenue_local", "orders", "unsubscribe", "visits",
)


def _send_dimensions() -> list[Column]:
    """Campaign, brand, label, code, country and type of a crm_monthly row."""
    return [
        F.upper("campaign").alias("campaign"),
        F.col("brand"),
        F.upper("delivery_label").alias("delivery_label"),
        F.col("code").alias("tracking_code"),
        country_from_affixes("campaign", "delivery_label").alias("country"),
        channel_type_current("channel").alias("type"),
    ]


def _long(value) -> Column:
    return F.lit(value).cast("bigint")


def attribute_same_month(
    sends: DataFrame, revenue: DataFrame, web: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each send from the cutover on with its code's revenue and traffic of the
    send month; unmatched measures stay NULL."""
    s = sends.where(F.col("month") >= F.lit(config.cutover))
    rev = revenue.select("code", "month", "revenue", "revenue_local", "orders")
    traffic = web.select("code", "month", "unsubscribe", "visits")
    j = s.join(rev, ["code", "month"], "left").join(traffic, ["code", "month"], "left")
    return j.select(
        F.col("month").alias("date"),
        *_send_dimensions(),
        round_to_long("delivered").alias("delivered"),
        round_to_long("totalopen").alias("opened"),
        round_to_long("uniqueopen").alias("unique_opened"),
        round_to_long("totalclick").alias("clicked"),
        round_to_long("uniqueclick").alias("unique_click"),
        "revenue",
        "revenue_local",
        "orders",
        "unsubscribe",
        "visits",
    )


def deferred_pairs(sends: DataFrame, typed_revenue: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of a send from the cutover on and a typed revenue row of the same
    code in a strictly later month (no limit on the gap).

    Planned as an equi-join on the code with the month inequality as a residual
    condition; revenue rows at or before the cutover month can never pair and
    are pruned first.
    """
    s = sends.where((F.col("month") >= F.lit(config.cutover)) & F.col("code").isNotNull())
    t = typed_revenue.where(F.col("code").isNotNull() & (F.col("month") > F.lit(config.cutover))).select(
        F.col("code").alias("_t_code"),
        F.col("month").alias("sale_month"),
        "transaction_type",
        "revenue",
        "revenue_local",
        "orders",
    )
    return s.join(t, (F.col("code") == F.col("_t_code")) & (F.col("sale_month") > F.col("month")), "inner")


def attribute_deferred(
    sends: DataFrame, typed_revenue: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Later-month revenue credited to every earlier send of the code.
    Subsequent subscription purchases are dated to the sale month, the other
    types to the send month; funnel and traffic are 0."""
    j = deferred_pairs(sends, typed_revenue, config)
    zero = _long(0)
    return j.select(
        F.when(F.col("transaction_type") == TX_SUBSEQUENT, F.col("sale_month")).otherwise(F.col("month")).alias("date"),
        *_send_dimensions(),
        zero.alias("delivered"),
        zero.alias("opened"),
        zero.alias("unique_opened"),
        zero.alias("clicked"),
        zero.alias("unique_click"),
        "revenue",
        "revenue_local",
        "orders",
        zero.alias("unsubscribe"),
        zero.alias("visits"),
    )


def attribute_recurring(
    sends: DataFrame, revenue: DataFrame, legacy_campaigns: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Revenue from the cutover on of codes the current CRM never sent, once per
    legacy row carrying the code (pipes read as underscores, nothing trimmed).
    Funnel and traffic are NULL."""
    r = revenue.where((F.col("month") >= F.lit(config.cutover)) & F.col("code").isNotNull())
    sent_codes = sends.select("code").where(F.col("code").isNotNull()).distinct()
    unsent = r.join(sent_codes, "code", "left_anti")
    legacy = legacy_campaigns.select(
        legacy_join_code("tracking_code").alias("code"),
        F.col("campaign").alias("_l_campaign"),
        F.col("brand"),
        F.col("delivery_label").alias("_l_label"),
        F.col("country").alias("_l_country"),
        F.col("flag_campaign"),
    )
    j = unsent.join(legacy, "code", "inner")
    null = F.lit(None).cast("bigint")
    return j.select(
        F.col("month").alias("date"),
        F.upper("_l_campaign").alias("campaign"),
        "brand",
        F.upper("_l_label").alias("delivery_label"),
        F.col("code").alias("tracking_code"),
        country_from_name("_l_country", "_l_campaign").alias("country"),
        channel_type_legacy("flag_campaign").alias("type"),
        null.alias("delivered"),
        null.alias("opened"),
        null.alias("unique_opened"),
        null.alias("clicked"),
        null.alias("unique_click"),
        "revenue",
        "revenue_local",
        "orders",
        null.alias("unsubscribe"),
        null.alias("visits"),
    )
