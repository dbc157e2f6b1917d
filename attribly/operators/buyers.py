"""Who buys through a campaign: distinct and returning buyers, and codes that win the same ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, ReportConfig
from attribly.functions import current_sales_day, month_of_date
from attribly.operators.columns import filter_sales
from attribly.operators.sales import frequent_order_ids, with_order_codes

#: Theta sketches keep up to 2^14 hashes: exact below that, a standard error of 0.8% above.
LG_ENTRIES = 14

#: Calendar periods and their length in months.
PERIODS = {"month": 1, "quarter": 3, "year": 12}


def code_buyers(invoice_lines: DataFrame, order_codes: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buyers (``sold_to``) per month of sale with the ``codes`` of their orders.

    Sales are those the report counts from the cutover on.  Codes depend on an
    order's number and reference only, so the lines of an order and month are
    reduced to one row per buyer before they meet the codes.
    """
    lines = filter_sales(invoice_lines, "current", config).withColumn("date", current_sales_day("accrual_dt"))
    orders = lines.groupBy("customer_purchase_order_number", "your_reference", "sold_to", month_of_date("date").alias("month")).agg(
        F.min("invoice_doc_no").alias("invoice_doc_no"), F.min("date").alias("date")
    )
    coded = with_order_codes(orders, order_codes, frequent_order_ids(invoice_lines))
    return coded.select("sold_to", "month", F.array_distinct(F.transform("codes", lambda m: m["code"])).alias("codes"))


def buyer_summaries(buyers: DataFrame) -> DataFrame:
    """One theta sketch of the buyers per code and month, to be stored: sketches
    of months can be united and intersected, distinct counts cannot."""
    coded = buyers.select("month", "sold_to", F.explode_outer("codes").alias("code"))
    return coded.groupBy("code", "month").agg(F.theta_sketch_agg("sold_to", LG_ENTRIES).alias("buyers"))


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated buyers per code and calendar month, quarter and year, and how
    many of them also bought in the period before, from stored summaries alone."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(name).alias("period"), F.trunc("month", name).alias("period_start"), F.lit(months).alias("months"))
        for name, months in PERIODS.items()
    ]))
    united = (
        summaries.select("code", "buyers", periods.alias("p")).select("code", "buyers", "p.*")
        .groupBy("code", "period", "period_start", "months").agg(F.theta_union_agg("buyers", LG_ENTRIES).alias("buyers"))
    )
    in_order = Window.partitionBy("code", "period").orderBy("period_start")
    follows = F.lag("period_start").over(in_order) == F.add_months("period_start", -F.col("months"))
    before = united.withColumn("before", F.when(follows, F.lag("buyers").over(in_order)))
    returning = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("buyers", "before")))
    return before.select(
        "code", "period", "period_start", F.theta_sketch_estimate("buyers").cast("double").alias("buyers"),
        F.coalesce(returning, F.lit(0)).cast("double").alias("returning"),
    )


def campaign_overlap(buyers: DataFrame, cut_lineage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs of codes with common buyers: their number, its share of either
    code's buyers, and the lift over what chance would give.

    Buyers with the same set of codes are counted together, and only distinct
    sets are paired, so that the work follows the variety of sets and not the
    number of buyers.  A set holds at most all campaign codes.
    """
    owned = buyers.select("sold_to", F.explode("codes").alias("code")).where("code is not null")
    sets = owned.groupBy("sold_to").agg(F.array_sort(F.collect_set("code")).alias("codes")).groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    sets = cut_lineage(sets)
    per_code = sets.select("n", F.explode("codes").alias("code")).groupBy("code").agg(F.sum("n").alias("buyers"))
    firsts = sets.where(F.size("codes") > 1).select("n", "codes", F.posexplode("codes").alias("at", "code_a"))
    pairs = (
        firsts.select("n", "code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
        .groupBy("code_a", "code_b").agg(F.sum("n").alias("shared_buyers"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(per_code.select(F.col("code").alias(f"code_{side}"), F.col("buyers").alias(side)), f"code_{side}")
    everyone = sets.select(F.sum("n")).scalar()
    shared = F.col("shared_buyers")
    return pairs.select(
        "code_a", "code_b", "shared_buyers", (shared / F.col("a")).alias("share_a"), (shared / F.col("b")).alias("share_b"),
        (shared.cast("double") * everyone / F.col("a") / F.col("b")).alias("lift"),
    )
