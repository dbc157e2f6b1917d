"""Whether a report run is good enough to be published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.operators.diagnostics import unattributed_revenue
from attribly.plans.pipeline import ReportPipeline
from attribly.sources.validation import validation_counts


class ReportWithheld(RuntimeError):
    """Too much revenue of some month reaches no campaign."""


def report_quality_gate(pipeline: ReportPipeline, max_share: float | None = None) -> DataFrame:
    """One row: validation counts, months and campaigns reported by both tools,
    the share of revenue that reaches no report row, and ``publish``.

    ``publish`` is false when a source value cannot be read, or when the month
    with the largest share is above ``max_share``.  With unreadable values the
    report cannot be computed, so all that derives from it is NULL.
    """
    checked = validation_counts(pipeline.sources).agg(F.sum("total_rows"), F.sum("null_rows"), F.sum("bad_rows")).first()
    counts = [F.lit(n).cast("bigint").alias(name) for n, name in zip(checked, ("total_values", "null_values", "bad_values"))]
    if checked[2]:
        null = F.lit(None)
        return pipeline.spark.range(1).select(
            *counts, null.cast("bigint").alias("conflict_keys"), null.cast("double").alias("unattributed_share"),
            null.cast("date").alias("worst_month"), null.cast("double").alias("worst_share"), F.lit(False).alias("publish"),
        )
    revenue = pipeline.revenue_monthly
    missed = unattributed_revenue(revenue, pipeline.crm_monthly, pipeline.sources["legacy_campaigns"], pipeline.config)
    zero = F.lit(0).cast("decimal(38,9)")
    rows = revenue.where(F.col("month") >= F.lit(pipeline.config.cutover)).select("month", F.col("revenue").alias("total"), zero.alias("missed"))
    months = rows.unionByName(missed.select("month", zero.alias("total"), F.col("revenue").alias("missed"))).groupBy("month").agg(
        F.coalesce(F.sum("total"), zero).cast("double").alias("total"), F.coalesce(F.sum("missed"), zero).cast("double").alias("missed")
    )
    share = F.when(F.col("total") != 0, F.col("missed") / F.col("total"))
    result = months.agg(
        F.sum("total").alias("total"), F.sum("missed").alias("missed"), F.max(F.when(share.isNotNull(), F.struct(share.alias("share"), "month"))).alias("worst")
    )
    above = F.lit(False) if max_share is None else F.coalesce(F.col("worst.share") > F.lit(float(max_share)), F.lit(False))
    return result.select(
        *counts, F.lit(pipeline.conflict_keys.count()).cast("bigint").alias("conflict_keys"), share.alias("unattributed_share"),
        F.col("worst.month").alias("worst_month"), F.col("worst.share").alias("worst_share"), (~above).alias("publish"),
    )
