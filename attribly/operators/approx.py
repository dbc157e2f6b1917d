"""Bounded-error distinct counts for large groups (HyperLogLog sketches).

Counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): a sketch
keeps exact coupons while a group is small and switches to 2^lg_k registers
when it grows, so small groups are counted essentially exactly and large ones
with a relative standard error of about 1.04 / sqrt(2^lg_k).  Sketches are
built per partition and merged, so no group is ever collected in one place,
and they can be stored and unioned later (``hll_union_agg``) for roll-ups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.functions import month_of_date, normalize_code

# log2 of the register count: 2^16 registers give a 0.4% standard error, so a
# 5% error bound is more than ten standard errors away; small groups stay exact.
DEFAULT_LG_K = 16


def distinct_estimate(col: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in the group (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def approx_orders_monthly(matched: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct invoices per month and code (the revenue groups)."""
    return matched.groupBy(month_of_date("date").alias("month"), "code").agg(
        distinct_estimate("invoice_doc_no", lg_k).alias("orders_estimate")
    )


def approx_web_orders_monthly(web_tracking: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct web orders per code and month; 0 without orders."""
    return (
        web_tracking.select(
            normalize_code("tracking_code").alias("code"), month_of_date("date").alias("month"), "order_id_string"
        )
        .groupBy("code", "month")
        .agg(distinct_estimate("order_id_string", lg_k).alias("orders_estimate"))
    )
