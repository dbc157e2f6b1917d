"""Data-quality and reconciliation views that explain the report's numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, MEASURE_DDL, ReportConfig
from attribly.functions import as_measure, legacy_join_code, month_of_date, normalize_code, send_day, send_month, utm_code
from attribly.operators.sets import bounded_broadcast


def unattributed_revenue(
    revenue: DataFrame, sends: DataFrame, legacy_campaigns: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Monthly revenue from the cutover on that no attribution branch credits.

    Per code, the CRM side is reduced to the first send month on or after the
    cutover (and whether the code was sent at all); revenue of month m is
    credited when some send of its code lies in [cutover, m], or, for a code
    never sent, when a legacy row carries it.  Everything else is listed with
    its reason.
    """
    cut = F.lit(config.cutover)
    crm_codes = (
        sends.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.min(F.when(F.col("month") >= cut, F.col("month"))).alias("_first_window_month"))
        .withColumn("_sent", F.lit(True))
    )
    legacy_codes = (
        legacy_campaigns.select(legacy_join_code("tracking_code").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("_in_legacy", F.lit(True))
    )
    r = revenue.where(F.col("month") >= cut)
    j = r.join(crm_codes, "code", "left").join(legacy_codes, "code", "left")
    sent = F.coalesce(F.col("_sent"), F.lit(False))
    in_window = F.col("_first_window_month").isNotNull() & (F.col("_first_window_month") <= F.col("month"))
    reason = (
        F.when(F.col("code").isNull(), F.lit("null_code"))
        .when(sent & ~in_window, F.lit("not_sent_in_window"))
        .when(~sent & F.col("_in_legacy").isNull(), F.lit("unknown_code"))
    )
    return (
        j.select("month", "code", "revenue", "revenue_local", "orders", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def deferred_revenue_share(same_month: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per upper-cased campaign and send month of the same-month rows: revenue
    credited in the send month, revenue credited from later months, and the
    deferred share."""
    same = same_month.groupBy("campaign", F.col("date").alias("send_month")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast(MEASURE_DDL)).alias("same_month_revenue")
    )
    deferred = pairs.groupBy(
        F.upper("campaign").alias("_d_campaign"), F.col("month").alias("_d_month")
    ).agg(F.sum("revenue").alias("_deferred"))
    j = same.join(
        deferred,
        same["campaign"].eqNullSafe(deferred["_d_campaign"]) & (same["send_month"] == deferred["_d_month"]),
        "left",
    )
    dr = F.coalesce(F.col("_deferred"), F.lit(0).cast(MEASURE_DDL)).cast(MEASURE_DDL)
    total = F.col("same_month_revenue") + dr
    return j.select(
        "campaign",
        "send_month",
        F.col("same_month_revenue").cast(MEASURE_DDL).alias("same_month_revenue"),
        dr.alias("deferred_revenue"),
        F.when(total != 0, dr.cast("double") / total.cast("double")).alias("deferred_share"),
    )


def campaign_cohort_revenue(pairs: DataFrame) -> DataFrame:
    """Deferred revenue per send month and months since the send, with the
    share of the send month's deferred revenue that has arrived by then.  A sale
    counts once for every earlier send of its code, as in the report."""
    age = F.months_between(F.trunc("sale_month", "month"), F.trunc("month", "month")).cast("int")
    cohorts = pairs.groupBy(F.col("month").alias("send_month"), age.alias("months_since_send")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MEASURE_DDL).alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    month = Window.partitionBy("send_month")
    total, so_far = F.sum("revenue").over(month), F.sum("revenue").over(month.orderBy("months_since_send"))
    return cohorts.withColumn("cumulative_share", F.when(total != 0, so_far.cast("double") / total.cast("double")))


def revenue_by_purchase_type(typed_revenue: DataFrame) -> DataFrame:
    """Monthly revenue per transaction type over all codes (orders summed per
    code, so an invoice matched to two codes counts twice)."""
    return typed_revenue.groupBy("month", "transaction_type").agg(
        F.sum("revenue").cast(MEASURE_DDL).alias("revenue"),
        F.sum("revenue_local").cast(MEASURE_DDL).alias("revenue_local"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def revenue_reconciliation(
    stitched: DataFrame,
    same_month: DataFrame,
    deferred: DataFrame,
    recurring: DataFrame,
    unattributed: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per month from the cutover on: invoiced, attributed and unattributed
    local revenue."""
    zero = F.lit(0).cast(MEASURE_DDL)
    invoiced = (
        stitched.select(month_of_date("date").alias("month"), F.col("netto").cast(MEASURE_DDL).alias("v"))
        .where(F.col("month") >= F.lit(config.cutover))
        .groupBy("month")
        .agg(F.coalesce(F.sum("v"), zero).alias("invoiced_local"))
    )
    credited = (
        same_month.select("date", "revenue_local")
        .unionByName(deferred.select("date", "revenue_local"))
        .unionByName(recurring.select("date", "revenue_local"))
        .groupBy(F.col("date").alias("month"))
        .agg(F.sum("revenue_local").alias("_attributed"))
    )
    missing = unattributed.groupBy("month").agg(F.sum("revenue_local").alias("_unattributed"))
    j = invoiced.join(credited, "month", "left").join(missing, "month", "left")
    return j.select(
        "month",
        F.col("invoiced_local").cast(MEASURE_DDL).alias("invoiced_local"),
        F.coalesce(F.col("_attributed"), zero).cast(MEASURE_DDL).alias("attributed_local"),
        F.coalesce(F.col("_unattributed"), zero).cast(MEASURE_DDL).alias("unattributed_local"),
    )


def tracking_code_coverage(crm_sends: DataFrame, web_tracking: DataFrame, legacy_campaigns: DataFrame) -> DataFrame:
    """Where each non-NULL code occurs, with its web orders and visits."""
    crm = crm_sends.select(utm_code("url").alias("code")).where(F.col("code").isNotNull()).distinct()
    legacy = (
        legacy_campaigns.select(legacy_join_code("tracking_code").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    web = (
        web_tracking.select(normalize_code("tracking_code").alias("code"), "order_id_string", "visits")
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count_distinct("order_id_string").alias("web_orders"), F.sum("visits").alias("web_visits"))
    )
    flags = (
        crm.select("code", F.lit(True).alias("c"), F.lit(False).alias("w"), F.lit(False).alias("l"))
        .unionByName(web.select("code", F.lit(False).alias("c"), F.lit(True).alias("w"), F.lit(False).alias("l")))
        .unionByName(legacy.select("code", F.lit(False).alias("c"), F.lit(False).alias("w"), F.lit(True).alias("l")))
        .groupBy("code")
        .agg(F.max("c").alias("in_crm"), F.max("w").alias("in_web"), F.max("l").alias("in_legacy"))
    )
    return flags.join(web, "code", "left").select(
        "code",
        "in_crm",
        "in_web",
        "in_legacy",
        F.coalesce("web_orders", F.lit(0)).cast("bigint").alias("web_orders"),
        F.coalesce("web_visits", F.lit(0)).cast("bigint").alias("web_visits"),
    )


def fx_rate_anomalies(
    invoice_lines: DataFrame,
    exchange_rates: DataFrame,
    org_countries: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    lookup_row_bound: int | None = None,
) -> DataFrame:
    """Per org text of sales or rates: FX-year rate rows, distinct rates, unit
    rates and mapped countries, which multiply or skip conversion."""
    sales_orgs = invoice_lines.select("org_cod").distinct().withColumn("in_sales", F.lit(True))
    year_rates = exchange_rates.where(F.col("anno").cast("int") == F.lit(config.fx_year)).groupBy("org_cod").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.count_distinct(as_measure("cambio")).alias("distinct_rates"),
        F.max(as_measure("cambio") == F.lit(1)).alias("has_unit_rate"),
    )
    countries = org_countries.select(F.col("org_code").cast("int").alias("_org_int"), "sigla_country")
    all_orgs = sales_orgs.select("org_cod").unionByName(exchange_rates.select("org_cod")).distinct()
    per_org_country = (
        all_orgs.withColumn("_org_int", F.col("org_cod").cast("int"))
        .join(countries, "_org_int", "left")
        .groupBy("org_cod")
        .agg(F.count_distinct("sigla_country").alias("countries"))
    )
    if lookup_row_bound is not None:
        year_rates = bounded_broadcast(year_rates, lookup_row_bound, config.broadcast_row_limit)
    j = per_org_country.join(sales_orgs, "org_cod", "left").join(year_rates, "org_cod", "left")
    return j.select(
        "org_cod",
        F.coalesce("in_sales", F.lit(False)).alias("in_sales"),
        F.coalesce("rate_rows", F.lit(0)).cast("bigint").alias("rate_rows"),
        F.coalesce("distinct_rates", F.lit(0)).cast("bigint").alias("distinct_rates"),
        F.coalesce("has_unit_rate", F.lit(False)).alias("has_unit_rate"),
        F.col("countries").cast("bigint").alias("countries"),
    )


def segment_conflicts(customer_segments: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Segment codes with several (description, level) variants, their rows and
    the current invoice lines they would multiply."""
    per_code = customer_segments.groupBy("customer_analysis").agg(F.count(F.lit(1)).alias("rows"))
    variants = (
        customer_segments.select("customer_analysis", "customer_analysys_des", "cust_lev_cod_3")
        .distinct()
        .groupBy("customer_analysis")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    lines = (
        invoice_lines.where(F.col("customer_analysis").isNotNull())
        .groupBy("customer_analysis")
        .agg(F.count(F.lit(1)).alias("current_lines"))
    )
    return (
        variants.join(per_code, "customer_analysis", "inner")
        .join(lines, "customer_analysis", "left")
        .select(
            "customer_analysis",
            F.col("variants").cast("bigint").alias("variants"),
            F.col("rows").cast("bigint").alias("rows"),
            F.coalesce("current_lines", F.lit(0)).cast("bigint").alias("current_lines"),
        )
    )


def _order_probes(invoice_lines: DataFrame, invoice_col: str = "invoice_doc_no") -> DataFrame:
    """(probe, invoice) for the order number and the reference of each line."""
    return (
        invoice_lines.select(
            F.explode(F.array("customer_purchase_order_number", "your_reference")).alias("probe"),
            F.col(invoice_col).alias("invoice"),
        )
        .where(F.col("probe").isNotNull())
        .distinct()
    )


def order_code_conflicts(order_codes: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Web orders with two or more codes and the invoices that refer to them."""
    multi = (
        order_codes.where(F.col("order_id_string").isNotNull() & F.col("code").isNotNull())
        .groupBy("order_id_string")
        .agg(F.count_distinct("code").alias("codes"))
        .where(F.col("codes") >= 2)
    )
    probes = _order_probes(invoice_lines)
    hits = (
        probes.join(multi.select(F.col("order_id_string").alias("probe")), "probe", "left_semi")
        .groupBy("probe")
        .agg(F.count_distinct("invoice").alias("invoices"))
    )
    return multi.join(hits, multi["order_id_string"] == hits["probe"], "left").select(
        "order_id_string",
        F.col("codes").cast("bigint").alias("codes"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
    )


def orphan_web_orders(web_tracking: DataFrame, invoice_lines: DataFrame, invoice_archive: DataFrame) -> DataFrame:
    """Web orders that no invoice of either extract refers to."""
    refs = (
        invoice_lines.select(F.explode(F.array("customer_purchase_order_number", "your_reference")).alias("oid"))
        .unionByName(
            invoice_archive.select(F.explode(F.array("customer_purchase_order_number", "your_reference")).alias("oid"))
        )
        .where(F.col("oid").isNotNull())
        .distinct()
    )
    orders = (
        web_tracking.where(F.col("order_id_string").isNotNull())
        .groupBy("order_id_string")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct(normalize_code("tracking_code")).alias("codes"),
        )
    )
    return orders.join(refs, orders["order_id_string"] == refs["oid"], "left_anti").select(
        "order_id_string",
        "first_date",
        "last_date",
        F.col("hits").cast("bigint").alias("hits"),
        F.col("codes").cast("bigint").alias("codes"),
    )


def duplicate_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """Invoice lines delivered more than once, and whether the copies agree in
    every column (NULL equal to NULL)."""
    cols = invoice_lines.columns
    return (
        invoice_lines.groupBy("invoice_doc_no", "line_item")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*cols)).alias("_variants"))
        .where(F.col("copies") > 1)
        .select(
            "invoice_doc_no",
            "line_item",
            F.col("copies").cast("bigint").alias("copies"),
            (F.col("_variants") == 1).alias("identical"),
        )
    )


def late_arrival_profile(web_tracking: DataFrame, crm_sends: DataFrame) -> DataFrame:
    """Per source and month: rows, rows arriving more than 7 days late, and the
    longest delay in days."""
    web = web_tracking.where(F.col("date").isNotNull()).select(
        F.lit("web").alias("source"),
        month_of_date("date").alias("month"),
        F.datediff(F.to_date("exported_at"), F.col("date")).alias("delay"),
    )
    crm = (
        crm_sends.select(
            send_month("data_invio").alias("month"),
            send_day("data_invio").alias("_day"),
            "data_upload",
        )
        .where(F.col("month").isNotNull() & F.col("_day").isNotNull())
        .select(
            F.lit("crm").alias("source"),
            "month",
            F.datediff(F.to_date("data_upload"), F.col("_day")).alias("delay"),
        )
    )
    return web.unionByName(crm).groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > 7, 1)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def source_arrival_gaps(arrivals: dict[str, DataFrame], days: int = 28) -> DataFrame:
    """Rows that each source delivered per calendar day, and whether that is a gap:
    fewer than half the median of the ``days`` days before.

    ``arrivals`` maps a source's name to its arrival times (one column).  Days
    without any arrival have a row too.  The first ``days`` days have nothing to
    compare with and are never gaps; ``gap_days`` counts the gaps in a row.
    """
    daily = [
        rows.select(F.lit(source).alias("source"), F.to_date(rows.columns[0]).alias("day")).where("day is not null")
        .groupBy("source", "day").agg(F.count(F.lit(1)).alias("rows"))
        for source, rows in arrivals.items()
    ]
    counts = reduce(DataFrame.unionByName, daily)
    # Days without a row count as 0: each day also brings the empty days up to the next one.
    in_order = Window.partitionBy("source").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("day"))
    filled = counts.withColumn("until", until).select("source", F.explode(F.sequence("day", "until")).alias("at"), "day", "rows")
    filled = filled.select("source", F.col("at").alias("day"), F.when(F.col("at") == F.col("day"), F.col("rows")).otherwise(F.lit(0)).alias("rows"))
    before = in_order.rowsBetween(-days, -1)
    judged = filled.withColumn("expected", F.when(F.row_number().over(in_order) > days, F.percentile("rows", F.lit(0.5)).over(before)))
    judged = judged.withColumn("gap", F.coalesce(F.col("rows") < F.col("expected") / 2, F.lit(False)))
    last_good = F.max(F.when(~F.col("gap"), F.col("day"))).over(in_order)
    return judged.withColumn("gap_days", F.datediff("day", last_good).cast("bigint"))
