"""Billing streams: invoice totals and monthly revenue per code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, ReportConfig
from attribly.functions import as_measure, current_sales_day, normalize_code
from attribly.operators import sales
from attribly.operators.sets import bounded_broadcast
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.store import ChangelogTable
from attribly.sources import read_table
from attribly.sources.loader import table_rows
from attribly.sources.schemas import ddl_schema
from attribly.streaming.common import COMPACT_EVERY, read_stream, run_available, stream_location, table_input
from attribly.streaming.web import latest_per_key

INVOICE_TOTALS_SCHEMA = ddl_schema(
    "org_cod string, customer_purchase_order_number string, invoice_doc_no string, your_reference string, "
    "date date, netto double"
)
INVOICE_KEYS = ["org_cod", "customer_purchase_order_number", "invoice_doc_no", "your_reference", "date"]


def invoice_totals_stream(
    spark: SparkSession,
    lines_path: str,
    segments_path: str,
    config: ReportConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Current invoice totals (from the cutover on, returns excluded),
    maintained from invoice lines read as a stream.

    Lines are filtered and weighted by their segment copy count (a
    stream-static join against the fixed segment table), then summed per
    invoice key in the state store.  Each micro-batch writes the totals it
    changed to its own changelog partition; the result is each key's newest
    total.
    """
    loc = stream_location(spark, "invoice_totals", lines_path, segments_path, config.cutover_str)
    changelog = ChangelogTable(spark, loc.table, INVOICE_TOTALS_SCHEMA, "batch_id")
    # The segment table is a fixed lookup: its row count bounds the copy table.
    copies = bounded_broadcast(
        sales.segment_copies(read_table(spark, "customer_segments", segments_path)),
        table_rows(spark, "customer_segments", segments_path),
        config.broadcast_row_limit,
    )
    day = current_sales_day("accrual_dt")
    lines = read_stream(spark, "invoice_lines", lines_path, max_files_per_trigger).where(
        (as_measure("qta") > 0) & (day >= F.lit(config.cutover))
    )
    totals = (
        lines.join(copies, "customer_analysis", "left")
        .groupBy("org_cod", "customer_purchase_order_number", "invoice_doc_no", "your_reference", day.alias("date"))
        .agg(F.sum(F.col("netto").cast("double") * F.coalesce(F.col("copies"), F.lit(1))).alias("netto"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changelog.write_partition(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        if batch_id > 0 and batch_id % compact_every == 0:
            changelog.compact(lambda rows: latest_per_key(rows, INVOICE_KEYS, ["netto"]), batch_id)

    run_available(
        totals.writeStream.outputMode("update").option("checkpointLocation", loc.checkpoint).foreachBatch(write_batch)
    )
    return latest_per_key(changelog.read(), INVOICE_KEYS, ["netto"])


def order_codes_stream(spark: SparkSession, web_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct (order id, code) pairs maintained from the web export stream."""
    loc = stream_location(spark, "order_codes", web_path)
    pairs = (
        read_stream(spark, "web_tracking", web_path, max_files_per_trigger)
        .select("order_id_string", normalize_code("tracking_code").alias("code"))
        .dropDuplicates(["order_id_string", "code"])
    )
    run_available(
        pairs.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", loc.checkpoint)
        .option("path", loc.table)
    )
    return spark.read.schema("order_id_string string, code string").parquet(loc.table)


def revenue_monthly_stream(
    spark: SparkSession,
    source_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly revenue per code from the cutover on, with invoice lines and
    web hits both arriving as streams.

    Both streams maintain their stored tables (invoice totals, order-code
    pairs); revenue is then derived from the two stored tables, so a web hit
    that arrives after its invoice still credits that invoice's month.
    """
    totals = invoice_totals_stream(
        spark,
        table_input(source_dir, "invoice_lines"),
        table_input(source_dir, "customer_segments"),
        config,
        max_files_per_trigger,
    )
    codes = order_codes_stream(spark, table_input(source_dir, "web_tracking"), max_files_per_trigger)
    fixed = ReportPipeline.from_dir(spark, source_dir, config, share_intermediates=False)
    matched = sales.match_orders(totals, codes, fixed.frequent_order_ids)
    rated = sales.attach_rates(matched, fixed.fx_rates, config.broadcast_row_limit, fixed.fx_row_bound)
    return sales.revenue_monthly(sales.invoice_revenue(rated)).where(F.col("month") >= F.lit(config.cutover))


def invoice_totals_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return invoice_totals_stream(
        spark, table_input(source_dir, "invoice_lines"), table_input(source_dir, "customer_segments")
    )


def revenue_monthly_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_monthly_stream(spark, source_dir)
