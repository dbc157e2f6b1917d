"""One job per query: ``job(spark, source_dir) -> DataFrame``.

Each job opens the nine raw tables under ``source_dir`` (``<name>.parquet``)
with their declared schemas and returns the query's DataFrame without running
it.  Jobs that only expose one operator of the report still read the whole
tables, so the work they do grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, ReportConfig
from attribly.operators import buyers, campaign_history, chains, code_repair, columns, credit, diagnostics, report_views, sales, web
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.storage import materialize, reliable_checkpoint
from attribly.sources import load_sources, source_row_counts
from attribly.sources.schemas import ARRIVAL_COLUMNS


def _pipeline(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> ReportPipeline:
    """A pipeline for a query that reads several branches: intermediates
    shared by the branches are written once."""
    return ReportPipeline.from_dir(spark, source_dir, config)


def _single(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> ReportPipeline:
    """A pipeline for a query that reads one intermediate: nothing is written
    on its behalf, the whole plan is optimised as one."""
    return ReportPipeline.from_dir(spark, source_dir, config, share_intermediates=False)


# --- sources ---------------------------------------------------------------
def load_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_row_counts(load_sources(spark, source_dir))


# --- CRM -------------------------------------------------------------------
def extract_utm_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    urls = load_sources(spark, source_dir)["crm_sends"].select("url").distinct()
    return columns.extract_utm_code(urls, "url", out="code")


def latest_upload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).latest_upload


def clean_delivery_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    labels = load_sources(spark, source_dir)["crm_sends"].select("label_padre").distinct()
    return columns.clean_delivery_label(labels, "label_padre", out="delivery_label")


def parse_send_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    texts = load_sources(spark, source_dir)["crm_sends"].select("data_invio").distinct()
    return columns.parse_send_month(texts, "data_invio", out="month")


def crm_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).crm_monthly


def known_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).known_labels


def normalize_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    current = src["crm_sends"].select(F.col("channel").alias("raw")).distinct()
    legacy = src["legacy_campaigns"].select(F.col("flag_campaign").alias("raw")).distinct()
    current = columns.normalize_channel(current.select(F.lit("current").alias("style"), "raw"), "raw", "current")
    legacy = columns.normalize_channel(legacy.select(F.lit("legacy").alias("style"), "raw"), "raw", "legacy")
    return current.unionByName(legacy)


def country_from_affixes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = _single(spark, source_dir).crm_monthly.select("campaign", "delivery_label").distinct()
    return columns.country_from_affixes(pairs, "campaign", "delivery_label")


def upload_revision_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.crm import upload_revision_audit

    return upload_revision_audit(load_sources(spark, source_dir)["crm_sends"])


# --- web -------------------------------------------------------------------
def normalize_tracking_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    codes = load_sources(spark, source_dir)["web_tracking"].select("tracking_code").distinct()
    return columns.normalize_tracking_code(codes, "tracking_code", out="code")


def web_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).web_monthly


def order_code_map_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).order_code_map


# --- billing ---------------------------------------------------------------
def parse_sales_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return sales.parse_sales_dates(src["invoice_lines"], src["invoice_archive"])


def classify_transaction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return sales.classify_transactions(src["invoice_lines"], src["invoice_archive"])


def stitch_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).stitch_sales


def match_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).match_orders


def fx_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).fx_rates


def revenue_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).revenue_monthly


def revenue_by_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).revenue_by_type


# --- branches and report ---------------------------------------------------
def attribute_same_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).attribute_same_month


def attribute_deferred_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).attribute_deferred


def attribute_recurring_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).attribute_recurring


def exclude_migrated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).exclude_migrated


def country_from_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = load_sources(spark, source_dir)["legacy_campaigns"].select("country", "campaign").distinct()
    return columns.country_from_name(pairs, "country", "campaign", out="report_country")


def legacy_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _single(spark, source_dir).legacy_monthly


def merge_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipeline(spark, source_dir).merge_sources


def conflict_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipeline(spark, source_dir).conflict_keys


def campaign_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipeline(spark, source_dir).campaign_report


# --- diagnostics -----------------------------------------------------------
def _unattributed(p: ReportPipeline) -> DataFrame:
    from attribly.operators.diagnostics import unattributed_revenue

    return unattributed_revenue(p.revenue_monthly, p.crm_monthly, p.sources["legacy_campaigns"], p.config)


def unattributed_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unattributed(_pipeline(spark, source_dir))


def deferred_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.attribution import deferred_pairs
    from attribly.operators.diagnostics import deferred_revenue_share

    p = _pipeline(spark, source_dir)
    return deferred_revenue_share(p.attribute_same_month, deferred_pairs(p.crm_monthly, p.revenue_by_type, p.config))


def campaign_cohort_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.attribution import deferred_pairs
    from attribly.operators.diagnostics import campaign_cohort_revenue

    p = _pipeline(spark, source_dir)
    return campaign_cohort_revenue(deferred_pairs(p.crm_monthly, p.revenue_by_type, p.config))


def report_quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.plans.quality import report_quality_gate

    return report_quality_gate(_pipeline(spark, source_dir))


def revenue_by_purchase_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import revenue_by_purchase_type

    return revenue_by_purchase_type(_single(spark, source_dir).revenue_by_type)


def revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import revenue_reconciliation

    p = _pipeline(spark, source_dir)
    return revenue_reconciliation(
        p.stitch_sales, p.attribute_same_month, p.attribute_deferred, p.attribute_recurring, _unattributed(p), p.config
    )


def tracking_code_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import tracking_code_coverage

    src = load_sources(spark, source_dir)
    return tracking_code_coverage(src["crm_sends"], src["web_tracking"], src["legacy_campaigns"])


def fx_rate_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import fx_rate_anomalies

    p = _single(spark, source_dir)
    s = p.sources
    return fx_rate_anomalies(s["invoice_lines"], s["exchange_rates"], s["org_countries"], p.config, p.exchange_rate_rows)


def segment_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import segment_conflicts

    src = load_sources(spark, source_dir)
    return segment_conflicts(src["customer_segments"], src["invoice_lines"])


def order_code_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import order_code_conflicts

    p = _single(spark, source_dir)
    return order_code_conflicts(p.order_code_map, p.sources["invoice_lines"])


def orphan_web_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import orphan_web_orders

    src = load_sources(spark, source_dir)
    return orphan_web_orders(src["web_tracking"], src["invoice_lines"], src["invoice_archive"])


def duplicate_invoice_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import duplicate_invoice_lines

    return duplicate_invoice_lines(load_sources(spark, source_dir)["invoice_lines"])


def late_arrival_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.diagnostics import late_arrival_profile

    src = load_sources(spark, source_dir)
    return late_arrival_profile(src["web_tracking"], src["crm_sends"])


def validate_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per checked column; failing values are also written to a
    quarantine table when the session has a shared checkpoint folder."""
    from attribly.plans.storage import checkpoint_root, table_path
    from attribly.plans.store import source_tag
    from attribly.sources.validation import quarantine_rows, validation_counts

    src = load_sources(spark, source_dir)
    if checkpoint_root(spark):
        quarantine_rows(src).write.mode("overwrite").parquet(
            table_path(spark, "tables", f"quarantine-{source_tag(source_dir)}")
        )
    return validation_counts(src)


# --- report views ----------------------------------------------------------
def _report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipeline(spark, source_dir).campaign_report


def top_campaigns_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.report_views import top_campaigns_by_revenue

    return top_campaigns_by_revenue(_report(spark, source_dir))


def campaign_funnel_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.report_views import campaign_funnel_rates

    return campaign_funnel_rates(_report(spark, source_dir))


def channel_country_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.report_views import channel_country_mix

    return channel_country_mix(_report(spark, source_dir))


def untracked_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.report_views import untracked_share

    return untracked_share(_pipeline(spark, source_dir).report_with_origin)


def unmapped_dimensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.report_views import unmapped_dimensions

    return unmapped_dimensions(_report(spark, source_dir))


def campaign_monthly_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.report_views import campaign_monthly_summary

    return campaign_monthly_summary(_report(spark, source_dir))


def report_monthly_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.report_views import report_monthly_rollup

    return report_monthly_rollup(_report(spark, source_dir))


def revenue_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.forecast import revenue_forecast

    return revenue_forecast(_report(spark, source_dir))


def country_inference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.country_model import country_inference

    p = _single(spark, source_dir)
    return country_inference(p.crm_monthly, p.sources["legacy_campaigns"])


# --- sketches and graphs ---------------------------------------------------
def approx_orders_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.approx import approx_orders_monthly

    return approx_orders_monthly(_single(spark, source_dir).match_orders)


def approx_web_orders_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.approx import approx_web_orders_monthly

    return approx_web_orders_monthly(load_sources(spark, source_dir)["web_tracking"])


def subscription_chain_roots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from attribly.operators.chains import subscription_chain_roots
    from attribly.plans.storage import reliable_checkpoint

    src = load_sources(spark, source_dir)
    return subscription_chain_roots(src["invoice_lines"], src["invoice_archive"], reliable_checkpoint)


# --- revenue that adds up ----------------------------------------------------
def campaign_revenue_once_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _pipeline(spark, source_dir, config)
    coded = sales.with_order_codes(p.stitch_sales, web.order_code_pairs(p.sources["web_tracking"]), p.frequent_order_ids)
    return credit.campaign_revenue_once(coded, p.crm_monthly, p.sources["legacy_campaigns"], p.fx_rates, config)


def campaign_returns_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _single(spark, source_dir, config)
    tables = [p.sources[name] for name in ("invoice_lines", "invoice_archive", "customer_segments")]
    returned = sales.stitch_sales(*tables, config, segments_row_bound=p.segment_rows, returns=True)
    returned = sales.match_orders(returned, web.order_code_pairs(p.sources["web_tracking"]), p.frequent_order_ids)
    return credit.campaign_returns(p.match_orders, returned, p.fx_rates)


def revenue_at_sale_rate_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _single(spark, source_dir, config)
    return credit.revenue_at_sale_rate(p.match_orders, p.sources["exchange_rates"])


def report_restatements_job(
    spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG, as_of: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """How published months changed since ``as_of`` (a time in the session's zone)."""
    now = _pipeline(spark, source_dir, config)
    then = ReportPipeline(now.sources.as_of(as_of), config)
    return report_views.report_restatements(then.campaign_report, now.campaign_report, as_of)


def tracking_code_repair_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _single(spark, source_dir, config)
    coverage = diagnostics.tracking_code_coverage(*(p.sources[name] for name in ("crm_sends", "web_tracking", "legacy_campaigns")))
    revenue = p.revenue_monthly.where(F.col("month") >= F.lit(config.cutover))
    return code_repair.tracking_code_repair(coverage, revenue, materialize)


def subscription_value_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _single(spark, source_dir, config)
    roots = chains.subscription_chain_roots(p.sources["invoice_lines"], p.sources["invoice_archive"], reliable_checkpoint)
    return credit.subscription_value(p.stitch_sales, roots, web.order_code_pairs(p.sources["web_tracking"]), p.fx_rates)


# --- buyers and the life of campaigns ----------------------------------------
def _code_buyers(spark: SparkSession, source_dir: str, config: ReportConfig) -> DataFrame:
    src = load_sources(spark, source_dir)
    return buyers.code_buyers(src["invoice_lines"], web.order_code_pairs(src["web_tracking"]), config)


def campaign_buyers_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stores one summary per code and month and answers every period from them."""
    summaries = reliable_checkpoint(buyers.buyer_summaries(_code_buyers(spark, source_dir, config)), "buyer_summaries")
    return buyers.buyers_by_period(summaries)


def campaign_overlap_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return buyers.campaign_overlap(_code_buyers(spark, source_dir, config), materialize)


def expected_campaign_revenue_job(
    spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG, last_month: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Revenue that campaigns will have earned, judged from sales up to ``last_month``, the last full month."""
    p = _pipeline(spark, source_dir, config)
    return campaign_history.expected_campaign_revenue(p.crm_monthly, p.revenue_monthly, p.revenue_by_type, last_month, materialize, config)


def send_to_purchase_delay_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _single(spark, source_dir, config)
    coded = sales.with_order_codes(p.stitch_sales, web.order_code_pairs(p.sources["web_tracking"]), p.frequent_order_ids)
    return campaign_history.send_to_purchase_delay(coded, p.latest_upload, config)


def click_rate_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_history.click_rate_breaks(_single(spark, source_dir).crm_monthly)


def source_arrival_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return diagnostics.source_arrival_gaps({name: src[name].select(column) for name, column in ARRIVAL_COLUMNS.items()})
