"""Views and audits of the report on the small hand-worked input (all rows made up)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from attribly.operators import diagnostics, report_views
from attribly.operators.attribution import deferred_pairs
from attribly.operators.crm import upload_revision_audit
from attribly.plans.pipeline import ReportPipeline

from fixtures import GOLDEN, T, line, sources

MEASURES = "delivered int, unique_opened int, unique_click int, revenue int"


@pytest.fixture(scope="module")
def golden(spark):
    return ReportPipeline(sources(spark, **GOLDEN))


def rows(df, *columns):
    """Rows as a set, months as numbers and decimals as floats."""
    found = df.select(*columns or df.columns).collect()
    return {tuple(float(v) if isinstance(v, Decimal) else v.month if hasattr(v, "month") and not hasattr(v, "hour") else v for v in r) for r in found}


def near(expected):
    """Values rounded like those compared with them."""
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in expected}


def test_top_campaigns(spark, golden):
    assert rows(report_views.top_campaigns_by_revenue(golden.campaign_report)) == {
        (5, 1, "WELCOME", 10), (7, 1, "GB_SUMMER", 155), (8, 1, "IT_PROMO", 42), (8, 2, "WELCOME", 25), (9, 1, "GB_SUMMER", 20), (9, 2, "FLASH", 0)}
    tied = spark.createDataFrame([(1, "b", 5), (1, "a", 2), (1, "a", 3), (1, None, 99), (1, "c", 9)], "date int, campaign string, revenue int")
    assert rows(report_views.top_campaigns_by_revenue(tied, top_n=2)) == {(1, 1, "c", 9), (1, 2, "a", 5)}


def test_funnel_rates(golden):
    found = near(rows(report_views.campaign_funnel_rates(golden.campaign_report)))
    assert near({(7, "GB_SUMMER", 95, 35, 9, 155, 35 / 95, 9 / 95, 9 / 35, 155000 / 95), (9, "GB_SUMMER", 0, 0, 0, 20, None, None, None, None),
                 (9, "FLASH", 50, 0, 4, 0, 0.0, 0.08, None, 0.0)}) <= found and len(found) == 6


def test_shares_of_country_channel_and_untracked_revenue(golden):
    mix = near(rows(report_views.channel_country_mix(golden.campaign_report)))
    assert mix == near({(5, "UK", "SMS", 10, 10, 1.0, 1.0), (7, "UK", "EMAIL", 95, 155, 1.0, 1.0), (8, "UK", "SMS", 0, 25, 0.0, 25 / 67), (8, "IT", "EMAIL", 200, 42, 1.0, 42 / 67),
                        (9, "UK", "EMAIL", 0, 20, 0.0, 1.0), (9, "FR", "SMS", 50, 0, 1.0, 0.0)})
    shares = near(rows(report_views.untracked_share(golden.report_with_origin)))
    assert near({("ACME-UK", 7, 155, 5, 5 / 155), ("ACME-IT", 8, 42, 0, 0.0), ("ACME-FR", 9, 0, 0, None)}) <= shares and len(shares) == 6


def test_unmapped_dimensions(spark):
    report = spark.createDataFrame(
        [(1, "NOT SET", "SMS", "a", "c"), (1, "Not Set", None, None, "c"), (1, None, "SMS", "a", None), (2, "IT", "SMS", "a", "c")], "date int, country string, type string, ecommerce string, campaign string")
    assert rows(report_views.unmapped_dimensions(report)) == {(1, 3, 3, 1, 1, 1), (2, 1, 0, 0, 0, 0)}


def test_summary_and_rollup(golden):
    summary = rows(report_views.campaign_monthly_summary(golden.campaign_report))
    assert (7, "GB_SUMMER", "acme", "UK", 95, 50, 35, 12, 9, 155, 124, 2, 1, 10, 3) in summary and len(summary) == 6
    rollup = rows(report_views.report_monthly_rollup(golden.campaign_report))
    assert ("ACME-IT", 8, "EMAIL", 200, 70, 55, 18, 14, 42, 42, 2, 1, 10, 3) in rollup and len(rollup) == 6


def test_deferred_share_and_purchase_types(golden):
    shares = diagnostics.deferred_revenue_share(golden.attribute_same_month, deferred_pairs(golden.crm_monthly, golden.revenue_by_type, golden.config))
    assert near(rows(shares)) == near({("GB_SUMMER", 7, 100, 70, 70 / 170), ("IT_PROMO", 8, 30, 0, 0.0), ("FLASH", 9, 0, 0, None)})
    assert rows(diagnostics.revenue_by_purchase_type(golden.revenue_by_type)) == {
        (6, "Sub first", 625, 500, 1), (7, "Sub first", 100, 80, 1), (8, "Stand alone", 204, 194, 4), (9, "Sub Subsequent", 20, 16, 1)}


def test_reconciliation_with_invoices(golden):
    missing = diagnostics.unattributed_revenue(golden.revenue_monthly, golden.crm_monthly, golden.sources["legacy_campaigns"], golden.config)
    found = diagnostics.revenue_reconciliation(golden.stitch_sales, golden.attribute_same_month, golden.attribute_deferred, golden.attribute_recurring, missing, golden.config)
    # The August invoice without a reference is credited to the July send; only the invoice of 99 reaches no campaign.
    assert rows(found) == {(7, 80, 120, 0), (8, 194, 55, 99), (9, 16, 16, 0)}


def test_orders_with_several_codes(spark):
    codes = spark.createDataFrame([("O1", "a"), ("O1", "b"), ("O2", "a"), ("O2", None), ("O3", "a"), ("O3", "b"), ("O3", "c"), (None, "a"), (None, "b")], "order_id_string string, code string")
    lines = sources(spark, invoice_lines=[line("1", "O1", "I1", "O1", "2024.08.01", "1", "1"), line("1", "O9", "I2", "O1", "2024.08.01", "1", "1"), line("1", "O1", "I1", "", "2024.08.01", "1", "1")])["invoice_lines"]
    assert rows(diagnostics.order_code_conflicts(codes, lines)) == {("O1", 2, 2), ("O3", 3, 0)}


def test_upload_revisions(golden):
    found = rows(upload_revision_audit(golden.sources["crm_sends"]))
    assert ("GB_summer", "crm_email_summer", "15/07/2024", 2, 2, T(2024, 7, 16), T(2024, 7, 17), 1, 90, 95) in found and len(found) == 3
