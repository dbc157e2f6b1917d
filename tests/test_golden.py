"""The whole report on a small hand-checked input covering every branch."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from attribly.plans.pipeline import ReportPipeline

from fixtures import GOLDEN, sources

N = None

# Expected report rows: ecommerce, date, campaign, brand, label, code, country, type, then the ten measures.
EXPECTED = [
    ("ACME-UK", "2024-07-01", "GB_SUMMER", "acme", "SUMMER SALE", "crm_email_summer", "UK", "EMAIL", 95, 50, 35, 12, 9, 100, 80, 1, 1, 10),
    ("ACME-FR", "2024-09-01", "FLASH", "acme", "FLASH CN", "crm_email_flash", "FR", "SMS", 50, 0, 0, 5, 4, N, N, N, N, N),
    ("ACME-UK", "2024-05-01", "WELCOME", "acme", "WELCOME", "crm|email|welcome", "UK", "SMS", 10, 5, 4, 2, 1, 10, 8, 1, 0, 3),
    ("ACME-UK", "2024-08-01", "WELCOME", "acme", "WELCOME", "crm_email_welcome", "UK", "SMS", N, N, N, N, N, 25, 25, 1, N, N),
    ("ACME-UK", "2024-07-01", "GB_SUMMER", "acme", "SUMMER SALE", "crm_email_summer", "UK", "EMAIL", 0, 0, 0, 0, 0, 50, 40, 1, 0, 0),
    ("ACME-UK", "2024-09-01", "GB_SUMMER", "acme", "SUMMER SALE", "crm_email_summer", "UK", "EMAIL", 0, 0, 0, 0, 0, 20, 16, 1, 0, 0),
    ("ACME-IT", "2024-08-01", "IT_PROMO", "acme", "PROMO", "crm_email_promo", "IT", "EMAIL", 0, 0, 0, 0, 0, 30, 30, 1, 0, 4),
    ("ACME-IT", "2024-08-01", "IT_PROMO", "acme", "PROMO OLD", "crm|email|promo_old", "IT", "EMAIL", 0, 0, 0, 0, 0, 12, 12, 1, 1, 6),
    ("ACME-IT", "2024-08-01", "IT_PROMO", "acme", "PROMO OLD", "crm|email|promo_old", "IT", "EMAIL", 200, 70, 55, 18, 14, 0, 0, 0, 0, 0),
    ("ACME-UK", "2024-07-01", "GB_SUMMER", "acme", "", "", "UK", "EMAIL", 0, 0, 0, 0, 0, 5, 4, 0, 0, 0),
]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, Decimal):
            v = float(v)
        if isinstance(v, dt.date):
            v = v.isoformat()
        if isinstance(v, int) and not isinstance(v, bool):
            v = float(v)
        out.append(v)
    return tuple(out)


def test_golden_report(spark):
    report = ReportPipeline(sources(spark, **GOLDEN)).campaign_report
    got = Counter(_norm(r) for r in report.collect())
    assert got == Counter(_norm(r) for r in EXPECTED)


def test_golden_report_columns_and_types(spark):
    report = ReportPipeline(sources(spark, **GOLDEN)).campaign_report
    assert report.columns[:8] == [
        "ecommerce", "date", "campaign", "brand", "delivery_label", "tracking_code", "country", "type",
    ]
    assert {f.dataType.simpleString() for f in report.schema.fields[8:]} == {"decimal(38,9)"}


def test_archived_sales_never_reach_the_report_but_feed_monthly_revenue(spark):
    p = ReportPipeline(sources(spark, **GOLDEN))
    june = [r for r in p.revenue_monthly.collect() if r["month"] == dt.date(2024, 6, 1)]
    assert len(june) == 1 and june[0]["code"] == "crm_email_summer"
    assert float(june[0]["revenue_local"]) == 500.0 and float(june[0]["revenue"]) == 625.0
