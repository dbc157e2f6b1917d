"""Column rules and diagnostics against their direct SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from attribly.plans import jobs, report_sql

from compare import assert_same_bag

PAIRS = [
    ("load_sources", jobs.load_sources_job, report_sql.LOAD_SOURCES_SQL),
    ("clean_delivery_label", jobs.clean_delivery_label_job, report_sql.CLEAN_DELIVERY_LABEL_SQL),
    ("parse_send_month", jobs.parse_send_month_job, report_sql.PARSE_SEND_MONTH_SQL),
    ("normalize_channel", jobs.normalize_channel_job, report_sql.NORMALIZE_CHANNEL_SQL),
    ("country_from_name", jobs.country_from_name_job, report_sql.COUNTRY_FROM_NAME_SQL),
    ("normalize_tracking_code", jobs.normalize_tracking_code_job, report_sql.NORMALIZE_TRACKING_CODE_SQL),
    ("parse_sales_date", jobs.parse_sales_date_job, report_sql.PARSE_SALES_DATE_SQL),
    ("fx_rate_anomalies", jobs.fx_rate_anomalies_job, report_sql.FX_RATE_ANOMALIES_SQL),
    ("segment_conflicts", jobs.segment_conflicts_job, report_sql.SEGMENT_CONFLICTS_SQL),
    ("orphan_web_orders", jobs.orphan_web_orders_job, report_sql.ORPHAN_WEB_ORDERS_SQL),
    ("duplicate_invoice_lines", jobs.duplicate_invoice_lines_job, report_sql.DUPLICATE_INVOICE_LINES_SQL),
    ("late_arrival_profile", jobs.late_arrival_profile_job, report_sql.LATE_ARRIVAL_PROFILE_SQL),
    ("validate_sources", jobs.validate_sources_job, report_sql.VALIDATE_SOURCES_SQL),
    ("subscription_chain_roots", jobs.subscription_chain_roots_job, report_sql.SUBSCRIPTION_CHAIN_ROOTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, sf001, name, job, sql):
    assert_same_bag(job(spark, sf001), sf001, sql)


ODD_PAIRS = [p for p in PAIRS if p[0] in {"validate_sources", "duplicate_invoice_lines"}]


@pytest.mark.parametrize("name,job,sql", ODD_PAIRS, ids=[p[0] for p in ODD_PAIRS])
def test_query_matches_sql_on_odd_tables(spark, odd, name, job, sql):
    assert_same_bag(job(spark, odd), odd, sql)


STORED_PAIRS = [
    ("web_hits_dedup_stream", "attribly.streaming.web", "web_hits_dedup_stream_job", report_sql.WEB_HITS_DEDUP_SQL),
]


@pytest.mark.parametrize("name,module,func,sql", STORED_PAIRS, ids=[p[0] for p in STORED_PAIRS])
def test_stored_and_streamed_results_match_sql(spark, sf001, name, module, func, sql):
    import importlib

    job = getattr(importlib.import_module(module), func)
    assert_same_bag(job(spark, sf001), sf001, sql)
