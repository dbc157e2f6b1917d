"""Sketches, subscription chains, forecast and country model against exact or
brute-force answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from attribly.operators.approx import approx_orders_monthly, approx_web_orders_monthly
from attribly.operators.chains import subscription_chain_roots
from attribly.operators.country_model import country_inference, holdout_accuracy, predict, train
from attribly.operators.forecast import revenue_forecast
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.storage import reliable_checkpoint
from attribly.sources import load_sources


def test_approx_orders_within_five_percent(spark, sf001):
    p = ReportPipeline.from_dir(spark, sf001)
    exact = {(r["month"], r["code"]): r["orders"] for r in p.revenue_monthly.collect()}
    est = {(r["month"], r["code"]): r["orders_estimate"] for r in approx_orders_monthly(p.rated_sales).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * max(n, 1), (k, n, est[k])


def test_approx_web_orders_within_five_percent(spark, sf001):
    hits = load_sources(spark, sf001)["web_tracking"]
    from pyspark.sql import functions as F

    from attribly.functions import month_of_date, normalize_code

    exact = {
        (r["code"], r["month"]): r["n"]
        for r in hits.groupBy(normalize_code("tracking_code").alias("code"), month_of_date("date").alias("month"))
        .agg(F.count_distinct("order_id_string").alias("n"))
        .collect()
    }
    est = {(r["code"], r["month"]): r["orders_estimate"] for r in approx_web_orders_monthly(hits).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert (n == 0 and est[k] == 0) or abs(est[k] - n) <= 0.05 * n


def _union_find_roots(pairs, orders):
    parent = {o: o for o in orders}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a in parent and b in parent and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    roots = {o: find(o) for o in orders}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {o: (r, sizes[r]) for o, r in roots.items()}


def test_subscription_chains_match_union_find(spark, sf0001):
    src = load_sources(spark, sf0001)
    lines, archive = src["invoice_lines"], src["invoice_archive"]
    pairs = [
        (r[0], r[1])
        for df in (lines, archive)
        for r in df.select("customer_purchase_order_number", "your_reference").collect()
    ]
    orders = {a for a, _ in pairs if a is not None}
    want = _union_find_roots([(a, b) for a, b in pairs if a is not None and b is not None], orders)
    got = {r["order_number"]: (r["root_order"], r["group_size"]) for r in
           subscription_chain_roots(lines, archive, reliable_checkpoint).collect()}
    assert got == want


def test_forecast_continues_a_linear_trend(spark):
    rows = [("ACME-IT", dt.date(2024, m, 1), "EMAIL", Decimal(100 + 10 * m)) for m in range(1, 7)]
    report = spark.createDataFrame(rows, "ecommerce string, date date, type string, revenue decimal(38,9)")
    got = {r["month"]: round(r["forecast_revenue"], 6) for r in revenue_forecast(report, horizon=2).collect()}
    assert got == {dt.date(2024, 7, 1): 170.0, dt.date(2024, 8, 1): 180.0}


def test_country_model_beats_the_majority_class_on_held_out_rows(spark, sf001):
    p = ReportPipeline.from_dir(spark, sf001)
    legacy = p.sources["legacy_campaigns"]
    acc = holdout_accuracy(p.crm_monthly, legacy)
    from attribly.operators.country_model import UNRESOLVED, campaign_rows

    rows = campaign_rows(p.crm_monthly, legacy)
    labelled = rows.where(~rows["rule_country"].isin(*UNRESOLVED))
    counts = [r["count"] for r in labelled.groupBy("rule_country").count().collect()]
    assert acc > max(counts) / sum(counts)
    predicted = country_inference(p.crm_monthly, legacy).collect()
    assert all(r["predicted_country"] not in UNRESOLVED for r in predicted)
    # Every report row without a country finds its prediction.
    report = p.campaign_report.where(p.campaign_report["country"].isin(*UNRESOLVED) & p.campaign_report["tracking_code"].isNotNull())
    keys = {(r["campaign"], r["delivery_label"], r["tracking_code"]) for r in predicted}
    wanted = {tuple(r) for r in report.where("tracking_code != ''").select("campaign", "delivery_label", "tracking_code").distinct().collect()}
    assert wanted and wanted <= keys


def test_forecast_starts_after_the_last_report_month_and_counts_gaps_as_zero(spark):
    rows = [("A", dt.date(2024, 6, 1), "EMAIL", Decimal(7)), ("B", dt.date(2024, 3, 1), "SMS", Decimal(9)), ("C", None, "SMS", Decimal(1))]
    report = spark.createDataFrame(rows, "ecommerce string, date date, type string, revenue decimal(38,9)")
    got = {tuple(r) for r in revenue_forecast(report, horizon=1).select("ecommerce", "month", "history_months", "forecast_revenue").collect()}
    assert got == {("A", dt.date(2024, 7, 1), 1, 7.0), ("B", dt.date(2024, 7, 1), 4, 0.0)}


def test_cohorts_and_quality_gate_on_hand_computed_rows(spark):
    from attribly.operators.attribution import deferred_pairs
    from attribly.operators.diagnostics import campaign_cohort_revenue
    from attribly.plans.quality import report_quality_gate
    from fixtures import GOLDEN, sources

    p = ReportPipeline(sources(spark, **GOLDEN))
    cohorts = campaign_cohort_revenue(deferred_pairs(p.crm_monthly, p.revenue_by_type, p.config)).collect()
    # The July send earns 50 euros in August and 20 in September.
    got = {(r["send_month"].month, r["months_since_send"]): (float(r["revenue"]), r["orders"], round(r["cumulative_share"], 6)) for r in cohorts}
    assert got == {(7, 1): (50.0, 1, round(50 / 70, 6)), (7, 2): (20.0, 1, 1.0)}
    # Only the August invoice of 99 has no code: 99 of 50 + 30 + 25 + 99 euros.
    gate = report_quality_gate(p, max_share=0.4).first()
    assert (gate["bad_values"], gate["worst_month"], round(gate["worst_share"], 6), gate["publish"]) == (0, dt.date(2024, 8, 1), round(99 / 204, 6), False)
    assert round(gate["unattributed_share"], 6) == round(99 / 324, 6)
    assert report_quality_gate(p).first()["publish"]


def test_no_country_is_predicted_without_resolved_rows(spark):
    rows = spark.createDataFrame([("BQ", "summer", "sale", "a_b_c", "NOT SET")], "source string, campaign string, delivery_label string, tracking_code string, rule_country string")
    assert predict(rows, *train(rows.limit(0))).collect() == []
