"""Revenue that adds up, returns, rates of the day of sale, restatements and code repair.  All built rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from attribly.operators.code_repair import tracking_code_repair
from attribly.operators.credit import campaign_returns, campaign_revenue_once, revenue_at_sale_rate
from attribly.operators.diagnostics import tracking_code_coverage
from attribly.operators.report_views import report_restatements
from attribly.plans import jobs
from attribly.plans.pipeline import ReportPipeline

from fixtures import T, hit, legacy, send, sources, url

D = dt.date
INVOICE = "org_cod string, invoice_doc_no string, date date, netto double, "
CODES = INVOICE + "codes array<struct<code:string>>"
SENDS = "code string, month date, campaign string"
RATES = "org_cod string, cambio string"


def test_every_sale_is_credited_once(spark, odd):
    """Against plain Python over the rows that the joins start from."""
    p = ReportPipeline.from_dir(spark, odd)
    from attribly.operators import sales, web

    coded = [r.asDict(True) for r in sales.with_order_codes(p.stitch_sales, web.order_code_pairs(p.sources["web_tracking"])).where("date >= '2024-07-01'").collect()]
    rates = defaultdict(set)
    for r in p.fx_rates.collect():
        rates[r.org_cod].add(Decimal(r.cambio))
    sent, known = defaultdict(set), set()
    for r in p.crm_monthly.collect():
        known.add(r.code)
        if r.campaign and r.code and r.month and r.month >= D(2024, 7, 1):
            sent[r.code, r.month].add(r.campaign.upper())
    legacy = defaultdict(set)
    for r in p.sources["legacy_campaigns"].collect():
        code = (r.tracking_code or "").replace("|", "_")
        if r.campaign and code not in known:
            legacy[code].add(r.campaign.upper())
    revenue, number = defaultdict(float), defaultdict(float)
    for sale in coded:
        month, codes = sale["date"].replace(day=1), {m["code"] for m in sale["codes"]} - {None}
        months = [m for c, m in sent if c in codes and m <= month]
        campaigns = set().union(*(sent[c, max(months)] for c in codes if (c, max(months)) in sent)) if months else set().union(*(legacy[c] for c in codes if c in legacy))
        own = rates.get(sale["org_cod"])
        euros = (sale["netto"] or 0) / (float(sum(own) / len(own)) if own else 1)
        for campaign in campaigns or {None}:
            revenue[month, campaign] += euros / max(len(campaigns), 1)
            number[month, campaign] += 1 / max(len(campaigns), 1)
    got = {(r.month, r.campaign): (r.revenue, r.sales) for r in jobs.campaign_revenue_once_job(spark, odd).collect()}
    assert got == {k: (pytest.approx(revenue[k], abs=1e-6), pytest.approx(number[k])) for k in revenue}
    assert sum(n for _, n in got.values()) == pytest.approx(len(coded))


def test_sales_go_to_the_latest_senders(spark):
    sales = spark.createDataFrame(
        [("10", "I1", D(2024, 9, 3), 30.0, [("a",), ("b",), (None,)]), ("20", "I2", D(2024, 9, 4), 8.0, [("a",)]), ("10", "I3", D(2024, 9, 5), 5.0, []),
         ("10", "I4", D(2024, 9, 6), 7.0, [("old",)]), ("10", "I5", D(2024, 8, 6), None, [("b",)]), ("10", "I6", D(2024, 6, 6), 9.0, [("a",)])], CODES)
    sends = spark.createDataFrame([("a", D(2024, 7, 1), "One"), ("a", D(2024, 8, 1), "two"), ("b", D(2024, 8, 1), "Three"), ("b", D(2024, 10, 1), "late"), ("a", D(2024, 9, 1), None)], SENDS)
    legacy = spark.createDataFrame([("old", "was"), ("a", "never"), (None, "x")], "tracking_code string, campaign string")
    rates = spark.createDataFrame([("20", "3"), ("20", "3.0"), ("20", "5")], RATES)
    got = {tuple(r) for r in campaign_revenue_once(sales, sends, legacy, rates).collect()}
    september, august = D(2024, 9, 1), D(2024, 8, 1)
    assert got == {(september, "TWO", 17.0, 1.5), (september, "THREE", 15.0, 0.5), (september, None, 5.0, 1.0), (september, "WAS", 7.0, 1.0), (august, "THREE", 0.0, 1.0)}


def test_returns_and_rates_of_the_sale(spark):
    rows = [("20", "I1", D(2024, 7, 1), 40.0, "a"), ("20", "I2", D(2023, 7, 2), 10.0, "a"), ("10", "I3", D(2023, 7, 3), 6.0, None), ("20", "I4", D(2023, 7, 3), None, None)]
    sales = spark.createDataFrame(rows, INVOICE + "code string")
    returned = spark.createDataFrame([("20", "R1", D(2024, 8, 1), -10.0, "a"), ("20", "R1", D(2024, 8, 2), -2.0, "a"), ("10", "R2", D(2024, 8, 2), -3.0, "b")], INVOICE + "code string")
    rates = spark.createDataFrame([("20", "2")], RATES)
    assert {tuple(r) for r in campaign_returns(sales, returned, rates).collect()} == {("a", 25.0, 6.0, 0.24, 1), ("b", 0.0, 3.0, None, 1), (None, 6.0, 0.0, 0.0, 0)}
    yearly = spark.createDataFrame([("20", "2023", "3"), ("20", "2023", "3.0"), ("20", "2024", "1"), ("010", "2023", "9")], "org_cod string, anno string, cambio string")
    got = {(r.month, r.code): (r.revenue, r.unconverted_local) for r in revenue_at_sale_rate(sales, yearly).collect()}
    assert got == {(D(2024, 7, 1), "a"): (40, 0), (D(2023, 7, 1), "a"): (Decimal("3.333333333"), 0), (D(2023, 7, 1), None): (0, 6)}


def test_restatements(spark, sf0001):
    late = jobs.report_restatements_job(spark, sf0001, as_of=dt.datetime(2030, 1, 1))
    assert late.count() > 50 and late.where("changed").count() == 0
    columns = "ecommerce string, date date, type string, delivered int, opened int, unique_opened int, clicked int, unique_click int, revenue int, revenue_local int, orders int, unsubscribe int, visits int"

    def report(*rows):
        return spark.createDataFrame([(shop, D(2024, month, 1), "EMAIL", n, 0, 0, 0, 0, n, 0, 0, 0, n) for shop, month, n in rows], columns)

    found = report_restatements(report(("a", 1, 5), ("b", 1, 2), ("a", 3, 1)), report(("a", 1, 4), ("a", 1, 1), ("c", 2, 7), (None, 1, 3)), dt.datetime(2024, 3, 1))
    assert {(r.ecommerce, r.date.month, r.delivered_then, r.delivered_now, r.changed) for r in found.collect()} == {
        ("a", 1, 5, 5, False), ("b", 1, 2, None, True), ("c", 2, None, 7, True), (None, 1, None, 3, True)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_code_repair_finds_every_near_code(spark):
    rng = random.Random(4)
    known = ["", "a", "Mail_1&x=2", "mail_1"] + ["".join(rng.choices("abc_1", k=rng.randint(2, 7))) for _ in range(60)]
    lost = ["b", "MAIL_1", "mall_2"] + ["".join(rng.choices("abC_1", k=rng.randint(1, 8))) for _ in range(80)]
    codes = {c: True for c in known} | {c: False for c in lost if c not in known}
    coverage = spark.createDataFrame([(c, k, False) for c, k in codes.items()], "code string, in_crm boolean, in_legacy boolean")
    revenue = spark.createDataFrame([("b", 2), ("b", 3), (None, 9)], "code string, revenue int")
    expected = {}
    for code in (c for c, k in codes.items() if not k):
        near = [(edit_distance(code.lower(), t), k) for k, t in ((k, k.lower().split("&")[0]) for k in set(known)) if t.count("1") == code.count("1") and ("2" in t) == ("2" in code)]
        least = min((d for d, _ in near), default=9)
        if least <= 2:
            same = sorted(k for d, k in near if d == least)
            expected[code] = (same[0], least, len(same), 5.0 if code == "b" else 0.0)
    assert {r.code: tuple(r)[1:] for r in tracking_code_repair(coverage, revenue).collect()} == expected


def test_code_repair_never_broadcasts_the_remainders(spark):
    coverage = spark.createDataFrame([("mail_1", True, False), ("mial_1", False, False)], "code string, in_crm boolean, in_legacy boolean")
    repaired = tracking_code_repair(coverage, spark.createDataFrame([("mial_1", 2)], "code string, revenue int"))
    plan = repaired._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [digits#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [tuple(r) for r in repaired.collect()] == [("mial_1", "mail_1", 2, 1, 2.0)]


def test_code_coverage(spark):
    tables = sources(
        spark,
        crm_sends=[send("c", "l", "01/07/2024", T(2024, 7, 2), url(name), "Email", ("1",) * 6) for name in ("both", "sent", "sent")],
        web_tracking=[hit("crm|email|both|", D(2024, 7, 1), "O1", 2, 0, "h1"), hit("crm_email_both", D(2024, 7, 1), "O1", 3, 0, "h2"), hit("lost", None, None, None, 0, "h3"), hit(None, None, "O2", 9, 0, "h4")],
        legacy_campaigns=[legacy(D(2024, 1, 1), "c", "l", "crm|email|both", "Italy", "IT", None, ("1",) * 9)],
    )
    found = tracking_code_coverage(*(tables[name] for name in ("crm_sends", "web_tracking", "legacy_campaigns")))
    assert {tuple(r) for r in found.collect()} == {("crm_email_both", True, True, True, 1, 5), ("crm_email_sent", True, False, False, 0, 0), ("lost", False, True, False, 0, 0)}
