"""Buyers, subscriptions, delays, expected revenue, click-rate levels and arrival gaps against plain Python.

All built rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest

from attribly.operators import sales, web
from attribly.operators.buyers import buyer_summaries, buyers_by_period, campaign_overlap
from attribly.operators.campaign_history import click_rate_breaks, level_ends, send_to_purchase_delay
from attribly.operators.diagnostics import source_arrival_gaps
from attribly.plans import jobs
from attribly.plans.pipeline import ReportPipeline

D = dt.date
CUTOVER = D(2024, 7, 1)


def month_later(month: D, n: int) -> D:
    at = month.year * 12 + month.month - 1 + n
    return D(at // 12, at % 12 + 1, 1)


@pytest.fixture(scope="module", params=["odd", "sf0001"])
def case(spark, request):
    """A folder of tables, its pipeline, and the codes of each web order."""
    folder = request.getfixturevalue(request.param)
    pipeline = ReportPipeline.from_dir(spark, folder)
    codes = defaultdict(set)
    for r in pipeline.order_code_map.collect():
        if r.order_id_string is not None:
            codes[r.order_id_string].add(r.code)
    return folder, pipeline, codes


def buyers_of_months(case) -> dict:
    """Buyers per (code, month) from the invoice lines themselves."""
    _, pipeline, codes = case
    found = defaultdict(set)
    for r in pipeline.sources["invoice_lines"].collect():
        day = D.fromisoformat(r.accrual_dt.replace(".", "-")) if r.accrual_dt else None
        if day and day >= CUTOVER and r.qta and float(r.qta) > 0:
            for code in codes.get(r.customer_purchase_order_number, set()) | codes.get(r.your_reference, set()) or {None}:
                found[code, day.replace(day=1)].add(r.sold_to)
    return found


def test_buyers_of_any_period(spark, case):
    starts = {"month": lambda m: m, "quarter": lambda m: D(m.year, (m.month - 1) // 3 * 3 + 1, 1), "year": lambda m: D(m.year, 1, 1)}
    exact = defaultdict(set)
    for (code, month), who in buyers_of_months(case).items():
        for period, start in starts.items():
            exact[code, period, start(month)] |= who
    length = {"month": 1, "quarter": 3, "year": 12}
    expected = {k: (len(who), len(who & exact.get((k[0], k[1], month_later(k[2], -length[k[1]])), set()))) for k, who in list(exact.items())}
    got = {(r.code, r.period, r.period_start): (r.buyers, r.returning) for r in jobs.campaign_buyers_job(spark, case[0]).collect()}
    assert got == expected and len(got) > 20


def test_large_groups_of_buyers_are_estimated(spark):
    """60,000 buyers in January, 60,000 in February, 20,000 of them in both."""
    rows = spark.range(60000).selectExpr("date'2025-01-01' month", "cast(id as string) sold_to", "array('a') codes").unionAll(
        spark.range(40000, 100000).selectExpr("date'2025-02-01' month", "cast(id as string) sold_to", "array('a') codes"))
    got = {(r.period, r.period_start.month): (r.buyers, r.returning) for r in buyers_by_period(buyer_summaries(rows)).collect()}
    assert got["month", 2] == (pytest.approx(60000, rel=0.05), pytest.approx(20000, abs=5000))
    assert got["quarter", 1] == (pytest.approx(100000, rel=0.05), 0)


def test_codes_that_share_buyers(spark, case):
    owners = defaultdict(set)
    for (code, _), who in buyers_of_months(case).items():
        if code is not None:
            owners[code] |= who
    everyone = len(set().union(*owners.values()))
    expected = {}
    for a, b in itertools.combinations(sorted(owners), 2):
        if shared := len(owners[a] & owners[b]):
            x, y = len(owners[a]), len(owners[b])
            expected[a, b] = (shared, pytest.approx(shared / x), pytest.approx(shared / y), pytest.approx(shared * everyone / x / y))
    got = jobs.campaign_overlap_job(spark, case[0]).collect()
    assert {(r.code_a, r.code_b): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_overlap_counts_buyers_once(spark):
    rows = [("x", ["b", "a"]), ("x", ["a", None]), ("y", ["a", "b"]), ("z", ["a"]), ("w", ["c", "b"]), ("v", [])]
    found = campaign_overlap(spark.createDataFrame(rows, "sold_to string, codes array<string>"), lambda df: df).collect()
    assert {tuple(r) for r in found} == {("a", "b", 2, 2 / 3, 2 / 3, 2 * 4 / 3 / 3), ("b", "c", 1, 1 / 3, 1.0, 4 / 3)}


def test_subscriptions_hold_all_their_renewals(spark, case):
    folder, pipeline, codes = case
    root = {r.order_number: r.root_order for r in jobs.subscription_chain_roots_job(spark, folder).collect()}
    rates = defaultdict(set)
    for r in pipeline.fx_rates.collect():
        rates[r.org_cod].add(float(r.cambio))
    types = {(r[0], r[1]): r.transaction_type for r in sales.classify_transactions(pipeline.sources["invoice_lines"], pipeline.sources["invoice_archive"]).collect()}
    orders = defaultdict(list)
    for r in pipeline.stitch_sales.collect():
        if r.customer_purchase_order_number is not None:
            first = types[r.customer_purchase_order_number, r.your_reference] == "Sub first"
            orders[r.customer_purchase_order_number].append((r.date, first, (r.netto or 0) / (mean(rates[r.org_cod]) if r.org_cod in rates else 1)))
    chains = defaultdict(set)
    for order in orders:
        chains[root[order]].add(order)
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for start, members in chains.items():
        if any(first for _, first, _ in orders.get(start, [])):
            for code in codes.get(start, set()) - {None} or {None}:
                row = expected[min(o[0] for o in orders[start]).replace(day=1), code]
                row[0] += 1
                row[1] += len(members) - 1
                row[2] += sum(o[2] for o in orders[start])
                row[3] += sum(o[2] for m in members - {start} for o in orders[m])
    got = {(r.start_month, r.code): list(r)[2:] for r in jobs.subscription_value_job(spark, folder).collect()}
    assert got == {k: [pytest.approx(v, abs=1e-6) for v in row] for k, row in expected.items()} and any(row[1] for row in expected.values())


def test_revenue_still_to_come(spark, case):
    folder, pipeline, _ = case
    last = D(2025, 6, 1)
    same = {(r.code, r.month): float(r.revenue or 0) for r in pipeline.revenue_monthly.collect()}
    typed = defaultdict(float)
    for r in pipeline.revenue_by_type.collect():
        typed[r.code, r.month] += float(r.revenue or 0)
    ages = {month_later(CUTOVER, n): 11 - n for n in range(12)}
    by_age, campaigns = defaultdict(float), defaultdict(float)
    for r in pipeline.crm_monthly.collect():
        if r.month in ages:
            for age in range(ages[r.month] + 1):
                credit = (typed if age else same).get((r.code, month_later(r.month, age)), 0.0) if r.code is not None else 0.0
                by_age[r.month, age] += credit
                campaigns[r.campaign and r.campaign.upper(), r.month] += credit

    def total(month, age):
        return sum(by_age[month, a] for a in range(age + 1))

    growth = []
    for age in range(11):
        old = [m for m in ages if ages[m] > age]
        before = sum(total(m, age) for m in old)
        growth.append(sum(total(m, age + 1) for m in old) / before if before else 1.0)
    expected = {(c, m): (ages[m], pytest.approx(v), pytest.approx(v * math.prod(growth[ages[m]:]))) for (c, m), v in campaigns.items()}
    got = {(r.campaign, r.send_month): tuple(r)[2:] for r in jobs.expected_campaign_revenue_job(spark, folder, last_month=last).collect()}
    assert got == expected and any(v for v in campaigns.values())


def test_delay_follows_the_latest_send(spark, case):
    folder, pipeline, _ = case
    sent = defaultdict(set)
    for r in pipeline.latest_upload.selectExpr("code", "data_invio", "upper(nome_campagna) campaign").collect():
        parts = r.data_invio.split("/")
        if r.code is not None and len(parts) != 2:
            sent[r.code].add((D(int(parts[2]), int(parts[1]), int(parts[0])) if len(parts) > 2 else D.fromisoformat(r.data_invio[:10]), r.campaign))
    delays = defaultdict(list)
    for r in sales.with_order_codes(pipeline.stitch_sales, web.order_code_pairs(pipeline.sources["web_tracking"])).collect():
        for code in {m.code for m in r.codes} if r.date >= CUTOVER else ():
            days = [day for day, _ in sent.get(code, ()) if day <= r.date]
            for campaign in {c for day, c in sent[code] if day == max(days)} if days else ():
                delays[campaign].append((r.date - max(days)).days)
    got = jobs.send_to_purchase_delay_job(spark, folder).collect()
    assert {r.campaign: r.sales for r in got} == {c: len(v) for c, v in delays.items()} and got
    for r in got:
        days = np.array(delays[r.campaign])
        for quantile, estimate in ((0.5, r.median_days), (0.9, r.p90_days)):
            assert (days < estimate).mean() <= quantile <= (days <= estimate).mean()


def test_a_send_on_the_day_of_sale_counts(spark):
    sold = spark.createDataFrame([(D(2024, 8, 5), [("a",), ("a",), (None,)]), (D(2024, 8, 9), [("a",)]), (D(2024, 6, 9), [("a",)]), (D(2024, 8, 1), [("late",)])], "date date, codes array<struct<code:string>>")
    sends = spark.createDataFrame([("a", "05/08/2024", "x"), ("a", "2024-08-05", "Y"), ("a", "01/06/2024", "old"), ("late", "02/08/2024", "x"), (None, "01/08/2024", "z")], "code string, data_invio string, nome_campagna string")
    assert {tuple(r) for r in send_to_purchase_delay(sold, sends).collect()} == {("X", 2, 0.0, 4.0), ("Y", 2, 0.0, 4.0)}


def test_levels_are_the_cheapest_cut():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randint(1, 8)
        values = [rng.choice((0.1, 0.1, 0.3, 0.31, rng.random())) for _ in range(n)]
        noise = mean((a - b) ** 2 for a, b in zip(values, values[1:])) / 2 if n > 1 else 0
        options = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            options.append((sum(sum((v - mean(r)) ** 2 for v in r) + 2 * noise * math.log(n) for r in runs), len(runs), [*cuts, n]))
        least = min(o[0] for o in options)
        assert level_ends(np.array(values)) == min(o[1:] for o in options if o[0] < least + 1e-12)[1]


def test_click_rate_levels(spark):
    rates = [10, 11, 10, 30, 31, 30, 31]
    rows = [("Spring" if n % 2 else "SPRING", month_later(D(2024, 1, 1), n + (n > 4)), 100, r) for n, r in enumerate(rates)]
    rows += [("one", D(2024, 1, 1), 50, None), ("one", D(2024, 2, 1), 0, 3), ("one", None, 5, 5)]
    got = click_rate_breaks(spark.createDataFrame(rows, "campaign string, month date, delivered int, uniqueclick int")).collect()
    low, high = pytest.approx(31 / 300), pytest.approx(0.305)
    assert sorted(map(tuple, got)) == [
        ("ONE", D(2024, 1, 1), D(2024, 1, 1), 1, 0.0, None),
        ("SPRING", D(2024, 1, 1), D(2024, 3, 1), 3, low, None), ("SPRING", D(2024, 4, 1), D(2024, 8, 1), 4, high, pytest.approx(0.305 - 31 / 300))]


def test_arrival_gaps(spark, case):
    rng = random.Random(5)
    start = D(2024, 1, 1)
    counts = {"web": [rng.choice((0, 1, 2, 6, 7, 8)) for _ in range(90)], "crm": [2] * 40 + [0] * 3 + [1, 2]}
    counts["web"][0] = counts["web"][-1] = 3
    arrivals = {s: spark.createDataFrame([(start + dt.timedelta(d),) for d, n in enumerate(c) for _ in range(n)] + [(None,)], "at date") for s, c in counts.items()}
    expected = set()
    for source, rows in counts.items():
        run = 0
        for day, n in enumerate(rows):
            usual = median(rows[day - 28:day]) if day >= 28 else None
            run = run + 1 if usual is not None and n < usual / 2 else 0
            expected.add((source, start + dt.timedelta(day), n, usual, run > 0, run))
    assert {tuple(r) for r in source_arrival_gaps(arrivals).collect()} == expected
    stored = {r.source: r.n for r in jobs.source_arrival_gaps_job(spark, case[0]).groupBy("source").agg({"rows": "sum"}).toDF("source", "n").collect()}
    assert stored == {name: case[1].sources[name].count() for name in ("invoice_lines", "web_tracking", "crm_sends")}
