"""Operator behaviour on small tables built by the tests (all rows made up)."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attribly.operators import crm, reconcile, sales
from attribly.operators.sets import where_not_in
from attribly.plans.pipeline import ReportPipeline

from fixtures import D, T, hit, legacy, line, send, sources, url


def test_latest_upload_keeps_ties_and_is_idempotent(spark):
    rows = [
        send("c", "L", "01/08/2024", T(2024, 8, 2), url("a"), "Email", ("1", "1", "1", "1", "1", "1")),
        send("c", "L2", "01/08/2024", T(2024, 8, 3), url("a"), "SMS", ("2", "2", "2", "2", "2", "2")),
        send("c", "L3", "01/08/2024", T(2024, 8, 3), url("a"), "Email", ("3", "3", "3", "3", "3", "3")),
        send("c", "L", "2024-08-01", T(2024, 8, 1), url("a"), "Email", ("4", "4", "4", "4", "4", "4")),
    ]
    src = sources(spark, crm_sends=rows)
    latest = crm.latest_upload(src["crm_sends"])
    assert sorted(r["delivered"] for r in latest.collect()) == ["2", "3", "4"]
    again = crm.newest_uploads(latest)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest.collect()))


def test_segment_with_two_descriptions_doubles_the_amount(spark):
    src = sources(
        spark,
        invoice_lines=[line("20", "O1", "I1", "O1", "2024.07.16", "80", "1", segment="C2")],
        customer_segments=[("C2", "Retail", "L1"), ("C2", "Retail shop", "L1"), ("C2", "Retail", "L1")],
    )
    totals = sales.stitch_sales(src["invoice_lines"], src["invoice_archive"], src["customer_segments"])
    assert [r["netto"] for r in totals.collect()] == [160.0]


def test_cutover_split_and_returns(spark):
    src = sources(
        spark,
        invoice_lines=[line("20", "O1", "I1", "O1", "2024.07.01", "10", "1"),
                       line("20", "O2", "I2", "O2", "2024.07.02", "10", "0"),
                       line("20", "O3", "I3", "O3", "2024.06.30", "10", "1")],
        invoice_archive=[("20", "O1", "I1", "O1", "2024-07-01", "10", "1", "M"),
                         ("20", "O4", "I4", "O4", "2024-06-30 10:00:00", "7", "2.000", "M")],
    )
    totals = sales.stitch_sales(src["invoice_lines"], src["invoice_archive"], src["customer_segments"])
    assert sorted((r["invoice_doc_no"], r["netto"]) for r in totals.collect()) == [("I1", 10.0), ("I4", 7.0)]


def test_order_and_reference_with_one_code_double_revenue_not_orders(spark):
    src = sources(
        spark,
        invoice_lines=[line("30", "O1", "I1", "O2", "2024.07.16", "100", "1")],
        web_tracking=[hit("crm|x", D(2024, 7, 1), "O1", 1, 0, "h1"), hit("crm|x", D(2024, 7, 1), "O2", 1, 0, "h2")],
    )
    p = ReportPipeline(src)
    (row,) = p.revenue_monthly.collect()
    assert float(row["revenue_local"]) == 200.0 and row["orders"] == 1


def test_average_rate_and_missing_rates(spark):
    # Two rates for one org repeat the row; a group mixing a rate and no rate divides by the average.
    src = sources(
        spark,
        invoice_lines=[line("20", "O1", "I1", "", "2024.07.16", "100", "1"),
                       line("40", "O2", "I2", "", "2024.07.17", "100", "1"),
                       line("50", "O3", "I3", "", "2024.07.18", "100", "1")],
        exchange_rates=[("20", "2025", "0.5"), ("20", "2025", "1.5"), ("40", "2025", "0.5"), ("50", "2025", "3")],
        web_tracking=[hit("a", D(2024, 7, 1), "O1", 1, 0, "h1"), hit("b", D(2024, 7, 1), "O2", 1, 0, "h2"),
                      hit("b", D(2024, 7, 1), "O4", 1, 0, "h4"), hit("c", D(2024, 7, 1), "O3", 1, 0, "h3")],
    )
    p = ReportPipeline(src)
    got = {r["code"]: (float(r["revenue_local"]), r["revenue"]) for r in p.revenue_monthly.collect()}
    assert got["a"] == (200.0, Decimal("200.000000000"))
    assert got["b"] == (100.0, Decimal("200.000000000"))
    assert got["c"] == (100.0, Decimal("33.333333333"))


def test_where_not_in_follows_sql(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "k string")

    def kept(keys):
        kdf = spark.createDataFrame([(k,) for k in keys], "k string")
        return sorted(r[0] or "<null>" for r in where_not_in(rows, F.col("k"), kdf, "k").collect())

    assert kept([]) == ["<null>", "a", "b"]
    assert kept(["a"]) == ["b"]
    assert kept(["a", None]) == []


def test_null_current_label_removes_legacy_rows_from_the_cutover(spark):
    legacy_rows = [
        legacy(D(2024, 8, 1), "x", "Old", "a|b", "Italy", "IT", "MAIL", ("1",) * 9),
        legacy(D(2024, 5, 1), "x", "Old", "a|b", "Italy", "IT", "MAIL", ("1",) * 9),
    ]
    labels_with_null = spark.createDataFrame([("NEW",), (None,)], "delivery_label string")
    src = sources(spark, legacy_campaigns=legacy_rows)
    from attribly.operators.legacy import exclude_migrated

    kept = exclude_migrated(src["legacy_campaigns"], labels_with_null)
    assert [r["month"] for r in kept.collect()] == [D(2024, 5, 1)]


def _merged(spark, rows):
    schema = ("source string, date date, campaign string, brand string, delivery_label string, tracking_code string, "
              "country string, type string, " + ", ".join(f"{m} decimal(38,9)" for m in reconcile.ALL_MEASURES))
    return spark.createDataFrame(rows, schema)


def _row(source, campaign, delivered, revenue=1):
    d = None if delivered is None else Decimal(delivered)
    return (source, D(2024, 8, 1), campaign, "b", "l", "c", "IT", "EMAIL", d, d, d, d, d,
            Decimal(revenue), Decimal(revenue), Decimal(1), Decimal(0), Decimal(0))


def test_conflicts_need_both_sources_with_equal_delivered(spark):
    merged = _merged(spark, [_row("BQ", "A", 5), _row("BQ", "A", 5), _row("BQ", "B", 5), _row("OLD", "B", 6),
                             _row("BQ", "C", None), _row("OLD", "C", None)])
    keys = reconcile.conflict_keys(merged).collect()
    assert [(r["campaign"], r["key"]) for r in keys] == [("C", "2024-08-01C")]


def test_resolution_counts_funnel_once_and_keeps_both_revenues(spark):
    merged = _merged(spark, [_row("BQ", "A", 5, 10), _row("OLD", "A", 5, 20), _row("BQ", "B", 7, 30)])
    out = reconcile.resolve_conflicts(merged, reconcile.conflict_keys(merged)).collect()
    got = sorted((r["source"], r["campaign"], int(r["delivered"]), int(r["revenue"])) for r in out)
    assert got == [("BQ", "A", 0, 10), ("BQ", "B", 7, 30), ("OLD", "A", 0, 20), ("OLD", "A", 5, 0)]


def test_null_campaign_row_is_dropped_when_conflicts_exist(spark):
    merged = _merged(spark, [_row("BQ", "A", 5), _row("OLD", "A", 5), _row("OLD", None, 3)])
    out = reconcile.resolve_conflicts(merged, reconcile.conflict_keys(merged)).collect()
    assert all(r["campaign"] == "A" for r in out) and len(out) == 3


def test_invoices_of_a_frequent_order_id_are_dealt_over_tasks(spark):
    """Marketplace orders share one number, stand-alone ones one reference."""
    rows = [("MKT" if i % 2 else f"O{i}", f"I{i}", "-" if i % 3 else f"O{i}") for i in range(1200)]
    invoices = spark.createDataFrame(rows, "customer_purchase_order_number string, invoice_doc_no string, your_reference string").withColumn("date", F.lit(D(2024, 8, 1)))
    codes = spark.createDataFrame([("MKT", "a"), ("MKT", "b"), ("-", "c"), ("O3", "d")], "order_id_string string, code string")
    assert set(sales.frequent_order_ids(invoices)) >= {"MKT", "-"}
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in fixed}
    try:
        for key, value in fixed.items():
            spark.conf.set(key, value)
        got = sales.with_order_codes(invoices, codes).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    wanted = {"MKT": {"a", "b"}, "-": {"c"}, "O3": {"d"}}
    assert {r.invoice_doc_no: sorted(m.code for m in r.codes) for r in got} == {i: sorted(wanted.get(o, set()) | wanted.get(ref, set())) for o, i, ref in rows}
    tasks = [r.task for r in got if r.your_reference == "-"]
    assert max(map(tasks.count, set(tasks))) < len(tasks) / 3


ORDER_IDS = st.sampled_from(["O1", "O2", "O3", "", None])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    invoices=st.lists(st.tuples(ORDER_IDS, ORDER_IDS), min_size=1, max_size=6),
    codes=st.lists(st.tuples(ORDER_IDS, st.sampled_from(["x", "y", None])), max_size=6),
)
def test_match_orders_equals_the_disjunctive_join(spark, invoices, codes):
    inv = spark.createDataFrame(
        [("20", o, f"I{i}", r, D(2024, 8, 1), 1.0) for i, (o, r) in enumerate(invoices)],
        "org_cod string, customer_purchase_order_number string, invoice_doc_no string, your_reference string, date date, netto double",
    )
    cmap = spark.createDataFrame(codes, "order_id_string string, code string").distinct()
    got = sorted(map(tuple, sales.match_orders(inv, cmap).collect()), key=repr)
    # Brute force: each invoice with every map row matching its order number or reference.
    want = []
    for row in inv.collect():
        hits = [c for (oid, c) in set(codes) if oid is not None and oid in (row[1], row[3])]
        want += [tuple(row) + (c,) for c in hits] or [tuple(row) + (None,)]
    assert got == sorted(want, key=repr)


def test_split_by_conflict_routes_rows_like_sql(spark):
    merged = _merged(spark, [_row("BQ", "A", 5), _row("OLD", "A", 5), _row("BQ", "B", 1), _row("OLD", None, 3)])
    inside, outside = reconcile.split_by_conflict(merged, reconcile.conflict_keys(merged))
    assert sorted(r["campaign"] for r in inside.collect()) == ["A", "A"]
    assert [r["campaign"] for r in outside.collect()] == ["B"]


def test_column_jobs(spark):
    from attribly.operators import columns

    df = spark.createDataFrame([("a|b|", "2", "MOBILE", Decimal("1.5"))], "code string, qty string, flag string, m decimal(38,9)")
    out = (
        df.transform(columns.normalize_tracking_code, "code")
        .transform(columns.cast_measures, ["qty"])
        .transform(columns.normalize_channel, "flag", "legacy")
        .transform(columns.mask_measures, ["m"])
        .first()
    )
    assert (out["code"], out["qty"], out["type"], out["m"]) == ("a_b", Decimal("2.000000000"), "SMS", Decimal("0E-9"))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["BQ", "OLD"]), st.sampled_from(["A", "B", "C"]), st.sampled_from([0, 5, 7, None]),
                  st.integers(min_value=0, max_value=50)),
        min_size=1,
        max_size=8,
    )
)
def test_resolution_keeps_business_totals_and_counts_funnel_once(spark, rows):
    merged = _merged(spark, [_row(s, c, d, r) for s, c, d, r in rows])
    out = reconcile.resolve_conflicts(merged, reconcile.conflict_keys(merged)).collect()
    # Business measures: every merged row's revenue appears exactly once.
    assert sum(int(r["revenue"]) for r in out) == sum(r for *_, r in rows)
    # Funnel: a conflicting month-campaign keeps only the legacy rows' funnel.
    conflicting = {c for (s, c, d, _) in rows if s == "BQ" and any(s2 == "OLD" and c2 == c and d2 == d for (s2, c2, d2, _) in rows)}
    for c in conflicting:
        want = sum(d or 0 for (s, c2, d, _) in rows if c2 == c and s == "OLD")
        assert sum(int(r["delivered"] or 0) for r in out if r["campaign"] == c) == want


def test_conversion_of_very_large_sums_and_of_groups_without_a_rate(spark):
    from attribly.functions.numbers import convert_to_euro

    rows = [("12345678901234567890.120000000", "1.250000000"), ("-1.000000000", "3.000000000"), ("2.000000000", "3.000000000"), ("7000000000000000.5", None)]
    df = spark.createDataFrame(rows, "local string, rate string")
    got = [str(r[0]) for r in df.select(convert_to_euro(F.col("local").cast("decimal(38,9)"), F.col("rate").cast("decimal(18,9)"))).collect()]
    assert got == ["9876543120987654312.096000000", "-0.333333333", "0.666666667", "7000000000000000.500000000"]
