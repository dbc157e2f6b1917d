"""Billing: invoice totals, order matching, exchange rates and monthly revenue."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, MEASURE_DDL, ReportConfig
from attribly.functions import (
    archive_sales_day,
    as_measure,
    average_rate,
    convert_to_euro,
    current_sales_day,
    month_of_date,
    transaction_type,
)
from attribly.operators.columns import filter_sales
from attribly.operators.sets import bounded_broadcast

#: So many order ids at most count as frequent; the invoices of each are dealt over so many parts.
FREQUENT_IDS, ID_PARTS = 100, 256


def segment_copies(customer_segments: DataFrame) -> DataFrame:
    """Per segment code, the number of distinct (code, description, level)
    rows: how many times a left join to the segment table repeats a line."""
    return customer_segments.distinct().groupBy("customer_analysis").agg(F.count(F.lit(1)).alias("copies"))


def attach_customer_segments(invoice_lines: DataFrame, customer_segments: DataFrame, row_bound: int | None = None,
                             row_limit: int = DEFAULT_CONFIG.broadcast_row_limit) -> DataFrame:
    """Invoice lines with ``copies``: how many distinct segment rows share the
    line's segment code (NULL when none).  Equivalent to a left join to the
    distinct segment rows as far as sums are concerned, without repeating lines."""
    copies = segment_copies(customer_segments)
    if row_bound is not None:
        copies = bounded_broadcast(copies, row_bound, row_limit)
    return invoice_lines.join(copies, "customer_analysis", "left")


def invoice_totals(rows: DataFrame, invoice_col: str, amount: str) -> DataFrame:
    """Sum the amount as a double per org, order number, invoice, reference
    and day (``date``), NULL equal to NULL."""
    return rows.groupBy(
        "org_cod", "customer_purchase_order_number", F.col(invoice_col).alias("invoice_doc_no"), "your_reference", "date"
    ).agg(F.sum(amount).alias("netto"))


def current_invoice_totals(
    invoice_lines: DataFrame,
    customer_segments: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    segments_row_bound: int | None = None,
    returns: bool = False,
) -> DataFrame:
    """Invoice totals of the current extract from the cutover on, returns and
    free items excluded (or of the returns alone).

    A line counts once per distinct segment row of its segment code (once when
    there is none): joining the per-code copy count and weighting the amount
    gives the same sums as joining the segment rows, without multiplying rows.
    """
    lines = filter_sales(invoice_lines, "current", config, returns).withColumn("date", current_sales_day("accrual_dt"))
    weighted = attach_customer_segments(lines, customer_segments, segments_row_bound, config.broadcast_row_limit)
    amount = (F.col("netto").cast("double") * F.coalesce(F.col("copies"), F.lit(1))).alias("_amount")
    return invoice_totals(weighted.select("*", amount), "invoice_doc_no", "_amount")


def archive_invoice_totals(
    invoice_archive: DataFrame, config: ReportConfig = DEFAULT_CONFIG, returns: bool = False
) -> DataFrame:
    """Invoice totals of the archive before the cutover, returns excluded (or alone)."""
    rows = filter_sales(invoice_archive, "archive", config, returns).withColumn("date", archive_sales_day("data"))
    return invoice_totals(rows.withColumn("_amount", F.col("netto_euro_c").cast("double")), "invoice_doc_no_c", "_amount")


def stitch_sales(
    invoice_lines: DataFrame,
    invoice_archive: DataFrame,
    customer_segments: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    segments_row_bound: int | None = None,
    returns: bool = False,
) -> DataFrame:
    """Current totals from the cutover on plus archived totals before it, of
    sales or, with ``returns``, of returned goods."""
    return current_invoice_totals(invoice_lines, customer_segments, config, segments_row_bound, returns).unionByName(
        archive_invoice_totals(invoice_archive, config, returns)
    )


def frequent_order_ids(*invoices: DataFrame) -> list[str]:
    """Order numbers and references that a large share of the invoices carry, such
    as a marketplace account or the ``-`` of stand-alone orders; :data:`FREQUENT_IDS` at most.

    Runs one aggregation over these two columns.  The counts are estimates: the ids
    only say how :func:`with_order_codes` deals out its rows, never what it returns.
    """
    ids = reduce(DataFrame.unionAll, (df.select(F.explode(F.array("customer_purchase_order_number", "your_reference")).alias("id")) for df in invoices))
    top = ids.where(F.col("id").isNotNull()).agg(F.expr(f"approx_top_k(id, {FREQUENT_IDS}, {100 * FREQUENT_IDS})").alias("top"))
    return [t["item"] for t in top.first()["top"]]


def with_order_codes(invoices: DataFrame, order_codes: DataFrame, frequent: Sequence[str] | None = None) -> DataFrame:
    """Each invoice total with ``codes``, an entry for each web order code it matches.

    An invoice matches a map row whose order id equals its order number or its
    reference; an invoice without a match has no entries.  The disjunctive join is evaluated as
    two equi-joins against the codes grouped per order id, so no nested loop is
    planned: first on the order number, then on the reference where it differs
    from the order number (a map row matching both counts once).  The grouped
    codes of one order are the distinct campaign codes its web hits carried
    (a set, built map-side, so ``order_codes`` may also be the raw, repeated
    pairs of the web export; a NULL code is kept inside its struct).

    Invoices of a ``frequent`` order id are dealt over :data:`ID_PARTS` parts, each
    with its own copy of that order's codes, so that no task gets them all.  Without
    ``frequent``, the ids are looked up in ``invoices`` (:func:`frequent_order_ids`).
    """
    if frequent is None:
        frequent = frequent_order_ids(invoices)
    codes = (
        order_codes.where(F.col("order_id_string").isNotNull())
        .groupBy("order_id_string")
        .agg(F.collect_set(F.struct("code")).alias("codes"))
    )
    parts = F.when(F.col("order_id_string").isin(frequent), F.sequence(F.lit(0), F.lit(ID_PARTS - 1))).otherwise(F.array(F.lit(0)))
    codes = codes.withColumn("part", F.explode(parts))
    by_order = codes.select(F.col("order_id_string").alias("_oid1"), F.col("part").alias("_part1"), F.col("codes").alias("_codes1"))
    by_ref = codes.select(F.col("order_id_string").alias("_oid2"), F.col("part").alias("_part2"), F.col("codes").alias("_codes2"))
    order_no, ref = F.col("customer_purchase_order_number"), F.col("your_reference")

    def part(order_id: Column) -> Column:
        return F.when(order_id.isin(frequent), F.pmod(F.hash("invoice_doc_no", "date"), F.lit(ID_PARTS))).otherwise(0)

    j = invoices.join(by_order, (order_no == F.col("_oid1")) & (part(order_no) == F.col("_part1")), "left")
    # Rows whose reference cannot match (NULL, or equal to the order number)
    # get a per-invoice stand-in key that the join condition rejects, so they
    # spread over all partitions instead of piling up on the NULL key's one.
    probes = ref.isNotNull() & ~ref.eqNullSafe(order_no)
    probe_key = F.when(probes, ref).otherwise(F.concat_ws("\u0001", F.lit(""), "invoice_doc_no", "date"))
    j = j.withColumn("_probes", probes).withColumn("_ref_key", probe_key)
    j = j.join(by_ref, (F.col("_ref_key") == F.col("_oid2")) & (part(F.col("_ref_key")) == F.col("_part2")) & F.col("_probes"), "left")
    empty = F.array().cast("array<struct<code:string>>")
    matched = F.concat(F.coalesce("_codes1", empty), F.coalesce("_codes2", empty))
    return j.select(*invoices.columns, matched.alias("codes"))


def match_orders(invoices: DataFrame, order_codes: DataFrame, frequent: Sequence[str] | None = None) -> DataFrame:
    """Each invoice total once per code of the web order it belongs to, or once
    with a NULL code when it matches none (see :func:`with_order_codes`)."""
    coded = with_order_codes(invoices, order_codes, frequent)
    return coded.select(*invoices.columns, F.explode_outer("codes").alias("_m")).select(*invoices.columns, F.col("_m.code").alias("code"))


def fx_rates(
    invoice_lines: DataFrame,
    exchange_rates: DataFrame,
    org_countries: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    rates_row_bound: int | None = None,
) -> DataFrame:
    """Distinct (org, country, year, rate) of the FX year for orgs in current
    sales; unit rates are left out.  Rates join on the exact org text,
    countries on the org read as an integer ('010' matches '10')."""
    orgs = invoice_lines.select("org_cod").distinct()
    rates = exchange_rates.where(
        (F.col("anno").cast("int") == F.lit(config.fx_year)) & (as_measure("cambio") != F.lit(1))
    )
    if rates_row_bound is not None:
        rates = bounded_broadcast(rates, rates_row_bound, config.broadcast_row_limit)
    picked = orgs.join(rates, "org_cod", "inner")
    countries = org_countries.select(F.col("org_code").cast("int").alias("_org_int"), "sigla_country")
    return (
        picked.withColumn("_org_int", F.col("org_cod").cast("int"))
        .join(countries, "_org_int", "left")
        .select("org_cod", "sigla_country", "anno", "cambio")
        .distinct()
    )


def convert_revenue(df: DataFrame, keys, amount: str, rate: str) -> DataFrame:
    """Per group: ``revenue_local`` (decimal sum of the amount) and ``revenue``
    (that sum over the group's average rate, or the sum when no row has a rate)."""
    local = F.sum(F.col(amount).cast(MEASURE_DDL))
    avg_rate = average_rate(F.sum(rate), F.count(rate))
    return df.groupBy(*keys).agg(convert_to_euro(local, avg_rate).alias("revenue"), local.alias("revenue_local"))


def attach_rates(matched: DataFrame, rates: DataFrame, row_limit: int | None = None, row_bound: int | None = None):
    """Every rate row of the invoice's org (none: NULL rate; several repeat the
    row).  ``rates`` is derived from the fixed exchange-rate table, so its row
    bound is that table's row count."""
    r = rates.select("org_cod", as_measure("cambio").alias("rate"))
    if row_limit is not None and row_bound is not None:
        r = bounded_broadcast(r, row_bound, row_limit)
    return matched.join(r, "org_cod", "left")


def invoice_revenue(rated: DataFrame) -> DataFrame:
    """Per month, code, transaction type and invoice: the local amount, the
    sum and number of the rates joined to it.

    The shared base of :func:`revenue_monthly` and :func:`revenue_by_type`.
    Sums and counts add up exactly, so both are derived from it without
    revisiting the invoice rows; the distinct invoice count stays exact
    because the invoice is part of the key.
    """
    return rated.groupBy(
        month_of_date("date").alias("month"),
        "code",
        transaction_type("customer_purchase_order_number", "your_reference").alias("transaction_type"),
        "invoice_doc_no",
    ).agg(
        F.sum(F.col("netto").cast(MEASURE_DDL)).alias("local"),
        F.sum("rate").alias("rate_sum"),
        F.count("rate").alias("rate_rows"),
    )


def _revenue_from_invoices():
    local = F.sum("local")
    avg_rate = average_rate(F.sum("rate_sum"), F.sum("rate_rows"))
    return [
        convert_to_euro(local, avg_rate).alias("revenue"),
        local.cast(MEASURE_DDL).alias("revenue_local"),
        F.count_distinct("invoice_doc_no").alias("orders"),
    ]


def revenue_monthly(invoices: DataFrame) -> DataFrame:
    """Revenue per month and code from :func:`invoice_revenue`: local sum,
    euro conversion by the group's average rate, and distinct invoices."""
    return invoices.groupBy("month", "code").agg(*_revenue_from_invoices())


def revenue_by_type(invoices: DataFrame) -> DataFrame:
    """Revenue per month, code and transaction type from
    :func:`invoice_revenue` (not a roll-up source for :func:`revenue_monthly`:
    averages and distinct counts do not add)."""
    return invoices.groupBy("month", "code", "transaction_type").agg(*_revenue_from_invoices())


def classify_transactions(invoice_lines: DataFrame, invoice_archive: DataFrame) -> DataFrame:
    """Distinct (order number, reference) pairs of both extracts with their type."""
    pairs = (
        invoice_lines.select("customer_purchase_order_number", "your_reference")
        .unionByName(invoice_archive.select("customer_purchase_order_number", "your_reference"))
        .distinct()
    )
    return pairs.withColumn(
        "transaction_type", transaction_type("customer_purchase_order_number", "your_reference")
    )


def parse_sales_dates(invoice_lines: DataFrame, invoice_archive: DataFrame) -> DataFrame:
    """Distinct raw billing date texts of both extracts and the day they denote."""
    cur = invoice_lines.select(F.lit("current").alias("source"), F.col("accrual_dt").alias("raw")).distinct()
    arc = invoice_archive.select(F.lit("archive").alias("source"), F.col("data").alias("raw")).distinct()
    return cur.withColumn("day", current_sales_day("raw")).unionByName(arc.withColumn("day", archive_sales_day("raw")))


# The rate join of the report, under the name used for it elsewhere.
attach_fx = attach_rates
