"""Revenue that adds up: every sale credited once, returned goods, the rates of the day of sale, and whole subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, MEASURE_DDL, TX_FIRST, ReportConfig
from attribly.functions import as_measure, average_rate, convert_to_euro, legacy_join_code, month_of_date, transaction_type


def org_rates(rates: DataFrame) -> DataFrame:
    """The average of the distinct rates of each org, as a double."""
    distinct = rates.select("org_cod", as_measure("cambio").alias("rate")).distinct()
    return distinct.groupBy("org_cod").agg((F.sum("rate").cast("double") / F.count("rate")).alias("rate"))


def _euros() -> Column:
    """Amount of an invoice in euros; orgs without a rate invoice in euros."""
    return F.coalesce("netto", F.lit(0.0)) / F.coalesce("rate", F.lit(1.0))


def _campaigns(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.select(*keys, F.upper("campaign").alias("campaign")).where("campaign is not null and code is not null").distinct()


def campaign_revenue_once(
    coded_sales: DataFrame, sends: DataFrame, legacy_campaigns: DataFrame, rates: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Revenue and number of sales per month of sale and campaign, each sale counted once.

    A sale goes to the campaigns that sent one of its codes last, in the month
    of sale or before it but not before the cutover; failing that, to legacy
    campaigns with a code that the current CRM never sent; failing that, to no
    campaign (NULL).  Several campaigns share it equally, so that the rows of a
    month add up to its sales.

    ``coded_sales`` are invoice totals with their ``codes``.  They are summed
    per month and set of codes first, and only these sums meet the campaigns:
    however many sales share a code, they are one row in the joins.
    """
    codes = F.array_sort(F.array_distinct(F.filter(F.transform("codes", lambda m: m["code"]), lambda c: c.isNotNull())))
    sales = (
        coded_sales.where(F.col("date") >= F.lit(config.cutover)).join(org_rates(rates), "org_cod", "left")
        .groupBy(month_of_date("date").alias("month"), codes.alias("codes")).agg(F.sum(_euros()).alias("euros"), F.count(F.lit(1)).alias("sales"))
    )
    wanted = sales.select("month", "codes", F.explode("codes").alias("code"))
    sent = _campaigns(sends.where(F.col("month") >= F.lit(config.cutover)), "code", F.col("month").alias("sent"))
    months = sent.select("code", "sent").distinct()
    last = wanted.join(months, "code").where("sent <= month").groupBy("month", "codes").agg(F.max("sent").alias("sent"))
    senders = last.withColumn("code", F.explode("codes")).join(sent, ["code", "sent"]).select("month", "codes", "campaign")

    unsent = _campaigns(legacy_campaigns.withColumn("code", legacy_join_code("tracking_code")), "code").join(sends.select("code").distinct(), "code", "left_anti")
    legacy = wanted.join(last, ["month", "codes"], "left_anti").join(unsent, "code").select("month", "codes", "campaign")

    credited = senders.unionByName(legacy).groupBy("month", "codes").agg(F.collect_set("campaign").alias("campaigns"))
    shares = sales.join(credited, ["month", "codes"], "left").withColumn("share", F.coalesce(F.size("campaigns"), F.lit(1)))
    return (
        shares.select("month", F.explode_outer("campaigns").alias("campaign"), (F.col("euros") / F.col("share")).alias("revenue"), (F.col("sales") / F.col("share")).alias("sales"))
        .groupBy("month", "campaign").agg(F.sum("revenue").alias("revenue"), F.sum("sales").alias("sales"))
    )


def campaign_returns(sales: DataFrame, returns: DataFrame, rates: DataFrame) -> DataFrame:
    """Per tracking code: euros sold, euros of returned goods, their ratio and the number
    of credit notes.  Both inputs are invoice totals matched with codes."""
    both = sales.withColumn("returned", F.lit(False)).unionByName(returns.withColumn("returned", F.lit(True)))
    rated = both.join(org_rates(rates), "org_cod", "left").withColumn("euros", _euros())
    total = rated.groupBy("code").agg(
        F.coalesce(F.sum(F.when(~F.col("returned"), F.col("euros"))), F.lit(0.0)).alias("sold"),
        F.coalesce(-F.sum(F.when(F.col("returned"), F.col("euros"))), F.lit(0.0)).alias("returned"),
        F.count_distinct(F.when(F.col("returned"), F.col("invoice_doc_no"))).alias("credit_notes"),
    )
    return total.select("code", "sold", "returned", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")).alias("return_share"), "credit_notes")


def revenue_at_sale_rate(matched: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Revenue per month and code in euros at the rate of each sale's own year, and
    apart from it the local amount of sales without a rate.

    Each invoice is converted on its own, at the average of the distinct rates
    of its org and year.
    """
    rates = (
        exchange_rates.select("org_cod", F.col("anno").cast("int").alias("year"), as_measure("cambio").alias("rate")).distinct()
        .groupBy("org_cod", "year").agg(average_rate(F.sum("rate"), F.count("rate")).alias("rate"))
    )
    local, zero = F.col("netto").cast(MEASURE_DDL), F.lit(0).cast(MEASURE_DDL)
    rated = matched.withColumn("year", F.year("date")).join(rates, ["org_cod", "year"], "left")
    return rated.groupBy(month_of_date("date").alias("month"), "code").agg(
        F.coalesce(F.sum(F.when(F.col("rate").isNotNull(), convert_to_euro(local, F.col("rate")))), zero).cast(MEASURE_DDL).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), local)), zero).cast(MEASURE_DDL).alias("unconverted_local"),
    )


def subscription_value(sales: DataFrame, roots: DataFrame, order_codes: DataFrame, rates: DataFrame) -> DataFrame:
    """Subscriptions per month of start and tracking code, with the revenue of
    their first orders and of all renewals.

    ``roots`` gives each order number the ``root_order`` of its chain.  A chain
    is a subscription when its root order has a first subscription purchase.
    It counts in full for each code of that order (NULL without one), whenever
    its renewals fall and however many references lie between.
    """
    first = transaction_type("customer_purchase_order_number", "your_reference") == TX_FIRST
    orders = sales.join(org_rates(rates), "org_cod", "left").groupBy(F.col("customer_purchase_order_number").alias("order_number")).agg(
        F.sum(_euros()).alias("euros"), F.min("date").alias("date"), F.max(first).alias("first")
    )
    root = F.col("order_number") == F.col("root_order")
    chains = orders.join(roots, "order_number").groupBy("root_order").agg(
        F.max(F.when(root, F.col("first"))).alias("subscription"), F.min(F.when(root, F.col("date"))).alias("start"),
        F.count(F.when(~root, 1)).alias("renewals"), F.sum(F.when(root, F.col("euros"))).alias("first_revenue"), F.sum(F.when(~root, F.col("euros"))).alias("renewal_revenue"),
    ).where("subscription")
    codes = order_codes.where("order_id_string is not null and code is not null").select(F.col("order_id_string").alias("root_order"), "code").distinct()
    return chains.join(codes, "root_order", "left").groupBy(month_of_date("start").alias("start_month"), "code").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.sum("renewals").alias("renewals"),
        F.coalesce(F.sum("first_revenue"), F.lit(0.0)).alias("first_revenue"), F.coalesce(F.sum("renewal_revenue"), F.lit(0.0)).alias("renewal_revenue"),
    )
