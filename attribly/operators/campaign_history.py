"""How campaigns develop: revenue still to come, delays to purchase, and lasting changes of the click rate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, ReportConfig
from attribly.functions import send_day


def _months(start: str | Column, end: str | Column) -> Column:
    """Whole months between two firsts of a month."""
    return F.months_between(end, start).cast("int")


def expected_campaign_revenue(
    sends: DataFrame, revenue: DataFrame, typed_revenue: DataFrame, last_month: dt.date,
    cut_lineage: Callable[[DataFrame], DataFrame], config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Revenue of each campaign and send month so far, and what it will have
    earned at the age that the oldest send month has reached.

    Credit grows from one age (months since the send) to the next by the ratio
    that all send months old enough to show it had together.  ``revenue`` holds
    the monthly revenue per code, credited in the month of the send, and
    ``typed_revenue`` that by purchase type, credited to earlier sends.  Sales
    after ``last_month`` are ignored.

    Credit is found per code and send month, of which a code has no more than
    the calendar, and reaches campaigns as one sum per code.
    """
    last = F.lit(last_month)
    sent = (
        sends.where((F.col("month") >= F.lit(config.cutover)) & (F.col("month") <= last))
        .groupBy(F.upper("campaign").alias("campaign"), "code", F.col("month").alias("send_month")).agg(F.count(F.lit(1)).alias("rows"))
    )
    per_code = sent.where("code is not null").groupBy("code", "send_month").agg(F.sum("rows").alias("rows"))

    def earned(table: DataFrame, later: bool) -> DataFrame:
        known = table.where((F.col("month") >= F.lit(config.cutover)) & (F.col("month") <= last))
        return known.groupBy("code", "month").agg(F.sum(F.col("revenue").cast("double")).alias("revenue")).withColumn("later", F.lit(later))

    sales = earned(revenue, False).unionByName(earned(typed_revenue, True))
    due = F.when(F.col("later"), F.col("month") > F.col("send_month")).otherwise(F.col("month") == F.col("send_month"))
    credit = cut_lineage(
        per_code.join(sales, "code").where(due).select("code", "send_month", "rows", _months("send_month", "month").alias("age"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )

    by_age = credit.groupBy("send_month", "age").agg(F.sum(F.col("revenue") * F.col("rows")).alias("revenue"))
    ages = sent.select("send_month").distinct().withColumn("age", F.explode(F.sequence(F.lit(0), _months("send_month", last))))
    by_month = Window.partitionBy("send_month").orderBy("age")
    reached = ages.join(by_age, ["send_month", "age"], "left").withColumn("total", F.sum(F.coalesce("revenue", F.lit(0.0))).over(by_month))
    steps = reached.withColumn("next", F.lead("total").over(by_month)).where("next is not null").groupBy("age").agg(F.sum("total").alias("total"), F.sum("next").alias("next"))
    growth = F.when(F.col("total") == 0, 1.0).otherwise(F.col("next") / F.when(F.col("total") != 0, F.col("total")))
    growths = steps.select(F.collect_list(F.struct("age", growth.alias("growth")))).scalar()

    so_far = credit.groupBy("code", "send_month").agg(F.sum("revenue").alias("revenue"))
    campaigns = (
        sent.join(so_far, ["code", "send_month"], "left").groupBy("campaign", "send_month")
        .agg(F.coalesce(F.sum(F.col("revenue") * F.col("rows")), F.lit(0.0)).alias("revenue_so_far"))
        .withColumn("age", _months("send_month", last)).withColumn("growths", growths)
    )
    to_come = F.aggregate(F.filter("growths", lambda g: g["age"] >= F.col("age")), F.lit(1.0), lambda product, g: product * g["growth"])
    return campaigns.select("campaign", "send_month", "age", "revenue_so_far", (F.col("revenue_so_far") * to_come).alias("expected_revenue"))


def send_to_purchase_delay(coded_sales: DataFrame, latest_sends: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number of sales per campaign and the median and 90th percentile of the
    days since the send they follow.

    A sale follows the latest send day of its code up to the day of sale, and
    counts for every campaign sent with the code on that day.  Sales are counted
    per code and day first.  Delays are whole days, so a campaign's counts per
    delay are a short list from which both percentiles are read exactly (the
    smallest delay that the share of sales reaches).
    """
    codes = F.array_distinct(F.transform("codes", lambda m: m["code"]))
    sales = (
        coded_sales.where(F.col("date") >= F.lit(config.cutover)).select("date", F.explode(codes).alias("code")).where("code is not null")
        .groupBy("code", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    )
    sends = (
        latest_sends.select("code", send_day("data_invio").alias("sent"), F.upper("nome_campagna").alias("campaign"))
        .where("code is not null and sent is not null").distinct()
    )
    days = sends.select("code", F.col("sent").alias("day"), F.lit(0).cast("bigint").alias("n"), F.col("sent")).distinct()
    # Rows of one day are peers in this window, so a send of the day itself counts.
    upto = Window.partitionBy("code").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    followed = sales.withColumn("sent", F.lit(None).cast("date")).unionByName(days).withColumn("sent", F.max("sent").over(upto)).where("n > 0")
    delays = followed.join(sends, ["code", "sent"]).groupBy("campaign", F.datediff("day", "sent").alias("delay")).agg(F.sum("n").alias("n"))
    campaign = Window.partitionBy("campaign")
    ranked = delays.withColumn("upto", F.sum("n").over(campaign.orderBy("delay"))).withColumn("sales", F.sum("n").over(campaign))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("sales") * percent, F.col("delay"))).cast("double")

    return ranked.groupBy("campaign").agg(F.sum("n").alias("sales"), percentile(50).alias("median_days"), percentile(90).alias("p90_days"))


def level_ends(values: np.ndarray) -> list[int]:
    """Ends of the runs into which a series is cut at the least total cost.

    A run costs its squared deviations from its mean plus ``2 v ln(n)``, where
    ``v`` estimates the noise from neighbouring values.  Of cuts that cost the
    same, fewer runs win, then earlier cuts.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    penalty = 2 * noise * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    cost, runs, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + cost[ends]
        best = np.argmin(np.where(total < total.min() + 1e-12, runs[ends], n + 1))
        cost[start], runs[start], cut[start] = total[best], runs[ends[best]] + 1, ends[best]
    found, at = [], 0
    while at < n:
        at = int(cut[at])
        found.append(at)
    return found


def click_rate_breaks(monthly: DataFrame) -> DataFrame:
    """Runs of months in which a campaign's click rate (unique clicks per
    delivered message) kept one level, and the change from the run before.

    ``monthly`` is the monthly funnel.  A campaign has one rate a month, so its
    series is no longer than the calendar and is cut as one array.
    """
    rates = (
        monthly.where("month is not null").groupBy(F.upper("campaign").alias("campaign"), "month")
        .agg(F.sum("delivered").alias("delivered"), F.coalesce(F.sum("uniqueclick"), F.lit(0)).alias("clicks")).where("delivered > 0")
        .select("campaign", F.struct("month", (F.col("clicks").cast("double") / F.col("delivered").cast("double")).alias("rate")).alias("value"))
    )

    @F.pandas_udf("array<int>")
    def ends(series: pd.Series) -> pd.Series:
        return series.map(lambda values: level_ends(np.asarray(values, float)))

    series = rates.groupBy("campaign").agg(F.array_sort(F.collect_list("value")).alias("series")).withColumn("ends", ends("series.rate"))
    starts = F.concat(F.array(F.lit(0)), F.col("ends"))
    runs = series.select("campaign", "series", F.explode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))).alias("run"))
    run = runs.select("campaign", F.slice("series", F.col("run.start") + 1, F.col("run.end") - F.col("run.start")).alias("run"))
    level = F.aggregate("run.rate", F.lit(0.0), lambda total, rate: total + rate) / F.size("run")
    levels = run.select(
        "campaign", F.element_at("run", 1)["month"].alias("first_month"), F.element_at("run", -1)["month"].alias("last_month"),
        F.size("run").cast("bigint").alias("months"), level.alias("click_rate"),
    )
    return levels.withColumn("change", F.col("click_rate") - F.lag("click_rate").over(Window.partitionBy("campaign").orderBy("first_month")))
