"""Merging the branches, finding tool conflicts and building the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.operators.sets import key_set_facts

from attribly.config import (
    ALL_MEASURES,
    BUSINESS_MEASURES,
    FUNNEL_MEASURES,
    MEASURE_DDL,
    REPORT_DIMENSIONS,
    SOURCE_CURRENT,
    SOURCE_LEGACY,
    TYPE_EMAIL,
)

REPORT_COLUMNS = ("ecommerce", "date") + REPORT_DIMENSIONS + ALL_MEASURES
MERGED_COLUMNS = ("source", "date") + REPORT_DIMENSIONS + ALL_MEASURES


def _tagged(branch: DataFrame, source: str) -> DataFrame:
    return branch.select(
        F.lit(source).alias("source"),
        "date",
        *REPORT_DIMENSIONS,
        *[F.col(m).cast(MEASURE_DDL).alias(m) for m in ALL_MEASURES],
    )


def merge_sources(same_month: DataFrame, legacy: DataFrame, recurring: DataFrame, deferred: DataFrame) -> DataFrame:
    """Bag union of the four branches, tagged by source, measures as decimals."""
    return (
        _tagged(same_month, SOURCE_CURRENT)
        .unionByName(_tagged(legacy, SOURCE_LEGACY))
        .unionByName(_tagged(recurring, SOURCE_LEGACY))
        .unionByName(_tagged(deferred, SOURCE_CURRENT))
    )


def month_campaign_key(date_col="date", campaign_col="campaign"):
    """``yyyy-MM-dd`` of the date followed by the campaign; NULL if either is."""
    return F.concat(F.col(date_col).cast("string"), F.col(campaign_col))


def conflict_keys(merged: DataFrame) -> DataFrame:
    """(date, campaign) pairs where both tools report equal ``delivered``.

    A (date, campaign, delivered) group conflicts when it holds rows of both
    sources; grouping treats NULL as a value.  This replaces ranking by source
    within each group with an aggregate, so partial aggregation shrinks the
    rows before the shuffle.
    """
    groups = merged.groupBy("date", "campaign", "delivered").agg(
        F.max(F.col("source") == SOURCE_CURRENT).alias("_has_current"),
        F.max(F.col("source") == SOURCE_LEGACY).alias("_has_legacy"),
    )
    return (
        groups.where(F.col("_has_current") & F.col("_has_legacy"))
        .select("date", "campaign")
        .distinct()
        .withColumn("key", month_campaign_key())
    )


def split_by_conflict(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose month-campaign key is ``IN`` the conflict keys, and rows whose
    key is ``NOT IN`` them (SQL logic: with a NULL key in the set, or a NULL
    row key and a non-empty set, a row lands in neither)."""
    from attribly.operators.sets import where_not_in

    tagged = rows.withColumn("_key", month_campaign_key())
    members = keys.select(F.col("key").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    inside = tagged.join(members, "_key", "left_semi").drop("_key")
    outside = where_not_in(tagged, F.col("_key"), keys, "key").drop("_key")
    return inside, outside


def resolve_conflicts(merged: DataFrame, keys: DataFrame) -> DataFrame:
    """Funnel counted once for conflicting month-campaign keys.

    Emits, in one pass over the merged rows: (a) rows whose key is ``NOT IN``
    the conflict keys, unchanged (SQL logic: a NULL in the key set, or a NULL
    row key with a non-empty set, drops the row); (b) rows whose key is in the
    set, funnel set to 0; (c) those rows of the legacy source once more, with
    the business measures set to 0.
    """
    k = keys.select(F.col("key").alias("_ck"))
    n_keys, has_null = key_set_facts(k, "_ck")
    members = k.where(F.col("_ck").isNotNull()).distinct().withColumn("_in", F.lit(True))
    m = merged.withColumn("_key", month_campaign_key())
    j = m.join(members, m["_key"] == members["_ck"], "left")
    in_k = F.coalesce(F.col("_in"), F.lit(False))
    flagged = j.select(
        *MERGED_COLUMNS,
        in_k.alias("_in_k"),
        (~in_k & ((n_keys == 0) | (~has_null & F.col("_key").isNotNull()))).alias("_plain"),
    )
    legacy = F.col("source") == SOURCE_LEGACY
    # Variant 0: unchanged; 1: funnel zeroed; 2: business measures zeroed.
    variants = F.filter(
        F.array(F.lit(0), F.lit(1), F.lit(2)),
        lambda v: ((v == 0) & F.col("_plain")) | ((v == 1) & F.col("_in_k")) | ((v == 2) & F.col("_in_k") & legacy),
    )
    exploded = flagged.select(*MERGED_COLUMNS, F.explode(variants).alias("_variant"))
    zero = F.lit(0).cast(MEASURE_DDL)
    out = []
    for c in MERGED_COLUMNS:
        if c in FUNNEL_MEASURES:
            out.append(F.when(F.col("_variant") == 1, zero).otherwise(F.col(c)).alias(c))
        elif c in BUSINESS_MEASURES:
            out.append(F.when(F.col("_variant") == 2, zero).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return exploded.select(*out)


def ecommerce(brand_col="brand", country_col="country"):
    """Upper-cased ``brand-country``; NULL if either part is NULL."""
    return F.upper(F.concat(F.col(brand_col), F.lit("-"), F.col(country_col)))


def project_report(resolved: DataFrame) -> DataFrame:
    """Report columns in order; the source tag is dropped."""
    return resolved.select(ecommerce().alias("ecommerce"), "date", *REPORT_DIMENSIONS, *ALL_MEASURES)


def untracked_rows(untracked_conversions: DataFrame) -> DataFrame:
    """Cookieless conversions as report rows: label and code empty, type
    e-mail, both revenues as given and every other measure 0."""
    zero = F.lit(0).cast(MEASURE_DDL)
    given = {"revenue", "revenue_local"}
    return untracked_conversions.select(
        ecommerce().alias("ecommerce"),
        F.col("first_day_of_month").alias("date"),
        "campaign",
        "brand",
        F.lit("").alias("delivery_label"),
        F.lit("").alias("tracking_code"),
        "country",
        F.lit(TYPE_EMAIL).alias("type"),
        *[(F.col(m).cast(MEASURE_DDL) if m in given else zero).alias(m) for m in ALL_MEASURES],
    )


def append_untracked(report: DataFrame, untracked_conversions: DataFrame) -> DataFrame:
    return report.unionByName(untracked_rows(untracked_conversions))
