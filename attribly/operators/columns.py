"""DataFrame jobs that add or replace one column with a rule of the report.

Each takes a DataFrame and column names and returns the DataFrame with the
result column (by default replacing the input column), so callers can apply
the report's rules to their own tables with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, MEASURE_DDL, ReportConfig
from attribly.functions import (
    archive_sales_day,
    as_measure,
    channel_type_current,
    channel_type_legacy,
    clean_label,
    current_sales_day,
    legacy_join_code,
    month_of_date,
    month_of_iso_text,
    normalize_code,
    round_to_long,
    send_month,
    transaction_type,
    utm_code,
)
from attribly.functions import country_from_affixes as _affixes
from attribly.functions import country_from_name as _name


def normalize_tracking_code(df: DataFrame, col: str, trim: bool = True, out: str | None = None) -> DataFrame:
    """Pipes to underscores, then (``trim``) trailing underscores removed; the
    legacy join key keeps them (``trim=False``)."""
    return df.withColumn(out or col, normalize_code(col) if trim else legacy_join_code(col))


def extract_utm_code(df: DataFrame, url_col: str = "url", out: str = "code", on_malformed: str = "error") -> DataFrame:
    """Tracking code of a landing URL (see :func:`attribly.functions.utm_code`)."""
    return df.withColumn(out, utm_code(url_col, on_malformed))


def clean_delivery_label(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, clean_label(col))


def month_bucket(df: DataFrame, col: str, out: str | None = None, text: bool = False) -> DataFrame:
    """First of the month of a date, or of a text starting ``yyyy-MM-``."""
    return df.withColumn(out or col, month_of_iso_text(col) if text else month_of_date(col))


def parse_send_month(df: DataFrame, col: str = "data_invio", out: str = "month") -> DataFrame:
    return df.withColumn(out, send_month(col))


def parse_sales_date(df: DataFrame, col: str, style: str, out: str = "date") -> DataFrame:
    """``style='dotted'`` reads ``yyyy.MM.dd``; ``style='prefix'`` reads the
    first ten characters (a time part is ignored)."""
    if style == "dotted":
        return df.withColumn(out, current_sales_day(col))
    if style == "prefix":
        return df.withColumn(out, archive_sales_day(col))
    raise ValueError("style must be 'dotted' or 'prefix'")


def classify_transaction(
    df: DataFrame, order_col: str = "customer_purchase_order_number", ref_col: str = "your_reference",
    out: str = "transaction_type",
) -> DataFrame:
    return df.withColumn(out, transaction_type(order_col, ref_col))


def country_from_affixes(df: DataFrame, campaign_col: str, label_col: str, out: str = "country") -> DataFrame:
    return df.withColumn(out, _affixes(campaign_col, label_col))


def country_from_name(df: DataFrame, country_col: str, campaign_col: str, out: str = "country") -> DataFrame:
    return df.withColumn(out, _name(country_col, campaign_col))


def normalize_channel(df: DataFrame, col: str, style: str, out: str = "type") -> DataFrame:
    """``style='current'`` for CRM channels, ``style='legacy'`` for legacy flags."""
    if style == "current":
        return df.withColumn(out, channel_type_current(col))
    if style == "legacy":
        return df.withColumn(out, channel_type_legacy(col))
    raise ValueError("style must be 'current' or 'legacy'")


def cast_measures(df: DataFrame, cols: Iterable[str], to: str = "decimal") -> DataFrame:
    """Strictly read text counters as ``decimal(38,9)`` (``to='decimal'``) or
    round decimals half away from zero to 64-bit integers (``to='long'``)."""
    if to == "decimal":
        return df.withColumns({c: as_measure(c) for c in cols})
    if to == "long":
        return df.withColumns({c: round_to_long(c) for c in cols})
    raise ValueError("to must be 'decimal' or 'long'")


def filter_sales(df: DataFrame, side: str, config: ReportConfig = DEFAULT_CONFIG, returns: bool = False) -> DataFrame:
    """Sales lines with a positive quantity on one side of the cutover:
    ``side='current'`` keeps invoice lines on or after it, ``side='archive'``
    keeps archived lines before it.  Returns are dropped, not netted; with
    ``returns`` they are kept instead (negative quantities)."""
    cut = F.lit(config.cutover)

    def wanted(quantity: str):
        return as_measure(quantity) < 0 if returns else as_measure(quantity) > 0

    if side == "current":
        return df.where(wanted("qta") & (current_sales_day("accrual_dt") >= cut))
    if side == "archive":
        return df.where(wanted("qta_c") & (archive_sales_day("data") < cut))
    raise ValueError("side must be 'current' or 'archive'")


def mask_measures(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Overwrite the given measures with 0, NULL ones included."""
    return df.withColumns({c: F.lit(0).cast(MEASURE_DDL) for c in cols})
