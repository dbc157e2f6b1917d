"""Checks of every text field the report parses, before the report runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.functions.codes import UTM_CAMPAIGN, UTM_MEDIUM
from attribly.sources.loader import Sources

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _valid_ymd(text: Column) -> Column:
    return text.rlike(YMD_TEXT) & F.try_to_date(text, "yyyy-M-d").isNotNull()


def _bad(kind: str, c: Column) -> Column:
    """True when a non-NULL value fails its check."""
    if kind == "int":
        return ~c.rlike(INTEGER_TEXT)
    if kind == "dec":
        return ~c.rlike(DECIMAL_TEXT)
    if kind == "dotted_date":
        return ~_valid_ymd(F.replace(c, F.lit("."), F.lit("-")))
    if kind == "date10":
        return ~_valid_ymd(F.left(c, F.lit(10)))
    if kind == "send_date":
        parts = F.split(c, "/")
        slashed_ok = (F.size(parts) < 3) | _valid_ymd(F.concat(F.get(parts, 2), F.lit("-"), F.get(parts, 1), F.lit("-1")))
        iso_ok = _valid_ymd(F.concat(F.left(c, F.lit(8)), F.lit("01")))
        return F.when(c.contains("/"), ~slashed_ok).otherwise(~iso_ok)
    if kind == "url":
        med, camp = F.instr(c, UTM_MEDIUM), F.instr(c, UTM_CAMPAIGN)
        return (med == 0) | (camp == 0) | (camp < med)
    raise ValueError(kind)


CRM_COUNTER_COLUMNS = ("sent", "delivered", "totalopen", "uniqueopen", "totalclick", "uniqueclick")
LEGACY_MEASURE_COLUMNS = (
    "adobe_campaign_delivered", "adobe_campaign_opened", "adobe_campaign_unique_open",
    "adobe_campaign_clicked", "adobe_campaign_unique_click", "revenue", "orders", "unsubscribe", "visits",
)

# (table, column, kind) of every parsed text field.
CHECKS = (
    [("invoice_lines", "org_cod", "int"), ("invoice_lines", "netto", "dec"), ("invoice_lines", "qta", "dec"),
     ("invoice_lines", "accrual_dt", "dotted_date"),
     ("invoice_archive", "org_cod", "int"), ("invoice_archive", "netto_euro_c", "dec"),
     ("invoice_archive", "qta_c", "dec"), ("invoice_archive", "data", "date10"),
     ("exchange_rates", "anno", "int"), ("exchange_rates", "cambio", "dec"),
     ("org_countries", "org_code", "int")]
    + [("crm_sends", c, "dec") for c in CRM_COUNTER_COLUMNS]
    + [("crm_sends", "data_invio", "send_date"), ("crm_sends", "url", "url")]
    + [("legacy_campaigns", c, "dec") for c in LEGACY_MEASURE_COLUMNS]
)


def _tables():
    out: dict[str, list[tuple[str, str]]] = {}
    for table, column, kind in CHECKS:
        out.setdefault(table, []).append((column, kind))
    return out


def validation_counts(sources: Sources) -> DataFrame:
    """One row per checked (table, column): total, NULL and bad rows.  Each
    table is scanned once; its counts are unpivoted into rows."""
    parts = []
    for table, checks in _tables().items():
        df = sources[table]
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for i, (column, kind) in enumerate(checks):
            c = F.col(column)
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
            aggs.append(F.count(F.when(c.isNotNull() & _bad(kind, c), 1)).alias(f"b{i}"))
        counts = df.agg(*aggs)
        stacked = F.explode(
            F.array(*[
                F.struct(F.lit(column).alias("column_name"), F.col(f"n{i}").alias("null_rows"), F.col(f"b{i}").alias("bad_rows"))
                for i, (column, _) in enumerate(checks)
            ])
        )
        parts.append(
            counts.select(F.lit(table).alias("table_name"), "total_rows", stacked.alias("s")).select(
                "table_name",
                "s.column_name",
                F.col("total_rows").cast("bigint").alias("total_rows"),
                F.col("s.null_rows").cast("bigint").alias("null_rows"),
                F.col("s.bad_rows").cast("bigint").alias("bad_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(sources: Sources) -> DataFrame:
    """Every failing value with its table and column."""
    parts = []
    for table, checks in _tables().items():
        df = sources[table]
        bad = F.filter(
            F.array(*[
                F.when(F.col(column).isNotNull() & _bad(kind, F.col(column)),
                       F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("raw_value")))
                for column, kind in checks
            ]),
            lambda x: x.isNotNull(),
        )
        parts.append(
            df.select(F.explode(bad).alias("q")).select(
                F.lit(table).alias("table_name"), "q.column_name", "q.raw_value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class InvalidSources(ValueError):
    """Some parsed text field holds values the report cannot read."""


def ensure_valid(sources: Sources, quarantine_path: str | None = None) -> DataFrame:
    """Count problems; write the failing values to ``quarantine_path`` (when
    given) and raise :class:`InvalidSources` if any value is bad."""
    counts = validation_counts(sources)
    total_bad = counts.agg(F.coalesce(F.sum("bad_rows"), F.lit(0))).first()[0]
    if quarantine_path is not None:
        quarantine_rows(sources).write.mode("overwrite").parquet(quarantine_path)
    if total_bad:
        where = f"; see {quarantine_path}" if quarantine_path is not None else ""
        raise InvalidSources(f"{total_bad} unparseable values{where}")
    return counts
