"""Jobs that keep stored tables current: month upserts, restartable
backfills and the newest-upload CRM table."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, ReportConfig
from attribly.operators.crm import newest_uploads, with_send_code
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.storage import materialize, table_path
from attribly.fsutil import HadoopFs
from attribly.plans.store import MonthTable, SnapshotTable, source_tag
from attribly.sources.schemas import ddl_schema
from attribly.streaming.crm import CODED_SEND_SCHEMA

REPORT_SCHEMA = ddl_schema(
    "ecommerce string, date date, campaign string, brand string, delivery_label string, tracking_code string, "
    "country string, type string, delivered decimal(38,9), opened decimal(38,9), unique_opened decimal(38,9), "
    "clicked decimal(38,9), unique_click decimal(38,9), revenue decimal(38,9), revenue_local decimal(38,9), "
    "orders decimal(38,9), unsubscribe decimal(38,9), visits decimal(38,9)"
)


def report_table(spark: SparkSession, path: str) -> MonthTable:
    """The stored report at ``path``, organised by month."""
    return MonthTable(spark, path, REPORT_SCHEMA)


def write_report(report: DataFrame, path: str) -> None:
    """Write the whole report.  Readers see the previous one until the new one
    is complete, so a run that fails leaves it as it was."""
    report_table(report.sparkSession, path).write(report)


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    return report_table(spark, path).read()


def report_months(report: DataFrame) -> list[dt.date | None]:
    """Distinct report months (one value per month of the time span), None last."""
    return sorted((r[0] for r in report.select("date").distinct().collect()), key=lambda m: (m is None, m or dt.date.min))


def upsert_report_months(report: DataFrame, months: Iterable[dt.date | None], path: str) -> None:
    """Recompute-and-replace the given months of a stored report table.

    ``report`` is the report over all inputs, so deferred revenue, recurring
    revenue and conflicts that cross months are already resolved.  All months
    of the set change at once or not at all, one without report rows becomes
    empty, and repeated runs write identical content.
    """
    report_table(report.sparkSession, path).write(report, months)


def report_month_upsert_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the stored report up to date month set by month set: the later
    half of the months first, then every month (the later half once more)."""
    pipeline = ReportPipeline.from_dir(spark, source_dir, config)
    report = materialize(pipeline.campaign_report)
    path = table_path(spark, "tables", f"report_upsert-{source_tag(source_dir, config.cutover_str, str(config.fx_year))}")
    months = report_months(report)
    upsert_report_months(report, months[len(months) // 2:], path)
    upsert_report_months(report, months, path)
    return read_report_table(spark, path)


class BackfillStopped(RuntimeError):
    """Raised by a backfill told to stop early (used to exercise restarts)."""


def backfill_report(report: DataFrame, path: str, inputs: str = "", stop_after: int | None = None) -> DataFrame:
    """Write the report one month at a time, recording each finished month.

    On restart, finished months are skipped, unless ``inputs``, which stands for
    the data that the report was computed from, has changed since.
    """
    spark = report.sparkSession
    fs = HadoopFs(spark)
    progress = os.path.join(path.rstrip("/") + "_progress", source_tag(inputs))
    done = set(fs.children(progress))
    written = 0
    for month in report_months(report):
        tag = str(month)
        if tag in done:
            continue
        if stop_after is not None and written >= stop_after:
            raise BackfillStopped(f"stopped before {tag}")
        upsert_report_months(report, [month], path)
        fs.touch(os.path.join(progress, tag))
        written += 1
    table = report_table(spark, path)
    gone = {m for m in report_months(table.read())} - set(report_months(report))
    if gone:
        table.write(report, gone)
    return table.read()


def report_backfill_restart_job(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Backfill the stored report month by month; a first attempt stops after
    a few months and the second resumes from the first unfinished month."""
    pipeline = ReportPipeline.from_dir(spark, source_dir, config)
    report = materialize(pipeline.campaign_report)
    path = table_path(spark, "tables", f"report_backfill-{source_tag(source_dir, config.cutover_str, str(config.fx_year))}")
    inputs = pipeline.sources.fingerprint()
    try:
        backfill_report(report, path, inputs, stop_after=3)
    except BackfillStopped:
        pass
    return backfill_report(report, path, inputs)


def apply_upload_batch(table: SnapshotTable, batch: DataFrame, on_malformed: str = "error") -> int:
    """Upsert CRM rows (one or more whole upload days) into the newest-upload table.

    The stored rows of the batch's days are replaced by the batch, then only
    the newest rows per send survive.  Reapplying a day therefore adds no
    copies, and an older day applied late removes nothing newer.
    """
    coded = with_send_code(batch, on_malformed)
    days = coded.select(F.to_date("data_upload").alias("_day")).distinct()
    stored = table.read()
    kept = stored.join(days, F.to_date(stored["data_upload"]) == days["_day"], "left_anti")
    # Version n is read while version n + 1 is written, so no copy is needed.
    return table.write(newest_uploads(kept.unionByName(coded)))


def crm_upload_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the CRM export as upload-day batches, in a shuffled order and with
    one batch group applied twice, and return the stored newest-upload table."""
    from attribly.sources import load_sources

    sends = load_sources(spark, source_dir)["crm_sends"]
    root = table_path(spark, "tables", f"crm_upload_merge-{source_tag(source_dir)}")
    table = SnapshotTable(spark, root, CODED_SEND_SCHEMA)
    group = F.pmod(F.hash(F.to_date("data_upload")), F.lit(4))
    for g in (2, 0, 3, 1, 0):
        apply_upload_batch(table, sends.where(group == g))
    return table.read()
