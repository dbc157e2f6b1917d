"""Stored-table jobs: restartable backfill, month upserts and upload merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attribly.operators import crm
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.store import SnapshotTable
from attribly.plans.stored import (
    BackfillStopped,
    apply_upload_batch,
    backfill_report,
    read_report_table,
    report_months,
    upsert_report_months,
)
from attribly.sources import load_sources
from attribly.streaming.crm import CODED_SEND_SCHEMA

from compare import bag


@pytest.fixture(scope="module")
def report(spark, sf0001):
    from attribly.plans.storage import materialize

    return materialize(ReportPipeline.from_dir(spark, sf0001).campaign_report)


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def test_backfill_resumes_after_stops(spark, report):
    path = _folder()
    for stop in (2, 3):
        with pytest.raises(BackfillStopped):
            backfill_report(report, path, stop_after=stop)
    final = backfill_report(report, path)
    assert bag(final.collect()) == bag(report.collect())


def test_backfill_redoes_a_half_written_month(spark, report):
    path = _folder()
    months = report_months(report)
    # A month written without its finished mark (as after a crash) is written again from scratch.
    partial = report.where(F.col("date") == F.lit(months[0])).limit(1)
    partial.write.mode("overwrite").partitionBy("date").parquet(path)
    final = backfill_report(report, path)
    assert bag(final.collect()) == bag(report.collect())


def test_month_upserts_in_any_order_and_repeated(spark, report):
    path = _folder()
    months = report_months(report)
    upsert_report_months(report, months[::2], path)
    upsert_report_months(report, months[1::2], path)
    upsert_report_months(report, months[:3], path)
    assert bag(read_report_table(spark, path).collect()) == bag(report.collect())


def test_upload_batches_in_any_order_match_latest_upload(spark, sf0001):
    sends = load_sources(spark, sf0001)["crm_sends"]
    table = SnapshotTable(spark, _folder(), CODED_SEND_SCHEMA)
    day = F.to_date("data_upload")
    days = sorted(r[0] for r in sends.select(day).distinct().collect())
    third = len(days) // 3
    groups = [days[2 * third:], days[:third], days[third:2 * third], days[:third]]
    for g in groups:
        apply_upload_batch(table, sends.where(day.isin(g)))
    assert bag(table.read().collect()) == bag(crm.latest_upload(sends).collect())


def test_upsert_empties_a_month_that_lost_all_rows(spark, report):
    path = _folder()
    months = report_months(report)
    upsert_report_months(report, months, path)
    gone = months[0]
    upsert_report_months(report.where(F.col("date") != F.lit(gone)), [gone], path)
    stored = read_report_table(spark, path)
    assert stored.where(F.col("date") == F.lit(gone)).count() == 0
    assert bag(stored.collect()) == bag(report.where(F.col("date") != F.lit(gone)).collect())


def test_a_replayed_compaction_that_stops_loses_nothing(spark):
    """A batch can be replayed after its compaction was committed; stopping it again must not touch the stored rows."""
    from attribly.plans.store import ChangelogTable

    table = ChangelogTable(spark, os.path.join(_folder(), "changes"), T.StructType([T.StructField("k", T.LongType())]), "batch_id")
    for batch in (1, 2):
        table.write_partition(spark.createDataFrame([(10 * batch + k, batch) for k in range(3)], "k long, batch_id long"))
    table.compact(lambda rows: rows.select("k"), 2)

    def stopped(rows):
        return rows.select(F.when(F.col("k") > 0, F.raise_error(F.lit("stopped"))).cast("bigint").alias("k"))

    table.compact(stopped, 2)
    assert sorted(r.k for r in table.read().collect()) == [10, 11, 12, 20, 21, 22]
