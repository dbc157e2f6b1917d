"""The stored report: safe replacement of months and updates with newly arrived rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from attribly.plans import incremental
from attribly.plans.incremental import StoredReport
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.stored import backfill_report, read_report_table, report_months, upsert_report_months, write_report

from compare import bag
from fixtures import GOLDEN, T, hit, line, send, sources, url


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def test_a_run_that_fails_while_writing_changes_nothing(spark):
    report = ReportPipeline(sources(spark, **GOLDEN)).campaign_report
    path = folder()
    write_report(report, path)
    before = bag(read_report_table(spark, path).collect())
    # Fails in the tasks that write files, after the rows were shuffled.
    broken = report.repartition(4).withColumn("visits", F.when(F.rand() < 2, F.raise_error(F.lit("stopped"))).cast("decimal(38,9)"))
    for write in (lambda: write_report(broken, path), lambda: upsert_report_months(broken, report_months(report)[:2], path)):
        with pytest.raises(Exception, match="stopped"):
            write()
        assert bag(read_report_table(spark, path).collect()) == before


def test_a_backfill_over_changed_inputs_starts_again(spark):
    report = ReportPipeline(sources(spark, **GOLDEN)).campaign_report
    path = folder()
    backfill_report(report, path, "first")
    doubled = report.withColumn("revenue", (2 * F.col("revenue")).cast("decimal(38,9)"))
    assert bag(backfill_report(doubled, path, "first").collect()) == bag(report.collect())
    assert bag(backfill_report(doubled, path, "second").collect()) == bag(doubled.collect())


LATER = {
    "a late hit gives an old order its code": dict(web_tracking=[hit("crm|email|flash", dt.date(2024, 8, 20), "O6", 1, 0, "h9")]),
    "a send takes over a legacy label and code": dict(crm_sends=[send("new", "Promo old", "2024-09-05", T(2024, 9, 9), url("welcome"), "Email", ("9", "9", "1", "1", "1", "1"))]),
    "an org with a rate appears": dict(invoice_lines=[line("30", "O8", "I8", "", "2024.09.06", "12", "1")]),
}


@pytest.mark.parametrize("change", LATER)
def test_updates_equal_the_full_report(spark, change):
    """Each change reaches other months than its own, or none; the stored report must follow it."""
    golden = GOLDEN | {"exchange_rates": [*GOLDEN["exchange_rates"], ("30", "2025", "4")]}
    before = ReportPipeline(sources(spark, **golden))
    after = ReportPipeline(sources(spark, **{name: [*rows, *LATER[change].get(name, [])] for name, rows in golden.items()}))
    stored = StoredReport(spark, folder())
    assert set(stored.update(before)) == set(report_months(before.campaign_report))
    files = stored.table.folders()
    written = stored.update(after)
    assert bag(stored.table.read().collect()) == bag(after.campaign_report.collect())
    untouched = {m: f for m, f in files.items() if m not in map(str, written)}
    assert untouched.items() <= stored.table.folders().items()
    assert untouched or "hit" not in change  # the other changes touch all months: rates differ, or the only conflict is gone
    assert stored.update(after) == []


def test_month_changes(spark, sf0001):
    months = incremental.report_incremental_update_job(spark, sf0001, as_of=dt.datetime(2025, 6, 20)).collect()
    assert {m.changed for m in months} == {True, False} and all(m.rewritten for m in months if m.changed)
    assert not all(m.rewritten for m in months)
