"""The report as one job: validate, compute, write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from attribly.config import ReportConfig
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.quality import ReportWithheld, report_quality_gate
from attribly.plans.stored import write_report
from attribly.sources import load_sources
from attribly.sources.validation import ensure_valid


def run_report(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    cutover: str | dt.date = "2024-07-01",
    fx_year: int = 2025,
    quarantine_path: str | None = None,
    max_unattributed_share: float | None = None,
) -> DataFrame:
    """Validate the nine raw tables, build the report and write it.

    Unparseable numbers or dates stop the run before the report is computed
    (their values go to ``quarantine_path`` when given), and so does a month of
    whose revenue more than ``max_unattributed_share`` reaches no campaign; the
    published report then stays as it is.  The report is written
    to ``output_path`` month by month, replacing the previous
    run once it is complete, and returned as read back from there.
    """
    sources = load_sources(spark, source_dir)
    ensure_valid(sources, quarantine_path)
    pipeline = ReportPipeline(sources, ReportConfig(cutover=cutover, fx_year=fx_year))
    if max_unattributed_share is not None:
        gate = report_quality_gate(pipeline, max_unattributed_share).first()
        if not gate["publish"]:
            raise ReportWithheld(f"{gate['worst_share']:.1%} of the revenue of {gate['worst_month']} reaches no campaign")
    write_report(pipeline.campaign_report, output_path)
    from attribly.plans.stored import read_report_table

    return read_report_table(spark, output_path)
