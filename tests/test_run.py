"""The report job end to end: validation gate, written table, replacement."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from attribly.plans.pipeline import ReportPipeline
from attribly.plans.quality import ReportWithheld
from attribly.plans.run import run_report
from attribly.plans.stored import read_report_table
from attribly.sources import load_sources
from attribly.sources.validation import InvalidSources

from compare import bag


def test_run_report_writes_the_report(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    first = run_report(spark, sf0001, out).collect()
    assert bag(first) == bag(ReportPipeline.from_dir(spark, sf0001).campaign_report.collect())
    # A second run replaces the table instead of adding to it.
    assert bag(run_report(spark, sf0001, out).collect()) == bag(first)
    # A run with too much unattributed revenue leaves the published report alone.
    written = sorted(os.listdir(out))
    with pytest.raises(ReportWithheld):
        run_report(spark, sf0001, out, max_unattributed_share=0.0)
    assert sorted(os.listdir(out)) == written and bag(read_report_table(spark, out).collect()) == bag(first)


def test_bad_numbers_stop_the_report_and_are_quarantined(spark, sf0001):
    from pyspark.sql import functions as F

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    for f in glob.glob(os.path.join(sf0001, "*.parquet")):
        if os.path.basename(f) != "crm_sends.parquet":
            os.symlink(f, os.path.join(src, os.path.basename(f)))
    sends = load_sources(spark, sf0001)["crm_sends"]
    # A deliberately corrupted counter, made up for this test.
    broken = sends.withColumn("delivered", F.when(F.col("nome_campagna").isNotNull(), F.lit("1,5")).otherwise(F.col("delivered")))
    broken.coalesce(1).write.parquet(os.path.join(src, "crm_sends.parquet"))
    quarantine = os.path.join(work, "quarantine")
    with pytest.raises(InvalidSources):
        run_report(spark, src, os.path.join(work, "report"), quarantine_path=quarantine)
    bad = spark.read.parquet(quarantine).collect()
    assert bad and {(r["table_name"], r["column_name"], r["raw_value"]) for r in bad} == {("crm_sends", "delivered", "1,5")}
    assert not os.path.exists(os.path.join(work, "report"))
