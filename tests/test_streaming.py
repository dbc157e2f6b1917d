"""Streaming jobs fed in pieces, stopped and restarted, against the batch results."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from attribly.operators import crm, web
from attribly.sources import load_sources
from attribly.streaming.crm import crm_monthly_stream
from attribly.streaming.web import web_hits_dedup_stream, web_monthly_stream

from compare import bag


def _split(spark, df, order_col, parts):
    """Write ``df`` as ``parts`` Parquet files ordered by ``order_col``; return the file paths in order."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(os.path.join(out, "t"))
    return sorted(glob.glob(os.path.join(out, "t", "part-*.parquet")))


def _feed(files, folder, which):
    for i in which:
        shutil.copy(files[i], os.path.join(folder, f"f{i:03d}.parquet"))


@pytest.fixture
def inbox():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_web_monthly_stream_restarts_and_counts_late_rows_once(spark, sf0001, inbox):
    hits = load_sources(spark, sf0001)["web_tracking"]
    files = _split(spark, hits, "exported_at", 4)
    _feed(files, inbox, [0, 1])
    web_monthly_stream(spark, inbox, max_files_per_trigger=1, compact_every=2)
    _feed(files, inbox, [2, 3])
    first = web_monthly_stream(spark, inbox, max_files_per_trigger=1, compact_every=2).collect()
    again = web_monthly_stream(spark, inbox).collect()
    want = web.web_monthly(hits).collect()
    assert bag(first) == bag(want) == bag(again)


def test_web_hits_dedup_stream_keeps_each_hit_once(spark, sf0001, inbox):
    hits = load_sources(spark, sf0001)["web_tracking"]
    files = _split(spark, hits, "exported_at", 3)
    _feed(files, inbox, [0])
    web_hits_dedup_stream(spark, inbox)
    _feed(files, inbox, [1, 2])
    got = web_hits_dedup_stream(spark, inbox).collect()
    assert len(got) == hits.select("hit_id").distinct().count()
    assert bag(got) == bag(hits.dropDuplicates(["hit_id"]).collect())


def test_crm_monthly_stream_retracts_older_uploads_in_any_arrival_order(spark, sf0001, inbox):
    sends = load_sources(spark, sf0001)["crm_sends"]
    files = _split(spark, sends, "data_upload", 4)
    # Newest uploads first, then the older ones: late old uploads must not win.
    _feed(files, inbox, [3, 2])
    crm_monthly_stream(spark, inbox, max_files_per_trigger=1, compact_every=2)
    _feed(files, inbox, [1, 0])
    got = crm_monthly_stream(spark, inbox, max_files_per_trigger=1, compact_every=2).collect()
    want = crm.crm_monthly(crm.latest_upload(sends)).collect()
    assert bag(got) == bag(want)


def test_streamed_revenue_and_totals_equal_the_batch_results(spark, sf0001):
    from attribly.plans import jobs
    from attribly.streaming.sales import revenue_monthly_stream_job

    batch = jobs.revenue_monthly_job(spark, sf0001).where("month >= '2024-07-01'")
    stream = revenue_monthly_stream_job(spark, sf0001).select(batch.columns)
    assert batch.count() > 0
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
