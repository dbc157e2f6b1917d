"""The embedding join against all pairs, and web archives by a round trip.  All rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from attribly.llm import vector_join
from attribly.llm.vector_join import similar_vectors
from attribly.llm.warc import MAGIC, read_warc, write_warc


def test_similar_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[k % 12] + rng.normal(scale=0.25, size=8)).tolist() for k in range(300)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    for name, size in (("PER_PIVOT", 40), ("RESIDENTS", 30), ("VISITORS", 100)):
        monkeypatch.setattr(vector_join, name, size)
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(300)
    for _ in range(300):
        label = np.minimum(label, np.where(near, label[None, :], 999).min(1))
    expected = {k: (int(near[k].sum()), int(label[k])) for k in range(300)} | {300 + k: (0, 300 + k) for k in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table).collect()} == expected
    assert similar_vectors(table.limit(0)).count() == 0


def test_chain_of_vectors_across_tasks(spark, monkeypatch):
    """Eight vectors, 25 degrees apart, of which only neighbours reach 0.9; two tasks have half of them each."""
    monkeypatch.setattr(vector_join, "RESIDENTS", 4)
    chain, halves = [1, 7, 3, 5, 2, 6, 8, 4], [[5, 7, 1, 3], [2, 8, 4, 6]]
    tasks = iter([(r.id, r.task) for r in spark.range(200).select("id", F.pmod(F.xxhash64("id"), F.lit(2)).alias("task")).collect()])
    ids = {k: next(i for i, task in tasks if k in halves[task]) for k in range(1, 9)}
    angles = {k: np.radians(25 * place) for place, k in enumerate(chain)}
    rows = [(ids[k], [float(np.cos(angles[k])), float(np.sin(angles[k]))]) for half in halves for k in half]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    assert {r.component_id for r in similar_vectors(table).collect()} == {ids[1]}


def test_warc_round_trip(spark, tmp_path):
    """Payloads that hold whole records, marks and ends of records come back as they were."""
    fake = MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["a", fake, fake * 3, "", None, "é" * 40_000 + fake, MAGIC, "\r\n\r\n" + MAGIC + "x", fake[:-4], "a", "z" * 50_000, fake]
    pages = spark.createDataFrame([(k, "u\r\nx", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    last = {h or "": k for k, h in enumerate(html)}
    expected = set()
    for k, h in enumerate(html):
        data, kept = (h or "").encode(), last[h or ""]
        expected.add((k, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if kept == k else "revisit", None if kept == k else kept))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        write_warc(pages.coalesce(2), str(tmp_path / "archive"))
        assert set(map(tuple, read_warc(spark, str(tmp_path / "archive")).collect())) == expected
        write_warc(pages.limit(0), str(tmp_path / "empty"))
        assert read_warc(spark, str(tmp_path / "empty")).collect() == []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
