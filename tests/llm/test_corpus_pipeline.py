"""The corpus pipeline over odd rows.  All texts, ids and labels are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from attribly.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string, score string"


def test_stages_keep_odd_rows_and_columns(spark, tmp_path):
    rng = random.Random(11)

    def text(*more):
        words = [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{k}" for k in rng.sample(range(5000), 30)]
        return " ".join(rng.sample([*words, *more], len(words) + len(more)))

    base = text()
    rows = [(k, text("slime") if k % 4 == 0 else text()) for k in range(200)]
    rows += [(None, text()), (None, text()), (300, None), (301, ""), (302, base), (303, base), (304, base + " more"), (305, text())]
    rows.append(rows[-1])  # a repeated row
    documents = spark.createDataFrame([(i, t, "en", "ab"[(i or 0) % 2], 1, "c", f"s{i}") for i, t in rows], COLUMNS)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(200)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = Counter(r.doc_id for r in docs.collect())
        assert all(r.score == f"s{r.doc_id}" and r.copies == "c" for r in docs.collect())
    toxic = {k for k in range(200) if k % 4 == 0}
    assert sum(k in toxic for k in kept["toxicity"]) <= 2 and len(kept["toxicity"]) >= 150
    assert kept["toxicity"][None] == 2 and kept["toxicity"][305] == 2
    assert kept["exact copies"][None] == 2 and kept["exact copies"][303] == 1 and 302 not in kept["exact copies"]
    assert 303 in kept["near copies"] and 304 not in kept["near copies"] and kept["near copies"][None] == 2
    before = spark.read.parquet(str(tmp_path / "near copies"))
    planned = Counter()
    for r in mix_sources(before).collect():
        planned[r.doc_id] += r.copies
    assert kept["source mixture"] == +planned
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= sum(planned.values())


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.lit(True)).count() == 0
