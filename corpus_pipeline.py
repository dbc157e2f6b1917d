"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, and returns documents with the same columns; the last returns
the sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.llm.exact_dedup import exact_dedup
from attribly.llm.jobs import THRESHOLD, table, toxic_held_out
from attribly.llm.mixing import mix_sources
from attribly.llm.ngram_join import similar_documents
from attribly.llm.packing import pack_documents
from attribly.llm.common import small_side, stored
from attribly.llm.toxicity import score_toxicity, train_toxicity
from attribly.plans.storage import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.  The model learns from
    the labelled rows of the given documents."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"), ~toxic_held_out())
    score = "score"
    while score in docs.columns:
        score += "_"
    return score_toxicity(docs, model, score).where(F.col(score) < THRESHOLD).drop(score)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; null ids stay."""
    return docs.join(small_side(stored(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical texts."""
    return without(docs, exact_dedup(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar documents."""
    return without(docs, similar_documents(docs).where("component_id != doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for: left out, once or more."""
    mixed = mix_sources(docs, whole_rows=True).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    folder = table_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
