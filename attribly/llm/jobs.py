"""The document operators over whole tables, with production parameters.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.llm.common import stored
from attribly.llm.collocations import collocations
from attribly.llm.exact_dedup import exact_dedup
from attribly.llm.licenses import scan_licenses
from attribly.llm.mixing import mix_sources
from attribly.llm.neighbours import nearest_vectors
from attribly.llm.ngram_join import similar_documents
from attribly.llm.packing import pack_documents
from attribly.llm.quality import score_quality, train_quality, with_statistics
from attribly.llm.substring_dedup import remove_repeats
from attribly.llm.toxicity import score_toxicity, train_toxicity
from attribly.llm.vector_join import similar_vectors
from attribly.llm.warc import read_warc, write_warc
from attribly.plans.storage import table_path

#: Documents that score at least this are taken for the class scored.
THRESHOLD = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def predictions(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def exact_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup(table(spark, source_dir, "documents"))


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return pack_documents(table(spark, source_dir, "documents"))


def ngram_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return similar_documents(table(spark, source_dir, "documents"))


def mixing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mixture with set source weights takes."""
    return mix_sources(table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def toxic_held_out():
    """Rows that never train the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = table(spark, source_dir, "documents")
    model = train_toxicity(docs, table(spark, source_dir, "labels"), ~toxic_held_out())
    return predictions(score_toxicity(docs.select("doc_id", "text"), model), toxic_held_out())


def substring_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents contain."""
    cleaned = remove_repeats(table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan_licenses(table(spark, source_dir, "documents"))


def warc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records of web archives written from the pages and read back."""
    path = table_path(spark, "warc", uuid.uuid4().hex)
    write_warc(table(spark, source_dir, "pages"), path)
    return read_warc(spark, path)


def vector_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return similar_vectors(table(spark, source_dir, "embeddings"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    stats = stored(with_statistics(table(spark, source_dir, "documents")), "statistics")
    return predictions(score_quality(stats, train_quality(stats, table(spark, source_dir, "labels"), ~held_out)), held_out)


def neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's 2000 strongest collocations of two or three words."""
    return collocations(table(spark, source_dir, "documents"))
