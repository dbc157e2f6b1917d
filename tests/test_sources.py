"""Reading the raw tables: declared schemas are enforced."""

from __future__ import annotations

import os
import tempfile

import pytest

from attribly.sources import load_sources, read_table, source_row_counts
from attribly.sources.loader import SchemaMismatch


def test_row_counts_include_repeats_and_nulls(spark, odd):
    counts = {r["table_name"]: r["rows"] for r in source_row_counts(load_sources(spark, odd)).collect()}
    assert counts["invoice_lines"] == spark.read.parquet(os.path.join(odd, "invoice_lines.parquet")).count()
    assert len(counts) == 9


def test_missing_column_fails(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "exchange_rates.parquet")
    spark.read.parquet(os.path.join(sf0001, "exchange_rates.parquet")).drop("cambio").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column cambio"):
        read_table(spark, "exchange_rates", path)


def test_different_type_fails(spark, sf0001):
    from pyspark.sql import functions as F

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "org_countries.parquet")
    df = spark.read.parquet(os.path.join(sf0001, "org_countries.parquet"))
    df.withColumn("org_code", F.col("org_code").cast("int")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="org_code is int"):
        read_table(spark, "org_countries", path)
