"""Web analytics streams: monthly traffic and hit de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.functions import month_of_date, normalize_code
from attribly.plans.store import ChangelogTable
from attribly.sources.schemas import SCHEMAS, ddl_schema
from attribly.streaming.common import COMPACT_EVERY, read_stream, run_available, stream_location, table_input

WEB_MONTHLY_SCHEMA = ddl_schema("code string, month date, unsubscribe bigint, visits bigint")


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str], order_col: str = "batch_id") -> DataFrame:
    """Newest value of every key across batches (keys compare NULL-safe)."""
    newest = F.max_by(F.struct(*values), order_col)
    return changelog.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def web_monthly_stream(
    spark: SparkSession, web_path: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Monthly visits and unsubscribes per code, maintained from the web export
    read as a stream.

    A streaming aggregation keeps running totals per (code, month) in the state
    store, so late rows update old months without a watermark (the state is one
    row per code and month).  Each micro-batch writes only the groups it
    changed into its own changelog partition; the result is the newest total
    of each group.
    """
    loc = stream_location(spark, "web_monthly", web_path)
    changelog = ChangelogTable(spark, loc.table, WEB_MONTHLY_SCHEMA, "batch_id")
    totals = (
        read_stream(spark, "web_tracking", web_path, max_files_per_trigger)
        .select(normalize_code("tracking_code").alias("code"), month_of_date("date").alias("month"), "unsubscribe", "visits")
        .groupBy("code", "month")
        .agg(F.sum("unsubscribe").alias("unsubscribe"), F.sum("visits").alias("visits"))
    )

    keys, values = ["code", "month"], ["unsubscribe", "visits"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changelog.write_partition(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        if batch_id > 0 and batch_id % compact_every == 0:
            changelog.compact(lambda rows: latest_per_key(rows, keys, values), batch_id)

    run_available(
        totals.writeStream.outputMode("update").option("checkpointLocation", loc.checkpoint).foreachBatch(write_batch)
    )
    return latest_per_key(changelog.read(), keys, values)


def web_hits_dedup_stream(spark: SparkSession, web_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each web hit stored once, however far apart its copies arrive.

    De-duplication on ``hit_id`` keeps every seen id in the state store (no
    watermark, since copies may come months apart); the unique hits go to a
    Parquet file sink whose commit log makes the output exactly-once across
    restarts.
    """
    loc = stream_location(spark, "web_hits_dedup", web_path)
    unique = read_stream(spark, "web_tracking", web_path, max_files_per_trigger).dropDuplicates(["hit_id"])
    run_available(
        unique.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", loc.checkpoint)
        .option("path", loc.table)
    )
    return spark.read.schema(SCHEMAS["web_tracking"]).parquet(loc.table)


def web_monthly_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return web_monthly_stream(spark, table_input(source_dir, "web_tracking"))


def web_hits_dedup_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return web_hits_dedup_stream(spark, table_input(source_dir, "web_tracking"))
