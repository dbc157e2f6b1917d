"""CRM upload stream: the monthly funnel from the newest uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.operators.crm import crm_monthly, newest_uploads, with_send_code
from attribly.plans.store import ChangelogTable
from attribly.sources.schemas import ddl_schema
from attribly.streaming.common import COMPACT_EVERY, read_stream, run_available, stream_location, table_input

CODED_SEND_SCHEMA = ddl_schema(
    "nome_campagna string, brand string, execution_type string, label_padre string, data_invio string, "
    "data_upload timestamp_ntz, code string, channel string, sent string, delivered string, totalopen string, "
    "uniqueopen string, totalclick string, uniqueclick string"
)


def crm_monthly_stream(
    spark: SparkSession, crm_path: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Monthly CRM funnel maintained from uploads read as a stream.

    Every micro-batch stores, per send key it contains, only its newest rows
    (ties kept) in its own changelog partition; replaying a batch replaces that
    partition.  The newest upload of a key over all batches is the newest among
    the per-batch newest rows, so the funnel is rebuilt from those rows: a
    newer upload arriving in a later batch retracts the older counters, and a
    late-arriving older upload never displaces a newer one.
    """
    loc = stream_location(spark, "crm_monthly", crm_path)
    changelog = ChangelogTable(spark, loc.table, CODED_SEND_SCHEMA, "batch_id")
    coded = with_send_code(read_stream(spark, "crm_sends", crm_path, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changelog.write_partition(newest_uploads(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        if batch_id > 0 and batch_id % compact_every == 0:
            changelog.compact(lambda rows: newest_uploads(rows.drop("batch_id")), batch_id)

    run_available(coded.writeStream.option("checkpointLocation", loc.checkpoint).foreachBatch(write_batch))
    return crm_monthly(newest_uploads(changelog.read().drop("batch_id")))


def crm_monthly_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crm_monthly_stream(spark, table_input(source_dir, "crm_sends"))
