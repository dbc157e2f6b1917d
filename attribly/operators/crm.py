"""Current-CRM sends: newest uploads, monthly funnel and known labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attribly.functions import as_measure, clean_label, send_month, utm_code

# Counters of a CRM send, exported as integer text.
CRM_COUNTERS = ("sent", "delivered", "totalopen", "uniqueopen", "totalclick", "uniqueclick")

# A send is identified by its campaign, tracking code and send date text.
SEND_KEY = ("nome_campagna", "code", "data_invio")

CRM_MONTHLY_KEYS = ("campaign", "execution_type", "delivery_label", "month", "code", "channel", "brand")


def with_send_code(crm_sends: DataFrame, on_malformed: str = "error") -> DataFrame:
    """Replace the landing URL by its tracking code, keeping column order."""
    return crm_sends.select(
        *[utm_code("url", on_malformed).alias("code") if c == "url" else F.col(c) for c in crm_sends.columns]
    )


def newest_uploads(coded_sends: DataFrame) -> DataFrame:
    """Rows at the greatest ``data_upload`` of their send key; ties all survive.

    ``rank() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so superseded uploads are mostly dropped map-side.
    """
    w = Window.partitionBy(*SEND_KEY).orderBy(F.col("data_upload").desc())
    return coded_sends.withColumn("_upload_rank", F.rank().over(w)).where("_upload_rank = 1").drop("_upload_rank")


def latest_upload(crm_sends: DataFrame, on_malformed: str = "error") -> DataFrame:
    """The valid CRM rows: newest upload per send, URL replaced by its code."""
    return newest_uploads(with_send_code(crm_sends, on_malformed))


def crm_monthly(latest: DataFrame) -> DataFrame:
    """Monthly funnel per campaign, execution type, clean label, month, code,
    channel and brand: decimal sums of the six counters."""
    keyed = latest.select(
        F.col("nome_campagna").alias("campaign"),
        "execution_type",
        clean_label("label_padre").alias("delivery_label"),
        send_month("data_invio").alias("month"),
        "code",
        "channel",
        "brand",
        *[as_measure(c).alias(c) for c in CRM_COUNTERS],
    )
    return keyed.groupBy(*CRM_MONTHLY_KEYS).agg(*[F.sum(c).alias(c) for c in CRM_COUNTERS])


def known_labels(monthly: DataFrame) -> DataFrame:
    """Distinct upper-cased delivery labels over all months, NULL included."""
    return monthly.select(F.upper("delivery_label").alias("delivery_label")).distinct()


def upload_revision_audit(crm_sends: DataFrame, on_malformed: str = "error") -> DataFrame:
    """Per send: rows, distinct uploads, first and newest upload, rows at the
    newest upload and delivered at the first and at the newest upload.

    Rows are first reduced per (send, upload), then per send, so each shuffle
    carries at most one row per upload of a send.
    """
    coded = with_send_code(crm_sends, on_malformed)
    per_upload = coded.groupBy(*SEND_KEY, "data_upload").agg(
        F.count(F.lit(1)).alias("n"), F.sum(as_measure("delivered")).alias("delivered")
    )
    return per_upload.groupBy(*SEND_KEY).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("uploads"),
        F.min("data_upload").alias("first_upload"),
        F.max("data_upload").alias("latest_upload"),
        F.max_by("n", "data_upload").cast("bigint").alias("latest_rows"),
        F.min_by("delivered", "data_upload").alias("delivered_first"),
        F.max_by("delivered", "data_upload").alias("delivered_latest"),
    )
