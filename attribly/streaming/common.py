"""Stream sources and locations shared by the streaming jobs."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attribly.plans.storage import require_root
from attribly.fsutil import HadoopFs
from attribly.plans.store import source_tag
from attribly.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class StreamLocation:
    checkpoint: str
    table: str


def stream_location(spark: SparkSession, name: str, *inputs: str) -> StreamLocation:
    """Checkpoint and output folders of a stream, keyed by the input paths so
    different inputs never resume each other's progress."""
    base = os.path.join(require_root(spark), "streams", f"{name}-{source_tag(*inputs)}")
    return StreamLocation(os.path.join(base, "checkpoint"), os.path.join(base, "table"))


def read_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of new Parquet files, with its declared schema.

    ``path`` is the table's folder (new files land there) or a single Parquet
    file; a single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if HadoopFs(spark).is_file(path):
        folder, file_name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


# Micro-batches between compactions of a stream's changelog.
COMPACT_EVERY = 100


def table_input(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def run_available(writer) -> None:
    """Start a query that processes all available input, then wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
