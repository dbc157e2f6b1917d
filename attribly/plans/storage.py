"""Where durable intermediate data lives.

Long plans are cut with reliable checkpoints in the shared folder the cluster
names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), so
a lost executor costs a re-read of written data instead of a recomputation of
the whole lineage.  The library never invents a folder of its own: without a
configured checkpoint folder, :func:`materialize` leaves the plan as it is and
stored-table jobs refuse to run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class StorageNotConfigured(RuntimeError):
    """No shared checkpoint folder is configured for this session."""


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if one is configured."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def require_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise StorageNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    continue from the written files.

    Used where one intermediate is read by several branches: each branch
    pushes different filters into its copy of the plan, so Spark cannot reuse
    the shuffles and would scan the raw tables once per branch.  Writing the
    shared part once also cuts the lineage, so a lost executor costs a re-read
    of written files, not a recomputation from the raw tables.  (Unlike an
    eager ``checkpoint()``, which runs the plan twice unless cached, this runs
    it once.)  Without a configured folder the DataFrame is returned unchanged.
    """
    root = checkpoint_root(df.sparkSession)
    if not root:
        return df
    path = os.path.join(root, "materialized", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, *parts: str) -> str:
    """A path for a stored table under the shared checkpoint folder."""
    return os.path.join(require_root(spark), *parts)


def reliable_checkpoint(df: DataFrame, name: str = "round") -> DataFrame:
    """Like :func:`materialize`, but an iterative job that must cut its
    lineage every round refuses to run without a shared checkpoint folder."""
    if not checkpoint_root(df.sparkSession):
        raise StorageNotConfigured("iterative jobs need spark.checkpoint.dir")
    return materialize(df, name)
