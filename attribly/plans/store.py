"""Stored tables: snapshots, month tables and changelogs.

All tables are plain Parquet under a caller-given root (normally inside the
shared ``spark.checkpoint.dir``).  Atomicity comes from Spark's own commit
protocol plus a commit marker written after the data:

* :class:`SnapshotTable` writes each new state to ``v=<n>`` and then creates
  ``_commits/<n>``; readers use the highest committed version, so a crash in
  the middle of a write is invisible and the write is simply redone.
* :class:`MonthTable` writes the months of each change to a folder of their own
  and then creates a marker that names the current folder of every month, so
  readers see either all months of a change or none.
* :class:`ChangelogTable` overwrites one partition per batch with dynamic
  partition overwrite, so replaying a batch replaces its rows instead of
  adding copies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attribly.fsutil import HadoopFs


#: Rows per written file of a month.
MAX_ROWS_PER_FILE = 5_000_000
#: How Spark names the partition of rows without a date.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def source_tag(*parts: str) -> str:
    """Short stable tag of the inputs a stored table derives from, so tables
    built from different inputs never share a folder."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


class SnapshotTable:
    """A table replaced as a whole on every write, readable at its last commit."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema
        self._fs = HadoopFs(spark)

    def _commits(self) -> list[int]:
        return sorted(int(n) for n in self._fs.children(os.path.join(self.root, "_commits")) if n.isdigit())

    def latest_version(self) -> int:
        commits = self._commits()
        return commits[-1] if commits else 0

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, f"v={v}"))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as version ``version`` (default: next) and commit it.
        ``df`` must not read this table lazily from the version being written."""
        v = self.latest_version() + 1 if version is None else version
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            os.path.join(self.root, f"v={v}")
        )
        self._fs.touch(os.path.join(self.root, "_commits", str(v)))
        return v


class MonthTable:
    """A table with a ``date`` column whose months are replaced as a whole.

    ``<root>/_months/<n>/<month>@<folder>`` says where the rows of each month lie
    after change ``n``, and ``<root>/_commits/<n>`` that the change is complete.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema
        self._fs = HadoopFs(spark)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def folders(self) -> dict[str, str]:
        """Folder of each month, which is named ``date=<month>`` there."""
        commits = sorted(self._fs.children(self._path("_commits")))
        return dict(name.split("@") for name in self._fs.children(self._path("_months", commits[-1]))) if commits else {}

    def read(self) -> DataFrame:
        columns = [f.name for f in self.schema.fields]
        months: dict[str, list[str]] = {}
        for month, folder in self.folders().items():
            months.setdefault(folder, []).append(self._path(folder, f"date={month}"))
        rows = self.spark.createDataFrame([], self.schema)
        for folder, paths in months.items():
            part = self.spark.read.schema(self.schema).option("basePath", self._path(folder)).parquet(*paths)
            rows = rows.unionByName(part.select(*columns))
        return rows

    def write(self, rows: DataFrame, months: Iterable[dt.date | None] | None = None) -> None:
        """Replace ``months`` (all, by default) by the rows that ``rows`` holds of
        them.  A month without rows becomes empty; other months keep their files."""
        kept = {} if months is None else self.folders()
        if months is not None:
            months = list(months)
            known = [m for m in months if m is not None]
            rows = rows.where(F.col("date").isin(known) | (F.col("date").isNull() & F.lit(None in months)))
            for month in months:
                kept.pop(NO_MONTH if month is None else month.isoformat(), None)
        folder = uuid.uuid4().hex
        # Spark gathers the rows by month and gives a large month several writers.
        rows.hint("rebalance", "date").write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy("date").parquet(self._path(folder))
        written = [name.removeprefix("date=") for name in self._fs.children(self._path(folder)) if name.startswith("date=")]
        change = f"{len(self._fs.children(self._path('_commits'))):08d}-{folder}"
        for month, place in (kept | dict.fromkeys(written, folder)).items():
            self._fs.touch(self._path("_months", change, f"{month}@{place}"))
        self._fs.touch(self._path("_commits", change))


class ChangelogTable:
    """Rows written per batch into partition ``<part_col>=<value>``; writing a
    batch again replaces that partition only.

    Readers need every batch since the last compaction: :meth:`compact` folds
    all batches up to a given one into a base snapshot (``<root>_base/v=<n>``,
    committed by a marker), and :meth:`read` returns that base plus the later
    batches, so the read cost stays bounded however long the stream runs.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, part_col: str):
        self.spark, self.root, self.schema, self.part_col = spark, root, schema, part_col
        self._fs = HadoopFs(spark)
        self._base = SnapshotTable(spark, root.rstrip("/") + "_base", self.full_schema)

    @property
    def full_schema(self) -> StructType:
        from pyspark.sql.types import LongType, StructField

        return StructType(self.schema.fields + [StructField(self.part_col, LongType())])

    def write_partition(self, df: DataFrame) -> None:
        """``df`` carries ``part_col``; its partitions are replaced atomically."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.part_col)
            .parquet(self.root)
        )

    def read(self) -> DataFrame:
        """The base snapshot (if any) plus every batch written after it."""
        base_version = self._base.latest_version()
        if self._fs.exists(self.root):
            changes = self.spark.read.schema(self.full_schema).parquet(self.root)
        else:
            changes = self.spark.createDataFrame([], self.full_schema)
        changes = changes.select(*[f.name for f in self.full_schema.fields])
        if base_version == 0:
            return changes
        return self._base.read().unionByName(changes.where(F.col(self.part_col) > F.lit(base_version)))

    def compact(self, reduce, upto: int) -> None:
        """Fold every batch up to ``upto`` into a new base snapshot.

        ``reduce`` turns the rows read so far into the current state with the
        same columns (for example the newest value per key); its rows are
        stored with ``part_col`` set to ``upto``.  A committed snapshot is never
        written again: a replayed batch that one covers already changes nothing.
        """
        if self._base.latest_version() >= upto:
            return
        current = reduce(self.read().where(F.col(self.part_col) <= F.lit(upto)))
        self._base.write(current.withColumn(self.part_col, F.lit(upto).cast("bigint")), version=upto)
