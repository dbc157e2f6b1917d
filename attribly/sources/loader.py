"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.fsutil import HadoopFs
from attribly.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


# Stored tables whose schema already passed the check, by (path, mtime, size).
_CHECKED: set[tuple] = set()
# Row counts of small fixed tables, by (path, mtime, size).
_COUNTS: dict[tuple, int] = {}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one table from Parquet and project it onto its declared schema.

    The stored schema is checked against the declaration from the file footers
    (no data is scanned): a missing column or a different type raises
    :class:`SchemaMismatch`.  Extra stored columns are pruned, so the scan reads
    only what the report declares (and Catalyst prunes further per query).
    A table whose files have not changed since it passed is not checked again.
    """
    declared = SCHEMAS[name]
    stamp = HadoopFs(spark).stamp(path)
    if (name,) + stamp not in _CHECKED:
        _check_schema(spark, name, path)
        _CHECKED.add((name,) + stamp)
    return spark.read.schema(declared).parquet(path)


def table_rows(spark: SparkSession, name: str, path: str) -> int:
    """Row count of a small fixed table (answered from Parquet footers),
    remembered while its files are unchanged."""
    stamp = HadoopFs(spark).stamp(path)
    if stamp not in _COUNTS:
        _COUNTS[stamp] = read_table(spark, name, path).count()
    return _COUNTS[stamp]


def _check_schema(spark: SparkSession, name: str, path: str) -> None:
    declared = SCHEMAS[name]
    stored = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for fld in declared.fields:
        if fld.name not in stored_types:
            problems.append(f"missing column {fld.name}")
        elif stored_types[fld.name] != fld.dataType:
            problems.append(
                f"column {fld.name} is {stored_types[fld.name].simpleString()}, "
                f"declared {fld.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))


@dataclass
class Sources:
    """The nine raw tables of one report run, read lazily by name."""

    spark: SparkSession
    paths: Mapping[str, str]
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "Sources":
        """Tables stored as ``<base_dir>/<name>.parquet``."""
        return cls(spark, {name: os.path.join(base_dir, f"{name}.parquet") for name in TABLES})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in self.paths:
                self._cache[name] = read_table(self.spark, name, self.paths[name])
            else:
                raise KeyError(name)
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Sources":
        """Tables given as DataFrames (for example rows a caller built),
        projected onto the declared schemas."""
        out = cls(spark, {})
        for name, df in frames.items():
            out._cache[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        return out

    def rows(self, name: str) -> int:
        """Row count of a fixed lookup table (see :func:`table_rows`)."""
        if name not in self.paths:
            return self[name].count()
        return table_rows(self.spark, name, self.paths[name])

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy whose ``name`` table is the given DataFrame (for derived inputs)."""
        out = Sources(self.spark, dict(self.paths))
        out._cache.update(self._cache)
        out._cache[name] = df
        return out

    def fingerprint(self) -> str:
        """Changes when a file of any table does."""
        fs = HadoopFs(self.spark)
        return "|".join(stamp for name in sorted(self.paths) for stamp in (name, *fs.stamps(self.paths[name])))

    def as_of(self, moment: dt.datetime) -> "Sources":
        """The tables as they were at ``moment``: without rows that arrived later.
        Tables that record no arrival are whole."""
        out = self
        for name, arrival in ARRIVAL_COLUMNS.items():
            out = out.with_table(name, self[name].where(F.col(arrival) <= F.lit(moment.isoformat(" ")).cast("timestamp_ntz")))
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def load_sources(spark: SparkSession, locations) -> Sources:
    """Open the nine tables, from a base folder or a mapping of name to path."""
    if isinstance(locations, str):
        return Sources.from_dir(spark, locations)
    return Sources(spark, dict(locations))


def source_row_counts(sources: Sources) -> DataFrame:
    """One row per table with its row count, repeated and NULL rows included.

    Each count is a separate aggregate over its own scan (Parquet answers a
    bare count from footers); the nine one-row results are stacked.
    """
    parts = [
        sources[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows")
        )
        for name in TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
