"""Helpers shared by the document operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from attribly.operators.sets import bounded_broadcast
from attribly.plans.storage import reliable_checkpoint

#: Side tables of at most this many narrow rows (ids, digests, counts; some tens
#: of bytes each) are broadcast after counting them; larger ones are shuffled.
BROADCAST_ROWS = 500_000

#: Words are runs of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    return reliable_checkpoint(df, name)


def small_side(df: DataFrame) -> DataFrame:
    """A stored narrow table, marked for broadcast if its counted rows are few."""
    return bounded_broadcast(df, df.count(), BROADCAST_ROWS)


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing, so that near values spread over the whole range."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Gives freed memory back to the system: Python workers live on between stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_blocks(batch: pa.RecordBatch, size: int = 1 << 20):
    """Slices of ``batch`` (its column ``text``) of about ``size`` bytes of text
    each; a longer text gets a slice of its own.  Hashing words takes some 50
    bytes of memory for each byte of a slice."""
    ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()
