"""Exact de-duplication by an exchange of Golomb-coded fingerprints.

Each block of documents sorts short fingerprints of its texts and sends them,
Golomb-coded, to the owners of fingerprint ranges.  An owner answers each block
with a bitmap of the fingerprints that other blocks hold too.  Only documents
marked there (or repeated within their block) are suspects; their texts alone
are grouped byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.llm.common import small_side, stored

#: Fingerprints that one owner compares at once (8 bytes each when decoded).
FINGERPRINTS_PER_OWNER = 1 << 20
#: Fingerprints have this many bits more than the number of rows: one in about
#: 2**12 documents becomes a suspect by chance and is cleared by its text.
SPARE_BITS = 12


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted non-negative integers as Golomb-Rice-coded gaps: a header with the
    count and the width of the remainders, the remainders, then the quotients in unary."""
    n = len(values)
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = max(0, int(math.log2(max(1.0, float(values[-1]) / n)))) if n else 0
    shifts = np.arange(width, dtype=np.int64)
    rest = np.packbits(((gaps[:, None] >> shifts) & 1).astype(np.uint8).ravel())
    unary = np.ones(int((gaps >> width).sum()) + n, np.uint8)
    unary[np.cumsum((gaps >> width) + 1) - 1] = 0
    return np.array([n, width], "<u4").tobytes() + rest.tobytes() + np.packbits(unary).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that :func:`golomb_encode` was given."""
    n, width = (int(x) for x in np.frombuffer(code, "<u4", 2))
    split = 8 + (n * width + 7) // 8
    rest = np.unpackbits(np.frombuffer(code[8:split], np.uint8), count=n * width).reshape(n, width).astype(np.int64)
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(code[split:], np.uint8)) == 0)[:n]
    quotients = np.diff(stops, prepend=-1) - 1
    return np.cumsum((quotients << width) + rest @ (np.int64(1) << np.arange(width, dtype=np.int64)))


def exact_dedup(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_owner: int = FINGERPRINTS_PER_OWNER
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows with identical texts form a group, of which the largest id stays.  A
    null text counts as empty.  A null id is smaller than any other; a group
    with null ids only keeps them all, as it keeps repeated rows of the winning
    id.  Columns other than the two named ones are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))
    total = max(1, docs.count())
    width = min(62, total.bit_length() + SPARE_BITS)
    owner_width = max(0, math.ceil(math.log2(total / per_owner)))

    def fingerprints(digests: np.ndarray) -> np.ndarray:
        return (digests[:, :8].copy().view(">u8").ravel() >> np.uint64(64 - width)).astype(np.int64)

    def pack(batches):
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(b for b in batches if b.num_rows):
            digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint8).reshape(-1, 32)
            prints = fingerprints(digests)
            order = np.argsort(prints, kind="stable")
            owners = prints[order] >> (width - owner_width)
            ids = batch.column("doc_id").take(pa.array(order))
            cuts = [*np.flatnonzero(np.diff(owners, prepend=-1)), len(order)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                own = order[a:b]
                base = int(owners[a]) << (width - owner_width)
                out.append((task + number, int(owners[a]), golomb_encode(np.unique(prints[own]) - base), ids[a:b].to_pylist(), digests[own].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()))],
                ["block", "owner", "code", "ids", "digests"],
            )

    def answer(table: pa.Table) -> pa.Table:
        lists = [golomb_decode(code) for code in table.column("code").to_pylist()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        marks = [np.packbits(np.isin(own, shared, assume_unique=True)).tobytes() for own in lists]
        return pa.table({"block": table.column("block"), "owner": table.column("owner"), "marks": pa.array(marks, pa.binary())})

    def unpack(batches):
        for batch in batches:
            for ids, digests, marks in zip(*(batch.column(c) for c in ("ids", "digests", "marks"))):
                table = np.frombuffer(digests.as_py(), np.uint8).reshape(-1, 32)
                _, place, counts = np.unique(fingerprints(table), return_inverse=True, return_counts=True)
                marked = np.unpackbits(np.frombuffer(marks.as_py(), np.uint8), count=len(counts)).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array([x.tobytes() for x in table], pa.binary()), pa.array((marked | (counts > 1))[place])],
                    ["doc_id", "digest", "suspect"],
                )

    blocks = stored(
        rows.mapInArrow(pack, "block bigint, owner bigint, code binary, ids array<bigint>, digests binary"), "fingerprints"
    )
    marks = blocks.select("block", "owner", "code").groupBy("owner").applyInArrow(answer, "block bigint, owner bigint, marks binary")
    marked = stored(
        blocks.drop("code").join(marks, ["block", "owner"]).mapInArrow(unpack, "doc_id bigint, digest binary, suspect boolean"),
        "suspects",
    )

    suspects = small_side(stored(marked.where("suspect").groupBy("digest").count().where("count > 1").select("digest"), "digests"))
    groups = (
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
        .join(suspects, "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .groupBy("digest")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts"))
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("different texts share a SHA-256"))))
    )
    groups = small_side(stored(groups.drop("texts"), "groups"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return marked.join(groups, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
