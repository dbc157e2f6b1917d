"""Exact join of near-equal embeddings, by a metric partition around pivots.

Each vector lives in the cell of its nearest pivot and visits every cell that
may hold a vector within the distance sought: by the triangle inequality, no
other cell can.  Cells are then joined on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.llm.common import stored
from attribly.operators.chains import connected_roots

#: Vectors for which there is one pivot, and pivots at most.
PER_PIVOT, PIVOTS = 8192, 512
#: Most vectors that one task compares: residents of a cell with its visitors.
RESIDENTS, VISITORS = 8192, 65536


def unit_rows(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, padded with zeros to ``size``, and which rows have one."""
    out, valid = np.zeros((len(vectors), size)), np.zeros(len(vectors), bool)
    for k, v in enumerate(vectors):
        values = np.asarray(v.values.to_numpy(zero_copy_only=False), np.float64) if v.is_valid else np.empty(0)
        top = np.abs(values).max(initial=0)
        if np.isfinite(top) and top > 0:
            values = values / top
            out[k, : len(values)], valid[k] = values / np.sqrt(values @ values), True
    return out, valid


def links_within(residents: np.ndarray, visitors: np.ndarray, cosine: float):
    """For each resident, in order: the visitors with at least this cosine.  Single
    precision decides except close to the limit."""
    right = visitors.astype(np.float32).T
    for start in range(0, len(residents), 256):
        strip = residents[start : start + 256]
        near = strip.astype(np.float32) @ right
        rows, columns = np.nonzero(near >= cosine - 1e-5)
        close = near[rows, columns] < cosine + 1e-5
        sure = np.ones(len(rows), bool)
        sure[close] = np.einsum("ij,ij->i", strip[rows[close]], visitors[columns[close]]) >= cosine
        yield from np.split(columns[sure], np.searchsorted(rows[sure], np.arange(1, len(strip))))


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links`` (others with at least this cosine),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (it is that one).

    Vectors that are null, zero, or hold a null or non-finite component link
    with nothing; a shorter vector counts as padded with zeros.  Ids are unique
    and not null; rows with a null id are returned without links.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    size, count = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("vec_id")).first()
    size = max(size, 1)
    whole = F.col("vec_id").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False))
    chosen = rows.where(whole).orderBy(F.xxhash64("vec_id")).limit(min(PIVOTS, max(1, -(-count // PER_PIVOT)))).select("v").toArrow()
    pivots, valid = unit_rows(chosen.column("v").combine_chunks(), size)
    pivots = np.unique(pivots[valid], axis=0) if valid.any() else np.eye(1, size)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    reach = np.sqrt(2 - 2 * cosine) + 1e-6

    def settle(batches):
        for batch in batches:
            units, valid = unit_rows(batch.column("v"), size)
            near = units @ pivots.T
            home = near.argmax(1)
            # Distance from the vector to the half space of points nearer to the other pivot.
            border = (near[np.arange(len(near)), home][:, None] - near) / apart[home]
            row, cell = np.nonzero((border <= reach) & valid[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(home[row] == cell), batch.column("vec_id").take(pa.array(row)), pa.array([units[r].tobytes() for r in row], pa.binary())], ["cell", "home", "vec_id", "unit"]
            )

    settled = rows.where(whole).mapInArrow(settle, "cell bigint, home boolean, vec_id bigint, unit binary")
    sizes = stored(settled.groupBy("cell").agg(F.count(F.when(F.col("home"), 1)).alias("residents"), F.count(F.lit(1)).alias("visitors")), "cells")
    parts = sizes.select("cell", F.ceil(F.col("residents") / RESIDENTS).alias("a_parts"), F.ceil(F.col("visitors") / VISITORS).alias("b_parts")).where("a_parts > 0")
    placed = settled.join(F.broadcast(parts), "cell")  # a row for each pivot at most
    spread = F.xxhash64("vec_id")
    residents = placed.where("home").select("cell", F.pmod(spread, "a_parts").alias("a"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("b_parts") - 1)).alias("b"), F.lit(True).alias("home"), "vec_id", "unit")
    visitors = placed.select("cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("a_parts") - 1)).alias("a"), F.pmod(spread, "b_parts").alias("b"), F.lit(False).alias("home"), "vec_id", "unit")

    def join(table: pa.Table) -> pa.Table:
        home = table.column("home").to_numpy()
        ids = table.column("vec_id").to_numpy()
        units = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(-1, size)
        own, others = ids[home], ids[~home]
        order = np.argsort(others)
        others, right = others[order], units[~home][order]
        group = np.arange(len(others))  # of each visitor: one of its group, known so far
        parent = list(range(len(others)))

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        found, edges = [], []
        for vec_id, linked in zip(own, links_within(units[home], right, cosine)):
            linked = linked[others[linked] != vec_id]
            if len(linked):
                tops = {top(int(g)) for g in np.unique(group[linked])}
                first = min(tops)
                for t in tops:
                    parent[t] = first
                group[linked] = first
                found.append((vec_id, len(linked), first))
        for k in range(len(others)):
            if top(k) != k:
                edges.append((others[k], 0, top(k)))
        rows = found + edges
        return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([others[top(r[2])] for r in rows], pa.int64())], ["vec_id", "n", "partner"])

    found = stored(residents.unionByName(visitors).groupBy("cell", "a", "b").applyInArrow(join, "vec_id bigint, n bigint, partner bigint"), "vector_links")
    links = found.where("vec_id != partner").select("vec_id", "partner").distinct()
    edges = stored(links.selectExpr("vec_id as src", "partner as dst").unionByName(links.selectExpr("partner as src", "vec_id as dst")), "vector_edges")
    counts = found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n").alias("n"))
    labels = connected_roots(edges.select(F.col("src").alias("node")).distinct(), edges, lambda df: stored(df, "labels"))
    component = F.coalesce("label", "vec_id")
    return (
        rows.select("vec_id").join(counts, F.col("vec_id") == counts["node"], "left").drop("node").join(labels, F.col("vec_id") == labels["node"], "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
    )
