"""Nearest embeddings by vantage-point trees.

The vectors are dealt into shards, and each shard is indexed by a tree whose
nodes split their vectors by the distance to one of them.  By the triangle
inequality, a query needs a side only if a vector there can be nearer than the
nearest ones found so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribly.llm.common import release_memory, stored

#: Bytes of vectors in a shard, and of queries that one task searches it for.
SHARD_BYTES, QUERY_BYTES = 1 << 23, 1 << 21
#: Vectors of a leaf, and queries compared with them at once.
LEAF, STRIP = 256, 256
#: Rounding leaves cosines at most this uncertain.
UNSURE = 1e-12


def matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """The vectors as rows, the shorter ones filled with zeros, scaled so that the largest component is 1."""
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    out = np.zeros((len(vectors), size))
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out / np.abs(out).max(axis=1, keepdims=True, initial=0)


class VantageTree:
    """Finds the ``k`` nearest of ``vectors`` by cosine, ties to the smaller id.

    Distances are those between the vectors scaled to length one.  A side is
    skipped if ``factor`` times the distance that the triangle inequality
    guarantees exceeds that of the k-th nearest found: with factor one nothing
    is missed, larger ones search less.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float):
        self.ids, self.vectors, self.k, self.factor = ids, vectors, k, factor
        self.norms = np.sqrt((vectors * vectors).sum(1))
        self.units = vectors / self.norms[:, None]
        self.root = self._split(np.arange(len(ids)), np.random.default_rng(0))

    def _split(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        centre = self.units[rng.choice(rows)]
        apart = distances(self.units[rows] @ centre)
        order = np.argpartition(apart, len(rows) // 2)
        sides = order[: len(rows) // 2], order[len(rows) // 2 :]
        return centre, [(apart[side].min(), apart[side].max(), self._split(rows[side], rng)) for side in sides]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors of each query but those with its own id; -inf where there are none."""
        self.own, self.queries = ids, vectors
        self.query_norms = np.sqrt((vectors * vectors).sum(1))
        self.query_units = vectors / self.query_norms[:, None]
        self.found = np.zeros((len(ids), self.k), np.int64), np.full((len(ids), self.k), -np.inf)
        home = [None] * len(ids)
        self._descend(self.root, np.arange(len(ids)), home)
        self._sweep(self.root, np.arange(len(ids)), home)
        return self.found

    def _descend(self, node, queries: np.ndarray, home: list) -> None:
        """Searches the leaf that each query would lie in, so that the sweep starts with near vectors."""
        if not len(queries):
            return
        if isinstance(node, np.ndarray):
            self._compare(node, queries)
            for q in queries:
                home[q] = id(node)
            return
        centre, ((_, border, near), (_, _, far)) = node
        inside = distances(self.query_units[queries] @ centre) <= border
        self._descend(near, queries[inside], home)
        self._descend(far, queries[~inside], home)

    def _sweep(self, node, queries: np.ndarray, home: list) -> None:
        """Searches all other leaves that may hold a nearer vector."""
        if isinstance(node, np.ndarray):
            self._compare(node, queries[[home[q] != id(node) for q in queries]] if len(queries) else queries)
            return
        centre, sides = node
        apart = distances(self.query_units[queries] @ centre)
        for least, most, child in sides:
            gap = np.maximum(np.maximum(least - apart, apart - most), 0)
            reach = distances(np.maximum(self.found[1][queries, -1], -1))
            needed = (self.factor * gap <= reach + 1e-6) | np.isinf(self.found[1][queries, -1])
            if needed.any():
                self._sweep(child, queries[needed], home)

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        ids, cosines = self.found
        for start in range(0, len(queries), STRIP):
            strip = queries[start : start + STRIP]
            near = self.query_units[strip] @ self.units[rows].T
            near[self.own[strip][:, None] == self.ids[rows]] = -np.inf
            limit = cosines[strip, -1]
            if near.shape[1] > self.k:
                limit = np.maximum(limit, np.partition(near, -self.k, axis=1)[:, -self.k])
            q, r = np.nonzero((near >= limit[:, None] - UNSURE) & np.isfinite(near))
            if not len(q):
                continue
            a, b = strip[q], rows[r]
            exact = (self.queries[a] * self.vectors[b]).sum(1) / (self.query_norms[a] * self.norms[b])
            changed = np.unique(q)
            place = np.concatenate((np.repeat(changed, self.k), q))
            score = np.concatenate((cosines[strip[changed]].ravel(), exact))
            found = np.concatenate((ids[strip[changed]].ravel(), self.ids[b]))
            order = np.lexsort((found, -score, place))
            rank = np.arange(len(order)) - np.searchsorted(place[order], place[order])
            best = order[rank < self.k]
            ids[strip[changed]] = found[best].reshape(-1, self.k)
            cosines[strip[changed]] = score[best].reshape(-1, self.k)


def distances(cosines: np.ndarray) -> np.ndarray:
    """Distances between vectors of length one."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine for each row that ``is_query`` chooses, over
    all other rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Equal scores are ranked by id.  Rows with a null id take no part, nor do vectors that are null, zero or
    hold a null or non-finite component.  Shorter vectors count as filled up
    with zeros.  Of rows that repeat an id, the one with the least vector counts.
    """
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("query"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).groupBy("vec_id").agg(F.min(F.struct("v", "query")).alias("row"))
    rows = stored(rows.select("vec_id", "row.v", "row.query"), "vectors")
    size, count, queries = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(1)), F.count(F.lit(1)), F.count_if("query")).first()
    shards, parts = -(-count * size * 8 // SHARD_BYTES) or 1, -(-queries * size * 8 // QUERY_BYTES) or 1

    def dealt(df, own: str, n_own: int, other: str, n_other: int):
        """Each row in one part of its own side, for every part of the other."""
        return df.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own), F.explode(F.expr(f"sequence(0L, {n_other - 1}L)")).alias(other), "vec_id", "v")

    def search(tree_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not tree_rows.num_rows or not query_rows.num_rows:
            return out.empty_table()
        sides = [(t.column("vec_id").to_numpy(), matrix(t.column("v").combine_chunks(), size)) for t in (tree_rows, query_rows)]
        ids, cosines = VantageTree(*sides[0], k, factor).search(*sides[1])
        found = np.isfinite(cosines)
        release_memory()
        return pa.table([np.repeat(sides[1][0], found.sum(1)), ids[found], cosines[found]], schema=out)

    shard = dealt(rows, "shard", shards, "part", parts).groupBy("shard", "part")
    part = dealt(rows.where("query"), "part", parts, "shard", shards).groupBy("shard", "part")
    found = shard.cogroup(part).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
