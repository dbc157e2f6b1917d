"""Quality scores by a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.llm.common import text_blocks

LETTERS = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalpha())
CAPITALS, DIGITS = bytes(range(0x41, 0x5B)), bytes(range(0x30, 0x3A))
STOPS, SPACES = b".,;:?'-", bytes([0x20, *range(0x09, 0x0E)])
SIZE = 11


def share(part: float, whole: float) -> float:
    """Log odds of a share, smoothed by half a unit."""
    return float(np.log((part + 0.5) / (whole - part + 0.5)))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text: length, word length, kinds of characters and repetition."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    n, size = len(words), len(data)
    count = {name: size - len(data.translate(None, chars)) for name, chars in (("letters", LETTERS), ("capitals", CAPITALS), ("digits", DIGITS), ("stops", STOPS), ("spaces", SPACES))}
    counts = Counter(words)
    symbols = size - count["letters"] - count["digits"] - count["stops"] - count["spaces"]
    return [
        float(np.log1p(n)), float(np.log((size + 1) / (n + 1))), share(symbols, size), share(count["capitals"], size), share(count["digits"], size),
        share(count["stops"], size), share(count["letters"], size), share(len(counts), n), share(max(counts.values(), default=0), n),
        share(len(set(lines)), len(lines)), float(np.log((len(lines) + 1) / (n + 1))),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of each row."""

    def measure(batches):
        for batch in batches:
            for part in text_blocks(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([statistics(t) for t in part.column("text").to_pylist()], pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(measure, "doc_id bigint, stats array<double>")


@dataclass
class QuadraticDiscriminant:
    """Class means and Cholesky factors, and what else a log density needs."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1) -> QuadraticDiscriminant:
        """From each class's row count, sums and sums of products.  A class's
        covariance is shrunk towards the diagonal of the common one."""
        n = np.maximum(counts, 1)[:, None]
        means = sums / n
        covariances = products / n[:, :, None] - means[:, :, None] * means[:, None, :]
        common = np.diag((covariances * counts[:, None, None]).sum(0).diagonal() / max(counts.sum(), 1) + 1e-3)
        weights = (shrinkage * counts + SIZE) / (counts + SIZE)  # more for classes with few rows
        covariances = (1 - weights)[:, None, None] * covariances + weights[:, None, None] * common
        factors = np.linalg.cholesky(covariances)
        offsets = np.log((counts + 1) / (counts.sum() + 2)) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
        return cls(means, factors, offsets)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1: a logistic function of the difference of log densities."""
        log = [o - (np.linalg.solve(f, (rows - m).T) ** 2).sum(0) / 2 for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def train_quality(stats: DataFrame, labels: DataFrame, trains: Column) -> QuadraticDiscriminant:
    """Fits the discriminant on all labelled rows for which ``trains`` (over ``doc_id``) holds."""
    rows = stats.join(labels.where(trains & F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id").select("quality", "stats")

    def add_up(batches):
        totals = np.zeros((2, 1 + SIZE + SIZE * SIZE))
        for batch in batches:
            quality, x = batch.column("quality").to_numpy(), batch.column("stats").values.to_numpy().reshape(-1, SIZE)
            for k in (0, 1):
                own = x[quality == k]
                totals[k] += np.concatenate(([len(own)], own.sum(0), (own.T @ own).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    totals = np.zeros((2, 1 + SIZE + SIZE * SIZE))
    for place, total in rows.mapInArrow(add_up, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect():
        totals.ravel()[place] = total
    return QuadraticDiscriminant.fit(totals[:, 0], totals[:, 1 : 1 + SIZE], totals[:, 1 + SIZE :].reshape(2, SIZE, SIZE))


def score_quality(stats: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of :func:`with_statistics`; null and
    empty texts are scored by their statistics like any other."""

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("stats").values.to_numpy().reshape(-1, SIZE)))], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id bigint, score double")
