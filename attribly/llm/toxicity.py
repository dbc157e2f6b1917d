"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribly.llm.common import text_blocks

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 12_000
#: Terms are hashed into so many buckets.
BUCKETS = 1 << 20
#: The model keeps each bucket whose share of toxic documents is so many standard
#: deviations off the mean.  A term that is toxic only beside another one is, too.
DEVIATION = 3
FACTORS = 6
#: Words whose features a worker remembers (about 200 bytes each).
REMEMBERED = 100_000
#: A word also counts by its first letters, as endings vary.
STEMS = (4, 5, 6)
TERM = re.compile(r"[^\W\d_]+")


def term_buckets(word: str) -> list[int]:
    """Buckets of a lower-case word and of its stems."""
    return [zlib.crc32(t.encode()) % BUCKETS for t in (word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n))]


@dataclass
class FactorizationMachine:
    """``bias + sum(w_i) + sum(<v_i, v_j>)`` over the pairs of a document's terms."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: np.ndarray, steps: int = 60, penalty: float = 2e-4) -> FactorizationMachine:
        """Fits all terms that tell the labels apart beyond chance, by Adam on the log loss."""
        labels = np.asarray(labels, np.float64)
        n, positive = len(labels), float(labels.sum())
        seen, toxic = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for document, label in zip(documents, labels):
            seen[document] += 1  # a bucket counts once, however often it is named
            if label:
                toxic[document] += 1
        expected = seen * positive / max(n, 1)
        telling = np.where(seen >= 2, (toxic - expected) ** 2 / (expected * (1 - seen / (n + 1)) + 1e-9), 0)
        buckets = np.flatnonzero(telling >= DEVIATION**2)
        pace = 0.05 * np.minimum(np.sqrt(telling[buckets, None]) / 20, 1)  # weak terms learn more slowly than strong ones
        wanted = np.zeros(BUCKETS, bool)
        wanted[buckets] = True
        found = [np.searchsorted(buckets, np.unique(d[wanted[d]])) for d in documents]
        row = np.repeat(np.arange(n), [len(f) for f in found])
        column = np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64)

        def gather(values: np.ndarray, index: np.ndarray, by: np.ndarray, size: int) -> np.ndarray:
            """Sums of ``values[index]`` by group, one column at a time to save memory."""
            return np.stack([np.bincount(by, weights=v[index], minlength=size) for v in np.ascontiguousarray(values.T)], axis=1)

        rate = min(max(positive / max(n, 1), 1e-3), 1 - 1e-3)
        p = np.random.default_rng(1).normal(0, 0.05, (len(buckets), FACTORS + 1))
        p[:, 0] = 0
        bias, moment, square = np.log(rate / (1 - rate)), np.zeros_like(p), np.zeros_like(p)
        for step in range(1, steps + 1 if len(row) else 1):
            sums = gather(np.hstack((p, (p[:, 1:] ** 2).sum(1, keepdims=True))), column, row, n)
            raw = bias + sums[:, 0] + ((sums[:, 1:-1] ** 2).sum(1) - sums[:, -1]) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / n
            slope = gather(np.hstack((error[:, None], error[:, None] * sums[:, 1:-1])), row, column, len(buckets))
            slope[:, 1:] -= slope[:, :1] * p[:, 1:]
            slope += penalty / 10 * p
            moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            p -= pace * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            bias -= 0.5 * float(error.sum())
        return cls(buckets, float(bias), p[:, 0].copy(), p[:, 1:].copy())

    def score(self, features: list[int]) -> float:
        """Probability of a document with these positions in ``buckets``."""
        v = self.factors[features]
        raw = self.bias + self.weights[features].sum() + ((v.sum(0) ** 2).sum() - (v**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def train_toxicity(docs: DataFrame, labels: DataFrame, trains: Column, sample: int = SAMPLE) -> FactorizationMachine:
    """Fits a model on up to ``sample`` labelled rows for which ``trains`` holds
    (an expression over ``doc_id``), chosen by a hash of their ids."""
    chosen = labels.where(trains & F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)

    def terms(batches):
        for batch in batches:
            rows = [{b for w in set(TERM.findall((t or "").lower())) for b in term_buckets(w)} for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([np.fromiter(r, np.int32, len(r)).tobytes() for r in rows], pa.binary())], ["toxic", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(terms, "toxic int, terms binary").toArrow()
    return FactorizationMachine.fit([np.frombuffer(t.as_buffer(), np.int32) for t in rows.column("terms")], rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` (0 to 1), replacing one of that name.  A
    null or empty text, or one without known terms, has the model's base rate."""
    place = {int(b): k for k, b in enumerate(model.buckets)}

    def score(batches):
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            for part in text_blocks(batch):
                if len(known) > REMEMBERED:
                    known.clear()
                out = []
                for text in part.column("text").to_pylist():
                    found: set[int] = set()
                    for word in set(TERM.findall((text or "").lower())):
                        features = known.get(word)
                        if features is None:
                            features = known[word] = tuple(place[b] for b in term_buckets(word) if b in place)
                        if features:
                            found.update(features)
                    out.append(model.score(sorted(found)))
                yield part.append_column(name, pa.array(out, pa.float64()))

    rows = docs.drop(name)
    kinds = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes)
    return rows.mapInArrow(score, f"{kinds}, `{name}` double")
