"""Toxicity: a factorization machine over hashed terms.

Beside a weight for each term, the machine learns a short vector for each term;
the product of two terms' vectors is the weight of their meeting in one text.
So it can tell an insult aimed at a group from either word alone, which a sum
of term weights cannot.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.batches import small
from sitelens.llm.training import MOST_TRAINING_ROWS, by_batch, labelled_sample

BUCKETS = 1 << 22
TERM = re.compile(r"[^\W\d_]+")


class _Buckets(dict):
    def __missing__(self, term: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[term] = xxhash.xxh3_64_intdigest(term.encode("utf-8", "replace")) % BUCKETS
        return value


def terms(text: str | None, buckets: dict) -> np.ndarray:
    """The sorted distinct buckets of a text's terms: runs of letters, in lower case."""
    found = set(TERM.findall((text or "").lower()))
    return np.unique(np.fromiter(map(buckets.__getitem__, found), np.int32, len(found)))


@dataclass
class Machine:
    """``buckets`` is sorted; the other arrays have one row for each of them."""

    buckets: np.ndarray
    start: float
    weights: np.ndarray
    vectors: np.ndarray

    def columns(self, found: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.buckets, found)
        at[at == len(self.buckets)] = 0
        return at[self.buckets[at] == found] if len(self.buckets) else at[:0]

    def score(self, found: np.ndarray) -> float:
        at = self.columns(found)
        v = self.vectors[at]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.start + self.weights[at].sum() + pairs, -30, 30))))


def telling_buckets(rows: list[np.ndarray], y: np.ndarray, least: float) -> np.ndarray:
    """The buckets whose share of texts differs between the labels, by a chi-squared score of ``least`` or more."""
    ones, all_ = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for row, label in zip(rows, y):
        all_[row] += 1
        ones[row] += int(label)
    found = np.flatnonzero(all_ >= 3).astype(np.int32)
    expected = all_[found] * y.mean()
    return found[(ones[found] - expected) ** 2 >= least * np.maximum(expected * (1 - y.mean()), 1e-9)]


def _sums(values: np.ndarray, by: np.ndarray, size: int) -> np.ndarray:
    """The rows of ``values`` summed by the number that ``by`` gives each of them."""
    return np.stack([np.bincount(by, column, size) for column in values.T], axis=1)


def train(rows: list[np.ndarray], y: np.ndarray, least_score: float = 10.83, factors: int = 4, steps: int = 300,
          rate: float = 0.05, ridge: float = 1e-4, seed: int = 7) -> Machine:
    """Fit the machine on log loss with Adam. One label alone gives its rate as every score.

    Every term that tells the labels apart has a weight. The least score is
    passed by chance by one term in a thousand.
    """
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    if len(y) == 0 or y.min() == y.max():
        return Machine(np.zeros(0, np.int32), start, np.zeros(0), np.zeros((0, factors)))
    buckets = telling_buckets(rows, y, least_score)
    many = len(buckets)
    model = Machine(buckets, start, np.zeros(many), np.zeros((many, factors)))
    held = [model.columns(found) for found in rows]
    term, text = np.concatenate(held), np.repeat(np.arange(len(rows)), [len(h) for h in held])
    vectors = np.random.default_rng(seed).normal(0, 0.05, model.vectors.shape)
    values = np.concatenate([[start], model.weights, vectors.ravel()])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        w, v = values[1:1 + many], values[1 + many:].reshape(vectors.shape)
        found = _sums(np.column_stack([v, w - 0.5 * (v ** 2).sum(axis=1)])[term], text, len(rows))
        sums, alone = found[:, :-1], found[:, -1]
        raw = values[0] + alone + 0.5 * (sums ** 2).sum(axis=1)
        off = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(y)
        back = _sums(np.column_stack([off[:, None] * sums, off])[text], term, many)
        slope = np.concatenate([[off.sum()], back[:, -1] + ridge * w, (back[:, :-1] - v * back[:, -1:] + ridge * v).ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        values = values - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Machine(buckets, float(values[0]), values[1:1 + many], values[1 + many:].reshape(vectors.shape))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = MOST_TRAINING_ROWS) -> Machine:
    """Learn from rows of ``labels`` (doc_id, toxic) that satisfy ``learn_from``, ``most`` of them at most."""
    def found(batches):
        import pyarrow as pa
        buckets = _Buckets()
        for batch in small(batches):
            lists = pa.array([terms(t, buckets) for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "terms"])

    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", learn_from, most)
    known = sample.select("text", "label").mapInArrow(found, "label int, terms array<int>").toPandas()
    return train([np.asarray(t) for t in known["terms"]], known["label"].to_numpy(np.float64))


def without_toxic(docs: DataFrame, model: Machine, limit: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all columns as they are.

    A null or empty text has no terms and scores as the model's start does; repeated rows score alike.
    """
    def run(batches):
        import pyarrow as pa
        cached = _Buckets()
        for batch in small(batches):
            yield batch.filter(pa.array([model.score(terms(t, cached)) < limit for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score_toxicity(docs: DataFrame, model: Machine) -> DataFrame:
    """``docs`` with ``score``, 0 to 1 and higher for more toxic texts, in place of ``text``."""
    cached = _Buckets()

    def scores(texts: list[str | None]) -> np.ndarray:
        return np.array([[model.score(terms(t, cached))] for t in texts], np.float32).reshape(-1, 1)

    return (by_batch(docs, scores, "text", "_score")
            .withColumn("score", F.col("_score")[0].cast("double")).drop("_score"))
