"""Whiten embeddings with the principal components of their distinct values.

The covariance is summed by all tasks. Its eigenvectors come first in single
precision, then matrix products in double precision correct all of them at
once (the iteration of Ogita and Aishima). The correction divides by gaps
between eigenvalues, so vectors whose eigenvalues lie too close together are
corrected as a group, by an eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import staged
from sitelens.llm.vectors import matrix, numbered_sums, whole_vectors

STEPS = 20


def _clusters(values: np.ndarray, gap: float) -> Iterator[np.ndarray]:
    """Positions of eigenvalues that no gap wider than ``gap`` divides, where there are two or more."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(group) > 1:
            yield group


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) in double precision, by falling eigenvalue."""
    size = len(symmetric)
    scale = np.abs(symmetric).max(initial=0) or 1.0
    a, eye = symmetric / scale, np.eye(size)
    norm, floor = np.linalg.norm(a, 2), 4 * size * np.finfo(float).eps
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    for _ in range(STEPS):
        r, s = eye - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        wrong = np.linalg.norm(s - np.diag(values), 2) + norm * np.linalg.norm(r, 2)
        gaps = values[None] - values[:, None]
        apart = np.abs(gaps) > 2 * wrong
        change = np.where(apart, (s + values[None] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ change
        for group in _clusters(values, 2 * wrong):
            middle = values[group].mean()
            inner = x[:, group].T @ (a @ x[:, group] - middle * x[:, group])
            x[:, group] = x[:, group] @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if wrong <= floor * norm:
            break
    for _ in range(2):
        x = x + x @ (eye - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """Each vector's whitened coordinates: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored.
    Components become the whole numbers ``floor(scale * x) + offset``. Means and
    covariance are those of the ``n`` distinct vectors, so copies carry no extra
    weight. ``deviation`` is the exact sum over dimensions of (n * x - sum)**2, a
    decimal; ``explained`` is a component's share of the variance;
    ``identity_error`` is how far the covariance of the result, measured over
    the distinct vectors, is from the identity matrix.

    Rows whose vector is null or holds a null or non-finite component are left
    out. Null and repeated ids stay as they are. What shorter vectors lack counts
    as zero. A component without variance can't be scaled and is left out, so an
    empty table, or one with a single distinct vector, gives no rows.
    """
    usable, width = whole_vectors(vectors, lambda x: F.floor(F.lit(float(scale)) * x) + F.lit(offset))
    points = usable.select("vec_id", "vector")
    fit = staged(points.select("vector").distinct(), "distinct_vectors")

    def summed(row_values):
        """Sums over all distinct vectors of what ``row_values`` gives for a batch: numbers in a fixed order."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0.0
            for batch in batches:
                if batch.num_rows:
                    found = found + row_values(matrix(batch.column("vector"), width))
            if np.ndim(found):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["slot", "value"])
        sums = numbered_sums(fit.mapInArrow(run, "slot long, value double"))
        return np.array([sums[i] for i in range(len(sums))])

    # Whole numbers below 2**53 add up exactly in any order, so reruns agree.
    first = summed(lambda x: np.append((x - offset).sum(axis=0), len(x)).astype(float))
    n = int(first[-1]) if len(first) else 0
    near = np.array([offset + round(int(s) / n) for s in first[:-1]], np.int64)  # whole numbers next to the means
    rest = np.array([int(s) - n * (int(m) - offset) for s, m in zip(first[:-1], near)], np.int64)  # sum of x - near
    mean = rest / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - near).astype(float)
        return (y.T @ y).ravel()

    covariance = summed(products).reshape(width, width) / max(n, 1) - np.outer(mean, mean) if n else np.zeros((0, 0))
    values, axes = eigenvectors(covariance) if n else (np.zeros(0), covariance)
    varied = values > 1e-12 * max(np.trace(covariance), np.finfo(float).tiny)
    kept = np.flatnonzero(varied)[:components]
    turn, explained = axes[:, kept] / np.sqrt(values[kept]), values[kept] / (np.trace(covariance) or 1.0)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - near) - mean) @ turn

    def spread(x: np.ndarray) -> np.ndarray:
        w = whitened(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    error = 0.0
    if len(kept):
        seen = summed(spread) / n
        centre, second = seen[:len(kept)], seen[len(kept):].reshape(len(kept), -1)
        error = float(np.abs(second - np.outer(centre, centre) - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(kept):
                x = matrix(batch.column("vector"), width)
                y, w = x - near, whitened(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array((y * y).sum(axis=1)), pa.array(y @ rest),
                     pa.ListArray.from_arrays(np.arange(0, w.size + 1, len(kept), dtype=np.int32), w.ravel())],
                    names=["vec_id", "squares", "cross", "whitened"])

    id_type = points.schema["vec_id"].dataType.simpleString()
    found = points.mapInArrow(project, f"vec_id {id_type}, squares long, cross long, whitened array<double>")
    # The sum of (n * y - rest)**2 for y = x - near, term by term, as long numbers would overflow.
    whole = F.lit(n).cast("decimal(18,0)")
    deviation = (whole * whole * F.col("squares").cast("decimal(20,0)")).cast("decimal(38,0)") - (
        F.lit(2).cast("decimal(1,0)") * whole * F.col("cross").cast("decimal(20,0)")).cast("decimal(38,0)") + F.lit(
        str(sum(int(r) ** 2 for r in rest))).cast("decimal(38,0)")
    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return found.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
