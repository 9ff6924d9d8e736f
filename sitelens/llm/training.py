"""Labelled rows to learn from, and the use of a trained model on all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.batches import small

MOST_TRAINING_ROWS = 10_000


def remainder(doc_id: Column, folds: int) -> Column:
    """A fold from 0 to ``folds`` - 1 that depends on the id's decimal text alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column,
                    most: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Up to ``most`` labelled documents, picked by a hash of the id, with ``label`` as 0 or 1.

    The bound keeps training on one machine whatever the size of the corpus.
    Rows without an id or label are left out; several labels of one document
    count as their largest.
    """
    picked = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn_from)
              .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(picked), "doc_id").withColumnRenamed("_label", "label")


def by_batch(df: DataFrame, compute: Callable[[list], np.ndarray], text: str, out: str) -> DataFrame:
    """Replace column ``text`` by ``out``: for each row a list of floats that ``compute`` makes of a batch."""
    names = [n for n in df.columns if n != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            values = compute(batch.column(text).to_pylist())
            flat = pa.array(np.ascontiguousarray(values, np.float32).ravel())
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.ListArray.from_arrays(offsets, flat)], [*names, out])

    schema = ", ".join(f"`{n}` {df.schema[n].dataType.simpleString()}" for n in names)
    return df.mapInArrow(run, f"{schema}, `{out}` array<float>")
