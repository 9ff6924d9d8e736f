"""Embeddings as whole-number vectors of one length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USABLE = ("embedding is not null and forall(embedding, "
          "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def whole_vectors(vectors: DataFrame, component: Callable[[Column], Column], multiple: int = 1) -> tuple[DataFrame, int]:
    """Usable rows with ``vector``, the whole-number components of ``embedding``, and the vectors' length.

    Rows whose vector is null or holds a null or non-finite component are left
    out. The length is that of the longest vector, rounded up to ``multiple``;
    what shorter ones lack counts as zero components. With no usable row it is 0.
    """
    usable = vectors.filter(USABLE)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // multiple) * multiple
    whole = F.transform("embedding", lambda x: component(x.cast("double")).cast("long"))
    missing = F.array_repeat(component(F.lit(0.0)).cast("long"), F.lit(width) - F.size("embedding"))
    vector = F.when(F.size("embedding") == width, whole).otherwise(F.concat(whole, missing))
    return usable.withColumn("vector", vector), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose rows all hold ``width`` numbers, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def numbered_sums(df: DataFrame) -> dict[int, float]:
    """The sum of ``value`` per ``slot``. The caller bounds the number of slots."""
    return {r["slot"]: r["value"] for r in df.groupBy("slot").agg(F.sum("value").alias("value")).toLocalIterator()}
