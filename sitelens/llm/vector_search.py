"""Exact top-k search by inner product over a vector-approximation file.

Vectors are integers. Beside each block of exact vectors stands a file of
approximations: every component cut down to the number of its cell. A query
scans the cells first. They bound each score from both sides, and exact vectors
are then read in order of their upper bounds until no unread one can reach the
k best. All cells have one width, so for a given query the gap between the
bounds is the same for every vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.storage import staged

CELL_BITS = 3
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    lengths = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([*vectors, np.array([], np.int64)])
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int, cell_bits: int = CELL_BITS):
    """Yield (query, rows, scores) with the k best rows of this block for each query."""
    vectors, queries = _same_width(vectors, queries)
    width = 1 << cell_bits
    cells = (vectors >> cell_bits).astype(np.float64)
    estimates = (cells @ queries.T.astype(np.float64)) * width
    above = (width - 1) * np.maximum(queries, 0).sum(axis=1)
    below = (width - 1) * np.minimum(queries, 0).sum(axis=1)
    for q, query in enumerate(queries):
        others = np.flatnonzero(ids != query_ids[q])
        bound = estimates[others, q]
        if len(others) > k:
            surely = np.partition(bound, len(bound) - k)[len(bound) - k] + below[q]
            possible = bound + above[q] >= surely
            others, bound = others[possible], bound[possible]
        order = np.argsort(-bound, kind="stable")
        others, upper = others[order], bound[order] + above[q]
        best = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        for start in range(0, len(others), 4 * k):
            if len(best) == k and upper[start] < scores[-1]:
                break
            rows = others[start:start + 4 * k]
            best = np.concatenate([best, rows])
            scores = np.concatenate([scores, vectors[rows] @ query])
            first = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[first], scores[first]
        yield q, best, scores


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
            cell_bits: int = CELL_BITS) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` picks the rows
    to search for among all others. Components become ``floor(scale * x)``, so
    scores are exact integers. Ties go to the smaller vec_id. Rows with a null
    id, a null or empty vector, or a null or non-finite component take no part;
    rows that share a vec_id are one vector's copies and never answer one another.
    Queries and vectors meet in blocks of bounded size. Returns query_id, rank,
    vec_id, score.
    """
    usable = ("vec_id is not null and size(embedding) > 0 and forall(embedding, "
              "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    points = staged(vectors.filter(usable).select("vec_id", whole.alias("vector"), is_query.alias("is_query"),
                                                  F.monotonically_increasing_id().alias("row")), "vectors")
    counts = points.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    vector_blocks, query_blocks = 1 + counts[0] // BLOCK_VECTORS, 1 + counts[1] // BLOCK_QUERIES

    def spread(blocks: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    held = points.select("vec_id", "vector", spread(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    asked = (points.filter("is_query").dropDuplicates(["vec_id"])
             .select("vec_id", "vector", spread(query_blocks).alias("q"), every(vector_blocks).alias("v")))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            for q, rows, scores in search_block(_matrix(left["vector"]), ids, _matrix(right["vector"]),
                                                query_ids, k, cell_bits):
                found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[rows], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    partial = held.groupBy("v", "q").cogroup(asked.groupBy("v", "q")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
