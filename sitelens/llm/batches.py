"""Arrow batches cut small, so that a Python worker holds few texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 512


def small(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, without copying them. Empty batches stay."""
    for batch in batches:
        for at in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(at, rows)


def values(column: pa.Array, rows: int = ROWS) -> Iterator:
    """The Python values of ``column``, made ``rows`` at a time."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()
