"""JSON output of nested map markers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_markers(markers: DataFrame, path: str) -> str:
    """Write markers as JSON lines, one marker per line, UTF-8 text unescaped.

    Null fields are written as ``null`` so every marker has the same keys.
    """
    (markers.write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("encoding", "UTF-8")
     .json(path))
    return path
