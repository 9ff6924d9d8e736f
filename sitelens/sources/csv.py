"""CSV sheets in and out, without losing awkward text.

Values may hold the separator, quotes, newlines and meaningful edge spaces.
Writing quotes RFC-style (a doubled quote escapes a quote) and keeps edge
white space; reading uses multi-line records with the same quoting. Only an
empty cell reads as null, so text such as ``N/A`` or ``None`` survives.
Multi-line CSV files cannot be split across tasks, so large intermediate
data should travel as Parquet; CSV is for sheets people open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> str:
    """Overwrite ``path`` with ``df`` as header CSV; nulls and empty text as empty cells.

    ``single_file`` routes every row through one task; use it only for sheets
    of bounded size that a person will open.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .options(**_COMMON, sep=sep, nullValue="", emptyValue="")
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             sep: str = ",", infer: bool = True) -> DataFrame:
    """Read header CSV; with no schema, types are inferred, or all columns are text."""
    reader = spark.read.options(**_COMMON, sep=sep, multiLine="true", nullValue="",
                                mode="FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def write_export(df: DataFrame, path: str) -> str:
    """Comma CSV with headers as the BI tool exports them: ``Address City`` for ``address_city``."""
    return write_csv(df.toDF(*[c.replace("_", " ").title() for c in df.columns]), path)


def write_sheet(df: DataFrame, path: str, single_file: bool = False) -> str:
    """A ``;``-separated correction sheet."""
    return write_csv(df, path, sep=";", single_file=single_file)


def read_sheet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    return read_csv(spark, path, schema=schema, sep=";")
