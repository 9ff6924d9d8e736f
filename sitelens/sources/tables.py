"""Typed reads of the landed tables.

Each table is read with its explicit schema, and Parquet scans get column
pruning and filter pushdown from Catalyst. Headers that differ from the schema
in case or in spaces for underscores are matched to it. A missing column reads as
null, but one whose absence has a meaning stays absent, and a site table with a
``public_name`` in place of ``name`` is named by that. A table without its first
column, the key, is refused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.session import ACCEPT_REPEATED_KEYS
from sitelens.sources.csv import read_csv


# Without these a map still has its sites: a missing one reads as empty.
OPTIONAL = {"coord_override", "shift_feed", "offer_feed", "geocode_response"}
# Offers without a status are all published, which isn't the same as a status that is null.
STAYS_ABSENT = {"offer_feed": {"status"}}
OTHER_NAMES = {"facility_raw": {"name": "public_name"}}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from the folder ``root``."""
    schema, path = schemas.TABLES[name], table_path(root, name)
    landed = spark.read.parquet(path)
    if set(schema.names) <= set(landed.columns):
        return spark.read.schema(schema).parquet(path)
    return matched(landed, name, path)


def matched(landed: DataFrame, name: str, path: str) -> DataFrame:
    """``landed`` with the columns and types of table ``name``; text that doesn't fit a type is null."""
    schema = schemas.TABLES[name]
    spelled = {c.strip().lower().replace(" ", "_"): f"`{c}`" for c in landed.columns}
    for column, other in OTHER_NAMES.get(name, {}).items():
        if column not in spelled and other in spelled:
            spelled[column] = spelled[other]
    if schema.names[0].lower() not in spelled:
        raise ValueError(f"{path} has no column {schema.names[0]}")
    kept = [f for f in schema if f.name.lower() in spelled or f.name not in STAYS_ABSENT.get(name, ())]
    return landed.select(*[(F.col(spelled[f.name.lower()]) if f.name.lower() in spelled else F.lit(None))
                           .try_cast(f.dataType).alias(f.name) for f in kept])


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an optional table; a missing one reads as empty with its schema."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schemas.TABLES[name])


def read_export(spark: SparkSession, path: str, name: str, optional: bool = False) -> DataFrame:
    """Table ``name`` from comma CSV with a header; a missing ``optional`` one reads as empty."""
    try:
        return matched(read_csv(spark, path, infer=False), name, path)
    except AnalysisException as err:
        if not optional or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schemas.TABLES[name])


class TableSet:
    """Lazy access to the landed tables of one folder; lets the session accept repeated keys in JSON bodies.

    ``tables`` take the place of landed ones.
    """

    def __init__(self, spark: SparkSession, root: str, **tables: DataFrame):
        self.__dict__.update(tables)
        self.spark = spark
        spark.conf.set(ACCEPT_REPEATED_KEYS, "true")
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in OPTIONAL:
            return read_optional(self.spark, self.root, name)
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
