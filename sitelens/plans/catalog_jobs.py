"""BI fetch and card catalog jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import catalog
from sitelens.session import run_folder
from sitelens.sources.csv import write_csv
from sitelens.sources.tables import TableSet


def _fetches(spark: SparkSession, root: str) -> DataFrame:
    return TableSet(spark, root).card_response


def run_payload_profile(fetches: DataFrame, out_dir: str) -> dict[str, str]:
    """Profile every landed body; write the profile and the rejected bodies with a reason."""
    spark = fetches.sparkSession
    paths = {"profile": f"{out_dir}/profile", "rejects": f"{out_dir}/rejects"}
    catalog.payload_shape_profile(fetches).write.mode("overwrite").parquet(paths["profile"])
    profile = spark.read.parquet(paths["profile"])
    rejected = profile.where(F.col("route") == "reject").select("fetch_id", "reason")
    (fetches.join(rejected, "fetch_id", "inner")
     .select("fetch_id", "card_id", "endpoint", "http_status", "body", "fetched_at", "reason")
     .write.mode("overwrite").parquet(paths["rejects"]))
    return paths


def payload_shape_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile and route every landed body, writing rejects; return the profile."""
    paths = run_payload_profile(_fetches(spark, root), run_folder(spark, "payload_shape_profile"))
    return spark.read.parquet(paths["profile"]).drop("reason")


def decode_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Record-list card bodies as one row per record field."""
    return catalog.decode_records(_fetches(spark, root))


def decode_json_rows_cols(spark: SparkSession, root: str) -> DataFrame:
    """Rows-and-columns card bodies as a header and text rows."""
    return catalog.decode_rows_cols(_fetches(spark, root))


def card_fetch_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per saved query, its fetch outcomes and latest usable fetch."""
    return catalog.card_fetch_latest(_fetches(spark, root))


def catalog_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog item flattened with defaults."""
    return catalog.catalog_flatten(_fetches(spark, root))


def catalog_head(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty items of each catalog fetch."""
    return catalog.catalog_head(_fetches(spark, root))


def catalog_keyword_search(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items whose name suggests site or health data."""
    return catalog.catalog_keyword_search(_fetches(spark, root))


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every saved query the catalog ever listed, and whether it is still there."""
    return catalog.catalog_history(_fetches(spark, root))


def run_catalog_discovery(fetches: DataFrame, out_dir: str) -> dict[str, str]:
    """List the newest catalog's first cards; save them as Parquet and as a CSV sheet."""
    spark = fetches.sparkSession
    paths = {"cards": f"{out_dir}/cards", "csv": f"{out_dir}/available_questions"}
    catalog.catalog_discovery(fetches).write.mode("overwrite").parquet(paths["cards"])
    cards = spark.read.parquet(paths["cards"])
    write_csv(cards.orderBy("pos"), paths["csv"], single_file=True)
    return paths


def catalog_discovery(spark: SparkSession, root: str) -> DataFrame:
    """The newest catalog's first twenty cards with relevance flags, also saved as CSV."""
    paths = run_catalog_discovery(_fetches(spark, root), run_folder(spark, "catalog_discovery"))
    return spark.read.parquet(paths["cards"])
