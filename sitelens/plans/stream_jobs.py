"""Streaming jobs run over a folder of landed tables until they have caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import stable_folder
from sitelens.sources.tables import TableSet
from sitelens.streaming import jobs


def shift_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the shift feed into per-site open-shift counts; the state once caught up."""
    return jobs.shift_activity_stream(spark, root, stable_folder(spark, "shift_activity_stream", root))


def card_response_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream BI fetches into each saved query's latest usable body; the state once caught up."""
    return jobs.card_response_stream(spark, root, stable_folder(spark, "card_response_stream", root))


def geocode_response_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream geocoder responses into each query's newest hit; the state once caught up."""
    return jobs.geocode_response_stream(spark, root, stable_folder(spark, "geocode_response_stream", root))


def site_counts_card_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream card snapshots into each site's open shifts and offers; the counts once caught up."""
    folder = stable_folder(spark, "site_counts_card_stream", root)
    return jobs.site_counts_card_stream(spark, root, folder, TableSet(spark, root).dataset_card)
