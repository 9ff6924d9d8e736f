"""Merging the manual sheet with geocoded corrections.

One correction survives per original name: the manual line with the lowest
sheet row, else the geocoded row of the lowest site id. The choice is an
aggregate (``min`` over a priority struct), not a window, so a name held by
a huge number of rows is reduced map-side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.quality import attach_facility_id
from sitelens.schemas import CORRECTION_COLUMNS

MANUAL = "manual"


def union_corrections(sheet: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Bag union of manual and geocoded rows with priority, order and source."""
    manual = sheet.select(*CORRECTION_COLUMNS, F.lit(0).alias("priority"),
                          F.col("sheet_row").alias("order_key"), F.lit(MANUAL).alias("source"))
    auto = geocoded.select(*CORRECTION_COLUMNS, F.lit(1).alias("priority"),
                           F.col("site_id").alias("order_key"), F.col("tier").alias("source"))
    return manual.unionByName(auto)


def keep_first_per_name(rows: DataFrame) -> DataFrame:
    """One row per exact ``Nombre_Original`` (null is its own group), manual first."""
    others = [c for c in CORRECTION_COLUMNS if c != "Nombre_Original"] + ["source"]
    pick = F.struct("priority", "order_key", *others)
    return (rows.groupBy("Nombre_Original").agg(F.min(pick).alias("k"))
            .select("Nombre_Original", *[F.col(f"k.{c}").alias(c) for c in others]))


def merge_corrections(sheet: DataFrame, geocoded: DataFrame, facilities: DataFrame) -> DataFrame:
    """The merged correction table: one row per original name, with the site id."""
    kept = keep_first_per_name(union_corrections(sheet, geocoded))
    with_id = attach_facility_id(kept, facilities)
    return with_id.select(*CORRECTION_COLUMNS, "facility_id", "source")


def run_counts(facilities: DataFrame, skipped: DataFrame, geocoded: DataFrame,
               merged: DataFrame) -> DataFrame:
    """One-row report of a correction build.

    The four inputs are tagged and unioned, then counted in a single
    aggregate, so the report is one pass with no join.
    """
    tagged = (facilities.select(F.lit("site").alias("kind"))
              .unionByName(skipped.select(F.lit("skipped").alias("kind")))
              .unionByName(geocoded.select(F.col("tier").alias("kind")))
              .unionByName(merged.select(F.lit("merged").alias("kind"))))
    kinds = ("site", "skipped", "google", "nominatim", "city_exact", "city_partial", "merged")
    row = tagged.agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    attempted = F.col("site") - F.col("skipped")
    hits = F.col("google") + F.col("nominatim") + F.col("city_exact") + F.col("city_partial")
    return row.select("skipped", attempted.alias("attempted"), "google", "nominatim",
                      "city_exact", "city_partial", (attempted - hits).alias("rejected"), "merged")
