"""Coordinate quality and site cleaning jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.functions.text import repair_mojibake
from sitelens.operators import quality
from sitelens.session import run_folder, stable_folder
from sitelens.sources.tables import TableSet


def already_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Sites with a manual correction, matched by lower-cased name."""
    t = TableSet(spark, root)
    return quality.already_corrected(t.facility_raw, t.coord_override).select("id", "name")


def geocode_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Sites to geocode: every site without a manual correction."""
    t = TableSet(spark, root)
    return quality.geocode_worklist(t.facility_raw, t.coord_override)


def classify_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """One coordinate quality class per site."""
    t = TableSet(spark, root)
    return quality.classify_coordinates(t.facility_raw, t.coord_override).select("id", "class")


def coordinate_problems(spark: SparkSession, root: str) -> DataFrame:
    """Uncorrected sites with bad coordinates, with a reason."""
    t = TableSet(spark, root)
    return quality.coordinate_problems(t.facility_raw, t.coord_override)


def coordinate_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row count of sites per coordinate class."""
    t = TableSet(spark, root)
    return quality.coordinate_quality_summary(t.facility_raw, t.coord_override)


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Corrected sites beside the first matching sheet line."""
    t = TableSet(spark, root)
    return quality.correction_audit(t.facility_raw, t.coord_override)


def apply_coordinate_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Site points after exact-name manual overrides."""
    t = TableSet(spark, root)
    return quality.apply_overrides(t.facility_raw, t.coord_override).select(
        "id", "latitude", "longitude", "matched")


def attach_facility_id(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet line with the site id of the same lower-cased name."""
    t = TableSet(spark, root)
    return quality.attach_facility_id(t.coord_override, t.facility_raw).select(
        "sheet_row", "Nombre_Original", "facility_id")


def stale_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Sheet lines whose sites now have good points or no longer exist."""
    t = TableSet(spark, root)
    return quality.stale_corrections(t.coord_override, t.facility_raw)


def unmatched_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Sheet lines that miss their site only by accents, spacing or garbled letters."""
    t = TableSet(spark, root)
    return quality.unmatched_corrections(t.coord_override, t.facility_raw)


def sheet_coordinate_check(spark: SparkSession, root: str) -> DataFrame:
    """The sheet's own corrected points classed by the quality rules."""
    return quality.sheet_coordinate_check(TableSet(spark, root).coord_override)


def colocated_groups(spark: SparkSession, root: str) -> DataFrame:
    """Points shared by two or more sites."""
    return quality.colocated_groups(TableSet(spark, root).facility_raw)


def duplicate_name_audit(spark: SparkSession, root: str) -> DataFrame:
    """Site names that collide once case and white space are folded."""
    return quality.duplicate_name_audit(TableSet(spark, root).facility_raw)


def repair_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """The site table with every text column's mojibake repaired."""
    return quality.repair_text_columns(TableSet(spark, root).facility_raw)


def repair_mojibake_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offer descriptions with one layer of mojibake undone."""
    offers = TableSet(spark, root).offer_feed
    return offers.select("id", repair_mojibake("job_description").alias("repaired"))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Counts through site cleaning: initial, no point, outside the box, kept."""
    t = TableSet(spark, root)
    return quality.cleaning_funnel(quality.clean_sites(t.facility_raw, t.coord_override))


def run_clean_facilities(facilities: DataFrame, sheet: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean sites and write the cleaned table and the funnel report under ``out_dir``.

    The staged rows are written once and both outputs are read from that
    copy, so the repair and override work runs a single time and a lost
    executor recomputes only its own partitions of the write.
    """
    staged_path, cleaned_path, funnel_path = (f"{out_dir}/staged", f"{out_dir}/facilities",
                                              f"{out_dir}/funnel")
    spark = facilities.sparkSession
    quality.clean_sites(facilities, sheet).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    quality.cleaned_facilities(staged).write.mode("overwrite").parquet(cleaned_path)
    quality.cleaning_funnel(staged).write.mode("overwrite").parquet(funnel_path)
    return {"facilities": cleaned_path, "funnel": funnel_path}


def clean_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job into a fresh run folder and return the cleaned table."""
    t = TableSet(spark, root)
    out = run_clean_facilities(t.facility_raw, t.coord_override, run_folder(spark, "clean_facilities"))
    return spark.read.parquet(out["facilities"])


def clean_facilities_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job over its earlier output, and hold its funnel against the sites it wrote."""
    t = TableSet(spark, root)
    out = run_clean_facilities(t.facility_raw, t.coord_override, stable_folder(spark, "clean_facilities_report", root))
    return quality.cleaning_report(spark.read.parquet(out["funnel"]), spark.read.parquet(out["facilities"]))
