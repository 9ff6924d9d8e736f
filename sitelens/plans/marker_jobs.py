"""Map marker, roll-up and text-shaping jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.lookup import brand_tag, load_rules
from sitelens.functions.text import split_list, truncate_text
from sitelens.operators import activity, markers
from sitelens.session import run_folder
from sitelens.sources.csv import write_export
from sitelens.sources.json_sink import write_markers
from sitelens.sources.tables import TableSet, read_export

# The switch setting of the map's default filtered view: only sites with
# shifts, assistants' category off.
FILTERED_VIEW = markers.Switches(with_shifts=True, with_offers=False, enf=True, tcae=False)
FILTER_CITIES = ["Vallmora", "Ortella"]
FILTER_SPECIALIZATIONS = ["Urgencias", "Geriatría"]


def _counts(t: TableSet, keep: tuple[str, ...] = ()) -> DataFrame:
    return activity.facility_activity_counts(t.facility_raw, t.shift_feed, t.offer_feed, keep=keep)


def marker_display_fields(spark: SparkSession, root: str) -> DataFrame:
    """The text and point each map marker shows."""
    return markers.marker_display_fields(TableSet(spark, root).facility_raw)


def marker_filter(spark: SparkSession, root: str) -> DataFrame:
    """Sites visible with only-with-shifts on and the assistant category off."""
    return markers.marker_filter(_counts(TableSet(spark, root)), FILTERED_VIEW)


def visible_count(spark: SparkSession, root: str) -> DataFrame:
    """Markers with a point, and how many the filtered view shows."""
    counts = _counts(TableSet(spark, root), keep=("address_latitude", "address_longitude"))
    return markers.visible_count(counts, FILTERED_VIEW)


def switch_visibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Visible sites under every setting of the four map switches."""
    return markers.switch_visibility_matrix(_counts(TableSet(spark, root)))


def nearest_open_sites(spark: SparkSession, root: str) -> DataFrame:
    """The three nearest sites with open shifts for each site on the map that has none."""
    return markers.nearest_open_sites(_counts(TableSet(spark, root), keep=("address_latitude", "address_longitude")))


def viewport_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The map's initial extent around in-box points."""
    return markers.viewport_bounds(TableSet(spark, root).facility_raw)


def filter_city_specialization(spark: SparkSession, root: str) -> DataFrame:
    """Sites selected by the city and specialization multi-select filter."""
    return markers.filter_city_specialization(TableSet(spark, root).facility_raw,
                                              FILTER_CITIES, FILTER_SPECIALIZATIONS)


def live_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts: sites, distinct cities, distinct specializations."""
    return markers.live_statistics(TableSet(spark, root).facility_raw)


def approx_live_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Headline distinct counts from mergeable HLL sketches."""
    t = TableSet(spark, root)
    return markers.approx_live_statistics(t.facility_raw, t.shift_feed)


def brand_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sites and activity per healthcare group logo."""
    t = TableSet(spark, root)
    rules = load_rules(t.brand_rule, "keyword", "logo")
    return markers.brand_activity_rollup(_counts(t, keep=("name",)), rules)


def city_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sites and activity per resolved gazetteer city."""
    t = TableSet(spark, root)
    return markers.city_activity_rollup(_counts(t), markers.site_gazetteer_city(t.facility_raw,
                                                                                t.city_gazetteer))


def specialization_demand(spark: SparkSession, root: str) -> DataFrame:
    """Open shifts, places and sites per specialization label."""
    return markers.specialization_demand(TableSet(spark, root).shift_feed)


def skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Published offers and sites per requested skill."""
    return markers.skill_demand(TableSet(spark, root).offer_feed)


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile minimum salary per category and period."""
    return markers.approx_salary_quantiles(TableSet(spark, root).offer_feed)


def approx_heavy_sites(spark: SparkSession, root: str) -> DataFrame:
    """Site keys holding a large share of open shifts."""
    return markers.heavy_sites(TableSet(spark, root).shift_feed)


def split_skills(spark: SparkSession, root: str) -> DataFrame:
    """Each offer's cleaned skill list."""
    offers = TableSet(spark, root).offer_feed
    return offers.select("id", split_list("skill").alias("skills"))


def brand_tag_sites(spark: SparkSession, root: str) -> DataFrame:
    """Each site's brand logo."""
    t = TableSet(spark, root)
    rules = load_rules(t.brand_rule, "keyword", "logo")
    return t.facility_raw.select("id", brand_tag("name", rules).alias("logo"))


def truncate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Offer descriptions cut for the map popup."""
    offers = TableSet(spark, root).offer_feed
    return offers.select("id", truncate_text("job_description").alias("short"))


def build_markers(t: TableSet, sites: DataFrame | None = None) -> DataFrame:
    """One nested marker per site row: display fields, brand logo, counts, shift and offer lists.

    ``sites`` defaults to the raw site table; a merged correction table works
    too (its corrected name, city, address and point are shown, and activity
    joins on its attached ``facility_id``). The lists are built per key by
    aggregation and joined to the sites once, beside the counts; no bounding
    box is applied.
    """
    rules = load_rules(t.brand_rule, "keyword", "logo")
    source = t.facility_raw if sites is None else sites
    sites = markers.marker_display_fields(source).withColumn(
        "logo_path", brand_tag("name", rules))
    shifts = activity.shift_rollup(t.shift_feed).withColumnRenamed("key", "id")
    offers = activity.nest_offers(t.offer_feed).select(F.col("key").alias("id"), "offer_count",
                                                       F.col("offers").alias("offer_list"))
    joined = sites.join(shifts, "id", "left").join(offers, "id", "left")
    empty_shifts = F.array().cast(shifts.schema["shifts"].dataType)
    empty_offers = F.array().cast(offers.schema["offer_list"].dataType)
    zero = F.lit(0).cast("bigint")
    stats = F.struct(F.coalesce("total", zero).alias("total"), F.coalesce("enf", zero).alias("enf"),
                     F.coalesce("tcae", zero).alias("tcae"), F.coalesce("offer_count", zero).alias("offers"))
    return joined.select(
        "id", "name", "city", "address", "latitude", "longitude", "logo_path",
        stats.alias("shift_stats"),
        F.coalesce(F.col("shifts"), empty_shifts).alias("shifts"),
        F.coalesce(F.col("offer_list"), empty_offers).alias("offers"))


def markers_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Markers with their counts from CSV exports: ``facilities.csv``, and ``shifts.csv`` and ``offers.csv`` if they exist.

    The shifts are those already found open. Offers without a status column are all published.
    """
    sites = read_export(spark, f"{folder}/facilities.csv", "facility_raw")
    shifts = read_export(spark, f"{folder}/shifts.csv", "shift_feed", optional=True)
    offers = read_export(spark, f"{folder}/offers.csv", "offer_feed", optional=True)
    shown = markers.marker_display_fields(sites).withColumn("id", F.col("id").cast("bigint"))
    return shown.join(activity.site_counts(sites, shifts, activity.published_offers(offers)), "id")


def map_from_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export sites, open shifts and offers as CSV files, and build the markers from those files alone."""
    t, folder = TableSet(spark, root), run_folder(spark, "map_from_csv_exports")
    write_export(t.facility_raw, f"{folder}/facilities.csv")
    write_export(activity.available_shifts(t.shift_feed), f"{folder}/shifts.csv")
    write_export(t.offer_feed.drop("status"), f"{folder}/offers.csv")
    return markers_from_exports(spark, folder)


def _write_and_return(spark: SparkSession, built: DataFrame, job: str) -> DataFrame:
    out = run_folder(spark, job)
    built.write.mode("overwrite").parquet(f"{out}/markers")
    result = spark.read.parquet(f"{out}/markers")
    write_markers(result, f"{out}/markers_json")
    return result


def facility_markers(spark: SparkSession, root: str) -> DataFrame:
    """Build one marker per site, write them as JSON lines, and return them."""
    return _write_and_return(spark, build_markers(TableSet(spark, root)), "facility_markers")


def facility_marker_pages(spark: SparkSession, root: str) -> DataFrame:
    """The map for sites of any size: markers with counts alone, and their lists in pages beside them.

    Both are written as JSON lines, so that a page opens with the marker that
    needs it. Returns the pages.
    """
    t, out = TableSet(spark, root), run_folder(spark, "facility_marker_pages")
    rules = load_rules(t.brand_rule, "keyword", "logo")
    shown = markers.marker_display_fields(t.facility_raw).withColumn("logo_path", brand_tag("name", rules))
    counts = activity.facility_activity_counts(t.facility_raw.select("id").distinct(), t.shift_feed, t.offer_feed)
    counts = counts.withColumn("id", F.col("id").cast("string"))
    write_markers(shown.join(counts, "id", "left").fillna(0, ["total", "enf", "tcae", "offers"]), f"{out}/markers_json")
    activity.activity_pages(t.facility_raw, t.shift_feed, t.offer_feed).write.parquet(f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")
    write_markers(pages, f"{out}/pages_json")
    return pages


def correction_markers(spark: SparkSession, root: str) -> DataFrame:
    """The published map: one marker per merged correction, with its site's activity.

    The merged corrections (manual sheet first, then geocoded sites) are built
    from the tables; corrections whose name matches no site keep a null id and
    show zero activity.
    """
    from sitelens.plans.geocode_jobs import merged_corrections

    t = TableSet(spark, root)
    return _write_and_return(spark, build_markers(t, merged_corrections(t)), "correction_markers")
