"""Coordinate quality, the manual correction sheet, and site cleaning.

Sheet lookups are reduced to one row per match key by an aggregate
(``min_by`` on the sheet order) before they meet the site table, so each
join is many-to-one and never multiplies sites; the aggregate is partial,
so a name repeated on many sheet lines costs no more than a distinct one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import (IDENTIFIER_COLUMNS, fold_accents, fold_name, nan_to_null,
                                     repair_mojibake)


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude box; the default is mainland Spain's."""
    south: float = 35.0
    north: float = 44.0
    west: float = -10.0
    east: float = 5.0

    def contains(self, lat: Column, lon: Column) -> Column:
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)


SPAIN = Box()
EXTREME_ABS = 100.0

CLASSES = ["corrected", "missing", "zero", "extreme", "default", "outside", "good"]
PROBLEM_REASONS = {
    "missing": "Missing coordinates",
    "zero": "Zero coordinates",
    "extreme": "Extreme coordinate values",
    "default": "Default coordinates",
    "outside": "Outside Spain bounds",
}


def point_class(lat: Column, lon: Column, box: Box = SPAIN,
                extreme: float = EXTREME_ABS) -> Column:
    """Quality class of a point, first rule wins (NaN must already be null)."""
    return (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
            .when((lat == 0) & (lon == 0), F.lit("zero"))
            .when((F.abs(lat) > extreme) | (F.abs(lon) > extreme), F.lit("extreme"))
            .when((lat == 1) & (lon == 1), F.lit("default"))
            .when(~box.contains(lat, lon), F.lit("outside"))
            .otherwise(F.lit("good")))


def corrected_names(sheet: DataFrame) -> DataFrame:
    """Distinct lower-cased sheet names, the key of "already corrected"."""
    return (sheet.select(F.lower("Nombre_Original").alias("name_key"))
            .where(F.col("name_key").isNotNull()).distinct())


def with_corrected_flag(facilities: DataFrame, sheet: DataFrame) -> DataFrame:
    """Adds ``corrected``: the lower-cased name equals a lower-cased sheet name."""
    keys = corrected_names(sheet).withColumn("corrected", F.lit(True))
    return (facilities.withColumn("name_key", F.lower("name"))
            .join(keys, "name_key", "left")
            .withColumn("corrected", F.coalesce("corrected", F.lit(False)))
            .drop("name_key"))


def already_corrected(facilities: DataFrame, sheet: DataFrame) -> DataFrame:
    """Sites with a manual correction (lower-cased name match); null names never match."""
    return (facilities.withColumn("name_key", F.lower("name"))
            .join(corrected_names(sheet), "name_key", "left_semi")
            .drop("name_key"))


def geocode_worklist(facilities: DataFrame, sheet: DataFrame,
                     only_problems: bool = False) -> DataFrame:
    """Sites to geocode: every uncorrected site, good coordinates included.

    With ``only_problems`` the list keeps just the sites whose class is bad.
    Null-named sites are kept (they can match no sheet line).
    """
    todo = (facilities.withColumn("name_key", F.lower("name"))
            .join(corrected_names(sheet), "name_key", "left_anti"))
    if only_problems:
        lat, lon = nan_to_null("address_latitude"), nan_to_null("address_longitude")
        todo = todo.where(point_class(lat, lon) != "good")
    return todo.select("id", "name", "address", F.col("address_city").alias("city"))


def classify_coordinates(facilities: DataFrame, sheet: DataFrame, box: Box = SPAIN) -> DataFrame:
    """One quality class per site; ``corrected`` outranks every point rule."""
    flagged = with_corrected_flag(facilities, sheet)
    lat, lon = nan_to_null("address_latitude"), nan_to_null("address_longitude")
    cls = F.when(F.col("corrected"), F.lit("corrected")).otherwise(point_class(lat, lon, box))
    return flagged.select("*", cls.alias("class"))


def coordinate_problems(facilities: DataFrame, sheet: DataFrame, box: Box = SPAIN) -> DataFrame:
    """Uncorrected sites with bad coordinates, with a reason and the original point."""
    reason = F.lit(None).cast("string")
    for cls, text in PROBLEM_REASONS.items():
        reason = F.when(F.col("class") == cls, F.lit(text)).otherwise(reason)
    return (classify_coordinates(facilities, sheet, box)
            .where(F.col("class").isin(list(PROBLEM_REASONS)))
            .select("id", "name", "address", F.col("address_city").alias("city"),
                    reason.alias("reason"),
                    nan_to_null("address_latitude").alias("latitude"),
                    nan_to_null("address_longitude").alias("longitude")))


def coordinate_quality_summary(facilities: DataFrame, sheet: DataFrame,
                               box: Box = SPAIN) -> DataFrame:
    """One row: total, a count per class (0 when empty), and how many need geocoding."""
    classified = classify_coordinates(facilities, sheet, box)
    counts = [F.count_if(F.col("class") == c).alias(c) for c in CLASSES]
    out = classified.agg(F.count(F.lit(1)).alias("total"), *counts)
    need = sum((F.col(c) for c in PROBLEM_REASONS), F.lit(0))
    return out.select("total", *CLASSES, need.cast("bigint").alias("needs_geocoding"))


def first_sheet_line(sheet: DataFrame, key: Column, key_name: str) -> DataFrame:
    """For each sheet key, the sheet line with the lowest ``sheet_row``."""
    line = F.struct(*[F.col(c) for c in sheet.columns])
    return (sheet.select(key.alias(key_name), line.alias("line"))
            .where(F.col(key_name).isNotNull())
            .groupBy(key_name)
            .agg(F.min_by("line", F.col("line.sheet_row")).alias("line")))


def correction_audit(facilities: DataFrame, sheet: DataFrame) -> DataFrame:
    """Corrected sites: original point beside the first matching sheet line's point and reason."""
    first = first_sheet_line(sheet, F.lower("Nombre_Original"), "name_key")
    return (facilities.withColumn("name_key", F.lower("name"))
            .join(first, "name_key", "inner")
            .select("id", "name",
                    nan_to_null("address_latitude").alias("original_latitude"),
                    nan_to_null("address_longitude").alias("original_longitude"),
                    F.col("line.Latitud_Corregida").alias("corrected_latitude"),
                    F.col("line.Longitud_Corregida").alias("corrected_longitude"),
                    F.col("line.Fuente_Problema").alias("reason")))


def apply_overrides(sites: DataFrame, sheet: DataFrame, name: str = "name",
                    lat: str = "address_latitude", lon: str = "address_longitude",
                    out_lat: str = "latitude", out_lon: str = "longitude") -> DataFrame:
    """Replace a site's point with the sheet's on an exact, case-sensitive name match.

    Empty or null names never match. The lowest ``sheet_row`` wins among lines
    with the same name, and a match takes the sheet's point even when it is
    null. Adds ``matched``; NaN reads as null.
    """
    first = first_sheet_line(sheet, F.col("Nombre_Original"), "_override_name")
    joined = sites.join(first, F.col(name) == F.col("_override_name"), "left")
    matched = F.col("_override_name").isNotNull() & (F.col(name) != "")
    new_lat = F.when(matched, F.col("line.Latitud_Corregida")).otherwise(nan_to_null(lat))
    new_lon = F.when(matched, F.col("line.Longitud_Corregida")).otherwise(nan_to_null(lon))
    keep = [c for c in sites.columns if c not in (lat, lon, out_lat, out_lon)]
    return joined.select(*keep, nan_to_null(new_lat).alias(out_lat),
                         nan_to_null(new_lon).alias(out_lon), matched.alias("matched"))


def attach_facility_id(sheet: DataFrame, facilities: DataFrame, name: str = "Nombre_Original") -> DataFrame:
    """Each sheet row gets the highest site id with the same lower-cased name; else null."""
    ids = (facilities.select(F.lower("name").alias("_id_key"), "id")
           .where(F.col("_id_key").isNotNull())
           .groupBy("_id_key").agg(F.max("id").alias("facility_id")))
    return (sheet.withColumn("_id_key", F.lower(name))
            .join(ids, "_id_key", "left").drop("_id_key"))


def meant_name(c: Column) -> Column:
    """A name as far as its letters go: garbling repaired, and case, accents and white space evened out."""
    bare = fold_accents(F.lower(repair_mojibake(c)))
    return F.trim(F.regexp_replace(bare, r"[ \t\r\n]+", " "))


def unmatched_corrections(sheet: DataFrame, facilities: DataFrame) -> DataFrame:
    """Sheet lines that match no site by lower-cased name, each with the sites whose ``meant_name`` is the same.

    Columns: sheet_row, id, Nombre_Original, name. Lines that fit no site this way
    either aren't listed.
    """
    names = facilities.select(F.lower("name").alias("lowered"))
    lost = sheet.select("sheet_row", "Nombre_Original", F.lower("Nombre_Original").alias("lowered")).where(
        F.col("lowered").isNotNull()).join(names, "lowered", "left_anti")
    lines = lost.select("sheet_row", "Nombre_Original", meant_name(F.col("Nombre_Original")).alias("meant"))
    sites = facilities.select("id", "name", meant_name(F.col("name")).alias("meant"))
    return lines.where("meant != ''").join(sites, "meant").select("sheet_row", "id", "Nombre_Original", "name")


def stale_corrections(sheet: DataFrame, facilities: DataFrame, box: Box = SPAIN) -> DataFrame:
    """Sheet lines that may no longer be needed, so the hand-kept sheet does not drift.

    A line matches the sites whose lower-cased name equals its lower-cased
    original name. ``no_site``: it matches none (or has no name);
    ``site_now_good``: every matched site's own point is now of class good;
    ``needed``: some matched site still has a bad point. ``sites`` and
    ``good_sites`` count the matched sites. Sites are reduced to one row per
    name before the join, so a name shared by many sites costs one row.
    """
    lat, lon = nan_to_null("address_latitude"), nan_to_null("address_longitude")
    per_name = (facilities.where(F.col("name").isNotNull())
                .select(F.lower("name").alias("name_key"),
                        (point_class(lat, lon, box) == "good").alias("good"))
                .groupBy("name_key")
                .agg(F.count(F.lit(1)).alias("sites"), F.count_if("good").alias("good_sites")))
    joined = (sheet.select("sheet_row", "Nombre_Original", F.lower("Nombre_Original").alias("name_key"))
              .join(per_name, "name_key", "left"))
    sites = F.coalesce("sites", F.lit(0))
    good = F.coalesce("good_sites", F.lit(0))
    status = (F.when(sites == 0, F.lit("no_site"))
              .when(good == sites, F.lit("site_now_good"))
              .otherwise(F.lit("needed")))
    return joined.select("sheet_row", "Nombre_Original", sites.cast("bigint").alias("sites"),
                         good.cast("bigint").alias("good_sites"), status.alias("status"))


def sheet_coordinate_check(sheet: DataFrame, box: Box = SPAIN) -> DataFrame:
    """The sheet's own corrected points classed by the point rules."""
    lat, lon = nan_to_null("Latitud_Corregida"), nan_to_null("Longitud_Corregida")
    return sheet.select("sheet_row", "Nombre_Original", point_class(lat, lon, box).alias("class"))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column, radius: float = 6371.0) -> Column:
    """Great-circle distance on a sphere; rounding can't take it out of range, also for equal and opposite points."""
    up, across = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    part = F.pow(F.sin(up), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(across), 2)
    return 2 * radius * F.asin(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))))


def geocode_moves(facilities: DataFrame, sheet: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Sites whose own good point geocoding replaces, and by how many kilometres.

    Columns: id, name, tier, the old and the new point, distance_km.
    """
    good = classify_coordinates(facilities, sheet).where("class = 'good'").select(
        "id", "name", F.col("address_latitude").alias("old_latitude"), F.col("address_longitude").alias("old_longitude"))
    new = geocoded.select(F.col("site_id").alias("id"), "tier", F.col("Latitud_Corregida").alias("new_latitude"),
                          F.col("Longitud_Corregida").alias("new_longitude"))
    moved = distance_km(*map(F.col, ("old_latitude", "old_longitude", "new_latitude", "new_longitude")))
    return good.join(new, "id").select("id", "name", "tier", "old_latitude", "old_longitude", "new_latitude", "new_longitude",
                                       moved.alias("distance_km"))


def _groups_with_ids(rows: DataFrame, keys: list[str], extra: list[Column],
                     page_width: int | None) -> DataFrame:
    """Groups of two or more rows with their ids ascending.

    Without ``page_width`` each group is one row holding every id. With it,
    ids are split into id-range pages (``page = id div page_width``), one row
    per (group, page): a group as large as a third of the table is then
    built by many tasks and no row outgrows a page. Group-level counts are
    aggregated separately (partially, map-side) and joined to the pages.
    """
    if not page_width:
        return (rows.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("sites"), *extra, F.array_sort(F.collect_list("id")).alias("ids"))
                .where(F.col("sites") >= 2))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("sites"), *extra).where(F.col("sites") >= 2)
    paged = (rows.withColumn("page", F.floor(F.col("id") / page_width).cast("bigint"))
             .groupBy(*keys, "page").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    return counts.join(paged, keys)


def colocated_groups(facilities: DataFrame, page_width: int | None = None) -> DataFrame:
    """Exact points shared by two or more sites, with their ids ascending."""
    lat, lon = nan_to_null("address_latitude"), nan_to_null("address_longitude")
    pts = facilities.select(lat.alias("latitude"), lon.alias("longitude"), "id").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    out = _groups_with_ids(pts, ["latitude", "longitude"], [], page_width)
    return out.select("latitude", "longitude", "sites", *(["page"] if page_width else []), "ids")


def duplicate_name_audit(facilities: DataFrame, page_width: int | None = None) -> DataFrame:
    """Site names that collide once case and white space are folded."""
    named = facilities.where(F.col("name").isNotNull()).select(
        fold_name("name").alias("folded_name"), "name", "id")
    out = _groups_with_ids(named, ["folded_name"], [F.count_distinct("name").alias("spellings")],
                           page_width)
    return out.select("folded_name", "sites", "spellings", *(["page"] if page_width else []), "ids")


# --- site table standardisation ----------------------------------------------------------

def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case headers and turn each space into an underscore."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def resolve_column_aliases(df: DataFrame) -> DataFrame:
    """Canonical site column names.

    ``id`` -> ``facility_id`` and ``name`` (else ``public_name``) ->
    ``facility_name`` only when the target is absent; the address point is
    always renamed to ``latitude``/``longitude``.
    """
    cols = df.columns
    renames = {}
    if "facility_id" not in cols and "id" in cols:
        renames["id"] = "facility_id"
    if "facility_name" not in cols:
        if "name" in cols:
            renames["name"] = "facility_name"
        elif "public_name" in cols:
            renames["public_name"] = "facility_name"
    for src, dst in (("address_latitude", "latitude"), ("address_longitude", "longitude")):
        if src in cols:
            if dst in cols:
                raise ValueError(f"both {src} and {dst} present")
            renames[src] = dst
    return df.withColumnsRenamed(renames)


def ensure_coordinate_columns(df: DataFrame) -> DataFrame:
    """Adds null ``latitude``/``longitude`` when a table has no point columns."""
    for c in ("latitude", "longitude"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df


def repair_text_columns(df: DataFrame, exclude: tuple[str, ...] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Apply the mojibake repair to every string column except identifier columns."""
    skip = {c.lower() for c in exclude}
    targets = {f.name: repair_mojibake(F.col(f.name)) for f in df.schema.fields
               if f.dataType.typeName() == "string" and f.name.lower() not in skip}
    return df.withColumns(targets) if targets else df


NAME_CANDIDATES = ("facility_name", "name", "Name", "public_name")


def first_present_name(df: DataFrame, candidates: tuple[str, ...] = NAME_CANDIDATES) -> Column:
    """The first non-null of the name columns that exist; empty text counts as no name."""
    present = [F.col(c) for c in candidates if c in df.columns]
    if not present:
        return F.lit(None).cast("string")
    return F.nullif(F.coalesce(*present), F.lit(""))


def drop_missing_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Drop rows whose latitude or longitude is null or NaN."""
    return df.where(nan_to_null(lat).isNotNull() & nan_to_null(lon).isNotNull())


def filter_bounding_box(df: DataFrame, box: Box = SPAIN, lat: str = "latitude",
                        lon: str = "longitude") -> DataFrame:
    """Keep rows whose point lies inside ``box`` (inclusive)."""
    return df.where(box.contains(F.col(lat), F.col(lon)))


def clean_sites(facilities: DataFrame, sheet: DataFrame, box: Box = SPAIN) -> DataFrame:
    """Standardised, repaired, overridden sites with a point status, before filtering.

    Adds ``_status``: ``no_coordinates``, ``outside_box`` or ``kept``.
    """
    std = ensure_coordinate_columns(resolve_column_aliases(normalize_column_names(facilities)))
    repaired = repair_text_columns(std).withColumn("_match_name", first_present_name(std))
    over = apply_overrides(repaired, sheet, name="_match_name", lat="latitude", lon="longitude")
    lat, lon = F.col("latitude"), F.col("longitude")
    status = (F.when(lat.isNull() | lon.isNull(), F.lit("no_coordinates"))
              .when(~box.contains(lat, lon), F.lit("outside_box"))
              .otherwise(F.lit("kept")))
    ordered = [c for c in std.columns]
    return over.select(*ordered, status.alias("_status"))


def cleaned_facilities(staged: DataFrame) -> DataFrame:
    """The kept rows of ``clean_sites``."""
    return staged.where(F.col("_status") == "kept").drop("_status")


def cleaning_report(funnel: DataFrame, cleaned: DataFrame, box: Box = SPAIN) -> DataFrame:
    """A written one-row funnel beside what the written site table holds: written, sites, off_map."""
    lat, lon = nan_to_null("latitude"), nan_to_null("longitude")
    held = cleaned.agg(F.struct(
        F.count(F.lit(1)).alias("written"), F.count_distinct("facility_id").alias("sites"),
        F.count_if(~F.coalesce(box.contains(lat, lon), F.lit(False))).alias("off_map")).alias("held"))
    return funnel.withColumn("held", held.scalar()).select("initial", "no_coordinates", "outside_box", "final", "held.*")


def cleaning_funnel(staged: DataFrame) -> DataFrame:
    """One row: initial, dropped for no point, dropped outside the box, final."""
    s = F.col("_status")
    return staged.agg(F.count(F.lit(1)).alias("initial"),
                      F.count_if(s == "no_coordinates").alias("no_coordinates"),
                      F.count_if(s == "outside_box").alias("outside_box"),
                      F.count_if(s == "kept").alias("final"))
