"""Map markers, the map's switches, and roll-ups of activity by site attributes.

Roll-ups join per-site counts (one row per site) to per-site attributes, so
no join ever sees raw shifts. One-row reports are single aggregates; where
inputs differ (sites and shifts), the rows are tagged and unioned and
counted together rather than joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.keys import activity_key
from sitelens.functions.lookup import brand_tag, specialization_colour
from sitelens.functions.text import nan_to_null, split_list
from sitelens.operators import activity, geocode
from sitelens.operators.quality import SPAIN, Box, distance_km
from sitelens.session import spread, written

NA = "N/A"


@dataclass(frozen=True)
class Switches:
    """The map's four filter switches."""
    with_shifts: bool = False
    with_offers: bool = False
    enf: bool = True
    tcae: bool = True


def visible(sw: Switches, total: Column, enf: Column, tcae: Column, offers: Column) -> Column:
    """Whether a site with these counts stays on the map under ``sw``.

    With one category off, sites holding both categories or neither stay.
    """
    hidden = F.lit(False)
    if sw.with_shifts:
        hidden = hidden | (total == 0)
    if sw.with_offers:
        hidden = hidden | (offers == 0)
    if not sw.enf and not sw.tcae:
        hidden = F.lit(True)
    elif not sw.enf:
        hidden = hidden | ((enf > 0) & (tcae == 0))
    elif not sw.tcae:
        hidden = hidden | ((tcae > 0) & (enf == 0))
    return ~hidden


def _visible_cols(sw: Switches) -> Column:
    return visible(sw, F.col("total"), F.col("enf"), F.col("tcae"), F.col("offers"))


def marker_filter(counts: DataFrame, sw: Switches) -> DataFrame:
    return counts.where(_visible_cols(sw))


def switch_visibility_matrix(counts: DataFrame) -> DataFrame:
    """Visible sites under each of the 16 switch settings, from one aggregate pass."""
    settings = [Switches(*bits) for bits in product([False, True], repeat=4)]
    agg = counts.agg(*[F.count_if(_visible_cols(sw)).alias(f"v{i}") for i, sw in enumerate(settings)])
    rows = F.array(*[F.struct(F.lit(sw.with_shifts).alias("with_shifts"),
                              F.lit(sw.with_offers).alias("with_offers"),
                              F.lit(sw.enf).alias("enf"), F.lit(sw.tcae).alias("tcae"),
                              F.col(f"v{i}").alias("visible"))
                     for i, sw in enumerate(settings)])
    return agg.select(F.inline(rows))


# Candidate columns for each marker field, corrected ones first: a merged
# correction table, a cleaned site table and a raw site table all work.
DISPLAY_CANDIDATES = {
    "id": ("facility_id", "id"),
    "name": ("Nombre_Correcto", "facility_name", "name"),
    "city": ("Ciudad", "address_city", "city"),
    "address": ("Direccion", "address"),
    "latitude": ("Latitud_Corregida", "latitude", "address_latitude"),
    "longitude": ("Longitud_Corregida", "longitude", "address_longitude"),
}


def _first_of(df: DataFrame, field: str) -> Column:
    present = [F.col(c) for c in DISPLAY_CANDIDATES[field] if c in df.columns]
    if not present:
        return F.lit(None)
    return present[0] if len(present) == 1 else F.coalesce(*present)


def marker_display_fields(facilities: DataFrame) -> DataFrame:
    """The text and point a marker shows: ``N/A`` for missing text, null points kept null.

    Columns are chosen when the plan is built from those the table has,
    corrected ones first; non-numeric points read as null.
    """
    def point(field: str) -> Column:
        return nan_to_null(_first_of(facilities, field).cast("string").try_cast("double"))

    return facilities.select(
        _first_of(facilities, "id").cast("string").alias("id"),
        F.coalesce(_first_of(facilities, "name").cast("string"), F.lit(NA)).alias("name"),
        F.coalesce(_first_of(facilities, "city").cast("string"), F.lit(NA)).alias("city"),
        F.coalesce(_first_of(facilities, "address").cast("string"), F.lit(NA)).alias("address"),
        point("latitude").alias("latitude"),
        point("longitude").alias("longitude"))


def has_point() -> Column:
    return (nan_to_null("address_latitude").isNotNull()
            & nan_to_null("address_longitude").isNotNull())


def visible_count(counts_with_points: DataFrame, sw: Switches) -> DataFrame:
    """Markers with a point, and how many of them stay visible under ``sw``."""
    on_map = has_point()
    return counts_with_points.agg(F.count_if(on_map).alias("markers"),
                                  F.count_if(on_map & _visible_cols(sw)).alias("visible"))


# The map is cut in four again and again, up to so many times, until no cell holds more than CELL_SITES open sites.
CELL_LEVELS, CELL_SITES = 16, 30
# Up to this level there are so few cells that every task can hold them all.
FEW_CELLS = 8


def open_cells(open_sites: DataFrame, box: Box) -> DataFrame:
    """The cells that hold open sites, at every level: level, y, x, n sites, and a circle around them all."""
    span = max(box.north - box.south, box.east - box.west)
    levels = F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright("y", CELL_LEVELS - n).alias("y"), F.shiftright("x", CELL_LEVELS - n).alias("x"))
                       for n in range(1, CELL_LEVELS + 1)])
    side = F.lit(float(span)) / F.pow(F.lit(2.0), F.col("level"))
    middle = [(box.south + (F.col("y") + 0.5) * side).alias("mid_lat"), (box.west + (F.col("x") + 0.5) * side).alias("mid_lon")]
    placed = open_sites.select("near_lat", "near_lon", F.explode(levels).alias("c")).select("near_lat", "near_lon", "c.*").select("*", *middle)
    away = distance_km(*map(F.col, ("near_lat", "near_lon", "mid_lat", "mid_lon")))
    return placed.groupBy("level", "y", "x").agg(F.count(F.lit(1)).alias("n"), F.max(away).alias("radius")).select("*", *middle)


def nearest_open_sites(counts: DataFrame, box: Box = SPAIN, k: int = 3) -> DataFrame:
    """For each site in ``box`` without open shifts, the ``k`` nearest sites in it that have some.

    ``counts`` has id, address_latitude, address_longitude and total. Columns: id,
    rank, near_id, distance_km, total; of equal distances the lower id comes first.

    Each point asks ever smaller cells. At every level it keeps those that can
    hold one of its k nearest, going by the circles around the cells' open sites.
    So it is measured against few sites, however many share its city.
    """
    lat, lon = F.col("address_latitude"), F.col("address_longitude")
    sites = written(counts.where(box.contains(lat, lon)).select("id", lat.alias("lat"), lon.alias("lon"), "total"), "sites_on_map")
    span = max(box.north - box.south, box.east - box.west)
    cell = [F.least(F.floor((F.col(c) - low) / span * 2 ** CELL_LEVELS), F.lit(2 ** CELL_LEVELS - 1)).cast("int").alias(name)
            for c, low, name in (("lat", box.south, "y"), ("lon", box.west, "x"))]
    # Of open sites at one point only the k lowest ids can be among the nearest.
    same = Window.partitionBy("lat", "lon").orderBy("id")
    open_sites = written(sites.where("total > 0").withColumn("n", F.row_number().over(same)).where(F.col("n") <= k).select(
        F.col("id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "total", *cell), "open_sites")
    cells = written(open_cells(open_sites, box), "open_cells")
    crowded = cells.where(F.col("n") > CELL_SITES).agg(F.max("level")).first()[0] or 0
    depth = min(crowded + 1, CELL_LEVELS)

    point = Window.partitionBy("lat", "lon")
    near = spread(sites.where("total = 0").select("lat", "lon").distinct(), "lat", "lon").select("lat", "lon", *cell).select(
        "lat", "lon", *[F.shiftright(c, CELL_LEVELS).alias(c) for c in ("y", "x")], F.lit(float("inf")).alias("reach"))
    for level in range(1, depth + 1):
        inner = cells.where(F.col("level") == level).select(
            F.shiftright("y", 1).alias("y"), F.shiftright("x", 1).alias("x"), F.col("y").alias("in_y"), F.col("x").alias("in_x"), "n", "radius", "mid_lat", "mid_lon")
        away = distance_km(*map(F.col, ("lat", "lon", "mid_lat", "mid_lon")))
        # A millimetre more, so that rounding loses no site.
        near = near.join(F.broadcast(inner) if level <= FEW_CELLS else inner, ["y", "x"]).withColumn("away", away).select(
            "lat", "lon", F.col("in_y").alias("y"), F.col("in_x").alias("x"), "n", "reach",
            (F.col("away") - F.col("radius")).alias("least"), (F.col("away") + F.col("radius") + 1e-6).alias("most")).where("least <= reach")
        near = near.withColumn("held", F.sum("n").over(point.orderBy("most")))
        enough = F.min(F.when(F.col("held") >= k, F.col("most"))).over(point)
        near = near.withColumn("reach", F.least("reach", enough)).where("least <= reach").select("lat", "lon", "y", "x", "reach")

    up = CELL_LEVELS - depth
    found = near.join(open_sites.withColumn("y", F.shiftright("y", up)).withColumn("x", F.shiftright("x", up)), ["y", "x"]).withColumn(
        "distance_km", distance_km(*map(F.col, ("lat", "lon", "near_lat", "near_lon")))).where("distance_km <= reach")
    best = found.withColumn("rank", F.row_number().over(point.orderBy("distance_km", "near_id"))).where(F.col("rank") <= k)
    return sites.where("total = 0").select("id", "lat", "lon").join(best.select("lat", "lon", "rank", "near_id", "distance_km", "total"), ["lat", "lon"]).select(
        "id", "rank", "near_id", "distance_km", "total")


def viewport_bounds(facilities: DataFrame, box: Box = SPAIN, pad: float = 0.1) -> DataFrame:
    """The in-box points' extent padded by ``pad`` of each span; no row when none qualifies."""
    lat, lon = nan_to_null("address_latitude"), nan_to_null("address_longitude")
    pts = facilities.select(lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & box.contains(F.col("lat"), F.col("lon")))
    ext = pts.agg(F.count(F.lit(1)).alias("n"), F.min("lat").alias("s"), F.max("lat").alias("nn"),
                  F.min("lon").alias("w"), F.max("lon").alias("e"))
    dlat, dlon = F.col("nn") - F.col("s"), F.col("e") - F.col("w")
    return ext.where(F.col("n") > 0).select(
        (F.col("s") - pad * dlat).alias("south"), (F.col("w") - pad * dlon).alias("west"),
        (F.col("nn") + pad * dlat).alias("north"), (F.col("e") + pad * dlon).alias("east"))


def filter_city_specialization(facilities: DataFrame, cities: list[str],
                               specializations: list[str]) -> DataFrame:
    """Sites in one of ``cities`` sharing an item with ``specializations``; empty list = any."""
    specs = split_list("specialization")
    cond = F.lit(True)
    if cities:
        cond = cond & F.col("address_city").isin(cities)
    if specializations:
        wanted = F.array(*[F.lit(s) for s in specializations])
        cond = cond & F.coalesce(F.arrays_overlap(specs, wanted), F.lit(False))
    return facilities.where(cond).select("id", "address_city", specs.alias("specializations"))


def live_statistics(facilities: DataFrame) -> DataFrame:
    """Sites, distinct non-empty cities and distinct specialization items; one row."""
    rows = facilities.select("address_city", F.posexplode_outer(split_list("specialization")).alias("pos", "spec"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    city = F.when(F.col("address_city") != "", F.col("address_city"))
    return rows.agg(F.count_if(first).alias("sites"),
                    F.count_distinct(city).alias("cities"),
                    F.count_distinct("spec").alias("specializations"))


def approx_live_statistics(facilities: DataFrame, shifts: DataFrame, as_of: str = activity.AS_OF,
                           lg_k: int = 14) -> DataFrame:
    """Approximate distinct cities, specialization items and active shift keys; one row.

    DataSketches HLL sketches (``2**lg_k`` buckets; lg_k 14 gives about 0.8%
    relative error) are built per task and merged, so the cost is one compact
    sketch per task whatever the cardinality, and sketches of separate runs
    could be unioned later.
    """
    city = F.when(F.col("address_city") != "", F.col("address_city"))
    site_vals = facilities.select(
        F.lit("city").alias("kind"), city.alias("value")).unionByName(
        facilities.select(F.lit("spec").alias("kind"),
                          F.explode(split_list("specialization")).alias("value")))
    keys = activity.open_shift_filter(shifts, as_of).select(
        F.lit("key").alias("kind"), activity_key("facility_id").alias("value"))
    vals = site_vals.unionByName(keys)

    def est(kind: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("kind") == kind, F.col("value")), lg_k))

    return vals.agg(est("city").cast("double").alias("cities"),
                    est("spec").cast("double").alias("specializations"),
                    est("key").cast("double").alias("active_keys"))


def brand_activity_rollup(counts_with_names: DataFrame, rules) -> DataFrame:
    """Sites and activity per brand logo (``logo.png`` for no brand)."""
    return (counts_with_names.withColumn("logo", brand_tag("name", rules))
            .groupBy("logo")
            .agg(F.count(F.lit(1)).alias("sites"),
                 *[F.sum(c).cast("bigint").alias(c) for c in ("total", "enf", "tcae", "offers")]))


def site_gazetteer_city(facilities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each site's gazetteer city: exact match, else partial match, else ``unknown``."""
    sites = facilities.select("id", F.col("address_city").alias("city"))
    exact = geocode.city_lookup_exact(sites, gazetteer).select(
        "id", F.col("g_city").alias("exact"))
    partial = geocode.city_lookup_partial(sites, gazetteer).select(
        "id", F.col("matched").alias("partial"))
    return (sites.join(exact, "id", "left").join(partial, "id", "left")
            .select("id", F.coalesce("exact", "partial", F.lit("unknown")).alias("city")))


def city_activity_rollup(counts: DataFrame, site_cities: DataFrame) -> DataFrame:
    """Sites, open shifts and offers per resolved city."""
    return (counts.join(site_cities, "id", "left")
            .groupBy(F.coalesce("city", F.lit("unknown")).alias("city"))
            .agg(F.count(F.lit(1)).alias("sites"),
                 F.sum("total").cast("bigint").alias("total"),
                 F.sum("offers").cast("bigint").alias("offers")))


def specialization_demand(shifts: DataFrame, as_of: str = activity.AS_OF) -> DataFrame:
    """Open shifts, places and distinct sites per specialization label, with its colour."""
    open_ = activity.open_shift_filter(shifts, as_of)
    label = F.coalesce("specialization_display_text", "specialization", F.lit(""))
    return (open_.select(label.alias("label"), "capacity", activity_key("facility_id").alias("key"))
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.coalesce(F.sum("capacity"), F.lit(0)).cast("bigint").alias("places"),
                 F.count_distinct("key").alias("sites"))
            .withColumn("colour", specialization_colour("label")))


def skill_demand(offers: DataFrame) -> DataFrame:
    """Published offers and distinct sites per requested skill item."""
    published = activity.published_offers(offers)
    per_skill = published.select(activity_key("facility_id").alias("key"),
                                 F.explode(F.array_distinct(split_list("skill"))).alias("skill"))
    return per_skill.groupBy("skill").agg(F.count(F.lit(1)).alias("offers"),
                                          F.count_distinct("key").alias("sites"))


def approx_salary_quantiles(offers: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median and 90th percentile of published minimum salaries per category and period.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; its rank
    error is 1/``accuracy`` of the group's size.
    """
    pub = activity.published_offers(offers).where(F.col("salary_min").isNotNull())
    q = F.percentile_approx("salary_min", [0.5, 0.9], accuracy)
    return (pub.groupBy("category", "salary_period")
            .agg(F.count(F.lit(1)).alias("offers"), q.alias("q"))
            .select("category", "salary_period", "offers",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def heavy_sites(shifts: DataFrame, threshold: float = 0.0075,
                as_of: str = activity.AS_OF) -> DataFrame:
    """Site keys holding at least ``threshold`` of all open shifts, with their share.

    Shares are exact: counting per key is a partially aggregated group-by whose
    output is one row per key, so a hot key costs no more than any other. The
    total is one scalar computed first (a distributed count), which keeps the
    per-key rows spread over all tasks instead of gathering them to divide.
    Null and empty keys count in the total only.
    """
    open_ = activity.open_shift_filter(shifts, as_of).select(activity_key("facility_id").alias("key"))
    total = open_.count()
    if total == 0:
        return open_.select("key", F.lit(None).cast("double").alias("share")).where(F.lit(False))
    per_key = open_.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.select("key", (F.col("n") / F.lit(float(total))).alias("share"))
            .where(F.col("share") >= threshold))
