"""Geocoding: saved provider responses, the city gazetteer, and the tier cascade.

Provider answers are data: each request lands once in a responses table and
every later step reads it, so retries of Spark tasks never repeat a paid
call after the landing. The cascade runs tier by tier, each tier on the
previous tier's misses: remote providers (by query text), the exact city
lookup (an equi-join with the small gazetteer), then the partial city lookup,
a substring match of the distinct city texts that are still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import variant_json as J
from sitelens.functions.text import compose_query
from sitelens.session import written

GOOGLE = "google"
NOMINATIM = "nominatim"
TIERS = ["google", "nominatim", "city_exact", "city_partial"]
UNDETERMINED = "TO_BE_DETERMINED"

# Provenance text written into a geocoded correction, per tier.
PROVENANCE = {
    "google": "Geocoded via Google Maps API - ",
    "nominatim": "Geocoded via OpenStreetMap Nominatim - ",
    "city_exact": "Geocoded via city lookup - ",
    "city_partial": "Geocoded via city lookup - ",
}

# --- provider responses -------------------------------------------------------------------

def _google_hit(v: Column) -> Column:
    lat_v = J.get(v, "$.results[0].geometry.location.lat")
    lng_v = J.get(v, "$.results[0].geometry.location.lng")
    hit = ((F.col("http_status") == 200) & J.is_object(v)
           & (J.text(v, "$.status") == "OK")
           & J.is_number(lat_v) & J.is_number(lng_v))
    return F.coalesce(hit, F.lit(False))


def _nominatim_first(v: Column) -> Column:
    return F.when(J.is_array(v), J.get(v, "$[0]"))


def _nominatim_hit(v: Column) -> Column:
    first = _nominatim_first(v)
    numeric = J.reads_as_decimal(first, "$.lat") & J.reads_as_decimal(first, "$.lon")
    return F.coalesce((F.col("http_status") == 200) & numeric, F.lit(False))


def parse_google(responses: DataFrame) -> DataFrame:
    """Google responses -> hits with the first result's point and formatted address.

    A hit needs HTTP 200, a JSON object with status ``OK``, a non-empty
    ``results`` array, and numeric ``geometry.location.lat``/``lng`` in the
    first result. Anything else, including non-JSON and null bodies, is a miss.
    """
    v = J.parse("body")
    lat_v = J.get(v, "$.results[0].geometry.location.lat")
    lng_v = J.get(v, "$.results[0].geometry.location.lng")
    hit = _google_hit(v)
    return responses.where(F.col("provider") == GOOGLE).select(
        "request_id", "query", hit.alias("hit"),
        F.when(hit, F.try_variant_get(lat_v, "$", "double")).alias("latitude"),
        F.when(hit, F.try_variant_get(lng_v, "$", "double")).alias("longitude"),
        F.when(hit, J.text(v, "$.results[0].formatted_address")).alias("formatted_address"),
        "requested_at")


def parse_nominatim(responses: DataFrame) -> DataFrame:
    """Nominatim responses -> hits with the best (first) match's point and name.

    A hit needs HTTP 200 and a first array element whose ``lat`` and ``lon``
    are strings or numbers reading as decimal numbers.
    """
    v = J.parse("body")
    first = _nominatim_first(v)
    lat_t, lon_t = J.text(first, "$.lat"), J.text(first, "$.lon")
    hit = _nominatim_hit(v)
    return responses.where(F.col("provider") == NOMINATIM).select(
        "request_id", "query", hit.alias("hit"),
        F.when(hit, F.trim(lat_t).cast("double")).alias("latitude"),
        F.when(hit, F.trim(lon_t).cast("double")).alias("longitude"),
        F.when(hit, J.text(first, "$.display_name")).alias("display_name"),
        "requested_at")


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Both providers' responses in one shape: provider, query, hit, point, text."""
    g = parse_google(responses).select(F.lit(GOOGLE).alias("provider"), "request_id", "query", "hit",
                                       "latitude", "longitude", F.col("formatted_address").alias("place"),
                                       "requested_at")
    n = parse_nominatim(responses).select(F.lit(NOMINATIM).alias("provider"), "request_id", "query",
                                          "hit", "latitude", "longitude",
                                          F.col("display_name").alias("place"), "requested_at")
    return g.unionByName(n)


def latest_hits(parsed: DataFrame, by: tuple[str, ...] = ("query",)) -> DataFrame:
    """Per key, the hit with the latest ``requested_at`` (ties: highest request_id).

    Misses are left out after grouping: a filter before it would parse each body
    again for every part of the condition.
    """
    hit = F.struct("requested_at", "request_id", "provider", "latitude", "longitude", "place")
    return (parsed.groupBy(*by).agg(F.max(F.when(F.col("hit"), hit)).alias("h"))
            .where(F.col("h").isNotNull())
            .select(*by, "h.provider", "h.latitude", "h.longitude", "h.place",
                    "h.requested_at", "h.request_id"))


def provider_outcomes(responses: DataFrame) -> DataFrame:
    """Requests and distinct queries per (provider, outcome): hit, miss, error, no_answer."""
    v = J.parse("body")
    hit = (F.when(F.col("provider") == GOOGLE, _google_hit(v))
           .when(F.col("provider") == NOMINATIM, _nominatim_hit(v))
           .otherwise(F.lit(False)))
    outcome = (F.when(hit, F.lit("hit"))
               .when(F.col("http_status").isNull(), F.lit("no_answer"))
               .when(F.col("http_status") != 200, F.lit("error"))
               .otherwise(F.lit("miss")))
    return (responses.groupBy("provider", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("query").alias("queries")))


def answered_queries(responses: DataFrame) -> DataFrame:
    """Queries some saved response answered: HTTP 200 with an ``OK`` or
    ``ZERO_RESULTS`` object or any JSON array."""
    v = J.parse("body")
    ok = (F.col("http_status") == 200) & (
        (J.is_object(v) & J.text(v, "$.status").isin("OK", "ZERO_RESULTS")) | J.is_array(v))
    return responses.where(F.coalesce(ok, F.lit(False))).select("query").distinct()


def with_query(sites: DataFrame, country: str = "Spain") -> DataFrame:
    """Adds the geocoder ``query`` of each site: address, city, country."""
    return sites.withColumn("query", compose_query([F.col("address"), F.col("city")], country))


def geocode_resume(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct queries of ``worklist`` that no saved response answered, with site counts."""
    owed = with_query(worklist).join(answered_queries(responses), "query", "left_anti")
    return owed.groupBy("query").agg(F.count(F.lit(1)).alias("sites"))


# --- gazetteer ----------------------------------------------------------------------------

def gazetteer_points(gazetteer: DataFrame) -> DataFrame:
    """One point per gazetteer city: the line with the lowest ``ord``."""
    line = F.struct("ord", "latitude", "longitude")
    return (gazetteer.groupBy("city").agg(F.min(line).alias("g"))
            .select(F.col("city").alias("g_city"), "g.ord", "g.latitude", "g.longitude"))


def city_lookup_exact(sites: DataFrame, gazetteer: DataFrame, city: str = "city") -> DataFrame:
    """Sites whose lower-cased city is exactly a gazetteer city; no trimming or folding."""
    return (sites.where(F.col(city).isNotNull() & (F.col(city) != ""))
            .join(gazetteer_points(gazetteer), F.lower(F.col(city)) == F.col("g_city"), "inner")
            .select("id", F.col(city).alias("city"), "latitude", "longitude", "g_city"))


def contained_texts(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Pairs (inner, outer) of texts where ``inner`` occurs in ``outer``; each input has one text column.

    Outer texts are cut into all pieces as long as some inner text, and equal
    pieces are joined, so no text is held against every other.
    """
    inner, outer = inner.toDF("inner"), outer.toDF("outer")
    lengths = inner.agg(F.collect_set(F.length("inner"))).scalar()
    pieces = (outer.withColumn("_length", F.explode(F.coalesce(lengths, F.array().cast("array<int>"))))
              .where(F.col("_length") <= F.length("outer"))
              .withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("outer") - F.col("_length") + 1)))
              .select("outer", F.substring("outer", F.col("_at"), F.col("_length")).alias("inner")))
    return pieces.distinct().join(inner, "inner").select("inner", "outer")


def partial_city_matches(cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For distinct lower-cased city texts ``c``: the lowest-ord gazetteer city
    ``g`` with ``g`` in ``c`` or ``c`` in ``g``."""
    points = gazetteer_points(gazetteer)
    names = points.select("g_city")
    pairs = contained_texts(names, cities).toDF("g_city", "c").unionByName(
        contained_texts(cities, names).toDF("c", "g_city"))
    best = F.struct("ord", "g_city", "latitude", "longitude")
    return (pairs.join(points, "g_city")
            .groupBy("c").agg(F.min(best).alias("m"))
            .select("c", F.col("m.g_city").alias("matched"), "m.latitude", "m.longitude"))


def city_lookup_partial(sites: DataFrame, gazetteer: DataFrame, city: str = "city") -> DataFrame:
    """Sites the exact lookup misses, matched by substring either way; first ord wins."""
    named = sites.where(F.col(city).isNotNull() & (F.col(city) != "")).withColumn("c", F.lower(F.col(city)))
    misses = named.join(gazetteer_points(gazetteer).select(F.col("g_city").alias("c")), "c", "left_anti")
    return misses.join(partial_city_matches(misses.select("c").distinct(), gazetteer), "c", "inner").select(
        "id", F.col(city).alias("city"), "matched", "latitude", "longitude")


# --- cascade ------------------------------------------------------------------------------

CORRECTION_FIELDS = ["site_id", "Nombre_Original", "Nombre_Correcto", "Ciudad", "Tipo", "Direccion",
                     "Latitud_Corregida", "Longitud_Corregida", "Fuente_Problema", "tier"]
REJECT_FIELDS = ["id", "name", "address", "city", "query"]


def _try_tier(rows: DataFrame, found: DataFrame, tier: str, key: Column) -> DataFrame:
    """Sites that no tier has geocoded yet take their point from ``found`` (key, latitude, longitude, place).

    Sites with nothing to look up join under their id and match nothing, so
    those of one large city or with no city still spread over all tasks.
    """
    missed = F.col("tier").isNull() & (key != "")
    found = found.toDF("_key", "_latitude", "_longitude", "_place")
    rows = (rows.withColumn("_missed", F.coalesce(missed, F.lit(False)))
            .withColumn("_look", F.when(F.col("_missed"), key).otherwise(F.col("id").cast("string"))))
    joined = rows.join(found, F.col("_missed") & (F.col("_look") == F.col("_key")), "left")
    hit = F.col("_key").isNotNull()
    return joined.select(
        "id", "name", "address", "city", "query", F.when(hit, F.lit(tier)).otherwise(F.col("tier")).alias("tier"),
        *[F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("latitude", "longitude", "place")])


def geocode_outcomes(worklist: DataFrame, responses: DataFrame | None, gazetteer: DataFrame,
                     providers: tuple[str, ...] = (GOOGLE, NOMINATIM),
                     country: str = "Spain") -> DataFrame:
    """Every worklist site with the tier that geocoded it (null when all missed).

    ``worklist`` has ``id, name, address, city``. Each tier looks up only the
    previous tiers' misses. Sites are written once after the equal-text tiers,
    so the substring tier works on the city texts still missing. With no
    responses (no remote provider) the local tiers still run. Rows carry both
    the correction-shaped fields and the reject fields.
    """
    rows = with_query(worklist, country).select(
        "id", "name", "address", "city", "query", F.lit(None).cast("string").alias("tier"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("string").alias("place"))
    if responses is not None:
        parsed = parsed_responses(responses)
        for provider in providers:
            hits = latest_hits(parsed.where(F.col("provider") == provider))
            rows = _try_tier(rows, hits.select("query", "latitude", "longitude", "place"), provider, F.col("query"))
    city = F.lower(F.col("city"))
    exact = gazetteer_points(gazetteer).select("g_city", "latitude", "longitude", F.lit(None).cast("string"))
    rows = written(_try_tier(rows, exact, "city_exact", city), "geocode_tiers")
    missing = rows.where(F.col("tier").isNull() & (F.col("city") != "")).select(city.alias("c")).distinct()
    partial = partial_city_matches(missing, gazetteer).select("c", "latitude", "longitude", F.lit(None).cast("string"))
    rows = _try_tier(rows, partial, "city_partial", city)

    label = F.create_map(*[F.lit(x) for pair in PROVENANCE.items() for x in pair])
    place = F.when(F.col("tier").startswith("city"), F.col("city")).otherwise(F.col("place"))
    return rows.select(
        F.col("id").alias("site_id"),
        F.col("name").alias("Nombre_Original"), F.col("name").alias("Nombre_Correcto"),
        F.col("city").alias("Ciudad"), F.lit(UNDETERMINED).alias("Tipo"),
        F.col("address").alias("Direccion"),
        F.col("latitude").alias("Latitud_Corregida"), F.col("longitude").alias("Longitud_Corregida"),
        F.concat(F.try_element_at(label, "tier"), F.coalesce(place, F.lit(""))).alias("Fuente_Problema"), "tier",
        "id", "name", "address", "city", "query")


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(corrections for sites some tier geocoded, rejects every tier missed)."""
    hits = outcomes.where(F.col("tier").isNotNull()).select(*CORRECTION_FIELDS)
    rejects = outcomes.where(F.col("tier").isNull()).select(*REJECT_FIELDS)
    return hits, rejects


def geocode_cascade(worklist: DataFrame, responses: DataFrame | None, gazetteer: DataFrame,
                    providers: tuple[str, ...] = (GOOGLE, NOMINATIM),
                    country: str = "Spain") -> tuple[DataFrame, DataFrame]:
    """Geocode each worklist site by the first tier that hits: (corrections, rejects).

    Both are read from one written table of outcomes, so the tiers run once.
    """
    outcomes = geocode_outcomes(worklist, responses, gazetteer, providers, country)
    return split_outcomes(written(outcomes, "geocode_outcomes"))
