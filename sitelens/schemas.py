"""Explicit schemas of the landed tables and of the library's outputs."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(), "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(),
}


def flat_schema(spec: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."``; every field nullable."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


FACILITY_RAW = flat_schema(
    "id BIGINT, name STRING, facility_type STRING, other_facility_type_name STRING, "
    "verification_status STRING, address STRING, address_city STRING, address_country STRING, "
    "address_latitude DOUBLE, address_longitude DOUBLE, address_map_link STRING, "
    "avg_review_rating DOUBLE, total_review BIGINT, logo_url STRING, specialization STRING")

COORD_OVERRIDE = flat_schema(
    "sheet_row BIGINT, Nombre_Original STRING, Nombre_Correcto STRING, Ciudad STRING, "
    "Tipo STRING, Direccion STRING, Latitud_Corregida DOUBLE, Longitud_Corregida DOUBLE, "
    "Fuente_Problema STRING")

SHIFT_FEED = flat_schema(
    "facility_id STRING, id BIGINT, start_time_utc STRING, finish_time_utc STRING, "
    "specialization STRING, specialization_display_text STRING, category STRING, "
    "capacity BIGINT, facility_name STRING, status STRING, external_visible BOOLEAN")

OFFER_FEED = flat_schema(
    "facility_id STRING, id BIGINT, external_id STRING, category STRING, skill STRING, "
    "contract_type STRING, salary_min DOUBLE, salary_max DOUBLE, salary_period STRING, "
    "start_date STRING, status STRING, job_description STRING")

CARD_RESPONSE = flat_schema(
    "fetch_id BIGINT, card_id BIGINT, endpoint STRING, http_status INT, body STRING, "
    "fetched_at TIMESTAMP")

GEOCODE_RESPONSE = flat_schema(
    "request_id BIGINT, provider STRING, query STRING, http_status INT, body STRING, "
    "requested_at TIMESTAMP")

DATASET_CARD = flat_schema("card_id BIGINT, dataset STRING")

DATASET_RESPONSE = flat_schema(
    "fetch_id BIGINT, card_id BIGINT, http_status INT, body STRING, fetched_at TIMESTAMP")

CITY_GAZETTEER = flat_schema("ord INT, city STRING, latitude DOUBLE, longitude DOUBLE")

BRAND_RULE = flat_schema("ord INT, keyword STRING, logo STRING")

# The merged-correction sheet: the manual sheet's columns plus the site id.
CORRECTION_COLUMNS = [
    "Nombre_Original", "Nombre_Correcto", "Ciudad", "Tipo", "Direccion",
    "Latitud_Corregida", "Longitud_Corregida", "Fuente_Problema",
]

TABLES = {
    "facility_raw": FACILITY_RAW,
    "coord_override": COORD_OVERRIDE,
    "shift_feed": SHIFT_FEED,
    "offer_feed": OFFER_FEED,
    "card_response": CARD_RESPONSE,
    "geocode_response": GEOCODE_RESPONSE,
    "city_gazetteer": CITY_GAZETTEER,
    "brand_rule": BRAND_RULE,
    "dataset_card": DATASET_CARD,
    "dataset_response": DATASET_RESPONSE,
}
