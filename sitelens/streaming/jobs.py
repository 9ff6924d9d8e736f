"""Streaming jobs: open-shift counts, latest card bodies, latest geocoder hits.

State is keyed by site, saved query or query text, never by time, so it is
bounded by the number of keys and needs no watermark; late rows simply lose
to newer ones inside the aggregate (``max`` over an ordering struct), so the
final state equals the batch answer over the whole table whatever the
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.functions import variant_json as J
from sitelens.functions.keys import activity_key
from sitelens.operators import activity, catalog, geocode, snapshots
from sitelens.sources.versions import exists, new_version
from sitelens.streaming.changelog import compact, current_state, read_landing, run_until_caught_up

SHIFT_STATE = schemas.flat_schema("key STRING, total BIGINT, enf BIGINT, tcae BIGINT")
CARD_STATE = schemas.flat_schema("card_id BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP, records BIGINT")
HIT_STATE = schemas.flat_schema(
    "query STRING, provider STRING, latitude DOUBLE, longitude DOUBLE, requested_at TIMESTAMP")


# --- open shifts per site -----------------------------------------------------------------

def shift_count_updates(shifts: DataFrame, as_of: str = activity.AS_OF) -> DataFrame:
    """Running open-shift counts per site key over a (streaming) shift feed."""
    return activity.shift_counts(activity.open_shift_filter(shifts, as_of))


def shift_activity_stream(spark: SparkSession, folder: str, out_dir: str,
                          pattern: str = "shift_feed*.parquet", files_per_batch: int | None = None,
                          as_of: str = activity.AS_OF) -> DataFrame:
    """Bring the per-site open-shift counts up to date with every landed file."""
    stream = read_landing(spark, folder, pattern, schemas.SHIFT_FEED, files_per_batch)
    run_until_caught_up(shift_count_updates(stream, as_of), out_dir, f"{out_dir}/checkpoint")
    compact(spark, out_dir, ["key"], SHIFT_STATE)
    return current_state(spark, out_dir, ["key"], SHIFT_STATE)


# --- latest usable body per saved query ---------------------------------------------------

def _record_count(v):
    rows = J.get(v, "$.data.rows")
    n = F.when(J.is_array(v), F.size(F.try_variant_get(v, "$", "array<variant>"))).otherwise(
        F.size(F.try_variant_get(rows, "$", "array<variant>")))
    return n.cast("bigint")


def card_body_updates(fetches: DataFrame) -> DataFrame:
    """Per saved query, the usable fetch with the latest time (ties: highest fetch id)."""
    v = J.parse("body")
    usable = (fetches.where((F.col("endpoint") == catalog.CARD_QUERY) & F.col("card_id").isNotNull())
              .where(catalog.usable_fetch(v))
              .select("card_id", F.struct("fetched_at", "fetch_id", _record_count(v).alias("records"),
                                          "body").alias("f")))
    return (usable.groupBy("card_id").agg(F.max("f").alias("f"))
            .select("card_id", "f.fetch_id", "f.fetched_at", "f.records", "f.body"))


def _decoded_writer(out_dir: str):
    """Write each changed card's kept body decoded to (pos, key, value) rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        bodies = batch.select("card_id", "fetch_id", F.lit(catalog.CARD_QUERY).alias("endpoint"),
                              F.lit(200).alias("http_status"), "body")
        fields = catalog.card_fields(bodies).join(bodies.select("fetch_id", "card_id"), "fetch_id")
        (fields.select("card_id", "fetch_id", "pos", "key", "value")
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/decoded/batch_id={batch_id}"))
    return write


def latest_decoded_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each card's current decoded table: rows of the batch that last changed the card."""
    state = spark.read.parquet(f"{out_dir}/changes")
    newest = state.groupBy("card_id").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{out_dir}/decoded").join(newest, ["card_id", "batch_id"], "left_semi")


def card_response_stream(spark: SparkSession, folder: str, out_dir: str,
                         pattern: str = "card_response*.parquet",
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep each saved query's latest usable body current; return the kept fetch per card."""
    stream = read_landing(spark, folder, pattern, schemas.CARD_RESPONSE, files_per_batch)
    run_until_caught_up(card_body_updates(stream), out_dir, f"{out_dir}/checkpoint",
                        extra=_decoded_writer(out_dir))
    compact(spark, out_dir, ["card_id"], CARD_STATE)
    return current_state(spark, out_dir, ["card_id"], CARD_STATE)


# --- latest hit per geocoder query --------------------------------------------------------

def geocode_hit_updates(responses: DataFrame) -> DataFrame:
    """Per query text, the newest hit of any provider (ties: highest request id)."""
    hits = geocode.parsed_responses(responses).where("hit")
    best = F.struct("requested_at", "request_id", "provider", "latitude", "longitude")
    return (hits.groupBy("query").agg(F.max(best).alias("h"))
            .select("query", "h.provider", "h.latitude", "h.longitude", "h.requested_at"))


def geocode_response_stream(spark: SparkSession, folder: str, out_dir: str,
                            pattern: str = "geocode_response*.parquet",
                            files_per_batch: int | None = None) -> DataFrame:
    stream = read_landing(spark, folder, pattern, schemas.GEOCODE_RESPONSE, files_per_batch)
    run_until_caught_up(geocode_hit_updates(stream), out_dir, f"{out_dir}/checkpoint")
    compact(spark, out_dir, ["query"], HIT_STATE)
    return current_state(spark, out_dir, ["query"], HIT_STATE)


# --- open shifts and offers per site, from card snapshots ---------------------------------

def snapshot_updates(fetches: DataFrame) -> DataFrame:
    """Per card, its latest usable snapshot."""
    usable = fetches.where(catalog.usable_fetch(J.parse("body")))
    return usable.groupBy("card_id").agg(F.max(F.struct("fetched_at", "fetch_id", "body")).alias("f")).select("card_id", "f.*")


def _counts_writer(cards: DataFrame, out_dir: str, as_of: str):
    """Write what each changed card's snapshot adds to every site's counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = snapshots.records(batch.withColumn("http_status", F.lit(200)).join(cards.select("card_id", "dataset"), "card_id"))
        shifts = activity.open_shift_filter(snapshots.typed(rows.where("dataset = 'shifts'"), schemas.SHIFT_FEED, "card_id"), as_of)
        offers = activity.published_offers(snapshots.typed(rows.where("dataset = 'offers'"), schemas.OFFER_FEED, "card_id"))
        both = shifts.select("card_id", "facility_id", "category", F.lit(1).alias("shift")).unionByName(
            offers.select("card_id", "facility_id", F.lit(None).cast("string").alias("category"), F.lit(0).alias("shift")))
        counted = both.select("*", activity_key("facility_id").alias("key")).where(F.col("key").isNotNull()).groupBy("card_id", "key").agg(
            F.count_if(F.col("shift") == 1).alias("total"), F.count_if(F.col("category") == activity.NURSE).alias("enf"),
            F.count_if(F.col("category") == activity.ASSISTANT).alias("tcae"), F.count_if(F.col("shift") == 0).alias("offers"))
        counted.write.mode("overwrite").parquet(f"{out_dir}/parts/batch_id={batch_id}")
    return write


def site_counts_card_stream(spark: SparkSession, folder: str, out_dir: str, cards: DataFrame,
                            pattern: str = "dataset_response*.parquet", files_per_batch: int | None = None,
                            as_of: str = activity.AS_OF) -> DataFrame:
    """Keep each site's open shifts and offers current while snapshots arrive in any order.

    A card's newest usable snapshot replaces all that its earlier ones counted. The
    running counts are written under ``out_dir/counts`` after each catch-up.
    """
    stream = read_landing(spark, folder, pattern, schemas.DATASET_RESPONSE, files_per_batch)
    run_until_caught_up(snapshot_updates(stream), out_dir, f"{out_dir}/checkpoint", extra=_counts_writer(cards, out_dir, as_of))
    numbers = ("total", "enf", "tcae", "offers")
    schema = schemas.flat_schema("card_id BIGINT, key STRING, total BIGINT, enf BIGINT, tcae BIGINT, offers BIGINT, batch_id BIGINT")
    if exists(spark, f"{out_dir}/parts"):
        newest = spark.read.parquet(f"{out_dir}/changes").groupBy("card_id").agg(F.max("batch_id").alias("batch_id"))
        parts = spark.read.schema(schema).parquet(f"{out_dir}/parts").join(newest, ["card_id", "batch_id"], "left_semi")
    else:
        parts = spark.createDataFrame([], schema)
    with new_version(spark, f"{out_dir}/counts") as version:
        parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in numbers]).write.mode("overwrite").parquet(f"{version}/sites")
    return spark.read.parquet(f"{version}/sites")
