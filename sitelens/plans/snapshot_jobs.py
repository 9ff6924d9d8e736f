"""Jobs over the BI tool's snapshots of sites, shifts and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.operators import activity, catalog, corrections, geocode, quality, snapshots
from sitelens.session import run_folder, stable_folder
from sitelens.sources import bi_cards, versions
from sitelens.sources.json_sink import write_markers
from sitelens.sources.tables import TableSet

NO_SITES = "no site record landed; the earlier landing stays"


def land_records(spark: SparkSession, version: str, cards: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """Write one typed table per dataset from its cards' latest usable fetches.

    Each table has as many files as there are tasks, however many cards deliver it.
    Without a single site record this fails before anything else lands. A dataset
    whose cards deliver nothing lands as an empty table.
    """
    chosen = versions.step(spark, f"{version}/report", lambda: snapshots.latest_fetches(cards, responses))
    bodies = responses.join(chosen.select("fetch_id", "dataset"), "fetch_id")
    return {dataset: versions.step(
        spark, f"{version}/{dataset}",
        lambda: snapshots.typed(snapshots.records(bodies.filter(F.col("dataset") == dataset)), schema, "card_id", "fetch_id", "fetched_at", "pos"),
        needs_rows=NO_SITES if dataset == "facilities" else "")
        for dataset, schema in snapshots.DATASETS.items()}


def land_from_cards_report(spark: SparkSession, root: str) -> DataFrame:
    """Land sites, shifts and offers from saved card fetches, replacing the earlier landing; report each card."""
    t = TableSet(spark, root)
    with versions.new_version(spark, stable_folder(spark, "card_landing", root)) as version:
        landed = land_records(spark, version, t.dataset_card, t.dataset_response)
    counts = None
    for table in landed.values():
        counts = table.select("card_id") if counts is None else counts.unionByName(table.select("card_id"))
    counts = counts.groupBy("card_id").agg(F.count(F.lit(1)).alias("landed"))
    report = spark.read.parquet(f"{version}/report").join(counts, "card_id", "left")
    return report.select("card_id", "dataset", "fetches", "failures", "fetch_id",
                         F.when(F.col("fetch_id").isNotNull(), F.coalesce("landed", F.lit(0))).alias("landed"))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records added, removed or changed since each card's previous usable fetch."""
    t = TableSet(spark, root)
    return snapshots.snapshot_changes(t.dataset_card, t.dataset_response)


def activity_status_history(spark: SparkSession, root: str) -> DataFrame:
    """How long each shift and offer had each status."""
    t = TableSet(spark, root)
    return snapshots.status_history(t.dataset_card, t.dataset_response)


def run_map_refresh(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Land the cards' records, correct and geocode the sites, and write the map's markers, all under ``version``.

    Each step reads what earlier ones wrote. Called again for the same version
    after a stop, it goes on with the first unfinished step.
    """
    def step(name: str, build) -> DataFrame:
        return versions.step(spark, f"{version}/{name}", build)

    t = TableSet(spark, root)
    landed = land_records(spark, version, t.dataset_card, t.dataset_response)
    sites = step("sites", lambda: snapshots.latest_per_id(landed["facilities"], schemas.FACILITY_RAW))
    t = TableSet(spark, root, facility_raw=sites, shift_feed=landed["shifts"].select(*schemas.SHIFT_FEED.names),
                 offer_feed=landed["offers"].select(*schemas.OFFER_FEED.names))
    outcomes = step("geocoded", lambda: geocode.geocode_outcomes(
        quality.geocode_worklist(sites, t.coord_override), t.geocode_response, t.city_gazetteer))
    geocoded, missed = geocode.split_outcomes(outcomes)
    step("rejects", lambda: missed)
    merged = step("merged", lambda: corrections.merge_corrections(t.coord_override, geocoded, sites))
    counts = activity.facility_activity_counts(sites, t.shift_feed, t.offer_feed).withColumnRenamed("id", "facility_id")
    markers = step("markers", lambda: merged.join(counts, "facility_id", "left").select(
        "Nombre_Original", "facility_id", "source", F.col("Nombre_Correcto").alias("name"), F.col("Ciudad").alias("city"),
        F.col("Direccion").alias("address"), F.col("Latitud_Corregida").alias("latitude"), F.col("Longitud_Corregida").alias("longitude"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "enf", "tcae", "offers")]))
    write_markers(markers, f"{version}/markers_json")
    return markers


def refresh_map_from_cards(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain from saved card fetches to the map's markers, replacing the earlier map once all is done."""
    with versions.new_version(spark, stable_folder(spark, "map_refresh", root)) as version:
        return run_map_refresh(spark, root, version)


def land_listed_cards(spark: SparkSession, root: str) -> DataFrame:
    """List the BI tool's saved queries and fetch each, with saved responses in place of the tool; report what each delivers."""
    send = bi_cards.from_saved(TableSet(spark, root).card_response)
    return listed_cards_report(*land_listed(spark, send, run_folder(spark, "land_listed_cards")))


def land_listed(spark: SparkSession, send: bi_cards.Sender, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ask for the card list, request every listed card once, and write both and all records delivered.

    Returns (listed cards, their responses). A card that fails doesn't stop the run.
    """
    ask = spark.createDataFrame([(catalog.CARD_LIST, None)], bi_cards.REQUEST)
    send(ask).write.parquet(f"{out_dir}/card_list")
    lists = spark.read.schema(schemas.CARD_RESPONSE).parquet(f"{out_dir}/card_list")
    cards = catalog.flatten_cards(catalog.catalog_items(lists)).where("has_id").groupBy("id").agg(F.min_by("name", "pos").alias("name"))
    cards.write.parquet(f"{out_dir}/cards")
    cards = spark.read.parquet(f"{out_dir}/cards")
    requests = cards.select(F.lit(catalog.CARD_QUERY).alias("endpoint"), F.col("id").try_cast("bigint").alias("card_id")).where("card_id is not null")
    send(requests).write.parquet(f"{out_dir}/responses")
    responses = spark.read.schema(schemas.CARD_RESPONSE).parquet(f"{out_dir}/responses")
    snapshots.records(responses.where("http_status = 200")).write.parquet(f"{out_dir}/records")
    return cards, responses


def listed_cards_report(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Per listed card: id, name, outcome (data, empty or failed), records and the field names it delivers."""
    held = responses.select(F.col("card_id").cast("string").alias("id"), *catalog.body_summary())
    outcome = F.when(F.col("records") > 0, "data").when(F.col("records") == 0, "empty").otherwise("failed")
    return cards.join(held, "id", "left").select("id", "name", outcome.alias("outcome"), "records",
                                                 F.coalesce("fields", F.array().cast("array<string>")).alias("fields"))
