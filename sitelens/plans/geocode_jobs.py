"""Geocoding and correction-building jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.operators import corrections, geocode, live_geocoder, quality
from sitelens.session import run_folder, stable_folder, written
from sitelens.sources.csv import write_sheet
from sitelens.sources.tables import TableSet


def _sites(t: TableSet) -> DataFrame:
    return t.facility_raw.select("id", "name", "address", F.col("address_city").alias("city"))


def geocode_parse_google(spark: SparkSession, root: str) -> DataFrame:
    """Saved Google responses decoded into hits and misses."""
    return geocode.parse_google(TableSet(spark, root).geocode_response).drop("requested_at")


def geocode_parse_nominatim(spark: SparkSession, root: str) -> DataFrame:
    """Saved Nominatim responses decoded into hits and misses."""
    return geocode.parse_nominatim(TableSet(spark, root).geocode_response).drop("requested_at")


def geocode_provider_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct queries per provider and outcome."""
    return geocode.provider_outcomes(TableSet(spark, root).geocode_response)


def compose_geocode_query(spark: SparkSession, root: str) -> DataFrame:
    """The geocoder query text of each site."""
    return geocode.with_query(_sites(TableSet(spark, root))).select("id", "query")


def city_lookup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose lower-cased city is a gazetteer city, with its point."""
    t = TableSet(spark, root)
    return geocode.city_lookup_exact(_sites(t), t.city_gazetteer).drop("g_city")


def city_lookup_partial(spark: SparkSession, root: str) -> DataFrame:
    """Substring gazetteer matches for sites the exact lookup misses."""
    t = TableSet(spark, root)
    return geocode.city_lookup_partial(_sites(t), t.city_gazetteer)


def answer_store(spark: SparkSession, root: str) -> str:
    """The folder of answers that all live geocoding runs over the tables in ``root`` share."""
    return stable_folder(spark, "geocode_answers", root)


def geocode_resume(spark: SparkSession, root: str) -> DataFrame:
    """Geocoder queries still owed after a stop: neither landed responses nor a live run's saved ones answer them."""
    t = TableSet(spark, root)
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    saved = live_geocoder.saved_answers(spark, answer_store(spark, root))
    return geocode.geocode_resume(worklist, t.geocode_response.unionByName(saved))


def cascade(t: TableSet) -> tuple[DataFrame, DataFrame]:
    """The cascade over the saved responses for the uncorrected sites of ``t``."""
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    return geocode.geocode_cascade(worklist, t.geocode_response, t.city_gazetteer)


def geocode_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Worklist sites geocoded by the first tier that hits, as corrections."""
    return cascade(TableSet(spark, root))[0]


def merged_corrections(t: TableSet) -> DataFrame:
    """The manual sheet merged with the cascade's corrections for ``t``."""
    return corrections.merge_corrections(t.coord_override, cascade(t)[0], t.facility_raw)


def run_build_corrections(t: TableSet, out_dir: str) -> dict[str, str]:
    """Geocode every uncorrected site from saved responses and merge with the sheet.

    Writes, under ``out_dir``: the cascade's outcomes, with the rows shaped as
    corrections in ``geocoded=true`` and the rejects in ``geocoded=false``; the
    merged corrections, also as a ``;`` sheet (the manual sheet is left
    untouched); each site's outcome; and the one-row run report. Each query
    is looked up once per provider (saved responses are reduced to the
    latest hit per query before the join).
    """
    spark = t.spark
    paths = {k: f"{out_dir}/{k}" for k in ("cascade", "merged", "merged_sheet", "outcomes", "report")}
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    outcomes = geocode.geocode_outcomes(worklist, t.geocode_response, t.city_gazetteer)
    (outcomes.withColumn("geocoded", F.col("tier").isNotNull())
     .write.partitionBy("geocoded").parquet(paths["cascade"]))
    geocoded, _ = geocode.split_outcomes(spark.read.schema(outcomes.schema).parquet(paths["cascade"]))
    merged = corrections.merge_corrections(t.coord_override, geocoded, t.facility_raw)
    merged.write.parquet(paths["merged"])
    merged = spark.read.parquet(paths["merged"])
    write_sheet(merged.drop("source"), paths["merged_sheet"])
    flagged = quality.with_corrected_flag(t.facility_raw.select("id", "name"), t.coord_override)
    tiers = geocoded.select(F.col("site_id").alias("id"), "tier")
    outcome = flagged.join(tiers, "id", "left").select(
        "id", "corrected",
        F.when(F.col("corrected"), F.lit("manual"))
         .otherwise(F.coalesce("tier", F.lit("none"))).alias("tier"))
    outcome.write.parquet(paths["outcomes"])
    skipped = flagged.where("corrected")
    corrections.run_counts(t.facility_raw, skipped, geocoded, merged).write.parquet(paths["report"])
    return paths


def build_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Run the correction build into a fresh folder; return each site's outcome."""
    paths = run_build_corrections(TableSet(spark, root), run_folder(spark, "build_corrections"))
    return spark.read.parquet(paths["outcomes"])


def merge_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge sheet and geocoded rows, write the ``;`` sheet, return the merged table."""
    t = TableSet(spark, root)
    out = run_folder(spark, "merge_corrections")
    merged = merged_corrections(t)
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    write_sheet(merged.drop("source"), f"{out}/merged_sheet")
    return merged


def geocode_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of a correction build."""
    t = TableSet(spark, root)
    geocoded, _ = cascade(t)
    merged = corrections.merge_corrections(t.coord_override, geocoded, t.facility_raw)
    skipped = quality.already_corrected(t.facility_raw, t.coord_override)
    return corrections.run_counts(t.facility_raw, skipped, geocoded, merged)


def configured_providers(spark: SparkSession) -> list[live_geocoder.Provider]:
    """Remote providers enabled in the session: a Google key and/or a Nominatim agent."""
    providers = []
    key = spark.conf.get("sitelens.geocode.google.key", None)
    if key:
        providers.append(live_geocoder.google(key))
    agent = spark.conf.get("sitelens.geocode.nominatim.userAgent", None)
    if agent:
        providers.append(live_geocoder.nominatim(agent))
    return providers


def geocode_batch(spark: SparkSession, root: str) -> DataFrame:
    """Geocode every worklist site live with the session's providers, then the city lookups.

    Without configured providers only the local tiers run. The request rate
    is ``sitelens.geocode.partitions`` / ``sitelens.geocode.pauseSeconds``.
    Answers go to the shared store, so a later run asks only what is still open.
    """
    t = TableSet(spark, root)
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    send = live_geocoder.over_http(partitions=int(spark.conf.get("sitelens.geocode.partitions", "8")),
                                   pause_seconds=float(spark.conf.get("sitelens.geocode.pauseSeconds", "0.1")))
    geocoded, rejects = live_geocoder.geocode_batch(
        worklist, t.city_gazetteer, configured_providers(spark), send, answer_store(spark, root))
    rejects.write.parquet(f"{run_folder(spark, 'geocode_batch')}/rejects")
    return geocoded


def geocode_batch_requests(spark: SparkSession, root: str) -> DataFrame:
    """What a first live run would send to each provider, with the saved responses in place of the network."""
    t = TableSet(spark, root)
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    store = f"{run_folder(spark, 'geocode_batch_requests')}/answers"
    live_geocoder.geocode_batch(worklist, t.city_gazetteer, [live_geocoder.google(""), live_geocoder.nominatim("")],
                                live_geocoder.from_saved(t.geocode_response), store)
    return live_geocoder.request_report(worklist, store)


def geocode_moves(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose own good point geocoding replaces, and how far each marker moves."""
    t = TableSet(spark, root)
    return quality.geocode_moves(t.facility_raw, t.coord_override, cascade(t)[0])


def draft_correction_sheet(spark: SparkSession, root: str) -> DataFrame:
    """A first correction sheet: geocode the named sites with bad points and propose a line for each.

    Any sheet there is counts as empty. The lines are written as a new ``;`` sheet,
    numbered by site id, and the sites without a name or a hit as rejects.
    """
    t = TableSet(spark, root, coord_override=spark.createDataFrame([], schemas.COORD_OVERRIDE))
    problems = written(quality.coordinate_problems(t.facility_raw, t.coord_override), "coordinate_problems")
    named = problems.where(F.col("name").isNotNull())
    geocoded, missed = geocode.geocode_cascade(named.select("id", "name", "address", "city"), t.geocode_response, t.city_gazetteer)
    sharing = t.facility_raw.groupBy(F.lower("name").alias("name_key")).agg(F.count(F.lit(1)).alias("sites"))
    out = run_folder(spark, "draft_correction_sheet")
    (geocoded.join(problems.select(F.col("id").alias("site_id"), "reason"), "site_id")
     .withColumn("name_key", F.lower("Nombre_Original")).join(sharing, "name_key").drop("name_key").write.parquet(f"{out}/lines"))
    lines = spark.read.parquet(f"{out}/lines")
    write_sheet(lines.select(F.col("site_id").alias("sheet_row"), *schemas.CORRECTION_COLUMNS), f"{out}/sheet")
    nameless = problems.where(F.col("name").isNull()).select("id", "name", "address", "city")
    missed.drop("query").unionByName(nameless).write.parquet(f"{out}/rejects")
    return lines
