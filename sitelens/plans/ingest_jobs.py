"""Landing snapshots as typed tables, and the correction sheet's CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitelens import schemas
from sitelens.operators import activity, catalog
from sitelens.session import run_folder, stable_folder
from sitelens.sources.bi_cards import land_cards
from sitelens.sources.csv import read_sheet, write_sheet
from sitelens.sources.tables import read_optional, read_table

DATASETS = ["raw_facilities", "raw_shifts", "raw_offers", "available_shifts", "available_offers"]


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    """Overwrite ``path`` with ``df`` and return the rows written, counted during the write."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def run_ingest(spark: SparkSession, root: str, out_dir: str,
               as_of: str = activity.AS_OF) -> dict[str, int]:
    """Land the site, shift and offer snapshots and derive the available tables.

    Facilities are required: a missing facility table fails the run before
    anything is written. Shifts and offers are optional; a missing one lands
    as an empty dataset, overwriting an earlier run's output. Every dataset
    keeps the explicit schema it was read with.
    """
    facilities = read_table(spark, root, "facility_raw")  # raises here when the table is missing
    shifts = read_optional(spark, root, "shift_feed")
    offers = read_optional(spark, root, "offer_feed")
    return ingest_tables(facilities, shifts, offers, out_dir, as_of)


def ingest_tables(facilities: DataFrame, shifts: DataFrame, offers: DataFrame, out_dir: str,
                  as_of: str = activity.AS_OF) -> dict[str, int]:
    """Write the three raw datasets and the two available ones; rows written per dataset."""
    outputs = {
        "raw_facilities": facilities,
        "raw_shifts": shifts,
        "raw_offers": offers,
        "available_shifts": activity.available_shifts(shifts, as_of),
        "available_offers": offers,
    }
    return {name: _write_counted(df, f"{out_dir}/{name}", name) for name, df in outputs.items()}


def typed_table(fields: DataFrame, schema: StructType) -> DataFrame:
    """Decoded field rows of one card -> a table with ``schema``.

    Headers are lower-cased with spaces as underscores; values are cast to the
    schema's types, and text that does not convert becomes null.
    """
    named = fields.withColumn("key", F.regexp_replace(F.lower("key"), " ", "_"))
    wide = catalog.records_to_table(named, [f.name for f in schema.fields])
    return wide.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


CARD_DATASETS = {"facilities": schemas.FACILITY_RAW, "shifts": schemas.SHIFT_FEED,
                 "offers": schemas.OFFER_FEED}


def land_from_cards(spark: SparkSession, url: str, cards: dict[str, int], out_dir: str,
                    headers: dict | None = None, as_of: str = activity.AS_OF) -> dict[str, int]:
    """Fetch the site, shift and offer cards from the BI tool and land the snapshot.

    ``cards`` maps ``facilities`` (required), ``shifts`` and ``offers`` to card
    ids. The fetches are landed first; each dataset is then decoded from its
    card's latest usable fetch. A facility card with no usable fetch fails the
    run before any dataset is written; a missing or failed optional card lands
    as an empty dataset.
    """
    if "facilities" not in cards:
        raise ValueError("the facility card is required")
    fetched = land_cards(spark, url, list(cards.values()), f"{out_dir}/card_response",
                         headers=headers)
    latest = catalog.card_fetch_latest(fetched).where(F.col("usable_fetch_id").isNotNull())
    usable = {r.card_id: r.usable_fetch_id for r in latest.select("card_id", "usable_fetch_id").collect()}
    if cards["facilities"] not in usable:
        raise RuntimeError(f"facility card {cards['facilities']} has no usable fetch")
    tables = {}
    for name, schema in CARD_DATASETS.items():
        card = cards.get(name)
        if card in usable:
            fields = catalog.card_fields(fetched.where(F.col("fetch_id") == usable[card]))
            tables[name] = typed_table(fields, schema)
        else:
            tables[name] = spark.createDataFrame([], schema)
    return ingest_tables(tables["facilities"], tables["shifts"], tables["offers"], out_dir, as_of)


def card_landing_report(fetched: DataFrame, cards: dict[str, int]) -> DataFrame:
    """Per requested dataset: its card, fetches, failures and the fetch it was decoded from.

    ``landed`` is false for a card with no usable fetch, whose dataset lands
    empty; this is how a failed optional card is reported rather than hidden.
    """
    spark = fetched.sparkSession
    wanted = spark.createDataFrame(list(cards.items()), "dataset string, card_id bigint")
    latest = catalog.card_fetch_latest(fetched)
    return (wanted.join(latest, "card_id", "left")
            .select("dataset", "card_id", F.coalesce("fetches", F.lit(0)).alias("fetches"),
                    F.coalesce("failures", F.lit(0)).alias("failures"), "usable_fetch_id",
                    F.col("usable_fetch_id").isNotNull().alias("landed")))


def ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest over its earlier output for the same tables; report rows per written dataset."""
    counts = run_ingest(spark, root, stable_folder(spark, "ingest_snapshot", root))
    return spark.createDataFrame([(k, counts[k]) for k in DATASETS], "dataset string, rows bigint")


def sheet_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the correction sheet as ``;`` CSV to a folder and read it back with its schema."""
    sheet = read_optional(spark, root, "coord_override")
    path = write_sheet(sheet, f"{run_folder(spark, 'sheet_csv_roundtrip')}/sheet", single_file=True)
    return read_sheet(spark, path, schema=schemas.COORD_OVERRIDE)
