"""Snapshots of the sites, shifts and offers, as the BI tool's saved queries deliver them.

``cards`` names the saved queries and their datasets (card_id, dataset); many
cards may share a dataset. ``responses`` holds their fetches, each a full
snapshot: fetch_id, card_id, http_status, body, fetched_at. A fetch that failed
says nothing about the data, so every report here goes by usable fetches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from sitelens import schemas
from sitelens.functions import variant_json as J
from sitelens.operators import catalog
from sitelens.session import spread

DATASETS = {"facilities": schemas.FACILITY_RAW, "shifts": schemas.SHIFT_FEED, "offers": schemas.OFFER_FEED}


def judged_fetches(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """The fetches of ``cards`` with their dataset and whether they are ``usable``; bodies included."""
    fetches = spread(responses.join(cards.select("card_id", "dataset"), "card_id"), "fetch_id").withColumn("parsed", J.parse("body"))
    return fetches.select("card_id", "dataset", "fetch_id", "fetched_at", "body", catalog.usable_fetch(F.col("parsed")).alias("usable"))


def latest_fetches(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Per card: its fetches, failures, and the latest usable fetch (ties: the highest id), null if it has none."""
    judged = judged_fetches(cards, responses).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(~F.col("usable")).alias("failures"),
        F.max(F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))).alias("latest"))
    return cards.select("card_id", "dataset").join(judged, "card_id", "left").select(
        "card_id", "dataset", F.coalesce("fetches", F.lit(0)).alias("fetches"),
        F.coalesce("failures", F.lit(0)).alias("failures"), F.col("latest.fetch_id").alias("fetch_id"))


def records(fetches: DataFrame) -> DataFrame:
    """One row per record of each fetch's body: the fetch's columns but the body, ``pos`` and ``record``.

    ``record`` maps field names, lower-cased and with underscores for spaces, to
    texts; numbers are marked (see ``variant_json``). Of a repeated field the
    last value counts.
    """
    fields = catalog.normal_names(F.col("fields"))
    return catalog.body_records(fetches).withColumn("record", fields).drop("fields")


def field(name: str, data_type, record: str = "record") -> Column:
    """A record's field in ``data_type``; null if it is absent or doesn't fit."""
    text = J.unmark_numbers(F.try_element_at(record, F.lit(name)))
    if isinstance(data_type, IntegralType):
        text = F.regexp_replace(text, r"^(-?\d+)\.0+$", "$1")
    return text.try_cast(data_type)


def typed(rows: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Records as a table with ``schema``, after the columns to ``keep``."""
    return rows.select(*keep, *[field(f.name, f.dataType).alias(f.name) for f in schema])


def latest_per_id(landed: DataFrame, schema: StructType) -> DataFrame:
    """Landed records with an id, one for each: the latest by fetch time, fetch id and place in the body."""
    row = F.struct(*[c for c in schema.names if c != "id"])
    latest = landed.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(row, F.struct("fetched_at", "fetch_id", "pos")).alias("r"))
    return latest.select("id", "r.*").select(*schema.names)


def _by_value(value: Column) -> Column:
    """A record's value as text that is equal for equal numbers: 1, 1.0 and 1e0 are the same, the text '1' isn't."""
    number = J.unmark_numbers(value)
    double = number.try_cast("double")
    short = F.when((F.abs(double) < 1e15) & (double == F.floor(double)), F.floor(double).cast("string"))
    plain = F.when(number.rlike(r"^-?\d+$") & (F.abs(double) >= 1e15), number)
    return F.when(value.startswith(J.MARK), F.concat(F.lit(J.MARK), F.coalesce(plain, short, double.cast("string")))).otherwise(number)


def numbered_fetches(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Usable fetches numbered per card from the newest, which is 1; without bodies."""
    newest = Window.partitionBy("card_id").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return judged_fetches(cards, responses).filter("usable").drop("body", "usable").withColumn("age", F.row_number().over(newest))


def snapshot_changes(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Records added, removed or changed between each card's last two usable fetches.

    Columns: card_id, record_id, dataset, change, fields. A card with one usable
    fetch has all its records added. Records are matched by their id; those
    without one are left out, and of a repeated id the last record counts. Absent
    and null fields are equal, and numbers compare by value.
    """
    last_two = numbered_fetches(cards, responses).filter("age <= 2")
    rows = records(responses.join(last_two.select("fetch_id", "dataset", "age"), "fetch_id")).withColumn(
        "record_id", field("id", "string")).filter("record_id is not null")

    def version(age: int) -> Column:
        return F.max_by("record", F.when(F.col("age") == age, F.col("pos")))

    both = rows.groupBy("card_id", "record_id", "dataset").agg(version(1).alias("new"), version(2).alias("old"))
    names = F.array_sort(F.array_distinct(F.concat(F.map_keys("new"), F.map_keys("old"))))
    differing = F.filter(names, lambda k: ~_by_value(F.try_element_at("new", k)).eqNullSafe(_by_value(F.try_element_at("old", k))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select("card_id", "record_id", "dataset", change.alias("change"),
                       F.coalesce(differing, F.array().cast("array<string>")).alias("fields")).filter(
        "change != 'changed' or size(fields) > 0")


def status_history(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """How long each shift and offer had each status, over all usable fetches of its card.

    Columns: card_id, record_id, first_fetch, dataset, status, since, until, ended.
    A row is a longest run of consecutive usable fetches that list the record with
    one status. ``until`` is the time of the fetch after it; ``ended`` says whether
    that one has another status ('changed') or no such record ('gone'). Both are
    null if the run lasts to the newest fetch.
    """
    cards = cards.filter(F.col("dataset").isin("shifts", "offers"))
    fetches = numbered_fetches(cards, responses)
    after = Window.partitionBy("card_id").orderBy(F.desc("age"))
    fetches = fetches.withColumn("next_at", F.lead("fetched_at").over(after))
    listed = (records(responses.drop("card_id", "fetched_at").join(fetches, "fetch_id"))
              .select("card_id", "dataset", "fetch_id", "fetched_at", "next_at", "age", "pos",
                      field("id", "string").alias("record_id"), field("status", "string").alias("status"))
              .filter("record_id is not null")
              .groupBy("card_id", "record_id", "age").agg(F.max_by(F.struct("dataset", "fetch_id", "fetched_at", "next_at", "status"), "pos").alias("r"))
              .select("card_id", "record_id", "age", "r.*"))
    order = Window.partitionBy("card_id", "record_id").orderBy(F.desc("age"))
    same = (F.lag("age").over(order) == F.col("age") + 1) & F.lag("status").over(order).eqNullSafe(F.col("status"))
    runs = (listed.withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("begins").over(order))
            .withColumn("listed_next", F.coalesce(F.lead("age").over(order) == F.col("age") - 1, F.lit(False))))
    first, last = F.struct("fetch_id", "dataset", "status", "fetched_at"), F.struct("next_at", "listed_next")
    found = runs.groupBy("card_id", "record_id", "run").agg(F.max_by(first, "age").alias("first"), F.min_by(last, "age").alias("last"))
    ended = F.when(F.col("last.next_at").isNull(), F.lit(None)).when(F.col("last.listed_next"), "changed").otherwise("gone")
    return found.select("card_id", "record_id", F.col("first.fetch_id").alias("first_fetch"), "first.dataset", "first.status",
                        F.col("first.fetched_at").alias("since"), F.col("last.next_at").alias("until"), ended.alias("ended"))
