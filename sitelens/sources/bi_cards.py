"""Fetching saved BI queries ("cards") as a Spark data source.

Each card is one input partition, so cards are fetched by parallel tasks,
and each fetch becomes one ``card_response``-shaped row: the card id, the
HTTP status (null when no answer came), the body text and the fetch time.
Bodies are landed as they are; decoding them is the job of the catalog
operators. The caller supplies ready request headers (for example an API
key header); login flows are not part of the source.

Options: ``url`` (base URL of the BI tool), ``cards`` (comma-separated card
ids), ``headers`` (JSON object), ``timeout`` (seconds, default 30),
``fetch_id_base`` (number added to each fetch's position, default 0).
``file://`` URLs read a folder laid out like the API, which keeps tests
offline.

When the cards aren't known beforehand, a function from a table of requests
(endpoint, card_id) to one of responses asks for the card list first and then
for what it lists: ``over_api`` for the BI tool itself, ``from_saved`` to answer
from responses that were landed before.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sitelens import schemas
from sitelens.operators.catalog import CARD_LIST as CATALOG
from sitelens.operators.catalog import latest_catalog_fetch

SOURCE_NAME = "bi_cards"
ENDPOINT = "card_query_json"


class CardPartition(InputPartition):
    def __init__(self, position: int, card_id: int):
        super().__init__(position)
        self.position = position
        self.card_id = card_id


def card_url(base: str, card_id: int) -> str:
    return f"{base.rstrip('/')}/api/card/{card_id}/query/json"


def fetch(url: str, headers: dict, timeout: float, post: bool = True) -> tuple:
    """POST (or GET) for http(s), plain read for file URLs; (status or None, body or None)."""
    post = post and not url.startswith("file:")
    req = urllib.request.Request(url, data=b"" if post else None, headers=headers, method="POST" if post else "GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


REQUEST = "endpoint string, card_id bigint"
Sender = Callable[[DataFrame], DataFrame]


def list_url(base: str) -> str:
    """Where the card list is; in a folder it needs a name of its own, as ``card`` holds the cards."""
    return f"{base.rstrip('/')}/api/card" + ("/list" if base.startswith("file:") else "")


def over_api(url: str, headers: dict | None = None, timeout: float = 30.0, partitions: int = 8) -> Sender:
    """Send requests to the BI tool at ``url`` from ``partitions`` tasks."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for fetch_id, endpoint, card in zip(batch["fetch_id"], batch["endpoint"], batch["card_id"]):
                card = None if pd.isna(card) else int(card)
                listing = endpoint == CATALOG
                status, body = fetch(list_url(url) if listing else card_url(url, card), headers or {}, timeout, post=not listing)
                rows.append((fetch_id, card, endpoint, status, body, pd.Timestamp.now(tz="UTC").tz_localize(None)))
            yield pd.DataFrame(rows, columns=schemas.CARD_RESPONSE.names).astype({"card_id": "Int64", "http_status": "Int32"})

    def send(requests: DataFrame) -> DataFrame:
        numbered = requests.select(F.xxhash64("endpoint", "card_id", F.lit(time.time_ns())).alias("fetch_id"), "endpoint", "card_id")
        return numbered.repartition(partitions, "card_id").mapInPandas(ask, schemas.CARD_RESPONSE)
    return send


def from_saved(responses: DataFrame) -> Sender:
    """Answer with the newest saved response of a card, even a failed one, and with the newest usable card list."""
    def send(requests: DataFrame) -> DataFrame:
        lists = responses.join(latest_catalog_fetch(responses), "fetch_id", "left_semi")
        known = responses.where(F.col("endpoint") != CATALOG).unionByName(lists)
        newest = known.groupBy("endpoint", "card_id").agg(F.max(F.struct("fetched_at", "fetch_id", "http_status", "body")).alias("r"))
        asked = requests.toDF("asked", "asked_card")
        return asked.join(newest, (F.col("asked") == F.col("endpoint")) & F.col("asked_card").eqNullSafe(F.col("card_id"))).select(
            "r.fetch_id", "card_id", "endpoint", "r.http_status", "r.body", "r.fetched_at")
    return send


class CardReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.cards = [int(c) for c in options.get("cards", "").split(",") if c.strip()]
        self.headers = json.loads(options.get("headers", "{}"))
        self.timeout = float(options.get("timeout", "30"))
        self.base = int(options.get("fetch_id_base", "0"))

    def partitions(self):
        return [CardPartition(i, c) for i, c in enumerate(self.cards)]

    def read(self, partition: CardPartition):
        status, body = fetch(card_url(self.url, partition.card_id), self.headers, self.timeout)
        fetched = dt.datetime.now(dt.timezone.utc)
        yield (self.base + partition.position, partition.card_id, ENDPOINT, status, body, fetched)


class CardSource(DataSource):
    """``spark.read.format("bi_cards")``: one row per fetched card."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return schemas.CARD_RESPONSE

    def reader(self, schema):
        return CardReader(self.options)


def fetch_cards(spark: SparkSession, url: str, cards: list[int], headers: dict | None = None,
                timeout: float = 30.0, fetch_id_base: int = 0) -> DataFrame:
    """Fetch ``cards`` in parallel; returns rows shaped like the landed card table."""
    spark.dataSource.register(CardSource)
    return (spark.read.format(SOURCE_NAME)
            .option("url", url).option("cards", ",".join(str(c) for c in cards))
            .option("headers", json.dumps(headers or {})).option("timeout", str(timeout))
            .option("fetch_id_base", str(fetch_id_base))
            .load())


def land_cards(spark: SparkSession, url: str, cards: list[int], out_path: str, **kw) -> DataFrame:
    """Fetch once and write the fetches; later steps read the written copy, never the API.

    Fetch ids start at the current time in microseconds, so a later landing never repeats them.
    """
    kw.setdefault("fetch_id_base", time.time_ns() // 1000)
    fetch_cards(spark, url, cards, **kw).write.mode("append").parquet(out_path)
    return spark.read.schema(schemas.CARD_RESPONSE).parquet(out_path)
