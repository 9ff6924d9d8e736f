"""Live batch geocoding on executors.

Answers are kept in one table that all runs share and only ever append to.
What is already answered there is never asked again, so a stopped run costs at
most the chunk of requests it was in, and a longer worklist asks only for what
is new. Each provider is asked only for the queries earlier providers missed,
and only saved answers are parsed.

How requests reach a provider is a function from a table of requests to a table
of responses. ``over_http`` spreads distinct queries over ``partitions`` tasks
that pause between requests, so the overall rate is ``partitions /
pause_seconds`` a second, which is how a provider quota is honoured; its client
``(url, params, headers, timeout) -> (http_status, body)`` is a parameter too.
``from_saved`` answers from saved responses instead, to plan or test a run.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import geocode as G
from sitelens.session import written
from sitelens.sources.versions import exists

Transport = Callable[[str, dict, dict, float], tuple]

RESPONSE_SCHEMA = ("request_id BIGINT, provider STRING, query STRING, http_status INT, "
                   "body STRING, requested_at TIMESTAMP")


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple:
    """GET ``url`` with ``params``; returns (status or None on no answer, body)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    req = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


@dataclass(frozen=True)
class Provider:
    """A geocoding service: its name, endpoint and request parameters."""
    name: str
    url: str
    params: dict = field(default_factory=dict)
    query_param: str = "address"
    headers: dict = field(default_factory=dict)
    timeout: float = 10.0


def google(api_key: str, region: str = "es") -> Provider:
    return Provider(G.GOOGLE, "https://maps.googleapis.com/maps/api/geocode/json",
                    {"key": api_key, "region": region}, "address")


def nominatim(user_agent: str, country_codes: str = "es") -> Provider:
    return Provider(G.NOMINATIM, "https://nominatim.openstreetmap.org/search",
                    {"format": "json", "limit": "1", "countrycodes": country_codes}, "q",
                    {"User-Agent": user_agent})


def _fetcher(provider: Provider, transport: Transport, pause_seconds: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rid, query in zip(batch["request_id"], batch["query"]):
                params = {**provider.params, provider.query_param: query}
                try:
                    status, body = transport(provider.url, params, dict(provider.headers),
                                             provider.timeout)
                except Exception as err:  # one failed request must not stop the run
                    status, body = None, json.dumps({"error": repr(err)})
                out.append((int(rid), provider.name, query, status, body,
                            pd.Timestamp.now(tz="UTC").tz_localize(None)))
                if pause_seconds:
                    time.sleep(pause_seconds)
            frame = pd.DataFrame(out, columns=["request_id", "provider", "query", "http_status",
                                               "body", "requested_at"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame
    return fetch


Sender = Callable[[DataFrame, Provider], DataFrame]


def over_http(transport: Transport = http_transport, partitions: int = 8, pause_seconds: float = 0.1) -> Sender:
    """Send requests (request_id, query) from ``partitions`` tasks, each pausing after every request."""
    def send(requests: DataFrame, provider: Provider) -> DataFrame:
        return requests.repartition(partitions, "query").mapInPandas(
            _fetcher(provider, transport, pause_seconds), RESPONSE_SCHEMA)
    return send


def from_saved(responses: DataFrame) -> Sender:
    """Answer requests from saved responses: a provider's newest hit for the query, else its newest answer, else none."""
    def send(requests: DataFrame, provider: Provider) -> DataFrame:
        own = responses.where(F.col("provider") == provider.name)
        hits = G.parsed_responses(own).where("hit").select("request_id", F.lit(True).alias("hit"))
        best = F.max(F.struct(F.coalesce("hit", F.lit(False)), "requested_at", "request_id", "http_status", "body")).alias("a")
        answers = own.join(hits, "request_id", "left").groupBy("query").agg(best)
        return requests.join(answers, "query", "left").select(
            requests["request_id"], F.lit(provider.name).alias("provider"), "query", "a.http_status", "a.body",
            F.current_timestamp().alias("requested_at"))
    return send


def saved_answers(spark: SparkSession, store: str) -> DataFrame:
    """Every response ever saved in ``store``; none before the first run."""
    if not exists(spark, store):
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(store)


def ask(queries: DataFrame, provider: Provider, send: Sender, store: str, chunks: int = 16) -> DataFrame:
    """Ask ``provider`` each distinct query that ``store`` has no answer of its for; return all its saved responses.

    Requests go out in ``chunks`` hash buckets, and each bucket's answers are
    saved before the next is sent. A lost executor repeats only its own task's
    calls. A request that failed is saved too, and asked again by the next run.
    """
    spark = queries.sparkSession

    def own() -> DataFrame:
        return saved_answers(spark, store).where(F.col("provider") == provider.name)

    owed = written(
        queries.select("query").distinct().join(G.answered_queries(own()), "query", "left_anti")
        .select(F.xxhash64("query", F.lit(provider.name), F.lit(time.time_ns())).alias("request_id"), "query",
                F.pmod(F.xxhash64("query"), F.lit(chunks)).alias("bucket")), "geocode_queries")
    for row in owed.select("bucket").distinct().orderBy("bucket").collect():  # at most ``chunks`` rows
        send(owed.where(F.col("bucket") == row["bucket"]).drop("bucket"), provider).write.mode("append").parquet(store)
    return own()


def geocode_batch(worklist: DataFrame, gazetteer: DataFrame, providers: list[Provider], send: Sender,
                  store: str, country: str = "Spain", chunks: int = 16,
                  prior: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Geocode the worklist live: providers in order, then the city lookups.

    ``store`` is the folder of saved answers that all runs share. ``prior`` holds
    responses saved elsewhere: queries they answered aren't asked again (the owed
    queries are those of ``geocode.geocode_resume``), and the cascade reads both.
    Returns (corrections, rejects) read from one written table of outcomes,
    shaped as ``geocode.geocode_cascade``.
    """
    pending = G.with_query(worklist, country).select("query").distinct()
    saved = prior
    if prior is not None:
        pending = pending.join(G.answered_queries(prior), "query", "left_anti")
    for provider in providers:
        got = ask(pending, provider, send, store, chunks)
        saved = got if saved is None else saved.unionByName(got)
        hits = G.latest_hits(G.parsed_responses(got)).select("query")
        pending = pending.join(hits, "query", "left_anti")
    names = tuple(p.name for p in providers)
    return G.geocode_cascade(worklist, saved, gazetteer, providers=names, country=country)


def request_report(worklist: DataFrame, store: str, country: str = "Spain") -> DataFrame:
    """Per provider and query asked: the worklist sites that share it, and whether the provider hits it."""
    saved = saved_answers(worklist.sparkSession, store)
    sites = G.with_query(worklist, country).groupBy("query").agg(F.count(F.lit(1)).alias("sites"))
    asked = G.parsed_responses(saved).groupBy("provider", "query").agg(F.max("hit").alias("hit"))
    return asked.join(sites, "query").select("provider", "query", "sites", "hit")
