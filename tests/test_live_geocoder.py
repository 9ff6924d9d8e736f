"""Live batch geocoding with a deterministic fake transport: no network, no servers."""

import collections
import json
import os
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from sitelens.operators import live_geocoder, quality
from sitelens.plans import geocode_jobs
from sitelens.sources.tables import TableSet


def fake_transport(url, params, headers, timeout):
    """A made-up provider answer that depends only on the query text."""
    query = params.get("address") or params.get("q")
    h = zlib.crc32(query.encode("utf-8"))
    lat, lon = 36 + (h % 800) / 100, -9 + (h // 800 % 1300) / 100
    if "googleapis" in url:
        if h % 3 == 0:
            return 200, json.dumps({"status": "ZERO_RESULTS", "results": []})
        return 200, json.dumps({"status": "OK", "results": [
            {"formatted_address": f"G {query}", "geometry": {"location": {"lat": lat, "lng": lon}}}]})
    if h % 2 == 0:
        return 200, "[]"
    if h % 7 == 1:
        raise TimeoutError("made-up timeout")
    return 200, json.dumps([{"lat": str(lat), "lon": str(lon), "display_name": f"N {query}"}])


def sender(transport):
    return live_geocoder.over_http(transport, partitions=4, pause_seconds=0.0)


def _expected_google_hit(query):
    return zlib.crc32(query.encode("utf-8")) % 3 != 0


def test_batch_asks_each_query_once_per_provider_and_cascades(spark, sf01):
    t = TableSet(spark, sf01)
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    providers = [live_geocoder.google("made-up-key"), live_geocoder.nominatim("sitelens-tests")]
    out = tempfile.mkdtemp(prefix="geocode-batch-")
    hits, rejects = live_geocoder.geocode_batch(worklist, t.city_gazetteer, providers, sender(fake_transport),
                                                out)
    saved = live_geocoder.saved_answers(spark, out)
    google, nominatim = saved.where("provider = 'google'"), saved.where("provider = 'nominatim'")
    queries = {r.query for r in live_geocoder.G.with_query(worklist).select("query").distinct().collect()}
    g_rows = [r.query for r in google.collect()]
    assert sorted(g_rows) == sorted(queries)
    n_rows = [r.query for r in nominatim.collect()]
    assert len(n_rows) == len(set(n_rows))
    assert set(n_rows) == {q for q in queries if not _expected_google_hit(q)}
    assert nominatim.where(F.col("http_status").isNull()).count() > 0
    tiers = {r.site_id: r.tier for r in hits.collect()}
    sites = {r.id: r.query for r in live_geocoder.G.with_query(worklist).collect()}
    for site, query in sites.items():
        if _expected_google_hit(query):
            assert tiers.get(site) == "google"
        else:
            assert tiers.get(site) != "google"
    reject_ids = {r.id for r in rejects.collect()}
    assert reject_ids.isdisjoint(tiers)
    assert reject_ids | set(tiers) == set(sites)


def test_batch_without_providers_runs_local_tiers(spark, sf01):
    t = TableSet(spark, sf01)
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    hits, rejects = live_geocoder.geocode_batch(worklist, t.city_gazetteer, [], sender(fake_transport),
                                                tempfile.mkdtemp(prefix="geocode-local-"))
    tiers = {r.tier for r in hits.select("tier").distinct().collect()}
    assert tiers <= {"city_exact", "city_partial"} and "city_exact" in tiers
    assert hits.count() + rejects.count() == worklist.count()


def test_a_stopped_run_asks_only_what_is_unanswered(spark, tmp_path):
    """Each query is asked once over three runs: one that stops, one with another site, and one that has nothing to ask."""
    store, asked = str(tmp_path / "answers"), str(tmp_path / "asked")
    os.mkdir(asked)

    def counting(url, params, headers, timeout):
        with open(os.path.join(asked, f"{zlib.crc32(params['address'].encode())}"), "a") as log:
            log.write("x")
        return 200, '{"status": "ZERO_RESULTS", "results": []}'

    def stopping(requests, provider):
        if len(os.listdir(asked)) >= 20:
            raise KeyboardInterrupt
        return sender(counting)(requests, provider)

    provider = live_geocoder.google("made-up-key")
    queries = spark.range(60).select(F.concat(F.lit("street "), "id").alias("query"))
    with pytest.raises(KeyboardInterrupt):
        live_geocoder.ask(queries, provider, stopping, store, chunks=8)
    answered = live_geocoder.saved_answers(spark, store).count()
    assert 20 <= answered < 60
    more = queries.unionByName(spark.createDataFrame([("a new site",)], "query string"))
    for _ in range(2):
        assert live_geocoder.ask(more, provider, sender(counting), store, chunks=8).count() == 61
    assert {open(os.path.join(asked, f)).read() for f in os.listdir(asked)} == {"x"} and len(os.listdir(asked)) == 61


def test_failed_requests_are_asked_again(spark, tmp_path):
    store, provider = str(tmp_path / "answers"), live_geocoder.google("made-up-key")
    queries = spark.createDataFrame([("a street",)], "query string")
    live_geocoder.ask(queries, provider, sender(lambda *_: (429, "slow down")), store)
    assert [r.http_status for r in live_geocoder.ask(queries, provider, sender(fake_transport), store).orderBy("requested_at").collect()] == [429, 200]


def test_resume_sees_the_answers_of_a_live_run(spark, sf001):
    owed = {r.query for r in geocode_jobs.geocode_resume(spark, sf001).collect()}
    first = min(owed)
    live_geocoder.ask(spark.createDataFrame([(first,)], "query string"), live_geocoder.google("made-up-key"),
                      sender(lambda *_: (200, '{"status": "ZERO_RESULTS", "results": []}')), geocode_jobs.answer_store(spark, f"{sf001}/."))
    assert {r.query for r in geocode_jobs.geocode_resume(spark, f"{sf001}/.").collect()} == owed - {first}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_of_a_first_run(spark, data_dir, folder):
    t = TableSet(spark, os.path.join(data_dir, folder))
    sites = collections.Counter(r.query for r in live_geocoder.G.with_query(
        quality.geocode_worklist(t.facility_raw, t.coord_override)).collect())
    hits = {(r.provider, r.query) for r in live_geocoder.G.parsed_responses(t.geocode_response).where("hit").collect()}
    expected = {("google", q, n, ("google", q) in hits) for q, n in sites.items()}
    expected |= {("nominatim", q, n, ("nominatim", q) in hits) for _, q, n, hit in expected if not hit}
    found = geocode_jobs.geocode_batch_requests(spark, os.path.join(data_dir, folder)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_paged_shift_lists_concatenate_to_the_whole_list(spark, odd):
    from sitelens.operators import activity

    shifts = spark.read.parquet(os.path.join(odd, "shift_feed.parquet"))
    whole = {r.key: r.shifts for r in activity.nest_shifts(shifts).collect()}
    pages = {}
    for r in activity.nest_shifts(shifts, page_width=5000).orderBy("key", "page").collect():
        pages.setdefault(r.key, []).extend(r.shifts)
    assert pages == whole


def test_prior_answers_are_not_asked_again(spark, sf01):
    t = TableSet(spark, sf01)
    worklist = quality.geocode_worklist(t.facility_raw, t.coord_override)
    prior = t.geocode_response
    out = tempfile.mkdtemp(prefix="geocode-prior-")
    hits, _ = live_geocoder.geocode_batch(worklist, t.city_gazetteer, [live_geocoder.google("made-up-key")],
                                          sender(fake_transport), out, prior=prior)
    asked = {r.query for r in live_geocoder.saved_answers(spark, out).collect()}
    answered = {r.query for r in live_geocoder.G.answered_queries(prior).collect()}
    assert asked and asked.isdisjoint(answered)
    assert hits.count() > 0
