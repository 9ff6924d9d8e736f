"""Streams stopped part-way and resumed end equal to the batch answer over the whole table."""

import os
import tempfile

from pyspark.sql import functions as F

from sitelens.operators import activity, geocode
from sitelens.streaming import jobs
from tests.oracle import norm


def _land_in_pieces(spark, source, name, pieces):
    """Write ``source`` as ``pieces`` Parquet files in shuffled row order; returns their paths."""
    staging = tempfile.mkdtemp(prefix="landing-src-")
    shuffled = source.withColumn("_piece", (F.abs(F.xxhash64(*source.columns)) % pieces))
    paths = []
    for i in range(pieces):
        path = os.path.join(staging, f"piece{i}")
        shuffled.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        paths.append((os.path.join(path, part), f"{name}_{i:03d}.parquet"))
    return paths


def _move_in(paths, landing, upto):
    for src, dst in paths[:upto]:
        target = os.path.join(landing, dst)
        if not os.path.exists(target):
            with open(src, "rb") as f, open(target, "wb") as g:
                g.write(f.read())


def _rows(df, cols):
    return sorted((norm(tuple(r)) for r in df.select(*cols).collect()), key=repr)


def _resume_case(spark, root, name, run, batch_answer, cols):
    source = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    paths = _land_in_pieces(spark, source, name, 4)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    _move_in(paths, landing, 2)
    first = run(spark, landing, out)
    assert first.count() > 0
    _move_in(paths, landing, 4)
    resumed = run(spark, landing, out)
    again = run(spark, landing, out)
    want = _rows(batch_answer, cols)
    assert _rows(resumed, cols) == want
    assert _rows(again, cols) == want


def test_shift_stream_resumes_to_batch_counts(spark, odd):
    def run(s, landing, out):
        return jobs.shift_activity_stream(s, landing, out, files_per_batch=1)

    shifts = spark.read.parquet(os.path.join(odd, "shift_feed.parquet"))
    batch = activity.shift_counts(activity.open_shift_filter(shifts))
    _resume_case(spark, odd, "shift_feed", run, batch, ["key", "total", "enf", "tcae"])


def test_geocode_stream_resumes_to_latest_hits(spark, odd):
    def run(s, landing, out):
        return jobs.geocode_response_stream(s, landing, out, files_per_batch=1)

    responses = spark.read.parquet(os.path.join(odd, "geocode_response.parquet"))
    batch = geocode.latest_hits(geocode.parsed_responses(responses))
    _resume_case(spark, odd, "geocode_response", run, batch,
                 ["query", "provider", "latitude", "longitude", "requested_at"])


def test_card_stream_resumes_and_writes_decoded_tables(spark, sf01):
    from sitelens.operators import catalog

    def run(s, landing, out):
        run.out = out
        return jobs.card_response_stream(s, landing, out, files_per_batch=1)

    fetches = spark.read.parquet(os.path.join(sf01, "card_response.parquet"))
    latest = catalog.card_fetch_latest(fetches).where(F.col("usable_fetch_id").isNotNull())
    batch = fetches.join(latest.select(F.col("usable_fetch_id").alias("fetch_id")), "fetch_id").select(
        "card_id", "fetch_id", "fetched_at")
    _resume_case(spark, sf01, "card_response", run, batch, ["card_id", "fetch_id", "fetched_at"])
    decoded = jobs.latest_decoded_tables(spark, run.out)
    kept = {r.fetch_id for r in batch.collect()}
    assert {r.fetch_id for r in decoded.select("fetch_id").distinct().collect()} <= kept
    assert decoded.count() > 0


def test_compacted_state_equals_the_full_log(spark, odd):
    from sitelens.streaming.changelog import compact, current_state

    shifts = spark.read.parquet(os.path.join(odd, "shift_feed.parquet"))
    paths = _land_in_pieces(spark, shifts, "shift_feed", 6)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    _move_in(paths, landing, 3)
    jobs.shift_activity_stream(spark, landing, out, files_per_batch=1)
    before = _rows(current_state(spark, out, ["key"], jobs.SHIFT_STATE), ["key", "total", "enf", "tcae"])
    assert compact(spark, out, ["key"], jobs.SHIFT_STATE, every=1)
    assert _rows(current_state(spark, out, ["key"], jobs.SHIFT_STATE), ["key", "total", "enf", "tcae"]) == before
    _move_in(paths, landing, 6)
    resumed = jobs.shift_activity_stream(spark, landing, out, files_per_batch=1)
    batch = activity.shift_counts(activity.open_shift_filter(shifts))
    assert _rows(resumed, ["key", "total", "enf", "tcae"]) == _rows(batch, ["key", "total", "enf", "tcae"])
