"""The chain from card fetches to the map, listed cards, site counts from snapshots, and the nearest open sites."""

import datetime as dt
import json
import math
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.operators import activity, corrections, markers
from sitelens.plans import  snapshot_jobs
from sitelens.session import stable_folder
from sitelens.sources import bi_cards, versions
from sitelens.streaming import jobs
from tests import plain_snapshots as plain


@pytest.fixture(params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def landed(root, dataset):
    """The records of the latest usable fetches of a dataset's cards, with the fetch's order."""
    usable = plain.usable_fetches(plain.table(root, "dataset_response"))
    return [(fetch[:2] + (i,), r) for c in plain.table(root, "dataset_card") if c["dataset"] == dataset
            for fetch in usable.get(c["card_id"], [])[-1:] for i, r in enumerate(fetch[2])]


def landed_tables(spark, root, folder):
    """A folder whose sites, shifts and offers are those records."""
    sites = {r["id"]: r for _, r in sorted(landed(root, "facilities"), key=lambda x: x[0]) if r.get("id") is not None}
    for name, rows, schema in (("facility_raw", list(sites.values()), schemas.FACILITY_RAW),
                               ("shift_feed", [r for _, r in landed(root, "shifts")], schemas.SHIFT_FEED),
                               ("offer_feed", [r for _, r in landed(root, "offers")], schemas.OFFER_FEED)):
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    for name in ("coord_override", "geocode_response", "city_gazetteer"):
        os.symlink(os.path.join(root, f"{name}.parquet"), f"{folder}/{name}.parquet")
    return str(folder)


def test_a_stopped_refresh_goes_on_where_it_stopped(spark, sf001, tmp_path, monkeypatch):
    root = f"{sf001}/."
    folder = stable_folder(spark, "map_refresh", root)
    monkeypatch.setattr(corrections, "merge_corrections", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        snapshot_jobs.refresh_map_from_cards(spark, root)
    monkeypatch.undo()
    assert versions.current(spark, folder) is None
    version = versions.begin(spark, folder)
    done = {f: os.stat(os.path.join(version.removeprefix("file:"), f)).st_mtime_ns for f in os.listdir(version.removeprefix("file:")) if f.endswith(versions.DONE)}
    assert len(done) >= 6
    assert snapshot_jobs.refresh_map_from_cards(spark, root).count() > 0
    assert versions.current(spark, folder) == version
    assert done == {f: os.stat(os.path.join(version.removeprefix("file:"), f)).st_mtime_ns for f in done}


def test_listed_cards(spark, root):
    lists, newest = [], {}
    for f in sorted(plain.table(root, "card_response"), key=lambda f: (f["fetched_at"], f["fetch_id"])):
        if f["endpoint"] == "card_query_json":
            newest[f["card_id"]] = f
        elif f["http_status"] == 200 and f["body"]:
            try:
                body = json.loads(f["body"])
            except ValueError:
                continue
            lists += [b for b in (body, body.get("data") if isinstance(body, dict) else None) if isinstance(b, list)]
    expected = {}
    for card in reversed([c for c in lists[-1] if isinstance(c, dict) and c.get("id") is not None]):
        fetch = newest.get(card["id"])
        records = plain.records_of(fetch) if fetch else None
        body = json.loads(fetch["body"]) if records is not None else []
        names = {k for r in body if isinstance(r, dict) for k in r} if isinstance(body, list) else {c["display_name"] for c in body["data"]["cols"]}
        outcome = "failed" if records is None else "data" if records else "empty"
        expected[str(card["id"])] = (card.get("name") or "Unknown", outcome, None if records is None else len(records), sorted(names))
    assert {r["id"]: tuple(r)[1:] for r in snapshot_jobs.land_listed_cards(spark, root).collect()} == expected


def test_cards_listed_by_an_api_folder(spark, tmp_path):
    """A made-up API folder: three cards are listed, and one has no answer."""
    api = tmp_path / "api" / "card"
    for card, body in ((4, '[{"id": 1, "Name": "x"}, 7]'), (5, '{"data": {"cols": [{"display_name": "ID"}], "rows": []}}')):
        (api / str(card) / "query").mkdir(parents=True)
        (api / str(card) / "query" / "json").write_text(body)
    (api / "list").write_text('[{"id": 4, "name": "sites"}, {"id": 5}, {"id": 6, "name": "gone"}, {"id": "old-style"}]')
    found = snapshot_jobs.listed_cards_report(*snapshot_jobs.land_listed(spark, bi_cards.over_api(f"file://{tmp_path}"), f"{tmp_path}/out"))
    assert sorted(tuple(r) for r in found.collect()) == [("4", "sites", "data", 1, ["Name", "id"]), ("5", "Unknown", "empty", 0, ["ID"]),
                                                         ("6", "gone", "failed", None, []), ("old-style", "Unknown", "failed", None, [])]
    assert [r.record["name"] for r in spark.read.parquet(f"{tmp_path}/out/records").collect()] == ["x"]


def test_site_counts_follow_snapshots_in_any_order(spark, tmp_path):
    """Made-up snapshots of two cards arrive one by one, with a late, a failed and an empty one."""
    cards = spark.createDataFrame([(1, "shifts"), (2, "offers")], schemas.DATASET_CARD)
    shift = {"facility_id": "7.0", "start_time_utc": "2026-01-01T00:00:00Z", "status": "PUBLISHED", "external_visible": True, "category": "ENF"}
    offer = {"facility_id": "7", "status": "PUBLISHED"}
    steps = [((1, 200, [shift, shift], 5), {"7": (2, 2, 0, 0)}), ((2, 200, [offer], 5), {"7": (2, 2, 0, 1)}), ((1, 200, [shift], 3), {"7": (2, 2, 0, 1)}),
             ((1, 500, [shift], 8), {"7": (2, 2, 0, 1)}), ((1, 200, [], 7), {"7": (0, 0, 0, 1)}), ((2, 200, [], 9), {})]
    folder = tmp_path / "landing"
    for i, ((card, status, body, day), expected) in enumerate(steps):
        row = (i, card, status, json.dumps(body), dt.datetime(2025, 1, day))
        spark.createDataFrame([row], schemas.DATASET_RESPONSE).write.parquet(f"{folder}/dataset_response{i}.parquet")
        found = jobs.site_counts_card_stream(spark, str(folder), str(tmp_path / "state"), cards)
        assert {r.key: tuple(r)[1:] for r in found.collect()} == expected


def nearest(sites, k=3):
    """(id, rank, near id) by measuring every pair."""
    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x[1:3]) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))
    on_map = [s for s in sites if s[1] is not None and s[2] is not None and 35 <= s[1] <= 44 and -10 <= s[2] <= 5]
    return {(a[0], i + 1, b) for a in on_map if not a[3] for i, (_, b) in enumerate(sorted((round(km(a, s), 9), s[0]) for s in on_map if s[3])[:k])}


@pytest.mark.parametrize("n_open", [0, 2, 60])
def test_nearest_open_sites_in_crowds_and_corners(spark, n_open):
    rng = random.Random(n_open)
    sites = [(i, 40 + rng.gauss(0, 0.05), -3 + rng.gauss(0, 0.05), int(i < n_open)) for i in range(120)]
    sites += [(200 + i, 40.0, -3.0, i % 2) for i in range(10 if n_open else 0)] + [(300, 35.0, 5.0, 0), (301, 44.0, -10.0, 0), (302, float("nan"), 1.0, 0), (303, None, 1.0, 1)]
    df = spark.createDataFrame(sites, "id long, address_latitude double, address_longitude double, total long")
    assert {(r["id"], r["rank"], r.near_id) for r in markers.nearest_open_sites(df).collect()} == nearest(sites)


def test_nearest_open_sites_on_the_edges(spark):
    """The map's corners and edges belong to it, for open sites too."""
    sites = [(1, 44.0, 5.0, 2), (2, 35.0, 5.0, 1), (3, 44.0, -10.0, 1), (4, 35.0, -10.0, 1), (5, 43.9, 4.9, 0), (6, 35.1, 4.9, 0), (7, 40.0, -9.0, 0)]
    df = spark.createDataFrame(sites, "id long, address_latitude double, address_longitude double, total long")
    assert {(r["id"], r["rank"], r.near_id) for r in markers.nearest_open_sites(df).collect()} == nearest(sites)


def test_nearest_open_sites_of_a_crowded_city(spark):
    """With many sites in one city, each is measured against few others."""
    side, step = 120, 0.0005
    at = [F.lit(40.0) + F.floor(F.col("n") / side) * step, F.lit(-3.0) + F.col("n") % side * step]
    sites = spark.range(side * side).withColumnRenamed("id", "n")
    df = sites.select(F.col("n").alias("id"), at[0].alias("address_latitude"), at[1].alias("address_longitude"), F.lit(1).alias("total")).unionByName(
        sites.select(-F.col("n") - 1, at[0] + step / 10, at[1], F.lit(0)).toDF("id", "address_latitude", "address_longitude", "total"))
    began = time.monotonic()
    found = markers.nearest_open_sites(df).where("rank = 1").agg(F.count("*"), F.count_if(F.col("near_id") == -F.col("id") - 1)).first()
    assert time.monotonic() - began < 60
    assert tuple(found) == (side * side, side * side)
