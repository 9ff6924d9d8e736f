"""Landing, comparing and following the BI tool's snapshots, against plain Python and on made-up fetches."""

import datetime as dt
import json
import os

import pytest

from sitelens import schemas
from sitelens.operators import snapshots
from sitelens.plans import snapshot_jobs
from sitelens.session import stable_folder
from sitelens.sources import versions
from tests import plain_snapshots as plain


def plain_rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


@pytest.fixture(params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def test_landing_report(spark, root):
    cards, usable = plain.table(root, "dataset_card"), plain.usable_fetches(plain.table(root, "dataset_response"))
    fetched = [r["card_id"] for r in plain.table(root, "dataset_response")]
    expected = set()
    for c in cards:
        own = usable.get(c["card_id"], [])
        n = fetched.count(c["card_id"])
        expected.add((c["card_id"], c["dataset"], n, n - len(own), own[-1][1] if own else None, len(own[-1][2]) if own else None))
    assert plain_rows(snapshot_jobs.land_from_cards_report(spark, root)) == expected
    version = versions.current(spark, stable_folder(spark, "card_landing", root))
    shifts = spark.read.schema(schemas.SHIFT_FEED).parquet(f"{version}/shifts").collect()
    assert sorted((r.id, r.facility_id, r.capacity, r.external_visible) for r in shifts if r.capacity and r.facility_id and r.external_visible is not None) == sorted(
        (r["id"], r["facility_id"], r["capacity"], r["external_visible"]) for c in cards if c["dataset"] == "shifts"
        for r in (usable.get(c["card_id"]) or [(0, 0, [])])[-1][2]
        if r.get("capacity") and r.get("facility_id") and r.get("external_visible") is not None)


def test_changes_between_snapshots(spark, root):
    expected = plain.changes(plain.table(root, "dataset_card"), plain.table(root, "dataset_response"))
    assert expected and plain_rows(snapshot_jobs.snapshot_changes(spark, root)) == expected


def test_status_history(spark, root):
    expected = plain.histories(plain.table(root, "dataset_card"), plain.table(root, "dataset_response"))
    assert expected and plain_rows(snapshot_jobs.activity_status_history(spark, root)) == expected


def fetches(spark, *bodies):
    """Made-up fetches of card 1, a day apart; a body that isn't text is written as JSON, None fails."""
    rows = [(i, 1, 500 if b is None else 200, b if isinstance(b, str) else json.dumps(b), dt.datetime(2025, 1, 1 + i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.DATASET_RESPONSE)


def cards(spark, dataset="shifts"):
    return spark.createDataFrame([(1, dataset)], schemas.DATASET_CARD)


def test_body_form_and_number_text_are_no_changes(spark):
    old = '[{"id": 1, "Salary Min": 1.0, "note": null, "kept": "1"}, {"id": 2, "big": 12345678901234567}, "x", {"id": null}, {"id": 3, "a": "old"}, {"id": 3, "a": 1}]'
    new = {"data": {"cols": [{"display_name": n} for n in ("big", "kept", "ID", "salary_min", "A")],
                    "rows": [[12345678901234568, None, 2, None, None], [None, "1", 1, 1, None], [None, None, 3, None, "1"], [1, 1, None, 1, 1]]}}
    found = snapshots.snapshot_changes(cards(spark), fetches(spark, old, None, new))
    assert plain_rows(found) == {(1, "2", "shifts", "changed", ("big",)), (1, "3", "shifts", "changed", ("a",))}
    assert plain_rows(snapshots.snapshot_changes(cards(spark), fetches(spark, [{"id": 5}], []))) == {(1, "5", "shifts", "removed", ())}
    assert plain_rows(snapshots.snapshot_changes(cards(spark), fetches(spark, None))) == set()


def test_failed_fetches_do_not_end_a_status(spark):
    found = snapshots.status_history(cards(spark), fetches(
        spark, [{"id": 1, "status": "A"}], None, [{"id": 1, "status": "A"}], [], [{"id": 1}], [{"id": 1, "status": "B"}]))
    day = lambda n: dt.datetime(2025, 1, 1 + n)
    assert plain_rows(found) == {(1, "1", 0, "shifts", "A", day(0), day(3), "gone"), (1, "1", 4, "shifts", None, day(4), day(5), "changed"),
                                 (1, "1", 5, "shifts", "B", day(5), None, None)}


def write(spark, folder, name, df):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_landing_is_replaced_as_a_whole_or_not_at_all(spark, tmp_path):
    root = str(tmp_path)
    write(spark, root, "dataset_card", spark.createDataFrame([(1, "facilities"), (2, "offers")], schemas.DATASET_CARD))
    offers = spark.createDataFrame([(9, 2, 200, '[{"id": 7}]', dt.datetime(2025, 1, 1))], schemas.DATASET_RESPONSE)
    write(spark, root, "dataset_response", fetches(spark, [{"id": 5, "Total Review": 3.0, "name": 8}]).unionByName(offers))
    snapshot_jobs.land_from_cards_report(spark, root)
    first = versions.current(spark, stable_folder(spark, "card_landing", root))
    site = spark.read.schema(schemas.FACILITY_RAW).parquet(f"{first}/facilities").first()
    assert (site.id, site.total_review, site.name, site.address) == (5, 3, "8", None)
    write(spark, root, "dataset_response", fetches(spark, []).unionByName(offers))
    for _ in range(2):
        with pytest.raises(ValueError, match="no site record"):
            snapshot_jobs.land_from_cards_report(spark, root)
    assert versions.current(spark, stable_folder(spark, "card_landing", root)) == first
    write(spark, root, "dataset_response", fetches(spark, [], [{"id": 6}]))
    snapshot_jobs.land_from_cards_report(spark, root)
    second = versions.current(spark, stable_folder(spark, "card_landing", root))
    assert second != first and spark.read.schema(schemas.OFFER_FEED).parquet(f"{second}/offers").count() == 0


def test_many_cards_land_in_few_files(spark, tmp_path):
    """Made-up sites from 40 cards: files, which take longer than small rows do, don't grow with the cards."""
    many = 40
    cards = spark.createDataFrame([(i, "facilities") for i in range(many)], schemas.DATASET_CARD)
    responses = spark.createDataFrame([(i, i, 200, json.dumps([{"id": i}]), dt.datetime(2025, 1, 1)) for i in range(many)], schemas.DATASET_RESPONSE)
    landed = snapshot_jobs.land_records(spark, str(tmp_path), cards, responses)["facilities"]
    assert sorted((r.card_id, r.id) for r in landed.collect()) == [(i, i) for i in range(many)]
    assert len(landed.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
