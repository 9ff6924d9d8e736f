"""The BI card source over a file-backed API folder (made-up bodies, no network)."""

import os
import tempfile

from pyspark.sql import functions as F

from sitelens.operators import catalog
from sitelens.sources.bi_cards import land_cards


def _api_folder(bodies):
    root = tempfile.mkdtemp(prefix="bi-api-")
    for card, body in bodies.items():
        folder = os.path.join(root, "api", "card", str(card), "query")
        os.makedirs(folder)
        with open(os.path.join(folder, "json"), "w", encoding="utf-8") as f:
            f.write(body)
    return root


def test_cards_are_fetched_in_parallel_and_decoded(spark):
    # Made-up card bodies: a record list, a rows-and-columns object, and an empty list.
    api = _api_folder({
        11: '[{"id": 1, "name": "Clínica A", "lat": 36.0}, {"id": 2, "name": null}]',
        12: '{"data": {"cols": [{"display_name": "ID"}], "rows": [[7], [8]]}}',
        13: "[]",
    })
    out = os.path.join(tempfile.mkdtemp(prefix="bi-landing-"), "cards")
    landed = land_cards(spark, f"file://{api}", [11, 12, 13, 14], out)
    rows = {r.card_id: r for r in landed.collect()}
    assert set(rows) == {11, 12, 13, 14}
    assert rows[14].http_status is None and rows[14].body is None
    assert rows[11].http_status == 200
    records = catalog.decode_records(landed)
    assert records.where((F.col("key") == "lat")).first().value == "36.0"
    assert records.where(F.col("key") == "name").where(F.col("value").isNull()).count() == 1
    rc = catalog.decode_rows_cols(landed).first()
    assert rc.columns == ["ID"] and rc.rows == [["7"], ["8"]]
    latest = {r.card_id: r for r in catalog.card_fetch_latest(landed).collect()}
    assert latest[14].failures == 1 and latest[14].usable_fetch_id is None


def test_records_become_a_wide_table(spark):
    # Made-up decoded fields of two records with different keys.
    fields = spark.createDataFrame(
        [(1, 0, "id", "7"), (1, 0, "name", "A"), (1, 1, "id", "8"), (1, 1, "city", None)],
        "fetch_id long, pos int, key string, value string")
    wide = catalog.records_to_table(fields).orderBy("pos").collect()
    assert [(r.id, r.name, r.city) for r in wide] == [("7", "A", None), ("8", None, None)]
    fixed = catalog.records_to_table(fields, ["id", "zip"])
    assert fixed.columns == ["fetch_id", "pos", "id", "zip"]


def test_snapshot_from_cards_needs_the_facility_card(spark):
    import pytest

    from sitelens.plans.ingest_jobs import land_from_cards

    api = _api_folder({22: "[]"})
    out = os.path.join(tempfile.mkdtemp(prefix="cards-ingest-"), "run")
    with pytest.raises(RuntimeError):
        land_from_cards(spark, f"file://{api}", {"facilities": 21, "shifts": 22}, out)
    assert not os.path.exists(os.path.join(out, "raw_facilities"))


def test_card_landing_report_flags_failed_cards(spark):
    from sitelens.plans.ingest_jobs import card_landing_report

    # Made-up API folder with one good card; card 32 has no answer.
    api = _api_folder({31: '[{"id": 1}]'})
    out = os.path.join(tempfile.mkdtemp(prefix="bi-landing-"), "cards")
    landed = land_cards(spark, f"file://{api}", [31, 32], out)
    report = {r.dataset: r for r in card_landing_report(landed, {"facilities": 31, "offers": 32}).collect()}
    assert report["facilities"].landed and report["facilities"].fetches == 1
    assert not report["offers"].landed and report["offers"].failures == 1
