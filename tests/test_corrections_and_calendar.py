"""Jobs on corrections, the catalog, exports and the staffing calendar, against plain Python over the landed tables."""

import collections
import datetime as dt
import json
import math
import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.functions.text import fold_accents
from sitelens.operators import activity, catalog, geocode, quality
from sitelens.plans import catalog_jobs, geocode_jobs, ingest_jobs, marker_jobs, quality_jobs
from sitelens.session import stable_folder
from sitelens.sources.tables import TableSet
from tests import plain_snapshots as plain


@pytest.fixture(params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def repaired(text):
    """The garbled-text repair with Python's own codecs."""
    for codec in ("latin-1", "cp1252") if any(c in text for c in "ÃâÂÑñ") else ():
        try:
            return text.encode(codec).decode("utf-8")
        except UnicodeError:
            pass
    return text


def meant(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", repaired(name).lower()) if unicodedata.category(c)[0] != "M")
    return re.sub(r"[ \t\r\n]+", " ", bare).strip(" ")


def test_unmatched_corrections(spark, root):
    sites = [s for s in plain.table(root, "facility_raw") if s["name"] is not None]
    lowered = {s["name"].lower() for s in sites}
    expected = [(o["sheet_row"], s["id"], o["Nombre_Original"], s["name"]) for o in plain.table(root, "coord_override")
                if o["Nombre_Original"] is not None and o["Nombre_Original"].lower() not in lowered
                for s in sites if meant(s["name"]) == meant(o["Nombre_Original"]) != ""]
    assert expected and rows(quality_jobs.unmatched_corrections(spark, root)) == sorted(expected, key=repr)


def test_accents_go_whether_composed_or_not(spark):
    texts = ["España", unicodedata.normalize("NFD", "España"), "Ålesund ẹ́ łódź", "½ ﬁ 한", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(fold_accents("t")).collect()
    assert [r[0] for r in found] == ["Espana", "Espana", "Alesund e łodz", "½ ﬁ 한", ""]


def test_garbled_and_spaced_names_find_their_site(spark):
    # Made-up names.
    sheet = spark.createDataFrame([(1, "clinica  peña"), (2, "ClÃ\xadnica PeÃ±a"), (3, "CLÍNICA PEÑA"), (4, "Ñ́"), (5, None)],
                                  "sheet_row long, Nombre_Original string")
    sites = spark.createDataFrame([(7, "Clínica Peña"), (8, None), (9, "")], "id long, name string")
    assert [r[:2] for r in rows(quality.unmatched_corrections(sheet, sites))] == [(1, 7), (2, 7)]


def test_distance_is_defined_everywhere(spark):
    points = [(40.0, -3.0, 40.0, -3.0), (0.0, 0.0, 0.0, 180.0), (40.0, -3.0, -40.0, 177.0), (90.0, 0.0, -90.0, 5.0), (40.0, -3.0, 41.0, 1e13), (1e9, 3.0, 2.0, 4.0)]
    found = spark.createDataFrame(points, "a double, b double, c double, d double").select(quality.distance_km(*map(F.col, "abcd"))).collect()
    assert found[0][0] == 0 and all(abs(r[0] - math.pi * 6371) < 1e-3 for r in found[1:4]) and all(0 <= r[0] <= 20016 for r in found)


def test_geocode_moves(spark, root):
    good = {r["id"] for r in quality_jobs.classify_coordinates(spark, root).where("class = 'good'").collect()}
    sites = {s["id"]: s for s in plain.table(root, "facility_raw")}
    expected = {}
    for r in geocode_jobs.geocode_cascade(spark, root).collect():
        if r.site_id in good:
            a, b, c, d = map(math.radians, (sites[r.site_id]["address_latitude"], sites[r.site_id]["address_longitude"], r.Latitud_Corregida, r.Longitud_Corregida))
            expected[r.site_id] = (r.tier, 6371 * math.acos(max(-1, min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)))))
    found = {r["id"]: (r.tier, r.distance_km) for r in geocode_jobs.geocode_moves(spark, root).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(found[i][0] == t and abs(found[i][1] - km) < 1e-3 for i, (t, km) in expected.items())


def test_draft_sheet_covers_all_problems(spark, root):
    t = TableSet(spark, root)
    problems = quality.coordinate_problems(t.facility_raw, spark.createDataFrame([], schemas.COORD_OVERRIDE)).collect()
    lines = {r.site_id: r for r in geocode_jobs.draft_correction_sheet(spark, root).collect()}
    names = collections.Counter(s["name"].lower() for s in plain.table(root, "facility_raw") if s["name"] is not None)
    worklist = t.facility_raw.select("id", "name", "address", F.col("address_city").alias("city"))
    hits = {r.site_id for r in geocode.geocode_cascade(worklist, t.geocode_response, t.city_gazetteer)[0].collect()}
    assert lines.keys() == {p["id"] for p in problems if p["name"] is not None and p["id"] in hits}
    assert all(lines[p["id"]].reason == p["reason"] and lines[p["id"]].sites == names[p["name"].lower()] for p in problems if p["id"] in lines)


def test_cleaning_report_agrees_with_the_funnel(spark, root):
    funnel = quality_jobs.cleaning_funnel(spark, root).first()
    for _ in range(2):
        report = quality_jobs.clean_facilities_run_report(spark, root).first()
        assert tuple(report) == (*funnel, funnel["final"], funnel["final"], 0)


def test_catalog_history(spark, root):
    lists = []
    for f in plain.table(root, "card_response"):
        try:
            body = json.loads(f["body"]) if f["endpoint"] == "card_list" and f["http_status"] == 200 and f["body"] else None
        except ValueError:
            continue
        body = body.get("data") if isinstance(body, dict) else body
        if isinstance(body, list):
            lists.append((f["fetched_at"], f["fetch_id"], body))
    expected = {}
    for at, fetch, body in sorted(lists, key=lambda x: x[:2]):
        for card in reversed([c for c in body if isinstance(c, dict) and c.get("id") is not None]):
            first = expected.get(str(card["id"]), (at,))[0]
            expected[str(card["id"])] = (first, at, fetch, card.get("name") or "Unknown", card.get("created_at") or "N/A", card.get("updated_at") or "N/A")
    newest = max(lists, key=lambda x: x[:2])[1]
    found = {r["id"]: (r.first_seen, r.last_seen, r.name, r.created_at, r.updated_at, r.listed) for r in catalog_jobs.catalog_history(spark, root).collect()}
    assert found == {i: (a.replace(tzinfo=None), b.replace(tzinfo=None), *rest, fetch == newest) for i, (a, b, fetch, *rest) in expected.items()}


def test_history_of_an_empty_newest_list(spark):
    """Made-up catalog fetches: a late row, then an empty list, then a failed fetch."""
    day = lambda n: dt.datetime(2025, 1, n)
    fetches = spark.createDataFrame([
        (1, None, "card_list", 200, '[{"id": 1, "name": "new", "collection": {"name": "c"}}, {"id": 1, "name": "repeat"}]', day(3)),
        (2, None, "card_list", 200, '{"data": [{"id": "1", "name": "old", "created_at": "then"}, {"name": "no id"}]}', day(1)),
        (3, None, "card_list", 200, "[]", day(4)), (4, None, "card_list", 500, '[{"id": 9}]', day(5))], schemas.CARD_RESPONSE)
    assert rows(catalog.catalog_history(fetches)) == [("1", "new", "c", "N/A", "N/A", day(1), day(3), False)]


def test_exports_may_lack_activity_but_not_sites(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        marker_jobs.markers_from_exports(spark, str(tmp_path))
    (tmp_path / "facilities.csv").write_text('ID,Public Name\n1,"N/A, ""x""\n y "\n', encoding="utf-8")
    assert rows(marker_jobs.markers_from_exports(spark, str(tmp_path))) == [(1, 'N/A, "x"\n y ', "N/A", "N/A", None, None, 0, 0, 0, 0)]


def test_a_day_with_25_hours(spark):
    shifts = spark.createDataFrame([("1", 1, "2025-10-25T22:00:00Z", "2025-10-26T23:30:00Z", None, None, "ENF", 2, None, "PUBLISHED", True)], schemas.SHIFT_FEED)
    assert rows(activity.staffing_calendar(shifts)) == [(dt.date(2025, 10, 26), "ENF", 1, 1, 2, 50.0), (dt.date(2025, 10, 27), "ENF", 0, 1, 2, 1.0)]


def test_ingest_overwrites_its_earlier_output(spark, sf001):
    found = [{r.dataset: r.rows for r in ingest_jobs.ingest_snapshot(spark, sf001).collect()} for _ in range(2)]
    assert found[0] == found[1]
    assert spark.read.parquet(f"{stable_folder(spark, 'ingest_snapshot', sf001)}/raw_offers").count() == found[0]["raw_offers"]


def test_nominatim_numbers_may_have_exponents(spark):
    responses = spark.createDataFrame([(1, "nominatim", "q", 200, '[{"lat": 40.0, "lon": 5e-05}]', dt.datetime(2025, 1, 1)),
                                       (2, "nominatim", "q", 200, '[{"lat": "", "lon": 5}]', dt.datetime(2025, 1, 1))], schemas.GEOCODE_RESPONSE)
    assert [(r.hit, r.longitude) for r in geocode.parse_nominatim(responses).orderBy("request_id").collect()] == [(True, 5e-05), (False, None)]
