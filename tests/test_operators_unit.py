"""Operators on small rows built here; every site, sheet line and response is made up."""

import json

from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.operators import activity, corrections, geocode, markers, quality

FAC_COLS = [f.name for f in schemas.FACILITY_RAW.fields]


def facilities(spark, rows):
    """Rows of (id, name, city, lat, lon); other columns null."""
    full = []
    for i, name, city, lat, lon in rows:
        r = dict.fromkeys(FAC_COLS)
        r.update(id=i, name=name, address_city=city, address_latitude=lat, address_longitude=lon,
                 address=f"Calle {i}")
        full.append(tuple(r[c] for c in FAC_COLS))
    return spark.createDataFrame(full, schemas.FACILITY_RAW)


def sheet(spark, rows):
    """Rows of (sheet_row, Nombre_Original, lat, lon)."""
    return spark.createDataFrame(
        [(r, n, n, "Ortella", "CLINIC", "Calle", lat, lon, "manual") for r, n, lat, lon in rows],
        schemas.COORD_OVERRIDE)


def test_override_is_case_sensitive_but_correction_check_is_not(spark):
    fac = facilities(spark, [(1, "Clinic A", "x", 40.0, -3.0), (2, "CLINIC A", "x", 40.0, -3.0),
                             (3, "", "x", 40.0, -3.0), (4, None, "x", 40.0, -3.0)])
    sh = sheet(spark, [(5, "CLINIC A", 41.0, -2.0), (2, "CLINIC A", None, -1.0), (9, "", 1.0, 1.0)])
    over = {r.id: r for r in quality.apply_overrides(fac, sh).collect()}
    assert not over[1].matched and over[1].latitude == 40.0
    assert over[2].matched and over[2].latitude is None and over[2].longitude == -1.0
    assert not over[3].matched and not over[4].matched
    corrected = {r.id for r in quality.already_corrected(fac, sh).collect()}
    assert corrected == {1, 2, 3}  # an empty name equals an empty sheet name; null never matches


def test_attach_facility_id_takes_the_highest_id(spark):
    fac = facilities(spark, [(3, "Site", "x", 40.0, -3.0), (8, "SITE", "x", 40.0, -3.0),
                             (5, "Other", "x", 40.0, -3.0)])
    sh = sheet(spark, [(1, "site", 40.0, -3.0), (2, "nowhere", 40.0, -3.0), (3, None, 1.0, 1.0)])
    ids = {r.sheet_row: r.facility_id for r in quality.attach_facility_id(sh, fac).collect()}
    assert ids == {1: 8, 2: None, 3: None}


def test_point_classes_first_rule_wins(spark):
    nan = float("nan")
    points = [(1, None, 2.0), (2, nan, 2.0), (3, 0.0, 0.0), (4, 4.1e15, 2.0), (5, 1.0, 1.0),
              (6, 0.0, 2.0), (7, 100.0, 2.0), (8, 30.06, -1.2), (9, 35.0, 5.0), (10, 44.0, -10.0)]
    fac = facilities(spark, [(i, f"S{i}", "x", lat, lon) for i, lat, lon in points])
    got = {r.id: r["class"] for r in quality.classify_coordinates(fac, sheet(spark, [])).collect()}
    assert got == {1: "missing", 2: "missing", 3: "zero", 4: "extreme", 5: "default", 6: "outside",
                   7: "outside", 8: "outside", 9: "good", 10: "good"}
    summary = quality.coordinate_quality_summary(fac, sheet(spark, [])).first()
    assert summary.total == 10 and summary.needs_geocoding == 8 and summary.corrected == 0


def test_quality_summary_has_one_row_for_no_sites(spark):
    row = quality.coordinate_quality_summary(facilities(spark, []), sheet(spark, [])).collect()
    assert len(row) == 1 and row[0].total == 0 and row[0].good == 0


def _shifts(spark, rows):
    """Rows of (facility_id, id, start, category, status, visible)."""
    cols = [f.name for f in schemas.SHIFT_FEED.fields]
    full = []
    for fid, sid, start, cat, status, vis in rows:
        r = dict.fromkeys(cols)
        r.update(facility_id=fid, id=sid, start_time_utc=start, category=cat, status=status,
                 external_visible=vis, capacity=1)
        full.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(full, schemas.SHIFT_FEED)


def _offers(spark, rows):
    cols = [f.name for f in schemas.OFFER_FEED.fields]
    full = []
    for fid, oid, status in rows:
        r = dict.fromkeys(cols)
        r.update(facility_id=fid, id=oid, status=status)
        full.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(full, schemas.OFFER_FEED)


def test_counts_are_not_multiplied_by_the_other_feed(spark):
    fac = facilities(spark, [(1, "A", "x", 40.0, -3.0), (2, "B", "x", 40.0, -3.0)])
    later = "2026-01-01T00:00:00Z"
    sh = _shifts(spark, [("1", 10, later, "ENF", "PUBLISHED", True), ("1.0", 11, later, "TCAE", "PUBLISHED", True),
                         ("1", 12, "2025-07-01T00:00:00Z", "ENF", "PUBLISHED", True),
                         ("1", 13, later, "ENF", "published", True), ("1", 14, later, "ENF", "PUBLISHED", None),
                         (None, 15, later, "ENF", "PUBLISHED", True), ("", 16, later, "ENF", "PUBLISHED", True),
                         (" 1", 17, later, "ENF", "PUBLISHED", True)])
    of = _offers(spark, [("1", 1, "PUBLISHED"), ("1", 2, "PUBLISHED"), ("1.0", 3, "PUBLISHED"),
                         ("1", 4, "DRAFT"), (None, 5, "PUBLISHED")])
    got = {r.id: r for r in activity.facility_activity_counts(fac, sh, of).collect()}
    assert (got[1].total, got[1].enf, got[1].tcae, got[1].offers) == (2, 1, 1, 3)
    assert (got[2].total, got[2].offers) == (0, 0)
    orphans = {(r.feed, r.cause): (r.rows, r.keys) for r in activity.orphan_activity(fac, sh, of).collect()}
    assert orphans == {("shifts", "null_key"): (1, 0), ("shifts", "empty_key"): (1, 1),
                       ("shifts", "unknown_site"): (1, 1), ("offers", "null_key"): (1, 0)}


def test_switch_truth_table(spark):
    # (total, enf, tcae, offers): ENF only, TCAE only, both, neither
    counts = spark.createDataFrame([(1, 2, 2, 0, 0), (2, 1, 0, 1, 0), (3, 2, 1, 1, 1), (4, 3, 0, 0, 0)],
                                   "id long, total long, enf long, tcae long, offers long")

    def shown(**sw):
        return {r.id for r in markers.marker_filter(counts, markers.Switches(**sw)).collect()}

    assert shown(enf=True, tcae=True) == {1, 2, 3, 4}
    assert shown(enf=False, tcae=True) == {2, 3, 4}
    assert shown(enf=True, tcae=False) == {1, 3, 4}
    assert shown(enf=False, tcae=False) == set()
    assert shown(with_offers=True) == {3}
    matrix = markers.switch_visibility_matrix(counts).collect()
    assert len(matrix) == 16
    assert {(r.enf, r.tcae): r.visible for r in matrix if not r.with_shifts and not r.with_offers} == {
        (True, True): 4, (False, True): 3, (True, False): 3, (False, False): 0}


def test_switch_matrix_has_sixteen_rows_with_no_sites(spark):
    empty = spark.createDataFrame([], "id long, total long, enf long, tcae long, offers long")
    rows = markers.switch_visibility_matrix(empty).collect()
    assert len(rows) == 16 and all(r.visible == 0 for r in rows)


def _gazetteer(spark):
    # Made-up gazetteer; 'madrid' is listed twice and the earlier line wins.
    return spark.createDataFrame([(1, "madrid", 40.4, -3.7), (2, "palma", 39.6, 2.7),
                                  (3, "las palmas", 28.1, -15.4), (4, "hospitalet", 41.4, 2.1),
                                  (5, "madrid", 0.0, 0.0)], schemas.CITY_GAZETTEER)


def test_city_lookups(spark):
    sites = spark.createDataFrame(
        [(1, "Madrid"), (2, "MAD"), (3, "Hospitalet de Llobregat"), (4, "Las Palmas de Gran Canaria"),
         (5, "BCN"), (6, ""), (7, None), (8, "madrid ")], "id long, city string")
    exact = {r.id: (r.latitude, r.longitude) for r in geocode.city_lookup_exact(sites, _gazetteer(spark)).collect()}
    assert exact == {1: (40.4, -3.7)}
    partial = {r.id: r.matched for r in geocode.city_lookup_partial(sites, _gazetteer(spark)).collect()}
    assert partial == {2: "madrid", 3: "hospitalet", 4: "palma", 8: "madrid"}


def test_cascade_takes_the_first_tier_and_merge_keeps_manual_first(spark):
    work = spark.createDataFrame(
        [(1, "A", "Calle 1", "Madrid"), (2, "B", "Calle 2", "Madrid"), (3, "C", "Calle 3", "MAD"),
         (4, "D", "Calle 4", "Nowhere"), (5, "A", "Calle 5", "Madrid")],
        "id long, name string, address string, city string")
    ok = json.dumps({"status": "OK", "results": [{"formatted_address": "G1",
                                                  "geometry": {"location": {"lat": 40.0, "lng": -3.0}}}]})
    newer = json.dumps({"status": "OK", "results": [{"formatted_address": "G2",
                                                     "geometry": {"location": {"lat": 41.0, "lng": -2.0}}}]})
    responses = spark.createDataFrame([
        (1, "google", "Calle 1, Madrid, Spain", 200, ok, "2026-01-01 00:00:00"),
        (2, "google", "Calle 1, Madrid, Spain", 200, newer, "2026-01-02 00:00:00"),
        (3, "google", "Calle 2, Madrid, Spain", 200, '{"status": "ZERO_RESULTS", "results": []}', "2026-01-03 00:00:00"),
        (4, "nominatim", "Calle 2, Madrid, Spain", 200, '[{"lat": "39.5", "lon": "-1.5", "display_name": "N2"}]',
         "2026-01-03 00:00:00"),
        (5, "nominatim", "Calle 1, Madrid, Spain", 200, '[{"lat": "1", "lon": "1", "display_name": "N1"}]',
         "2026-01-04 00:00:00"),
    ], "request_id long, provider string, query string, http_status int, body string, requested_at string"
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    hits, rejects = geocode.geocode_cascade(work, responses, _gazetteer(spark))
    got = {r.site_id: r for r in hits.collect()}
    assert got[1].tier == "google" and got[1].Latitud_Corregida == 41.0
    assert got[1].Fuente_Problema == "Geocoded via Google Maps API - G2"
    assert got[2].tier == "nominatim" and got[2].Fuente_Problema == "Geocoded via OpenStreetMap Nominatim - N2"
    assert got[3].tier == "city_partial" and got[3].Fuente_Problema == "Geocoded via city lookup - MAD"
    assert got[5].tier == "city_exact"
    assert [r.id for r in rejects.collect()] == [4]
    fac = facilities(spark, [(1, "A", "Madrid", 40.0, -3.0), (9, "a", "Madrid", 40.0, -3.0)])
    sh = sheet(spark, [(7, "A", 42.0, -4.0), (3, "A", 43.0, -5.0)])
    merged = {r.Nombre_Original: r for r in corrections.merge_corrections(sh, hits, fac).collect()}
    assert merged["A"].source == "manual" and merged["A"].Latitud_Corregida == 43.0
    assert merged["A"].facility_id == 9
    assert merged["B"].source == "nominatim"
    assert len(merged) == 3


def test_corrected_and_worklist_partition_the_sites(spark, odd):
    import os

    fac = spark.read.parquet(os.path.join(odd, "facility_raw.parquet"))
    sh = spark.read.parquet(os.path.join(odd, "coord_override.parquet"))
    done = {r.id for r in quality.already_corrected(fac, sh).collect()}
    todo = {r.id for r in quality.geocode_worklist(fac, sh).collect()}
    assert done.isdisjoint(todo) and done | todo == {r.id for r in fac.collect()}
    summary = quality.coordinate_quality_summary(fac, sh).first()
    assert summary.total == sum(summary[c] for c in quality.CLASSES) == fac.count()
    assert summary.corrected == len(done)


def test_paged_id_lists_cover_each_group(spark, odd):
    import os

    fac = spark.read.parquet(os.path.join(odd, "facility_raw.parquet"))
    for audit, key in ((quality.colocated_groups, ("latitude", "longitude")),
                       (quality.duplicate_name_audit, ("folded_name",))):
        whole = {tuple(r[k] for k in key): (r.sites, r.ids) for r in audit(fac).collect()}
        paged = {}
        for r in audit(fac, page_width=50).orderBy(*key, "page").collect():
            k = tuple(r[c] for c in key)
            paged.setdefault(k, (r.sites, []))[1].extend(r.ids)
        assert paged == whole


def test_stale_corrections(spark):
    fac = facilities(spark, [(1, "Good Site", "x", 40.0, -3.0), (2, "Bad Site", "x", 0.0, 0.0),
                             (3, "Mixed", "x", 40.0, -3.0), (4, "MIXED", "x", None, -3.0)])
    sh = sheet(spark, [(1, "good site", 40.0, -3.0), (2, "Bad Site", 40.0, -3.0), (3, "mixed", 40.0, -3.0),
                       (4, "Gone", 40.0, -3.0), (5, None, 40.0, -3.0)])
    got = {r.sheet_row: (r.sites, r.good_sites, r.status) for r in quality.stale_corrections(sh, fac).collect()}
    assert got == {1: (1, 1, "site_now_good"), 2: (1, 0, "needed"), 3: (2, 1, "needed"),
                   4: (0, 0, "no_site"), 5: (0, 0, "no_site")}
