"""Sink round trips, ingest failure rules, and the shape of the physical plans."""

import json
import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException

from sitelens import schemas
from sitelens.operators import activity
from sitelens.plans import ingest_jobs, marker_jobs, registry
from sitelens.sources.csv import read_sheet, write_sheet
from sitelens.sources.json_sink import write_markers
from sitelens.sources.tables import TableSet
from tests.oracle import norm

# Made-up sheet lines with awkward text for the round trip.
AWKWARD = [
    (1, 'Clínica "La Paz"; sede', "Clínica La Paz", "Ortella", "CLINIC", "Calle 1\nPiso 2", 40.1, -3.2, "  edge spaces  "),
    (2, "N/A", "None", "", None, "😀 emoji", None, 1e-7, "null"),
    (3, None, "", "Sorna", "HOSPITAL", '""', 36.0, float("nan"), "a;b;c"),
]


def test_sheet_csv_round_trip_keeps_awkward_text(spark):
    df = spark.createDataFrame(AWKWARD, schemas.COORD_OVERRIDE)
    path = write_sheet(df, os.path.join(tempfile.mkdtemp(prefix="sheet-"), "sheet"))
    back = read_sheet(spark, path, schema=schemas.COORD_OVERRIDE)

    def expected(row):
        return tuple(None if v == "" else v for v in row)

    got = sorted((norm(tuple(r)) for r in back.collect()), key=repr)
    assert got == sorted((norm(expected(r)) for r in AWKWARD), key=repr)


def test_marker_json_keeps_nulls_and_unicode(spark):
    df = spark.createDataFrame([("1", "Clínica 😀", None)], "id string, name string, city string")
    out = write_markers(df, os.path.join(tempfile.mkdtemp(prefix="markers-"), "json"))
    lines = [ln for f in sorted(os.listdir(out)) if f.endswith(".json")
             for ln in open(os.path.join(out, f), encoding="utf-8").read().splitlines() if ln.strip()]
    assert len(lines) == 1
    line = lines[0]
    assert json.loads(line) == {"id": "1", "name": "Clínica 😀", "city": None}
    assert "Clínica 😀" in line


def test_ingest_fails_without_facilities_and_writes_nothing(spark, sf001):
    src = tempfile.mkdtemp(prefix="ingest-src-")
    for name in ("shift_feed", "offer_feed"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), src)
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-out-"), "run")
    with pytest.raises(AnalysisException):
        ingest_jobs.run_ingest(spark, src, out)
    assert not os.path.exists(out)


def test_ingest_overwrites_with_empty_optional_input(spark, sf001):
    src = tempfile.mkdtemp(prefix="ingest-src-")
    for name in ("facility_raw", "shift_feed", "offer_feed"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), src)
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-out-"), "run")
    first = ingest_jobs.run_ingest(spark, src, out)
    assert first["raw_offers"] > 0
    os.remove(os.path.join(src, "offer_feed.parquet"))
    second = ingest_jobs.run_ingest(spark, src, out)
    assert second["raw_offers"] == 0 and second["available_offers"] == 0
    assert spark.read.parquet(os.path.join(out, "raw_offers")).count() == 0
    assert second["raw_facilities"] == first["raw_facilities"]


def test_markers_have_one_row_per_site_and_consistent_counts(spark, odd):
    t = TableSet(spark, odd)
    markers = marker_jobs.build_markers(t)
    assert markers.count() == t.facility_raw.count()
    for r in markers.collect():
        assert r.shift_stats.total == len(r.shifts)
        assert r.shift_stats.offers == len(r.offers)
        assert r.shift_stats.enf == sum(1 for s in r.shifts if s.category == "ENF")


def test_pages_hold_the_lists_of_the_markers(spark, odd):
    """Read in order, a site's pages give its marker's lists; no page holds more than its range of ids."""
    t = TableSet(spark, odd)
    pages = activity.activity_pages(t.facility_raw, t.shift_feed, t.offer_feed, page_width=7).collect()
    lists = {}
    for r in sorted(pages, key=lambda r: (r.page is not None, r.page)):
        entries = r[r.kind]
        assert entries and r["offers" if r.kind == "shifts" else "shifts"] is None
        assert len({e[0] for e in entries}) <= 7
        lists.setdefault((r.id, r.kind), []).extend(entries)
    markers = marker_jobs.build_markers(t).collect()
    assert lists == {(r.id, kind): r[kind] for r in markers for kind in ("shifts", "offers") if r[kind]}
    assert len(pages) > len(lists)


def test_markers_beside_pages_carry_the_counts(spark, odd, monkeypatch):
    folder = tempfile.mkdtemp(prefix="marker-pages-")
    monkeypatch.setattr(marker_jobs, "run_folder", lambda *_: folder)
    marker_jobs.facility_marker_pages(spark, odd)
    counts = sorted((r.id or "", r.total, r.enf, r.tcae, r.offers) for r in spark.read.json(f"{folder}/markers_json").collect())
    assert counts == sorted((r.id or "", r.shift_stats.total, r.shift_stats.enf, r.shift_stats.tcae, r.shift_stats.offers)
                            for r in marker_jobs.build_markers(TableSet(spark, odd)).collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", sorted(n for n in registry.QUERIES if n not in (
    "geocode_batch", "build_corrections", "merge_corrections", "clean_facilities", "ingest_snapshot",
    "facility_markers", "payload_shape_profile", "catalog_discovery", "sheet_csv_roundtrip")
    and not n.endswith("_stream")))
def test_no_python_and_no_nested_loops_in_plans(spark, sf001, name):
    plan = _plan(registry.QUERIES[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


@pytest.mark.parametrize("name", [ "geocode_cascade",
                                  "merge_corrections", "duplicate_name_audit", "skill_demand"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = registry.QUERIES[name](spark, odd).collect()
            results.append(sorted((norm(tuple(r)) for r in rows), key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_a_small_gazetteer_is_broadcast(spark, sf001):
    plan = _plan(registry.QUERIES["city_lookup_exact"](spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
