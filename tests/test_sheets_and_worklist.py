"""Comma-separated files, and the worklist of sites with bad coordinates."""

from sitelens.operators import quality
from sitelens.sources.csv import read_csv


def test_comma_files_keep_quoted_commas_and_newlines(spark, tmp_path):
    path = tmp_path / "sites.csv"
    path.write_text('id,name\n1,"Clínica, Norte"\n2,"two\nlines"\n3,a;b\n', encoding="utf-8")
    got = {str(r["id"]): r["name"] for r in read_csv(spark, str(path)).collect()}
    assert got == {"1": "Clínica, Norte", "2": "two\nlines", "3": "a;b"}


def test_the_worklist_can_keep_bad_coordinates_only(spark):
    sites = spark.createDataFrame(
        [(1, "good", "x", "c", 40.0, -3.0), (2, "zero", "x", "c", 0.0, 0.0), (3, "none", "x", "c", None, None),
         (4, "done", "x", "c", 0.0, 0.0)],
        "id long, name string, address string, address_city string, address_latitude double, address_longitude double")
    sheet = spark.createDataFrame([("DONE",)], "Nombre_Original string")
    assert {r["id"] for r in quality.geocode_worklist(sites, sheet).collect()} == {1, 2, 3}
    assert {r["id"] for r in quality.geocode_worklist(sites, sheet, only_problems=True).collect()} == {2, 3}
