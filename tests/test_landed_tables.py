"""Landed tables as they come: folders of parts, other headers, missing tables, many rules."""

import pytest
from pyspark.sql import functions as F

from sitelens.functions.lookup import brand_tag, load_rules
from sitelens.functions.text import repair_mojibake
from sitelens.plans import stream_jobs
from sitelens.sources.tables import TableSet, read_table


@pytest.fixture()
def parts(spark, sf001, tmp_path):
    """Tables stored as folders of several part files."""
    for name in ("shift_feed", "card_response", "geocode_response", "facility_raw"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [stream_jobs.shift_activity_stream, stream_jobs.card_response_stream,
                                 stream_jobs.geocode_response_stream])
def test_streams_read_folders_of_parts(spark, sf001, parts, job):
    expected = {tuple(r) for r in job(spark, sf001).collect()}
    assert expected and {tuple(r) for r in job(spark, parts).collect()} == expected
    assert {tuple(r) for r in job(spark, parts).collect()} == expected


def test_headers_with_spaces_and_capitals(spark, sf001, tmp_path):
    sites = TableSet(spark, sf001).facility_raw
    spaced = sites.select(*[F.col(c).alias(c.replace("_", " ").title()) for c in sites.columns])
    spaced.write.parquet(f"{tmp_path}/facility_raw.parquet")
    assert sorted(map(str, read_table(spark, str(tmp_path), "facility_raw").collect())) == sorted(map(str, sites.collect()))


def test_a_table_without_its_key_is_refused(spark, tmp_path):
    spark.range(1).select(F.lit("x").alias("name")).write.parquet(f"{tmp_path}/facility_raw.parquet")
    with pytest.raises(ValueError, match="no column id"):
        read_table(spark, str(tmp_path), "facility_raw")


def test_thousands_of_brand_rules(spark):
    rules = spark.range(3000).select(F.col("id").alias("ord"), F.format_string("brand%04d", "id").alias("keyword"),
                                     F.format_string("%d.png", "id").alias("logo"))
    names = spark.createDataFrame([("Clinic BRAND2999",), ("brand0007 brand0003",), ("other",), (None,)], "name string")
    tagged = names.select(brand_tag("name", load_rules(rules, "keyword", "logo")).alias("logo"))
    assert [r.logo for r in tagged.collect()] == ["2999.png", "3.png", "logo.png", "logo.png"]


@pytest.mark.parametrize("text", ["España\u2028", "España\u2029", "España\u0085x", "España\n"])
def test_repair_leaves_texts_with_a_final_line_separator(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(repair_mojibake("t").alias("t")).first()
    assert row.t == text
