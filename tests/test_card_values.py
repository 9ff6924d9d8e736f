"""Values of card bodies keep the text they were written with."""

import json
import time

from pyspark.sql import functions as F

from sitelens.operators import catalog, geocode, snapshots
from sitelens.session import ACCEPT_REPEATED_KEYS


def _fetches(spark, *bodies, endpoint=catalog.CARD_QUERY):
    spark.conf.set(ACCEPT_REPEATED_KEYS, "true")
    return spark.createDataFrame([(i, endpoint, 200, b, None) for i, b in enumerate(bodies)],
                                 "fetch_id long, endpoint string, http_status int, body string, fetched_at timestamp")


def test_numbers_stay_as_written(spark):
    body = r'''[{"a": 1.50, "b": 1e5, "c": 40.12345678901234567890, "d": {"e": [-2.0, "7"]},
                 "f": "say \"1.50\" -3", "g\"1": true, "h": null, "i": ""}, 5]'''
    got = {r.key: r.value for r in catalog.decode_records(_fetches(spark, body)).collect()}
    assert got == {"a": "1.50", "b": "1e5", "c": "40.12345678901234567890", "d": '{"e":[-2.0,"7"]}',
                   "f": 'say "1.50" -3', 'g"1': "true", "h": None, "i": ""}


def test_a_repeated_key_has_its_last_value(spark):
    fetches = _fetches(spark, '[{"a": 1, "b": 3, "a": 2.0}]')
    assert {(r.key, r.value) for r in catalog.decode_records(fetches).collect()} == {("a", "2.0"), ("b", "3")}
    profile = catalog.payload_shape_profile(fetches).first()
    assert (profile["shape"], profile["route"]) == ("list", "records")


def test_cells_and_catalog_ids_stay_as_written(spark):
    rows = '{"data": {"cols": [{"display_name": "x"}, {"display_name": "y"}], "rows": [[1.50, "1e5"], [1e5, null]]}}'
    assert catalog.decode_rows_cols(_fetches(spark, rows)).first()["rows"] == [["1.50", "1e5"], ["1e5", None]]
    cards = '{"data": [{"id": 7.0, "name": "n", "collection": {"name": 1.50}}]}'
    card = catalog.catalog_flatten(_fetches(spark, cards, endpoint=catalog.CARD_LIST)).first()
    assert (card["id"], card["collection_name"]) == ("7.0", "1.50")


def test_contained_texts_equal_a_plain_search(spark):
    inner, outer = ["a", "ab", "bab", "", "xyz", "ñ"], ["", "abab", "b", "añb", "xyz", "aaaa"]
    got = geocode.contained_texts(*[spark.createDataFrame([(t,) for t in texts], "t string") for texts in (inner, outer)])
    assert sorted(map(tuple, got.collect())) == sorted((i, o) for i in inner for o in outer if i in o)


def test_long_bodies_take_time_in_proportion(spark):
    """A body's parts are read once, not again for each of its records."""
    many = 4000
    listed = json.dumps([{"Id": i, "A b": "x"} for i in range(many)])
    tabled = json.dumps({"data": {"cols": [{"display_name": "Id"}, {"display_name": "A b"}], "rows": [[i, "x"] for i in range(many)]}})
    fetches, began = _fetches(spark, listed, tabled), time.monotonic()
    found = snapshots.records(fetches).selectExpr("fetch_id", "pos", "record['a_b'] AS text").collect()
    assert time.monotonic() - began < 20
    assert {tuple(r) for r in found} == {(f, i, "x") for f in (0, 1) for i in range(many)}


def _tasks(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_bodies_of_one_file_are_read_by_many_tasks(spark):
    """Reading a body takes far longer than reading its file, so files don't say how many tasks there are."""
    assert _tasks(snapshots.records(_fetches(spark, *['[{"id": 1}]'] * 64).coalesce(1))) > 3


def test_bodies_of_one_file_are_judged_by_many_tasks(spark):
    fetches = _fetches(spark, *['[{"id": 1}]'] * 64).withColumn("card_id", F.lit(1)).coalesce(1)
    assert _tasks(snapshots.judged_fetches(spark.createDataFrame([(1, "shifts")], "card_id int, dataset string"), fetches)) > 3
