"""Column functions against independent Python versions and known edge cases."""

import datetime as dt
import os
import random

import pandas as pd

from sitelens.functions.keys import clean_id
from sitelens.functions.lookup import brand_tag, specialization_colour
from sitelens.functions.text import fold_name, repair_mojibake, split_list, truncate_text
from sitelens.functions.time import format_local_time, parse_utc

TRIGGERS = "ÃâÂÑñ"


def python_repair(text):
    """Brute-force repair with Python's codecs: Latin-1 bytes, else Windows-1252 bytes."""
    if text is None or not any(ch in text for ch in TRIGGERS):
        return text
    for codec in ("latin-1", "cp1252"):
        try:
            return text.encode(codec).decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            pass
    return text


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_repair_mojibake_matches_python_codecs(spark):
    rng = random.Random(7)
    alphabet = list("abcÃâÂÑñ é€’“”™ž\n\t😀") + [chr(x) for x in range(0x80, 0x100)]
    samples = ["MatarÃ³", "lâ€™Hospital", "España", None, "ClÃ­nica", "Ã", "plain text", ""]
    samples += ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(3000)]
    for _ in range(1000):
        clean = "".join(rng.choice("aéñ’€😀ó ü") for _ in range(rng.randint(1, 10)))
        samples.append(clean.encode("utf-8").decode("latin-1"))
        try:
            samples.append(clean.encode("utf-8").decode("cp1252"))
        except UnicodeDecodeError:
            pass
    df = spark.createDataFrame(list(enumerate(samples)), "i long, s string")
    got = {r.i: r.r for r in df.select("i", repair_mojibake("s").alias("r")).collect()}
    bad = [(samples[i], got[i]) for i in got if got[i] != python_repair(samples[i])]
    assert not bad, bad[:5]


def test_repair_mojibake_examples(spark):
    rows = _one_col(spark, ["MatarÃ³", "lâ€™Hospital", "España", None]).select(
        repair_mojibake("s").alias("r")).collect()
    assert [r.r for r in rows] == ["Mataró", "l’Hospital", "España", None]


def test_repair_is_idempotent_on_clean_text(spark):
    rows = _one_col(spark, ["España", "Peñafría", "Clínica Sant Pau d’Orta"]).select(
        "s", repair_mojibake("s").alias("r")).collect()
    assert all(r.s == r.r for r in rows)


def test_repair_offer_descriptions_against_python(spark, odd):
    offers = spark.read.parquet(os.path.join(odd, "offer_feed.parquet"))
    got = offers.select("id", "job_description", repair_mojibake("job_description").alias("r")).toPandas()
    want = got["job_description"].map(python_repair)
    assert (got["r"].fillna("\0") == want.fillna("\0")).all()


def test_clean_id_edges(spark):
    rows = _one_col(spark, ["32.0", "32.00", "32.5", " 32.0", None, "7", ".0", "1.0.0"]).select(
        clean_id("s").alias("c")).collect()
    assert [r.c for r in rows] == ["32", "32.00", "32.5", " 32", "", "7", "", "1.0"]


def test_split_list_edges(spark):
    rows = _one_col(spark, [" a ,, b,a", None, "", "\tx\n, y ", ",,"]).select(
        split_list("s").alias("l")).collect()
    assert [r.l for r in rows] == [["a", "b", "a"], [], [], ["x", "y"], []]


def test_truncate_text_edges(spark):
    rows = _one_col(spark, ["x" * 100, "y" * 101, None, "😀" * 101]).select(
        truncate_text("s").alias("t")).collect()
    assert rows[0].t == "x" * 100
    assert rows[1].t == "y" * 100 + "..."
    assert rows[2].t == ""
    assert rows[3].t == "😀" * 100 + "..."


def test_parse_utc_accepts_only_the_promised_layout(spark):
    values = ["2025-03-01T08:00:00Z", "2025-03-01 08:00:00", "2025-03-01T08:00:00.000+00:00",
              "2025-03-01T09:00:00+01:00", "2025-03-01T10:00:00+02:00", "2025-02-31T08:00:00Z",
              "31/02/2025 08:00", "TBD", "", None, "2025-03-01T08:00:00Z\n", " 2025-03-01T08:00:00Z"]
    rows = _one_col(spark, values).select(parse_utc("s").alias("t")).collect()
    utc8 = dt.datetime(2025, 3, 1, 8, 0)
    assert [r.t for r in rows[:5]] == [utc8] * 5
    assert all(r.t is None for r in rows[5:])


def test_format_local_time_across_daylight_saving(spark):
    values = ["2024-01-15T10:00:00Z", "2024-10-27T00:30:00Z", "2024-10-27T01:30:00Z",
              "2024-07-01 12:00:00", None, "junk"]
    rows = _one_col(spark, values).select(format_local_time("s").alias("d")).collect()
    assert [r.d for r in rows] == ["15 Jan 2024, 11:00 (CET)", "27 Oct 2024, 02:30 (CEST)",
                                   "27 Oct 2024, 02:30 (CET)", "01 Jul 2024, 14:00 (CEST)", "N/A", "junk"]


def test_format_local_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = _one_col(spark, ["2024-01-15T10:00:00Z"]).select(format_local_time("s").alias("d")).first()
        assert row.d == "15 Jan 2024, 11:00 (CET)"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_brand_tag_takes_the_first_rule(spark):
    # Made-up rules and names for the test.
    rules = [("alpha", "A.png"), ("beta", "B.png"), ("alp", "A2.png")]
    names = ["Beta Alpha Clinic", "ALPINE house", None, "", "gamma", "alphabet"]
    rows = _one_col(spark, names).select(brand_tag("s", rules).alias("l")).collect()
    assert [r.l for r in rows] == ["A.png", "A2.png", "logo.png", "logo.png", "logo.png", "A.png"]


def test_specialization_colour_is_exact(spark):
    rows = _one_col(spark, ["Médico", "medico", None, "", "Farmacia"]).select(
        specialization_colour("s").alias("c")).collect()
    assert [r.c for r in rows] == ["#28a745", "#007bff", "#007bff", "#007bff", "#8e44ad"]


def test_fold_name(spark):
    rows = _one_col(spark, ["  Clinic\t A  ", "CLINIC a", None]).select(fold_name("s").alias("f")).collect()
    assert [r.f for r in rows] == ["clinic a", "clinic a", None]


def test_repair_text_columns_against_pandas(spark, odd):
    from sitelens.operators.quality import repair_text_columns

    raw = spark.read.parquet(os.path.join(odd, "facility_raw.parquet"))
    got = repair_text_columns(raw).toPandas().sort_values("id").reset_index(drop=True)
    want = raw.toPandas().sort_values("id").reset_index(drop=True)
    for c in want.columns:
        if want[c].dtype == object and c != "id":
            want[c] = want[c].map(python_repair)
    pd.testing.assert_frame_equal(got, want)


def test_offer_start_dates(spark):
    from sitelens.functions.time import parse_start_date, start_date_kind

    values = ["2026-05-22", "22/05/2026", "2025-02-31", "31/02/2025", "1/1/2024", " Incorporación inmediata ",
              "INCORPORACIÓN INMEDIATA", "pronto", "", None]
    rows = _one_col(spark, values).select(parse_start_date("s").alias("d"), start_date_kind("s").alias("k")).collect()
    assert [r.d for r in rows[:2]] == [dt.date(2026, 5, 22), dt.date(2026, 5, 22)]
    assert all(r.d is None for r in rows[2:])
    assert [r.k for r in rows] == ["date", "date", "unknown", "unknown", "unknown", "immediate", "immediate",
                                   "unknown", "missing", "missing"]
