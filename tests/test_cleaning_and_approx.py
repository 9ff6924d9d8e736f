"""Site cleaning against a brute-force pandas version; approximate queries within their bounds."""

import math
import os

import pandas as pd
import pytest

from sitelens.plans import registry
from tests.test_text_functions import python_repair

FOLDERS = ["odd", "sf0.01"]


def _pandas_clean(root):
    """Row-by-row cleaning: rename, repair text, apply exact-name overrides, drop bad points."""
    fac = pd.read_parquet(os.path.join(root, "facility_raw.parquet"))
    sheet = pd.read_parquet(os.path.join(root, "coord_override.parquet")).sort_values("sheet_row")
    first = {}
    for _, line in sheet.iterrows():
        name = line["Nombre_Original"]
        if name is not None and name not in first:
            first[name] = (line["Latitud_Corregida"], line["Longitud_Corregida"])
    fac = fac.rename(columns={"id": "facility_id", "name": "facility_name",
                              "address_latitude": "latitude", "address_longitude": "longitude"})
    for c in fac.columns:
        if fac[c].dtype == object:
            fac[c] = fac[c].map(python_repair)
    status = []
    for i, row in fac.iterrows():
        lat, lon = row["latitude"], row["longitude"]
        name = row["facility_name"]
        if name and name in first:
            lat, lon = first[name]
        lat = None if lat is None or (isinstance(lat, float) and math.isnan(lat)) else lat
        lon = None if lon is None or (isinstance(lon, float) and math.isnan(lon)) else lon
        fac.at[i, "latitude"], fac.at[i, "longitude"] = lat, lon
        if lat is None or lon is None:
            status.append("no_coordinates")
        elif 35 <= lat <= 44 and -10 <= lon <= 5:
            status.append("kept")
        else:
            status.append("outside_box")
    fac["_status"] = status
    return fac


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_facilities_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = _pandas_clean(root)
    want = want[want["_status"] == "kept"].drop(columns="_status")
    got = registry.QUERIES["clean_facilities"](spark, root).toPandas()
    assert list(got.columns) == list(want.columns)
    key = "facility_id"
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want.astype(got.dtypes.to_dict()), check_dtype=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_funnel_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    status = _pandas_clean(root)["_status"].value_counts()
    row = registry.QUERIES["cleaning_funnel"](spark, root).first()
    assert row.initial == int(status.sum())
    assert row.no_coordinates == int(status.get("no_coordinates", 0))
    assert row.outside_box == int(status.get("outside_box", 0))
    assert row.final == int(status.get("kept", 0))
    assert row.initial == row.no_coordinates + row.outside_box + row.final


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_approx_salary_quantiles_within_two_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    offers = pd.read_parquet(os.path.join(root, "offer_feed.parquet"))
    pub = offers[(offers["status"] == "PUBLISHED") & offers["salary_min"].notna()]
    got = registry.QUERIES["approx_salary_quantiles"](spark, root).toPandas()
    groups = pub.groupby(["category", "salary_period"], dropna=False)
    assert len(got) == groups.ngroups
    for (cat, period), g in groups:
        vals = sorted(g["salary_min"])
        row = got[(got["category"].isna() if pd.isna(cat) else got["category"] == cat)
                  & (got["salary_period"].isna() if pd.isna(period) else got["salary_period"] == period)]
        assert len(row) == 1
        row = row.iloc[0]
        assert row["offers"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = next(v for i, v in enumerate(vals, start=1) if i >= q * len(vals))
            assert abs(row[col] - exact) <= 0.02 * abs(exact), (cat, period, col, row[col], exact)
