"""Hand-worked cases of the crosswalk, ratios, quantile classes and projection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geopanel.functions import laea_point, ratio_whole
from geopanel.operators import maps, panel
from tests.conftest import assert_same_rows, rows_of

FACTS = [
    ("08001", "2000", "2", "10", "1000"),
    ("08031", "2000", "4", "5", "2000"),
    ("12025", "1989", "2", "7", "700"),
    ("12086", "2000", "1", "2", "5"),
    ("01001", "2000", "1", "0", "50"),
    ("01003", "2000", "3", "9", "900"),
]
CROSSWALK = [
    ("08001", "2000", "08031"), ("08014", "2000", "08031"), ("08031", "2000", "08031"),
    ("12025", "1989", "12086"), ("12086", "2000", "12086"), ("01001", "2000", "01001"),
    ("31115", "2000", "31071"),
]


@pytest.fixture()
def facts(spark):
    return spark.createDataFrame(FACTS, "fips string, year string, estabs string, emp string, "
                                        "tot_wages string")


@pytest.fixture()
def crosswalk(spark):
    return spark.createDataFrame(CROSSWALK, "fips string, year string, new_fips string")


def test_panel_sums_ratios_and_unmatched(facts, crosswalk):
    p = panel.with_avg_size(panel.panel_from_facts(facts, crosswalk))
    expected = [
        ("1989", "12086", 2, 7, 700, 100.0, 4.0),
        ("2000", "01001", 1, 0, 50, None, 0.0),
        ("2000", "08031", 6, 15, 3000, 200.0, 2.0),
        ("2000", "12086", 1, 2, 5, 2.0, 2.0),
        ("2000", "31071", 0, 0, 0, None, None),
    ]
    assert_same_rows(rows_of(p), expected)


def test_reverse_crosswalk_copies_values(facts, crosswalk):
    p = panel.panel_from_facts(facts, crosswalk)
    r = panel.reverse_crosswalk(p, crosswalk, "2000")
    got = {row["fips"]: (row["new_fips"], row["emp"]) for row in r.collect()}
    assert len(got) == 6
    assert got["08001"] == got["08014"] == got["08031"] == ("08031", 15)


def test_half_to_even(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (1, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_whole("n", "d")).collect()]
    assert got == [2.0, 4.0, None, None]


def test_quantile_breaks_and_classes(spark):
    values = [1, 2, 2, 2, 2, 2, 3, 8, 9, 20]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)] + [(99, None)],
                               "id int, v double")
    breaks = sorted(rows_of(maps.quantile_breaks(df, "v", 5)))
    assert [b[0] for b in breaks] == [0, 1, 2, 3]
    assert [b[2] for b in breaks] == pytest.approx([2.0, 2.4, 8.2, 20.0])
    assert [b[1] for b in breaks] == pytest.approx([1.0, 2.0, 2.4, 8.2])
    classes = dict((r["id"], r["class"]) for r in maps.quantile_classify(df, "v", 5).collect())
    assert [classes[i] for i in range(10)] == [0, 0, 0, 0, 0, 0, 2, 2, 3, 3]
    assert classes[99] is None


@pytest.mark.parametrize("lon,lat,x,y,kw", [
    (-95, 30, 0.0, 0.0, {}),
    (-95, 45, 0.0, 1659865.25, {}),
    (-105, 40, -855181.02, 1147966.77, {}),
    (-85, 40, 855181.02, 1147966.77, {}),
    (-80, 26, 1495454.93, -348236.63, {}),
    (-110, 30, -965932.11, -1056814.93,
     {"lat0": 40.0, "lon0": -100.0, "a": 6378206.4, "inv_f": None, "e2": 0.00676866}),
])
def test_projection_check_points(spark, lon, lat, x, y, kw):
    df = spark.createDataFrame([(float(lon), float(lat))], "lon double, lat double")
    p = df.select(laea_point("lon", "lat", **kw).alias("p")).first()["p"]
    assert p["x"] == pytest.approx(x, abs=0.01)
    assert p["y"] == pytest.approx(y, abs=0.01)


def test_projection_keeps_null_geometry_and_order(spark):
    df = spark.createDataFrame(
        [("a", [[{"x": -95.0, "y": 30.0}, {"x": -95.0, "y": 45.0}]]), ("b", None)],
        "geo_id string, geometry array<array<struct<x:double,y:double>>>")
    out = {r["geo_id"]: r["geometry"] for r in maps.project_shapes(df).collect()}
    assert out["b"] is None
    ring = out["a"][0]
    assert ring[0]["y"] == pytest.approx(0.0, abs=1e-6)
    assert ring[1]["y"] == pytest.approx(1659865.25, abs=0.01)


def test_signed_area_is_positive_clockwise(spark):
    square_cw = [{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 1000.0}, {"x": 1000.0, "y": 1000.0},
                 {"x": 1000.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]
    from geopanel.functions import ring_signed_area
    df = spark.createDataFrame([(square_cw,), (list(reversed(square_cw)),)],
                               "r array<struct<x:double,y:double>>")
    got = [row[0] for row in df.select(ring_signed_area(F.col("r"))).collect()]
    assert got == [1e6, -1e6]
