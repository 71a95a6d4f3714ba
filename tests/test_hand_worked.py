"""Reports and panels on a few rows, with the expected values worked out by hand."""

from __future__ import annotations

import pytest

from geopanel.operators import clean, crosswalk, industry, lineage, maps, panel, series
from tests.conftest import rows_of

PANEL = "year string, fips string, estabs long, emp long, tot_wages long, avg_annual_pay double"
CROSSWALK = "fips string, year string, new_fips string"


@pytest.fixture(scope="module")
def totals(spark):
    return spark.createDataFrame(
        [("1983", "01001", 2, 10, 100, 10.0), ("1984", "01001", 2, 15, 180, 12.0),
         ("1986", "01001", 3, 30, 300, 10.0), ("1983", "01003", 1, 20, 200, 10.0),
         ("1986", "01003", 1, 10, 100, 10.0), ("1983", "02001", 1, 0, 0, None),
         ("1984", "02001", 1, 5, 50, 10.0), ("1986", "02001", 1, 7, 70, 10.0)], PANEL)


def test_change_from_the_previous_year(totals):
    got = set(rows_of(panel.year_over_year(totals, "emp")))
    assert got == {("1984", "01001", 15, 10, 5, 50.0), ("1984", "02001", 5, 0, 5, None)}


def test_largest_growth(totals):
    assert rows_of(panel.top_growth(totals, "1983", "1986", 5)) \
        == [(1, "01001", 10, 30, 2.0), (2, "01003", 20, 10, -0.5)]
    assert len(rows_of(panel.top_growth(totals, "1983", "1986", 1))) == 1


def test_totals_by_state(totals):
    got = set(rows_of(panel.state_year_rollup(totals)))
    assert {r for r in got if r[0] == "1984"} \
        == {("1984", "01", 2, 15, 180), ("1984", "02", 1, 5, 50), ("1984", None, 3, 20, 230)}
    assert len(got) == 9


def test_population_on_stable_codes(spark):
    people = spark.createDataFrame(
        [("a", 1990, 100, 30.0), ("a", 1990, 100, 30.0), ("b", 1990, 300, 40.0), ("c", 1990, None, 50.0),
         ("a", 1979, 5, 1.0), ("x", 1990, 7, 1.0)],
        "fips string, year int, population long, mean_age double")
    xw = spark.createDataFrame([(c, "1990", "a") for c in "abc"], CROSSWALK)
    assert rows_of(series.population_panel(people, xw)) == [("1990", "a", 400, 37.5, 3)]


def test_filled_layer_shows_the_units_value_on_every_member(spark, totals):
    ring = [[(-95.0, 40.0), (-95.0, 41.0), (-94.0, 41.0), (-95.0, 40.0)]]
    shapes = spark.createDataFrame(
        [("g1", "01", "001", "One", ring), ("g3", "01", "003", "Three", ring), ("g5", "01", "005", "Five", ring)],
        "geo_id string, state string, county string, name string, "
        "geometry array<array<struct<x:double,y:double>>>")
    xw = spark.createDataFrame([("01001", "1986", "01001"), ("01005", "1986", "01001"),
                                ("01003", "1986", "01003")], CROSSWALK)
    got = {r["fips"]: (r["new_fips"], r["avg_size_estabs"]) for r in
           maps.filled_map_layer(shapes, totals, xw, "1986").collect()}
    assert got == {"01001": ("01001", 10.0), "01005": ("01001", 10.0), "01003": ("01003", 10.0)}
    naive = {r["fips"] for r in maps.naive_map_layer(shapes, totals, "1986").collect()}
    assert naive == {"01001", "01003"}


def test_rules_with_the_latest_names(spark):
    rules = spark.createDataFrame([("a", "b", "merged"), ("a", "b", "merged"), ("c", "b", "split")],
                                  "fips string, new_fips string, reason string")
    raw = spark.createDataFrame(
        [("a", "Old A", "1990", 1), ("a", "New A", "1991", 1), ("b", "B", "1990", 1), ("b", "B later", "1990", 2)],
        "area_fips string, area_title string, year string, loaded_at int")
    got = {tuple(r) for r in lineage.rule_report(rules, raw).collect()}
    assert {frozenset(x for x in r if x) for r in got} \
        == {frozenset({"a", "b", "New A", "B later", "merged"}), frozenset({"c", "b", "B later", "split"})}


def test_industry_sums_count_withheld_records(spark):
    records = spark.createDataFrame(
        [("a", "1990", "11", "", 2, 10, 100), ("b", "1990", "11", "N", 1, 0, 0), ("a", "1990", "22", "", 1, 4, 10),
         ("x", "1990", "11", "", 9, 9, 9)],
        "fips string, year string, industry_code string, disclosure_code string, "
        "estabs long, emp long, tot_wages long")
    xw = spark.createDataFrame([("a", "1990", "a"), ("b", "1990", "a")], CROSSWALK)
    got = {r["industry_code"]: tuple(r)[3:] for r in industry.industry_panel(records, xw).collect()}
    assert got == {"11": (3, 10, 100, 1, 10.0), "22": (1, 4, 10, 0, 2.0)}


def test_problems_in_rules_and_ranges(spark):
    facts = spark.createDataFrame([("a", "1990"), ("b", "1990")], "fips string, year string")
    rules = spark.createDataFrame([("a", "b"), ("b", "z")], "fips string, new_fips string")
    ranges = spark.createDataFrame([("a", "b", 1990, 1991), ("c", "b", 1995, 1990)],
                                   "fips string, new_fips string, first_year int, last_year int")
    assert set(rows_of(crosswalk.validate_crosswalk(facts, rules, ranges))) \
        == {("chain", "b", None), ("target_unobserved", "z", None), ("reversed_range", "c", None),
            ("backfill_overlap", "a", "1990")}


def test_a_cell_is_deleted_before_it_can_be_recoded(spark):
    rows = spark.createDataFrame([("a", "1990"), ("a", "1991"), ("b", "1990")],
                                 "area_fips string, year string")
    patches = spark.createDataFrame(
        [("a", "1990", "recode", "b"), ("a", "1990", "delete", None), ("a", "1991", "recode", "b")],
        "fips string, year string, action string, new_fips string")
    assert set(rows_of(clean.patch_keyed_rows(rows, patches))) == {("b", "1991"), ("b", "1990")}
