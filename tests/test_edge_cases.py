"""Small hand-worked cases: rows that real extracts hold and the test tables do not."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest
from pyspark.errors import PySparkException

from geopanel import preset
from geopanel.operators import (clean, coverage, crosswalk, industry, lineage, maps, overlap, panel,
                                series)
from geopanel.plans import county
from geopanel.plans.stages import Stages
from geopanel.sources.archives import RAW_TEXT_COLUMNS, read_annual_archives
from geopanel.sources.csv import read_headed_csv, write_headed_csv
from tests.conftest import data_dir, rows_of

KEYS = "fips string, year string"


def raw_row(fips="01001", year="1990", wages="100", **values) -> dict:
    row = dict.fromkeys(RAW_TEXT_COLUMNS) | {
        "area_fips": fips, "own_code": "5", "industry_code": "10", "agglvl_code": "71",
        "size_code": "0", "year": year, "qtr": "A", "annual_avg_estabs_count": "2",
        "annual_avg_emplvl": "10", "total_annual_wages": wages}
    return row | values


def raw_table(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_TEXT_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS))


def test_gaps_of_codes_outside_the_period_and_of_malformed_years(spark):
    facts = spark.createDataFrame([("a", "2010"), ("b", "20O1"), ("c", "1983"), ("c", "20O1")], KEYS)
    got = set(rows_of(coverage.coverage_gaps(facts)))
    assert got == {("a", 1983, 2009, "leading", 0), ("b", 1983, 2009, "leading", 0),
                   ("c", 1984, 2009, "trailing", 1)}
    assert rows_of(coverage.balance_summary(facts)) == [(3, 0, 3)]


def test_a_year_without_wages_adds_up_to_nothing(spark):
    facts = spark.createDataFrame([("a", "1990", None), ("a", "1991", "5")], f"{KEYS}, tot_wages string")
    totals = spark.createDataFrame([("1990", 0), ("1991", 5)], "year string, tot_wages long")
    assert set(rows_of(panel.totals_conservation(facts, totals))) \
        == {("1990", 0, 0, True), ("1991", 5, 5, True)}


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(" a b ", ""), ('He said "x", ok', None), ("two\nlines\r\nmore", "back\\slash"),
            ("plain", "'"), (None, "NA")]
    df = spark.createDataFrame(rows, "x string, y string")
    write_headed_csv(df, f"{tmp_path}/out")
    assert set(rows_of(read_headed_csv(spark, f"{tmp_path}/out", ["x", "y"], None))) == set(rows)
    by_hand = 'x,y\r\n"He said ""x"", ok", b \r\n"",\r\n'
    (tmp_path / "hand.csv").write_bytes(by_hand.encode())
    assert rows_of(read_headed_csv(spark, f"{tmp_path}/hand.csv", null_token=None)) \
        == [('He said "x", ok', " b "), ("", None)]


def test_conflicting_patches_matter_only_for_rows_that_exist(spark):
    patches = spark.createDataFrame(
        [("01001", "1990", "recode", "01003"), ("01001", "1990", "recode", "01005"),
         ("01007", "1990", "delete", None), ("01007", "1990", "recode", "01009")],
        f"{KEYS}, action string, new_fips string")
    other = raw_table(spark, [raw_row("01001", "1991"), raw_row("01007", "1990")])
    assert [r["area_fips"] for r in clean.patch_keyed_rows(other, patches).collect()] == ["01001"]
    with pytest.raises(PySparkException, match="conflicting recode"):
        clean.patch_keyed_rows(raw_table(spark, [raw_row()]), patches).collect()


def write_archive(folder, year, rows, columns=RAW_TEXT_COLUMNS):
    text = io.StringIO()
    out = csv.writer(text)
    out.writerow(columns)
    out.writerows([[r[c] for c in columns] for r in rows])
    with zipfile.ZipFile(f"{folder}/{year}.zip", "w") as z:
        z.writestr("data.csv", text.getvalue())
    return year, f"{year}.zip", "data.csv"


def test_from_archives_to_panel_with_the_built_in_rules(spark, tmp_path):
    # 51560 maps to 51005 under the built-in rules.
    rows = [raw_row("51560"), raw_row("51560"), raw_row("51005", wages="7"), raw_row("02001")]
    manifest = [write_archive(tmp_path, 1990, rows)]
    got = county.panel_from_archives(spark, str(tmp_path), manifest=manifest)
    by_key = {(r["year"], r["fips"]): r["tot_wages"] for r in got.collect()}
    assert by_key["1990", "51005"] == 107 and ("1990", "51560") not in by_key
    later = [raw_row(year="1991"), raw_row(year="1991", wages="1")]
    manifest.append(write_archive(tmp_path, 1991, later))
    with pytest.raises(PySparkException, match="two different rows"):
        county.panel_from_archives(spark, str(tmp_path), manifest=manifest)


def test_rows_that_differ_in_where_a_value_is_missing_are_two_rows(spark):
    rows = spark.createDataFrame([("a", "5", None), ("a", None, "5"), ("b", None, "5"), ("b", None, "5")],
                                 "code string, one string, two string")
    alike = clean.sole_records(rows.where("code = 'b'"), ["code"], ["two"])
    assert rows_of(alike) == [("b", "5")]
    with pytest.raises(PySparkException, match="two different rows for record a"):
        clean.sole_records(rows, ["code"], ["two"]).collect()


def test_an_archive_must_have_every_column(spark, tmp_path):
    fewer = [c for c in RAW_TEXT_COLUMNS if c != "own_code"]
    manifest = [write_archive(tmp_path, 1990, [raw_row()], fewer)]
    with pytest.raises(PySparkException, match="own_code"):
        read_annual_archives(spark, str(tmp_path), manifest).collect()
    row = read_annual_archives(spark, str(tmp_path), manifest, optional=["own_code"]).first()
    assert row["own_code"] is None and row["area_fips"] == "01001"


def test_location_quotients_by_hand(spark):
    rows = spark.createDataFrame(
        [("1990", "a", "11", 30), ("1990", "a", "22", 10), ("1990", "b", "11", 10),
         ("1990", "b", "22", 50), ("1990", "c", "11", 0), ("1990", "a", "111", 99)],
        "year string, fips string, industry_code string, emp long")
    got = {(r["fips"], r["industry_code"]): r["lq"] for r in industry.location_quotients(rows).collect()}
    assert got["a", "11"] == pytest.approx((30 / 40) / (40 / 100))
    assert got["b", "22"] == pytest.approx((50 / 60) / (60 / 100))
    assert got["c", "11"] is None and len(got) == 5


def test_only_the_wanted_years_are_read(spark):
    s = Stages(spark, data_dir("sf0.001"), keep=(), years=["2000"])
    plan = s.panel._jdf.queryExecution().toString()
    assert "year" in plan.split("PushedFilters:")[1].split("ReadSchema")[0]
    everything = Stages(spark, data_dir("sf0.001"), keep=()).panel
    assert set(rows_of(s.panel)) == set(rows_of(everything.where("year = '2000'")))


def test_class_limits_never_move_geometry_by_year(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        s = Stages(spark, data_dir("sf0.001"))
        layer = maps.map_layers_all_years(s.inputs.county_shapes, s.panel)
        plan = layer._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The outermost join attaches the geometry, by the shape's own id.
    assert "geo_id" in next(line for line in plan.splitlines() if "Join" in line)


def test_any_series_on_stable_codes(spark):
    rows = spark.createDataFrame(
        [("a", "1990", "5", "10.5", "1"), ("b", "1990", None, "20", "3"), ("b", "1990", "1", None, "9"),
         ("x", "1990", "7", "1", "1"), ("a", "1991", None, "2", "0")],
        "area string, time string, total string, mean string, weight string")
    xw = spark.createDataFrame([("a", "1990", "a"), ("b", "1990", "a"), ("a", "1991", "a")],
                               f"{KEYS}, new_fips string")
    merged, unmatched = series.harmonize(rows, xw, ["total"], {"mean": "weight"}, "area", "time")
    assert set(rows_of(merged)) == {("1990", "a", 6, 70.5 / 4), ("1991", "a", 0, None)}
    assert [r["area"] for r in unmatched.collect()] == ["x"]


def test_a_period_merges_only_what_changed_in_it(spark):
    years = [1990, 1991]
    facts = spark.createDataFrame(
        [(c, str(y)) for c in ("01001", "01003", "01005", "01007", "01009", "01011") for y in years
         if (c, y) != ("01003", 1991)], KEYS)
    rules = spark.createDataFrame(
        [("01003", "01001", "merged"), ("01007", "01005", "merged earlier"),
         ("01011", "01009", preset.CITY_REASON)], "fips string, new_fips string, reason string")
    notices = spark.createDataFrame(
        [(1, "1980s", "(01-005) and (01-007)"), (2, "1990s", "(01-005) alone")],
        "notice_id long, decade string, text string")
    kept = crosswalk.rules_for_period(facts, rules, notices, years)
    assert {r["fips"] for r in kept.collect()} == {"01003", "01011"}
    backfill = spark.createDataFrame([("01003", "01001", 1985, 1995), ("01007", "01005", 1985, 1995)],
                                     "fips string, new_fips string, first_year int, last_year int")
    got = {(r["fips"], r["year"]): r["new_fips"] for r in
           crosswalk.crosswalk_for_period(facts, kept, backfill, years).collect()}
    assert got["01003", "1991"] == "01001" and got["01007", "1990"] == "01007" and len(got) == 12


def test_shares_of_members_add_up_to_the_unit(spark):
    totals = spark.createDataFrame([("1990", "a", 4, 100, 1000), ("1991", "a", 4, 90, 900)],
                                   "year string, fips string, estabs long, emp long, tot_wages long")
    xw = spark.createDataFrame([(c, y, "a") for c in "abc" for y in ("1990", "1991")],
                               f"{KEYS}, new_fips string")
    people = spark.createDataFrame([("a", 1989, 30), ("a", 1990, None), ("b", 1990, 10), ("b", 1990, 10)],
                                   "fips string, year int, population long")
    ring = [[(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)]]
    versions = spark.createDataFrame(
        [("v1", "", "a", 1983, 1990, ring), ("v0", "", "a", 1985, 1990, ring), ("v2", "", "b", 1991, 2009, None)],
        "version_id string, state string, county string, first_year int, last_year int, "
        "geometry array<array<struct<x:double,y:double>>>")
    got = {(r["fips"], r["year"]): r for r in
           maps.weighted_reverse_crosswalk(totals, xw, people, versions).collect()}
    assert [got[c, "1990"]["share"] for c in "abc"] == [0.75, 0.25, 0.0]
    assert [got[c, "1991"]["emp"] for c in "abc"] == pytest.approx([30.0] * 3)
    assert got["a", "1990"]["geometry"] is not None and got["a", "1991"]["geometry"] is None
    assert rows_of(maps.boundaries_by_year(versions).where("fips = 'a' and year = '1990'")) \
        == [("a", "1990", "v0")]


def test_rules_drafted_from_notices_gaps_and_borders(spark):
    def square(x, width=1.0):
        return [[(x, 0.0), (x, 1.0), (x + width, 1.0), (x + width, 0.0), (x, 0.0)]]

    years = [1983, 1984, 1985]
    observed = {"a": years, "b": years, "c": [1983], "d": years, "e": [1984], "f": years, "g": [1985]}
    facts = spark.createDataFrame([(c, str(y)) for c, ys in observed.items() for y in ys], KEYS)
    gaps = coverage.coverage_gaps(facts, years)
    edges = spark.createDataFrame([("f", "g")], "a string, b string")
    # c lies between b and d; e borders nothing.
    versions = spark.createDataFrame(
        [("", c, square(x)) for c, x in (("b", 0.0), ("c", 1.0), ("d", 2.0), ("e", 9.0))]
        + [("", "b", [[(0.0, 1.0), (0.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0), (0.0, 1.0)]])],
        "state string, county string, geometry array<array<struct<x:double,y:double>>>")
    borders = maps.shared_borders(versions, lineage.unexplained_gaps(gaps, edges))
    links = lineage.gap_links(facts, gaps, edges, borders)
    assert rows_of(links) == [("c", "b")]
    assert set(rows_of(lineage.draft_rules(facts, gaps, edges, links))) \
        == {("c", "b", "gap"), ("g", "f", "change notice")}


def box(x0, y0, x1, y1, clockwise=True):
    ring = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return [{"x": float(x), "y": float(y)} for x, y in (ring if clockwise else ring[::-1])]


@pytest.mark.parametrize(("a", "b", "area"), [
    ([box(0, 0, 4, 4)], [box(0, 0, 4, 4)], 16),
    ([box(0, 0, 4, 4)], [box(4, 0, 8, 4)], 0),
    ([box(0, 0, 4, 4)], [box(2, 2, 6, 6)], 4),
    ([box(0, 0, 4, 4), box(1, 1, 3, 3, clockwise=False)], [box(0, 0, 2, 4)], 6),
    ([box(0, 0, 4, 4), box(4, 0, 6, 4)], [box(3, 1, 5, 2)], 2),
    ([[{"x": x, "y": y} for x, y in ((0., 0.), (2., 4.), (4., 0.), (0., 0.))]],
     [[{"x": x, "y": y} for x, y in ((0., 4.), (4., 4.), (2., 0.), (0., 4.))]], 4),
])
def test_common_area(a, b, area):
    assert overlap.common_area(overlap.edges_of(a), overlap.edges_of(b)) == pytest.approx(area)


def test_land_that_moved(spark):
    def ring(x0, x1):
        return [[(x0, 40.0), (x0, 41.0), (x1, 41.0), (x1, 40.0), (x0, 40.0)]]

    versions = spark.createDataFrame(
        [("a1", "", "a", 1983, 1990, ring(-95.0, -93.0)), ("a2", "", "a", 1991, 2009, ring(-95.0, -94.0)),
         ("b1", "", "b", 1991, 2009, ring(-94.0, -93.0)), ("c1", "", "c", 1983, 2009, ring(-93.0, -92.0)),
         ("d1", "", "d", 1983, 2009, None)],
        "version_id string, state string, county string, first_year int, last_year int, "
        "geometry array<array<struct<x:double,y:double>>>")
    got = {(r["from_fips"], r["to_fips"]): r["share"] for r in
           overlap.overlap_shares(versions, 1983, 2009).collect()}
    assert set(got) == {("a", "a"), ("a", "b"), ("c", "c")} and got["c", "c"] == 1
    assert got["a", "a"] == pytest.approx(0.5, abs=0.01)
    assert got["a", "a"] + got["a", "b"] == pytest.approx(1, abs=0.005)


def test_boundaries_apart_are_not_measured(spark):
    def ring(x):
        return [[(x, 40.0), (x, 40.05), (x + 0.05, 40.05), (x + 0.05, 40.0), (x, 40.0)]]

    versions = spark.createDataFrame(
        [(name, "", name, 1983, 2009, ring(-95.0 + 0.1 * k)) for k, name in enumerate("abc")],
        "version_id string, state string, county string, first_year int, last_year int, "
        "geometry array<array<struct<x:double,y:double>>>")
    got = rows_of(overlap.overlap_shares(versions, 1983, 2009, least=0.0))
    assert sorted(got) == [("a", "a", 1.0), ("b", "b", 1.0), ("c", "c", 1.0)]
