"""Operators on small rows built here, checked against brute force or hand results."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from geopanel.operators import coverage, crosswalk, lineage, maps
from tests.conftest import assert_same_rows, rows_of

KEYS = "fips string, year string"


def test_crosswalk_conflict_fails(spark):
    facts = spark.createDataFrame([("01001", "2000")], KEYS)
    rules = spark.createDataFrame([("01001", "01003", "r")], "fips string, new_fips string, reason string")
    backfill = spark.createDataFrame([("01001", "01005", 2000, 2000)],
                                     "fips string, new_fips string, first_year int, last_year int")
    with pytest.raises(Exception, match="two targets"):
        crosswalk.build_crosswalk(facts, rules, backfill).collect()


def test_crosswalk_one_hop_reversed_and_repeats(spark):
    facts = spark.createDataFrame([("01001", "2000"), ("01003", "2000"), ("01003", "2000")], KEYS)
    rules = spark.createDataFrame([("01001", "01003", "r"), ("01001", "01003", "r"),
                                   ("01003", "01005", "r")],
                                  "fips string, new_fips string, reason string")
    backfill = spark.createDataFrame([("01001", "01003", 1999, 2000), ("01007", "01005", 2001, 1999)],
                                     "fips string, new_fips string, first_year int, last_year int")
    got = rows_of(crosswalk.build_crosswalk(facts, rules, backfill))
    assert_same_rows(got, [("01001", "2000", "01003"), ("01003", "2000", "01005"),
                           ("01001", "1999", "01003")])
    assert rows_of(crosswalk.reversed_ranges(backfill).select("fips")) == [("01007",)]


def test_rule_chains_and_cycle(spark):
    schema = "fips string, new_fips string, reason string"
    rules = spark.createDataFrame([("a", "b", ""), ("b", "c", ""), ("c", "d", ""), ("x", "y", "")],
                                  schema)
    got = rows_of(crosswalk.resolve_rule_chains(rules))
    assert_same_rows(got, [("a", "d", 3), ("b", "d", 2), ("c", "d", 1), ("x", "y", 1)])
    long_chain = spark.createDataFrame([(f"{i:05d}", f"{i + 1:05d}", "") for i in range(37)], schema)
    got = {r["fips"]: (r["final_fips"], r["hops"])
           for r in crosswalk.resolve_rule_chains(long_chain).collect()}
    assert got == {f"{i:05d}": ("00037", 37 - i) for i in range(37)}
    for cycle in ([("a", "b", ""), ("b", "a", "")],
                  [("x", "a", ""), ("a", "b", ""), ("b", "c", ""), ("c", "a", "")]):
        with pytest.raises(Exception, match="returns to"):
            crosswalk.resolve_rule_chains(spark.createDataFrame(cycle, schema)).collect()


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent if any(n in e for e in edges if e[0] != e[1])}


@pytest.mark.parametrize("edges", [
    [(f"{i:05d}", f"{i + 1:05d}") for i in range(40)],                 # one long chain
    [("00005", "00001"), ("00001", "00003"), ("00003", "00005"),       # a cycle
     ("00009", "00007"), ("00011", "00011")],                          # and a self link
    [("00001", f"{i:05d}") for i in range(2, 30)] + [("00050", "00040")],  # a star
])
def test_connected_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in lineage.connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_derive_rules_prefers_shape_codes(spark):
    edges = spark.createDataFrame([("00001", "00002"), ("00003", "00002"), ("00007", "00008")],
                                  "a string, b string")
    preferred = spark.createDataFrame([("00003",), ("00009",)], "fips string")
    got = dict(rows_of(lineage.derive_rules(edges, preferred)))
    assert got == {"00001": "00003", "00002": "00003", "00003": "00003",
                   "00007": "00007", "00008": "00007"}


def test_change_edges_order_and_repeats(spark):
    # Invented notice text for the test.
    notices = spark.createDataFrame([
        (1, "A (12-345) joined B ( 12-346) and C (12-347); A (12-345) again, (12-348)."),
        (2, "Only (01-001) here."),
        (3, "A (12-345) joined B (12-347)"),
    ], "notice_id long, text string")
    got = rows_of(lineage.change_edges(notices))
    assert_same_rows(got, [(1, "12345", "12347"), (1, "12345", "12348"), (3, "12345", "12347")])


def _gaps_brute(observed, first=1983, last=2009):
    out = []
    for fips, years in observed.items():
        missing = [y for y in range(first, last + 1) if y not in years]
        runs, cur = [], []
        for y in missing:
            if cur and y != cur[-1] + 1:
                runs.append(cur)
                cur = []
            cur.append(y)
        if cur:
            runs.append(cur)
        for r in runs:
            kind = "leading" if r[0] == first else "trailing" if r[-1] == last else "interior"
            out.append((fips, r[0], r[-1], kind, len(years)))
    return out


def test_coverage_gaps_brute_force(spark):
    observed = {"a": {1983, 1984, 1990, 2009}, "b": {1990, 1991}, "c": set(range(1983, 2010)),
                "d": {2009}, "e": {1983}}
    rows = [(f, str(y)) for f, ys in observed.items() for y in ys]
    rows += [("a", "1990")]  # a repeated key
    facts = spark.createDataFrame(rows, KEYS)
    assert_same_rows(rows_of(coverage.coverage_gaps(facts)), _gaps_brute(observed))
    events = rows_of(coverage.code_change_events(facts))
    expected = []
    for f, ys in observed.items():
        for y in range(1984, 2010):
            if (y in ys) != (y - 1 in ys):
                expected.append((f, str(y), "appears" if y in ys else "disappears"))
    assert_same_rows(events, expected)


def test_presence_grid_flags(spark):
    facts = spark.createDataFrame([("a", "1983"), ("a", "2009"), ("a", "2009"), ("b", "1990")], KEYS)
    grid = {r["fips"]: r for r in coverage.presence_grid(facts).collect()}
    assert grid["a"]["fips_1983"] == 1 and grid["a"]["fips_2009"] == 1 and grid["a"]["fips_1990"] == 0
    assert grid["a"]["num_years_observed"] == 2 and grid["b"]["num_years_observed"] == 1


def _square(x0, y0, size=1.0):
    # Clockwise ring, first vertex repeated last.
    pts = [(x0, y0), (x0, y0 + size), (x0 + size, y0 + size), (x0 + size, y0), (x0, y0)]
    return [{"x": x, "y": y} for x, y in pts]


def test_adjacency_and_dissolve(spark):
    shapes = spark.createDataFrame([
        ("g1", "01", "001", [_square(0.0, 0.0)]),
        ("g2", "01", "002", [_square(1.0, 0.0)]),
        ("g3", "01", "003", [_square(5.0, 5.0)]),
        ("g4", "01", "004", None),
    ], "geo_id string, state string, county string, geometry array<array<struct<x:double,y:double>>>")
    assert rows_of(maps.boundary_adjacency(shapes)) == [("g1", "g2")]
    xw = spark.createDataFrame([("01001", "2000", "01002"), ("01002", "2000", "01002"),
                                ("01003", "2000", "01003")], "fips string, year string, new_fips string")
    out = {r["new_fips"]: r for r in maps.dissolve_members(shapes, xw).collect()}
    merged = out["01002"]
    assert merged["members"] == ["01001", "01002"]
    assert len(merged["geometry"]) == 1
    ring = [(p["x"], p["y"]) for p in merged["geometry"][0]]
    assert ring[0] == ring[-1] and len(ring) == 7
    assert set(ring) == {(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0), (2.0, 0.0), (1.0, 0.0)}
    assert len(out["01003"]["geometry"]) == 1


def test_checked_errors_are_spark_errors(spark):
    df = spark.createDataFrame([("1x",)], "t string")
    from geopanel.functions import strict_whole_number
    with pytest.raises(PySparkException):
        df.select(strict_whole_number("t")).collect()
    from geopanel.functions import parse_whole_number
    got = spark.createDataFrame([("2.5",), ("3.5",), ("12.0",), ("x",), (None,)], "t string") \
        .select(parse_whole_number("t")).collect()
    assert [r[0] for r in got] == [2, 4, 12, None, None]


def test_impute_withheld_by_rate_levels(spark):
    from geopanel.operators import industry
    # Made-up industry records; "N" marks withheld values, delivered as zeros.
    rows = [
        ("01001", "2000", "11", "", 2, 20, 2000),
        ("01001", "2001", "11", "N", 3, 0, 0),      # neighbours 2000 and 2002
        ("01001", "2002", "11", "", 2, 40, 8000),
        ("01003", "2001", "11", "", 4, 8, 800),
        ("01005", "2001", "22", "N", 5, 0, 0),      # only the state level has 22 in 2001
        ("01007", "2001", "22", "", 1, 7, 70),
        ("02001", "1999", "33", "N", 1, 0, 0),      # no disclosed data anywhere
    ]
    df = spark.createDataFrame(rows, "fips string, year string, industry_code string, "
                                     "disclosure_code string, estabs long, emp long, tot_wages long")
    out = {(r["fips"], r["year"]): r for r in industry.impute_withheld(df).collect()}
    assert out[("01001", "2000")]["method"] == "reported"
    assert out[("01001", "2000")]["emp_estimate"] == 20
    a = out[("01001", "2001")]
    assert a["method"] == "neighbour_years" and a["emp_estimate"] == 45    # 3 * 60 / 4
    assert a["wages_estimate"] == 7500                                     # 45 * 10000 / 60
    b = out[("01005", "2001")]
    assert b["method"] == "state_industry" and b["emp_estimate"] == 35    # 5 * 7 / 1
    c = out[("02001", "1999")]
    assert c["method"] is None and c["emp_estimate"] is None
    assert len(out) == len(rows)


def test_components_of_a_bridged_pair_of_stars(spark):
    # Found by a property test: one code linked to two otherwise separate groups.
    edges = [("00000", "00021"), ("00001", "00022"), ("00020", "00021"), ("00020", "00022")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in lineage.connected_components(df).collect()}
    assert got == {n: "00000" for n in ("00000", "00001", "00020", "00021", "00022")}


def test_hot_record_key_and_hot_stable_unit(spark):
    from pyspark.sql import functions as F

    from geopanel.operators import clean, panel
    # Made-up raw rows: one record key delivered in 10,000 versions, and 2,000
    # codes (states 10 to 13, counties 001-500) that all map to one stable code.
    versions = spark.range(10_000).select(
        F.lit("01001").alias("area_fips"), F.lit("5").alias("own_code"),
        F.lit("10").alias("industry_code"), F.lit("71").alias("agglvl_code"),
        F.lit("0").alias("size_code"), F.lit("2000").alias("year"), F.lit("A").alias("qtr"),
        F.col("id").cast("string").alias("annual_avg_estabs_count"),
        F.col("id").cast("string").alias("annual_avg_emplvl"),
        F.lit("1").alias("total_annual_wages"),
        F.lit(None).cast("string").alias("annual_avg_wkly_wage"),
        F.lit(None).cast("string").alias("avg_annual_pay"),
        (F.lit("2001-01-01").cast("timestamp_ntz") + F.make_interval(secs=F.col("id")))
        .alias("loaded_at"))
    members = spark.range(2_000).select(
        F.format_string("%02d%03d", F.col("id") % 4 + 10, (F.col("id") / 4).cast("int") + 1)
        .alias("area_fips"))
    member_rows = versions.drop("area_fips").limit(1).crossJoin(members)
    raw = versions.unionByName(member_rows.select(*versions.columns))
    patches = spark.createDataFrame([], "fips string, year string, action string, new_fips string")
    facts = clean.clean_facts(raw, patches)
    hot = facts.where("fips = '01001'").first()
    assert hot["emp"] == "9999"
    xw = facts.select("fips", "year", F.when(F.col("fips").startswith("1"), F.lit("19999"))
                      .otherwise(F.col("fips")).alias("new_fips"))
    p = {r["fips"]: r for r in panel.panel_from_facts(facts, xw).collect()}
    assert p["19999"]["tot_wages"] == 2_000
