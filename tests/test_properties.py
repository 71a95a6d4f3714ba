"""Laws of the crosswalk method on generated rows, and the shape of the plans."""

from __future__ import annotations

import contextlib
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from geopanel.operators import crosswalk, panel
from geopanel.plans import county
from tests.conftest import data_dir

codes = st.sampled_from([f"01{i:03d}" for i in range(1, 9)])
years = st.sampled_from(["1999", "2000", "2001"])
facts_rows = st.lists(st.tuples(codes, years, st.integers(0, 50), st.integers(0, 500),
                                st.integers(0, 10_000)), min_size=1, max_size=25,
                      unique_by=lambda r: (r[0], r[1]))
rule_rows = st.dictionaries(codes, codes, max_size=5)


@settings(max_examples=15, deadline=None)
@given(facts_rows, rule_rows)
def test_totals_conserved_and_remap_idempotent(spark, rows, rules):
    facts = spark.createDataFrame([(f, y, str(e), str(m), str(w)) for f, y, e, m, w in rows],
                                  "fips string, year string, estabs string, emp string, tot_wages string")
    r = spark.createDataFrame([(a, b, "") for a, b in rules.items()] or [("99999", "99999", "")],
                              "fips string, new_fips string, reason string")
    bf = spark.createDataFrame([], "fips string, new_fips string, first_year int, last_year int")
    xw = crosswalk.build_crosswalk(facts, r, bf)
    p = panel.panel_from_facts(facts, xw)
    by_year = {}
    for _, y, _, _, w in rows:
        by_year[y] = by_year.get(y, 0) + w
    got = {}
    for row in p.collect():
        got[row["year"]] = got.get(row["year"], 0) + row["tot_wages"]
    assert got == by_year
    once = crosswalk.remap_units(facts, r)
    twice = crosswalk.remap_units(once.select(once["new_fips"].alias("fips"), "year"), r)
    stable = {(row["fips"], row["year"]) for row in twice.collect()
              if row["fips"] not in rules}
    assert all(row["fips"] == row["new_fips"] for row in twice.collect()
               if (row["fips"], row["year"]) in stable)


def test_panel_does_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    first = sorted(tuple(r) for r in county.apply_crosswalk_panel(spark, folder).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in county.apply_crosswalk_panel(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def test_reverse_rows_are_crosswalk_rows_of_the_year(spark):
    folder = data_dir("sf0.001")
    rev = county.reverse_crosswalk(spark, folder)
    xw = county.build_unit_crosswalk(spark, folder)
    pnl = county.apply_crosswalk_panel(spark, folder)
    stable = {r["fips"] for r in pnl.where("year = '2000'").collect()}
    expected = {r["fips"] for r in xw.where("year = '2000'").collect() if r["new_fips"] in stable}
    assert {r["fips"] for r in rev.collect()} == expected


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_plans_push_filters_and_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    from geopanel.operators import clean, coverage
    from geopanel.sources.tables import Inputs
    t = Inputs(spark, folder)
    facts = clean.clean_facts(t.qcew_annual, t.row_patches)
    plan = _plan(facts)
    assert "PushedFilters: [IsNotNull(own_code), IsNotNull(agglvl_code), EqualTo(own_code,5)" in plan
    grid = _plan(coverage.presence_grid(facts))
    xw = crosswalk.build_crosswalk(facts, t.unit_rules, t.backfill_ranges)
    full = _plan(panel.panel_from_facts(facts, xw))
    for p in (plan, grid, full):
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert grid.count("Join") == plan.count("Join")


node = st.integers(0, 30).map(lambda i: f"{i:05d}")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(node, node), min_size=1, max_size=40))
def test_components_match_union_find(spark, edges):
    from geopanel.operators import lineage
    from tests.test_operators import _components_brute
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in lineage.connected_components(df).collect()}
    assert got == _components_brute(edges)


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c", "d"]),
                       st.sets(st.integers(1983, 2009), min_size=1, max_size=27), min_size=1))
def test_coverage_gaps_match_brute_force(spark, observed):
    from geopanel.operators import coverage
    from tests.test_operators import _gaps_brute
    from tests.conftest import assert_same_rows
    rows = [(f, str(y)) for f, ys in observed.items() for y in ys]
    facts = spark.createDataFrame(rows, "fips string, year string")
    got = [tuple(r) for r in coverage.coverage_gaps(facts).collect()]
    assert_same_rows(got, _gaps_brute(observed))
