"""The US county preset on a full-size skeleton of county codes.

The skeleton is made up for the test: the 87 codes of the preset rules plus
3,025 unused codes, all present in every year except the nine codes whose
coverage is known to be partial.  The preset must give 3,112 codes, 3,103
seen every year, 3,061 stable units and 74 backfilled cells.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from geopanel import preset
from geopanel.operators import coverage, crosswalk, panel

# Years in which the nine partially covered codes have data.
PARTIAL = {
    "08014": range(2002, 2010),
    "12025": range(1983, 1990),
    "12086": range(1990, 2010),
    "31115": [*range(1983, 1990), *range(2001, 2010)],
    "31117": [*range(1983, 1990), *range(2001, 2010)],
    "48033": [*range(1983, 1990), *range(2001, 2010)],
    "48301": [*range(1983, 1990), *range(2001, 2010)],
    "51560": [*range(1983, 1990), 2001],
    "51780": range(1983, 1990),
}


def _skeleton(spark):
    preset_codes = sorted({c for r in preset.US_COUNTY_RULES for c in r[:2]})
    unused = spark.range(3025).select(
        F.format_string("%02d%03d", (F.col("id") / 400).cast("int") + 80,
                        (F.col("id") % 400) + 1).alias("fips"))
    codes = spark.createDataFrame([(c,) for c in preset_codes], "fips string").unionByName(unused)
    years = spark.range(1983, 2010).select(F.col("id").cast("string").alias("year"))
    cells = codes.join(years, how="cross")
    partial = spark.createDataFrame([(c, str(y)) for c, ys in PARTIAL.items() for y in ys],
                                    "fips string, year string")
    full = cells.where(~F.col("fips").isin(list(PARTIAL)))
    facts = full.unionByName(partial)
    return facts.select("fips", "year", F.lit("1").alias("estabs"), F.lit("2").alias("emp"),
                        F.lit("3").alias("tot_wages"))


def test_skeleton_reproduces_preset_counts(spark):
    rules, backfill, _ = preset.us_county_tables(spark)
    facts = _skeleton(spark).checkpoint()
    summary = coverage.balance_summary(facts).first()
    assert (summary["units"], summary["balanced"], summary["unbalanced"]) == (3112, 3103, 9)
    assert facts.count() == 83895
    assert crosswalk.backfill_keys(backfill).count() == 74
    xw = crosswalk.build_crosswalk(facts, rules, backfill).checkpoint()
    assert xw.count() == 83969
    assert xw.select("new_fips").distinct().count() == 3061
    p = panel.panel_from_facts(facts, xw)
    assert p.count() == 82647
    per_year = {r["year"]: r["w"] for r in p.groupBy("year").agg(F.sum("tot_wages").alias("w")).collect()}
    facts_per_year = {r["year"]: 3 * r["n"] for r in facts.groupBy("year").agg(F.count("*").alias("n")).collect()}
    assert per_year == facts_per_year
    uncovered = crosswalk.uncovered_cells(facts, rules, backfill)
    assert uncovered.count() == 48
    target_gaps = coverage.coverage_gaps(facts.where(F.col("fips") == "12086"))
    assert [(r["first"], r["last"]) for r in target_gaps.collect()] == [(1983, 1989)]
