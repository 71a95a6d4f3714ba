"""Applying the crosswalk: the panel on stable codes, and what is read from it.

The panel has one row per (year, stable code) of the crosswalk.  Measures are
summed after re-keying and ratios are recomputed from the sums, never summed.

Plan shape: the crosswalk is already grouped on (fips, year), so the join to
the facts shuffles only the facts; partial sums run before the exchange on
(year, new_fips), so a stable unit with very many members never reaches one
task as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions import code_prefix, ratio_whole, strict_whole_number


def apply_crosswalk(facts: DataFrame, crosswalk: DataFrame,
                    measures: Iterable[str] = preset.PANEL_SUMS) -> DataFrame:
    """Re-keys facts to stable codes and sums the measures.

    One row per distinct (year, new_fips) of the crosswalk, output as
    ``year, fips`` and one long column per measure.  Text measures are read as
    numbers (``123.0`` is 123); nulls add nothing and a group with no values
    sums to 0, so crosswalk rows without facts give zeros.  Facts without a
    crosswalk row are dropped; :mod:`geopanel.operators.series` lists such
    rows for a second series before they are lost.
    """
    measures = list(measures)
    nums = facts.select("fips", "year",
                        *[strict_whole_number(m, m).alias(m) for m in measures])
    joined = crosswalk.select("fips", "year", "new_fips").join(nums, ["fips", "year"], "left")
    summed = joined.groupBy("year", "new_fips").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures])
    return summed.select("year", F.col("new_fips").alias("fips"), *measures)


def panel_from_facts(facts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The stable-unit panel: sums plus average annual pay.

    Columns: year, fips, estabs, emp, tot_wages, avg_annual_pay.
    avg_annual_pay is tot_wages / emp rounded half to even, null when emp is 0.
    """
    sums = apply_crosswalk(facts, crosswalk)
    return sums.withColumn("avg_annual_pay", ratio_whole("tot_wages", "emp"))


def unit_ratios(panel: DataFrame) -> DataFrame:
    """Average annual pay and average establishment size per panel row."""
    return panel.select("year", "fips",
                        ratio_whole("tot_wages", "emp").alias("avg_annual_pay"),
                        ratio_whole("emp", "estabs").alias("avg_size_estabs"))


def with_avg_size(panel: DataFrame) -> DataFrame:
    """Adds avg_size_estabs = emp / estabs, rounded half to even."""
    return panel.withColumn("avg_size_estabs", ratio_whole("emp", "estabs"))


def period_slice(panel: DataFrame, period: str, column: str = "year") -> DataFrame:
    """Rows of one period."""
    return panel.where(F.col(column) == F.lit(period))


def reverse_crosswalk(panel: DataFrame, crosswalk: DataFrame, period: str) -> DataFrame:
    """Copies each stable unit's values to every member code, for one period.

    One row per crosswalk row of the period whose stable code has a panel row.
    Totals repeat once per member, so these rows must never be summed.
    """
    p = period_slice(panel, period).withColumnRenamed("fips", "new_fips")
    x = period_slice(crosswalk, period).select("year", "new_fips", "fips")
    return p.join(x, ["year", "new_fips"], "inner").select(
        "year", "new_fips", "fips", *[c for c in p.columns if c not in ("year", "new_fips")])


def year_over_year(panel: DataFrame, measure: str = "emp") -> DataFrame:
    """Change of a measure from the previous calendar year, per stable unit.

    The previous year is found by an equi-join on (fips, year - 1) rather than
    a window, so only rows whose unit has a row in the previous year appear.
    """
    cur = panel.select("year", "fips", measure)
    prev = panel.select(
        F.format_string("%04d", F.col("year").cast("int") + 1).alias("year"), "fips",
        F.col(measure).alias(f"prev_{measure}"))
    j = cur.join(prev, ["year", "fips"], "inner")
    change = F.col(measure) - F.col(f"prev_{measure}")
    return j.select(
        "year", "fips", measure, f"prev_{measure}",
        change.alias(f"{measure}_change"),
        F.when(F.col(f"prev_{measure}") != 0,
               100.0 * change / F.col(f"prev_{measure}")).alias(f"{measure}_pct_change"))


def top_growth(panel: DataFrame, first: str = "1983", last: str = "2009",
               n: int = 10) -> DataFrame:
    """The ``n`` stable units with the largest growth of emp from first to last.

    Units need rows in both years and emp above 0 in the first.  The top ``n``
    is taken with a global ordering limit, which Spark runs as a per-partition
    top-n followed by a merge of ``n`` rows per partition.
    """
    a = panel.where(F.col("year") == first).select("fips", F.col("emp").alias(f"emp_{first}"))
    b = panel.where(F.col("year") == last).select("fips", F.col("emp").alias(f"emp_{last}"))
    j = a.join(b, "fips").where(F.col(f"emp_{first}") > 0)
    g = j.withColumn("growth", F.col(f"emp_{last}") / F.col(f"emp_{first}") - 1)
    top = g.orderBy(F.col("growth").desc(), F.col("fips").asc()).limit(n)
    w = Window.orderBy(F.col("growth").desc(), F.col("fips").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fips",
                      f"emp_{first}", f"emp_{last}", "growth")


def state_year_rollup(panel: DataFrame, measures: Iterable[str] = preset.PANEL_SUMS) -> DataFrame:
    """Sums per (year, state) plus an all-states row per year (state null).

    ``rollup`` computes both levels from one partial aggregation.
    """
    measures = list(measures)
    withstate = panel.withColumn("state", code_prefix("fips"))
    out = (withstate.rollup("year", "state")
           .agg(*[F.sum(m).cast("long").alias(m) for m in measures],
                F.grouping_id().alias("_g")))
    return out.where(F.col("_g") < 3).select("year", "state", *measures)


def totals_conservation(facts: DataFrame, panel: DataFrame, measure: str = "tot_wages") -> DataFrame:
    """Per fact year: the measure's total in the facts and in the panel.

    Nulls add nothing, so a year without any value totals 0.  Returns
    ``year, facts_wages, panel_wages, equal``.
    """
    f = facts.groupBy("year").agg(F.coalesce(
        F.sum(strict_whole_number(measure, measure)), F.lit(0)).alias("facts_wages"))
    p = panel.groupBy("year").agg(F.sum(measure).alias("panel_wages"))
    j = f.join(p, "year", "left")
    return j.select("year", F.col("facts_wages").cast("long"), F.col("panel_wages").cast("long"),
                    F.coalesce(F.col("facts_wages") == F.col("panel_wages"),
                               F.col("facts_wages").isNull() & F.col("panel_wages").isNull())
                    .alias("equal"))


def panel_balance(facts: DataFrame, crosswalk: DataFrame, panel: DataFrame,
                  years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Per stable unit: panel rows, years with real data, and whether balanced."""
    n_years = len(list(years))
    present = panel.groupBy("fips").agg(F.count("*").cast("int").alias("years_present"))
    mapped = (facts.select("fips", "year").distinct()
              .join(crosswalk, ["fips", "year"], "inner")
              .groupBy(F.col("new_fips").alias("fips"))
              .agg(F.count_distinct("year").cast("int").alias("years_with_data")))
    j = present.join(mapped, "fips", "left")
    with_data = F.coalesce(F.col("years_with_data"), F.lit(0)).cast("int")
    return j.select("fips", "years_present", with_data.alias("years_with_data"),
                    (with_data == n_years).alias("balanced"))


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two panels: ``year, fips, change`` and old and new values.

    ``change`` is ``added``, ``removed`` or ``changed``.  A row that only one panel has
    has nulls for the other.
    """
    names = [*preset.PANEL_SUMS, "avg_annual_pay"]
    sums = F.struct(*preset.PANEL_SUMS)
    before = old.select("year", "fips", F.struct(*names).alias("o"), sums.alias("old_sums"))
    after = new.select("year", "fips", F.struct(*names).alias("n"), sums.alias("new_sums"))
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").otherwise("changed")
    return before.join(after, ["year", "fips"], "full").where("not old_sums <=> new_sums").select(
        "year", "fips", change.alias("change"),
        *[F.col(side)[n].alias(f"{name}_{n}") for n in names for side, name in (("o", "old"), ("n", "new"))])


def split_share_drift(facts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """How far a merged unit, split by an earlier year's shares, is from its members' real jobs.

    Every earlier year is tried for every later one in which a unit has the same two or
    more members with jobs known, and totals above 0.  Returns ``fips, years_apart,
    pairs`` (of years) and ``error``: misplaced jobs over all jobs of the later years,
    0 when shares never change and 2 at most.
    """
    jobs = facts.select("fips", "year", strict_whole_number("emp", "emp").alias("emp")).where("emp is not null") \
        .groupBy("fips", "year").agg(F.sum("emp").alias("emp"))
    members = crosswalk.join(jobs, ["fips", "year"]).select("new_fips", "fips", F.col("year").cast("int"), "emp")
    units = members.groupBy("new_fips", "year").agg(F.sort_array(F.collect_list("fips")).alias("codes"),
                                                    F.sum("emp").alias("total")) \
        .where((F.size("codes") > 1) & (F.col("total") > 0))
    known = members.join(units, ["new_fips", "year"])
    early = known.select("new_fips", "fips", "codes", F.col("year").alias("first"),
                         (F.col("emp") / F.col("total")).alias("share"))
    both = known.join(early, ["new_fips", "fips", "codes"]).where("first < year")
    return both.groupBy(F.col("new_fips").alias("fips"), (F.col("year") - F.col("first")).alias("years_apart")) \
        .agg(F.count_if(F.col("fips") == F.col("codes")[0]).alias("pairs"),
             (F.sum(F.abs(F.col("total") * F.col("share") - F.col("emp"))) / F.sum("emp")).alias("error"))
