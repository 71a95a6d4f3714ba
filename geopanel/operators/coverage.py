"""Which unit codes are observed in which years.

These reports show the unbalanced codes that the remap rules must fix: a
presence grid, counts of observed years, runs of missing years, and codes
that appear or vanish between years.

Everything starts from the distinct (fips, year) keys, found by a partial
aggregation, so each code carries at most one row per year into the
per-code windows below, however many raw rows it had.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel import preset


def observed_keys(facts: DataFrame, years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Distinct (fips, year) of the facts within the period, with the year as int.

    A year that is not a number lies in no period.
    """
    years = list(years)
    y = F.col("year").try_cast("int")
    return (facts.where(y.between(min(years), max(years)))
            .select("fips", y.alias("y")).distinct())


def presence_grid(facts: DataFrame, years: Iterable[int] = preset.YEARS,
                  prefix: str = "fips_") -> DataFrame:
    """One row per code, a 0/1 flag per year, and the number of years observed.

    Written as one conditional aggregation per year instead of a pivot, so
    the flags come out of a single hash aggregate with map-side combining.
    """
    years = list(years)
    labels = preset.year_labels(years)
    flags = [F.max(F.when(F.col("year") == lab, 1).otherwise(0)).cast("int").alias(f"{prefix}{y}")
             for y, lab in zip(years, labels)]
    grid = facts.select("fips", "year").groupBy("fips").agg(*flags)
    total = sum((F.col(f"{prefix}{y}") for y in years), F.lit(0))
    return grid.withColumn("num_years_observed", total.cast("int"))


def periods_observed(facts: DataFrame) -> DataFrame:
    """Per code, the number of distinct years with a fact row."""
    return (facts.groupBy("fips")
            .agg(F.count_distinct("year").cast("int").alias("num_years_observed")))


def outer_join_indicator(left: DataFrame, right: DataFrame, keys: list[str],
                         name: str = "side") -> DataFrame:
    """Full outer join of two key sets, labelling each key both/left_only/right_only."""
    lk = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    j = lk.join(rk, keys, "full")
    side = (F.when(F.col("_l") & F.col("_r"), "both")
            .when(F.col("_l"), "left_only").otherwise("right_only"))
    return j.select(*keys, F.coalesce(side, F.lit("right_only")).alias(name))


def presence_outer_join(facts: DataFrame, left_year: str, right_year: str) -> DataFrame:
    """Codes observed in either of two years, labelled by the side(s) they appear on."""
    return outer_join_indicator(facts.where(F.col("year") == left_year),
                                facts.where(F.col("year") == right_year), ["fips"])


def balance_summary(facts: DataFrame, years: Iterable[int] = preset.YEARS) -> DataFrame:
    """One row: number of codes, those observed every year, and the rest."""
    years = list(years)
    per_code = observed_keys(facts, years).groupBy("fips").agg(F.count("*").alias("n"))
    all_codes = facts.select("fips").distinct().join(per_code, "fips", "left")
    out = all_codes.agg(F.count("*").alias("units"),
                        F.count_if(F.col("n") == len(years)).alias("balanced"))
    return out.select(F.col("units").cast("long"), F.col("balanced").cast("long"),
                      (F.col("units") - F.col("balanced")).cast("long").alias("unbalanced"))


def coverage_gaps(facts: DataFrame, years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Each maximal run of missing years per code, labelled by where it lies.

    kind is ``leading`` when the run starts in the first year, ``trailing``
    when it ends in the last, else ``interior``.  A window over each code's
    observed years (at most one row per year) finds the interior runs; the
    first and last observed years give the leading and trailing ones.  A code
    seen only outside the period has one leading run over all of it.
    """
    years = list(years)
    first, last = min(years), max(years)
    keys = observed_keys(facts, years)
    w = Window.partitionBy("fips").orderBy("y")
    marked = keys.select("fips", "y",
                         F.lag("y").over(w).alias("prev"),
                         F.lead("y").over(w).alias("next"),
                         F.count("*").over(Window.partitionBy("fips")).alias("n"))
    interior = marked.where(F.col("prev").isNotNull() & (F.col("y") - F.col("prev") > 1)) \
        .select("fips", (F.col("prev") + 1).alias("first"), (F.col("y") - 1).alias("last"), "n")
    leading = marked.where(F.col("prev").isNull() & (F.col("y") > first)) \
        .select("fips", F.lit(first).alias("first"), (F.col("y") - 1).alias("last"), "n")
    trailing = marked.where(F.col("next").isNull() & (F.col("y") < last)) \
        .select("fips", (F.col("y") + 1).alias("first"), F.lit(last).alias("last"), "n")
    absent = facts.select("fips").distinct().join(keys, "fips", "left_anti").select(
        "fips", F.lit(first).alias("first"), F.lit(last).alias("last"),
        F.lit(0).cast("long").alias("n"))
    runs = interior.unionByName(leading).unionByName(trailing).unionByName(absent)
    kind = (F.when(F.col("first") == first, "leading")
            .when(F.col("last") == last, "trailing").otherwise("interior"))
    return runs.select("fips", F.col("first").cast("int"), F.col("last").cast("int"),
                       kind.alias("kind"), F.col("n").cast("int").alias("years_observed"))


def code_change_events(facts: DataFrame, years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Codes that appear or disappear from one year to the next.

    One row per (fips, year) for years after the first: ``appears`` when the
    code has a row in the year but not the year before, ``disappears`` when it
    had one the year before but not in the year.
    """
    years = list(years)
    first, last = min(years), max(years)
    keys = observed_keys(facts, years)
    w = Window.partitionBy("fips").orderBy("y")
    marked = keys.select("fips", "y", F.lag("y").over(w).alias("prev"),
                         F.lead("y").over(w).alias("next"))
    appears = marked.where((F.col("y") > first)
                           & (F.col("prev").isNull() | (F.col("prev") != F.col("y") - 1))) \
        .select("fips", F.col("y").alias("yy"), F.lit("appears").alias("event"))
    vanishes = marked.where((F.col("y") < last)
                            & (F.col("next").isNull() | (F.col("next") != F.col("y") + 1))) \
        .select("fips", (F.col("y") + 1).alias("yy"), F.lit("disappears").alias("event"))
    return appears.unionByName(vanishes).select(
        "fips", F.format_string("%04d", F.col("yy")).alias("year"), "event")
