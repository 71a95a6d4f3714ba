"""A second yearly series on the same stable codes: population by area.

The series follows its own code timeline, so its rows are mapped through the
crosswalk like the facts; rows the crosswalk cannot map are listed so that
they do not vanish unnoticed.  Averages whose parts are not available are
merged with a weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions import strict_whole_number, year_text
from geopanel.operators.crosswalk import distinct_rules


def series_in_period(series: DataFrame, years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Distinct rows of the series within the period, with ``year`` as four-digit text.

    Exact repeats count once.
    """
    years = list(years)
    s = series.distinct()
    return (s.where(F.col("year").cast("int").between(min(years), max(years)))
            .withColumn("year", year_text("year")))


def map_series(series: DataFrame, crosswalk: DataFrame,
               years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Series rows re-keyed to stable codes; rows without a crosswalk row drop out.

    Returns the series columns with ``fips`` replaced by the stable code.
    """
    s = series_in_period(series, years)
    x = crosswalk.select("fips", "year", "new_fips")
    j = s.join(x, ["fips", "year"], "inner")
    return j.drop("fips").withColumnRenamed("new_fips", "fips")


def weighted_mean(value: str, weight: str) -> Column:
    """sum(value * weight) / sum(weight) over rows where both are present.

    Null when no row has both, or when the weights sum to 0.
    """
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    num = F.sum(F.when(both, F.col(value) * F.col(weight)))
    den = F.sum(F.when(both, F.col(weight)))
    return F.when(den != 0, num / den)


def collapse_weighted(df: DataFrame, keys: list[str], value: str, weight: str,
                      name: str | None = None) -> DataFrame:
    """Merges an average per key group, weighting each row by ``weight``."""
    return df.groupBy(*keys).agg(weighted_mean(value, weight).alias(name or value))


def population_panel(series: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Population total, weighted mean age and mapped rows per (year, stable code)."""
    m = map_series(series, crosswalk)
    return m.groupBy("year", "fips").agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("population"),
        weighted_mean("mean_age", "population").alias("mean_age"),
        F.count("*").cast("long").alias("rows"))


def combine_series(panel: DataFrame, pop: DataFrame) -> DataFrame:
    """Employment and population on the same (year, stable code), full outer join."""
    p = panel.select("year", "fips", "emp")
    q = pop.select("year", "fips", "population")
    return p.join(q, ["year", "fips"], "full").select("year", "fips", "emp", "population")


def unmatched_keys(series: DataFrame, crosswalk: DataFrame,
                   years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Series keys in the period that the crosswalk cannot map.

    One row per (fips, year): the population of its distinct rows (null if
    all are null) and the number of distinct rows.
    """
    s = series_in_period(series, years)
    lost = s.join(crosswalk.select("fips", "year"), ["fips", "year"], "left_anti")
    return lost.groupBy("fips", F.col("year").cast("int").alias("year")).agg(
        F.sum("population").cast("long").alias("population"),
        F.count("*").cast("long").alias("rows"))


def per_capita(panel: DataFrame, pop: DataFrame, per: int = 1000) -> DataFrame:
    """Jobs per ``per`` residents for (year, fips) present in both tables."""
    j = panel.select("year", "fips", "emp").join(pop.select("year", "fips", "population"),
                                                 ["year", "fips"], "inner")
    rate = F.when(F.col("population") != 0, per * F.col("emp") / F.col("population"))
    return j.select("year", "fips", "emp", "population", rate.alias(f"emp_per_{per}"))


def harmonize(series: DataFrame, crosswalk: DataFrame, sums: Iterable[str],
              averages: Mapping[str, str], code: str = "fips",
              year: str = "year") -> tuple[DataFrame, DataFrame]:
    """Any yearly series on stable codes, and the rows the crosswalk cannot map.

    ``sums`` names the columns to add up, as whole numbers; ``averages`` maps
    each column to average to the column that weighs it.  Both may be number
    text.  The result has a row per (year, stable code) with a mapped row:
    ``year, fips``, then the named columns.
    """
    sums = list(sums)
    x = crosswalk.select(F.col("fips").alias("_code"), F.col("year").alias("_year"), "new_fips")
    matches = (F.col(code) == F.col("_code")) & (F.col(year) == F.col("_year"))
    pairs = [(f"_v{k}", f"_w{k}", v, w) for k, (v, w) in enumerate(averages.items())]
    numbers = series.join(x, matches).select(
        F.col("_year").alias("year"), F.col("new_fips").alias("fips"),
        *[strict_whole_number(c, c).alias(c) for c in sums],
        *[F.col(c).cast("double").alias(name) for v, w, a, b in pairs for name, c in ((v, a), (w, b))])
    merged = numbers.groupBy("year", "fips").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums],
        *[weighted_mean(v, w).alias(name) for v, w, name, _ in pairs])
    return merged, series.join(x, matches, "left_anti")


def partly_mapped_units(series: DataFrame, crosswalk: DataFrame, rules: DataFrame, value: str,
                        code: str = "fips", year: str = "year",
                        years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Stable units for which the crosswalk maps only some of the codes a series has.

    Their sums through the crosswalk are silently too low.  The other rows belong to the
    unit by the rules alone.  Exact repeats count once.  Returns ``year, fips`` (the
    stable code), ``mapped_codes, missing_codes, mapped_value, missing_value``; codes
    without a row in the series that year are on neither side.
    """
    rows = series_in_period(series.select(F.col(code).alias("fips"), F.col(year).alias("year"),
                                          F.col(value).alias("value")), years)
    targets = distinct_rules(rules).withColumnRenamed("new_fips", "target")
    placed = rows.join(crosswalk.select("fips", "year", "new_fips"), ["fips", "year"], "left") \
        .join(targets, "fips", "left")
    mapped = F.col("new_fips").isNotNull()

    def codes(side: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(side, F.col("code"))))

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("value"))), F.lit(0)).cast("long")

    units = placed.withColumnRenamed("fips", "code") \
        .groupBy("year", F.coalesce("new_fips", "target", "code").alias("fips")) \
        .agg(codes(mapped).alias("mapped_codes"), codes(~mapped).alias("missing_codes"),
             total(mapped).alias("mapped_value"), total(~mapped).alias("missing_value"))
    return units.where((F.size("mapped_codes") > 0) & (F.size("missing_codes") > 0))
