"""Land that moved between neighbours without leaving a gap in the data.

When a part of one unit goes to its neighbour, both codes stay, but one series
falls to a new level in the same year in which the other rises by as much.  Each
code's series is compared with a steady trend that has one step, for every year
the step could be in; falls and rises of neighbours are then matched.

Chance can match a fall with a neighbour that happens to rise.  As often it finds a
neighbour that happens to fall by that amount, which no move of land explains, so
those matches are counted to estimate the rate of false alarms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.session import ship_package

# Years that a level must last before and after a step.
LEAST_YEARS = 3
# Steps in standard errors: a fall that needs an explanation, and a rise that can be one.
# The fall shows alone; the rise is mostly a smaller part of its unit.
LEAST_FALL = 5.0
LEAST_RISE = 2.5
# The rise may be this much smaller or greater than the fall.
AMOUNT_RATIO = 2.5


def step_fits(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every series (row) and first year of a new level: step, its error, and gain.

    ``logs`` are logarithms of yearly values.  A straight line with a step is fitted by
    least squares; the gain is how much better it fits than a line alone.  The columns
    stand for the years ``LEAST_YEARS`` to ``n - LEAST_YEARS`` of n.
    """
    n = logs.shape[1]
    line = np.stack([np.ones(n), np.arange(n)], axis=1)
    beside_line = np.eye(n) - line @ np.linalg.pinv(line)
    left = logs @ beside_line
    starts = np.arange(LEAST_YEARS, n - LEAST_YEARS + 1)
    shapes = (np.arange(n) >= starts[:, None]) @ beside_line
    size = (shapes ** 2).sum(axis=1)
    steps = left @ shapes.T / size
    alone = (left ** 2).sum(axis=1)[:, None]
    # A series without any noise would have infinite gains.
    rest = np.maximum(alone - steps ** 2 * size, 1e-12 * n)
    return steps, np.sqrt(rest / (n - 3) / size), np.log(np.maximum(alone, 1e-12 * n) / rest)


def _steps(first_year: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.array(batch.column(1).to_pylist(), dtype=np.float64)
            steps, errors, gains = step_fits(np.log(values))
            row, k = np.nonzero(np.abs(steps) >= LEAST_RISE * errors)
            at = k + LEAST_YEARS
            moved = values[row, at] * -np.expm1(-steps[row, k])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(first_year + at, pa.int32()), pa.array(moved),
                 pa.array(steps[row, k] / errors[row, k]), pa.array(gains[row, k])],
                ["fips", "year", "moved", "errors", "gain"])
    return run


def level_steps(series: DataFrame, years: Iterable[int], value: str = "population") -> DataFrame:
    """Possible steps in each code's series: ``fips, year, moved, errors, gain``.

    ``series`` has ``fips``, ``year`` and ``value``.  ``moved`` is the change of level in
    the unit of the series, ``errors`` the step in standard errors.  A code takes part if
    it has a value above 0 in every one of ``years``; others show their changes as gaps.
    """
    ship_package(series.sparkSession)
    years = sorted(years)
    yearly = series.where(F.col("year").between(years[0], years[-1]) & (F.col(value) > 0)) \
        .groupBy("fips", "year").agg(F.max(value).cast("double").alias("v"))
    whole = yearly.groupBy("fips").agg(F.sort_array(F.collect_list(F.struct("year", "v"))).alias("s")) \
        .where(F.size("s") == len(years)).select("fips", F.col("s.v").alias("v"))
    return whole.mapInArrow(_steps(years[0]), "fips string, year int, moved double, errors double, "
                            "gain double")


def matched_steps(steps: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each clear fall with the neighbour whose step of that year matches it best.

    ``neighbours`` has ``a, b``, a row per pair.  Returns ``from_fips, to_fips, year,
    rises``; where ``rises`` is false the neighbour fell too, by chance.  A code has at
    most one row of either sort: its clearest.
    """
    ways = neighbours.select("a", "b").unionByName(neighbours.select(F.col("b").alias("a"),
                                                                     F.col("a").alias("b")))
    falls = steps.where(F.col("errors") <= -LEAST_FALL).select(
        F.col("fips").alias("from_fips"), "year", F.col("gain").alias("fall_gain"),
        (-F.col("moved")).alias("lost"))
    others = steps.select(F.col("fips").alias("to_fips"), "year", "gain", "moved")
    pairs = falls.join(ways.toDF("from_fips", "to_fips"), "from_fips").join(others, ["to_fips", "year"]) \
        .where(F.abs("moved").between(F.col("lost") / AMOUNT_RATIO, F.col("lost") * AMOUNT_RATIO))
    clearest = F.max_by(F.struct("to_fips", "year"), F.struct(F.col("gain") + F.col("fall_gain"), "to_fips"))
    return pairs.groupBy("from_fips", (F.col("moved") > 0).alias("rises")).agg(clearest.alias("m")) \
        .select("from_fips", "m.to_fips", "m.year", "rises")


def false_alarm_rate(matches: DataFrame) -> DataFrame:
    """One row: ``found`` moves, ``by_chance`` matches that no move explains, and their ratio.

    ``false_alarm_rate`` is null when nothing was found.  It is rather too high: a true
    partner mostly wins over a neighbour that rises by chance.
    """
    found = F.count_if("rises")
    chance = F.count_if(~F.col("rises"))
    return matches.agg(found.alias("found"), chance.alias("by_chance"),
                       F.try_divide(chance, found).alias("false_alarm_rate"))
