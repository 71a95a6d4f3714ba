"""Exact quantiles of any measure, in memory that doesn't grow with the data.

The values of a group are sorted and their weights summed up to each of them.  A group
with very many values would take memory with its size, so the ranges its quantiles lie
in are narrowed down first: a range is divided into equal parts, the weight in each part
is summed, and the parts that hold a quantile are the next ranges.  This ends once a
range has few enough values to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.session import checkpoint_dir

PARTS = 4096

# Sorting so many values of a group takes about 10 MB.
SORTED_VALUES = 100_000


def exact_quantiles(rows: DataFrame, keys: Iterable[str], value: str, weight: str,
                    percents: Iterable[int]) -> DataFrame:
    """Weighted quantiles per group: ``keys``, ``total`` weight and ``p<percent>`` for each.

    A quantile is the smallest value for which the rows with that value or less hold at
    least ``percent`` percent of the group's weight; it is always the value of some row.
    Weights are whole numbers.  Rows without a value or without weight above 0 don't
    count, and a group without any others has no row.  Group keys may not be null.
    """
    checkpoint_dir(rows.sparkSession)
    keys, percents = list(keys), list(percents)
    # Rows of one value count as one, which also makes every later step cheaper.
    weighed = rows.where((F.col(weight) > 0) & F.col(value).isNotNull() & ~F.isnan(value)) \
        .groupBy(*keys, F.col(value).cast("double").alias("v")) \
        .agg(F.sum(weight).cast("decimal(38,0)").alias("w")).checkpoint()
    # A range has the group's weight below it and up to its end; the first is the whole group.
    ranges = weighed.groupBy(*keys).agg(
        F.sum("w").cast("decimal(38,0)").alias("total"), F.count("*").alias("values"),
        F.min("v").alias("lo"), F.max("v").alias("hi")) \
        .select("*", F.lit(0).cast("decimal(38,0)").alias("below"), F.col("total").alias("upto")).checkpoint()
    columns = ranges.columns
    few = (F.col("values") <= SORTED_VALUES) | (F.col("lo") == F.col("hi"))
    ready, left = ranges.where(few), ranges.where(~few)

    def reaches(sum_of_weight: str, percent: int) -> Column:
        upto = F.col(sum_of_weight)
        return (upto > 0) & (upto * 100 >= F.col("total") * percent)

    holds_quantile = reduce(or_, [reaches("upto", p) & ~reaches("below", p) for p in percents])
    while not left.isEmpty():
        part = F.least(F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * PARTS),
                       F.lit(PARTS - 1))
        parts = weighed.join(left, keys).where("v between lo and hi") \
            .groupBy(*keys, "total", F.col("below").alias("start"), part.alias("part")) \
            .agg(F.sum("w").alias("w"), F.count("*").alias("values"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        so_far = Window.partitionBy(*keys, "start").orderBy("part")
        found = parts.withColumn("upto", (F.col("start") + F.sum("w").over(so_far)).cast("decimal(38,0)")) \
            .withColumn("below", (F.col("upto") - F.col("w")).cast("decimal(38,0)")) \
            .where(holds_quantile).select(*columns).checkpoint()
        ready, left = ready.unionByName(found.where(few)), found.where(~few)

    so_far = Window.partitionBy(*keys, "below").orderBy("v")
    values = weighed.join(ready.where("lo < hi"), keys).where("v between lo and hi") \
        .select(*keys, "total", "v", (F.col("below") + F.sum("w").over(so_far)).alias("upto"))
    single = ready.where("lo = hi").select(*keys, "total", F.col("lo").alias("v"), "upto")
    return values.unionByName(single).groupBy(*keys).agg(
        F.first("total").cast("long").alias("total"),
        *[F.min(F.when(reaches("upto", p), F.col("v"))).alias(f"p{p}") for p in percents])
