"""Every value the panel ever had, and when it held.

Late revisions change published panels for years.  With the history an analysis can
be repeated on the data as it was known on any day.

The panel is not computed again for each delivery.  A revision changes its panel row
by the difference from the version it replaces, so the row's values at any moment are
the sum of the differences up to then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions import ratio_whole, strict_whole_number
from geopanel.operators import clean
from geopanel.operators.crosswalk import backfill_keys, build_crosswalk

MEASURES = {source: name for source, name in preset.FACT_MEASURES.items() if name in preset.PANEL_SUMS}


def record_changes(raw: DataFrame, patches: DataFrame) -> DataFrame:
    """What each delivered version changes: ``fips, year, loaded_at`` and a difference per measure.

    The first version of a record changes everything by its own values.  Scope,
    exclusions and patches apply as in the clean facts; missing values count as 0.
    """
    scoped = clean.exclude_codes(clean.scope_filter(raw))
    versions = scoped.groupBy(*preset.RECORD_KEY, "loaded_at").agg(F.min(F.struct(*MEASURES)).alias("v"))
    in_turn = Window.partitionBy(*preset.RECORD_KEY).orderBy("loaded_at")

    def difference(source: str, name: str) -> F.Column:
        value = F.coalesce(strict_whole_number(f"v.{source}", name), F.lit(0))
        return (value - F.lag(value, 1, 0).over(in_turn)).alias(name)

    changes = versions.select("area_fips", "year", "loaded_at",
                              *[difference(source, name) for source, name in MEASURES.items()])
    return clean.patch_keyed_rows(changes, patches).withColumnRenamed("area_fips", "fips")


def panel_history(raw: DataFrame, patches: DataFrame, rules: DataFrame, backfill: DataFrame) -> DataFrame:
    """One row per panel row and unbroken time in which its sums stay the same.

    Returns ``year, fips, valid_from, valid_to``, the sums and ``avg_annual_pay``.
    ``valid_to`` is when the next values begin, null for the latest.  The history begins
    with the first delivery of ``raw``; patches, rules and backfill ranges are taken to
    have been the same throughout.  Rows that only a backfill range gives are there,
    with zeros, from that beginning.
    """
    names = list(MEASURES.values())
    changes = record_changes(raw, patches).checkpoint()
    crosswalk = build_crosswalk(changes, rules, backfill)
    mapped = changes.join(crosswalk, ["fips", "year"]).select("year", "new_fips", "loaded_at", *names)
    start = raw.agg(F.min("loaded_at").alias("loaded_at"))
    filled = backfill_keys(backfill).select("year", "new_fips").distinct().join(start) \
        .select("year", "new_fips", "loaded_at", *[F.lit(0).cast("long").alias(n) for n in names])
    at_once = mapped.unionByName(filled).where("loaded_at is not null") \
        .groupBy("year", F.col("new_fips").alias("fips"), "loaded_at").agg(*[F.sum(n).alias(n) for n in names])
    in_turn = Window.partitionBy("year", "fips").orderBy("loaded_at")
    sums = at_once.select("year", "fips", "loaded_at", *[F.sum(n).over(in_turn).alias(n) for n in names])
    values = F.struct(*names)
    new = sums.withColumn("before", F.lag(values).over(in_turn)).where(~values.eqNullSafe(F.col("before")))
    return new.select("year", "fips", F.col("loaded_at").alias("valid_from"),
                      F.lead("loaded_at").over(in_turn).alias("valid_to"), *names,
                      ratio_whole("tot_wages", "emp").alias("avg_annual_pay"))


def as_known(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The panel as it was known at a moment."""
    at = F.lit(moment).cast(history.schema["valid_from"].dataType)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
        .drop("valid_from", "valid_to")
