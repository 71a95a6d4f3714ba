"""The shared stages of the county pipeline, built once per job.

A job asks a :class:`Stages` object for the clean facts, the crosswalk or
the panel.  A stage that the job reads more than once is named in ``keep``
and checkpointed to the session's reliable checkpoint folder when first
built, so later reads use stored rows instead of re-running the raw scan,
and the lineage stays short when an executor is lost.  The facts feed both
the crosswalk and the panel, so they are kept by default.

A job about some years only names them.  Every key on the way to the panel
holds the year, so the raw scan is filtered to them and no other year is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators.clean import clean_facts
from geopanel.operators.crosswalk import build_crosswalk
from geopanel.operators.panel import panel_from_facts
from geopanel.session import checkpoint_dir
from geopanel.sources.tables import Inputs

# A task that sorts so many raw records takes about 100 MB.
ROWS_PER_TASK = 200_000


def tasks_for(raw: DataFrame) -> int:
    """Tasks that share a raw extract: one per core, or more to keep each at :data:`ROWS_PER_TASK`."""
    return max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / ROWS_PER_TASK))


class Stages:
    """Clean facts, crosswalk and panel of the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str,
                 keep: tuple[str, ...] = ("facts",), years: Iterable[str] | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.keep = set(keep)
        self.years = None if years is None else list(years)
        if self.keep:
            checkpoint_dir(spark)

    def _of_years(self, df: DataFrame) -> DataFrame:
        return df if self.years is None else df.where(F.col("year").isin(self.years))

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        return df.checkpoint() if name in self.keep else df

    @cached_property
    def facts(self) -> DataFrame:
        t = self.inputs
        return self._kept("facts", clean_facts(self._of_years(t.qcew_annual), t.row_patches))

    @cached_property
    def crosswalk(self) -> DataFrame:
        t = self.inputs
        return self._kept("crosswalk", self._of_years(
            build_crosswalk(self.facts, t.unit_rules, t.backfill_ranges)))

    @cached_property
    def panel(self) -> DataFrame:
        return self._kept("panel", panel_from_facts(self.facts, self.crosswalk))
