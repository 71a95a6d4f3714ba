"""A bounded, repeatable sample of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of ``key``.

    A label with fewer rows keeps them all.  Rows are chosen by a filter, so
    nothing is sorted or shuffled, and the same rows are chosen every time.
    Labels are few; their counts are read by the driver.
    """
    counts = {r[label]: r["n"] for r in
              rows.groupBy(label).agg(F.count("*").alias("n")).collect() if r[label] is not None}
    if not counts:
        return rows.where(F.lit(False))
    share = F.create_map(*[F.lit(x) for name, n in sorted(counts.items())
                           for x in (name, min(1.0, per_label / n))])
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(F.col(label).isNotNull()).where(place < share[F.col(label)])
