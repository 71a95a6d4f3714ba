"""Measures delivered as text, and ratios recomputed after summing.

A measure is read as a number when it is digits, optionally followed by a
decimal point and digits (``123`` or ``123.0``).  Fractions round to a whole
number with halves to even, the rounding the ratios use as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopanel.functions.codes import ColumnOrName, _col

NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Wide enough for any whole number that fits a long, with 18 decimals.
_DECIMAL = "decimal(38,18)"


def is_number_text(text: ColumnOrName) -> Column:
    """True when the text is null or reads as a number."""
    c = _col(text)
    return c.isNull() | c.rlike(NUMBER_PATTERN)


def parse_whole_number(text: ColumnOrName) -> Column:
    """The text as a whole number (long); null when null or not a number."""
    c = _col(text)
    return F.when(c.rlike(NUMBER_PATTERN),
                  F.bround(c.cast(_DECIMAL), 0).cast("long"))


def strict_whole_number(text: ColumnOrName, name: str = "measure") -> Column:
    """As :func:`parse_whole_number`, but text that is not a number fails the job.

    Sums must not silently lose values, so the panel reads its measures this
    way; :mod:`geopanel.operators.quality` sets such rows aside beforehand.
    """
    c = _col(text)
    return (F.when(c.isNull(), F.lit(None).cast("long"))
            .when(c.rlike(NUMBER_PATTERN),
                  F.bround(c.cast(_DECIMAL), 0).cast("long"))
            .otherwise(F.raise_error(
                F.concat(F.lit(f"{name} is not a number: "), c)).cast("long")))


def ratio_whole(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator rounded half to even; null when the divisor is 0."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.bround(F.when(d != 0, n / d), 0)
