"""Quantile classes for map legends.

Classes include their upper limit: a value's class is the number of distinct
limits strictly below it, so a class can be empty and a null value has no
class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopanel.functions.codes import ColumnOrName, _col


def classify_by_limits(value: ColumnOrName, limits: ColumnOrName) -> Column:
    """Class number of ``value`` given an ascending array of distinct limits."""
    v = _col(value)
    return F.when(v.isNotNull(),
                  F.size(F.filter(_col(limits), lambda b: b < v)).cast("int"))
