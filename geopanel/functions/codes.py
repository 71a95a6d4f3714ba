"""Unit codes and period labels.

A unit code is text: two state characters then the county part.  Leading
zeros matter, so codes are never cast to numbers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(code: ColumnOrName, width: int = 2) -> Column:
    """The state part: the first ``width`` characters."""
    return F.substring(_col(code), 1, width)


def code_suffix(code: ColumnOrName, width: int = 3) -> Column:
    """The county part: the last ``width`` characters."""
    return F.substring(_col(code), -width, width)


def code_concat(*parts: ColumnOrName) -> Column:
    """A code from its parts, e.g. STATE followed by COUNTY."""
    return F.concat(*[_col(p) for p in parts])


def has_any_prefix(code: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """True when the code starts with one of ``prefixes``; a null code is False."""
    c = _col(code)
    test = F.lit(False)
    for p in prefixes:
        test = test | c.startswith(p)
    return F.coalesce(test, F.lit(False))


def has_any_suffix(code: ColumnOrName, suffixes: Iterable[str]) -> Column:
    """True when the code ends with one of ``suffixes``; a null code is False."""
    c = _col(code)
    test = F.lit(False)
    for s in suffixes:
        test = test | c.endswith(s)
    return F.coalesce(test, F.lit(False))


def year_text(year: ColumnOrName) -> Column:
    """A whole-number year as four-digit text, the form facts store it in."""
    return F.format_string("%04d", _col(year).cast("int"))
