"""Events read from change notices, and groups of codes by period.  All notices are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from geopanel.operators import notices
from tests.conftest import rows_of


def log(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "notice_id long, text string")


def events(spark, *texts):
    return set(rows_of(notices.change_events(notices.statements(log(spark, *texts)))))


DAY = dt.date(1998, 5, 6)


@pytest.mark.parametrize(("text", "event"), [
    ("Old County (01-001): known as New County (01-003), with a new code, on May 6, 1998.",
     ("rename", "01001", "01003", DAY, None)),
    ("New County (01-003): formerly Old County (01-001); code changed on May 6, 1998.",
     ("rename", "01001", "01003", DAY, None)),
    ("A city (01-001): gave up city status and joined B (01-003) on May 6, 1998.",
     ("merger", "01001", "01003", DAY, None)),
    ("B (01-003): took in the former city of A (01-001) on May 6, 1998; about 4,100 residents moved.",
     ("merger", "01001", "01003", DAY, 4100)),
    ("B (01-003): LOST  land [formerly on June 1, 1990] to\tA (independent) city (01-001) on may 6, 1998",
     ("annexation", "01003", "01001", DAY, None)),
    ("B (01-003): swapped land with A (01-001) on May 6, 1998; net change about 12 residents.",
     ("exchange", "01001", "01003", DAY, 12)),
    ("A County (01-001): Part annexed to B city (01-003) effective May 6, 1998; estimated population: 2,500.",
     ("annexation", "01001", "01003", DAY, 2500)),
    ("B (01-003): Added territory (Made-up park) from A (01-001) effective May 6, 1998; "
     "1990 added population: 56.", ("annexation", "01001", "01003", DAY, 56)),
])
def test_wordings(spark, text, event):
    assert events(spark, text) == {event}


def test_one_event_for_both_halves_and_repeats(spark):
    notice = ("N (01-009): formed from land of A (01-001) and B (01-003) counties on May 6, 1998; "
              "about 900 residents. / A (01-001): gave land to form N (01-009) on May 6, 1998; "
              "about 700 residents moved, of 800 residents in all.")
    assert events(spark, notice, notice.upper()) \
        == {("creation", "01001", "01009", DAY, 800), ("creation", "01003", "01009", DAY, None)}


def test_several_changes_of_one_unit(spark):
    assert events(
        spark, "A (01-001): Annexed part of B (01-003) effective May 6, 1998; estimated population: 20. "
        "Part annexed to C (01-005) effective May 7, 1998; area of 4.31 square miles. / "
        "D (01-007): Parts annexed to C (01-005) effective May 6, 1998 and May 7, 1998; "
        "estimated population: 400.") == {
            ("annexation", "01003", "01001", DAY, 20),
            ("annexation", "01001", "01005", dt.date(1998, 5, 7), None),
            ("annexation", "01007", "01005", DAY, None),
            ("annexation", "01007", "01005", dt.date(1998, 5, 7), None)}


def test_what_gives_no_event_is_listed(spark):
    said = notices.statements(log(
        spark, "A (01-001): was surveyed with B (01-003) on May 6, 1998.", "A (01-001): joined (01-001) "
        "on May 6, 1998.", "A (01-001): joined B (01-003) on February 30, 1998.", "", None, "no code at all"))
    assert rows_of(notices.change_events(said)) == []
    assert sorted((r["notice_id"], r["lacks"]) for r in notices.statements_without_event(said).collect()) \
        == [(0, "kind of change"), (1, "second unit"), (2, "date"), (5, "kind of change")]


def fresh_groups(links, preferred, first, last):
    """Groups of one period on their own."""
    group = {}
    for a, b, date in links:
        if first <= date.year <= last:
            joined = group.get(a, {a}) | group.get(b, {b})
            group |= dict.fromkeys(joined, joined)
    return {(first, last, code, min(set(own) & preferred or own)) for code, own in group.items()}


def test_groups_of_every_period_equal_fresh_ones(spark):
    rnd, years = random.Random(2), range(1990, 1997)
    codes = [f"010{k:02d}" for k in range(14)]
    links = [(*rnd.sample(codes, 2), dt.date(rnd.randint(1988, 1998), 7, 1)) for _ in range(22)]
    preferred = set(rnd.sample(codes, 5))
    index = notices.groups_by_period(
        spark.createDataFrame(links, "from_fips string, to_fips string, date date"),
        spark.createDataFrame([(c,) for c in preferred], "fips string"), years).checkpoint()
    expected = {row for first in years for last in years if first < last
                for row in fresh_groups(links, preferred, first, last)}
    rows = rows_of(notices.every_period(index))
    assert len(rows) == len(expected) and set(rows) == expected
    assert set(rows_of(notices.groups_of_period(index, 1991, 1994))) \
        == {(code, new) for first, last, code, new in expected if (first, last) == (1991, 1994)}
