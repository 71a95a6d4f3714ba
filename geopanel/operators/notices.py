"""Dated events from the prose of a boundary change log.

A notice is a row of text with statements between slashes.  A statement names a
unit with its code, says in one of a few wordings what happened, and names the
other units, a date and often the residents who moved.  The same change is mostly
stated twice, once from each side, and logs repeat notices; all of these give one
event.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.operators.lineage import NOTICE_CODE_PATTERN, connected_components

# Kind of change, and whether the unit that the statement is about is the one that gives
# its land or name, by wording.  In an exchange neither is.
WORDINGS = {
    "known as": ("rename", True),
    "renamed as": ("rename", True),
    "formerly": ("rename", False),
    "renamed from": ("rename", False),
    "joined": ("merger", True),
    "changed to town status and added to": ("merger", True),
    "took in": ("merger", False),
    "added the former": ("merger", False),
    "lost land to": ("annexation", True),
    "lost territory to": ("annexation", True),
    "part annexed to": ("annexation", True),
    "parts annexed to": ("annexation", True),
    "gained land from": ("annexation", False),
    "added territory from": ("annexation", False),
    "annexed part of": ("annexation", False),
    "annexed parts of": ("annexation", False),
    "gave land to form": ("creation", True),
    "part taken to create": ("creation", True),
    "formed from land of": ("creation", False),
    "created from parts of": ("creation", False),
    "swapped land with": ("exchange", None),
    "exchanged territory with": ("exchange", None),
}
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december")

_DATE = r"[a-z]+ \d{1,2}, \d{4}"
_DATES = rf"\b(?:on|effective) ({_DATE}(?: and {_DATE})*)(?!\d)"
_RESIDENTS = r"(\d[\d,]*) residents\b|\bpopulation:? (\d[\d,]*)"


def _any_wording() -> str:
    return r"\b(" + "|".join(sorted(WORDINGS, key=len, reverse=True)) + r")\b"


def _plain(text: Column) -> Column:
    """Lower case, single spaces, and no remarks in brackets; codes in brackets stay."""
    without = F.regexp_replace(text, r"\[[^\]]*\]", " ")
    without = F.regexp_replace(without, r"\((?!\d{2}-\d{3}\))[^()]*\)", " ")
    return F.trim(F.regexp_replace(F.lower(without), r"\s+", " "))


def _codes(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(NOTICE_CODE_PATTERN), F.lit(0))
    return F.array_distinct(F.transform(found, lambda c: F.regexp_replace(c, "[^0-9]", "")))


def _valid_dates(phrase: Column) -> Column:
    """The dates of a phrase such as ``may 6, 1998 and july 1, 1999``, without impossible ones."""
    parts = F.transform(F.regexp_extract_all(phrase, F.lit(f"({_DATE})"), F.lit(1)),
                        lambda d: F.split(F.regexp_replace(d, ",", ""), " "))
    month = F.array(*[F.lit(m) for m in MONTHS])
    dates = F.transform(parts, lambda d: F.try_to_timestamp(
        F.concat_ws("-", d[2], F.array_position(month, d[0]), d[1]), F.lit("yyyy-M-d")).cast("date"))
    return F.filter(dates, lambda d: d.isNotNull())


def statements(notices: DataFrame) -> DataFrame:
    """What every statement of the log says, one row per sentence that says what happened.

    Returns ``notice_id, statement, kind, gives`` (see ``WORDINGS``), ``unit`` (the code
    the statement is about), ``others`` (the other codes), ``dates`` and ``residents``.
    Parts that a statement lacks are null or empty.

    The residents are those of one change, so a figure counts only in a sentence about
    two codes and one date; of several the greatest.
    """
    said = notices.select("notice_id", F.explode(F.split(_plain(F.col("text")), " / ")).alias("statement"))
    # "Annexed part of A ... . Part annexed to B ..." is about two changes of one unit.
    sentences = F.split("statement", r"(?<=\. )(?=" + _any_wording() + ")")
    each = said.where("statement <> ''") \
        .select("notice_id", _codes(F.col("statement"))[0].alias("unit"), F.explode(sentences).alias("statement")) \
        .withColumn("wording", F.regexp_extract("statement", _any_wording(), 1))
    kinds = F.create_map(*[F.lit(x) for w, (kind, _) in WORDINGS.items() for x in (w, kind)])
    gives = F.create_map(*[F.lit(x) for w, (_, first) in WORDINGS.items() if first is not None
                           for x in (w, first)])
    phrases = F.transform(F.regexp_extract_all("statement", F.lit(_DATES), F.lit(1)), _valid_dates)
    dates = F.coalesce(F.try_element_at(F.filter(phrases, lambda d: F.size(d) > 0), F.lit(1)),
                       F.array().cast("array<date>"))
    figures = F.concat(*[F.regexp_extract_all("statement", F.lit(_RESIDENTS), F.lit(k)) for k in (1, 2)])
    most = F.array_max(F.transform(figures, lambda n: F.regexp_replace(n, ",", "").try_cast("long")))
    read = each.select(
        "notice_id", "statement", F.try_element_at(kinds, F.col("wording")).alias("kind"),
        F.try_element_at(gives, F.col("wording")).alias("gives"), "unit",
        F.array_except(_codes(F.col("statement")), F.array("unit")).alias("others"), dates.alias("dates"),
        most.alias("most"))
    of_one = (F.size("others") == 1) & (F.size("dates") == 1)
    return read.withColumn("residents", F.when(of_one, F.col("most"))).drop("most")


def change_events(said: DataFrame) -> DataFrame:
    """One row per change: ``kind, from_fips, to_fips, date, residents``.

    ``said`` comes from :func:`statements`.  Land, units or names go from
    ``from_fips`` to ``to_fips``; an exchange has the smaller code first.
    """
    one = said.where(F.col("kind").isNotNull()).select("*", F.explode("others").alias("other")) \
        .select("*", F.explode("dates").alias("date"))
    unit_first = F.coalesce("gives", F.col("unit") < F.col("other"))
    return one.groupBy(
        "kind", F.when(unit_first, F.col("unit")).otherwise(F.col("other")).alias("from_fips"),
        F.when(unit_first, F.col("other")).otherwise(F.col("unit")).alias("to_fips"), "date") \
        .agg(F.max("residents").alias("residents"))


def statements_without_event(said: DataFrame) -> DataFrame:
    """Statements for a person to read: ``notice_id, statement, lacks``."""
    lacks = F.when(F.col("kind").isNull(), "kind of change").when(F.size("others") == 0, "second unit") \
        .when(F.size("dates") == 0, "date")
    return said.select("notice_id", "statement", lacks.alias("lacks")).where("lacks is not null")


def groups_by_period(events: DataFrame, preferred: DataFrame, years: Iterable[int]) -> DataFrame:
    """For every possible period, the codes that changes within it force together.

    A period runs from one of ``years`` to a later one.  Events dated in its first or
    last year count, as those years' averages mix old and new boundaries.  Returns
    ``first_year, fips, new_fips, from_last_year, to_last_year``: in periods that begin
    in ``first_year`` and end in that range, the code belongs to the group that
    ``new_fips`` stands for.  A group is named by its smallest code in ``preferred``
    (column ``fips``), else by its smallest code.

    Groups only grow as a period gets longer, so a code has few rows per first year.
    All periods are grouped at once: each event links its codes once per period, and
    links of different periods have no code in common.
    """
    years = sorted(years)
    dated = events.select("from_fips", "to_fips", F.year("date").alias("y")) \
        .where(F.col("y").between(years[0], years[-1])).distinct()
    links = dated.select("*", F.explode(F.sequence(F.lit(years[0]), F.col("y"))).alias("first")) \
        .select("*", F.explode(F.sequence(F.col("y"), F.lit(years[-1]))).alias("last")).where("first < last")

    def place(code: str) -> Column:
        # Same-length numbers in front keep the order of codes within a period.
        return F.format_string("%05d%05d%s", "first", "last", F.col(code))

    groups = connected_components(links.select(place("from_fips").alias("a"), place("to_fips").alias("b"))) \
        .select(F.substring("node", 1, 5).cast("int").alias("first_year"),
                F.substring("node", 6, 5).cast("int").alias("last_year"),
                F.expr("substring(node, 11)").alias("fips"), "component")
    known = preferred.select("fips").distinct().withColumn("known", F.lit(True))
    member = groups.join(known, "fips", "left")
    names = member.groupBy("component").agg(F.coalesce(
        F.min(F.when(F.col("known"), F.col("fips"))), F.min("fips")).alias("new_fips"))
    return member.join(names, "component").groupBy("first_year", "fips", "new_fips") \
        .agg(F.min("last_year").alias("from_last_year"), F.max("last_year").alias("to_last_year"))


def groups_of_period(index: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``fips, new_fips`` of one period, read from the table of :func:`groups_by_period`."""
    return index.where((F.col("first_year") == first_year)
                       & F.lit(last_year).between(F.col("from_last_year"), F.col("to_last_year"))) \
        .select("fips", "new_fips")


def every_period(index: DataFrame) -> DataFrame:
    """One row per period and grouped code: ``first_year, last_year, fips, new_fips``."""
    return index.select("first_year", F.explode(F.sequence("from_last_year", "to_last_year"))
                        .alias("last_year"), "fips", "new_fips")
