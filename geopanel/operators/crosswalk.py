"""Crosswalk from (code, year) to a code that is stable over the period.

A crosswalk row exists for every (fips, year) observed in the clean facts and
for every cell a backfill range adds.  Observed keys map through the remap
rules, one hop; backfill rows carry their own target.  A key must have one
target: a conflict fails the job instead of doubling or splitting facts.

Rules, backfills and patches are small next to the facts but grow with the
number of units, so no join here is forced to broadcast: Spark broadcasts a
side when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions import year_text
from geopanel.operators.lineage import notice_codes
from geopanel.session import checkpoint_dir


def _conflict(what: str, *cols: str) -> Column:
    parts: list[Column] = [F.lit(what)]
    for c in cols:
        parts += [F.lit(" "), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    return F.raise_error(F.concat(*parts)).cast("string")


def distinct_rules(rules: DataFrame) -> DataFrame:
    """One row per rule source: ``fips, new_fips``.

    Repeated rules count once; a source with two different targets fails.
    """
    agg = rules.groupBy("fips").agg(F.min("new_fips").alias("_lo"),
                                    F.max("new_fips").alias("_hi"))
    return agg.select(
        "fips",
        F.when(F.col("_lo") != F.col("_hi"), _conflict("rule source has two targets:", "fips"))
        .otherwise(F.col("_lo")).alias("new_fips"))


def remap_units(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Maps each distinct (fips, year) key by the rules, one hop.

    Codes without a rule map to themselves; a target that is itself a source
    is not followed further.
    """
    targets = distinct_rules(rules).withColumnRenamed("new_fips", "_target")
    return (keys.select("fips", "year").distinct()
            .join(targets, "fips", "left")
            .select("fips", "year", F.coalesce("_target", "fips").alias("new_fips")))


def reversed_ranges(backfill: DataFrame) -> DataFrame:
    """Backfill rows whose first year is after their last: they add nothing."""
    return backfill.where(F.col("first_year") > F.col("last_year"))


def _expand_ranges(backfill: DataFrame) -> DataFrame:
    ok = backfill.where(F.col("first_year") <= F.col("last_year"))
    years = F.transform(F.sequence(F.col("first_year").cast("int"),
                                   F.col("last_year").cast("int")), year_text)
    return ok.select("fips", F.explode(years).alias("year"), "new_fips")


def backfill_keys(backfill: DataFrame) -> DataFrame:
    """One crosswalk row per (fips, year) covered by a backfill range.

    Reversed ranges yield nothing (see :func:`reversed_ranges`).  A key
    produced twice appears once; two different targets fail the job.
    """
    agg = (_expand_ranges(backfill).groupBy("fips", "year")
           .agg(F.min("new_fips").alias("_lo"), F.max("new_fips").alias("_hi")))
    return agg.select(
        "fips", "year",
        F.when(F.col("_lo") != F.col("_hi"),
               _conflict("backfill gives two targets:", "fips", "year"))
        .otherwise(F.col("_lo")).alias("new_fips"))


def build_crosswalk(facts: DataFrame, rules: DataFrame, backfill: DataFrame) -> DataFrame:
    """The crosswalk: ``fips, year, new_fips``, one row per key.

    Observed keys and backfill cells are stacked and grouped once on
    (fips, year); the rule join then runs on distinct keys only.  A key whose
    sources disagree on the target fails the job.
    """
    observed = facts.select("fips", "year", F.lit(None).cast("string").alias("_bf"))
    filled = _expand_ranges(backfill).select("fips", "year", F.col("new_fips").alias("_bf"))
    keys = (observed.unionByName(filled)
            .groupBy("fips", "year")
            .agg(F.max(F.col("_bf").isNull().cast("int")).alias("_obs"),
                 F.min("_bf").alias("_lo"), F.max("_bf").alias("_hi")))
    targets = distinct_rules(rules).withColumnRenamed("new_fips", "_target")
    mapped = keys.join(targets, "fips", "left")
    fact_target = F.when(F.col("_obs") == 1, F.coalesce("_target", "fips"))
    agreed = F.coalesce(fact_target, F.col("_lo"))
    clash = ((F.col("_lo") != F.col("_hi"))
             | (fact_target.isNotNull() & F.col("_lo").isNotNull() & (F.col("_lo") != fact_target)))
    return mapped.select(
        "fips", "year",
        F.when(clash, _conflict("crosswalk key has two targets:", "fips", "year"))
        .otherwise(agreed).alias("new_fips"))


def full_range_backfill(facts: DataFrame, rules: DataFrame,
                        years: Iterable[int] = preset.YEARS) -> DataFrame:
    """A crosswalk covering every rule source in every year of the period.

    Observed keys map as in :func:`remap_units`; every (rule source, year)
    the facts lack is added with the source's target, so other series that
    still use an old code keep their rows.
    """
    observed = remap_units(facts, rules)
    labels = F.array(*[F.lit(y) for y in preset.year_labels(years)])
    grid = distinct_rules(rules).select("fips", F.explode(labels).alias("year"), "new_fips")
    missing = grid.join(facts.select("fips", "year"), ["fips", "year"], "left_anti")
    return observed.unionByName(missing)


def uncovered_cells(facts: DataFrame, rules: DataFrame, backfill: DataFrame,
                    years: Iterable[int] = preset.YEARS) -> DataFrame:
    """(rule source, year) cells with neither a fact row nor a backfill row."""
    labels = F.array(*[F.lit(y) for y in preset.year_labels(years)])
    grid = distinct_rules(rules).select("fips", F.explode(labels).alias("year"), "new_fips")
    covered = (facts.select("fips", "year")
               .unionByName(_expand_ranges(backfill).select("fips", "year")))
    return grid.join(covered, ["fips", "year"], "left_anti")


def resolve_rule_chains(rules: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follows rules from each source to the first code that is no source.

    Pointer doubling: every round joins the walk with itself, so each
    source jumps to the end of its current target's walk and the number of
    rounds grows with the logarithm of the longest chain, not its length.
    ``hops`` counts the rules followed.  An acyclic walk follows at most as
    many rules as there are sources; a walk that goes further has entered a
    cycle, which fails the job.  Each round is checkpointed.  Returns
    ``fips, final_fips, hops``.
    """
    spark = rules.sparkSession
    checkpoint_dir(spark)
    walk = distinct_rules(rules).select(
        "fips", F.col("new_fips").alias("final_fips"), F.lit(1).alias("hops")).checkpoint()
    sources = walk.count()
    for _ in range(max_rounds):
        step = walk.select(F.col("fips").alias("_via"), F.col("final_fips").alias("_to"),
                           F.col("hops").alias("_more"))
        joined = walk.join(step, walk["final_fips"] == step["_via"], "left")
        moved = F.col("_to").isNotNull()
        walk = joined.select(
            "fips",
            F.when(moved, F.col("_to")).otherwise(F.col("final_fips")).alias("final_fips"),
            (F.col("hops") + F.coalesce(F.col("_more"), F.lit(0))).alias("hops"),
            moved.alias("_moved")).checkpoint()
        state = walk.agg(F.count_if("_moved").alias("moving"), F.max("hops").alias("longest")).first()
        if state["longest"] is not None and state["longest"] > sources:
            raise RuntimeError("rule chain returns to a code already visited")
        walk = walk.drop("_moved")
        if not state["moving"]:
            break
    else:
        raise RuntimeError(f"rule chains did not end in {max_rounds} rounds")
    return walk.select("fips", "final_fips", F.col("hops").cast("int"))


def stable_unit_members(crosswalk: DataFrame) -> DataFrame:
    """Per stable code: sorted member codes, their count, first and last year."""
    return (crosswalk.groupBy("new_fips")
            .agg(F.sort_array(F.collect_set("fips")).alias("members"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .select("new_fips", "members", F.size("members").cast("int").alias("member_count"),
                    "first_year", "last_year"))


def validate_crosswalk(facts: DataFrame, rules: DataFrame, backfill: DataFrame) -> DataFrame:
    """Problems a reviewer must see before trusting the crosswalk.

    kind is ``chain`` (a code is both rule source and target),
    ``target_unobserved`` (a target with no clean fact row), ``reversed_range``
    or ``backfill_overlap`` (a backfill cell the facts already have).
    """
    r = rules.select("fips", "new_fips").distinct()
    sources = r.select("fips").distinct()
    targets = r.select(F.col("new_fips").alias("fips")).distinct()
    fact_codes = facts.select("fips").distinct()
    null_year = F.lit(None).cast("string").alias("year")
    chain = sources.join(targets, "fips", "left_semi").select(
        F.lit("chain").alias("kind"), "fips", null_year)
    unobserved = targets.join(fact_codes, "fips", "left_anti").select(
        F.lit("target_unobserved").alias("kind"), "fips", null_year)
    rev = reversed_ranges(backfill).select(
        F.lit("reversed_range").alias("kind"), "fips", null_year).distinct()
    overlap = (_expand_ranges(backfill).select("fips", "year").distinct()
               .join(facts.select("fips", "year"), ["fips", "year"], "left_semi")
               .select(F.lit("backfill_overlap").alias("kind"), "fips", "year"))
    return chain.unionByName(unobserved).unionByName(rev).unionByName(overlap)


def rule_coverage(facts: DataFrame, rules: DataFrame, backfill: DataFrame,
                  years: Iterable[int] = preset.YEARS) -> DataFrame:
    """Per rule: in how many years of the period its source has data, a backfill row, or neither.

    A reviewer reads it next to the backfill ranges: a source with years in
    neither column loses the rows of any other series that still uses it.
    Returns ``fips, new_fips, years_observed, years_backfilled, years_uncovered,
    first_observed, last_observed``.
    """
    years = list(years)
    labels = preset.year_labels(years)
    grid = distinct_rules(rules).select("fips", "new_fips", F.explode(F.array(
        *[F.lit(y) for y in labels])).alias("year"))
    observed = facts.select("fips", "year").distinct().withColumn("_obs", F.lit(True))
    filled = _expand_ranges(backfill).select("fips", "year").distinct() \
        .withColumn("_bf", F.lit(True))
    cells = grid.join(observed, ["fips", "year"], "left").join(filled, ["fips", "year"], "left")
    obs = F.coalesce(F.col("_obs"), F.lit(False))
    bf = F.coalesce(F.col("_bf"), F.lit(False)) & ~obs
    return cells.groupBy("fips", "new_fips").agg(
        F.count_if(obs).cast("int").alias("years_observed"),
        F.count_if(bf).cast("int").alias("years_backfilled"),
        F.count_if(~obs & ~bf).cast("int").alias("years_uncovered"),
        F.min(F.when(obs, F.col("year"))).alias("first_observed"),
        F.max(F.when(obs, F.col("year"))).alias("last_observed"))


def rules_for_period(facts: DataFrame, rules: DataFrame, notices: DataFrame,
                     years: Iterable[int], always: str = preset.CITY_REASON) -> DataFrame:
    """The remap rules that a sub-period needs.

    A target and all codes that map to it form a group.  A group's rules apply
    when something happened to it in the period: a member has facts in some of
    the years but not all, or a notice of a decade that overlaps the period names
    two or more members.  Rules with the reason ``always`` apply in any case.
    """
    years = list(years)
    r = rules.select("fips", "new_fips", "reason").distinct()
    member = r.select("new_fips", F.explode(F.array("fips", "new_fips")).alias("fips")).distinct()
    seen = facts.where(F.col("year").isin(preset.year_labels(years))) \
        .groupBy("fips").agg(F.count_distinct("year").alias("n"))
    broken = member.join(seen.where(F.col("n") < len(years)), "fips").select("new_fips")
    decade = F.regexp_extract("decade", r"^(\d{4})", 1).try_cast("int")
    named = notices.where(decade.between(min(years) - 9, max(years))) \
        .select("notice_id", F.explode(notice_codes("text")).alias("fips")).join(member, "fips") \
        .groupBy("notice_id", "new_fips").agg(F.count_distinct("fips").alias("n")) \
        .where("n >= 2").select("new_fips")
    changed = broken.unionByName(named).distinct().withColumn("_changed", F.lit(True))
    return r.join(changed, "new_fips", "left") \
        .where(F.col("_changed") | (F.col("reason") == always)).select("fips", "new_fips", "reason")


def crosswalk_for_period(facts: DataFrame, rules: DataFrame, backfill: DataFrame,
                         years: Iterable[int]) -> DataFrame:
    """The crosswalk of a sub-period under the rules given for it.

    Backfill ranges count only for codes that one of the rules remaps.
    """
    labels = preset.year_labels(years)
    ranges = backfill.join(rules.select("fips").distinct(), "fips", "left_semi")
    return build_crosswalk(facts.where(F.col("year").isin(labels)), rules, ranges) \
        .where(F.col("year").isin(labels))
