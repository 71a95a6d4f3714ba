"""Boundary change notices, and the remap rules they imply.

Change notices are prose lines that name unit codes as ``(SS-CCC)``.  Codes
named together on one line are linked; together with the remap rules these
links form an undirected graph whose connected components are the stable
units a full merge would produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.session import checkpoint_dir

# A code in a notice: an opening parenthesis, 2 digits, a hyphen, 3 digits, a closing one.
NOTICE_CODE_PATTERN = r"\((\d{2})-(\d{3})\)"


def notice_codes(text: str = "text") -> F.Column:
    """Distinct codes named in the text, in order of first appearance, as 5 digits."""
    found = F.regexp_extract_all(F.col(text), F.lit(NOTICE_CODE_PATTERN), 0)
    digits = F.transform(found, lambda m: F.regexp_replace(m, r"[^0-9]", ""))
    return F.array_distinct(digits)


def change_edges(notices: DataFrame, id_col: str = "notice_id") -> DataFrame:
    """Pairs of codes named together: the first code of a line with each other one."""
    codes = notices.select(id_col, notice_codes("text").alias("_c"))
    return codes.where(F.size("_c") >= 2).select(
        F.col(id_col), F.col("_c")[0].alias("a"),
        F.explode(F.slice("_c", 2, F.size("_c") - 1)).alias("b"))


def reconcile_changes(gaps: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels codes: explained gap, unexplained gap, or change without gap."""
    with_gap = gaps.select("fips").distinct().withColumn("_g", F.lit(True))
    changed = (edges.select(F.col("a").alias("fips"))
               .unionByName(edges.select(F.col("b").alias("fips")))
               .distinct().withColumn("_c", F.lit(True)))
    j = with_gap.join(changed, "fips", "full")
    status = (F.when(F.col("_g") & F.col("_c"), "explained gap")
              .when(F.col("_g"), "unexplained gap").otherwise("change without gap"))
    return j.select("fips", F.coalesce(status, F.lit("change without gap")).alias("status"))


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(m, "u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    big = F.greatest("u", "v")
    small = F.least("u", "v")
    o = e.select(big.alias("u"), small.alias("v")).where(F.col("u") != F.col("v")).distinct()
    m = o.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    j = o.join(m, "u")
    members = j.select(F.col("v").alias("u"), "m").unionByName(j.select("u", "m"))
    return members.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every linked code, named by its smallest code (text order).

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which need a
    number of rounds logarithmic in the component size rather than its
    diameter.  Each step is a group-by and a join, with no per-node lists;
    each round is checkpointed to keep the lineage short.  The loop ends when
    every code points at exactly one code and that code points nowhere, i.e.
    every component is a star around its smallest code.  Returns
    ``node, component``.
    """
    checkpoint_dir(edges.sparkSession)
    e = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        chained = e.alias("x").join(e.select(F.col("u").alias("t")),
                                    F.col("x.v") == F.col("t"), "left_semi")
        split = e.groupBy("u").agg(F.count_distinct("v").alias("k")).where(F.col("k") > 1)
        if chained.isEmpty() and split.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(roots).distinct()


def derive_rules(edges: DataFrame, preferred: DataFrame) -> DataFrame:
    """One stable code per group of linked codes.

    ``edges`` has columns ``a, b`` (direction does not matter); ``preferred``
    has a column ``fips``.  Each code in a group of two or more gets the
    group's smallest preferred code, or its smallest code when it has none.
    """
    comp = connected_components(edges)
    pref = preferred.select(F.col("fips").alias("node")).distinct().withColumn("_p", F.lit(True))
    tagged = comp.join(pref, "node", "left")
    label = (tagged.groupBy("component")
             .agg(F.min(F.when(F.col("_p"), F.col("node"))).alias("_best")))
    out = comp.join(label, "component")
    return out.select(F.col("node").alias("fips"),
                      F.coalesce("_best", "component").alias("new_fips"))


def unit_names(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Name of each code in ``codes``: its area_title in the latest year.

    Ties on year go to the latest ``loaded_at``, then to the smallest title.
    The raw rows are first reduced to the wanted codes by a semi join; two
    aggregations with map-side combining then pick the smallest title per
    (code, year, arrival) and the latest of those per code.
    """
    wanted = raw.select("area_fips", "area_title", F.col("year").cast("int").alias("y"),
                        "loaded_at") \
        .join(codes.select(F.col("fips").alias("area_fips")).distinct(), "area_fips", "left_semi")
    per_version = wanted.groupBy("area_fips", "y", "loaded_at") \
        .agg(F.min("area_title").alias("title"))
    return (per_version.groupBy("area_fips")
            .agg(F.max_by("title", F.struct("y", "loaded_at")).alias("name"))
            .select(F.col("area_fips").alias("fips"), "name"))


def rule_report(rules: DataFrame, raw: DataFrame) -> DataFrame:
    """Each distinct rule with the names of both codes and its reason."""
    r = rules.groupBy("fips", "new_fips").agg(F.min("reason").alias("reason"))
    codes = r.select("fips").unionByName(r.select(F.col("new_fips").alias("fips")))
    names = unit_names(raw, codes)
    a = names.select("fips", F.col("name").alias("fips_name"))
    b = names.select(F.col("fips").alias("new_fips"), F.col("name").alias("new_name"))
    return (r.join(a, "fips", "left").join(b, "new_fips", "left")
            .select("fips", "fips_name", "new_fips", "new_name", "reason"))



def gap_links(facts: DataFrame, gaps: DataFrame, edges: DataFrame, borders: DataFrame) -> DataFrame:
    """For each code with a gap that no notice explains, the neighbour to merge it into.

    Of the neighbours with facts in every year the code lacks, it is the one with
    the longest shared border; ties take the smallest code.  ``borders`` has
    ``fips, neighbour, metres``.  Returns ``a`` (the code) and ``b``.
    """
    lacking = unexplained_gaps(gaps, edges).select(
        "fips", F.explode(F.sequence("first", "last")).alias("y"))
    wanted = lacking.groupBy("fips").agg(F.count("*").alias("wanted"))
    present = facts.select(F.col("fips").alias("neighbour"),
                           F.col("year").try_cast("int").alias("y")).distinct()
    covered = lacking.join(borders, "fips").join(present, ["neighbour", "y"]) \
        .groupBy("fips", "neighbour").agg(F.count("*").alias("n"), F.first("metres").alias("metres"))
    return covered.join(wanted, "fips").where("n = wanted") \
        .groupBy("fips").agg(F.min_by("neighbour", F.struct(-F.col("metres"), "neighbour")).alias("b")) \
        .select(F.col("fips").alias("a"), "b")


def unexplained_gaps(gaps: DataFrame, edges: DataFrame) -> DataFrame:
    """The gaps of codes that no change notice names together with another."""
    return gaps.join(_linked_codes(edges), "fips", "left_anti")


def _linked_codes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("a", "b")).alias("fips")).distinct()


def draft_rules(facts: DataFrame, gaps: DataFrame, edges: DataFrame, links: DataFrame) -> DataFrame:
    """Remap rules for every group of codes linked by notices or by gaps.

    Each group keeps the code with facts in most years (ties: the smallest).
    Returns ``fips, new_fips, reason`` for its other members.
    """
    group = connected_components(edges.select("a", "b").unionByName(links)) \
        .select(F.col("node").alias("fips"), "component")
    years = facts.groupBy("fips").agg(F.count_distinct("year").alias("years"))
    member = group.join(years, "fips", "left").fillna(0, ["years"])
    kept = member.groupBy("component").agg(
        F.min_by("fips", F.struct(-F.col("years"), "fips")).alias("new_fips"))
    noticed = _linked_codes(edges).withColumn("_noticed", F.lit(True))
    gapped = gaps.select("fips").distinct().withColumn("_gapped", F.lit(True))
    reason = F.when(F.col("_noticed"), "change notice").when(F.col("_gapped"), "gap") \
        .otherwise("neighbour")
    return member.join(kept, "component").where("fips <> new_fips") \
        .join(noticed, "fips", "left").join(gapped, "fips", "left") \
        .select("fips", "new_fips", reason.alias("reason"))
