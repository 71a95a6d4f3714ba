"""Map layers: panel values on unit boundaries, projected and quantile-classed.

Boundaries are rows with a ``geometry`` column of type
``array<array<struct<x double, y double>>>``: rings of vertices, first vertex
repeated last.  Projection and areas are nested higher-order functions over
that column, so geometry never leaves the JVM.

The naive layer joins each stable unit's value to the boundary with the same
code, so codes merged into another unit are holes.  The filled layer copies
each stable unit's value to all its member codes first (the reverse
crosswalk), so every member boundary is drawn.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions import (classify_by_limits, code_concat, has_any_prefix,
                                project_geometry, ratio_whole, ring_signed_area, year_text)
from geopanel.operators.outlines import union_outline
from geopanel.operators.panel import period_slice, reverse_crosswalk
from geopanel.session import ship_package


def shapes_with_fips(shapes: DataFrame,
                     excluded_states: Iterable[str] | None = preset.MAP_EXCLUDED_STATES) -> DataFrame:
    """Boundaries with ``fips`` = state followed by county, excluded states left out."""
    s = shapes
    if excluded_states:
        s = s.where(~has_any_prefix("state", excluded_states))
    return s.withColumn("fips", code_concat("state", "county"))


def boundary_value_join(shapes: DataFrame, panel: DataFrame, period: str) -> DataFrame:
    """One period's average establishment size attached to boundaries.

    Shapes without a panel row in the period drop out.  Returns
    ``fips, name, avg_size_estabs, geometry``.
    """
    values = period_slice(panel, period).select(
        "fips", ratio_whole("emp", "estabs").alias("avg_size_estabs"))
    s = shapes_with_fips(shapes).select("fips", "name", "geometry")
    return s.join(values, "fips", "inner").select("fips", "name", "avg_size_estabs", "geometry")


def quantile_levels(k: int) -> list[float]:
    """The k upper quantile levels 1/k, 2/k, ..., 1."""
    return [i / k for i in range(1, k + 1)]


def quantile_limits(values: DataFrame, value: str = "avg_size_estabs",
                    k: int = preset.MAP_CLASSES, keys: Iterable[str] = ()) -> DataFrame:
    """Distinct quantile class limits per key group, ascending, as ``limits``.

    The limit for level i/k is the value at position (n-1)*i/k of the sorted
    non-null values, interpolated between neighbours (Spark's exact
    ``percentile``).  ``percentile`` keeps a count per distinct value, so its
    memory follows the number of distinct values, which is small for rounded
    ratios; :mod:`geopanel.operators.quality` has the bounded-memory
    approximate version for large continuous data.  Also returns the smallest
    value as ``low``.
    """
    levels = F.array(*[F.lit(q) for q in quantile_levels(k)])
    v = F.col(value).cast("double")
    keys = list(keys)
    nonnull = values.where(F.col(value).isNotNull())
    grouped = nonnull.groupBy(*keys) if keys else nonnull.groupBy()
    return grouped.agg(F.array_distinct(F.percentile(v, levels)).alias("limits"),
                       F.min(v).alias("low"))


def quantile_breaks(values: DataFrame, value: str = "avg_size_estabs",
                    k: int = preset.MAP_CLASSES) -> DataFrame:
    """The legend table: ``class, lower, upper`` per distinct limit."""
    lim = quantile_limits(values, value, k)
    ex = lim.select("low", "limits", F.posexplode("limits").alias("class", "upper"))
    lower = F.when(F.col("class") == 0, F.col("low")).otherwise(
        F.element_at("limits", F.col("class")))
    return ex.select(F.col("class").cast("int"), lower.alias("lower"), "upper")


def quantile_classify(layer: DataFrame, value: str = "avg_size_estabs",
                      k: int = preset.MAP_CLASSES) -> DataFrame:
    """Adds ``class`` from the layer's own limits (one scalar subquery)."""
    limits = quantile_limits(layer, value, k).select("limits").scalar()
    with_limits = layer.withColumn("_limits", limits)
    return with_limits.withColumn("class", classify_by_limits(value, "_limits")).drop("_limits")


def naive_map_layer(shapes: DataFrame, panel: DataFrame, period: str = preset.MAP_YEAR,
                    k: int = preset.MAP_CLASSES) -> DataFrame:
    """One period's classed, projected layer; codes merged away are holes."""
    layer = quantile_classify(boundary_value_join(shapes, panel, period), "avg_size_estabs", k)
    return layer.select("fips", "name", "avg_size_estabs", "class",
                        project_geometry("geometry").alias("geometry"))


def filled_map_layer(shapes: DataFrame, panel: DataFrame, crosswalk: DataFrame,
                     period: str = preset.MAP_YEAR, k: int = preset.MAP_CLASSES) -> DataFrame:
    """The layer with every member boundary showing its stable unit's value.

    Limits are computed over the joined rows, so a stable unit counts once
    per member boundary.
    """
    copies = reverse_crosswalk(panel, crosswalk, period).select(
        "fips", "new_fips", ratio_whole("emp", "estabs").alias("avg_size_estabs"))
    s = shapes_with_fips(shapes).select("fips", "name", "geometry")
    joined = s.join(copies, "fips", "inner")
    layer = quantile_classify(joined, "avg_size_estabs", k)
    return layer.select("fips", "new_fips", "name", "avg_size_estabs", "class",
                        project_geometry("geometry").alias("geometry"))


def map_hole_report(naive: DataFrame, filled: DataFrame) -> DataFrame:
    """Boundaries drawn in the filled layer but holes in the naive one."""
    return filled.select("fips", "new_fips").join(naive.select("fips"), "fips", "left_anti")


def map_layers_all_years(shapes: DataFrame, panel: DataFrame,
                         k: int = preset.MAP_CLASSES) -> DataFrame:
    """The naive layer for every period, each with its own limits.

    Values are classed on rows without geometry: the limits of all periods come
    out of one grouped aggregation and join back on the period.  Boundaries,
    projected once, are attached last and by their own id.
    """
    drawn = shapes_with_fips(shapes)
    values = panel.select("year", "fips", ratio_whole("emp", "estabs").alias("avg_size_estabs"))
    layer = values.join(drawn.select("fips", "geo_id"), "fips", "inner")
    limits = quantile_limits(layer, "avg_size_estabs", k, ["year"])
    classed = layer.join(limits, "year", "left").select(
        "year", "fips", "geo_id", "avg_size_estabs",
        classify_by_limits("avg_size_estabs", "limits").alias("class"))
    projected = drawn.select("geo_id", project_geometry("geometry").alias("geometry"))
    return classed.join(projected, "geo_id").select("year", "fips", "avg_size_estabs", "class",
                                                    "geometry")


def project_shapes(shapes: DataFrame) -> DataFrame:
    """``geo_id`` and its geometry in metres on the map projection."""
    return shapes.select("geo_id", project_geometry("geometry").alias("geometry"))


def projected_area(shapes: DataFrame, *carry: str) -> DataFrame:
    """Area of each boundary on the equal-area projection, and its published area.

    Columns in ``carry`` are passed through after those.

    Signed ring areas are summed, so counter-clockwise rings (holes) subtract.
    """
    p = shapes.where(F.col("geometry").isNotNull()).select(
        "geo_id", "census_area", project_geometry("geometry").alias("g"), *carry)
    areas = F.transform("g", ring_signed_area)
    total = F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)
    return p.select("geo_id", (total / 1e6).alias("area_km2"),
                    (F.col("census_area") * preset.KM2_PER_SQ_MILE).alias("census_km2"),
                    *carry)


def employment_density(panel: DataFrame, crosswalk: DataFrame, shapes: DataFrame,
                       period: str = preset.MAP_YEAR) -> DataFrame:
    """Jobs per km2 of each stable unit, over the boundaries of its members."""
    areas = projected_area(shapes_with_fips(shapes, None), "fips")
    members = period_slice(crosswalk, period).select("fips", "new_fips").distinct()
    unit_area = (members.join(areas, "fips", "inner")
                 .groupBy("new_fips").agg(F.sum("area_km2").alias("area_km2")))
    p = period_slice(panel, period).select(F.col("fips").alias("new_fips"), "emp")
    j = p.join(unit_area, "new_fips", "inner")
    return j.select(F.col("new_fips").alias("fips"), "emp", "area_km2",
                    F.when(F.col("area_km2") != 0, F.col("emp") / F.col("area_km2"))
                    .alias("density"))


def _segments(shapes: DataFrame) -> DataFrame:
    rings = shapes.where(F.col("geometry").isNotNull()).select(
        "geo_id", F.explode("geometry").alias("ring"))
    n = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, F.greatest(n - 1, F.lit(0))).alias("p"),
                         F.slice("ring", 2, F.greatest(n - 1, F.lit(0))).alias("q"))
    seg = rings.select("geo_id", F.explode(pairs).alias("s"))
    p, q = F.col("s.p"), F.col("s.q")
    return seg.select("geo_id", F.least(p, q).alias("lo"), F.greatest(p, q).alias("hi"))


def boundary_adjacency(shapes: DataFrame) -> DataFrame:
    """Unordered pairs of boundaries that share a segment, in either direction.

    Segments are keyed by their two end points in a fixed order and reduced
    to the sorted set of shapes using each one.  Sets are de-duplicated
    before pairs are formed, so two neighbours sharing thousands of
    segments give one pair, and no join of segments with segments is made.
    """
    seg = _segments(shapes).distinct()
    sets = (seg.groupBy("lo", "hi").agg(F.sort_array(F.collect_set("geo_id")).alias("ids"))
            .where(F.size("ids") >= 2).select("ids").distinct())
    firsts = F.sequence(F.lit(0), F.size("ids") - 2)
    pairs = sets.select("ids", F.explode(firsts).alias("i")).select(
        "ids", "i", F.explode(F.sequence(F.col("i") + 1, F.size("ids") - 1)).alias("j"))
    return pairs.select(F.element_at("ids", F.col("i") + 1).alias("a"),
                        F.element_at("ids", F.col("j") + 1).alias("b")).distinct()


def shared_borders(versions: DataFrame, codes: DataFrame) -> DataFrame:
    """Length of the border between each code in ``codes`` and each of its neighbours.

    A stretch counts once when boundaries of both codes have it, in any years
    and either direction.  Returns ``fips, neighbour, metres``.
    """
    drawn = versions.select(code_concat("state", "county").alias("geo_id"),
                            project_geometry("geometry").alias("geometry"))
    seg = _segments(drawn).distinct().withColumnRenamed("geo_id", "neighbour")
    own = seg.withColumnRenamed("neighbour", "fips").join(codes.select("fips").distinct(), "fips",
                                                          "left_semi")
    length = F.hypot(F.col("lo.x") - F.col("hi.x"), F.col("lo.y") - F.col("hi.y"))
    return own.join(seg, ["lo", "hi"]).where("fips <> neighbour") \
        .groupBy("fips", "neighbour").agg(F.sum(length).alias("metres"))


def _merged_outline(pdf):
    """One merged unit's outline as a geometry value."""
    import pandas as pd

    rings = union_outline(pdf[["px", "py", "qx", "qy"]].to_numpy(), pdf["n"].to_numpy())
    return pd.DataFrame({"new_fips": [pdf["new_fips"].iloc[0]], "geometry": [
        [[{"x": x, "y": y} for x, y in ring.tolist()] for ring in rings]]})


def dissolve_members(shapes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One outline per stable unit: the union of its member codes' boundaries.

    A unit with one boundary keeps it as it is.  Members may border, overlap or
    contain each other; a hole stays only where a member's own ring cuts it and no
    other member covers it.  A boundary whose rings all run counter-clockwise is
    read the other way round.

    The boundaries of merged units are cut into edges.  Those that two members have
    in opposite directions cancel in a group-by; what is left of each unit is merged
    in a task of its own (see :func:`geopanel.operators.outlines.union_outline`).
    Returns ``new_fips, members, member_count, geometry``.
    """
    ship_package(shapes.sparkSession)
    members = crosswalk.select("fips", "new_fips").distinct()
    s = shapes_with_fips(shapes, None).where(F.col("geometry").isNotNull()) \
        .join(members, "fips", "inner")
    units = s.groupBy("new_fips").agg(F.sort_array(F.collect_set("fips")).alias("members"),
                                      F.count("*").alias("boundaries"))
    alone = s.join(units.where("boundaries = 1").select("new_fips"), "new_fips", "left_semi")
    several = s.join(units.where("boundaries > 1").select("new_fips"), "new_fips", "left_semi")
    area = F.aggregate(F.transform("geometry", ring_signed_area), F.lit(0.0), lambda acc, a: acc + a)
    rings = several.select("new_fips", F.when(area < 0, -1).otherwise(1).alias("way"),
                           F.explode("geometry").alias("ring"))
    n = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, F.greatest(n - 1, F.lit(0))).alias("p"),
                         F.slice("ring", 2, F.greatest(n - 1, F.lit(0))).alias("q"))
    seg = rings.select("new_fips", "way", F.explode(pairs).alias("s")).where("s.p <> s.q")
    left = seg.groupBy("new_fips", F.least("s.p", "s.q").alias("lo"),
                       F.greatest("s.p", "s.q").alias("hi")) \
        .agg(F.sum(F.when(F.col("s.p") < F.col("s.q"), F.col("way")).otherwise(-F.col("way"))).alias("n")) \
        .where("n <> 0") \
        .select("new_fips", F.col("lo.x").alias("px"), F.col("lo.y").alias("py"),
                F.col("hi.x").alias("qx"), F.col("hi.y").alias("qy"), "n")
    merged = left.groupBy("new_fips").applyInPandas(
        _merged_outline, "new_fips string, geometry array<array<struct<x:double,y:double>>>")
    outlines = alone.select("new_fips", "geometry").unionByName(merged)
    return units.join(outlines, "new_fips", "left").select(
        "new_fips", "members", F.size("members").cast("int").alias("member_count"), "geometry")


def boundaries_by_year(versions: DataFrame) -> DataFrame:
    """``fips``, ``year`` and the ``version_id`` of the boundary in force.

    Of several, the one that began last counts, then the smallest id.
    """
    v = versions.where("first_year <= last_year").select(
        code_concat("state", "county").alias("fips"), "version_id", "first_year",
        F.explode(F.sequence("first_year", "last_year")).alias("y"))
    best = F.min_by("version_id", F.struct(-F.col("first_year"), "version_id"))
    return v.groupBy("fips", year_text("y").alias("year")).agg(best.alias("version_id"))


def weighted_reverse_crosswalk(panel: DataFrame, crosswalk: DataFrame, population: DataFrame,
                               versions: DataFrame) -> DataFrame:
    """Splits each stable unit's totals over its member codes by population.

    A member weighs its population of the year, or the latest earlier one when
    that is null, or nothing without a row.  Members of a unit without any
    weight get equal shares.  Each row has the member's boundary of that year,
    null when there is none.  The members' values add up to the panel row.
    """
    known = F.last("population", ignorenulls=True).over(
        Window.partitionBy("fips").orderBy("year").rowsBetween(Window.unboundedPreceding, 0))
    weights = population.select("fips", "year", "population").distinct().select(
        "fips", year_text("year").alias("year"), known.alias("weight"))
    members = crosswalk.select("fips", "year", "new_fips").join(weights, ["fips", "year"], "left") \
        .fillna(0, ["weight"])
    totals = members.groupBy("year", "new_fips").agg(F.sum("weight").alias("total"),
                                                     F.count("*").alias("members"))
    values = panel.select("year", F.col("fips").alias("new_fips"), "estabs", "emp", "tot_wages")
    share = F.when(F.col("total") != 0, F.col("weight") / F.col("total")).otherwise(1 / F.col("members"))
    split = members.join(totals.join(values, ["year", "new_fips"]), ["year", "new_fips"]) \
        .withColumn("share", share)
    drawn = versions.select("version_id", project_geometry("geometry").alias("geometry"))
    return split.join(boundaries_by_year(versions), ["fips", "year"], "left") \
        .join(drawn, "version_id", "left") \
        .select("year", "new_fips", "fips", "share",
                *[(F.col("share") * F.col(c)).alias(c) for c in ("estabs", "emp", "tot_wages")],
                "geometry")
