"""How dense each unit is compared with the units around it.

A city with a code of its own is far denser than the land around it, while a city
counted with its county is not.  Where the two practices mix, such cities stand out
in any density and are better merged with their surroundings.

Neighbours are found among all versions of the boundaries at once, and only then
looked up for each year: boundaries change rarely, facts every year.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions import parse_whole_number
from geopanel.operators.maps import boundaries_by_year, boundary_adjacency, projected_area
from geopanel.operators.overlap import common_area, edges_of
from geopanel.session import ship_package

# Side of a grid cell in degrees, about the size of a county.
CELL_DEGREES = 0.5
# A boundary within another may lie outside it by this part of its area, since outlines
# are drawn in different detail.
LEAST_INSIDE = 0.99


def _contained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside = []
        for row in batch.select(["inner_geometry", "outer_geometry"]).to_pylist():
            inner, outer = edges_of(row["inner_geometry"]), edges_of(row["outer_geometry"])
            own = common_area(inner, inner)
            inside.append(own > 0 and common_area(inner, outer) >= own * LEAST_INSIDE)
        yield batch.select(["a", "b"]).filter(pa.array(inside, pa.bool_()))


def contained_boundaries(shapes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` where the boundary ``a`` lies inside ``b`` (see ``LEAST_INSIDE``).

    ``shapes`` has ``geo_id`` and ``geometry``.  Land in a hole of ``b`` is not inside.
    A boundary is only compared with those whose extent holds its own, which meet it in
    the grid cell of its lowest corner.
    """
    ship_package(shapes.sparkSession)
    points = F.flatten("geometry")
    xs, ys = F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])
    extents = shapes.select("geo_id", F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
                            F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1")).where("x0 is not null")

    def cell(name: str) -> F.Column:
        return F.floor(F.col(name) / CELL_DEGREES)

    outer = extents.select("*", F.explode(F.sequence(cell("x0"), cell("x1"))).alias("cx")) \
        .select("*", F.explode(F.sequence(cell("y0"), cell("y1"))).alias("cy")) \
        .toDF("b", "bx0", "bx1", "by0", "by1", "cx", "cy")
    inner = extents.select(F.col("geo_id").alias("a"), "x0", "x1", "y0", "y1",
                           cell("x0").alias("cx"), cell("y0").alias("cy"))
    near = inner.join(outer, ["cx", "cy"]) \
        .where("a <> b and bx0 <= x0 and x1 <= bx1 and by0 <= y0 and y1 <= by1").select("a", "b")
    drawn = shapes.select("geo_id", "geometry")
    # Measuring costs far more than moving the few rows, so they are spread by number.
    n = int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return near.join(drawn.toDF("a", "inner_geometry"), "a").join(drawn.toDF("b", "outer_geometry"), "b") \
        .repartition(n).mapInArrow(_contained, "a string, b string")


def neighbour_density(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Jobs per km2 of each code and year, of its neighbours together, and their ratio.

    ``facts`` are clean facts and ``versions`` boundaries with the years they held.
    There is a row for every fact with a number of jobs and a boundary of some area.
    Neighbours share a stretch of border, or one lies within the other; only those with
    such a row in the same year count.  ``neighbour_density`` is null without any, and
    ``ratio`` also where it is 0.
    """
    drawn = versions.where(F.col("geometry").isNotNull()).select(
        F.col("version_id").alias("geo_id"), "geometry", F.lit(None).cast("double").alias("census_area"))
    areas = projected_area(drawn).select(F.col("geo_id").alias("version_id"), "area_km2").where("area_km2 > 0")
    jobs = facts.select("fips", "year", parse_whole_number("emp").alias("emp")).where("emp is not null")
    rows = jobs.join(boundaries_by_year(versions), ["fips", "year"]).join(areas, "version_id").checkpoint()
    border = boundary_adjacency(drawn)
    pairs = border.unionByName(contained_boundaries(drawn))
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    around = rows.select("year", F.col("fips").alias("other"), F.col("version_id").alias("b"),
                         F.col("emp").alias("other_emp"), F.col("area_km2").alias("other_km2"))
    totals = rows.select("year", "fips", F.col("version_id").alias("a")).join(pairs, "a") \
        .join(around, ["year", "b"]).where("fips <> other").groupBy("year", "fips") \
        .agg((F.sum("other_emp") / F.sum("other_km2")).alias("neighbour_density"))
    density = F.col("emp") / F.col("area_km2")
    return rows.join(totals, ["year", "fips"], "left").select(
        "year", "fips", density.alias("density"), "neighbour_density",
        F.when(F.col("neighbour_density") != 0, density / F.col("neighbour_density")).alias("ratio"))
