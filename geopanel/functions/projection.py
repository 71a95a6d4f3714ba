"""Lambert azimuthal equal-area projection on an ellipsoid, as Spark columns.

Formulas from J. P. Snyder, *Map Projections: A Working Manual* (USGS
Professional Paper 1395, 1987), chapter 24, oblique aspect.  The constants
of the centre are computed once in Python; each vertex is then projected by
built-in trigonometry inside nested ``transform`` calls, so rings never leave
the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions.codes import ColumnOrName, _col


def _q(sin_phi: float, e: float, e2: float) -> float:
    return (1 - e2) * (sin_phi / (1 - e2 * sin_phi ** 2)
                       - 1 / (2 * e) * math.log((1 - e * sin_phi) / (1 + e * sin_phi)))


def _q_col(sin_phi: Column, e: float, e2: float) -> Column:
    return (1 - e2) * (sin_phi / (1 - e2 * sin_phi * sin_phi)
                       - (1 / (2 * e)) * F.log((1 - e * sin_phi) / (1 + e * sin_phi)))


class _Center:
    """Constants of the projection for one centre and ellipsoid (Snyder, ch. 24)."""

    def __init__(self, lat0: float, lon0: float, a: float, inv_f: float | None,
                 e2: float | None):
        if e2 is None:
            f = 1 / inv_f
            e2 = 2 * f - f * f
        self.e2 = e2
        self.e = math.sqrt(e2)
        phi1 = math.radians(lat0)
        self.qp = _q(1.0, self.e, e2)
        beta1 = math.asin(_q(math.sin(phi1), self.e, e2) / self.qp)
        self.rq = a * math.sqrt(self.qp / 2)
        m1 = math.cos(phi1) / math.sqrt(1 - e2 * math.sin(phi1) ** 2)
        self.d = a * m1 / (self.rq * math.cos(beta1))
        self.sb1, self.cb1 = math.sin(beta1), math.cos(beta1)
        self.lon0 = math.radians(lon0)

    def angles(self, lon: Column, lat: Column) -> Column:
        """struct(dl, sb): longitude from the centre, sine of the authalic latitude."""
        sin_phi = F.sin(F.radians(lat))
        return F.struct((F.radians(lon) - self.lon0).alias("dl"),
                        (_q_col(sin_phi, self.e, self.e2) / self.qp).alias("sb"))

    def angles_from(self, p: Column) -> Column:
        """As :meth:`angles`, reading ``sin(lat)`` once from a struct(dl, sp)."""
        sp = p["sp"]
        return F.struct(p["dl"].alias("dl"), (_q_col(sp, self.e, self.e2) / self.qp).alias("sb"))

    def plane(self, a: Column) -> Column:
        """struct(x, y) in metres from struct(dl, sb)."""
        sb, dl = a["sb"], a["dl"]
        cb = F.sqrt(1 - sb * sb)
        cdl = F.cos(dl)
        b = self.rq * F.sqrt(2 / (1 + self.sb1 * sb + self.cb1 * cb * cdl))
        return F.struct((b * self.d * cb * F.sin(dl)).alias("x"),
                        ((b / self.d) * (self.cb1 * sb - self.sb1 * cb * cdl)).alias("y"))


def laea_point(lon: ColumnOrName, lat: ColumnOrName,
               lat0: float = preset.MAP_CENTER_LAT,
               lon0: float = preset.MAP_CENTER_LON,
               a: float = preset.GRS80_A,
               inv_f: float | None = preset.GRS80_INV_F,
               e2: float | None = None) -> Column:
    """A ``struct<x double, y double>`` in metres for a point in degrees.

    The ellipsoid is given by ``a`` and either ``inv_f`` or ``e2``; the map has
    no false origin.
    """
    c = _Center(lat0, lon0, a, inv_f, e2)
    return c.plane(c.angles(_col(lon), _col(lat)))


def project_geometry(geometry: ColumnOrName, lat0: float = preset.MAP_CENTER_LAT,
                     lon0: float = preset.MAP_CENTER_LON, a: float = preset.GRS80_A,
                     inv_f: float | None = preset.GRS80_INV_F,
                     e2: float | None = None) -> Column:
    """Project every vertex of ``array<array<struct<x,y>>>`` rings.

    Rings and vertices keep their order; a null geometry stays null.  Lambda
    functions are evaluated without code generation or common-subexpression
    elimination, so each vertex passes three short steps (sine of the
    latitude, authalic latitude, plane coordinates) instead of one long
    expression that would repeat them.
    """
    c = _Center(lat0, lon0, a, inv_f, e2)

    def ring_step(step):
        return lambda ring: F.transform(ring, step)

    g = F.transform(_col(geometry), ring_step(lambda p: F.struct(
        (F.radians(p["x"]) - c.lon0).alias("dl"), F.sin(F.radians(p["y"])).alias("sp"))))
    g = F.transform(g, ring_step(c.angles_from))
    return F.transform(g, ring_step(c.plane))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of one closed ring, positive when it runs clockwise."""
    n = F.size(ring)
    heads = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    tails = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    terms = F.zip_with(heads, tails,
                       lambda p, q: q["x"] * p["y"] - p["x"] * q["y"])
    total = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return F.when(n >= 2, total / 2).otherwise(F.lit(0.0))
