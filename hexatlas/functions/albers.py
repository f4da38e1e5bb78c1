"""Albers equal-area conic projection as Column expressions.

The projected tables use the Albers equal-area conic on the GRS80 ellipsoid
with standard parallels 29.5 and 45.5 degrees north, latitude of origin 23
degrees north, central meridian 96 degrees west, and no false easting or
northing (the usual contiguous-US equal-area plane).  The datum shift to
WGS84 is taken as none.

The inverse map computes longitude directly and latitude from the authalic
latitude: a series start (three terms in e^2) followed by one Newton step of
the exact relation between q and latitude, which brings the error far below
1e-9 degrees.  The forward map (longitude/latitude -> metres) is closed form
and lets longitude/latitude shapes be indexed on the equal-area grid.
Everything is plain arithmetic on Columns, so it runs inside the JVM, per
row or inside ``transform`` over vertex arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlbersParams:
    """Ellipsoid and projection parameters (angles in degrees)."""

    a: float = 6378137.0
    inv_f: float = 298.257222101
    lat1: float = 29.5
    lat2: float = 45.5
    lat0: float = 23.0
    lon0: float = -96.0


#: The contiguous-US equal-area plane used by the projected tables.
US_EQUAL_AREA = AlbersParams()


@dataclass(frozen=True)
class _Derived:
    e: float
    e2: float
    n: float
    c: float
    rho0: float
    qp: float
    a: float
    lon0: float


def _q(phi: float, e: float) -> float:
    s = math.sin(phi)
    return (1 - e * e) * (s / (1 - e * e * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))


def _m(phi: float, e: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - e * e * s * s)


def derive(p: AlbersParams = US_EQUAL_AREA) -> _Derived:
    """Cone constants of the projection."""
    f = 1.0 / p.inv_f
    e2 = 2 * f - f * f
    e = math.sqrt(e2)
    phi0, phi1, phi2 = (math.radians(v) for v in (p.lat0, p.lat1, p.lat2))
    m1, m2 = _m(phi1, e), _m(phi2, e)
    q0, q1, q2 = _q(phi0, e), _q(phi1, e), _q(phi2, e)
    n = (m1 * m1 - m2 * m2) / (q2 - q1)
    c = m1 * m1 + n * q1
    rho0 = p.a * math.sqrt(c - n * q0) / n
    return _Derived(e=e, e2=e2, n=n, c=c, rho0=rho0, qp=_q(math.pi / 2, e), a=p.a, lon0=p.lon0)


def inverse_lon(x: Column, y: Column, p: AlbersParams = US_EQUAL_AREA) -> Column:
    """Longitude in degrees of projected (x, y) metres."""
    d = derive(p)
    theta = F.atan2(x, F.lit(d.rho0) - y)
    return F.lit(d.lon0) + F.degrees(theta / F.lit(d.n))


def _authalic(x: Column, y: Column, d: _Derived) -> Column:
    """q of the latitude of projected (x, y) metres."""
    dy = F.lit(d.rho0) - y
    rho_n_over_a_sq = (x * x + dy * dy) * F.lit((d.n / d.a) ** 2)
    return (F.lit(d.c) - rho_n_over_a_sq) / F.lit(d.n)


def _beta(q: Column, d: _Derived) -> Column:
    return F.asin(F.least(F.greatest(q / F.lit(d.qp), F.lit(-1.0)), F.lit(1.0)))


def _series(beta: Column, d: _Derived) -> Column:
    """Authalic latitude -> latitude, series start."""
    e2 = d.e2
    e4, e6 = e2 * e2, e2 * e2 * e2
    return (
        beta
        + F.lit(e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(F.lit(2.0) * beta)
        + F.lit(23 * e4 / 360 + 251 * e6 / 3780) * F.sin(F.lit(4.0) * beta)
        + F.lit(761 * e6 / 45360) * F.sin(F.lit(6.0) * beta)
    )


def _newton(q: Column, phi: Column, s: Column, d: _Derived) -> Column:
    """Latitude in degrees after one Newton step of q(phi) = q; ``s`` is sin(phi)."""
    e, e2 = d.e, d.e2
    one_minus = F.lit(1.0) - F.lit(e2) * s * s
    step = (one_minus * one_minus) / (F.lit(2.0) * F.cos(phi)) * (
        q / F.lit(1 - e2)
        - s / one_minus
        + F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
    )
    return F.degrees(phi + step)


def inverse_lat(x: Column, y: Column, p: AlbersParams = US_EQUAL_AREA) -> Column:
    """Latitude in degrees of projected (x, y) metres."""
    d = derive(p)
    q = _authalic(x, y, d)
    phi = _series(_beta(q, d), d)
    return _newton(q, phi, F.sin(phi), d)


def inverse_points(points: Column, p: AlbersParams = US_EQUAL_AREA) -> Column:
    """Array of ``struct(x, y)`` in metres -> array of ``struct(x=lon, y=lat)`` in degrees.

    Spark computes an expression inside ``transform`` anew wherever it stands, so
    each value that is used several times gets a ``transform`` of its own.
    """
    d = derive(p)
    steps = (
        lambda v: F.struct(inverse_lon(v["x"], v["y"], p).alias("x"), _authalic(v["x"], v["y"], d).alias("q")),
        lambda v: F.struct(v["x"], v["q"], _beta(v["q"], d).alias("beta")),
        lambda v: F.struct(v["x"], v["q"], _series(v["beta"], d).alias("phi")),
        lambda v: F.struct(v["x"], v["q"], v["phi"], F.sin(v["phi"]).alias("s")),
        lambda v: F.struct(v["x"], _newton(v["q"], v["phi"], v["s"], d).alias("y")),
    )
    for step in steps:
        points = F.transform(points, step)
    return points


def _q_column(phi: Column, e: float) -> Column:
    s = F.sin(phi)
    e2 = e * e
    return F.lit(1 - e2) * (
        s / (F.lit(1.0) - F.lit(e2) * s * s)
        - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
    )


def forward_xy(lon: Column, lat: Column, p: AlbersParams = US_EQUAL_AREA) -> tuple[Column, Column]:
    """Projected (x, y) metres of longitude/latitude degrees."""
    d = derive(p)
    rho = F.lit(d.a / d.n) * F.sqrt(F.lit(d.c) - F.lit(d.n) * _q_column(F.radians(lat), d.e))
    theta = F.lit(d.n) * F.radians(lon - F.lit(d.lon0))
    return rho * F.sin(theta), F.lit(d.rho0) - rho * F.cos(theta)
