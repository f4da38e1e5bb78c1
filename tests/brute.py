"""Plain-Python brute-force versions of the geometry jobs, used by the tests.

They work row by row on small inputs: a WKT parser, a brute-force
centre-in-polygon test over a bounding box, and the forward Albers map.
"""

from __future__ import annotations

import math
import re

import numpy as np

from hexatlas.functions.hexgrid import HexGrid


def parse_wkt(text: str | None) -> list[list[list[tuple[float, float]]]] | None:
    """Parts -> rings -> (x, y), Z dropped; NULL -> None, EMPTY -> []."""
    if text is None:
        return None
    t = text.strip()
    kind = re.match(r"[A-Za-z]+", t).group(0).upper()
    body = re.sub(r"^[A-Za-z]+(\s+[ZzMm]+)?\s*", "", t)
    if body.upper() == "EMPTY":
        return []
    body = re.sub(r"\s*([(),])\s*", r"\1", body)
    if kind == "POLYGON":
        body = "(" + body + ")"
    inner = body[3:-3]
    parts = []
    for part in inner.split(")),(("):
        rings = []
        for ring in part.split("),("):
            pts = []
            for coord in ring.split(","):
                nums = coord.split()
                pts.append((float(nums[0]), float(nums[1])))
            rings.append(pts)
        parts.append(rings)
    return parts


def cells_in_part(rings, res: int = 8) -> set[tuple[int, int]]:
    """Cells (q, r) whose centre is inside the part by the even-odd rule."""
    g = HexGrid.at(res)
    allp = np.array([p for ring in rings for p in ring])
    r0 = math.floor(allp[:, 1].min() / g.height) - 1
    r1 = math.ceil(allp[:, 1].max() / g.height) + 1
    q0 = math.floor(allp[:, 0].min() / g.width - r1 / 2) - 2
    q1 = math.ceil(allp[:, 0].max() / g.width - r0 / 2) + 2
    Q, R = np.meshgrid(np.arange(q0, q1 + 1), np.arange(r0, r1 + 1))
    X = g.width * (Q + R / 2)
    Y = g.height * R
    inside = np.zeros(X.shape, bool)
    for ring in rings:
        ring = list(ring)
        if ring[0] != ring[-1]:
            ring.append(ring[0])
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if y1 == y2:
                continue
            cross = (y1 <= Y) != (y2 <= Y)
            xc = x1 + (Y - y1) * (x2 - x1) / (y2 - y1)
            inside ^= cross & (X < xc)
    return {(int(q), int(r)) for q, r in zip(Q[inside], R[inside])}


def forward_albers(lon: float, lat: float) -> tuple[float, float]:
    """Forward Albers equal-area conic on GRS80 (29.5/45.5, origin 23N 96W)."""
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def m(phi):
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - e2 * s * s)

    p0, p1, p2 = map(math.radians, (23.0, 29.5, 45.5))
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho0 = a * math.sqrt(c - n * q(p0)) / n
    rho = a * math.sqrt(c - n * q(math.radians(lat))) / n
    theta = n * math.radians(lon + 96.0)
    return rho * math.sin(theta), rho0 - rho * math.cos(theta)
