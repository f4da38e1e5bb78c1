"""Shares of grid cells covered by shapes, against areas worked out otherwise."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hexatlas.functions.constants import cell_area_m2
from hexatlas.functions.hexgrid import HexGrid
from hexatlas.operators.cover import cell_coverage
from hexatlas.plans import areas
from tests.brute import parse_wkt

SCHEMA = "row_n long, geom string"


def ring(points):
    return "(" + ", ".join(f"{x:.3f} {y:.3f}" for x, y in [*points, points[0]]) + ")"


def box(x, y, w, h):
    return ring([(x, y), (x + w, y), (x + w, y + h), (x, y + h)])


def star(rng, x, y, size, corners):
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    return ring([(x + size * rng.uniform(0.3, 1) * math.cos(a), y + size * rng.uniform(0.3, 1) * math.sin(a)) for a in turns])


def sampled_share(geom, q, r, points=160):
    """Share of a cell's points, on a fine raster, that lie in the shape."""
    g = HexGrid.at(8)
    x, y = np.meshgrid((np.arange(points) + 0.5) / points * 2 - 1, (np.arange(points) + 0.5) / points * 2 - 1)
    held = (np.abs(x) <= math.sqrt(3) / 2) & (np.abs(x) <= math.sqrt(3) * (1 - np.abs(y)))
    x, y = x[held] * g.side + g.width * (q + r / 2), y[held] * g.side + g.height * r
    land = np.zeros(len(x), bool)
    for part in parse_wkt(geom):
        inside = np.zeros(len(x), bool)
        for points_ in part:
            for (x1, y1), (x2, y2) in zip(points_[:-1], points_[1:]):
                if y1 != y2:
                    inside ^= ((y1 <= y) != (y2 <= y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
        land |= inside
    return land.mean()


def test_shares_equal_a_fine_raster(spark):
    """Crossing outlines, holes, overlapping parts and shapes inside one cell."""
    rng = random.Random(3)
    shapes = []
    for k in range(24):
        x, y, size = rng.uniform(-9000, 9000), rng.uniform(-9000, 9000), rng.choice([150, 900, 2500])
        parts = [f"({star(rng, x + rng.uniform(-size, size), y, size, rng.randrange(3, 14))}, {box(x, y, size / 3, size / 4)})" for _ in range(rng.randrange(1, 4))]
        shapes.append((k, f"MULTIPOLYGON ({', '.join(parts)})"))
    got = defaultdict(dict)
    for row in cell_coverage(spark.createDataFrame(shapes, SCHEMA), "row_n").collect():
        assert 0 < row.cover <= 1 and (row.q, row.r) not in got[row.row_n]
        got[row.row_n][row.q, row.r] = row.cover
    for k, geom in shapes:
        near = {(q + a, r + b) for q, r in got[k] for a in (-1, 0, 1) for b in (-1, 0, 1)}
        for cell in near:
            assert got[k].get(cell, 0) == pytest.approx(sampled_share(geom, *cell), abs=0.012), (k, cell)


def test_covers_add_up_to_the_land(spark):
    rows = [
        (1, f"POLYGON ({box(0, 0, 9000, 7000)}, {box(1000, 1000, 2000, 3000)})"),
        (2, f"MULTIPOLYGON (({box(0, 0, 5000, 5000)}), ({box(2500, 0, 5000, 5000)}))"),  # half of each lies under both
        (3, f"POLYGON ({box(300, 200, 2, 3)})"),
        (4, "POLYGON EMPTY"),
        (5, None),
        (6, f"POLYGON Z ((0 0 9, 0 100 9, 100 100 9, 100 0 9, 0 0 9))"),
        (7, f"POLYGON ({box(0, 0, 100, 100)})"),
        (7, f"POLYGON ({box(0, 0, 100, 100)})"),
        (7, f"POLYGON ({box(50, 0, 100, 100)})"),
        (None, f"POLYGON ({box(0, 0, 10, 10)})"),
    ]
    total = defaultdict(float)
    for row in cell_coverage(spark.createDataFrame(rows, SCHEMA), "row_n").collect():
        total[row.row_n] += row.cover * cell_area_m2(8)
    want = {1: 57e6, 2: 37.5e6, 3: 6.0, 6: 1e4, 7: 1.5e4, None: 100.0}
    assert total == pytest.approx(want, rel=1e-6)
    assert cell_coverage(spark.createDataFrame([], SCHEMA), "row_n").count() == 0


def test_areas_keep_their_surface(spark, sf0001):
    """Areas of a single part without crossings: covers against the outline's own area."""
    total = defaultdict(float)
    for row in areas.area_cell_coverage(spark, sf0001).collect():
        total[row.row_n] += row.cover * cell_area_m2(8)
    compared = 0
    for row in spark.read.parquet(f"{sf0001}/protected_areas.parquet").select("row_n", "geom").collect():
        parts = parse_wkt(row.geom) or []
        if len(parts) == 1:
            rings = [abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(p, p[1:]))) / 2 for p in parts[0]]
            assert total[row.row_n] == pytest.approx(rings[0] - sum(rings[1:]), rel=1e-6, abs=1)
            compared += 1
    assert compared > 10


def test_a_cell_may_go_on_in_the_next_batch(spark, capsys):
    rng = random.Random(8)
    shapes = spark.createDataFrame([(k, f"POLYGON ({star(rng, 900 * k, 0, 700, 40)})") for k in range(3)], SCHEMA)
    want = {tuple(r)[:3]: r.cover for r in cell_coverage(shapes, "row_n").collect()}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {tuple(r)[:3]: r.cover for r in cell_coverage(shapes, "row_n").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == pytest.approx(want, abs=1e-9) and len(got) > 6
    cell_coverage(shapes, "row_n").explain()
    assert "collect_list(piece" not in capsys.readouterr().out  # a cell's pieces aren't gathered in one value
