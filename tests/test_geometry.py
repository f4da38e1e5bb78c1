"""Geometry jobs without a SQL statement: parsing, polyfill, outlines and
reprojection, checked against plain-Python brute force and round trips."""

from __future__ import annotations

import math
import tempfile

import numpy as np

import pytest
from pyspark.sql import functions as F

from hexatlas.functions import wkt
from hexatlas.functions.hexgrid import HexGrid
from hexatlas.operators import geometry as geo
from hexatlas.operators.polyfill import polyfill, polyfill_distinct
from hexatlas.operators.purchases import reproject_rows
from hexatlas.plans import areas, purchases, regions
from hexatlas.sources.tables import read_table

from brute import cells_in_part, forward_albers, parse_wkt
from support import duck

# Small shapes built for these tests (metres on the grid plane).
SHAPES = [
    (1, "POLYGON ((0 0, 5000 0, 5000 4000, 0 4000, 0 0))"),
    # hole in the middle
    (2, "POLYGON ((10000 0, 16000 0, 16000 6000, 10000 6000, 10000 0), (11500 1500, 14500 1500, 14500 4500, 11500 4500, 11500 1500))"),
    # two parts, one with Z values and odd spacing
    (3, "MULTIPOLYGON Z (((20000 0 5, 24000 0 7, 22000 3000 1, 20000 0 5)),((30000 0 0,33000 500 0,31000 2500 0,30000 0 0)))"),
    # a vertex exactly on a cell centre: (q, r) = (2, 2) has centre (W * 3, 2 H)
    (4, None),
    (5, "POLYGON EMPTY"),
    (6, None),
    # smaller than one cell
    (7, "POLYGON ((50000 50000, 50010 50000, 50010 50010, 50000 50000))"),
]


def _shapes(spark):
    g = HexGrid.at(8)
    cx, cy = g.width * 3, g.height * 2
    on_centre = f"POLYGON (({cx} {cy}, {cx + 3000} {cy}, {cx + 1500} {cy + 2500}, {cx} {cy}))"
    rows = [(k, on_centre if k == 4 else v) for k, v in SHAPES]
    return spark.createDataFrame(rows, "row_n bigint, geom string")


def _brute(rows):
    out = set()
    for key, text in rows:
        for part in parse_wkt(text) or []:
            out |= {(key, q, r) for q, r in cells_in_part(part)}
    return out


def test_parse_matches_python_parser(spark):
    df = _shapes(spark)
    got = {(r.row_n, r.part_index, r.ring_index, r.vertex_index): (r.x, r.y) for r in geo.vertex_rows(df, ["row_n"]).collect()}
    want = {}
    for key, text in df.collect():
        for pi, part in enumerate(parse_wkt(text) or []):
            for ri, ring in enumerate(part):
                for vi, p in enumerate(ring):
                    want[(key, pi, ri, vi)] = p
    assert got == want


def test_parse_empty_null_and_other_types(spark):
    df = spark.createDataFrame(
        [("POLYGON EMPTY",), (None,), ("POINT (1 2)",), ("  polygon ((1 2,3 4,5 6,1 2))",)], "g string"
    )
    rows = df.select(wkt.parse_polygons("g").alias("p")).collect()
    assert rows[0].p == []
    assert rows[1].p is None
    assert rows[2].p is None
    assert [(p.x, p.y) for p in rows[3].p[0][0]] == [(1, 2), (3, 4), (5, 6), (1, 2)]


def test_force_2d_keeps_text(spark):
    df = spark.createDataFrame(
        [
            ("POLYGON Z ((1.50 2.25 9, 3 4 8.5, 5 6 7, 1.50 2.25 9))",),
            ("MULTIPOLYGON Z (((1 2 3, 4 5 6, 7 8 9, 1 2 3)), ((0 0 1, 1 0 1, 1 1 1, 0 0 1)))",),
            ("POLYGON ((1 2, 3 4, 5 6, 1 2))",),
            ("POLYGON EMPTY",),
            (None,),
        ],
        "g string",
    )
    got = [r.t for r in df.select(wkt.force_2d("g").alias("t")).collect()]
    assert got == [
        "POLYGON ((1.50 2.25, 3 4, 5 6, 1.50 2.25))",
        "MULTIPOLYGON (((1 2, 4 5, 7 8, 1 2)), ((0 0, 1 0, 1 1, 0 0)))",
        "POLYGON ((1 2, 3 4, 5 6, 1 2))",
        "POLYGON EMPTY",
        None,
    ]


def test_polyfill_small_shapes_match_brute_force(spark):
    df = _shapes(spark)
    got = {(r.row_n, r.q, r.r) for r in polyfill_distinct(df, ["row_n"]).collect()}
    assert got == _brute(df.collect())
    holed = {(q, r) for k, q, r in got if k == 2}
    g = HexGrid.at(8)
    # no cell centre of shape 2 lies inside its hole
    for q, r in holed:
        x, y = g.width * (q + r / 2), g.height * r
        assert not (11500 < x < 14500 and 1500 < y < 4500)


def test_polyfill_areas_match_brute_force(spark, sf001):
    got = {(r.row_n, r.q, r.r) for r in areas.polyfill_areas(spark, sf001).collect()}
    rows = read_table(spark, sf001, "protected_areas", ["row_n", "geom"]).collect()
    assert got == _brute(rows)


def test_polyfill_cell_ids(spark):
    df = _shapes(spark)
    cells = polyfill(df, ["row_n"]).withColumn("cell", HexGrid.at(8).cell_id(F.col("q"), F.col("r"))).collect()
    assert all(c.cell == f"8_{c.q}_{c.r}" for c in cells)


def test_polygons_to_cells_matches_brute_force(spark, odd_dir):
    got = purchases.polygons_to_cells(spark, odd_dir).select("fid", "h8", "geom").collect()
    lp = read_table(spark, odd_dir, "land_purchases", ["fid", "geom"]).collect()
    want = {}
    for fid, text in lp:  # one entry per input row: repeats kept
        for part in parse_wkt(text) or []:
            for q, r in cells_in_part(part):
                want[(fid, f"8_{q}_{r}")] = want.get((fid, f"8_{q}_{r}"), 0) + 1
    counts = {}
    for row in got:
        counts[(row.fid, row.h8)] = counts.get((row.fid, row.h8), 0) + 1
    assert counts == want


def test_cell_outline_is_the_hexagon(spark):
    g = HexGrid.at(8)
    df = spark.createDataFrame([(0, 0), (3, -2)], "q bigint, r bigint")
    rows = areas.cell_boundary(df).collect()
    for row in rows:
        pts = parse_wkt(row.geom)[0][0]
        assert len(pts) == 7 and pts[0] == pts[-1]
        area = 0.5 * abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(pts[:-1], pts[1:])))
        assert math.isclose(area, 737327.598, rel_tol=1e-6)
        cx = sum(p[0] for p in pts[:-1]) / 6
        cy = sum(p[1] for p in pts[:-1]) / 6
        assert math.isclose(cx, g.width * (row.q + row.r / 2), abs_tol=1e-2)
        assert math.isclose(cy, g.height * row.r, abs_tol=1e-2)


def test_reprojection_round_trips(spark, sf0001):
    verts = purchases.land_purchase_reproject(spark, sf0001).collect()
    raw = {
        (r.fid, r.part_index, r.ring_index, r.vertex_index): (r.x, r.y)
        for r in geo.vertex_rows(read_table(spark, sf0001, "land_purchases", ["fid", "geom"]).dropDuplicates(["fid"]), ["fid"]).collect()
    }
    assert len(verts) == len(raw)
    for v in verts:
        x, y = forward_albers(v.lon, v.lat)
        ox, oy = raw[(v.fid, v.part_index, v.ring_index, v.vertex_index)]
        # 1e-7 degrees is about a centimetre
        assert abs(x - ox) < 1e-3 and abs(y - oy) < 1e-3


def test_reprojection_origin(spark):
    x, y = forward_albers(-100.5, 41.25)
    df = spark.createDataFrame([(1, f"POLYGON (({x} {y}, 0 0, 1000 0, {x} {y}))")], "fid bigint, geom string")
    row = purchases.lp.lonlat_vertices(geo.vertex_rows(df, ["fid"])).orderBy("vertex_index").collect()
    assert abs(row[0].lon + 100.5) < 1e-9 and abs(row[0].lat - 41.25) < 1e-9
    assert abs(row[1].lon + 96.0) < 1e-12 and abs(row[1].lat - 23.0) < 1e-9


def test_land_purchase_load_geometry(spark, sf0001):
    loaded = purchases.land_purchase_load(spark, sf0001, table_name="lp_load_test").collect()
    src = read_table(spark, sf0001, "land_purchases").collect()
    assert len(loaded) == len(src)
    verts = {(r.fid, r.part_index, r.ring_index, r.vertex_index): (r.lon, r.lat) for r in purchases.land_purchase_reproject(spark, sf0001).collect()}
    for row in loaded:
        for pi, part in enumerate(parse_wkt(row.geom)):
            for ri, ring in enumerate(part):
                for vi, (lon, lat) in enumerate(ring):
                    want = verts[(row.fid, pi, ri, vi)]
                    assert abs(lon - want[0]) < 1e-7 and abs(lat - want[1]) < 1e-7
    con = duck(sf0001)
    assert spark.table("lp_load_test").count() == con.execute("select count(*) from land_purchases").fetchall()[0][0]


def test_purchase_overlap_with_areas(spark, sf001):
    got = {r.fid: (r.tpl_id, r.cells, r.cells_in_areas, r.new_share) for r in purchases.purchase_overlap_with_areas(spark, sf001).collect()}
    area_cells = set()
    for _, text in read_table(spark, sf001, "protected_areas", ["row_n", "geom"]).collect():
        for part in parse_wkt(text) or []:
            area_cells |= cells_in_part(part)
    want = {}
    for fid, tpl, text in read_table(spark, sf001, "land_purchases", ["fid", "tpl_id", "geom"]).collect():
        cells = set()
        for part in parse_wkt(text) or []:
            cells |= cells_in_part(part)
        if cells:
            inside = len(cells & area_cells)
            want[fid] = (tpl, len(cells), inside, (len(cells) - inside) / len(cells))
    assert got.keys() == want.keys()
    for fid in want:
        assert got[fid][:3] == want[fid][:3]
        assert math.isclose(got[fid][3], want[fid][3])


def test_purchase_cells_current(spark, odd_dir):
    got = purchases.purchase_cells_current(spark, odd_dir).collect()
    current = {r.tpl_id: r.fid for r in purchases.land_purchase_current(spark, odd_dir).collect()}
    assert all(current[r.tpl_id] == r.fid for r in got)
    geoms = dict(read_table(spark, odd_dir, "land_purchases", ["fid", "geom"]).collect())
    want = []
    for tpl, fid in current.items():
        for part in parse_wkt(geoms[fid]) or []:
            want += [(tpl, fid, f"8_{q}_{r}") for q, r in cells_in_part(part)]
    assert sorted((r.tpl_id, r.fid, r.h8) for r in got) == sorted(want)


@pytest.mark.parametrize("res", [7, 9])
def test_polyfill_other_resolutions(spark, res):
    df = _shapes(spark)
    got = {(r.row_n, r.q, r.r) for r in polyfill_distinct(df, ["row_n"], res=res).collect()}
    want = set()
    for key, text in df.collect():
        for part in parse_wkt(text) or []:
            want |= {(key, q, r) for q, r in cells_in_part(part, res)}
    assert got == want


def _lonlat_rings_to_plane(part):
    return [[forward_albers(lon, lat) for lon, lat in ring] for ring in part]


def test_county_cells_match_brute_force(spark, sf0001):
    got = {(r.fips, r.q, r.r) for r in regions.county_cells(spark, sf0001, state="Northmark").collect()}
    want = set()
    for fips, state, shape in read_table(spark, sf0001, "counties", ["fips", "state", "shape"]).collect():
        if state != "Northmark":
            continue
        for part in parse_wkt(shape) or []:
            want |= {(fips, q, r) for q, r in cells_in_part(_lonlat_rings_to_plane(part))}
    assert got == want and got


def test_county_protection_from_geometry(spark, sf0001):
    rows = {r.fips: r for r in regions.county_protection_from_geometry(spark, sf0001, "Northmark", ["1", "2", "3"]).collect()}
    covered = set()
    for _, gap, text in read_table(spark, sf0001, "protected_areas", ["row_n", "gap_sts", "geom"]).collect():
        if gap in ("1", "2", "3"):
            for part in parse_wkt(text) or []:
                covered |= cells_in_part(part)
    want = {}
    for fips, state, shape in read_table(spark, sf0001, "counties", ["fips", "state", "shape"]).collect():
        if state != "Northmark":
            continue
        cells = set()
        for part in parse_wkt(shape) or []:
            cells |= cells_in_part(_lonlat_rings_to_plane(part))
        if cells:
            want[fips] = (len(cells), len(cells & covered))
    assert {f: (r.cells, r.protected_cells) for f, r in rows.items()} == want
    assert all(math.isclose(r.protected_share, r.protected_cells / r.cells) for r in rows.values())


def test_purchase_new_land_by_state_year(spark, odd_dir):
    rows = {(r.state, r.close_year): r for r in purchases.purchase_new_land_by_state_year(spark, odd_dir).collect()}
    area_cells = set()
    for _, text in read_table(spark, odd_dir, "protected_areas", ["row_n", "geom"]).collect():
        for part in parse_wkt(text) or []:
            area_cells |= cells_in_part(part)
    want = {}
    for r in purchases.land_purchase_current(spark, odd_dir).collect():
        key = (r.state.strip().upper(), r.close_year)
        for part in parse_wkt(r.geom) or []:
            want.setdefault(key, set()).update(cells_in_part(part))
    want = {k: v for k, v in want.items() if v}
    assert set(rows) == set(want)
    for k, cells in want.items():
        assert rows[k].cells == len(cells)
        assert rows[k].new_cells == len(cells - area_cells)
        assert math.isclose(rows[k].new_share, len(cells - area_cells) / len(cells))


def _star(rng, cx, cy, radius, n):
    angles = np.sort(rng.uniform(0, 2 * np.pi, n))
    radii = rng.uniform(0.3, 1.0, n) * radius
    return [(cx + r * np.cos(a), cy + r * np.sin(a)) for a, r in zip(angles, radii)]


def _ring_text(points):
    pts = list(points) + [points[0]]
    return "(" + ", ".join(f"{float(x)!r} {float(y)!r}" for x, y in pts) + ")"


def test_polyfill_random_polygons_match_brute_force(spark):
    rng = np.random.default_rng(20260108)
    g = HexGrid.at(8)
    rows = []
    for key in range(60):
        cx, cy = rng.uniform(-50000, 50000, 2)
        radius = rng.uniform(300, 6000)
        outer = _star(rng, cx, cy, radius, int(rng.integers(3, 40)))
        if key % 7 == 0:
            # vertices exactly on grid rows and on a cell centre
            r0 = round(cy / g.height)
            outer[0] = (g.width * (3 + r0 / 2), g.height * r0)
            outer[1] = (outer[1][0], g.height * (r0 + 1))
        if key % 5 == 0:
            outer.insert(2, outer[2])  # a repeated vertex
        parts = ["(" + _ring_text(outer) + ")"]
        if key % 3 == 0:
            hole = _star(rng, cx, cy, radius * 0.25, 6)
            parts[0] = "(" + _ring_text(outer) + ", " + _ring_text(hole[::-1]) + ")"
        if key % 4 == 0:
            parts.append("(" + _ring_text(_star(rng, cx + 3 * radius, cy, radius / 2, 8)) + ")")
        text = ("MULTIPOLYGON (" + ", ".join(parts) + ")") if len(parts) > 1 else ("POLYGON " + parts[0])
        rows.append((key, text))
    df = spark.createDataFrame(rows, "row_n bigint, geom string")
    got = {(r.row_n, r.q, r.r) for r in polyfill_distinct(df, ["row_n"]).collect()}
    assert got == _brute(rows)


def test_malformed_coordinates_do_not_fail(spark):
    # deliberately broken geometry text, made up for this test
    df = spark.createDataFrame(
        [(1, "POLYGON ((0 0, 5000 0, 5000 x, 0 4000, 0 0))"), (2, "POLYGON ((0 0, 5000, 5000 4000, 0 0))"), (3, "POLYGON ((0 0, 3000 0, 0 3000, 0 0))")],
        "row_n bigint, geom string",
    )
    verts = geo.vertex_rows(df, ["row_n"]).collect()
    assert any(v.y is None for v in verts if v.row_n == 1) and any(v.y is None for v in verts if v.row_n == 2)
    cells = polyfill_distinct(df, ["row_n"]).collect()
    assert {(c.q, c.r) for c in cells if c.row_n == 3} == cells_in_part(parse_wkt(df.collect()[2].geom)[0])


def test_stored_area_index_gives_same_results(spark, sf0001):
    index = areas.write_area_index(spark, sf0001, tempfile.mkdtemp(prefix="areaidx-") + "/idx")
    a = purchases.purchase_overlap_with_areas(spark, sf0001).collect()
    b = purchases.purchase_overlap_with_areas(spark, sf0001, area_index=index).collect()
    assert sorted(a) == sorted(b)
    c = regions.county_protection_from_geometry(spark, sf0001, "Northmark", ["1", "2"]).collect()
    d = regions.county_protection_from_geometry(spark, sf0001, "Northmark", ["1", "2"], area_index=index).collect()
    assert sorted(c) == sorted(d)


def test_unreadable_vertices_are_reported(spark):
    # geometry text made up for this test: one vertex isn't a number
    shapes = [(1, "POLYGON ((0 0, 9000 0, 9000 9000, x 9000, 0 0))"), (2, "POLYGON ((0 0, 3000 0, 0 3000, 0 0))"), (3, None), (4, "POLYGON EMPTY")]
    got = geo.unreadable_vertices(spark.createDataFrame(shapes, "k int, geom string"), ["k"]).collect()
    assert got == [(1, 1, "x 9000")]


def test_reprojected_rows_compute_each_vertex_once(spark):
    # unreadable texts made up for this test
    texts = [None, "POLYGON EMPTY", "POINT (0 0)", "", "POLYGON Z ((0 0 5, 10 0 5, 0 10 5, 0 0 5))", "POLYGON ((0 0, x 0, 0 10, 0 0))", "MULTIPOLYGON (((0 0, 10 0, 0 10, 0 0)))"]
    rows = spark.createDataFrame(list(enumerate(texts)), "fid long, geom string")
    done = reproject_rows(rows)
    got = [r.geom for r in done.orderBy("fid").collect()]
    assert done.columns == ["fid", "geom"] and got[0] is None and got[1] == "POLYGON EMPTY" and got[2] is None and got[3] is None
    assert got[4].startswith("POLYGON ((-96.000000000 23.0") and got[6] == f"MULTIPOLYGON ({got[4][8:]})"
    assert "null" in got[5] and got[5].count(",") == 3
    assert done._jdf.queryExecution().optimizedPlan().toString().upper().count("ATAN2(") == 1
