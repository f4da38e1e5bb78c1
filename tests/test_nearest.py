"""Distance from tracts to protected land, against a search of all outlines."""

import math
import random

import pytest

from hexatlas.functions.hexgrid import HexGrid
from hexatlas.operators.nearest import nearest_land
from hexatlas.plans import protection
from tests.brute import parse_wkt
from tests.shuffles import moved_rows


def box(x, y, w, h):
    return f"(({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))"


def away(geom, x, y):
    """Distance from a point to a shape: 0 inside, else to its nearest edge."""
    least = math.inf
    for part in parse_wkt(geom) or []:
        inside = False
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                if (y1 <= y) != (y2 <= y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    inside = not inside
                t = ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2)
                t = min(1, max(0, t))
                least = min(least, math.hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1)))
        least = 0 if inside else least
    return least


@pytest.fixture
def write(spark, tmp_path):
    def tables(name, tracts, areas):
        scores = [(t[0], 10 * k, 0.3) for k, t in enumerate(tracts[1:], 1)]
        for table, rows, schema in (
            ("tract_shapes", tracts, "fips string, geom string"),
            ("protected_areas", areas, "row_n long, gap_sts string, geom string"),
            ("tract_scores", scores, "fips string, e_totpop long, rpl_themes double"),
        ):
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    return tables


def test_distances_equal_a_search_of_all_areas(spark, write):
    rng = random.Random(5)
    place = lambda size: (rng.uniform(-size, size), rng.uniform(-size, size))
    centres = {f"{k:03}": place(rng.choice([5e3, 2e4, 6e4, 2e6])) for k in range(90)}
    tracts = [(f, f"POLYGON {box(x - 400, y - 300, 800, 600)}") for f, (x, y) in centres.items()]
    areas = []
    for k in range(70):
        x, y = place(2e4)
        size = rng.choice([20, 900, 9000])
        hole = box(x + size / 4, y + size / 4, size / 2, size / 2)[1:-1]
        areas.append((k, rng.choice(["1", "2", "3", None]), f"MULTIPOLYGON (({box(x, y, size, size)[1:-1]}, {hole}), {box(x + size / 2, y, size, size)})"))
    areas += [(200 + k, code, geom) for k, code, geom in areas[:20]]  # equally near: the lower row_n counts
    got = {r.fips: r for r in protection.tract_protection_distance(spark, write("many", tracts, areas)).collect()}
    assert len(got) == len(tracts)
    for fips, (x, y) in centres.items():
        want = min((round(away(geom, x, y), 4), k) for k, code, geom in areas if code in ("1", "2"))
        assert (got[fips].distance, got[fips].row_n) == (pytest.approx(want[0], abs=1e-3), want[1]), fips
    assert got["000"].e_totpop is None and got["001"].e_totpop == 10 and got["001"].vulnerability is not None
    assert sum(r.distance == 0 for r in got.values()) > 3


def test_tracts_stay_without_land_or_surface(spark, write):
    tracts = [("a", f"POLYGON {box(0, 0, 10, 10)}"), ("b", None), ("c", "POLYGON EMPTY"), ("a", f"POLYGON {box(0, 0, 10, 10)}"), ("d", f"POLYGON ({box(0, 0, 9, 9)[1:-1]}, (0 0, 6 0, 6 9, 0 9, 0 0))")]
    none = protection.tract_protection_distance(spark, write("none", tracts, [(1, None, f"POLYGON {box(0, 0, 9, 9)}"), (2, "1", None), (3, "2", "POLYGON EMPTY")]))
    assert sorted((r.fips, r.row_n, r.distance) for r in none.collect()) == [("a", None, None), ("a", None, None), ("c", None, None), ("d", None, None)]
    some = protection.tract_protection_distance(spark, write("some", tracts, [(1, "1", f"POLYGON {box(17.5, 0, 9, 9)}")]))
    got = sorted((r.fips, r.distance) for r in some.collect())
    assert [f for f, _ in got] == ["a", "a", "c", "d"] and got[2][1] is None
    assert [got[0][1], got[1][1], got[3][1]] == pytest.approx([12.5, 12.5, 10.0])


def test_points_are_not_dealt_out_by_the_few_widest_blocks(spark, capsys):
    points = spark.createDataFrame([("a", 0.0, 0.0)], "id string, x double, y double")
    filled = spark.createDataFrame([], "row_n long, part_index int, q long, r long")
    pieces = spark.createDataFrame([], "row_n long, part_index int, q long, r long, x1 double, y1 double, x2 double, y2 double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nearest_land(points, ["id"], filled, pieces, ["row_n"], HexGrid.at(8)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert capsys.readouterr().out.count("BroadcastHashJoin") >= 3


@pytest.fixture
def unbroadcast(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_search_moves_few_blocks_a_point(spark, unbroadcast):
    grid = HexGrid.at(8)
    pieces = spark.range(64 * 64).selectExpr("id row_n", "0 part_index", "id % 64 q", "id div 64 r", "-9D x1", "0D y1", "9D x2", "5D y2")
    points = spark.range(500).selectExpr("id", f"{grid.width} * (90 + id % 29) x", f"{grid.height} * (id % 61) y")
    nearest = nearest_land(points, ["id"], pieces.select("row_n", "part_index", "q", "r").limit(0), pieces, ["row_n"], grid)
    assert moved_rows(nearest) < 320 * 500


def test_repeated_areas_and_tracts_without_id(spark, write):
    here = f"POLYGON {box(0, 0, 10, 10)}"
    tracts = [("a", here), (None, here), ("a", f"POLYGON {box(3000, 0, 10, 10)}"), ("", here), ("", here)]
    areas = [(5, "1", here), (5, "1", here), (5, "2", here), (4, "2", f"POLYGON {box(3000, 50, 10, 10)}"), (5, "1", f"POLYGON {box(0, 90, 10, 10)}"), (None, "3", here)]
    got = protection.tract_protection_distance(spark, write("odd", tracts, areas)).collect()
    assert {(r.fips, r.row_n, r.distance and round(r.distance, 3)) for r in got} == {("a", 5, 0.0), (None, None, None), ("a", 4, 45.0), ("", 5, 0.0)}
