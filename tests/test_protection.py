"""Patches, recorded duplicates and refreshed extracts on small tables made up for these tests."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hexatlas.operators import setpairs
from hexatlas.operators.patches import cell_patches
from hexatlas.operators.setpairs import similar_set_pairs
from hexatlas.plans import protection
from tests.shuffles import moved_rows

TOUCHING = ((1, 0), (0, 1), (1, -1), (-1, 0), (0, -1), (-1, 1))


def flood_fill(cells):
    left, patches = set(cells), {}
    while left:
        todo = [left.pop()]
        patch = list(todo)
        for q, r in todo:
            near = [(q + a, r + b) for a, b in TOUCHING if (q + a, r + b) in left]
            left.difference_update(near)
            todo += near
            patch += near
        patches |= dict.fromkeys(patch, min(patch))
    return patches


def test_patches_equal_a_flood_fill(spark):
    rng = random.Random(1)
    cells = {(rng.randrange(-15, 15), rng.randrange(-15, 15)) for _ in range(420)}
    cells |= {(100 + k // 2, -k) for k in range(60)}  # one long winding patch
    cells |= {(q, 50) for q in range(-200, 200) if q != 7}
    got = cell_patches(spark.createDataFrame(sorted(cells), "q long, r long")).collect()
    assert {(c.q, c.r): (c.patch_q, c.patch_r) for c in got} == flood_fill(cells)
    assert len(got) == len(cells)
    assert cell_patches(spark.createDataFrame([], "q long, r long")).count() == 0


def test_a_patch_spans_areas_and_counts_each_once(spark, tmp_path):
    square = "POLYGON (({0} 0, {1} 0, {1} 9000, {0} 9000, {0} 0))"
    rows = [(1, "1", square.format(0, 9000)), (2, "2", square.format(9000, 18000)), (3, "1", square.format(0, 9000)), (4, "3", square.format(18000, 27000)), (5, "1", square.format(90000, 99000)), (6, None, None)]
    spark.createDataFrame(rows, "row_n long, gap_sts string, geom string").write.parquet(f"{tmp_path}/protected_areas.parquet")
    got = sorted(protection.protected_patches(spark, str(tmp_path)).collect())
    assert [r.areas for r in got] == [3, 1]
    assert got[0].cells > 1.9 * got[1].cells and got[0].acres == pytest.approx(got[0].cells * 73.7327598 * 2.47105)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_equal_brute_force(spark, least):
    rng = random.Random(2)
    sets = {k: {0, *(rng.randrange(1, 60) for _ in range(rng.randrange(0, 9)))} for k in range(150)}  # all hold item 0
    for k in range(150, 190):
        sets[k] = {x for x in sets[rng.randrange(k)] if rng.random() < 0.95} | {rng.randrange(3000) for _ in range(rng.randrange(3))}
    base = set(range(5000, 5400))
    sets |= {200 + k: base - set(range(5000, 5000 + 30 * k)) for k in range(8)}
    sets = {k: s for k, s in sets.items() if s}
    want = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}
    rows = [(k, str(x)) for k, s in sets.items() for x in s]
    table = spark.createDataFrame(rows + rows[:50] + [(None, "1"), (3, None)], "owner long, item string")
    got = similar_set_pairs(table, least).collect()
    assert {(r.a, r.b): r.shared for r in got} == want and len(got) == len(want)
    assert all(r.similarity == pytest.approx(r.shared / len(sets[r.a] | sets[r.b])) for r in got)


def test_an_item_that_all_sets_hold_makes_no_pairs_of_its_own(spark):
    """Thousands of areas that share one cell are not compared for it."""
    rows = spark.range(3000).select(F.col("id").alias("owner"), F.explode(F.array(F.lit("hot"), F.concat(F.lit("x"), "id"), F.concat(F.lit("y"), "id"))).alias("item"))
    assert similar_set_pairs(rows, 0.5).count() == 0


def test_large_sets_order_their_items_as_small_ones_do(spark, monkeypatch):
    monkeypatch.setattr(setpairs, "LARGE", 40)
    sets = {k: set(range(k, k + 30 + k)) for k in range(25)}
    want = {(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.6 * len(sets[a] | sets[b])}
    rows = spark.createDataFrame([(k, str(x)) for k, s in sets.items() for x in s], "owner long, item string")
    assert {(r.a, r.b, r.shared) for r in similar_set_pairs(rows, 0.6).collect()} == want


def test_items_are_moved_a_few_times_only(spark, tmp_path):
    """Each set shares half of its items with the next one."""
    spark.range(40000).selectExpr("id div 40 owner", "cast(id div 40 * 20 + id % 40 as string) item").write.parquet(f"{tmp_path}/sets")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = moved_rows(similar_set_pairs(spark.read.parquet(f"{tmp_path}/sets"), 0.3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert moved < 22 * 40000


@pytest.fixture
def overlay_dir(spark, tmp_path):
    def write(folder, areas):
        path = f"{tmp_path}/{folder}"
        tables = {
            "tract_cells": ([("Foo Bar", "1", "AA"), ("foo bar", "2", "bb"), ("Foo-Bar", "3", "cc"), ("Unscored", "4", "aa")], "state string, fips string, h8 string"),
            "richness_cells": ([("aa", 0.5)], "h8 string, z double"),
            "area_cells": (areas, "h8 string, row_n long, unit_nm string"),
            "tract_scores": ([("1", 0.5), ("2", 0.5), ("3", 0.5), ("4", -999.0)], "fips string, rpl_themes double"),
            "protected_areas": ([(1, "1", "FED", 1.0), (2, "2", None, None), (3, "4", "FED", 1.0)], "row_n long, gap_sts string, mang_type string, gis_acres double"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
        return path

    return write
