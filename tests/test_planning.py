"""Planning queries on small tables made up for these tests."""

from pyspark.sql import functions as F

from hexatlas.operators import refresh
from hexatlas.operators.borders import bordering
from hexatlas.operators.overlay import OverlayInputs
from hexatlas.plans import planning

from support import same_rows

SQUARE = "POLYGON ((0 0, {0} 0, {0} {0}, 0 {0}, 0 0))"


def test_status_changes_count_cells_and_swap_with_the_deliveries(spark, tmp_path):
    small, large = SQUARE.format(5000), SQUARE.format(9000)
    old = [(1, "2", small), (2, "3", small), (3, None, small), (4, "1", small), (6, "1", None)]
    new = [(1, "1", small), (2, "3", small), (3, None, large), (5, "2", small), (6, "2", None)]
    for folder, before, after in (("there", old, new), ("back", new, old)):
        for name, rows in (("protected_areas_previous", before), ("protected_areas", after)):
            spark.createDataFrame(rows, "row_n long, gap_sts string, geom string").write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    there, back = ({r[0]: tuple(r[1:]) for r in planning.area_status_change(spark, f"{tmp_path}/{d}").collect()} for d in ("there", "back"))
    assert set(there) == {1, 4, 5}
    cells = there[1][2]
    assert cells > 0
    assert there == {1: ("2", "1", cells, 0), 4: ("1", None, 0, cells), 5: (None, "2", cells, 0)}
    assert back == {k: (b, a, down, up) for k, (a, b, up, down) in there.items()}


def test_sql_text_leaves_the_callers_views(spark, tmp_path):
    spark.createDataFrame([("a", 1.0)], "h8 string, z double").write.parquet(f"{tmp_path}/richness_cells.parquet")
    spark.range(3).createOrReplaceTempView("richness_cells")
    try:
        rows = planning.sql_text_query(spark, str(tmp_path), "SELECT z FROM richness_cells")
        assert spark.table("richness_cells").count() == 3
        assert [tuple(r) for r in rows.collect()] == [(1.0,)]
    finally:
        spark.catalog.dropTempView("richness_cells")


def test_borders_need_a_common_edge(spark):
    """Made-up squares: 1 and 2 share a side, 3 touches 1 at a corner, 4 runs the other way and is not closed, 5 is 2 with a hole as large as 6."""
    shapes = {
        1: "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))",
        2: "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))",
        3: "POLYGON ((1 1, 1 2, 0.5 2, 1 1))",
        4: "MULTIPOLYGON Z (((9 9 1, 9 8 1, 8 8 1, 9 9 1)), ((0 0 5, 0 -1 5, 1.0 -1 5, 1.0 0 5)))",
        5: "POLYGON ((20 20, 30 20, 30 30, 20 20), (25 22, 26 22, 26 23, 25 22))",
        6: "POLYGON ((26 23, 25 22, 26 22, 26 22, 26 23))",
        7: None,
        8: "POLYGON EMPTY",
    }
    got = bordering(spark.createDataFrame(list(shapes.items()), "id long, geom string"), "id").collect()
    assert sorted(tuple(r) for r in got) == [(1, 2), (1, 4), (2, 1), (4, 1), (5, 6), (6, 5)]


def test_equal_scores_have_no_clusters(spark, tmp_path):
    rows = [("a", "POLYGON ((0 0, 1 0, 1 1, 0 0))"), ("b", "POLYGON ((0 0, 1 0, 1 -1, 0 0))"), ("c", "POLYGON EMPTY"), ("d", None), ("e", "POLYGON EMPTY")]
    spark.createDataFrame(rows, "fips string, geom string").write.parquet(f"{tmp_path}/tract_shapes.parquet")
    scores = spark.createDataFrame([("a", 0.1), ("b", 0.1), ("c", 0.1), ("d", 0.9), ("e", -999.0)], "fips string, rpl_themes double")
    scores.write.parquet(f"{tmp_path}/tract_scores.parquet")
    got = sorted(tuple(r) for r in planning.vulnerability_clusters(spark, str(tmp_path)).collect())
    assert got == [("a", 0.1, 1, 0.1, None), ("b", 0.1, 1, 0.1, None), ("c", 0.1, 0, None, None)]


def test_a_summary_follows_deliveries_there_and_back(spark, odd_dir):
    inputs = OverlayInputs.load(spark, odd_dir)
    rows = inputs.areas.limit(40).union(inputs.areas.limit(5))  # areas missing, and some delivered twice
    old, new = inputs.areas, rows.withColumn("mang_type", F.when(F.col("row_n") % 3 > 0, F.col("mang_type")))
    counted = {k: refresh.store_summary(inputs, areas, "mang_type").drop("previous_rows") for k, areas in (("old", old), ("new", new))}
    there = refresh.update_summary(counted["old"], inputs, old, new, "mang_type")
    back = refresh.update_summary(there, inputs, new, old, "mang_type")
    for updated, name in ((there, "new"), (back, "old")):
        same_rows(updated.where("rows <> 0").drop("previous_rows").collect(), counted[name].collect(), abs_=1e-6)
    assert refresh.category_changes(old, old, "mang_type").count() == 0
