"""Small semantic cases, approximate-query bounds and plan shapes."""

from __future__ import annotations

import json
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from hexatlas.functions.labels import in_codes, vulnerability_class
from hexatlas.operators import summary as sm
from hexatlas.operators.boxstats import box_statistics
from hexatlas.plans import coverage, dashboard


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (1.0,), (-999.0,), (1.2,), (None,)], "v double")
    got = [r.c for r in df.select(vulnerability_class("v").alias("c")).collect()]
    assert got == [None, "Q1-Lowest", "Q2-Low", "Q4-High", None, None, None]


def test_share_rounds_ties_to_even_and_empty_is_zero(spark):
    summary = spark.createDataFrame([("1", 0.0625), ("3", 0.9375)], "category string, percent double")
    assert sm.selected_share(summary, ["1"]).first().share_percent == 6.2
    assert sm.selected_share(summary, ["9"]).first().share_percent == 0.0
    empty = summary.filter(F.lit(False))
    assert sm.selected_share(empty, ["1"]).collect()[0].share_percent == 0.0


def test_null_is_never_a_member(spark):
    df = spark.createDataFrame([("1",), (None,), ("3",)], "g string")
    assert df.filter(in_codes("g", ["1", "2"])).count() == 1
    assert df.filter(~in_codes("g", ["1", "2"])).count() == 2


def test_box_statistics_against_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(0.3, 0.1, 500), [2.0, -1.0, 0.3, 0.3]])
    rows = [("A" if i % 3 else "B", float(v)) for i, v in enumerate(vals)] + [(None, 0.5), ("A", None)]
    df = spark.createDataFrame(rows, "c string, v double")
    got = {r.c: r for r in box_statistics(df, "c", "v").collect()}
    for cls in ("A", "B", None):
        x = np.array([v for c, v in rows if c == cls and v is not None])
        q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[cls]
        assert r.n == len(x)
        assert math.isclose(r.q1, q1) and math.isclose(r.median, med) and math.isclose(r.q3, q3)
        assert r.lower_whisker == x[x >= lo].min() and r.upper_whisker == x[x <= hi].max()
        assert r.outliers == int(((x < lo) | (x > hi)).sum())


def test_class_distribution_approx_within_bound(spark, sf001):
    exact_rows = dashboard.region_overlay_rows(spark, sf001, "All").na.drop(how="any").collect()
    by_class = {}
    for r in exact_rows:
        c = None
        if 0 < r.rpl_themes <= 0.25:
            c = "Q1-Lowest"
        elif 0.25 < r.rpl_themes <= 0.5:
            c = "Q2-Low"
        elif 0.5 < r.rpl_themes <= 0.75:
            c = "Q3-Medium"
        elif 0.75 < r.rpl_themes <= 1:
            c = "Q4-High"
        by_class.setdefault(c, []).append(r.richness)
    got = {r.vulnerability: r for r in coverage.class_distribution_approx(spark, sf001, "All").collect()}
    assert set(got) == set(by_class)
    for cls, vals in by_class.items():
        x = np.sort(np.array(vals))
        assert got[cls].n == len(x)
        for p, v in ((0.25, got[cls].q1), (0.5, got[cls].median), (0.75, got[cls].q3)):
            lo = np.quantile(x, max(0.0, p - 0.01))
            hi = np.quantile(x, min(1.0, p + 0.01))
            assert lo <= v <= hi


def test_protected_cells_approx_within_bound(spark, sf001):
    exact = {r.state: r.protected_cells for r in coverage.protected_cell_area_union(spark, sf001).collect()}
    approx = {r.state: r.approx_protected_cells for r in coverage.protected_cells_approx_count(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(approx[state] - n) <= bound


def test_summary_percent_sums_to_one(spark, sf001):
    rows = dashboard.category_summary_by_state(spark, sf001, "mang_type").collect()
    totals = {}
    for r in rows:
        totals[r.state] = totals.get(r.state, 0.0) + r.percent
    assert all(math.isclose(t, 1.0) for t in totals.values())


def test_share_is_additive_over_disjoint_codes(spark, sf001):
    summary = dashboard.category_summary(spark, sf001, "Northmark")
    parts = [r.percent for r in summary.filter(F.col("category").isin("1", "2")).collect()]
    whole = summary.filter(F.col("category").isin("1", "2")).agg(F.sum("percent")).first()[0]
    assert math.isclose(sum(parts), whole)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_filter_reaches_the_scan(spark, sf001):
    plan = _plan(dashboard.category_summary(spark, sf001, "Northmark"))
    assert "EqualTo(state,Northmark)" in plan


def test_summary_reads_no_geometry(spark, sf001):
    plan = _plan(dashboard.category_summary(spark, sf001, "Northmark"))
    assert "geom" not in plan


def test_geometry_of_a_large_area_is_joined_in_several_tasks(spark):
    from hexatlas.operators.overlay import OVERLAY_SCHEMA, attach_geometry

    def row(cell, area):
        return ("A", "1", cell, 0.5, area, "u", 0.1, "1", "FED", 2.0)

    # area 1 is large, 2 is small, 3 is unknown and large; rows repeat, and some have no cell or no area
    cells = [row(f"c{i % 90}", area) for area in (1, 3) for i in range(100)]
    rows = spark.createDataFrame([*cells, row(None, 1), row("c1", 2), row("c1", None), row("x", None)], OVERLAY_SCHEMA)
    areas = spark.createDataFrame([(1, "POINT (1 1)"), (2, None), (4, "POINT (4 4)")], "row_n bigint, geom string")
    expected = rows.join(areas, "row_n", "left").select(*rows.columns, "geom").collect()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = attach_geometry(rows, areas).withColumn("task", F.spark_partition_id()).collect()
        dealt = attach_geometry(rows, areas, cells_per_piece=10).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    for got in (found, dealt):
        assert sorted((tuple(r)[:-1] for r in got), key=str) == sorted(map(tuple, expected), key=str)
    assert len({r.task for r in dealt if r.row_n == 1}) > 3


def test_bucketed_overlay_is_shuffle_free_on_cells(spark, sf001):
    from hexatlas.operators.overlay import PreparedOverlay, write_bucketed

    root = tempfile.mkdtemp(prefix="bucketed-")
    prepared = write_bucketed(PreparedOverlay.load(spark, sf001), "ovtest", root, buckets=8)
    lazy = dashboard.category_summary_by_state(spark, sf001, "gap_sts").collect()
    bucketed_df = dashboard.category_summary_by_state(spark, sf001, "gap_sts", prepared=prepared)
    from support import same_rows

    same_rows(bucketed_df.collect(), lazy)
    # the static plan with no broadcasts: joins and per-cell aggregates read
    # co-partitioned buckets, so no exchange is keyed on the cell id
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = dashboard.category_summary_by_state(spark, sf001, "gap_sts", prepared=prepared)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(h8" not in plan
    assert plan.count("Exchange") == 2


def test_approx_quartiles_unweighted_within_rank_bound(spark):
    from hexatlas.operators.boxstats import approx_quartiles

    rng = np.random.default_rng(3)
    vals = rng.gamma(2.0, 0.1, 20000)
    df = spark.createDataFrame([("a", float(v)) for v in vals], "c string, v double")
    row = approx_quartiles(df, "c", "v").first()
    x = np.sort(vals)
    for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert np.quantile(x, p - 0.01) <= v <= np.quantile(x, p + 0.01)


def test_sizing_conf():
    from hexatlas.session import sizing_conf

    conf = sizing_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert sizing_conf(10, 8)["spark.sql.shuffle.partitions"] == "16"


def test_parse_cell_id_round_trip(spark):
    from hexatlas.functions.hexgrid import HexGrid, parse_cell_id

    df = spark.createDataFrame([(-12, 40), (0, 0), (7, -3)], "q bigint, r bigint")
    ids = df.select(HexGrid.at(8).cell_id(F.col("q"), F.col("r")).alias("c"))
    back = ids.select(parse_cell_id("c").alias("p")).collect()
    assert [(p.p.res, p.p.q, p.p.r) for p in back] == [(8, -12, 40), (8, 0, 0), (8, 7, -3)]
    bad = spark.createDataFrame([("8_x_1",), (None,)], "c string").select(parse_cell_id("c").alias("p")).collect()
    assert [b.p for b in bad] == [None, None]


def test_all_states_expands_to_the_callers_list(spark, sf001):
    from hexatlas.plans import areas

    listed = areas.feature_filter_states_codes(spark, sf001, ["NK", "EV"], ["1", "2"]).collect()
    via_all = areas.feature_filter_states_codes(spark, sf001, ["All"], ["1", "2"], all_states=["NK", "EV"]).collect()
    assert sorted(listed) == sorted(via_all) and listed
    with pytest.raises(ValueError):
        areas.feature_filter_states_codes(spark, sf001, ["All"], ["1", "2"])
