"""Summaries of a small overlay, against results worked out by hand.

Overlay rows of the tables below (tract, cell, richness, status of the area):

* North: T1 8a1 with two richness values and two areas (4 rows), T1 8a2 stored
  twice, without a value, in an area without status (2), T2 8a3 on its own (1);
* South: T4 8a1 (4 rows); T3 has no score and drops out.
"""

from __future__ import annotations

import math
import tempfile

import pytest

from hexatlas.plans import coverage, dashboard
from hexatlas.sources.tables import table_path, table_schema

CELL_ACRES = 182.1973361
ROWS = {
    "tract_cells": [("North", "T1", "8A1"), ("North", "T1", "8a2"), ("North", "T1", "8A2"), ("North", "T2", "8a3"), ("South", "T3", "8a4"), ("South", "T4", "8a1")],
    "tract_scores": [(t, None, None, None, None, None, None, None, None, score) for t, score in (("T1", 0.5), ("T2", 0.9), ("T3", -999.0), ("T4", 0.1))],
    "richness_cells": [("8a1", 0.2), ("8a1", 0.4), ("8a2", None), ("8a4", 0.9)],
    "area_cells": [("8a1", 1, "A"), ("8a1", 2, "B"), ("8a2", 2, "B"), ("8a4", 1, "A"), ("8ff", 9, "gone")],
    "protected_areas": [(k, unit, "NO", status, manager, None, None, 5.0, 1.0, None) for k, unit, status, manager in ((1, "A", "1", "FED"), (2, "B", None, "STAT"))],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="worked-")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, table_schema(name)).write.parquet(table_path(root, name))
    return root


def check(df, want):
    """The same rows in any order; numbers may differ in their last digits."""
    got = sorted((tuple(r) for r in df.collect()), key=str)
    want = sorted(want, key=str)
    assert len(got) == len(want)
    for row, expected in zip(got, want, strict=True):
        assert len(row) == len(expected)
        for value, other in zip(row, expected, strict=True):
            assert value == other or (isinstance(other, float) and value is not None and math.isclose(value, other, rel_tol=1e-8)), (row, expected)


def test_category_summary_and_shares(spark, folder):
    check(dashboard.category_summary(spark, folder, "North"), [("1", 2 * CELL_ACRES, 0.3, 0.5, 2 / 7), (None, 5 * CELL_ACRES, 0.3, 0.58, 5 / 7)])
    check(dashboard.selected_share(spark, folder, "North", ("1", "2")), [(28.6,)])
    check(dashboard.selected_share(spark, folder, "Nowhere", ("1", "2")), [(0.0,)])
    check(dashboard.selected_share_by_state(spark, folder, ("1",)), [("North", 28.6), ("South", 50.0)])


def test_matrix_and_classes(spark, folder):
    check(
        dashboard.manager_gap_matrix(spark, folder, "North"),
        [("FED", "1", 2 * CELL_ACRES, 2 / 7), ("STAT", None, 4 * CELL_ACRES, 4 / 7), (None, None, CELL_ACRES, 1 / 7)],
    )
    check(
        dashboard.vulnerability_protection_share(spark, folder),
        [("Q2-Low", 6 * CELL_ACRES, 2 * CELL_ACRES, 100 / 3), ("Q4-High", CELL_ACRES, 0.0, 0.0), ("Q1-Lowest", 4 * CELL_ACRES, 2 * CELL_ACRES, 50.0)],
    )


def test_fan_out(spark, folder):
    check(dashboard.fanout_top_cells(spark, folder, 2), [("8a1", 8), ("8a2", 2)])
    check(dashboard.fanout_histogram(spark, folder), [(8, 1), (2, 1), (1, 1)])
    check(dashboard.overlay_row_counts(spark, folder), [(6, 11, 3)])


def test_audit_and_profile(spark, folder):
    ones = ("tract_cell_repeats", "tract_cells_unscored", "cells_without_richness", "richness_repeated_cells", "area_cells_unknown_area", "scores_missing", "areas_without_status")
    check(coverage.overlay_key_audit(spark, folder), [*((name, 1) for name in ones), ("area_cell_repeats", 0)])
    check(
        coverage.tract_protection_profile(spark, folder, ("1", "2")),
        [("T1", "North", 2, 1, 0.3, 0.5), ("T2", "North", 1, 0, None, 0.9), ("T3", "South", 1, 1, 0.9, None), ("T4", "South", 1, 1, 0.3, 0.1)],
    )


def test_class_distribution(spark, folder):
    complete = (2, 0.2, 0.25, 0.3, 0.35, 0.4, 0.2, 0.4, 0)
    check(coverage.class_distribution(spark, folder), [("Q1-Lowest", *complete), ("Q2-Low", *complete)])
