"""Data-quality report on the overlay's join keys.

Each check is one global count; they are computed as separate aggregates and
stacked into one (check, rows) table, so every check appears even when its
count is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexatlas.operators.overlay import OverlayInputs, kept_scores, normalised_tract_cells


def _one(name: str, counted: DataFrame, value) -> DataFrame:
    return counted.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("rows")).select(F.lit(name).alias("check"), "rows")


def _repeats(df: DataFrame, name: str) -> DataFrame:
    """Rows minus distinct rows, from counts per distinct row."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return _one(name, per_row, F.sum(F.col("c") - 1))


def key_audit(inputs: OverlayInputs, scores_full: DataFrame, areas_status: DataFrame) -> DataFrame:
    """Counts of rows each overlay join loses, multiplies or cannot resolve.

    ``scores_full`` is the tract score table (fips, rpl_themes) before the
    score filter; ``areas_status`` is the area table (row_n, gap_sts).
    """
    tc = normalised_tract_cells(inputs.tract_cells)
    scored = kept_scores(scores_full).select("fips").distinct()
    rich_cells = inputs.richness.select("h8").distinct()
    area_ids = areas_status.select("row_n").distinct()

    checks = [
        _repeats(tc.select("state", "fips", "h8"), "tract_cell_repeats"),
        _one("tract_cells_unscored", tc.join(scored, "fips", "left_anti"), F.count(F.lit(1))),
        _one("cells_without_richness", tc.select("h8").distinct().join(rich_cells, "h8", "left_anti"), F.count(F.lit(1))),
        _one(
            "richness_repeated_cells",
            inputs.richness.groupBy("h8").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 1),
            F.count(F.lit(1)),
        ),
        _repeats(inputs.area_cells.select("h8", "row_n", "unit_nm"), "area_cell_repeats"),
        _one("area_cells_unknown_area", inputs.area_cells.join(area_ids, "row_n", "left_anti"), F.count(F.lit(1))),
        _one("scores_missing", scores_full, F.count(F.when(F.col("rpl_themes") == -999, F.lit(1)))),
        _one("areas_without_status", areas_status, F.count(F.when(F.col("gap_sts").isNull(), F.lit(1)))),
    ]
    return reduce(DataFrame.unionByName, checks)
