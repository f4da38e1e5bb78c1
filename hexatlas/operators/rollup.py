"""Overlay aggregates without materialising the overlay's fan-out.

A kept tract-cell row with R richness rows and, per category c, A_c area
rows stands for max(1, R) x A_c overlay rows of category c (A = 1 with a
NULL category when the cell has no area row).  Every aggregate the
summaries need is a sum over overlay rows, and each factorises per cell:

* rows                 = max(1, R) x A_c
* sum of richness      = (sum of non-null z of the cell) x A_c
* non-null richness    = (count of non-null z of the cell) x A_c
* sum of scores        = score x rows

So richness is reduced to one row per cell and area cells to one row per
(cell, category) *before* they meet the tract cells.  Both reductions are
partial/final aggregates (a cell covered by very many areas collapses to a
handful of rows inside each task), and the join that follows multiplies each
tract-cell row by the number of categories of its cell, not by R x A.
Results equal the same aggregates over the materialised overlay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexatlas.operators.overlay import PreparedOverlay


def richness_per_cell(richness: DataFrame) -> DataFrame:
    """Per cell: richness rows, sum and count of non-null z."""
    return richness.groupBy("h8").agg(
        F.count(F.lit(1)).alias("r_rows"),
        F.sum("z").alias("z_sum"),
        F.count("z").alias("z_n"),
    )


def area_rows_per_cell(bridge: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Per (cell, attribute values): number of area-cell rows.

    ``bridge`` carries each area-cell row's area attributes (NULL for an
    unknown area, as in the overlay).
    """
    columns = list(columns)
    return bridge.groupBy("h8", *columns).agg(F.count(F.lit(1)).alias("a_rows"))


def weighted_rows(cells: DataFrame, richness: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Tract-cell rows with the area rows of their cell (``a_rows``, NULL: no area),
    as the overlay aggregates they stand for."""
    joined = cells.join(richness_per_cell(richness), "h8", "left")
    a = F.coalesce(F.col("a_rows"), F.lit(1))
    r = F.greatest(F.coalesce(F.col("r_rows"), F.lit(0)), F.lit(1))
    return joined.select(
        "state",
        "fips",
        "h8",
        "rpl_themes",
        *columns,
        (r * a).alias("rows"),
        (F.coalesce(F.col("z_sum"), F.lit(0.0)) * a).alias("z_sum"),
        (F.coalesce(F.col("z_n"), F.lit(0)) * a).alias("z_n"),
    )


def weighted_overlay(prepared: PreparedOverlay, state: str | None = None, columns: Iterable[str] = ()) -> DataFrame:
    """One row per (kept tract-cell row, attribute values of its cell's areas)
    with the overlay aggregates it stands for.

    Columns: state, fips, h8, rpl_themes, ``columns``, ``rows`` (overlay
    rows), ``z_sum`` and ``z_n`` (sum and count of non-null richness over
    those rows).
    """
    columns = list(columns)
    cells = prepared.for_state(state).join(area_rows_per_cell(prepared.bridge, columns), "h8", "left")
    return weighted_rows(cells, prepared.richness, columns)


def complete_richness_weights(prepared: PreparedOverlay, state: str | None = None) -> DataFrame:
    """Richness values of the overlay's complete rows (no NULL in any
    geometry-free column) with their multiplicity: state, fips, h8,
    rpl_themes, ``richness``, ``weight``.

    A complete row needs a non-null richness and an area-cell row whose name,
    status, manager type and reported acres are all set; its multiplicity is
    (richness rows with that value) x (complete area rows of the cell).
    """
    values = (
        prepared.richness.filter(F.col("z").isNotNull())
        .groupBy("h8", F.col("z").alias("richness"))
        .agg(F.count(F.lit(1)).alias("z_rows"))
    )
    complete = F.lit(True)
    for c in ("row_n", "unit_nm", "gap_sts", "mang_type", "gis_acres"):
        complete = complete & F.col(c).isNotNull()
    complete_areas = prepared.bridge.filter(complete).groupBy("h8").agg(F.count(F.lit(1)).alias("a_rows"))
    base = prepared.for_state(state).filter(
        F.col("state").isNotNull() & F.col("fips").isNotNull() & F.col("h8").isNotNull()
    )
    joined = base.join(values, "h8", "inner").join(complete_areas, "h8", "inner")
    return joined.select("state", "fips", "h8", "rpl_themes", "richness", (F.col("z_rows") * F.col("a_rows")).alias("weight"))
