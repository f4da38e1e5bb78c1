"""Region choices, region geometry and county grid cells from the county table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexatlas.functions import albers
from hexatlas.functions.constants import ALL, DEFAULT_PROTECTED_CODES
from hexatlas.functions.hexgrid import HexGrid
from hexatlas.functions.labels import cells_to_acres
from hexatlas.operators import geometry as geo
from hexatlas.operators.polyfill import polyfill_distinct
from hexatlas.plans.areas import covered_cells
from hexatlas.sources.tables import read_table


def region_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """``"All"`` at position 0, then every distinct state name in code-point order.

    The window is global but runs over the distinct state names only (one row
    per state), never over county rows.
    """
    states = read_table(spark, base_dir, "counties", ["state"]).distinct()
    numbered = states.select(
        F.row_number().over(Window.orderBy("state")).cast("int").alias("position"),
        "state",
    )
    first = spark.range(1).select(F.lit(0).cast("int").alias("position"), F.lit(ALL).alias("state"))
    return first.unionByName(numbered)


def region_geometry(
    spark: SparkSession,
    base_dir: str,
    state: str = ALL,
    county: str = ALL,
    fips: Sequence[str] | None = None,
) -> DataFrame:
    """County shapes of a state, optionally one county name or a list of codes.

    ``"All"`` for state or county (and ``fips=None``) means no filter; the
    filters that are given apply together.
    """
    df = read_table(spark, base_dir, "counties", ["state", "county", "fips", "shape"])
    if state != ALL:
        df = df.filter(F.col("state") == F.lit(state))
    if county != ALL:
        df = df.filter(F.col("county") == F.lit(county))
    if fips is not None:
        df = df.filter(F.col("fips").isin(*fips)) if fips else df.filter(F.lit(False))
    return df.select("state", "county", "fips", F.col("shape").alias("geom"))


def region_bounds(
    spark: SparkSession,
    base_dir: str,
    state: str = ALL,
    county: str = ALL,
    fips: Sequence[str] | None = None,
) -> DataFrame:
    """Bounding box (longitude, latitude) of a region selection, one row."""
    return geo.bounds(region_geometry(spark, base_dir, state, county, fips))


def county_cells(spark: SparkSession, base_dir: str, state: str = ALL, res: int = 8) -> DataFrame:
    """Index county shapes onto the equal-area hex grid.

    County shapes are longitude/latitude; their vertices are projected onto
    the equal-area plane of the area geometries (forward Albers) and filled
    there, so county cells and area cells come from the same grid.
    One row per (county, cell): fips, state, county, q, r, cell.
    """
    counties = read_table(spark, base_dir, "counties", ["fips", "state", "county", "shape"])
    if state != ALL:
        counties = counties.filter(F.col("state") == F.lit(state))
    cells = polyfill_distinct(counties, ["fips", "state", "county"], "shape", res, project=albers.forward_xy)
    return cells.withColumn("cell", HexGrid.at(res).cell_id(F.col("q"), F.col("r")))


def county_protection_from_geometry(
    spark: SparkSession,
    base_dir: str,
    state: str = ALL,
    codes: Iterable[str] = DEFAULT_PROTECTED_CODES,
    res: int = 8,
    area_index: DataFrame | None = None,
) -> DataFrame:
    """Per county: its grid cells, those inside a protected area with status
    in ``codes``, their acres and the protected share, all from geometry.

    Both layers are indexed on the same grid by polyfill, so this needs no
    precomputed cell tables (``area_index`` reuses a stored area index).  A
    cell inside several areas counts once.
    """
    counties = county_cells(spark, base_dir, state, res)
    covered = covered_cells(spark, base_dir, codes, res, area_index).withColumnRenamed("in_area", "protected")
    joined = counties.join(covered, ["q", "r"], "left")
    counts = joined.groupBy("fips", "state", "county").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("protected").alias("protected_cells"),
    )
    hectares = HexGrid.cell_hectares(res)
    return counts.select(
        "fips",
        "state",
        "county",
        "cells",
        "protected_cells",
        cells_to_acres(F.col("cells"), hectares).alias("acres"),
        cells_to_acres(F.col("protected_cells"), hectares).alias("protected_acres"),
        (F.col("protected_cells") / F.col("cells")).alias("protected_share"),
    )
