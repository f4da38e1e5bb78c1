"""Queries over protected-area attributes and geometry: filters, palettes,
acreage, WKT parsing and bounds, the area-to-cell index and cell outlines,
plus the tract vulnerability classes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexatlas.functions.constants import ACRES_PER_SQUARE_METRE, ALL, DEFAULT_PROTECTED_CODES
from hexatlas.functions.hexgrid import HexGrid, outline_wkt
from hexatlas.functions.labels import DEFAULT_COLOUR, GAP_COLOURS, MANAGER_COLOURS, in_codes, lookup, vulnerability_class
from hexatlas.operators import geometry as geo
from hexatlas.operators.cover import cell_coverage
from hexatlas.operators.polyfill import polyfill_distinct
from hexatlas.sources.tables import read_table


def feature_area_by_state(spark: SparkSession, base_dir: str, state_abbr: str) -> DataFrame:
    """Reported and geometric acres of a state's areas per protection status,
    ordered by status with the missing status last."""
    areas = read_table(spark, base_dir, "protected_areas", ["state_nm", "gap_sts", "gis_acres", "shape_area"])
    return (
        areas.filter(F.col("state_nm") == F.lit(state_abbr))
        .groupBy("gap_sts")
        .agg(
            F.sum("gis_acres").alias("acres"),
            (F.sum("shape_area") * F.lit(ACRES_PER_SQUARE_METRE)).alias("area"),
        )
        .orderBy(F.col("gap_sts").asc_nulls_last())
    )


def feature_filter_states_codes(
    spark: SparkSession,
    base_dir: str,
    states: Sequence[str] = (ALL,),
    codes: Iterable[str] = DEFAULT_PROTECTED_CODES,
    all_states: Sequence[str] | None = None,
) -> DataFrame:
    """Areas whose state is in ``states`` and status in ``codes``.

    ``states == ["All"]`` stands for ``all_states``, the caller's full list
    of state codes (a state missing from that list is not selected).
    Matching is exact and case-sensitive; NULL matches nothing.
    """
    states = list(states)
    if states == [ALL]:
        if all_states is None:
            raise ValueError('states ["All"] needs the full state list in all_states')
        states = list(all_states)
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "unit_nm", "state_nm", "gap_sts", "mang_type"])
    return areas.filter(in_codes("state_nm", states) & in_codes("gap_sts", codes))


def gap_palette_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill colour of every area by protection status and by manager type."""
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts", "mang_type"])
    return areas.select(
        "row_n",
        lookup("gap_sts", GAP_COLOURS, DEFAULT_COLOUR).alias("gap_color"),
        lookup("mang_type", MANAGER_COLOURS, DEFAULT_COLOUR).alias("manager_color"),
    )


def vulnerability_class_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tract with its social-vulnerability quartile class."""
    scores = read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"])
    return scores.select("fips", "rpl_themes", vulnerability_class("rpl_themes").alias("vulnerability"))


def wkt_geometry_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex rows of every area geometry (part, ring, vertex, x, y)."""
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "geom"])
    return geo.vertex_rows(areas, ["row_n"])


def multipart_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per polygon part of every area with ring and vertex counts."""
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "geom"])
    return geo.part_summary(areas, ["row_n"])


def geometry_force_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area geometries with Z values removed from the text."""
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "geom"])
    return geo.force_2d(areas, "row_n")


def area_bounds(spark: SparkSession, base_dir: str, states: Sequence[str]) -> DataFrame:
    """Bounding box of the geometries of the areas of ``states`` (one row)."""
    areas = read_table(spark, base_dir, "protected_areas", ["state_nm", "geom"])
    return geo.bounds(areas.filter(in_codes("state_nm", states)))


def area_bounds_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of area geometries for every state having a vertex."""
    areas = read_table(spark, base_dir, "protected_areas", ["state_nm", "geom"])
    return geo.bounds(areas, by=["state_nm"])


def polyfill_areas(spark: SparkSession, base_dir: str, res: int = 8) -> DataFrame:
    """Protected-area -> hex cell index built from the area geometries."""
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "geom"])
    cells = polyfill_distinct(areas, ["row_n"], res=res)
    return cells.select("row_n", "q", "r", HexGrid.at(res).cell_id(F.col("q"), F.col("r")).alias("cell"))


def covered_cells(
    spark: SparkSession,
    base_dir: str,
    codes: Iterable[str] | None = None,
    res: int = 8,
    area_index: DataFrame | None = None,
) -> DataFrame:
    """Distinct cells ``(q, r)`` inside at least one protected area (with a
    status in ``codes`` when given), flagged ``in_area = 1``.

    ``area_index`` is a stored result of :func:`polyfill_areas` (e.g. from
    :func:`write_area_index`); with it no geometry is filled again.
    """
    if area_index is None:
        areas = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts", "geom"])
        if codes is not None:
            areas = areas.filter(in_codes("gap_sts", codes))
        cells = polyfill_distinct(areas, ["row_n"], res=res)
    else:
        cells = area_index
        if codes is not None:
            chosen = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts"]).filter(in_codes("gap_sts", codes))
            cells = cells.join(chosen.select("row_n"), "row_n", "left_semi")
    return cells.select("q", "r").distinct().withColumn("in_area", F.lit(1))


def area_cell_coverage(spark: SparkSession, base_dir: str, res: int = 8) -> DataFrame:
    """Share of every grid cell that each protected area covers: row_n, q, r, cover.

    Unlike :func:`polyfill_areas`, which takes whole cells by their centre, this keeps
    the true acreage of small areas and along borders: an area's covers add up to
    its surface.
    """
    return cell_coverage(read_table(spark, base_dir, "protected_areas", ["row_n", "geom"]), "row_n", res=res)


def write_area_index(spark: SparkSession, base_dir: str, path: str, res: int = 8) -> DataFrame:
    """Build the area-to-cell index once and store it at ``path`` (which
    must not exist); returns it read back, ready to pass as ``area_index``."""
    polyfill_areas(spark, base_dir, res).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cell_boundary(cells: DataFrame, res: int = 8) -> DataFrame:
    """Add ``geom``, the WKT outline of each grid cell ``(q, r)``."""
    return cells.withColumn("geom", outline_wkt(HexGrid.at(res), F.col("q"), F.col("r")))


def grid_cell_outlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outline of every resolution-8 grid cell indexed for a protected area.

    The cells come from :func:`polyfill_areas`; each distinct cell id gets
    its hexagon as WKT in the plane of the area geometries.
    """
    cells = polyfill_areas(spark, base_dir, res=8).select("cell", "q", "r").distinct()
    return cell_boundary(cells, res=8).select(F.col("cell").alias("h8"), "q", "r", "geom")


def unreadable_geometries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas and land purchases whose outline holds coordinates that are not
    numbers, which would lose cells in every overlay: table, id of the row
    (``row_n`` or ``fid``), bad vertices and the first of them."""
    reports = [
        geo.unreadable_vertices(read_table(spark, base_dir, table, [key, "geom"]), [key]).select(
            F.lit(table).alias("table"), F.col(key).alias("id"), "vertices", "example"
        )
        for table, key in (("protected_areas", "row_n"), ("land_purchases", "fid"))
    ]
    return reports[0].unionByName(reports[1])
