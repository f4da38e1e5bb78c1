"""Queries on how protected land is recorded and how it hangs together."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexatlas.functions.constants import DEFAULT_PROTECTED_CODES
from hexatlas.functions.hexgrid import HexGrid
from hexatlas.functions.labels import cells_to_acres, in_codes, vulnerability_class
from hexatlas.operators.cover import cell_pieces
from hexatlas.operators.nearest import centroids, nearest_land
from hexatlas.operators.patches import cell_patches
from hexatlas.operators.polyfill import polyfill, polyfill_distinct
from hexatlas.operators.setpairs import similar_set_pairs
from hexatlas.session import staging_path
from hexatlas.sources.tables import read_table


def duplicate_area_pairs(spark: SparkSession, base_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of protected areas that cover mostly the same cells.

    Such land was probably recorded twice, which inflates every acreage taken from
    the overlay.  ``similarity`` is the share of cells that both have among those
    that at least one has.  Only areas that have attributes count.
    """
    areas = read_table(spark, base_dir, "protected_areas", ["row_n"])
    cells = read_table(spark, base_dir, "area_cells", ["row_n", "h8"]).join(areas, "row_n", "left_semi")
    pairs = similar_set_pairs(cells.select(F.col("row_n").alias("owner"), F.col("h8").alias("item")), min_similarity)
    return pairs.select(F.col("a").alias("row_n_a"), F.col("b").alias("row_n_b"), F.col("shared").alias("shared_cells"), "similarity")


def protected_patches(spark: SparkSession, base_dir: str, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """Connected patches of land with a status in ``codes``, across area borders.

    One row per patch: its first cell (least q, then r), cells, acres and the number
    of areas that have a cell in it.  Many small patches mean fragmented protection.
    """
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts", "geom"]).filter(in_codes("gap_sts", codes))
    path = staging_path(spark, "protected_cells")
    polyfill_distinct(areas, ["row_n"], res=8).write.parquet(path)
    cells = spark.read.schema("row_n long, q long, r long").parquet(path)
    patches = cell_patches(cells.select("q", "r").distinct())

    patch = [F.col("patch_q").alias("q"), F.col("patch_r").alias("r")]
    members = cells.join(patches, ["q", "r"]).select("row_n", *patch).distinct().groupBy("q", "r").agg(F.count("*").alias("areas"))
    sizes = patches.groupBy(*patch).agg(F.count("*").alias("cells"))
    return sizes.join(members, ["q", "r"]).select("q", "r", "cells", cells_to_acres(F.col("cells")).alias("acres"), "areas")


def tract_protection_distance(spark: SparkSession, base_dir: str, codes: Iterable[str] = DEFAULT_PROTECTED_CODES, res: int = 8) -> DataFrame:
    """How far each tract is from the nearest land with a status in ``codes``.

    One row per tract with an outline: ``row_n`` and ``distance`` (metres from the
    tract's centre of gravity, 0 on such land) of the nearest area in any state, the
    tract's population and vulnerability class, to see who lacks access to nature.
    Tracts without a surface, or without any such land, have no distance.
    """
    grid, owner = HexGrid.at(res), ["row_n", "shape"]
    with_shape = lambda df: df.where("geom is not null").withColumn("shape", F.xxhash64("geom"))
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts", "geom"]).where(in_codes("gap_sts", codes))
    areas = with_shape(areas).dropDuplicates(owner)
    place = staging_path(spark, "land-outlines")
    cell_pieces(areas, owner, grid).write.parquet(place)
    tracts = with_shape(read_table(spark, base_dir, "tract_shapes", ["fips", "geom"])).withColumnRenamed("shape", "outline")
    points = centroids(tracts.dropDuplicates(["fips", "outline"]), ["fips", "outline"])
    nearest = nearest_land(points, ["fips", "outline"], polyfill(areas, owner, res=res), spark.read.parquet(place), owner, grid)
    scores = read_table(spark, base_dir, "tract_scores", ["fips", "e_totpop", "rpl_themes"])
    scores = scores.select("fips", "e_totpop", vulnerability_class("rpl_themes").alias("vulnerability"))
    rows = tracts.select("fips", "outline").join(nearest, ["fips", "outline"], "left").join(scores, "fips", "left")
    return rows.select("fips", "row_n", "distance", "e_totpop", "vulnerability")
