"""Land-purchase queries: load, reproject, current versions, grid indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexatlas.functions.hexgrid import HexGrid
from hexatlas.functions.labels import cells_to_acres
from hexatlas.operators import geometry as geo
from hexatlas.operators import purchases as lp
from hexatlas.operators.polyfill import polyfill_distinct
from hexatlas.plans.areas import covered_cells
from hexatlas.session import staging_path
from hexatlas.sources import sinks
from hexatlas.sources.tables import read_table, table_path, table_schema
from hexatlas.streaming.ingest import ingest

#: Name of the catalog table written by :func:`land_purchase_load`.
LAND_PURCHASE_TABLE = "land_purchases_lonlat"


def land_purchase_load(
    spark: SparkSession,
    base_dir: str,
    table_name: str = LAND_PURCHASE_TABLE,
    path: str | None = None,
) -> DataFrame:
    """Read the deliveries with their declared schema, convert the geometry to
    longitude/latitude and make the named table hold them.

    The rows are written to a fresh location (``path``) and the catalog entry
    is replaced to point there, so earlier loads stay intact on disk.
    """
    path = path or staging_path(spark, table_name)
    lp.reproject_rows(read_table(spark, base_dir, "land_purchases")).write.mode("errorifexists").parquet(path)
    return sinks.replace_table(spark, table_name, path, table_schema("land_purchases"))


def land_purchase_reproject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longitude and latitude of every vertex of every purchase (one fid once)."""
    rows = lp.distinct_by_fid(read_table(spark, base_dir, "land_purchases", ["fid", "geom"]))
    return lp.lonlat_vertices(geo.vertex_rows(rows, ["fid"]))


def land_purchase_current(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert every delivery into the current-version table and return it:
    one row per transaction, its newest delivery."""
    table = lp.VersionedTable(spark, table_root or staging_path(spark, "land_purchase_current"))
    table.merge(read_table(spark, base_dir, "land_purchases"))
    return table.read()


def polygons_to_cells(spark: SparkSession, base_dir: str, res: int = 8, path: str | None = None) -> DataFrame:
    """Index purchase polygons onto grid cells with attributes and cell
    outlines, write the cell table as Parquet and return it."""
    path = path or staging_path(spark, f"purchase_cells_res{res}")
    cells = lp.polygons_to_cells(read_table(spark, base_dir, "land_purchases"), res)
    cells.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def purchase_cells_current(spark: SparkSession, base_dir: str, res: int = 8, path: str | None = None) -> DataFrame:
    """Grid cells of the current version of each transaction only, written
    as a table and returned."""
    path = path or staging_path(spark, f"purchase_cells_current_res{res}")
    current = lp.current_versions(read_table(spark, base_dir, "land_purchases", ["tpl_id", "fid", "source_date", "geom"]))
    cells = lp.cells_of_purchases(current, ["tpl_id", "fid", "source_date"], res)
    cells.select("tpl_id", "fid", "source_date", "h8").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def purchase_overlap_with_areas(
    spark: SparkSession, base_dir: str, res: int = 8, area_index: DataFrame | None = None
) -> DataFrame:
    """Per purchase: its cells, those already inside a protected area, and the
    share of new land.  ``area_index`` reuses a stored area-to-cell index."""
    purchases = lp.distinct_by_fid(read_table(spark, base_dir, "land_purchases", ["fid", "tpl_id", "geom"]))
    purchase_cells = polyfill_distinct(purchases, ["fid", "tpl_id"], res=res)
    area_cells = covered_cells(spark, base_dir, res=res, area_index=area_index)
    joined = purchase_cells.join(area_cells, ["q", "r"], "left")
    counts = joined.groupBy("fid", "tpl_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("in_area").alias("cells_in_areas"),
    )
    return counts.withColumn("new_share", (F.col("cells") - F.col("cells_in_areas")) / F.col("cells"))


def land_purchase_incremental_ingest(
    spark: SparkSession,
    base_dir: str,
    table_root: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the land-purchase deliveries as a stream, upserting each
    micro-batch into the current-version table; returns that table.

    Re-running with the same ``table_root`` and ``checkpoint`` resumes where
    the previous run stopped.
    """
    root = table_root or staging_path(spark, "land_purchase_stream")
    return ingest(
        spark,
        table_path(base_dir, "land_purchases"),
        f"{root}/table",
        checkpoint or f"{root}/checkpoint",
        max_files_per_trigger,
    )


def purchase_summary_by_state_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current transactions per state and close year: count, reported acres,
    amount, and how many are fee purchases or easements.

    State codes are delivered with stray spaces and lower case, so they are
    trimmed and upper-cased; only the current version of each transaction
    counts, so revised deliveries are not double counted.
    """
    current = lp.current_versions(
        read_table(spark, base_dir, "land_purchases", ["tpl_id", "fid", "source_date", "state", "close_year", "reported_acres", "amount", "purchase_type"])
    )
    return current.groupBy(F.upper(F.trim("state")).alias("state"), "close_year").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("reported_acres").alias("reported_acres"),
        F.sum("amount").alias("amount"),
        F.count(F.when(F.col("purchase_type") == "Fee", F.lit(1))).alias("fee_transactions"),
        F.count(F.when(F.col("purchase_type") == "Easement", F.lit(1))).alias("easement_transactions"),
    )


def purchase_new_land_by_state_year(
    spark: SparkSession, base_dir: str, res: int = 8, area_index: DataFrame | None = None
) -> DataFrame:
    """Land that purchases add to protection, per state and close year.

    Cells are the distinct grid cells of the current purchases of a state and
    year (a cell bought twice counts once); new cells are those not inside
    any protected area.  Both layers are indexed by the same polyfill, and
    the area cells are reduced to distinct cells before the join;
    ``area_index`` reuses a stored area-to-cell index.
    """
    current = lp.current_versions(read_table(spark, base_dir, "land_purchases", ["tpl_id", "fid", "source_date", "state", "close_year", "geom"]))
    current = current.withColumn("state", F.upper(F.trim("state")))
    cells = polyfill_distinct(current, ["tpl_id", "state", "close_year"], res=res).select("state", "close_year", "q", "r").distinct()
    flagged = cells.join(covered_cells(spark, base_dir, res=res, area_index=area_index), ["q", "r"], "left")
    hectares = HexGrid.cell_hectares(res)
    counts = flagged.groupBy("state", "close_year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("in_area").isNull(), F.lit(1))).alias("new_cells"),
    )
    return counts.select(
        "state",
        "close_year",
        "cells",
        "new_cells",
        cells_to_acres(F.col("new_cells"), hectares).alias("new_acres"),
        (F.col("new_cells") / F.col("cells")).alias("new_share"),
    )
