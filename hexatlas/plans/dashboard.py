"""Queries behind the protected-area dashboard, over the overlay.

Each function reads the input tables under ``base_dir`` and returns a lazy
DataFrame; nothing is collected.  The state filter is applied to the tract
cells, below every join, so Catalyst pushes it into the Parquet scan.

Summary queries also take ``prepared``: overlay inputs written once bucketed
by cell (:func:`prepare_bucketed_overlay`), which makes their cell joins and
per-cell aggregates shuffle-free.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexatlas.functions.constants import ALL, DEFAULT_PROTECTED_CODES
from hexatlas.functions.labels import in_codes
from hexatlas.operators import overlay as ov
from hexatlas.operators import rollup
from hexatlas.operators import summary as sm
from hexatlas.operators.joins import natural_join
from hexatlas.session import staging_path
from hexatlas.sources import sinks
from hexatlas.sources.tables import read_table


def prepare_bucketed_overlay(
    spark: SparkSession, base_dir: str, prefix: str = "overlay", buckets: int = 64, root: str | None = None
) -> ov.PreparedOverlay:
    """Ingest job: write the overlay's three cell-keyed inputs (scored tract
    cells, richness, area cells with attributes) as tables bucketed by cell,
    named ``{prefix}_base`` / ``_richness`` / ``_bridge``."""
    root = root or staging_path(spark, f"{prefix}_bucketed")
    return ov.write_bucketed(ov.PreparedOverlay.load(spark, base_dir), prefix, root, buckets)


def overlay_build(
    spark: SparkSession, base_dir: str, path: str | None = None, table_name: str = "overlay"
) -> DataFrame:
    """Build the overlay, store it as a reusable table and return it with geometry.

    The stored table (``path``, by default a staged table) holds the
    geometry-free rows partitioned by state and is registered in the catalog
    as ``table_name``; the returned frame reads it back and attaches each
    row's area geometry by ``row_n``.
    """
    path = path or staging_path(spark, "overlay")
    inputs = ov.OverlayInputs.load(spark, base_dir, with_geom=True)
    ov.write_overlay(ov.build_overlay(inputs), path)
    sinks.replace_table(spark, table_name, path, ov.OVERLAY_SCHEMA, ["state"])
    return ov.attach_geometry(ov.read_overlay(spark, path), inputs.areas)


def _source(spark: SparkSession, base_dir: str, prepared: ov.PreparedOverlay | None) -> ov.PreparedOverlay:
    return prepared if prepared is not None else ov.PreparedOverlay.load(spark, base_dir)


def region_overlay_rows(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """Geometry-free overlay rows of one state, repeats kept."""
    return ov.region_rows(spark, base_dir, state)


#: Output columns of :func:`overlay_all_columns`, in order.
ALL_COLUMNS = (
    "state", "fips", "h8", "richness", "row_n", "unit_nm", "county", "location", "e_totpop",
    "rpl_theme1", "rpl_theme2", "rpl_theme3", "rpl_theme4", "rpl_themes", "gap_sts", "mang_type",
)


def overlay_all_columns(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """A state's overlay with population, county and every score theme, to explore.

    Whole tables are joined, each on all columns that it shares with what is there
    already: scores on state and tract, areas on their id.  A column that a table
    gains therefore takes part without a change here.
    """
    cells = ov.select_state(read_table(spark, base_dir, "tract_cells"), state).withColumn("h8", F.lower("h8"))
    scores = read_table(spark, base_dir, "tract_scores").filter(F.col("rpl_themes") > 0)
    richness = read_table(spark, base_dir, "richness_cells").withColumnRenamed("z", "richness")
    rows = natural_join(natural_join(cells, richness, "left"), read_table(spark, base_dir, "area_cells"), "left")
    rows = natural_join(rows, scores)
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts", "mang_type"])
    return natural_join(rows, areas, "left").select(*ALL_COLUMNS)


def _weighted(
    spark: SparkSession, base_dir: str, state: str | None, columns: tuple[str, ...], prepared: ov.PreparedOverlay | None = None
) -> DataFrame:
    """Weighted overlay rows (aggregates without the fan-out), see
    :mod:`hexatlas.operators.rollup`."""
    return rollup.weighted_overlay(_source(spark, base_dir, prepared), state, columns)


def category_summary(
    spark: SparkSession,
    base_dir: str,
    state: str = ALL,
    column: str = "gap_sts",
    prepared: ov.PreparedOverlay | None = None,
) -> DataFrame:
    """Area, mean richness, mean vulnerability and share per protection
    status (``gap_sts``) or manager type (``mang_type``) in a state."""
    return sm.category_summary(_weighted(spark, base_dir, state, (column,), prepared), column)


def category_summary_by_state(
    spark: SparkSession, base_dir: str, column: str = "gap_sts", prepared: ov.PreparedOverlay | None = None
) -> DataFrame:
    """The category summary of every state at once, shares within each state."""
    return sm.category_summary(_weighted(spark, base_dir, ALL, (column,), prepared), column, by=["state"])


def selected_share(
    spark: SparkSession,
    base_dir: str,
    state: str = ALL,
    codes: Iterable[str] = DEFAULT_PROTECTED_CODES,
) -> DataFrame:
    """Headline percent of a state's overlay area with status in ``codes``."""
    return sm.selected_share(category_summary(spark, base_dir, state, "gap_sts"), codes)


def selected_share_by_state(spark: SparkSession, base_dir: str, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """Headline protected percent for every state with overlay rows."""
    return sm.selected_share(category_summary_by_state(spark, base_dir, "gap_sts"), codes, by=["state"])


def gap_area_share(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """Area and share per protection status, taking only status, manager and
    id from the area table."""
    return sm.area_share(_weighted(spark, base_dir, state, ("gap_sts",)), ["gap_sts"])


def manager_gap_matrix(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """Overlay area cross-tabulated by manager type and protection status."""
    weighted = _weighted(spark, base_dir, state, ("mang_type", "gap_sts"))
    return sm.area_share(weighted, ["mang_type", "gap_sts"], area_col="acres", percent_col="percent")


def chart_gap_series(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """Data behind the share pie, acreage bars and richness bars."""
    return sm.chart_series(category_summary(spark, base_dir, state, "gap_sts"))


def feature_id_selection(
    spark: SparkSession,
    base_dir: str,
    state: str = ALL,
    codes: Iterable[str] = DEFAULT_PROTECTED_CODES,
) -> DataFrame:
    """Distinct ids of areas touching a state's overlay with status in ``codes``.

    An area touches the overlay when one of its cells is a kept tract cell of
    the state; richness never removes overlay rows, so it is not joined.
    """
    prepared = ov.PreparedOverlay.load(spark, base_dir)
    cells = prepared.for_state(state).select("h8").distinct()
    bridge = prepared.bridge.filter(in_codes("gap_sts", codes)).select("h8", "row_n")
    return bridge.join(cells, "h8", "left_semi").select("row_n").distinct()


def region_tract_ids(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """Distinct tract ids present in a state's overlay: every kept tract-cell
    row yields at least one overlay row, so these are the scored tracts
    having cells."""
    return ov.PreparedOverlay.load(spark, base_dir).for_state(state).select("fips").distinct()


def vulnerability_protection_share(
    spark: SparkSession,
    base_dir: str,
    state: str = ALL,
    codes: Iterable[str] = DEFAULT_PROTECTED_CODES,
) -> DataFrame:
    """Share of overlay area with status in ``codes`` per vulnerability class."""
    return sm.protection_by_class(_weighted(spark, base_dir, state, ("gap_sts",)), codes)


def cell_lookup(spark: SparkSession, base_dir: str, cell: str, limit: int = 50) -> DataFrame:
    """Up to ``limit`` overlay rows of one cell (lower-case id), to inspect fan-out.

    Tract cell ids are matched after lower-casing, which a Parquet scan
    cannot evaluate.  Every upper/lower-case spelling of ``cell`` sorts
    between its all-upper and its all-lower spelling, so that range is added
    as a pushable filter on the stored ids (it skips row groups by their
    min/max), and the exact match is applied on top.  The richness and area
    sides get the plain equality through the join keys.
    """
    inputs = ov.OverlayInputs.load(spark, base_dir)
    narrowed = replace(inputs, tract_cells=inputs.tract_cells.filter(F.col("h8").between(cell.upper(), cell.lower())))
    rows = ov.build_overlay(narrowed)
    return rows.filter(F.col("h8") == F.lit(cell)).limit(limit)


def fanout_top_cells(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Cells with the most overlay rows."""
    return sm.fanout_top(_weighted(spark, base_dir, ALL, ()), k)


def fanout_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of overlay rows per cell."""
    return sm.fanout_histogram(_weighted(spark, base_dir, ALL, ()))


def overlay_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the tract-cell table, rows of the overlay and distinct overlay cells.

    The two one-row aggregates are stacked and folded with ``max`` per
    column, so no join between them is needed.
    """
    inputs = ov.OverlayInputs.load(spark, base_dir)
    counts = sm.fanout_counts(rollup.weighted_overlay(ov.PreparedOverlay.from_inputs(inputs))).agg(
        F.lit(None).cast("bigint").alias("tract_cell_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("overlay_rows"),
        F.count(F.lit(1)).alias("distinct_cells"),
    )
    tract_rows = inputs.tract_cells.agg(
        F.count(F.lit(1)).alias("tract_cell_rows"),
        F.lit(None).cast("bigint").alias("overlay_rows"),
        F.lit(None).cast("bigint").alias("distinct_cells"),
    )
    return tract_rows.unionByName(counts).agg(
        F.max("tract_cell_rows").alias("tract_cell_rows"),
        F.max("overlay_rows").alias("overlay_rows"),
        F.max("distinct_cells").alias("distinct_cells"),
    )
