"""The overlay: one wide relation keyed by resolution-8 cell.

A spatial question ("which protected areas cover the cells of this tract?")
becomes a chain of equi-joins once every layer is indexed to the same hex
cells.  The overlay joins

* tract cells (state, fips, h8; h8 lower-cased at load),
* richness per cell (left join on h8),
* protected-area cells (left join on h8; many-to-many, a cell can lie in
  several areas),
* tract scores kept only above 0 (inner join on fips), and
* protected-area attributes (left join on row_n).

Row law: each kept tract-cell row yields max(1, richness matches) x
max(1, area-cell matches) rows.

Plan shape, chosen for scale:

* The inner score join runs *before* the fan-out, so unscored tracts never
  get multiplied.  Scores are one row per tract; adaptive execution turns the
  join into a broadcast when the filtered score table is measured small.
* Area attributes are joined onto the area-cell bridge before the bridge
  meets the tract cells.  ``row_n`` comes only from the bridge, so the result
  is the same, and the bridge has no NULL ``row_n`` to pile into one task.
  One very large area can hold a big share of the bridge; adaptive skew-join
  splitting divides that partition.
* Both cell joins use the key ``h8``.  A cell with very many richness or
  area-cell rows would put all its output in one task, as adaptive execution
  does not split the right side of a left join.  Such cells therefore take an
  inner join, which it splits on either side; all others take one left join.
* Geometry is by far the widest column, and a large area repeats it for each of
  its cells.  Adaptive execution sees only the narrow rows that are shuffled, so
  large areas are cut into pieces of so many cells before geometry is joined.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexatlas.functions.constants import ALL
from hexatlas.operators.skew import balanced_left_join
from hexatlas.sources.sinks import rename_table
from hexatlas.sources.tables import read_table

#: Output columns of the overlay, in order (``geom`` only when requested).
OVERLAY_COLUMNS = (
    "state",
    "fips",
    "h8",
    "richness",
    "row_n",
    "unit_nm",
    "rpl_themes",
    "gap_sts",
    "mang_type",
    "gis_acres",
)

#: Overlay rows of one area that get their geometry together.
CELLS_PER_PIECE = 1000

#: Schema of geometry-free overlay rows.
OVERLAY_SCHEMA = (
    "state string, fips string, h8 string, richness double, row_n bigint, unit_nm string, "
    "rpl_themes double, gap_sts string, mang_type string, gis_acres double"
)

#: Attribute columns taken from the protected-area table by default.
AREA_ATTRIBUTES = ("gap_sts", "mang_type", "gis_acres")


@dataclass(frozen=True)
class OverlayInputs:
    """The five input relations of the overlay, already narrowed to the
    columns the overlay uses."""

    tract_cells: DataFrame
    richness: DataFrame
    area_cells: DataFrame
    scores: DataFrame
    areas: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, with_geom: bool = False) -> "OverlayInputs":
        """Read each input table with only the columns the overlay needs."""
        area_cols = ["row_n", *AREA_ATTRIBUTES] + (["geom"] if with_geom else [])
        return cls(
            tract_cells=read_table(spark, base_dir, "tract_cells", ["state", "fips", "h8"]),
            richness=read_table(spark, base_dir, "richness_cells", ["h8", "z"]),
            area_cells=read_table(spark, base_dir, "area_cells", ["h8", "row_n", "unit_nm"]),
            scores=read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]),
            areas=read_table(spark, base_dir, "protected_areas", area_cols),
        )


def normalised_tract_cells(tract_cells: DataFrame) -> DataFrame:
    """Tract cells with ``h8`` lower-cased (other tables store lower case)."""
    return tract_cells.select("state", "fips", F.lower("h8").alias("h8"))


def kept_scores(scores: DataFrame) -> DataFrame:
    """Tract scores above 0: drops the -999 sentinel, exact zeros and NULL."""
    return scores.select("fips", "rpl_themes").filter(F.col("rpl_themes") > 0)


def select_state(df: DataFrame, state: str | None, column: str = "state") -> DataFrame:
    """Exact, case-sensitive state filter; ``"All"`` (or None) keeps every row."""
    if state is None or state == ALL:
        return df
    return df.filter(F.col(column) == F.lit(state))


@dataclass(frozen=True)
class PreparedOverlay:
    """The overlay's three cell-keyed relations, ready to be joined on ``h8``.

    * ``base``: kept tract-cell rows (repeats kept) with ``h8`` lower-cased
      and their score: state, fips, h8, rpl_themes;
    * ``richness``: h8, z;
    * ``bridge``: area-cell rows with their area's attributes (NULL for an
      unknown area): h8, row_n, unit_nm, gap_sts, mang_type, gis_acres;
    * ``bridge_cells``: the ``h8`` of every bridge row, where that is cheaper to
      read than the bridge.

    Built lazily from the raw tables (:meth:`from_inputs`), or read from
    tables written bucketed by ``h8`` (:func:`write_bucketed`,
    :meth:`from_tables`), in which case every join and per-cell aggregate on
    ``h8`` runs without a shuffle.
    """

    base: DataFrame
    richness: DataFrame
    bridge: DataFrame
    bridge_cells: DataFrame | None = None

    @classmethod
    def from_inputs(cls, inputs: OverlayInputs) -> "PreparedOverlay":
        base = normalised_tract_cells(inputs.tract_cells).join(kept_scores(inputs.scores), "fips", "inner")
        areas = inputs.areas.select("row_n", *AREA_ATTRIBUTES)
        bridge = inputs.area_cells.select("h8", "row_n", "unit_nm").join(areas, "row_n", "left")
        return cls(
            base=base.select("state", "fips", "h8", "rpl_themes"),
            richness=inputs.richness.select("h8", "z"),
            bridge=bridge.select("h8", "row_n", "unit_nm", *AREA_ATTRIBUTES),
            bridge_cells=inputs.area_cells.select("h8"),
        )

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "PreparedOverlay":
        return cls.from_inputs(OverlayInputs.load(spark, base_dir))

    @classmethod
    def from_tables(cls, spark: SparkSession, prefix: str) -> "PreparedOverlay":
        """Read the tables written by :func:`write_bucketed` under ``prefix``."""
        return cls(
            base=spark.table(f"{prefix}_base"),
            richness=spark.table(f"{prefix}_richness"),
            bridge=spark.table(f"{prefix}_bridge"),
        )

    def for_state(self, state: str | None) -> DataFrame:
        """Kept tract-cell rows of one state (``"All"`` = every state)."""
        return select_state(self.base, state)


def write_bucketed(prepared: PreparedOverlay, prefix: str, root: str, buckets: int) -> PreparedOverlay:
    """Write the three relations as catalog tables bucketed and sorted by
    ``h8`` (``{prefix}_base``, ``{prefix}_richness``, ``{prefix}_bridge``,
    stored under ``root``), and return them read back.

    With the same bucket count on all three, the overlay's cell joins and
    per-cell aggregates read co-partitioned data and need no exchange.  Size
    ``buckets`` so that one bucket of the largest table is a few hundred MB.
    All three are written before any name is (re)pointed at its new folder, so a
    failure leaves the earlier tables in force; earlier files stay.
    """
    spark = prepared.base.sparkSession
    run = uuid.uuid4().hex[:12]
    parts = {"base": prepared.base, "richness": prepared.richness, "bridge": prepared.bridge}
    for part, df in parts.items():
        written = df.write.mode("errorifexists").bucketBy(buckets, "h8").sortBy("h8").option("path", f"{root}/{part}")
        written.saveAsTable(f"{prefix}_{part}_{run}")
    for part in parts:
        rename_table(spark, f"{prefix}_{part}_{run}", f"{prefix}_{part}")
    return PreparedOverlay.from_tables(spark, prefix)


def build_overlay(
    source: OverlayInputs | PreparedOverlay,
    state: str | None = None,
    area_attributes: tuple[str, ...] = AREA_ATTRIBUTES,
) -> DataFrame:
    """Join the inputs into the overlay (see module docstring).

    ``state`` restricts the tract cells first; the filter reaches the Parquet
    scan of ``tract_cells``.  ``area_attributes`` narrows what is taken from
    the area table (the row count does not depend on it).  A cell with any
    number of rows is spread over tasks (:mod:`hexatlas.operators.skew`).
    """
    prepared = source if isinstance(source, PreparedOverlay) else PreparedOverlay.from_inputs(source)
    base = prepared.for_state(state)
    richness = prepared.richness.select("h8", F.col("z").alias("richness"))
    bridge = prepared.bridge.select("h8", "row_n", "unit_nm", *area_attributes)

    joined = balanced_left_join(balanced_left_join(base, richness, "h8"), bridge, "h8", counted=prepared.bridge_cells)
    kept = set(OVERLAY_COLUMNS[:7]) | set(area_attributes)
    return joined.select(*[c for c in OVERLAY_COLUMNS if c in kept])


def overlay(
    spark: SparkSession,
    base_dir: str,
    state: str | None = None,
    area_attributes: tuple[str, ...] = AREA_ATTRIBUTES,
) -> DataFrame:
    """Read the inputs under ``base_dir`` and return the (lazy) overlay."""
    return build_overlay(OverlayInputs.load(spark, base_dir), state=state, area_attributes=area_attributes)


def region_rows(spark: SparkSession, base_dir: str, state: str | None = ALL) -> DataFrame:
    """Geometry-free overlay rows of one state ("All" = every state)."""
    return overlay(spark, base_dir, state=state)


def write_overlay(overlay_rows: DataFrame, path: str) -> str:
    """Write geometry-free overlay rows as a reusable Parquet table.

    The table is partitioned by state, so any state-filtered reader prunes to
    one folder.  A ``rebalance`` on state keeps the file count per state low,
    while adaptive execution splits a state holding a large share of all rows
    over several writers.  Geometry is not stored: it is one large text per
    area and would be copied onto every cell of that area;
    :func:`attach_geometry` joins it back when a caller needs it.
    """
    overlay_rows.hint("rebalance", "state").write.mode("errorifexists").partitionBy("state").parquet(path)
    return path


def read_overlay(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Read a table written by :func:`write_overlay` back in overlay order
    (with the declared schema, so partition values are never re-typed)."""
    df = spark.read.schema(OVERLAY_SCHEMA).parquet(path)
    df = select_state(df, state)
    return df.select(*OVERLAY_COLUMNS)


def attach_geometry(overlay_rows: DataFrame, areas: DataFrame, cells_per_piece: int = CELLS_PER_PIECE) -> DataFrame:
    """Add each row's area geometry (``geom``) by ``row_n``.

    Rows of an area with more than ``cells_per_piece`` of them are dealt by cell
    into pieces of about that size, each joined with a copy of the geometry, so
    that no task has to repeat a long geometry for all cells of a large area.
    ``overlay_rows`` is read twice and should be a stored table.

    Rows without an area (NULL ``row_n``, often a large share: every cell
    outside all areas) skip the join instead of all hashing to one task.
    """
    inside = overlay_rows.filter(F.col("row_n").isNotNull())
    sizes = inside.groupBy("row_n").agg(F.ceil(F.count(F.lit(1)) / cells_per_piece).alias("pieces"))
    large = F.broadcast(sizes.filter(F.col("pieces") > 1))
    pieces = F.coalesce("pieces", F.lit(1))
    dealt = inside.join(large, "row_n", "left").withColumn("piece", F.pmod(F.xxhash64("fips", "h8"), pieces))
    copies = areas.select("row_n", "geom").join(large, "row_n", "left")
    geoms = copies.select("row_n", "geom", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"))
    with_area = dealt.join(geoms, ["row_n", "piece"], "left")
    without = overlay_rows.filter(F.col("row_n").isNull()).withColumn("geom", F.lit(None).cast("string"))
    return with_area.select(*OVERLAY_COLUMNS, "geom").unionByName(without.select(*OVERLAY_COLUMNS, "geom"))
