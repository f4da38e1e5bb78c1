"""Land-purchase deliveries: current versions, a versioned current table,
reprojection to longitude/latitude and grid indexing.

A transaction (``tpl_id``) can be delivered several times: exact repeats
(same ``fid``) and revisions (later ``source_date``, new ``fid``).  Its
current version is the row with the greatest ``source_date``, ties broken
by the greatest ``fid`` (rows sharing a fid are identical).  The rule is a
maximum, so it is order-free, idempotent and associative: merging batches
in any grouping, or merging a batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexatlas.functions import albers, wkt
from hexatlas.functions.hexgrid import HexGrid, outline_wkt
from hexatlas.operators.polyfill import polyfill
from hexatlas.sources import versions

#: Version order of a delivery: newest ``source_date`` first, then ``fid``.
VERSION_ORDER = ("source_date", "fid")


def current_versions(rows: DataFrame, key: str = "tpl_id") -> DataFrame:
    """One row per ``key``: the delivery with the greatest (source_date, fid).

    Implemented as ``max(struct(source_date, fid, ...))`` per key: an
    aggregate with a map-side partial step, so a transaction delivered very
    many times is reduced inside each task before the shuffle, instead of a
    window that would sort every delivery of a hot key in one task.
    """
    columns = rows.columns
    rest = [c for c in columns if c not in (key, *VERSION_ORDER)]
    latest = rows.groupBy(key).agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("v"))
    return latest.select(*[F.col(key) if c == key else F.col(f"v.{c}").alias(c) for c in columns])


def distinct_by_fid(rows: DataFrame) -> DataFrame:
    """One row per ``fid`` (rows sharing a fid are copies)."""
    return rows.dropDuplicates(["fid"])


def lonlat_polygons(geom: str = "geom") -> "F.Column":
    """WKT in the equal-area plane -> parts, rings and vertices in longitude/latitude degrees."""
    return F.transform(wkt.parse_polygons(geom), lambda part: F.transform(part, lambda ring: albers.inverse_points(ring)))


def reproject_geometry(geom: str = "geom", decimals: int = 9, lonlat: "F.Column | str | None" = None) -> "F.Column":
    """WKT in the equal-area plane -> the same WKT in longitude/latitude degrees.

    Parts, rings and vertex order are kept; Z values are dropped.  ``lonlat`` is
    the column that holds :func:`lonlat_polygons`, if there is one.
    """
    lonlat = lonlat_polygons(geom) if lonlat is None else lonlat
    return wkt.format_polygons(lonlat, wkt.geometry_type(geom) == "MULTIPOLYGON", decimals)


def reproject_rows(rows: DataFrame, geom: str = "geom") -> DataFrame:
    """Every row with ``geom`` converted to longitude/latitude WKT."""
    # the text is made from several looks at the vertices: as a column, they are computed once
    lonlat = rows.withColumn("_lonlat", lonlat_polygons(geom))
    return lonlat.withColumn(geom, reproject_geometry(geom, lonlat="_lonlat")).drop("_lonlat")


def lonlat_vertices(vertex_rows: DataFrame) -> DataFrame:
    """Replace ``x, y`` (metres) of vertex rows by ``lon, lat`` (degrees)."""
    keep = [c for c in vertex_rows.columns if c not in ("x", "y")]
    x, y = F.col("x"), F.col("y")
    return vertex_rows.select(*keep, albers.inverse_lon(x, y).alias("lon"), albers.inverse_lat(x, y).alias("lat"))


def cells_of_purchases(rows: DataFrame, keys: Iterable[str], res: int = 8) -> DataFrame:
    """Grid cells of every part of every purchase: ``keys``, part, q, r and
    the text id ``h8``."""
    keys = list(keys)
    cells = polyfill(rows.select(*keys, "geom"), keys, res=res)
    grid = HexGrid.at(res)
    return cells.withColumn("h8", grid.cell_id(F.col("q"), F.col("r")))


def polygons_to_cells(rows: DataFrame, res: int = 8) -> DataFrame:
    """Index purchase polygons onto grid cells, keeping attributes and the
    outline of each cell.

    Polygons are filled once per distinct ``fid`` (copies share the same
    geometry) and the cells are joined back to every input row, so repeated
    deliveries are kept without filling their polygon again.
    """
    grid = HexGrid.at(res)
    cells = cells_of_purchases(distinct_by_fid(rows.select("fid", "geom")), ["fid"], res)
    cells = cells.select("fid", "h8", outline_wkt(grid, F.col("q"), F.col("r")).alias("cell_geom"))
    attrs = [c for c in rows.columns if c != "geom"]
    joined = rows.select(*attrs).join(cells, "fid", "inner")
    return joined.select(*attrs, "h8", F.col("cell_geom").alias("geom"))


class VersionedTable:
    """The current rows of a table that is fed in batches.

    A merge writes the batch's own current rows as one more version, so its cost
    follows the batch, not the table.  Reading takes the newest row of each key
    over all versions.  After ``compact_after`` merges the current table is
    written whole, and reading starts there.  One process writes at a time.
    """

    WHOLE = "-whole"

    def __init__(self, spark: SparkSession, root: str, key: str = "tpl_id", compact_after: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.compact_after = compact_after

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [number for number, _ in versions.committed(self.spark, self.root)]

    def _in_force(self) -> list[str]:
        """The last whole version and all after it."""
        paths = [path for _, path in versions.committed(self.spark, self.root)]
        whole = [k for k, path in enumerate(paths) if path.endswith(self.WHOLE)]
        return paths[whole[-1] :] if whole else paths

    def read(self) -> DataFrame | None:
        paths = self._in_force()
        return current_versions(self.spark.read.parquet(*paths), self.key) if paths else None

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch`` by key and commit it as a new version."""
        current_versions(batch, self.key).write.parquet(versions.next_version(self.spark, self.root))
        if len(self._in_force()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the current table as one version."""
        self.read().write.parquet(versions.next_version(self.spark, self.root, self.WHOLE))
