"""Geometry jobs over WKT polygon columns: part, ring and vertex rows, bounds.

The text is split with built-in string functions and turned into rows with
``posexplode``: part rows, then ring rows, then vertex rows.  Every step is
a generator over a ``split`` result, so whole-stage code generation covers
it and no geometry is ever held as a nested object per row.  Bounds are a
partial/final aggregate over vertex rows.

Geometry tables are small in rows but heavy in text (one area can have
thousands of vertices), so rows are dealt out evenly before any text is
parsed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexatlas.functions import wkt


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before their text is parsed."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def explode_part_texts(df: DataFrame, keys: Iterable[str], geom_col: str = "geom") -> DataFrame:
    """One row per polygon part: ``keys``, ``part_index`` (0-based, text
    order) and ``part_text``.  NULL and EMPTY geometries give no rows."""
    keys = list(keys)
    rows = spread(df.select(*keys, geom_col))
    parts = rows.select(*keys, F.posexplode(wkt.part_texts(geom_col)).alias("part_index", "part_text"))
    return parts.withColumn("part_index", F.col("part_index").cast("int"))


def ring_rows(df: DataFrame, keys: Iterable[str], geom_col: str = "geom") -> DataFrame:
    """One row per ring: ``keys``, ``part_index``, ``ring_index`` and
    ``coords`` (the ring's coordinate texts, closing repeat included)."""
    keys = list(keys)
    parts = explode_part_texts(df, keys, geom_col)
    rings = parts.select(
        *keys, "part_index", F.posexplode(F.split("part_text", wkt.RING_SEPARATOR)).alias("ring_index", "ring_text")
    )
    return rings.select(
        *keys, "part_index", F.col("ring_index").cast("int").alias("ring_index"), F.split("ring_text", ",").alias("coords")
    )


def vertex_rows(df: DataFrame, keys: Iterable[str], geom_col: str = "geom") -> DataFrame:
    """One row per vertex: ``keys``, part, ring and vertex index, x, y.

    The closing repeat of each ring is a vertex of its own; Z is dropped.
    """
    keys = list(keys)
    rings = ring_rows(df, keys, geom_col)
    verts = rings.select(*keys, "part_index", "ring_index", F.posexplode("coords").alias("vertex_index", "c"))
    return verts.select(
        *keys,
        "part_index",
        "ring_index",
        F.col("vertex_index").cast("int").alias("vertex_index"),
        wkt.coordinate_x(F.col("c")).alias("x"),
        wkt.coordinate_y(F.col("c")).alias("y"),
    )


def unreadable_vertices(df: DataFrame, keys: Iterable[str], geom_col: str = "geom") -> DataFrame:
    """Geometries with coordinates that are not numbers: ``keys``, how many there
    are and the first of them as text.

    Such a geometry does not stop a job, but loses cells when it is filled, so
    this is the list to mend before trusting its area.
    """
    keys = list(keys)
    coords = ring_rows(df, keys, geom_col).select(*keys, F.explode("coords").alias("c"))
    bad = coords.filter(wkt.coordinate_x(F.col("c")).isNull() | wkt.coordinate_y(F.col("c")).isNull())
    return bad.groupBy(*keys).agg(F.count(F.lit(1)).alias("vertices"), F.min("c").alias("example"))


def part_summary(df: DataFrame, keys: Iterable[str], geom_col: str = "geom") -> DataFrame:
    """One row per part with its ring count (1 + holes) and vertex count.

    In the normalised part text, rings are joined by ``"),("`` and
    coordinates by commas, so the comma-separated pieces of the whole part
    are exactly its coordinates over all rings.
    """
    keys = list(keys)
    parts = explode_part_texts(df, keys, geom_col)
    return parts.select(
        *keys,
        "part_index",
        F.size(F.split("part_text", wkt.RING_SEPARATOR)).cast("int").alias("rings"),
        F.size(F.split("part_text", ",")).cast("int").alias("vertices"),
    )


def bounds(df: DataFrame, geom_col: str = "geom", by: Iterable[str] = ()) -> DataFrame:
    """Bounding box of all vertices of ``geom_col``, overall or per ``by`` group.

    Without ``by`` the result is always one row (all NULL when there is no
    vertex).  With ``by`` only groups having a vertex appear.
    """
    by = list(by)
    verts = vertex_rows(df.select(*by, geom_col), by, geom_col)
    return verts.groupBy(*by).agg(
        F.min("x").alias("xmin"),
        F.min("y").alias("ymin"),
        F.max("x").alias("xmax"),
        F.max("y").alias("ymax"),
    )


def force_2d(df: DataFrame, key: str, geom_col: str = "geom") -> DataFrame:
    """``key`` and the geometry text with Z values removed (``geom_2d``)."""
    return df.select(key, wkt.force_2d(geom_col).alias("geom_2d"))
