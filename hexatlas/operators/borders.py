"""Which shapes border on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hexatlas.functions import wkt
from hexatlas.operators.geometry import ring_rows
from hexatlas.operators.polyfill import ring_edges


def bordering(shapes: DataFrame, key: str, geom_col: str = "geom") -> DataFrame:
    """Pairs of shapes whose outlines have an edge in common: ``key``, neighbour.

    An edge is two successive vertices, in either direction; a common corner is not
    enough.  Every pair appears once each way, however many edges it shares.  Shapes
    meet on their edges, so only true neighbours are ever paired.
    """
    point = lambda text: F.struct(wkt.coordinate_x(text).alias("x"), wkt.coordinate_y(text).alias("y"))
    edges = ring_rows(shapes, [key], geom_col).select(key, F.explode(ring_edges(F.col("coords"))).alias("e"))
    edges = edges.select(key, point(F.col("e.a")).alias("a"), point(F.col("e.b")).alias("b")).where("a <> b")
    edges = edges.select(key, F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    others = edges.select(F.col(key).alias("neighbour"), "low", "high")
    return edges.join(others, ["low", "high"]).where(F.col(key) != F.col("neighbour")).select(key, "neighbour").distinct()
