"""Polyfill: polygon parts -> the hex cells whose centre lies inside.

A scanline job, expressed with explode / groupBy only:

1. every ring is cut into edges; horizontal edges never cross a row line and
   are dropped;
2. each edge is exploded over the grid rows r whose line y = H r it spans;
3. an edge crosses row r when exactly one end lies at or below the line
   (half-open rule, so a vertex on the line is counted once); the crossing's
   x is interpolated;
4. crossings are grouped by (part, row) and sorted; consecutive pairs bound
   the inside spans (even-odd rule over all rings of the part, so holes need
   no special case);
5. each span is exploded into the cells whose centre x lies in [xa, xb).

Work is proportional to edge-rows plus output cells, never to the area of a
bounding box.  After step 2 rows are keyed by (part, row), so one very large
polygon is spread over as many groups as it has grid rows; one group holds
only the crossings of one row of one part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexatlas.functions.hexgrid import HexGrid
from hexatlas.functions import wkt
from hexatlas.operators.geometry import ring_rows


def ring_edges(coords: Column) -> Column:
    """Edges of one ring given as coordinate texts: ``array<struct<a, b>>``.

    Consecutive coordinates pair up (``arrays_zip`` of two shifted slices);
    a ring whose last coordinate differs from its first is closed with one
    more edge.
    """
    n = F.size(coords)
    closed = F.when((n >= 2) & (coords[0] != F.element_at(coords, -1)), F.concat(coords, F.array(coords[0]))).otherwise(coords)
    m = F.size(closed)
    return F.when(
        m >= 2,
        F.arrays_zip(F.slice(closed, 1, m - 1).alias("a"), F.slice(closed, 2, m - 1).alias("b")),
    )


#: A map of vertex coordinates onto the grid plane: (x, y) -> (x', y').
Projection = Callable[[Column, Column], tuple[Column, Column]]


def _endpoints(edges: DataFrame, keys: list[str], project: Projection | None) -> DataFrame:
    x1, y1 = wkt.coordinate_x(F.col("e.a")), wkt.coordinate_y(F.col("e.a"))
    x2, y2 = wkt.coordinate_x(F.col("e.b")), wkt.coordinate_y(F.col("e.b"))
    if project is not None:
        (x1, y1), (x2, y2) = project(x1, y1), project(x2, y2)
    return edges.select(*keys, x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


def edge_rows(rings: DataFrame, keys: list[str], project: Projection | None = None) -> DataFrame:
    """One row per edge of rings: ``keys`` and its ends ``x1, y1, x2, y2``."""
    return _endpoints(rings.select(*keys, F.explode(ring_edges(F.col("coords"))).alias("e")), keys, project)


def polyfill_rings(rings: DataFrame, keys: Iterable[str], grid: HexGrid, project: Projection | None = None) -> DataFrame:
    """Cells inside each part: ``keys``, ``q``, ``r``.

    ``rings`` has one row per ring with ``keys`` (which must identify the
    part) and ``coords`` (coordinate texts).  All rings of a part together
    decide inside/outside by the even-odd rule.  Within one part every cell
    appears once.  ``project`` maps vertices onto the grid plane first (for
    geometries given in longitude/latitude); edges are straight lines between
    the mapped vertices.  Edges at a coordinate that is
    not a number are left out, see :func:`hexatlas.operators.geometry.unreadable_vertices`.
    """
    keys = list(keys)
    H, W = grid.height, grid.width

    edges = edge_rows(rings, keys, project).filter(F.col("y1") != F.col("y2"))

    lo = F.ceil(F.least("y1", "y2") / F.lit(H))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(H))
    rows = edges.filter(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("r"))
    line = F.col("r") * F.lit(H)
    crossing = (F.col("y1") <= line) != (F.col("y2") <= line)
    xc = F.col("x1") + (line - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    crossings = rows.filter(crossing).select(*keys, "r", xc.alias("xc"))

    runs = crossings.groupBy(*keys, "r").agg(F.array_sort(F.collect_list("xc")).alias("xs"))
    # even positions open a span, the next crossing closes it
    opening, closing = F.filter("xs", lambda x, i: i % 2 == 0), F.filter("xs", lambda x, i: i % 2 == 1)
    pairs = runs.select(*keys, "r", F.explode(F.arrays_zip(opening.alias("xa"), closing.alias("xb"))).alias("span"))
    spans = pairs.select(*keys, "r", "span.xa", "span.xb").filter(F.col("xb").isNotNull())

    half_r = F.col("r") / F.lit(2.0)
    qa = F.ceil(F.col("xa") / F.lit(W) - half_r)
    qb = F.ceil(F.col("xb") / F.lit(W) - half_r) - 1
    return spans.filter(qa <= qb).select(
        *keys,
        F.explode(F.sequence(qa, qb)).alias("q"),
        F.col("r").cast("bigint").alias("r"),
    )


def polyfill(
    df: DataFrame, keys: Iterable[str], geom_col: str = "geom", res: int = 8, project: Projection | None = None
) -> DataFrame:
    """Cells of every part of every geometry: ``keys``, ``part_index``, ``q``, ``r``.

    ``keys`` must identify a row of ``df``.  A cell inside two parts of the
    same geometry appears once per part.
    """
    keys = list(keys)
    rings = ring_rows(df, keys, geom_col)
    return polyfill_rings(rings, [*keys, "part_index"], HexGrid.at(res), project)


def polyfill_distinct(
    df: DataFrame, keys: Iterable[str], geom_col: str = "geom", res: int = 8, project: Projection | None = None
) -> DataFrame:
    """Distinct cells of each geometry (union over its parts): ``keys``, ``q``, ``r``."""
    keys = list(keys)
    return polyfill(df, keys, geom_col, res, project).select(*keys, "q", "r").distinct()
