"""Nearest land of points, however far away.

Land is indexed by the grid cells that its outlines pass.  The search for a point
starts with the largest blocks of cells and goes down to single cells.  Each block
names one cell with land, which bounds the distance; blocks that start farther away
are left out.  So a point keeps a few blocks, and no distance has to be guessed
beforehand.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexatlas.functions import wkt
from hexatlas.functions.hexgrid import HexGrid
from hexatlas.operators.geometry import ring_rows
from hexatlas.operators.polyfill import edge_rows

#: Width of the blocks searched one after another: 2 ** level cells.  Four of the first hold any map.
LEVELS = (20, 12, 9, 6, 4, 2, 0)
#: From this level on, the blocks of the whole Earth fit in any task.
WIDE = 6
#: Distances (m) that differ by less count as equal.
EQUAL = 0.0005


def centroids(shapes: DataFrame, keys: list[str], geom_col: str = "geom") -> DataFrame:
    """Centre of gravity of each shape's surface: ``keys``, ``x``, ``y``.

    Holes are taken off; parts must not overlap.  Shapes without a surface have no row.
    """
    rings = ring_rows(shapes, keys, geom_col)
    corner = F.col("coords")[0]
    rings = rings.select("*", wkt.coordinate_x(corner).alias("ox"), wkt.coordinate_y(corner).alias("oy"))
    edges = edge_rows(rings, [*keys, "part_index", "ring_index", "ox", "oy"])
    turn = (F.col("x1") - F.col("ox")) * (F.col("y2") - F.col("oy")) - (F.col("x2") - F.col("ox")) * (F.col("y1") - F.col("oy"))
    moments = [F.sum((F.col(f"{c}1") + F.col(f"{c}2") - 2 * F.col(f"o{c}")) * turn).alias(f"m{c}") for c in "xy"]
    sums = edges.groupBy(*keys, "part_index", "ring_index").agg(F.sum(turn).alias("turn"), *moments, F.min("ox").alias("ox"), F.min("oy").alias("oy"))
    area = F.abs("turn") * F.when(F.col("ring_index") == 0, 1).otherwise(-1)
    centre = [F.sum(area * (F.col(f"o{c}") + F.col(f"m{c}") / (3 * F.col("turn")))).alias(c) for c in "xy"]
    total = sums.where("turn <> 0").groupBy(*keys).agg(F.sum(area).alias("area"), *centre).where("area > 0")
    return total.select(*keys, (F.col("x") / F.col("area")).alias("x"), (F.col("y") / F.col("area")).alias("y"))


def _own_cell(points: DataFrame, grid: HexGrid) -> DataFrame:
    """Add the cell ``q, r`` that holds each point: of three rounded axes, which must
    add up to 0, the one rounded most follows from the others."""
    r = F.col("y") / grid.height
    axes = points.select("*", (F.col("x") / grid.width - r / 2).alias("a"), r.alias("b")).withColumn("c", -F.col("a") - F.col("b"))
    a, b, c = (F.round(n) for n in "abc")
    off = [F.abs(near - F.col(n)) for near, n in ((a, "a"), (b, "b"), (c, "c"))]
    worst_a = (off[0] > off[1]) & (off[0] > off[2])
    q = F.when(worst_a, -b - c).otherwise(a).cast("long")
    r = F.when(~worst_a & (off[1] > off[2]), -a - c).otherwise(b).cast("long")
    return axes.select("*", q.alias("q"), r.alias("r")).drop("a", "b", "c")


def _from_centre(grid: HexGrid) -> tuple[Column, Column]:
    return F.col("x") - grid.centre_x(F.col("q"), F.col("r")), F.col("y") - grid.centre_y(F.col("r"))


def _land_below(points: DataFrame, keys: list[str], filled: DataFrame, pieces: DataFrame, owner: list[str], grid: HexGrid) -> DataFrame:
    """Points that lie on land, with its owner.  The way from the cell's centre, up or
    down and then sideways, changes between land and water at every outline."""
    located = _own_cell(points, grid)
    px, py = _from_centre(grid)
    near = located.select(*keys, "q", "r", px.alias("px"), py.alias("py")).join(pieces, ["q", "r"])
    up = F.expr("y1 - x1 * (y2 - y1) / nullif(x2 - x1, 0D)")
    side = F.expr("x1 + (py - y1) * (x2 - x1) / nullif(y2 - y1, 0D)")
    between = lambda place, end: F.when(place > 0, end > place).otherwise(end < place)
    changes = ((F.expr("(x1 <= 0) <> (x2 <= 0)") & between(up, F.col("py"))).cast("int") + (F.expr("(y1 <= py) <> (y2 <= py)") & between(side, F.col("px"))).cast("int"))
    part = [*keys, *owner, "part_index"]
    held = located.select(*keys, "q", "r").join(filled, ["q", "r"]).select(*part, F.lit(1).alias("changes"))
    changed = held.unionByName(near.select(*part, changes.alias("changes"))).groupBy(*part).agg(F.sum("changes").alias("changes"))
    return changed.where("changes % 2 = 1").select(*keys, owner[0], F.lit(0.0).alias("distance"))


def nearest_land(points: DataFrame, keys: list[str], filled: DataFrame, pieces: DataFrame, owner: list[str], grid: HexGrid) -> DataFrame:
    """Nearest land of each point: ``keys``, ``owner[0]`` and ``distance`` in metres.

    ``points``: ``keys``, ``x``, ``y``.  ``filled`` and ``pieces`` index the land, from
    :func:`~hexatlas.operators.polyfill.polyfill` and :func:`~hexatlas.operators.cover.cell_pieces`
    with the columns ``owner`` as keys.  On land the distance is 0; of equally near
    owners the least is named.  Without any land there are no rows.
    """
    # few bytes a point, but much work: dealt out by number, tasks aren't merged by size
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = points.select(*keys, "x", "y").repartition(tasks, *keys)
    cells = pieces.select("q", "r").distinct()
    roots = F.array(*(F.struct(F.lit(q).cast("long").alias("q"), F.lit(r).cast("long").alias("r")) for q in (-1, 0) for r in (-1, 0)))
    near = points.select("*", F.explode(roots).alias("block"), F.lit(math.inf).alias("within")).select(*keys, "x", "y", "within", "block.*")
    for upper, lower in zip(LEVELS, LEVELS[1:]):
        at = lambda level: [F.shiftright(c, level) for c in "qr"]
        inner = cells.select(*(c.alias(n) for c, n in zip([*at(upper), *at(lower)], ["q", "r", "inner_q", "inner_r"])), F.struct("q", "r").alias("cell"))
        inner = inner.groupBy("q", "r", "inner_q", "inner_r").agg(F.min("cell").alias("cell"))  # one cell with land
        # of wide blocks any map has few, which would leave all points to as few tasks
        inner = F.broadcast(inner) if lower >= WIDE else inner
        half = (2**lower - 1) / 2
        radius = math.sqrt(3) * grid.width * half + grid.side
        middle = F.col("inner_q") * 2**lower + half, F.col("inner_r") * 2**lower + half
        away = lambda q, r: F.hypot(F.col("x") - grid.centre_x(q, r), F.col("y") - grid.centre_y(r))
        starts = away(*middle) - radius - EQUAL
        known = away(F.col("cell.q"), F.col("cell.r")) + grid.side
        # blocks that start beyond known land are left out: first by what the wider ones told, before rows are moved
        near = near.join(inner, ["q", "r"]).where(starts <= F.col("within"))
        near = near.withColumn("within", F.min(known).over(Window.partitionBy(*keys))).where(starts <= F.col("within"))
        near = near.select(*keys, "x", "y", "within", F.col("inner_q").alias("q"), F.col("inner_r").alias("r"))

    px, py = _from_centre(grid)
    ends = near.select(*keys, "q", "r", px.alias("px"), py.alias("py")).join(pieces, ["q", "r"])
    along = F.expr("((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / nullif((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1), 0D)")
    ends = ends.withColumn("t", F.least(F.lit(1.0), F.greatest(F.lit(0.0), along)))
    edge = ends.select(*keys, owner[0], F.expr("hypot(px - x1 - t * (x2 - x1), py - y1 - t * (y2 - y1))").alias("distance"))
    found = reduce(DataFrame.unionByName, [edge, _land_below(points, keys, filled, pieces, owner, grid)])
    found = found.groupBy(*keys, owner[0]).agg(F.min("distance").alias("distance"))
    found = found.withColumn("least", F.min("distance").over(Window.partitionBy(*keys))).where(F.col("distance") <= F.col("least") + EQUAL)
    return found.groupBy(*keys).agg(F.min(owner[0]).alias(owner[0]), F.min("distance").alias("distance"))
