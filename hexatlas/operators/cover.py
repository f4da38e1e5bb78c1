"""Polygons -> grid cells with the share of each cell that they cover.

Spark cuts every edge at the cell borders, so a cell is settled from the short
pieces inside it and from whether its centre is inside (the polygon fill).  What
one cell holds is then measured exactly: between the heights at which pieces end
or cross, the covered width changes evenly, so width in the middle times height
is the area.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexatlas.functions.hexgrid import HexGrid
from hexatlas.operators.geometry import ring_rows
from hexatlas.operators.polyfill import edge_rows, polyfill

#: Pairs of pieces or crossings held in memory at once.
PAIRS = 2_000_000
#: Shares below this are rounding errors at a border that an area only touches.
LEAST_SHARE = 1e-7


def cell_pieces(df: DataFrame, keys: Iterable[str], grid: HexGrid, geom_col: str = "geom") -> DataFrame:
    """Outlines cut at cell borders: ``keys``, ``part_index``, ``q``, ``r`` and the
    ends ``x1, y1, x2, y2`` of each piece in metres from the cell's centre."""
    keys = [*keys, "part_index"]
    edges = edge_rows(ring_rows(df, keys[:-1], geom_col), keys).where("(x1 <> x2 or y1 <> y2) and x1 + y1 + x2 + y2 is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [batch.column(c).to_numpy() for c in ("x1", "y1", "x2", "y2")]
            for edge, *columns in _cut_edges(*ends, grid):
                owners = [batch.column(k).take(pa.array(edge)) for k in keys]
                yield pa.RecordBatch.from_arrays([*owners, *map(pa.array, columns)], [*keys, "q", "r", "x1", "y1", "x2", "y2"])

    kinds = [f"`{k}` {edges.schema[k].dataType.simpleString()}" for k in keys]
    return edges.mapInArrow(cut, ", ".join([*kinds, "q long, r long, x1 double, y1 double, x2 double, y2 double"]))


def _cut_edges(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray, grid: HexGrid) -> Iterator[tuple[np.ndarray, ...]]:
    """Edge, q, r and ends of every piece, in blocks."""
    side, height, width = grid.side, grid.height, grid.width
    low = np.ceil((np.minimum(y1, y2) - side) / height).astype(np.int64)
    rows = np.floor((np.maximum(y1, y2) + side) / height).astype(np.int64) - low + 1
    cells = rows + (np.abs(x2 - x1) / width).astype(np.int64)  # about as many as the edge passes
    for block in _blocks(cells):
        edge = np.repeat(np.arange(len(x1))[block], rows[block])
        r = _ranges(low[block], rows[block])
        ax, ay, bx, by = x1[edge], y1[edge], x2[edge], y2[edge]

        def x_at(y: np.ndarray, otherwise: float) -> np.ndarray:
            t = np.divide(y - ay, by - ay, out=np.full(len(y), otherwise), where=by != ay)
            return ax + np.clip(t, 0, 1) * (bx - ax)

        xa, xb = x_at(r * height - side, 0.0), x_at(r * height + side, 1.0)
        first = np.ceil(np.minimum(xa, xb) / width - r / 2 - 0.5).astype(np.int64)
        count = np.floor(np.maximum(xa, xb) / width - r / 2 + 0.5).astype(np.int64) - first + 1
        q, edge, r = _ranges(first, count), np.repeat(edge, count), np.repeat(r, count)
        x, y = width * (q + r / 2), height * r
        ax, ay, bx, by = x1[edge] - x, y1[edge] - y, x2[edge] - x, y2[edge] - y

        # a cell is where three strips meet; each bounds the stretch of the edge inside
        enter, leave, beside = np.zeros(len(q)), np.ones(len(q)), np.zeros(len(q), bool)
        for across in ((1.0, 0.0), *((math.cos(math.radians(a)), math.sin(math.radians(a))) for a in (60, 120))):
            start = ax * across[0] + ay * across[1]
            step = (bx - ax) * across[0] + (by - ay) * across[1]
            moves = step != 0
            borders = [np.divide(border - start, step, out=np.full(len(q), other), where=moves) for border, other in ((-width / 2, -np.inf), (width / 2, np.inf))]
            enter, leave = np.maximum(enter, np.minimum(*borders)), np.minimum(leave, np.maximum(*borders))
            beside |= ~moves & (np.abs(start) > width / 2)
        k = np.flatnonzero(~beside & (enter < leave))
        t1, t2, ax, ay, bx, by = (v[k] for v in (enter, leave, ax, ay, bx, by))
        starts = [np.where(t1 == 0, a, a + t1 * (b - a)) for a, b in ((ax, bx), (ay, by))]
        stops = [np.where(t2 == 1, b, a + t2 * (b - a)) for a, b in ((ax, bx), (ay, by))]
        yield edge[k], q[k], r[k], *starts, *stops


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def _blocks(counts: np.ndarray) -> Iterator[slice]:
    """Consecutive stretches whose counts add up to about PAIRS at most."""
    total = np.cumsum(counts)
    start = 0
    while start < len(counts):
        stop = max(start + 1, int(np.searchsorted(total, total[start] - counts[start] + PAIRS, "right")))
        yield slice(start, stop)
        start = stop


def _crossing_heights(cell: np.ndarray, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell and height of every place where two pieces cross."""
    later = np.searchsorted(cell, cell, "right") - np.arange(len(cell)) - 1
    found = [(cell[:0], y1[:0])]
    for block in _blocks(later):
        a = np.repeat(np.arange(len(cell))[block], later[block])
        b = _ranges(np.arange(len(cell))[block] + 1, later[block])
        ax, ay, bx, by = x2[a] - x1[a], y2[a] - y1[a], x2[b] - x1[b], y2[b] - y1[b]
        turn = ax * by - ay * bx
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((x1[b] - x1[a]) * by - (y1[b] - y1[a]) * bx) / turn
            u = ((x1[b] - x1[a]) * ay - (y1[b] - y1[a]) * ax) / turn
        cross = (turn != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        found.append((cell[a[cross]], (y1[a] + t * ay)[cross]))
    return np.concatenate([c for c, _ in found]), np.concatenate([y for _, y in found])


def covered_shares(cells: int, pieces: tuple[np.ndarray, ...], inside: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Covered share of each of ``cells`` cells with side 1 around (0, 0).

    ``pieces``: cell (ascending), part, x1, y1, x2, y2.  ``inside``: cell and part of
    every part that holds the cell's centre.  A part is what an odd number of its
    outlines enclose; land of several parts counts once.
    """
    cell, part, x1, y1, x2, y2 = pieces
    cut = np.unique(cell)
    crossed, heights = _crossing_heights(cell, x1, y1, x2, y2)
    at = np.concatenate([cell, cell, crossed, np.repeat(cut, 4)])
    y = np.clip(np.concatenate([y1, y2, heights, np.tile([-1.0, -0.5, 0.5, 1.0], len(cut))]), -1, 1)
    order = np.lexsort((y, at))
    at, y = at[order], y[order]
    strip = np.flatnonzero((at[1:] == at[:-1]) & (y[1:] > y[:-1]))
    owner, middle, tall = at[strip], (y[strip] + y[strip + 1]) / 2, y[strip + 1] - y[strip]
    key = owner * 4.0 + middle
    first, end = np.searchsorted(owner, np.arange(cells)), np.searchsorted(owner, np.arange(cells), "right")

    # Every change between inside and outside, as strips [low, high) of a part and the piece
    # that makes it there (-1: at the left border).  The centre's state is carried up or down
    # to the strip's middle, from there to the left border.
    rises = np.flatnonzero(y1 != y2)
    spans = np.searchsorted(key, cell[rises] * 4.0 + np.minimum(y1, y2)[rises]), np.searchsorted(key, cell[rises] * 4.0 + np.maximum(y1, y2)[rises])
    passes = np.flatnonzero((x1 <= 0) != (x2 <= 0))
    where = y1[passes] - x1[passes] * (y2 - y1)[passes] / (x2 - x1)[passes]
    split = np.searchsorted(key, cell[passes] * 4.0 + where)
    low = np.concatenate([spans[0], np.where(where > 0, split, first[cell[passes]]), first[inside[0]]])
    high = np.concatenate([spans[1], np.where(where > 0, end[cell[passes]], split), end[inside[0]]])
    piece = np.concatenate([rises, np.full(len(passes) + len(inside[0]), -1)])
    parts = np.concatenate([part[rises], part[passes], inside[1]])

    changes = np.zeros(len(strip) + 1, np.int64)
    np.add.at(changes, low, 1)
    np.add.at(changes, high, -1)
    width = np.zeros(len(strip))
    for block in _blocks(np.cumsum(changes)[:-1]):
        a, b = np.clip(low, block.start, block.stop), np.clip(high, block.start, block.stop)
        s, p, own = _ranges(a, b - a), np.repeat(piece, b - a), np.repeat(parts, b - a)
        x = np.full(len(s), -2.0)
        real = np.flatnonzero(p >= 0)
        k = p[real]
        x[real] = x1[k] + (middle[s[real]] - y1[k]) * (x2[k] - x1[k]) / (y2[k] - y1[k])
        left = real[x[real] <= 0]
        s, own, x = np.concatenate([s, s[left]]), np.concatenate([own, own[left]]), np.concatenate([x, np.full(len(left), -2.0)])
        order = np.lexsort((x, own, s))
        s, own, x = s[order], own[order], x[order]
        new = np.concatenate([[True], (s[1:] != s[:-1]) | (own[1:] != own[:-1])])[: len(s)]
        nth = np.arange(len(s)) - np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))
        opens = 1 - 2 * (nth % 2)
        order = np.lexsort((x, s))
        s, x, opens = s[order], x[order], opens[order]
        depth = np.cumsum(opens)
        last = np.concatenate([s[1:] != s[:-1], [True]])[: len(s)]
        # parts still open at a strip's right border must not count in the next strip
        depth -= np.concatenate([[0], depth[last]])[np.cumsum(last) - last]
        half = np.minimum(math.sqrt(3) / 2, math.sqrt(3) * (1 - np.abs(middle[s])))
        to = np.where(last, 2.0, np.concatenate([x[1:], [2.0]])[: len(s)])
        np.add.at(width, s, np.where(depth > 0, np.clip(to, -half, half) - np.clip(x, -half, half), 0.0))
    shares = np.zeros(cells)
    shares[inside[0]] = 1.0
    shares[cut] = 0.0
    np.add.at(shares, owner, width * tall / (1.5 * math.sqrt(3)))
    return np.minimum(shares, 1.0)


def cell_coverage(df: DataFrame, key: str, geom_col: str = "geom", res: int = 8) -> DataFrame:
    """Cells that each shape overlaps: ``key``, ``q``, ``r`` and ``cover``, the share
    of the cell that lies in the shape (above 0, at most 1).

    A shape is all land inside at least one of its parts; holes are not, and
    land of overlapping parts counts once.  Rows that repeat a key are parts of one
    shape.  Null and empty shapes have no cells.
    """
    grid = HexGrid.at(res)
    shapes = df.select(key, geom_col, F.xxhash64(geom_col).alias("shape")).where(F.col(geom_col).isNotNull()).dropDuplicates([key, "shape"])
    keys = [key, "shape"]
    own = F.xxhash64("shape", "part_index").alias("part")
    ends = ("x1", "y1", "x2", "y2")
    filled = polyfill(shapes, keys, geom_col, res).select(key, "q", "r", own, *(F.lit(None).cast("double").alias(c) for c in ends))
    pieces = cell_pieces(shapes, keys, grid, geom_col).select(key, "q", "r", own, *((F.col(c) / grid.side).alias(c) for c in ends))
    # sorted, a cell's rows follow each other, and no task has to gather them in lists
    rows = filled.union(pieces).repartition(key, "q", "r").sortWithinPartitions(key, "q", "r")

    def measure(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        names = rows.column(0).combine_chunks().dictionary_encode("encode").indices.to_numpy()
        q, r, part = (rows.column(k).to_numpy() for k in (1, 2, 3))
        new = np.concatenate([[True], (names[1:] != names[:-1]) | (q[1:] != q[:-1]) | (r[1:] != r[:-1])])
        cell, cut = np.cumsum(new) - 1, rows.column(4).is_valid().to_numpy()
        ends = [rows.column(k).to_numpy()[cut] for k in range(4, 8)]
        shares = covered_shares(int(cell[-1]) + 1, (cell[cut], part[cut], *ends), (cell[~cut], part[~cut]))
        found = rows.select([0, 1, 2]).take(pa.array(np.flatnonzero(new)))
        yield from found.append_column("cover", pa.array(shares)).to_batches()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Measure whole cells; the last one of a batch may go on in the next."""
        held: list[pa.RecordBatch] = []
        name = lambda batch, k: [batch.column(c)[k].as_py() for c in range(3)]
        for batch in filter(len, batches):
            held.append(batch)
            last = name(batch, len(batch) - 1)
            if name(held[0], 0) == last:
                continue
            start = next((k for k in range(len(batch) - 1, -1, -1) if name(batch, k) != last), -1) + 1
            yield from measure(pa.Table.from_batches([*held[:-1], batch.slice(0, start)]))
            held = [batch.slice(start)]
        if held:
            yield from measure(pa.Table.from_batches(held))

    kind = df.schema[key].dataType.simpleString()
    return rows.mapInArrow(cells, f"`{key}` {kind}, q long, r long, cover double").where(F.col("cover") > LEAST_SHARE)
