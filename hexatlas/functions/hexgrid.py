"""Equal-area hexagonal grid on a projected plane (metres).

Pointy-top hexagons in axial coordinates (q, r).  At resolution ``res`` a cell
has area A = 737327.598 x 7^(8 - res) m^2, side s = sqrt(2A / (3 sqrt 3)),
column pitch W = s sqrt 3 and row pitch H = 1.5 s.  The centre of (q, r) is
x = W (q + r/2), y = H r, so every grid row r lies on one line y = H r.
A cell's text id is ``"{res}_{q}_{r}"``.

These ids are not H3 ids: tables indexed with this grid overlay with each
other, not with tables that carry H3 cell ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexatlas.functions.constants import cell_area_m2


@dataclass(frozen=True)
class HexGrid:
    """Grid spacing at one resolution."""

    res: int
    side: float
    width: float
    height: float

    @classmethod
    def at(cls, res: int = 8) -> "HexGrid":
        side = math.sqrt(2 * cell_area_m2(res) / (3 * math.sqrt(3)))
        return cls(res=res, side=side, width=side * math.sqrt(3), height=1.5 * side)

    @staticmethod
    def cell_hectares(res: int) -> float:
        """Area of one cell at ``res`` in hectares."""
        return cell_area_m2(res) / 10000

    def centre_x(self, q: Column, r: Column) -> Column:
        return F.lit(self.width) * (q + r / F.lit(2.0))

    def centre_y(self, r: Column) -> Column:
        return F.lit(self.height) * r

    def cell_id(self, q: Column, r: Column) -> Column:
        return F.concat_ws("_", F.lit(str(self.res)), q.cast("string"), r.cast("string"))


def _outline_points(grid: "HexGrid", q: Column, r: Column) -> list[tuple[Column, Column]]:
    cx, cy = grid.centre_x(q, r), grid.centre_y(r)
    angles = [math.radians(30 + 60 * k) for k in range(6)] + [math.radians(30)]
    return [(cx + F.lit(grid.side * math.cos(a)), cy + F.lit(grid.side * math.sin(a))) for a in angles]


def outline_wkt(grid: "HexGrid", q: Column, r: Column, decimals: int = 3) -> Column:
    """``POLYGON ((...))`` text of cell (q, r)'s outline, built with plain
    string functions (no per-row lambda), closed by repeating the first corner."""
    fmt = f"%.{decimals}f %.{decimals}f"
    corners = [F.format_string(fmt, x, y) for x, y in _outline_points(grid, q, r)]
    return F.concat(F.lit("POLYGON (("), F.concat_ws(", ", *corners), F.lit("))"))


def parse_cell_id(cell: Column | str) -> Column:
    """``"res_q_r"`` -> ``struct(res int, q bigint, r bigint)``; other text -> NULL."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    ok = cell.rlike(r"^[0-9]{1,2}_-?[0-9]+_-?[0-9]+$")
    parts = F.split(cell, "_")
    return F.when(
        ok,
        F.struct(
            parts[0].cast("int").alias("res"),
            parts[1].cast("bigint").alias("q"),
            parts[2].cast("bigint").alias("r"),
        ),
    )
