"""Connected patches of grid cells.

Cells of one grid row that follow one another form a run.  Runs of neighbouring
rows touch where the start of one lies on or beside the other, so three lookups for
each run find all links; the number of links follows the patches' outlines, not
their surface.  Linked runs are then followed to whole patches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hexatlas.operators.graph import components

#: Rows are stored above this offset, so that ids sort by q, then r.
ROW_OFFSET = 1 << 31


def _run_id(q: Column, r: Column) -> Column:
    return F.shiftleft(q, 32) + r + F.lit(ROW_OFFSET)


def cell_patches(cells: DataFrame) -> DataFrame:
    """The patch of every cell: q, r, patch_q, patch_r.

    ``cells`` has distinct (q, r) of a hex grid; a cell touches (q+1, r), (q, r+1),
    (q+1, r-1) and their opposites.  A patch is named by its cell with the least q,
    among those the least r.  A grid row goes around the earth once at most, so the
    window over it is bounded whatever the number of cells.
    """
    row = Window.partitionBy("r").orderBy("q")
    start = F.when(F.coalesce(F.lag("q").over(row) != F.col("q") - 1, F.lit(True)), F.col("q"))
    cells = cells.select("q", "r", start.alias("start")).select("q", "r", F.last("start", ignorenulls=True).over(row).alias("start"))
    cells = cells.select("q", "r", _run_id(F.col("start"), F.col("r")).alias("run"), (F.col("q") == F.col("start")).alias("first"))

    beside = F.array(*(F.struct((F.col("q") + dq).alias("q"), (F.col("r") + dr).alias("r")) for dq, dr in ((-1, 1), (0, -1), (1, -1))))
    probes = cells.where("first").select(F.col("run").alias("a"), F.explode(beside).alias("c")).select("a", "c.q", "c.r")
    links = probes.join(cells.select("q", "r", F.col("run").alias("b")), ["q", "r"]).select("a", "b").distinct()

    found = cells.join(components(links), F.col("run") == F.col("node"), "left").withColumn("root", F.coalesce("root", "run"))
    patch_q = F.shiftright("root", 32)
    return found.select("q", "r", patch_q.alias("patch_q"), (F.col("root") - F.shiftleft(patch_q, 32) - ROW_OFFSET).alias("patch_r"))
