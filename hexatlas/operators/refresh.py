"""Keep a stored summary of the overlay up to date when areas change.

The summary is stored as sums per state and category, which can be added to and
taken from.  Only areas whose category differs between two deliveries count: their
cells leave the old category and join the new one.  The work therefore follows the
changed areas, not the overlay.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window, functions as F

from hexatlas.functions.labels import cells_to_acres
from hexatlas.operators.overlay import OverlayInputs, PreparedOverlay
from hexatlas.operators.rollup import weighted_overlay, weighted_rows
from hexatlas.session import staging_path

MEASURES = ("rows", "z_sum", "z_n", "score_sum")
SUMMARY = "state string, category string, previous_rows long, rows long, z_sum double, z_n long, score_sum double"


def _stored(df: DataFrame, schema: str, name: str) -> DataFrame:
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _sums(weighted: DataFrame, column: str) -> DataFrame:
    scores = F.sum(F.col("rpl_themes") * F.col("rows")).alias("score_sum")
    return weighted.groupBy("state", F.col(column).alias("category")).agg(*(F.sum(c).alias(c) for c in MEASURES[:3]), scores)


def store_summary(inputs: OverlayInputs, areas: DataFrame, column: str) -> DataFrame:
    """Count the whole overlay of one delivery of ``areas`` by state and ``column``, and store the sums."""
    prepared = PreparedOverlay.from_inputs(replace(inputs, areas=areas))
    sums = _sums(weighted_overlay(prepared, columns=(column,)), column)
    return _stored(sums.select("state", "category", F.lit(0).cast("long").alias("previous_rows"), *MEASURES), SUMMARY, "summary")


def category_changes(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """How many rows of each area and category a new delivery adds or takes: row_n, ``column``, change.

    An area that a delivery lacks has no category there, like an area without one.
    """
    sides = before.select("row_n", column, F.lit(-1).alias("change")).union(after.select("row_n", column, F.lit(1)))
    sides = sides.where("row_n is not null")
    found = sides.groupBy("row_n").agg(F.min("change").alias("least"), F.max("change").alias("most")).where("least = most")
    lacking = found.select("row_n", F.lit(None).cast("string").alias(column), (-F.col("least")).alias("change"))
    return sides.union(lacking).groupBy("row_n", column).agg(F.sum("change").alias("change")).where("change <> 0")


def update_summary(stored: DataFrame, inputs: OverlayInputs, before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """The summary after a new delivery, stored anew; ``previous_rows`` keeps what each category had."""
    moved = inputs.area_cells.join(category_changes(before, after, column), "row_n")
    moved = moved.groupBy("h8", column).agg(F.sum("change").alias("a_rows")).where("a_rows <> 0")
    # written first: Spark then knows how few cells moved, and looks them up without a shuffle while that holds
    moved = _stored(moved, f"h8 string, {column} string, a_rows long", "moved_cells")
    prepared = PreparedOverlay.from_inputs(inputs)
    richness = prepared.richness.join(moved.select("h8"), "h8", "left_semi")
    changes = _sums(weighted_rows(prepared.base.join(moved, "h8"), richness, (column,)), column)

    both = stored.select("state", "category", F.col("rows").alias("previous_rows"), *MEASURES)
    both = both.union(changes.select("state", "category", F.lit(0).cast("long"), *MEASURES))
    now = both.groupBy("state", "category").agg(*(F.sum(c).alias(c) for c in ("previous_rows", *MEASURES)))
    return _stored(now.where("previous_rows <> 0 or rows <> 0"), SUMMARY, "summary")


def summary_with_previous(stored: DataFrame) -> DataFrame:
    """Acres before and now, means and share of the state for every category of a stored summary."""
    acres = cells_to_acres(F.col("rows"))
    return stored.select(
        "state", "category", cells_to_acres(F.col("previous_rows")).alias("previous_acres"), acres.alias("acres"),
        F.when(F.col("z_n") > 0, F.col("z_sum") / F.col("z_n")).alias("richness"),
        F.when(F.col("rows") > 0, F.col("score_sum") / F.col("rows")).alias("social_vulnerability"),
        (acres / F.sum(acres).over(Window.partitionBy("state"))).alias("percent"),
    )
