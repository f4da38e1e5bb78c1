"""Cell coverage: which cells are protected, counted once however many areas
cover them.

Unlike the overlay summaries (one row per covering area), these jobs reduce
to distinct cells first.  The set of protected cells is built once, as the
distinct ``h8`` of area cells whose area has a status in the chosen codes,
and every other table meets it with an equi-join on ``h8``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexatlas.functions.constants import DEFAULT_PROTECTED_CODES
from hexatlas.functions.labels import cells_to_acres, in_codes
from hexatlas.operators.overlay import kept_scores, normalised_tract_cells


def protected_cells(area_cells: DataFrame, areas: DataFrame, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """Distinct cells covered by at least one area with status in ``codes``,
    flagged ``protected = 1``."""
    chosen = areas.select("row_n", "gap_sts").filter(in_codes("gap_sts", codes)).select("row_n")
    return (
        area_cells.select("h8", "row_n")
        .join(chosen, "row_n", "left_semi")
        .select("h8")
        .distinct()
        .withColumn("protected", F.lit(1))
    )


def scored_state_cells(tract_cells: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct (state, h8) of tract cells whose tract has a score above 0."""
    scored = kept_scores(scores).select("fips")
    return normalised_tract_cells(tract_cells).join(scored, "fips", "left_semi").select("state", "h8").distinct()


def protected_area_union(state_cells: DataFrame, protected: DataFrame) -> DataFrame:
    """Per state: distinct cells, protected cells, their acres and the share."""
    flagged = state_cells.join(protected, "h8", "left")
    counts = flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("protected").alias("protected_cells"),
    )
    return counts.select(
        "state",
        "cells",
        "protected_cells",
        cells_to_acres(F.col("cells")).alias("acres"),
        cells_to_acres(F.col("protected_cells")).alias("protected_acres"),
        (F.col("protected_cells") / F.col("cells")).alias("protected_share"),
    )


def approx_protected_cells(tract_cells: DataFrame, scores: DataFrame, protected: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state, an estimate of the number of distinct protected cells.

    The state's tract cells are not de-duplicated first: a HyperLogLog sketch
    per state (``approx_count_distinct``) absorbs repeats in its map-side
    partial step, so only one small sketch per state and task is shuffled.
    """
    scored = kept_scores(scores).select("fips")
    rows = normalised_tract_cells(tract_cells).join(scored, "fips", "left_semi").join(protected, "h8", "left")
    return rows.groupBy("state").agg(
        F.approx_count_distinct(F.when(F.col("protected") == 1, F.col("h8")), rsd).cast("bigint").alias("approx_protected_cells")
    )


def tract_profile(
    tract_cells: DataFrame,
    richness: DataFrame,
    scores: DataFrame,
    protected: DataFrame,
) -> DataFrame:
    """Per tract: distinct cells, protected cells, mean richness over all
    richness rows of its cells, and its score when above 0."""
    cells = normalised_tract_cells(tract_cells)
    tract_state = cells.groupBy("fips").agg(F.max("state").alias("state"))
    tract_cell = cells.select("fips", "h8").distinct()
    # richness pre-aggregated per cell: sum and count of non-null z
    per_cell = richness.groupBy("h8").agg(F.sum("z").alias("z_sum"), F.count("z").alias("z_n"))
    joined = tract_cell.join(per_cell, "h8", "left").join(protected, "h8", "left")
    per_tract = joined.groupBy("fips").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("protected").alias("protected_cells"),
        F.sum("z_sum").alias("z_sum"),
        F.sum("z_n").alias("z_n"),
    )
    kept = kept_scores(scores)
    return (
        per_tract.join(tract_state, "fips")
        .join(kept, "fips", "left")
        .select(
            "fips",
            "state",
            "cells",
            "protected_cells",
            F.when(F.col("z_n") > 0, F.col("z_sum") / F.col("z_n")).alias("richness"),
            "rpl_themes",
        )
    )


def top_unprotected_cells(cells: DataFrame, richness: DataFrame, protected: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` richest of ``cells`` (distinct ``h8``) that are not in
    ``protected``, ties by ``h8`` ascending.

    Richness is the greatest non-null z of the cell, reduced per cell before
    the join; the top-k is a per-partition top-k and a merge, no full sort.
    """
    best = richness.groupBy("h8").agg(F.max("z").alias("richness")).filter(F.col("richness").isNotNull())
    candidates = cells.join(protected, "h8", "left_anti").join(best, "h8", "inner")
    return candidates.select("h8", "richness").orderBy(F.desc("richness"), F.asc("h8")).limit(k)


def reconcile_area_cells(areas: DataFrame, area_cells: DataFrame) -> DataFrame:
    """Each area's reported acres against the acres of its distinct cells.

    Distinct (row_n, h8) pairs are keyed by both columns, so one very large
    area is spread over many tasks; the per-area count that follows has a
    map-side partial step.
    """
    counts = area_cells.select("row_n", "h8").distinct().groupBy("row_n").agg(F.count(F.lit(1)).alias("cells"))
    joined = areas.select("row_n", "gis_acres").join(counts, "row_n", "left")
    cells = F.coalesce(F.col("cells"), F.lit(0)).cast("bigint")
    cell_acres = cells_to_acres(cells)
    ratio = F.when((F.col("gis_acres").isNotNull()) & (F.col("gis_acres") != 0), cell_acres / F.col("gis_acres"))
    return joined.select("row_n", cells.alias("cells"), cell_acres.alias("cell_acres"), "gis_acres", ratio.alias("ratio"))
