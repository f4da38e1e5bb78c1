"""Coverage, profile, box-statistics and audit queries over the cell tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hexatlas.functions.constants import ALL, DEFAULT_PROTECTED_CODES
from hexatlas.functions.labels import vulnerability_class
from hexatlas.operators import audit, boxstats, coverage, rollup
from hexatlas.operators import overlay as ov
from hexatlas.sources.tables import read_table


def _protected(spark: SparkSession, base_dir: str, codes: Iterable[str]) -> DataFrame:
    area_cells = read_table(spark, base_dir, "area_cells", ["h8", "row_n"])
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts"])
    return coverage.protected_cells(area_cells, areas, codes)


def protected_cell_area_union(spark: SparkSession, base_dir: str, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """Per state: distinct cells and distinct protected cells with their acres."""
    state_cells = coverage.scored_state_cells(
        read_table(spark, base_dir, "tract_cells", ["state", "fips", "h8"]),
        read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]),
    )
    return coverage.protected_area_union(state_cells, _protected(spark, base_dir, codes))


def protected_cells_approx_count(spark: SparkSession, base_dir: str, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """Per state, an estimate of the distinct protected cells."""
    return coverage.approx_protected_cells(
        read_table(spark, base_dir, "tract_cells", ["state", "fips", "h8"]),
        read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]),
        _protected(spark, base_dir, codes),
    )


def tract_protection_profile(spark: SparkSession, base_dir: str, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """Per tract: cells, protected cells, mean richness and score."""
    return coverage.tract_profile(
        read_table(spark, base_dir, "tract_cells", ["state", "fips", "h8"]),
        read_table(spark, base_dir, "richness_cells", ["h8", "z"]),
        read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]),
        _protected(spark, base_dir, codes),
    )


def top_unprotected_richness_cells(
    spark: SparkSession,
    base_dir: str,
    k: int = 100,
    codes: Iterable[str] = DEFAULT_PROTECTED_CODES,
) -> DataFrame:
    """Richest overlay cells not covered by an area with status in ``codes``."""
    prepared = ov.PreparedOverlay.load(spark, base_dir)
    cells = prepared.base.select("h8").distinct()
    return coverage.top_unprotected_cells(cells, prepared.richness, _protected(spark, base_dir, codes), k)


def area_cell_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported acres of each area against the acres of its indexed cells."""
    return coverage.reconcile_area_cells(
        read_table(spark, base_dir, "protected_areas", ["row_n", "gis_acres"]),
        read_table(spark, base_dir, "area_cells", ["row_n", "h8"]),
    )


def _complete_classed_weights(spark: SparkSession, base_dir: str, state: str) -> DataFrame:
    weights = rollup.complete_richness_weights(ov.PreparedOverlay.load(spark, base_dir), state)
    return weights.withColumn("vulnerability", vulnerability_class("rpl_themes"))


def class_distribution(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """Box-plot statistics of richness per vulnerability class of a state's
    complete overlay rows (rows with no NULL in any geometry-free column).

    The rows are never materialised: each (tract cell, richness value) comes
    with its multiplicity, see :func:`hexatlas.operators.rollup.complete_richness_weights`.
    """
    classed = _complete_classed_weights(spark, base_dir, state)
    return boxstats.box_statistics(classed, "vulnerability", "richness", weight_col="weight")


def class_distribution_approx(spark: SparkSession, base_dir: str, state: str = ALL) -> DataFrame:
    """Exact counts and approximate richness quartiles per vulnerability class."""
    classed = _complete_classed_weights(spark, base_dir, state)
    return boxstats.approx_quartiles(classed, "vulnerability", "richness", weight_col="weight")


def overlay_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each overlay join loses, multiplies or cannot resolve."""
    inputs = ov.OverlayInputs.load(spark, base_dir)
    return audit.key_audit(
        inputs,
        read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]),
        read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts"]),
    )
