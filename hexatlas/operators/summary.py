"""Summaries of overlay rows by category: area, means and shares.

Every overlay row stands for one (tract cell x richness x area) combination,
so area is "rows x cell area": a cell covered by several areas counts once
per area, as the dashboard it serves always did.

The functions take *weighted* overlay rows: each input row carries
``rows`` (how many overlay rows it stands for), ``z_sum`` and ``z_n`` (sum
and count of non-null richness over them).  :func:`hexatlas.operators.rollup.weighted_overlay`
produces them without materialising the fan-out.  All aggregations are hash
aggregates with a map-side partial step, so a hot category is pre-aggregated
in every task before the shuffle.  Shares are computed with a window over
the aggregated result, which holds one row per category (per state), never
the input rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexatlas.functions.constants import DEFAULT_PROTECTED_CODES, HECTARES_PER_CELL_RES8, MISSING_GAP_LABEL
from hexatlas.functions.labels import (
    CHART_GAP_COLOURS,
    cells_to_acres,
    in_codes,
    lookup,
    vulnerability_class,
)

#: Columns a category summary may group by.
CATEGORY_COLUMNS = ("gap_sts", "mang_type")


def _check_column(column: str) -> None:
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"column must be one of {CATEGORY_COLUMNS}, got {column!r}")


def _rows() -> Column:
    return F.sum("rows")


def _mean_richness() -> Column:
    return F.when(F.sum("z_n") > 0, F.sum("z_sum") / F.sum("z_n"))


def category_summary(weighted: DataFrame, column: str = "gap_sts", by: Iterable[str] = ()) -> DataFrame:
    """Area, mean richness, mean vulnerability and share per category.

    ``weighted`` are weighted overlay rows (already restricted to a region).
    NULL is its own category.  ``by`` adds grouping columns (e.g. ``state``);
    shares are then taken within each ``by`` group.
    """
    _check_column(column)
    by = list(by)
    grouped = weighted.groupBy(*by, F.col(column).alias("category")).agg(
        cells_to_acres(_rows()).alias("acres"),
        _mean_richness().alias("richness"),
        (F.sum(F.col("rpl_themes") * F.col("rows")) / _rows()).alias("social_vulnerability"),
    )
    total = F.sum("acres").over(Window.partitionBy(*by))
    return grouped.select(*by, "category", "acres", "richness", "social_vulnerability", (F.col("acres") / total).alias("percent"))


def selected_share(summary: DataFrame, codes: Iterable[str] = DEFAULT_PROTECTED_CODES, by: Iterable[str] = ()) -> DataFrame:
    """Percent of area whose category is in ``codes``, as a headline number.

    Sum of matching shares, rounded to 3 decimals with ties to even, times
    100; 0 when nothing matches.  Without ``by`` the result is one row even
    for an empty summary.
    """
    by = list(by)
    matched = F.sum(F.when(in_codes("category", codes), F.col("percent")))
    share = F.bround(F.coalesce(matched, F.lit(0.0)), 3) * F.lit(100.0)
    return summary.groupBy(*by).agg(share.alias("share_percent"))


def area_share(
    weighted: DataFrame,
    columns: Iterable[str],
    area_col: str = "area",
    percent_col: str = "area_percent",
    hectares_per_cell: float = HECTARES_PER_CELL_RES8,
) -> DataFrame:
    """Area (rows x ``hectares_per_cell`` x acres per hectare) and share of
    the total per combination of ``columns``."""
    columns = list(columns)
    grouped = weighted.groupBy(*columns).agg(cells_to_acres(_rows(), hectares_per_cell).alias(area_col))
    total = F.sum(area_col).over(Window.partitionBy())
    return grouped.withColumn(percent_col, F.col(area_col) / total)


def chart_series(summary: DataFrame) -> DataFrame:
    """Chart data for a protection-status summary: label, values and colour.

    A missing status is labelled "5" for the share and acreage charts; the
    original ``gap_sts`` (NULL kept) is carried for the richness chart.
    """
    label = F.coalesce(F.col("category"), F.lit(MISSING_GAP_LABEL))
    return summary.select(
        F.col("category").alias("gap_sts"),
        label.alias("label"),
        "acres",
        "percent",
        "richness",
        lookup(label, CHART_GAP_COLOURS, None).alias("color"),
    )


def protection_by_class(weighted: DataFrame, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """Area and protected area per social-vulnerability class of the rows."""
    codes = list(codes)
    protected_rows = F.coalesce(F.sum(F.when(in_codes("gap_sts", codes), F.col("rows"))), F.lit(0))
    grouped = weighted.groupBy(vulnerability_class("rpl_themes").alias("vulnerability")).agg(
        cells_to_acres(_rows()).alias("acres"),
        cells_to_acres(protected_rows).alias("protected_acres"),
    )
    return grouped.withColumn("protected_percent", F.lit(100.0) * F.col("protected_acres") / F.col("acres"))


def fanout_counts(weighted: DataFrame) -> DataFrame:
    """Overlay rows per cell, ``(h8, n)``."""
    return weighted.groupBy("h8").agg(_rows().cast("bigint").alias("n"))


def fanout_top(weighted: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cells with most overlay rows, ties by ``h8`` ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, never a full sort.
    """
    return fanout_counts(weighted).orderBy(F.desc("n"), F.asc("h8")).limit(k)


def fanout_histogram(weighted: DataFrame) -> DataFrame:
    """Number of cells per overlay-rows-per-cell value."""
    return fanout_counts(weighted).groupBy("n").agg(F.count(F.lit(1)).alias("cells"))
