"""Value lookups, bins and area expressions as built-in Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexatlas.functions.constants import ACRES_PER_HECTARE, HECTARES_PER_CELL_RES8

# Map fill colours by protection status (GAP codes "1".."4").
GAP_COLOURS = {"1": "#26633d", "2": "#879647", "3": "#bdcf72", "4": "#6d6e6d"}

# Map fill colours by manager type.
MANAGER_COLOURS = {
    "JNT": "#DAB0AE",
    "TERR": "#A1B03D",
    "STAT": "#A1B03D",
    "FED": "#529642",
    "UNK": "#bbbbbb",
    "LOC": "#365591",
    "PVT": "#7A3F1A",
    "DIST": "#0096FF",
    "TRIB": "#BF40BF",
    "NGO": "#D77031",
}

# Colour for any other or missing value.
DEFAULT_COLOUR = "#D3D3D3"

# Chart colours by chart label; "5" is the label of a missing status.
CHART_GAP_COLOURS = {**GAP_COLOURS, "5": "#D3D3D3"}

# RGB strings by protection status for the deck-style JSON extract.
GAP_RGB = {
    "1": "[38, 51, 61]",
    "2": "[135, 150, 71]",
    "3": "[189, 207, 114]",
    "4": "[109, 110, 109]",
}
DEFAULT_RGB = "[211, 211, 211]"

# Right-closed social-vulnerability quartile bins: (lower, upper] -> label.
VULNERABILITY_BINS = (
    (0.0, 0.25, "Q1-Lowest"),
    (0.25, 0.5, "Q2-Low"),
    (0.5, 0.75, "Q3-Medium"),
    (0.75, 1.0, "Q4-High"),
)


def lookup(column: Column | str, table: Mapping[str, str], default: str | None) -> Column:
    """Exact, case-sensitive value -> value lookup with a default.

    Built as a literal map, so it stays inside whole-stage codegen.  NULL
    input gets the default.
    """
    col = F.col(column) if isinstance(column, str) else column
    pairs = []
    for key, value in table.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.element_at(F.create_map(*pairs), col)
    found = F.when(col.isNotNull(), found)
    return found if default is None else F.coalesce(found, F.lit(default))


def right_closed_bins(column: Column | str, bins: Iterable[tuple[float, float, str]]) -> Column:
    """Label values by right-closed intervals ``(lower, upper]``.

    Values outside every interval, and NULL, get NULL.
    """
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for lower, upper, label in bins:
        cond = (col > F.lit(lower)) & (col <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def vulnerability_class(column: Column | str = "rpl_themes") -> Column:
    """Quartile class of a percentile-rank score; 0, negatives and >1 -> NULL."""
    return right_closed_bins(column, VULNERABILITY_BINS)


def cells_to_acres(cell_count: Column, hectares_per_cell: float = HECTARES_PER_CELL_RES8) -> Column:
    """Acres covered by ``cell_count`` cells of ``hectares_per_cell`` each."""
    return cell_count * F.lit(hectares_per_cell) * F.lit(ACRES_PER_HECTARE)


def in_codes(column: Column | str, codes: Iterable[str]) -> Column:
    """Set membership where NULL is never a member."""
    col = F.col(column) if isinstance(column, str) else column
    codes = list(codes)
    if not codes:
        return F.lit(False)
    return F.coalesce(col.isin(*codes), F.lit(False))
