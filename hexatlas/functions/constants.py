"""Constants that results depend on: cell areas, unit factors, code lists."""

from __future__ import annotations

#: Area of one resolution-8 hexagonal cell in hectares (737327.598 m^2).
HECTARES_PER_CELL_RES8 = 737327.598 / 10000

#: Acres per hectare.
ACRES_PER_HECTARE = 2.47105

#: Acres per square metre.
ACRES_PER_SQUARE_METRE = 0.000247105

#: Per-cell factor used for resolution-10 area shares.  It is the cell area in
#: km^2 (15047.502 m^2), multiplied like hectares, so the resulting "area" is
#: one hundredth of acres; shares are unaffected.
RES10_CELL_FACTOR = 0.015047502

#: Area of one resolution-8 cell in square metres; each finer resolution is
#: seven times smaller.
CELL_AREA_M2_RES8 = 737327.598


#: Label used for a missing protection status in charts.
MISSING_GAP_LABEL = "5"


#: Default set of protection codes counted as "protected".
DEFAULT_PROTECTED_CODES = ("1", "2")

#: Region choice that means "no state filter".
ALL = "All"


def cell_area_m2(res: int) -> float:
    """Area of one hex cell at resolution ``res`` in square metres."""
    return CELL_AREA_M2_RES8 * 7.0 ** (8 - res)
