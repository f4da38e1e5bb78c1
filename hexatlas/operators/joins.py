"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexatlas.operators.skew import balanced_left_join


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two frames share, keeping one copy of
    each shared column.  Frames with no shared column are refused rather than
    turned into a cross product.  A left join stays balanced where many right rows
    share a key."""
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("natural_join needs at least one shared column")
    return balanced_left_join(left, right, shared) if how == "left" else left.join(right, shared, how)
