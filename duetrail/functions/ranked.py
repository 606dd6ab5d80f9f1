"""Deterministic "first non-null value" aggregation that does not depend on partitioning.

Each value is tagged with its rank in the source order. `min` over the tagged values then finds the
first one, supports map-side partial aggregation, and can be applied again at a coarser grain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, min_by, struct, when


def build_ranked_struct(value_col: str, *rank_cols: str) -> Column:
    """Build a struct of the rank columns and the value; null if the value is, so `min` skips it."""
    return when(col(value_col).isNotNull(), struct(*rank_cols, value_col))


def first_non_null_by(value_col: str, rank_col: str = "src_row") -> Column:
    """Aggregate: the non-null value of `value_col` with the lowest `rank_col`."""
    return min_by(value_col, when(col(value_col).isNotNull(), col(rank_col))).alias(
        value_col
    )
