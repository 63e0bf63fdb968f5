"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from gasday.functions.basics import clamp
from gasday.operators.skew import HOT_KEY_THRESHOLD, broadcast_if_small

_GRID_STEPS = 1_000
_SKETCH_ACCURACY = 10 * _GRID_STEPS
# The narrowed bounds span at most five steps of the quantile grid over the previous bounds.
_SHRINK_FACTOR = _GRID_STEPS // 5


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_values: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute the exact `median` and `count` of a non-null double column per non-null key.

    Spark's built-in median holds every distinct value of a group in one task. Clamping values to
    bounds around the middle ranks preserves the median, so the bounds are narrowed until each
    group has at most `max_values` values between them. `df` is scanned once per pass.
    """
    bounded_df = df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    max_candidates = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    while max_candidates > max_values:
        bounded_df = df.join(
            broadcast_if_small(_narrow_bounds(bounded_df, keys, value_col)), [*keys]
        )
        max_candidates //= _SHRINK_FACTOR
    median = F.median(clamp(col(value_col), col("low"), col("high")))
    return bounded_df.groupBy(*keys).agg(
        median.alias("median"), count("*").alias("count")
    )


def _narrow_bounds(
    bounded_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Narrow `low` and `high` to the approximate quantiles one step outside the middle ranks."""
    in_bounds = (col(value_col) > col("low")) & (col(value_col) < col("high"))
    probabilities_sql = ", ".join(
        f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1)
    )
    quantiles = percentile_approx(
        when(in_bounds, col(value_col)),
        expr(f"array({probabilities_sql})"),
        _SKETCH_ACCURACY,
    )
    group_stats = bounded_df.groupBy(*keys, "low", "high").agg(
        count("*").alias("count"),
        count_if(col(value_col) <= col("low")).alias("below"),
        count_if(in_bounds).alias("inside"),
        quantiles.alias("grid"),
    )

    def to_grid_position(rank: Column) -> Column:
        return try_divide(rank - col("below"), "inside") * _GRID_STEPS

    lower_index = clamp(
        floor(to_grid_position(ceil(col("count") / 2))) - 1, -1, _GRID_STEPS
    )
    upper_index = clamp(
        ceil(to_grid_position(floor(col("count") / 2) + 1)) + 1, 0, _GRID_STEPS + 1
    )
    return group_stats.select(
        *keys,
        coalesce(get("grid", lower_index.cast("int")), "low").alias("low"),
        coalesce(get("grid", upper_index.cast("int")), "high").alias("high"),
    )
