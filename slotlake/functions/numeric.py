"""Exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str, scale: int = 4) -> Column:
    """100 * numerator / denominator rounded half-up to ``scale`` decimals.

    Computed in exact decimal integer arithmetic, so no binary rounding
    error can flip a half-way case; NULL when the denominator is 0 or NULL.
    Both inputs are non-negative counts.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("decimal(38,0)")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("decimal(38,0)")
    factor = 2 * 100 * (10 ** scale)
    # floor((2 * 100 * 10^scale * n + d) / (2 d)) = round_half_up(100 n / d, scale) * 10^scale
    scaled = F.floor((n * F.lit(factor) + d) / (d * F.lit(2)))
    return F.when(d > 0, scaled.cast("double") / F.lit(float(10 ** scale)))
