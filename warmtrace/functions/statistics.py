"""Statistical aggregates that return null when undefined, instead of raising or amplifying floating-point error.

All are built from Spark's mergeable aggregates, so they support partial aggregation before the shuffle and
stateful streaming. Bivariate aggregates only use rows where both values are non-null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    least,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

# Tolerance for treating values as constant. Even the moving average of a constant has rounding error.
CONSTANT_SPAN = 1e-9


def varies(value: Column) -> Column:
    """Return true if the group's values are not constant, or null if it has no non-null values."""
    return F.max(value) - F.min(value) > CONSTANT_SPAN


def mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    """Set each of the two columns to null wherever the other is null."""
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def _pearson(x: Column, y: Column) -> Column:
    return try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null if either column is constant (where Spark's ``corr`` raises in ANSI mode)."""
    x, y = mask_incomplete_pairs(x, y)
    return when(varies(x) & varies(y), _pearson(x, y))


def fit_line(x: Column, y: Column, level: Column | float = 0.0) -> dict[str, Column]:
    """Fit y on x by least squares, returning ``n``, ``slope``, ``intercept``, ``r``, ``x_min`` and ``x_max``.

    Centring x on ``level`` is mathematically equivalent, but preserves precision when x is large with low variance.
    """
    x, y = mask_incomplete_pairs(x, y)
    x_centred = x - level
    slope = when(varies(x), try_divide(covar_pop(x_centred, y), var_pop(x_centred)))
    return {
        "n": count(x),
        "slope": slope,
        "intercept": avg(y) - slope * (avg(x_centred) + level),
        "r": when(varies(x) & varies(y), _pearson(x_centred, y)),
        "x_min": F.min(x),
        "x_max": F.max(x),
    }


def root_mean_square(value: Column) -> Column:
    """Return the root mean square (RMS), or null if there are no non-null values."""
    return sqrt(avg(value * value))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values are constant.

    Unlike ``regr_r2``, which is a squared correlation, this penalises biased predictions and can be negative.
    """
    error = actual - predicted
    paired_actual, _ = mask_incomplete_pairs(actual, predicted)
    return when(
        varies(paired_actual),
        1 - try_divide(avg(error * error), var_pop(paired_actual)),
    )


def standard_error(value: Column) -> Column:
    """Return the standard error of the mean, or null for fewer than two values."""
    return try_divide(stddev_samp(value), sqrt(count(value)))


def shared_range(*columns: Column | str) -> tuple[Column, Column]:
    """Return the overall minimum and maximum of several columns, for plotting them on a shared axis."""
    return F.min(least(*columns)), F.max(greatest(*columns))
