"""Column expressions for quantile bin edges and bin assignment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    ceil,
    concat,
    get,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from warmtrace.functions.numeric import denoise
from warmtrace.functions.statistics import CONSTANT_SPAN

# Fall back to the coarse grid when the fine grid yields fewer than MIN_EDGES distinct edges.
BINS = 25
COARSE_BINS = 9
MIN_EDGES = 4


def uniform_grid(bins: int) -> list[Fraction]:
    """Return the evenly spaced probabilities 0, 1/bins, ..., 1."""
    return [Fraction(step, bins) for step in range(bins + 1)]


def edge_probabilities(bins: int = BINS) -> list[Fraction]:
    """Return the quantile probabilities for ``choose_edges``: the fine grid followed by the coarse grid."""
    return uniform_grid(bins) + uniform_grid(COARSE_BINS)


def choose_edges(quantiles: Column, bins: int = BINS) -> Column:
    """Return distinct bin edges from the quantiles at ``edge_probabilities``, using the coarse grid as a fallback."""
    fine_edges = array_distinct(transform(F.slice(quantiles, 1, bins + 1), denoise))
    coarse_edges = array_distinct(
        transform(F.slice(quantiles, bins + 2, COARSE_BINS + 1), denoise)
    )
    return when(size(fine_edges) >= MIN_EDGES, fine_edges).otherwise(coarse_edges)


def bin_number(value: Column, edges: Column) -> Column:
    """Return the 1-based index of the right-closed bin containing a value, given ascending edges.

    The lowest edge belongs to bin 1. Missing and out-of-range values return null.
    ``Bucketizer`` uses left-closed bins, and ``ntile`` would split ties across bins.
    """
    n_edges_below = (
        array_position(sort_array(concat(edges, array(value))), value).cast("int") - 1
    )
    return when(
        value.between(get(edges, 0), try_element_at(edges, lit(-1))),
        greatest(n_edges_below, lit(1)),
    )


def equal_width_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return a value's 1-based index among ``bins`` right-closed, equal-width bins. A zero-width range has one bin."""
    scaled_offset = when(
        high - low > CONSTANT_SPAN, denoise((value - low) / (high - low) * bins)
    )
    return when(value.between(low, high), greatest(ceil(scaled_offset), lit(1))).cast(
        "int"
    )
