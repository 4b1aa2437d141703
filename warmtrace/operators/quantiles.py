"""Exact and approximate quantiles for groups of any size, plus quantile binning and box plot statistics.

Groups known to be small are collected into an array and sorted. Spark's exact ``percentile`` also holds a whole
group in one task, so large groups take a different path: values are counted before the shuffle, a segmented window
computes cumulative counts over the sorted values, and only the few values at the target ranks are collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    first,
    floor,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from warmtrace.functions.binning import (
    BINS,
    bin_number,
    choose_edges,
    edge_probabilities,
)
from warmtrace.functions.numeric import denoise, double_array
from warmtrace.operators.columns import (
    alias_columns,
    evaluate_once,
    non_key_struct,
    unpivot_measures,
)
from warmtrace.operators.segments import (
    WindowAggregate,
    SeriesSpec,
    with_window_aggregates,
)
from warmtrace.operators.skew import (
    broadcast_if_small,
    apply_by_group_size,
    join_lookup,
)
from warmtrace.scratch import materialize

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
WHISKER_IQR_MULTIPLIER = 1.5

# A KLL sketch of size k has a rank error below 3 / k with 99% confidence. This factor adds a wide safety margin.
_SKETCH_ACCURACY_FACTOR = 10
_SKETCH_MERGE_BUCKETS = 256


def _interpolate_quantiles(
    probabilities: Sequence[Fraction], value_at_rank: Callable[[Column], Column]
) -> Column:
    """Compute each quantile p of ``n`` sorted values by linear interpolation at rank p * (n - 1)."""

    def interpolate(p: Column) -> Column:
        rank = p * (col("n") - 1)
        low = value_at_rank(floor(rank))
        high = value_at_rank(ceil(rank))
        return low + (high - low) * (rank - floor(rank))

    return transform(double_array(probabilities), interpolate)


def _quantiles_in_memory(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[Fraction],
    *extra: Column,
) -> DataFrame:
    groups = rows.groupBy(*by).agg(
        count("*").alias("n"), sort_array(collect_list(value)).alias("_all"), *extra
    )
    quantiles = _interpolate_quantiles(
        probabilities, lambda rank: get("_all", rank.cast("int"))
    )
    return groups.withColumn("quantiles", evaluate_once(quantiles)).drop("_all")


def _quantiles_by_rank(
    rows: DataFrame, by: Sequence[str], value: str, probabilities: Sequence[Fraction]
) -> DataFrame:
    """Compute quantiles from cumulative counts. Each distinct value spans the ``_count`` ranks below ``_through``."""
    counts = materialize(
        rows.groupBy(*by, col(value).alias("_value")).agg(count("*").alias("_count"))
    )
    rank_aggs = {
        "_through": WindowAggregate("sum", col("_count")),
        "n": WindowAggregate("sum", col("_count"), whole=True),
    }
    # The range of probabilities whose quantiles may depend on this value, padded by one rank on each side.
    bounds = "struct((_through - _count - 2) / greatest(n - 1, 1) as _from, (_through + 1) / greatest(n - 1, 1) as _to)"
    candidates = (
        with_window_aggregates(counts, SeriesSpec(by, ["_value"]), rank_aggs)
        .selectExpr("*", f"inline(array({bounds}))")
        .filter(
            " or ".join(
                f"_from <= {float(p)!r}d and {float(p)!r}d <= _to"
                for p in probabilities
            )
        )
        .groupBy(*by, "n")
        .agg(sort_array(collect_list(struct("_through", "_value"))).alias("_nearby"))
    )

    def value_at_rank(rank: Column) -> Column:
        return F.filter("_nearby", lambda entry: entry["_through"] > rank)[0]["_value"]

    return candidates.select(
        *by,
        "n",
        evaluate_once(_interpolate_quantiles(probabilities, value_at_rank)).alias(
            "quantiles"
        ),
    )


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[Fraction],
    short: bool = False,
) -> DataFrame:
    """Compute the count ``n`` and an array of linearly interpolated ``quantiles`` per group, after dropping nulls.

    Set ``short`` only if every group fits in one task.
    """
    compute_quantiles = _quantiles_in_memory if short else _quantiles_by_rank
    return compute_quantiles(
        rows.filter(col(value).isNotNull()), by, value, probabilities
    )


def with_group_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[Fraction],
    derive_columns: Callable[[Column], Mapping[str, Column]],
    short: bool = False,
) -> DataFrame:
    """Drop rows with a null ``value`` and add the columns ``derive_columns`` builds from exact group quantiles."""
    derived_cols = derive_columns(col("quantiles"))

    def add_columns(df: DataFrame, fits_in_task: bool) -> DataFrame:
        if not fits_in_task:
            group_stats = exact_quantiles(df, by, value, probabilities).select(
                *by, *alias_columns(derived_cols)
            )
            return join_lookup(df, broadcast_if_small(materialize(group_stats)), by)
        group_rows = collect_list(non_key_struct(df, by)).alias("_members")
        groups = _quantiles_in_memory(
            df, by, value, probabilities, group_rows
        ).withColumns(dict(derived_cols))
        return groups.select(*by, inline("_members"), *derived_cols)

    non_null_df = rows.filter(col(value).isNotNull())
    return (
        add_columns(non_null_df, True)
        if short
        else apply_by_group_size(non_null_df, by, add_columns)
    )


def approx_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[Fraction],
    rank_error: float,
) -> DataFrame:
    """Approximate ``exact_quantiles`` using KLL sketches.

    Each estimate's rank is off by at most ``rank_error`` times ``n``. Probabilities 0 and 1 are exact. A group's
    sketches are merged in two stages so that no single task receives a sketch from every partition.
    """
    k = math.ceil(_SKETCH_ACCURACY_FACTOR / rank_error)
    sketch = kll_sketch_agg_double(col(value).cast("double"), k)
    merged = kll_merge_agg_double("_sketch", k)
    bucketed = rows.filter(col(value).isNotNull()).withColumn(
        "_share", spark_partition_id() % _SKETCH_MERGE_BUCKETS
    )
    partial_aggs = {
        "n": count("*"),
        "_min": F.min(value),
        "_max": F.max(value),
        "_sketch": sketch,
    }
    final_aggs = {
        "n": F.sum("n"),
        "_min": F.min("_min"),
        "_max": F.max("_max"),
        "_sketch": merged,
    }
    groups = (
        bucketed.groupBy(*by, "_share")
        .agg(*alias_columns(partial_aggs))
        .groupBy(*by)
        .agg(*alias_columns(final_aggs))
    )

    def resolve_quantile(p: Column, estimate: Column) -> Column:
        return when(p == 0, col("_min")).when(p == 1, col("_max")).otherwise(estimate)

    estimates = kll_sketch_get_quantile_double("_sketch", double_array(probabilities))
    quantiles = zip_with(double_array(probabilities), estimates, resolve_quantile)
    return groups.select(*by, "n", evaluate_once(quantiles).alias("quantiles"))


def quantile_edges(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    bins: int = BINS,
    short: bool = False,
) -> DataFrame:
    """Compute each group's count ``n`` and the distinct ``edges`` of its equal-frequency bins."""
    quantiles_df = exact_quantiles(rows, by, value, edge_probabilities(bins), short)
    return quantiles_df.select(
        *by, "n", choose_edges(col("quantiles"), bins).alias("edges")
    )


def with_quantile_bins(
    rows: DataFrame, columns: Mapping[str, str], bins: int = BINS
) -> DataFrame:
    """Add equal-frequency bin numbers using global bin edges. ``columns`` maps output names to source columns."""
    rounded = rows.withColumns(
        {name: denoise(source) for name, source in columns.items()}
    )
    edges_df = quantile_edges(
        unpivot_measures(rounded, [], list(columns), "name", "x"), ["name"], "x", bins
    )
    edges = {row.name: row.edges for row in edges_df.collect()}
    return rounded.withColumns(
        {
            name: bin_number(col(name), double_array(edges.get(name, [])))
            for name in columns
        }
    )


def _with_box_plot_columns(
    rows: DataFrame, by: Sequence[str], value: str, iqr_multiplier: float
) -> DataFrame:
    """Add the group's quartiles, the rounded ``_value`` and the outlier ``side``, which is null within the fences."""

    def build_box_columns(quartiles: Column) -> dict[str, Column]:
        q1, median, q3 = (quartiles[i] for i in range(3))
        low = denoise(q1 - iqr_multiplier * (q3 - q1))
        high = denoise(q3 + iqr_multiplier * (q3 - q1))
        return {"q1": q1, "median": median, "q3": q3, "_low": low, "_high": high}

    stats_df = with_group_quantiles(
        rows.withColumn("_value", denoise(value)),
        by,
        "_value",
        [*QUARTILES.values()],
        build_box_columns,
    )
    side = when(col("_value") < col("_low"), "low").when(
        col("_value") > col("_high"), "high"
    )
    return stats_df.withColumn("side", side)


def box_stats(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute box plot statistics for each group: ``n``, quartiles, whiskers and ``n_outliers``.

    Fences are ``iqr_multiplier`` IQRs below Q1 and above Q3. Whiskers end at the most extreme values within them.
    """
    inlier_value = when(col("side").isNull(), col("_value"))
    aggs = {
        "n": count("*"),
        **{name: first(name) for name in QUARTILES},
        "whisker_low": F.min(inlier_value),
        "whisker_high": F.max(inlier_value),
        "n_outliers": count("side"),
    }
    return (
        _with_box_plot_columns(rows.select(*by, value), by, value, iqr_multiplier)
        .groupBy(*by)
        .agg(*alias_columns(aggs))
    )


def find_outliers(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows outside their group's box plot fences, with ``side`` set to ``low`` or ``high``."""
    return (
        _with_box_plot_columns(rows, by, value, iqr_multiplier)
        .filter(col("side").isNotNull())
        .select(*rows.columns, "side")
    )
