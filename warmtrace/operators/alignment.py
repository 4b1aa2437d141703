"""Align time series from different sources, frequencies and regions on a common time axis.

The smaller sides of these joins grow with the number of series, so they are broadcast only if they pass a size
check. Otherwise, including time in the join keys distributes a large series across partitions by month, and
adaptive query execution splits any month that is still skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    inline,
    min_by,
    struct,
    when,
)

from warmtrace.operators.columns import column
from warmtrace.operators.ranking import first_rows
from warmtrace.operators.segments import SeriesSpec
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.operators.windows import forward_fill
from warmtrace.scratch import materialize


def align_series(
    df: DataFrame,
    on: Sequence[str],
    label_col: str,
    columns: Mapping[str, str],
    value_col: str,
    order: str,
) -> DataFrame:
    """Pivot labelled series to wide format, with ``columns`` mapping each label to its output column.

    This is equivalent to a full outer join of the series but needs only one shuffle. Duplicate keys within a series
    resolve to the first row by ``order``, even if its value is null.
    """
    pivot_exprs = [
        min_by(value_col, when(col(label_col) == label, col(order))).alias(name)
        for label, name in columns.items()
    ]
    return df.filter(col(label_col).isin(*columns)).groupBy(*on).agg(*pivot_exprs)


def enrich(panel: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left join each lookup table to the panel on their common columns."""
    for lookup in lookups:
        panel = panel.join(
            lookup, [name for name in lookup.columns if name in panel.columns], "left"
        )
    return panel


def join_by_period(
    panel: DataFrame,
    coarse_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    observed: DataFrame | None = None,
) -> DataFrame:
    """Join lower-frequency values, such as annual data, to every panel row in the same period.

    Only periods present in ``observed`` (the panel by default) are used, and missing values are forward-filled.
    The fill runs on distinct periods, so it stays small regardless of the number of rows per period.
    """
    join_keys = [*keys, period_col]
    measures = [name for name in coarse_df.columns if name not in join_keys]
    periods = (
        (panel if observed is None else observed)
        .select(*join_keys)
        .distinct()
        .join(coarse_df, join_keys, "left")
    )
    return panel.join(
        forward_fill(periods, SeriesSpec(keys, [period_col], short=True), measures),
        join_keys,
        "left",
    )


def with_shared_features(
    panel: DataFrame,
    keys: Sequence[str],
    time_col: str,
    member_col: str,
    add_features: Callable[[DataFrame, SeriesSpec], DataFrame],
    short: bool = False,
) -> DataFrame:
    """Compute features on a timeline with one row per month and add them to every member's row for that month.

    The timeline uses each month's row with the lowest ``member_col``, so differences and averages are computed
    across months, never across members.

    Set ``short`` only if all rows of a series fit in one task. Each month's members are then collected into an
    array and exploded afterwards, which avoids joining the features back to the panel.
    """
    month_keys = [*keys, time_col]
    spec = SeriesSpec(keys, [time_col], short=True)
    non_key_cols = [
        member_col,
        *(name for name in panel.columns if name not in (*month_keys, member_col)),
    ]
    if short:
        nested = panel.groupBy(*month_keys).agg(
            collect_list(struct(*map(column, non_key_cols))).alias("_members")
        )
        timeline = nested.withColumn("_lowest", array_min("_members")).select(
            *month_keys, "_members", "_lowest.*"
        )
        enriched = (
            add_features(timeline, spec)
            .drop(*non_key_cols)
            .select("*", inline("_members"))
            .drop("_members")
        )
    else:
        materialized = materialize(panel)
        timeline = materialize(
            add_features(first_rows(materialized, month_keys, [member_col]), spec).drop(
                *non_key_cols
            )
        )
        enriched = materialized.join(broadcast_if_small(timeline), month_keys)
    return enriched.select(
        *map(column, dict.fromkeys(panel.columns + enriched.columns))
    )


def select_series(
    panel: DataFrame,
    keys: Sequence[str],
    time_col: str,
    member_col: str,
    preferred: str,
) -> DataFrame:
    """Deduplicate a panel to one row per series and month, keeping only the ``preferred`` member.

    A series with no rows for that member falls back to the lowest member in each month.
    """
    is_preferred = col(member_col) == preferred
    candidates = first_rows(panel, [*keys, time_col], [~is_preferred, member_col])
    flagged = candidates.withColumn(
        "_has_preferred", bool_or(is_preferred).over(Window.partitionBy(*keys))
    )
    return flagged.filter(is_preferred | ~col("_has_preferred")).drop("_has_preferred")
