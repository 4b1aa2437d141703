"""Fills, differences, moving averages and other window operators over ordered series.

Frames are row-based, not time-based, and missing values are nulls. Large series are distributed across tasks; see
``warmtrace.operators.segments``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    explode,
    first,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
)

from warmtrace.functions.calendar import month_index, months_since_january
from warmtrace.operators.segments import (
    WindowAggregate,
    SeriesSpec,
    with_window_aggregates,
    with_bounded_windows,
)


def forward_fill(
    rows: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill gaps of any length with the last non-null value. Leading nulls are kept to avoid lookahead."""
    return with_window_aggregates(
        rows, series, {name: WindowAggregate("last", col(name)) for name in columns}
    )


def fill_gaps(
    rows: DataFrame, series: SeriesSpec, defaults: Mapping[str, float | None]
) -> DataFrame:
    """Forward-fill and then backward-fill each column, using its default where a series is entirely null.

    The backward fill uses later rows. Use ``forward_fill`` where leakage of future data must be avoided.
    """
    last_aggs = {name: WindowAggregate("last", col(name)) for name in defaults}
    first_aggs = {
        f"_first_{name}": WindowAggregate("first", col(name), whole=True)
        for name in defaults
    }
    fill_exprs = {
        name: coalesce(name, f"_first_{name}", lit(default))
        for name, default in defaults.items()
    }
    return (
        with_window_aggregates(rows, series, last_aggs | first_aggs)
        .withColumns(fill_exprs)
        .drop(*first_aggs)
    )


def difference(
    rows: DataFrame, series: SeriesSpec, columns: Mapping[str, str], fill: float = 0.0
) -> DataFrame:
    """Add the first difference for each ``output: source`` column pair, or ``fill`` if either value is missing."""

    def build_diff_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: coalesce(col(source) - lag(source).over(window), lit(fill))
            for name, source in columns.items()
        }

    return with_bounded_windows(rows, series, build_diff_columns, back=1)


def rolling_mean(
    rows: DataFrame, series: SeriesSpec, columns: Mapping[str, str], length: int = 12
) -> DataFrame:
    """Add a trailing mean over up to ``length`` rows for each ``output: source`` column pair, ignoring nulls."""
    lookback = max(length - 1, 0)

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: avg(source).over(window.rowsBetween(-lookback, 0))
            for name, source in columns.items()
        }

    return with_bounded_windows(rows, series, build_mean_columns, back=lookback)


def shift(
    rows: DataFrame, series: SeriesSpec, source: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Add a shifted ``source`` column for each ``output: offset`` pair. Positive offsets lead; negative ones lag."""

    def build_shifted_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(source, offset).over(window) for name, offset in offsets.items()
        }

    return with_bounded_windows(
        rows,
        series,
        build_shifted_columns,
        back=-min(0, *offsets.values()),
        ahead=max(0, *offsets.values()),
    )


def cumulative_sum(
    rows: DataFrame, series: SeriesSpec, source: str, name: str, divisor: float = 1.0
) -> DataFrame:
    """Add the running total divided by ``divisor``. A null input yields null for that row without resetting the total."""
    summed = with_window_aggregates(
        rows, series, {"_total": WindowAggregate("sum", col(source))}
    )
    return summed.withColumn(
        name, when(col(source).isNotNull(), col("_total") / divisor)
    ).drop("_total")


def row_index(
    rows: DataFrame, series: SeriesSpec, name: str = "row_index"
) -> DataFrame:
    """Add a zero-based row index within each series.

    Without series keys the whole table is indexed, and its partitions then hold consecutive index ranges.
    """
    return with_window_aggregates(
        rows, series, {name: WindowAggregate("sum", lit(1))}
    ).withColumn(name, col(name) - 1)


def time_indexes(
    rows: DataFrame,
    series: SeriesSpec,
    position: str,
    months: str,
    origin_year: int | None = None,
) -> DataFrame:
    """Add two time indexes: the row's zero-based ``position``, and the calendar ``months`` since an origin.

    The origin is January of ``origin_year``, by default the series' first year. Time is the first order column.
    """
    time_col = series.order[0]
    aggregates = {
        position: WindowAggregate("sum", lit(1)),
        months: WindowAggregate("first", year(time_col)),
    }
    origin = col(months) if origin_year is None else lit(origin_year)
    return with_window_aggregates(rows, series, aggregates).withColumns(
        {position: col(position) - 1, months: months_since_january(time_col, origin)}
    )


def insert_missing_months(
    rows: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Insert a row for each missing month between the first and last month of each series.

    The input must have one row per series and month. Inserted rows are null apart from their keys and time.
    ``observed`` flags the original rows, and ``month_no`` is the zero-based month index within the series.
    """
    window = SeriesSpec(keys, [time_col]).window()
    month = month_index(time_col)
    exploded = rows.withColumns(
        {
            "_gap": coalesce(lead(month).over(window) - month - 1, lit(0)),
            "month_no": month - first(month).over(window),
        }
    ).withColumn("_step", explode(sequence(lit(0), "_gap")))
    offset = col("_step")
    measure_cols = {
        name: when(offset == 0, col(name))
        for name in rows.columns
        if name not in (*keys, time_col)
    }
    calendar_cols = {
        time_col: add_months(time_col, offset),
        "month_no": col("month_no") + offset,
        "observed": offset == 0,
    }
    return exploded.withColumns(measure_cols | calendar_cols).drop("_gap", "_step")
