"""Exact window computations over series that are too large for one task.

A plain window sends each series to a single task. To avoid that skew, only the large series are split into segments
of similar size, at boundaries chosen from a sample. The window then runs per segment, and dependencies across
segments are handled in one of two ways:

* ``with_bounded_windows`` replicates rows near a boundary into the adjacent segment, for shifts and rolling frames;
* ``with_window_aggregates`` aggregates each segment and broadcasts the running result, for fills, sums and ranks.

Sampling only determines the boundaries. Every row is processed, and results do not depend on the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    floor,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from warmtrace.operators.columns import alias_columns, evaluate_once
from warmtrace.operators.skew import (
    IS_LARGE,
    broadcast_if_few_rows,
    find_large_groups,
    get_max_group_rows,
    join_lookup,
)
from warmtrace.session import get_shuffle_partitions

# Approximate upper bounds on the number of segments, regardless of table size.
SEGMENTS_PER_PARTITION = 4
MAX_SEGMENTS = 20_000

_SAMPLES_PER_SEGMENT = 64
_HOT_KEY_SAMPLE_THRESHOLD = 4
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SeriesSpec:
    """The partitioning and ordering of the series in a table.

    ``keys`` identify a series and may be empty; the non-null ``order`` columns sort its rows. If ``copies`` is set,
    rows with the same keys and order values are deduplicated; otherwise the input must have no such duplicates.
    Set ``short`` to skip segmentation when every series is known to fit in a task, e.g. with one row per month.
    """

    keys: Sequence[str]
    order: Sequence[str]
    copies: bool = False
    short: bool = False

    @property
    def position(self) -> list[str]:
        """The columns that identify a row."""
        return [*self.keys, *self.order]

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and any ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate of ``value`` that can be computed per segment and merged. Nulls are ignored.

    ``kind`` is ``first``, ``last`` or ``sum``. The frame covers the rows up to and including the current one, or
    the entire series if ``whole`` is set.
    """

    kind: str
    value: Column
    whole: bool = False

    def over(self, value: Column, window: WindowSpec, frame_end: int) -> Column:
        """Aggregate over an ordered window of either rows or per-segment results."""
        frame = window.rowsBetween(
            Window.unboundedPreceding,
            Window.unboundedFollowing if self.whole else frame_end,
        )
        if self.kind == "sum":
            return F.sum(value).over(frame)
        return {"first": first, "last": last}[self.kind](value, ignorenulls=True).over(
            frame
        )

    def of_group(self, order: Sequence[str]) -> Column:
        """Aggregate unordered rows, using a function that supports partial aggregation before the shuffle."""
        if self.kind == "sum":
            return F.sum(self.value)
        sort_key = when(self.value.isNotNull(), struct(*order))
        return {"first": min_by, "last": max_by}[self.kind](self.value, sort_key)

    def combine(self, carry: Column, own: Column) -> Column:
        """Merge a segment's own result with the carry-over from the other segments."""
        if self.whole or self.kind == "first":
            return coalesce(carry, own)
        return (
            coalesce(own + carry, own, carry)
            if self.kind == "sum"
            else coalesce(own, carry)
        )


@dataclass(frozen=True)
class _BoundaryStats:
    """The number of segment boundaries and of large series that may contain them."""

    count: int
    n_long: int


def _with_zone(rows: DataFrame, position: Column, markers: Sequence[str]) -> DataFrame:
    """Add ``_zone``, the number of ``markers`` (sorted, JSON-encoded positions) at or before each row's position.

    Each boundary has three markers: itself and one a few rows to either side. Zones 1, 4, 7, ... thus lie just
    before a boundary and zones 2, 5, 8, ... just after one. The binary search uses one projection per step, because
    a higher-order function would be interpreted, at several times the cost.
    """
    rows = rows.withColumns({"_sought": position, "_zone": lit(0)})
    markers_schema = ArrayType(rows.schema["_sought"].dataType)
    zone = col("_zone")
    for bit in reversed(range(len(markers).bit_length())):
        midpoints = ",".join(markers[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = get(
            from_json(lit(f"[{midpoints}]"), markers_schema, _LOSSLESS_JSON_OPTIONS),
            zone,
        )
        rows = rows.withColumn(
            "_zone", 2 * zone + when(midpoint <= col("_sought"), 1).otherwise(0)
        )
    # Block predicate pushdown: a filter on the zone would double in size with each projection.
    return rows.drop("_sought").withColumn("_zone", evaluate_once(zone))


def _repartition_by_segment(
    rows: DataFrame, series: SeriesSpec, boundaries: _BoundaryStats
) -> DataFrame:
    """Repartition by segment. The partition count is fixed so Spark cannot coalesce segments that compress well."""
    if series.keys:
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *series.keys, "_segment"
        )
    return rows.repartitionById(boundaries.count + 1, "_segment")


def _owning_segment() -> Column:
    return floor((col("_zone") + 1) / 3).cast("int")


def _split_into_segments(
    rows: DataFrame, series: SeriesSpec, reach: int
) -> tuple[DataFrame, _BoundaryStats | None]:
    """Choose boundaries for any large series, with markers at least ``reach`` rows away, and add each row's zone.

    Duplicates are normally dropped inside the window, which saves a shuffle. A boundary cannot separate duplicates
    of one row, though, so if the sample reveals a hot key the rows are deduplicated here by a partial aggregation.
    """
    large_groups = None if series.short else find_large_groups(rows, series.keys)
    if large_groups is None:
        return rows, None

    spark = rows.sparkSession
    max_segments = min(
        SEGMENTS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SEGMENTS
    )
    rows_per_segment = max(
        large_groups.n_rows / max_segments, get_max_group_rows(spark) / 2
    )

    # Sampled positions are real rows, so an offset of `reach` samples from a boundary spans at least `reach` rows.
    stride = _SAMPLES_PER_SEGMENT + 16 * reach
    window = series.window()
    position = struct(*series.position)
    before = lag(position, reach).over(window)
    after = lead(position, reach).over(window)
    starts_segment = (row_number().over(window) % stride == 0) & after.isNotNull()
    sample = (
        large_groups.split(rows)[1]
        .select(*series.position)
        .sample(fraction=min(1.0, stride / rows_per_segment), seed=0)
        .groupBy(*series.position)
        .agg(F.count("*").alias("_hits"))
        .withColumn("_marks", when(starts_segment, array(before, position, after)))
    )
    sorted_markers = sort_array(flatten(collect_list("_marks")))
    json_markers = transform(
        sorted_markers, lambda marker: to_json(marker, _LOSSLESS_JSON_OPTIONS)
    )
    max_sample_count, markers = sample.agg(F.max("_hits"), json_markers).collect()[0]

    if series.copies and (max_sample_count or 0) >= _HOT_KEY_SAMPLE_THRESHOLD:
        rows = rows.dropDuplicates(series.position)
    if not markers:
        return rows, None
    return _with_zone(
        large_groups.mark(rows), when(col(IS_LARGE), position), markers
    ), _BoundaryStats(len(markers) // 3, large_groups.count)


def _deduplicate_in_window(
    rows: DataFrame, series: SeriesSpec, window: WindowSpec
) -> DataFrame:
    if not series.copies:
        return rows
    is_duplicate = reduce(
        and_, (lag(name).over(window) == col(name) for name in series.order)
    )
    return (
        rows.withColumn("_is_copy", is_duplicate)
        .filter("_is_copy is not true")
        .drop("_is_copy")
    )


def with_bounded_windows(
    rows: DataFrame,
    series: SeriesSpec,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``back`` preceding and ``ahead`` following rows."""
    rows, boundaries = _split_into_segments(rows, series, max(back, ahead))
    if boundaries is None:
        window = series.window()
        return _deduplicate_in_window(rows, series, window).withColumns(
            dict(columns(window))
        )

    zone = col("_zone")
    owning_segment = _owning_segment()
    window = series.window("_segment")
    target_segments = (
        when((zone % 3 == 1) & lit(back > 0), array(owning_segment, owning_segment + 1))
        .when(
            (zone % 3 == 2) & lit(ahead > 0), array(owning_segment, owning_segment - 1)
        )
        .otherwise(array(owning_segment))
    )
    partitioned = _repartition_by_segment(
        rows.withColumn("_segment", explode(target_segments)), series, boundaries
    )
    windowed = _deduplicate_in_window(partitioned, series, window).withColumns(
        dict(columns(window))
    )
    return windowed.filter(col("_segment") == owning_segment).drop(
        "_zone", "_segment", IS_LARGE
    )


def with_window_aggregates(
    rows: DataFrame, series: SeriesSpec, *steps: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Add a column for each aggregate. Later steps may use the columns of earlier ones; all share one shuffle.

    A series without keys is returned globally sorted across partitions.
    """
    rows, boundaries = _split_into_segments(rows, series, reach=0)
    window, totals_input, needs_dedup = series.window(), rows, series.copies
    if boundaries is not None:
        # Compute segment totals from the pre-shuffle rows until a step depends on a window result.
        totals_input = rows.withColumn("_segment", _owning_segment()).drop("_zone")
        rows, window = _repartition_by_segment(
            totals_input, series, boundaries
        ), series.window("_segment")

    for aggregates in steps:
        # Duplicates inflate sums, so drop them first. First and last are unaffected and deduplicate in the same pass.
        if needs_dedup and any(agg.kind == "sum" for agg in aggregates.values()):
            rows = totals_input = _deduplicate_in_window(rows, series, window)
            needs_dedup = False
        rows = rows.withColumns(
            {name: agg.over(agg.value, window, 0) for name, agg in aggregates.items()}
        )
        if needs_dedup:
            rows = _deduplicate_in_window(rows, series, window)
            needs_dedup = False
        if boundaries is not None:
            rows = totals_input = _merge_segment_aggregates(
                rows,
                totals_input.filter(IS_LARGE),
                series,
                aggregates,
                boundaries.count + boundaries.n_long,
            )
    return rows.drop("_segment", IS_LARGE)


def _merge_segment_aggregates(
    partial_results: DataFrame,
    large_rows: DataFrame,
    series: SeriesSpec,
    aggregates: Mapping[str, WindowAggregate],
    n_segments: int,
) -> DataFrame:
    """Merge each segment's partial aggregates with the carry-over from the others, joined as one row per segment."""
    segment_keys = [*series.keys, "_segment"]
    window = Window.partitionBy(*series.keys).orderBy("_segment")
    total_exprs = {
        f"_total_{name}": agg.of_group(series.order) for name, agg in aggregates.items()
    }
    carry_exprs = {
        name: agg.over(col(f"_total_{name}"), window, -1)
        for name, agg in aggregates.items()
    }
    carry = (
        large_rows.groupBy(*segment_keys)
        .agg(*alias_columns(total_exprs))
        .select(*segment_keys, struct(*alias_columns(carry_exprs)).alias("_carry"))
    )
    merged_exprs = {
        name: agg.combine(col("_carry")[name], col(name))
        for name, agg in aggregates.items()
    }
    return (
        join_lookup(
            partial_results, broadcast_if_few_rows(carry, n_segments), segment_keys
        )
        .withColumns(merged_exprs)
        .drop("_carry")
    )
