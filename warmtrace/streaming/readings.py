"""Streaming jobs for station readings, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from warmtrace.climate import DATE, DEFAULT_FEATURE_CONFIG, STATION
from warmtrace.operators.columns import alias_columns, create_local_dataframe
from warmtrace.operators.ranking import top_k
from warmtrace.plans import stations
from warmtrace.scratch import materialize
from warmtrace.sources.keyed import KeyedTable
from warmtrace.streaming.runner import StreamingJob, build_upsert_job

MAX_RECENT_READINGS = 12

# State stored alongside each station's features, so that the next batch can be merged incrementally.
STATE_COLUMNS = ("aerosol_sum", "last_with_co2", "recent", "batch_id")


def monthly_means(readings: DataFrame, folder: str) -> StreamingJob:
    """Incrementally update each station's monthly means. A late reading updates the month it belongs to."""
    return build_upsert_job(stations.monthly_means(readings), [DATE, STATION], folder)


def _compute_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Reduce deduplicated readings to bounded-size partial aggregates. Both reductions start map-side."""
    reading = struct(*stations.READINGS.order, "co2_ppm")
    totals = readings.groupBy(STATION).agg(
        count("*").alias("n_readings"),
        F.sum("aerosol_aod").alias("aerosol_sum"),
        F.max(when(col("co2_ppm").isNotNull(), reading)).alias("last_with_co2"),
    )
    latest = top_k(
        readings,
        [STATION],
        [desc(name) for name in stations.READINGS.order],
        MAX_RECENT_READINGS,
    )
    return totals.unionByName(
        latest.select(STATION, array(reading).alias("recent")), allowMissingColumns=True
    )


def _array_mean(values: Column) -> Column:
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )


def _merge_partial_aggregates(partials: DataFrame, batch_id: int) -> DataFrame:
    """Merge each station's few partial aggregates, including its stored state, and derive its features."""
    recent = F.slice(
        sort_array(flatten(collect_list("recent")), asc=False), 1, MAX_RECENT_READINGS
    )
    merged = partials.groupBy(STATION).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("aerosol_sum").alias("aerosol_sum"),
        F.max("last_with_co2").alias("last_with_co2"),
        recent.alias("recent"),
        lit(batch_id).cast("long").alias("batch_id"),
    )
    latest = get("recent", 0)
    previous = get("recent", 1)
    features = {
        "reading_id": latest["reading_id"],
        "measured_at": latest["measured_at"],
        "co2_last": col("last_with_co2.co2_ppm"),
        "co2_growth": coalesce(latest["co2_ppm"] - previous["co2_ppm"], lit(0.0)),
        "co2_ppm_ma12": _array_mean(col("recent.co2_ppm")),
        "cum_aerosol": col("aerosol_sum") / DEFAULT_FEATURE_CONFIG.haze_divisor,
    }
    return merged.select(
        STATION, "n_readings", *alias_columns(features), *STATE_COLUMNS
    )


def station_features(readings: DataFrame, folder: str) -> StreamingJob:
    """Maintain one row per station with its latest CO2 level, growth, trailing mean and cumulative aerosol load.

    A late reading can only evict others from a station's latest twelve, so the state needs only those twelve and a
    few totals. Each row records the last batch that updated it and is skipped on replay, making updates idempotent.
    """
    empty_readings = create_local_dataframe(readings.sparkSession, [], readings.schema)
    table = KeyedTable.like(
        _merge_partial_aggregates(_compute_partial_aggregates(empty_readings), 0),
        f"{folder}/table",
        [STATION],
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        state = materialize(table.read(near=batch))
        already_applied = col("batch_id") >= batch_id
        updates = _compute_partial_aggregates(batch).join(
            state.filter(already_applied), STATION, "left_anti"
        )
        table.replace(
            _merge_partial_aggregates(
                state.filter(~already_applied).unionByName(
                    updates, allowMissingColumns=True
                ),
                batch_id,
            )
        )

    return StreamingJob(
        stations.deduplicate_readings(readings), merge_batch, table, folder
    )
