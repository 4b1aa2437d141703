"""Transformations of raw station readings: long, irregular time series that are not yet aggregated by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from warmtrace.climate import (
    DATE,
    GASES,
    READING_DRIVERS,
    READING_MEASURES,
    STATION,
    TARGET,
)
from warmtrace.functions.calendar import calendar_parts, month_index, month_of
from warmtrace.functions.regressors import cyclic_encoding
from warmtrace.operators import windows
from warmtrace.operators.alignment import enrich
from warmtrace.operators.columns import alias_columns, unpivot_measures
from warmtrace.operators.quantiles import quantile_edges
from warmtrace.operators.ranking import first_rows
from warmtrace.operators.segments import SeriesSpec
from warmtrace.operators.skew import (
    broadcast_if_small,
    apply_by_group_size,
    deduplicate_within_groups,
)
from warmtrace.plans.features import co2_x_solar, enso_proxy

READINGS = SeriesSpec([STATION], ["measured_at", "reading_id"], copies=True)
READING_KEY = ("reading_id", STATION, "measured_at")

# Defaults for measures that a station never reports: zero for aerosol optical depth, null for gas concentrations.
FILL_DEFAULTS = {**dict.fromkeys(GASES), "aerosol_aod": 0.0}


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate redelivered readings by ``reading_id``."""
    if readings.isStreaming:
        return readings.dropDuplicates(["reading_id"])
    return deduplicate_within_groups(readings, [STATION], ["reading_id"])


def impute_readings(readings: DataFrame) -> DataFrame:
    """Impute nulls from the station's other readings where possible. ``n_filled`` counts imputed values per row."""
    n_non_null = sum(col(name).isNotNull().cast("int") for name in FILL_DEFAULTS)
    filled = windows.fill_gaps(
        readings.withColumn("_n_before", n_non_null), READINGS, FILL_DEFAULTS
    )
    return filled.select(
        *READING_KEY, *FILL_DEFAULTS, (n_non_null - col("_n_before")).alias("n_filled")
    )


def build_time_features(readings: DataFrame) -> DataFrame:
    """Compute each reading's row and month index within its series, along with the periodic regressors."""
    periodic = {
        "enso_proxy": enso_proxy(col("row_index")),
        **cyclic_encoding("month", F.month("measured_at")),
    }
    indexed = windows.time_indexes(readings, READINGS, "row_index", "months_since")
    return indexed.select(
        *READING_KEY, "row_index", "months_since", *alias_columns(periodic)
    )


def unpivot_drivers(readings: DataFrame) -> DataFrame:
    """Unpivot to one row per reading and ``driver``, with the driver value as ``x`` and the temperature as ``y``."""
    return unpivot_measures(
        readings.withColumnRenamed(TARGET, "y"),
        [STATION, "y"],
        READING_DRIVERS,
        "driver",
        "x",
    )


def compute_driver_bin_edges(readings: DataFrame) -> DataFrame:
    """Compute the value count ``n`` and the exact quantile bin ``edges`` per station and driver."""

    def compute_edges(df: DataFrame, short: bool) -> DataFrame:
        values = unpivot_drivers(df.dropDuplicates([STATION, "reading_id"]))
        return quantile_edges(values, [STATION, "driver"], "x", short=short)

    return apply_by_group_size(readings, [STATION], compute_edges)


def first_reading_per_month(readings: DataFrame) -> DataFrame:
    """Return the earliest reading per station and month, keeping all of its measures even if some are null."""
    month = month_of("measured_at").alias(DATE)
    with_month = readings.select(
        STATION, month, "reading_id", "measured_at", *READING_MEASURES
    )
    return first_rows(with_month, [STATION, DATE], READINGS.order)


def monthly_means(readings: DataFrame) -> DataFrame:
    """Average the readings per station and month, and count late arrivals (received after their month ended).

    Supports streaming input.
    """
    counts = {
        "n_readings": count("*"),
        "n_late": count_if(month_index("received_at") > month_index("measured_at")),
    }
    means = {name: avg(name) for name in READING_MEASURES}
    return (
        deduplicate_readings(readings)
        .groupBy(STATION, month_of("measured_at").alias(DATE))
        .agg(*alias_columns(counts | means))
    )


def build_monthly_features(readings: DataFrame, solar: DataFrame) -> DataFrame:
    """Resample each station to a continuous monthly series, with carbon dioxide features and solar irradiance.

    Months without readings are filled with the nearest carbon dioxide level, but their temperature stays null.
    """
    monthly_series = SeriesSpec([STATION], [DATE], short=True)
    value_cols = ["n_readings", TARGET, "co2_ppm"]
    resampled = (
        windows.insert_missing_months(
            monthly_means(readings).select(STATION, DATE, *value_cols), [STATION], DATE
        )
        .fillna(0, ["n_readings"])
        .transform(windows.fill_gaps, monthly_series, {"co2_ppm": None})
        .transform(windows.difference, monthly_series, {"co2_growth": "co2_ppm"})
        .transform(
            windows.rolling_mean, monthly_series, {"co2_ppm_ma12": "co2_ppm"}, 12
        )
    )
    return enrich(
        resampled.withColumns(calendar_parts(DATE)), broadcast_if_small(solar)
    ).select(
        STATION,
        DATE,
        *value_cols,
        "solar_w_m2",
        "co2_growth",
        "co2_ppm_ma12",
        co2_x_solar().alias("co2_x_solar"),
    )
