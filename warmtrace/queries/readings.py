"""Queries on ``station_readings``, which can be heavily skewed toward a single station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from warmtrace.climate import (
    GAS_GROWTH,
    READING_DRIVERS,
    DEFAULT_FEATURE_CONFIG,
    STATION,
    TARGET,
)
from warmtrace.functions.binning import BINS, uniform_grid
from warmtrace.operators import associations, quantiles, windows
from warmtrace.plans import stations
from warmtrace.plans.stations import READING_KEY, READINGS
from warmtrace.sources.storage import read_input

# Maximum rank error of approximate bin edges, as a fraction of the value count.
EDGE_RANK_ERROR = 0.005


def _read_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "station_readings")


def _read_driver_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.unpivot_drivers(
        stations.deduplicate_readings(_read_station_readings(spark, data_dir))
    )


def _explode_edges(found: DataFrame, edges_col: str) -> DataFrame:
    exploded_df = found.select("*", posexplode(edges_col).alias("edge_no", "edge"))
    return exploded_df.select(STATION, "driver", "edge_no", "n", "edge")


def forward_fill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing driver values per station, without lookahead."""
    filled_df = windows.forward_fill(
        _read_station_readings(spark, data_dir), READINGS, READING_DRIVERS
    )
    return filled_df.select(*READING_KEY, *READING_DRIVERS)


def fill_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values by forward fill, then backward fill, then a default value if one is defined."""
    return stations.impute_readings(_read_station_readings(spark, data_dir))


def reading_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gas's difference from the station's previous reading."""
    return windows.difference(
        _read_station_readings(spark, data_dir), READINGS, GAS_GROWTH
    ).select(*READING_KEY, *GAS_GROWTH)


def rolling_reading_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means per station over a trailing window of 12 readings."""
    mean_cols = {
        f"{name}_ma12": name for name in ("co2_ppm", "ch4_ppb", "aerosol_aod", TARGET)
    }
    return windows.rolling_mean(
        _read_station_readings(spark, data_dir), READINGS, mean_cols, 12
    ).select(*READING_KEY, *mean_cols)


def cumulative_aerosol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled cumulative sum of aerosol optical depth per station."""
    readings_df = _read_station_readings(spark, data_dir)
    divisor = DEFAULT_FEATURE_CONFIG.haze_divisor
    cumulative_df = windows.cumulative_sum(
        readings_df, READINGS, "aerosol_aod", "cum_aerosol", divisor
    )
    return cumulative_df.select(*READING_KEY, "cum_aerosol")


def reading_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's row index, month index and derived cyclical features."""
    return stations.build_time_features(_read_station_readings(spark, data_dir))


def shift_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature lags and leads at offsets of 1 and 12 readings."""
    offsets = {
        "temp_back_12": -12,
        "temp_back_1": -1,
        "temp_ahead_1": 1,
        "temp_ahead_12": 12,
    }
    return windows.shift(
        _read_station_readings(spark, data_dir), READINGS, TARGET, offsets
    ).select(*READING_KEY, TARGET, *offsets)


def first_reading_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest reading for each station and month."""
    return stations.first_reading_per_month(_read_station_readings(spark, data_dir))


def station_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per station with growth, rolling mean and interaction features."""
    return stations.build_monthly_features(
        _read_station_readings(spark, data_dir),
        read_input(spark, data_dir, "solar_months"),
    )


def station_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each driver with temperature at 25 lags per station and flag the peak lag."""
    correlations_df = associations.lagged_correlation(
        _read_station_readings(spark, data_dir), READINGS, READING_DRIVERS, TARGET
    )
    return associations.with_peak_lag(correlations_df, [STATION])


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantile bin edges for each station and driver."""
    return _explode_edges(
        stations.compute_driver_bin_edges(_read_station_readings(spark, data_dir)),
        "edges",
    )


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bin edges for each station and driver from quantile sketches, keeping duplicate edges."""
    values_df = _read_driver_values(spark, data_dir)
    quantiles_df = quantiles.approx_quantiles(
        values_df, [STATION, "driver"], "x", uniform_grid(BINS), EDGE_RANK_ERROR
    )
    return _explode_edges(quantiles_df, "quantiles")


def assign_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading an exact quantile bin per driver, with edges computed across all stations."""
    bin_cols = dict(
        zip(("co2_bin", "ch4_bin", "n2o_bin", "aerosol_bin"), READING_DRIVERS)
    )
    readings_df = stations.deduplicate_readings(_read_station_readings(spark, data_dir))
    return quantiles.with_quantile_bins(readings_df, bin_cols).select(
        "reading_id", *bin_cols
    )


def approx_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's temperature response curve over all readings, using approximate bin edges."""
    return associations.approx_response_curves(
        _read_driver_values(spark, data_dir), ["driver"], EDGE_RANK_ERROR
    )
