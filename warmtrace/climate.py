"""Shared definitions for the climate tables: column names, model features and feature engineering parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

STUDY = "study_id"
REGION = "region"
DATE = "date"
TARGET = "temp_anomaly_c"
HEADLINE_REGION = "Global"

REGIONAL_SERIES = (STUDY, REGION)
PANEL_KEY = (*REGIONAL_SERIES, DATE)
GAS_COLUMNS = {"co2": "co2_ppm", "ch4": "ch4_ppb", "n2o": "n2o_ppb"}
GASES = tuple(GAS_COLUMNS.values())
GAS_GROWTH = {f"{gas}_growth": column for gas, column in GAS_COLUMNS.items()}
YEARLY_MEASURES = ("co2_emissions_gt", "land_use_gt")
PANEL_DRIVERS = (*GASES, "solar_w_m2", *YEARLY_MEASURES)
PANEL_COLUMNS = (*PANEL_KEY, "year", "month", TARGET, *PANEL_DRIVERS)

# Measures that a usable panel row must have, and the minimum row count for a study to be reliable.
REQUIRED_MEASURES = (TARGET, "co2_ppm")
MIN_REQUIRED_ROWS = 1000

STATION = "station_id"
READING_DRIVERS = (*GASES, "aerosol_aod")
READING_MEASURES = (*READING_DRIVERS, TARGET)

# Maps each feature to its forcing category, in model input order.
FEATURE_CATALOG = {
    "co2_ppm": "GHG",
    "ch4_ppb": "GHG",
    "n2o_ppb": "GHG",
    "solar_w_m2": "Solar",
    "aerosol_aod": "Natural",
    "co2_emissions_gt": "GHG",
    "land_use_gt": "GHG",
    "volcanic_flag": "Natural",
    "months_since_1960": "Temporal",
    "co2_growth": "GHG",
    "ch4_growth": "GHG",
    "n2o_growth": "GHG",
    "co2_ppm_ma12": "GHG",
    "ch4_ppb_ma12": "GHG",
    "solar_w_m2_ma12": "Solar",
    "aerosol_aod_ma12": "Natural",
    "cum_aerosol": "Natural",
    "enso_proxy": "Natural",
    "co2_x_solar": "GHG",
    "month_sin": "Seasonal",
    "month_cos": "Seasonal",
}

# Features that only encode time. They are predictive but have no explanatory value.
CALENDAR_FEATURES = ("months_since_1960", "month_sin", "month_cos")

# Irradiance varies by a few parts in ten thousand around this level.
BASELINE_LEVELS = {"solar_w_m2": 1361.0, "solar_w_m2_ma12": 1361.0}

MODELS = ("Linear Regression", "Ridge Regression", "Random Forest", "Gradient Boosting")
IMPORTANCE_METHODS = (
    "linear_std_coef",
    "random_forest",
    "gradient_boosting",
    "permutation",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters used to compute the derived features."""

    # Eruption dates of Agung, El Chichón and Pinatubo, and the assumed duration of their aerosol effect.
    eruptions: tuple[date, ...] = (date(1963, 3, 1), date(1982, 4, 1), date(1991, 6, 1))
    eruption_months: int = 24
    # Aerosol optical depth during and outside an eruption, and the divisor that scales its cumulative sum.
    eruption_haze: float = 0.15
    background_haze: float = 0.08
    haze_divisor: float = 100.0
    # Sinusoidal proxy for the El Niño cycle; the period is measured in rows.
    enso_amplitude: float = 0.15
    enso_period: float = 57.0
    enso_phase: float = 0.8
    # Baselines used to center carbon dioxide and irradiance in their interaction term.
    co2_baseline: float = 315.0
    solar_baseline: float = 1361.0


DEFAULT_FEATURE_CONFIG = FeatureConfig()
