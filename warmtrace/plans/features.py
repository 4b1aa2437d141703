"""Feature engineering: build the model feature table from a merged panel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from warmtrace.climate import (
    DATE,
    FEATURE_CATALOG,
    GAS_GROWTH,
    PANEL_DRIVERS,
    REGION,
    DEFAULT_FEATURE_CONFIG,
    STUDY,
    TARGET,
    YEARLY_MEASURES,
    FeatureConfig,
)
from warmtrace.functions.regressors import (
    centered_interaction,
    cyclic_encoding,
    flag_level,
    harmonic,
)
from warmtrace.operators import windows
from warmtrace.operators.alignment import with_shared_features
from warmtrace.operators.columns import (
    column,
    drop_incomplete,
    ensure_columns,
    find_columns,
)
from warmtrace.operators.events import event_window_flag
from warmtrace.operators.segments import SeriesSpec
from warmtrace.operators.skew import apply_by_group_size
from warmtrace.sources.storage import SchemaMismatchError

SERIES_IDS = (STUDY, "series_id")
DEFAULT_FEATURES = tuple(FEATURE_CATALOG)

# Columns to impute, mapped to the default used when a series has no values for the column.
IMPUTATION_DEFAULTS = {
    "ch4_ppb": None,
    "n2o_ppb": None,
    "co2_emissions_gt": 0.0,
    "land_use_gt": 0.0,
}
SMOOTHED_COLUMNS = ("co2_ppm", "ch4_ppb", "solar_w_m2", "aerosol_aod")


def row_key(panel: DataFrame) -> list[str]:
    """Return the key columns that identify a row: study or series ID, region (if present) and date."""
    return find_columns(panel, names=(*SERIES_IDS, REGION, DATE))


def aerosol_proxy(recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> Column:
    """Return a proxy for aerosol optical depth based on ``volcanic_flag``."""
    return flag_level(
        col("volcanic_flag"), recipe.eruption_haze, recipe.background_haze
    )


def enso_proxy(
    position: Column, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> Column:
    """Return a harmonic proxy for the ENSO cycle, given a row's position in its series."""
    return harmonic(
        position, recipe.enso_amplitude, recipe.enso_period, recipe.enso_phase
    )


def co2_x_solar(recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> Column:
    """Return the centered interaction term of ``co2_ppm`` and ``solar_w_m2``."""
    return centered_interaction(
        col("co2_ppm"), col("solar_w_m2"), recipe.co2_baseline, recipe.solar_baseline
    )


def prepare_panel(
    panel: DataFrame,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    fits_in_task: bool = False,
) -> DataFrame:
    """Deduplicate rows, impute missing values, and add ``volcanic_flag`` and ``aerosol_aod`` if absent.

    Gaps are filled within each study, ordered by date and region. Leading gaps are backfilled, because methane and
    nitrous oxide records often start decades after the others. Set ``fits_in_task`` only if every study fits in a
    single task. Extra columns are passed through unless their name collides with a derived feature.
    """
    id_cols = find_columns(panel, names=SERIES_IDS)
    order_cols = find_columns(panel, names=(DATE, REGION))
    series = SeriesSpec(id_cols, order_cols, copies=True, short=fits_in_task)
    panel = ensure_columns(
        panel, dict.fromkeys(YEARLY_MEASURES, lit(None).cast("double"))
    )
    panel = windows.fill_gaps(panel, series, IMPUTATION_DEFAULTS)
    panel = ensure_columns(
        panel,
        {
            "volcanic_flag": event_window_flag(
                DATE, recipe.eruptions, recipe.eruption_months
            )
        },
    )
    panel = ensure_columns(panel, {"aerosol_aod": aerosol_proxy(recipe)})
    base_cols = [
        *row_key(panel),
        "year",
        "month",
        TARGET,
        *PANEL_DRIVERS,
        "volcanic_flag",
        "aerosol_aod",
    ]
    return panel.select(
        *base_cols,
        *map(column, find_columns(panel, exclude=[*base_cols, *FEATURE_CATALOG])),
    )


def _timeline_features(
    timeline: DataFrame, series: SeriesSpec, recipe: FeatureConfig
) -> DataFrame:
    """Derive the features that depend on earlier months. All the windows share one shuffle and one sort."""
    return (
        timeline.transform(
            windows.time_indexes, series, "_position", "months_since_1960"
        )
        .transform(windows.difference, series, GAS_GROWTH)
        .transform(
            windows.rolling_mean,
            series,
            {f"{name}_ma12": name for name in SMOOTHED_COLUMNS},
            12,
        )
        .transform(
            windows.cumulative_sum,
            series,
            "aerosol_aod",
            "cum_aerosol",
            recipe.haze_divisor,
        )
        .withColumns(
            {
                "enso_proxy": enso_proxy(col("_position"), recipe),
                "co2_x_solar": co2_x_solar(recipe),
            }
        )
        .drop("_position")
    )


def engineer_features(
    prepared_df: DataFrame,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    fits_in_task: bool = False,
    required: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Add the 13 derived features to a prepared panel and drop rows missing the target or a ``required`` feature.

    All regions on a date share the values of the first region in sort order. Despite its name,
    ``months_since_1960`` counts from January of each series' first year.
    """
    id_cols = find_columns(prepared_df, names=SERIES_IDS)
    derive_features = partial(_timeline_features, recipe=recipe)
    if REGION in prepared_df.columns:
        derived_df = with_shared_features(
            prepared_df, id_cols, DATE, REGION, derive_features, fits_in_task
        )
    else:
        derived_df = derive_features(
            prepared_df, SeriesSpec(id_cols, [DATE], short=True)
        )
    features_df = derived_df.withColumns(cyclic_encoding("month", col("month")))
    if invalid_cols := sorted(
        set(required) - set(find_columns(features_df, numeric=True, exclude=[TARGET]))
    ):
        raise SchemaMismatchError(
            f"the features {invalid_cols} are absent from the panel or are not numeric drivers"
        )
    return drop_incomplete(features_df, [TARGET, *required])


def panel_features(
    panel: DataFrame,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    required: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Build the feature table from a merged panel, with or without regions.

    A study that fits in a single task is shuffled once for all steps. Its rows stay co-located in the result, so
    downstream per-study aggregations do almost all of their work map-side.
    """

    def build_features(studies_df: DataFrame, fits_in_task: bool) -> DataFrame:
        return engineer_features(
            prepare_panel(studies_df, recipe, fits_in_task),
            recipe,
            fits_in_task,
            required,
        )

    return apply_by_group_size(
        panel, find_columns(panel, names=SERIES_IDS), build_features
    )
