"""Feature table analyses: per-study warming trends and relationships between temperature and its top drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from warmtrace.climate import (
    DATE,
    FEATURE_CATALOG,
    GASES,
    HEADLINE_REGION,
    PANEL_KEY,
    REGION,
    BASELINE_LEVELS,
    STUDY,
    TARGET,
)
from warmtrace.functions.binning import equal_width_bin
from warmtrace.functions.calendar import year_fraction
from warmtrace.functions.labels import level_number, metric_label
from warmtrace.functions.statistics import fit_line
from warmtrace.operators import associations
from warmtrace.operators.alignment import select_series
from warmtrace.operators.columns import (
    to_double_array,
    filter_equals,
    find_columns,
    alias_columns,
)
from warmtrace.operators.ranking import top_k_signed
from warmtrace.operators.segments import SeriesSpec
from warmtrace.operators.skew import (
    broadcast_if_small,
    apply_by_group_size,
    deduplicate_within_groups,
    join_per_group,
)
from warmtrace.operators.windows import rolling_mean
from warmtrace.plans.scores import N_TOP_DRIVERS
from warmtrace.scratch import materialize

LINE_POINTS = 200
SCATTER_CELLS = 20


def candidate_features(
    features: DataFrame, feature_order: list[str] | None = None
) -> list[str]:
    """List numeric columns except the study ID, year, month and target, starting with those in ``feature_order``."""
    numeric_cols = find_columns(
        features, numeric=True, exclude=(STUDY, "year", "month", TARGET)
    )
    return list(
        dict.fromkeys(
            [name for name in feature_order or FEATURE_CATALOG if name in numeric_cols]
            + numeric_cols
        )
    )


def series_trend(features: DataFrame) -> DataFrame:
    """Return each study's headline series: gas concentrations, temperature and its 12-row rolling mean."""

    def compute_trend(studies_df: DataFrame, _: bool) -> DataFrame:
        headline_df = select_series(studies_df, [STUDY], DATE, REGION, HEADLINE_REGION)
        return rolling_mean(
            headline_df,
            SeriesSpec([STUDY], [DATE], short=True),
            {"temp_ma12": TARGET},
            12,
        )

    return apply_by_group_size(
        features.select(*PANEL_KEY, *GASES, TARGET), [STUDY], compute_trend
    )


def warming_trends(panel: DataFrame) -> DataFrame:
    """Compute the linear trend in degrees per decade and its correlation coefficient for each study and region."""
    fit = fit_line(year_fraction(DATE), col(TARGET), level=2000.0)
    aggs = {
        "n": fit["n"],
        "first_date": F.min(DATE),
        "last_date": F.max(DATE),
        "warming_per_decade": fit["slope"] * 10,
        "r": fit["r"],
    }
    return (
        deduplicate_within_groups(panel, [STUDY, REGION], [DATE])
        .groupBy(STUDY, REGION)
        .agg(*alias_columns(aggs))
    )


def correlations_and_scores(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Correlate each candidate feature with temperature per study and left join its permutation importance."""
    fits = associations.line_fits(
        features, [STUDY], candidate_features(features), TARGET, BASELINE_LEVELS
    )
    correlations = fits.select(STUDY, "feature", "n", col("r").alias("corr"))
    return correlations.join(
        scores.select(STUDY, "feature", "permutation"), [STUDY, "feature"], "left"
    )


def top_driver_points(
    features: DataFrame, scores: DataFrame, k: int = N_TOP_DRIVERS
) -> DataFrame:
    """Unpivot each study's ``k`` most important features from a stored feature table, with their values in ``x``."""
    numeric_cols = find_columns(features, numeric=True)
    top_drivers = top_k_signed(scores, [STUDY], "permutation", "feature", k).filter(
        col("feature").isin(numeric_cols)
    )
    driver_struct = struct(
        "feature",
        "rank",
        (level_number(col("feature"), numeric_cols) - 1).alias("_column"),
    )
    drivers_by_study = materialize(
        top_drivers.groupBy(STUDY).agg(collect_list(driver_struct).alias("_chosen"))
    )
    points = join_per_group(
        features, broadcast_if_small(drivers_by_study), [STUDY]
    ).select("*", inline("_chosen"))
    return points.select(
        STUDY,
        "feature",
        "rank",
        get(to_double_array(numeric_cols), col("_column")).alias("x"),
        TARGET,
    )


def top_driver_fits(
    features: DataFrame, scores: DataFrame, k: int = N_TOP_DRIVERS
) -> DataFrame:
    """Fit a simple linear regression of temperature on each of a study's top ``k`` features, pooling its regions."""
    baselines = (
        when(col("feature") == name, baseline)
        for name, baseline in BASELINE_LEVELS.items()
    )
    fit = fit_line(col("x"), col(TARGET), coalesce(*baselines, lit(0.0)))
    return (
        top_driver_points(features, scores, k)
        .groupBy(STUDY, "feature", "rank")
        .agg(*alias_columns(fit))
    )


def line_points(fits: DataFrame, n_points: int = LINE_POINTS) -> DataFrame:
    """Generate evenly spaced points on each fitted line, from ``x_min`` to ``x_max``."""
    x = col("x_min") + (col("x_max") - col("x_min")) * col("point_no") / (n_points - 1)
    return (
        fits.filter(col("slope").isNotNull())
        .withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .select(
            STUDY,
            "feature",
            "point_no",
            x.alias("x"),
            (col("slope") * x + col("intercept")).alias("y"),
        )
    )


def scatter_cells(
    features: DataFrame, fits: DataFrame, n_cells: int = SCATTER_CELLS
) -> DataFrame:
    """Bin each fit's data points on a square grid so that scatter plots scale to any number of rows.

    Returns one row per non-empty cell, with its point count, mean coordinates and the subplot ``title``.
    """
    numeric_cols = find_columns(features, numeric=True)
    y_ranges = features.groupBy(STUDY).agg(
        F.min(TARGET).alias("y_min"), F.max(TARGET).alias("y_max")
    )
    subplots = fits.join(y_ranges, STUDY).withColumns(
        {
            "title": metric_label(col("feature"), "r", col("r"), decimals=3),
            "_column": level_number(col("feature"), numeric_cols),
        }
    )
    points = join_per_group(features, materialize(subplots), [STUDY]).withColumns(
        {"x": get(to_double_array(numeric_cols), col("_column") - 1), "y": col(TARGET)}
    )
    cell_cols = {
        f"{axis}_cell": equal_width_bin(
            col(axis), col(f"{axis}_min"), col(f"{axis}_max"), n_cells
        )
        for axis in "xy"
    }
    aggs = {"n": count("*"), "x_mean": avg("x"), "y_mean": avg("y")}
    return points.groupBy(STUDY, "feature", "title", *alias_columns(cell_cols)).agg(
        *alias_columns(aggs)
    )


def _global_driver_points(features: DataFrame, drivers: DataFrame) -> DataFrame:
    """Pair each selected driver's value ``x`` with temperature ``y`` in its study's global region.

    The global region has one row per study and month, so every downstream group fits in a single task.
    """
    numeric_cols = find_columns(features, numeric=True)
    selected_drivers = drivers.select(
        STUDY,
        col("feature").alias("driver"),
        col("rank").alias("driver_rank"),
        level_number(col("feature"), numeric_cols).alias("_column"),
    ).filter(col("_column").isNotNull())
    x = get(to_double_array(numeric_cols), col("_column") - 1)
    joined_df = filter_equals(features, REGION, HEADLINE_REGION).join(
        selected_drivers, STUDY
    )
    return joined_df.select(
        STUDY, "driver", "driver_rank", DATE, x.alias("x"), col(TARGET).alias("y")
    )


def response_curves(features: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute mean global temperature and its standard error per quantile bin of each selected driver."""
    group_cols = [STUDY, "driver", "driver_rank"]
    curves = associations.response_curves(
        _global_driver_points(features, drivers), group_cols, short=True
    )
    return curves.drop("x_low", "x_high")


def driver_lags(features: DataFrame, drivers: DataFrame) -> DataFrame:
    """Cross-correlate each selected driver with global temperature at lags of -12 to +12 rows."""
    points = _global_driver_points(features, drivers).withColumnRenamed(
        "driver", "_chosen"
    )
    lags = associations.lagged_correlation(
        points, SeriesSpec([STUDY, "_chosen"], [DATE], short=True), ["x"], "y"
    )
    return lags.select(STUDY, col("_chosen").alias("driver"), "lag", "n", "corr")
