"""Queries that analyse features, importance scores (``past_scores``) and predictions (``past_predictions``)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from warmtrace.climate import STUDY, TARGET
from warmtrace.operators import associations, quantiles
from warmtrace.operators.splits import SPLIT
from warmtrace.plans import relations, reports, residuals, scores
from warmtrace.queries.inputs import (
    catalog,
    build_panel_features,
    create_scratch_output,
    materialize_panel_features,
)
from warmtrace.sources.storage import input_path, read_input

# Maximum relative rank error of the approximate residual quartiles.
QUARTILE_RANK_ERROR = 0.001


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "past_scores")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.read_predictions(spark, input_path(data_dir, "past_predictions"))


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's primary series: gas concentrations, temperature and its 12-row rolling mean."""
    return relations.series_trend(materialize_panel_features(spark, data_dir))


def regional_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-term warming per decade for each regional series."""
    return relations.warming_trends(read_input(spark, data_dir, "panel_rows"))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features most strongly correlated with temperature in each study."""
    features = list(catalog(spark, data_dir))
    return associations.target_correlations(
        build_panel_features(spark, data_dir), [STUDY], features, TARGET
    )


def top_driver_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of temperature on each of a study's three most important features."""
    return relations.top_driver_fits(
        materialize_panel_features(spark, data_dir), _read_scores(spark, data_dir)
    )


def top_driver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 200 points along each top driver's regression line for plotting."""
    return relations.line_points(top_driver_fits(spark, data_dir))


def top_driver_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each top driver's scatter plot into a 20x20 grid and count the observations per cell."""
    features = materialize_panel_features(spark, data_dir)
    return relations.scatter_cells(
        features, relations.top_driver_fits(features, _read_scores(spark, data_dir))
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top three physical drivers."""
    return scores.top_drivers(_read_scores(spark, data_dir))


def importance_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's top 15 features under each of the four importance methods."""
    return scores.importance_by_method(_read_scores(spark, data_dir))


def category_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total importance of greenhouse gas, solar, natural and time features per study and method."""
    return scores.category_importance(_read_scores(spark, data_dir))


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between the four methods' feature rankings in each study."""
    return scores.method_agreement(_read_scores(spark, data_dir))


def driver_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's top-driver counts and permutation importance across all studies."""
    return scores.driver_consensus(
        _read_scores(spark, data_dir), read_input(spark, data_dir, "feature_catalog")
    )


def long_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot predictions to one row per observation and model, with residuals."""
    return residuals.long_predictions(_read_predictions(spark, data_dir))


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly actual and predicted temperature per study and model."""
    return residuals.prediction_timeline(_read_predictions(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-set metrics per study and model."""
    return residuals.model_accuracy(_read_predictions(spark, data_dir))


def best_model_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the lowest test RMSE per study and region, with its bias and training RMSE."""
    return residuals.best_model_by_region(_read_predictions(spark, data_dir))


def residual_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of the test residuals per study and model."""
    return residuals.residual_box_stats(_read_predictions(spark, data_dir))


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test observations whose residuals are outliers for their study and model."""
    return residuals.residual_outliers(_read_predictions(spark, data_dir))


def approx_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the residual distribution per model and train/test split across all studies, using quantile sketches."""
    levels = {
        "min_residual": Fraction(0),
        **quantiles.QUARTILES,
        "max_residual": Fraction(1),
    }
    estimates = quantiles.approx_quantiles(
        long_predictions(spark, data_dir),
        ["model", SPLIT],
        "residual",
        list(levels.values()),
        QUARTILE_RANK_ERROR,
    )
    return estimates.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(levels)}
    ).drop("quantiles")


def figure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the figure stage and return its summary per study."""
    inputs = (
        materialize_panel_features(spark, data_dir),
        _read_scores(spark, data_dir),
        _read_predictions(spark, data_dir),
    )
    return reports.run_figures(*inputs, create_scratch_output(spark))


def diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the diagnostics job and return its summary per study."""
    inputs = (
        materialize_panel_features(spark, data_dir),
        _read_predictions(spark, data_dir),
        list(catalog(spark, data_dir)),
    )
    return reports.run_diagnostics(*inputs, create_scratch_output(spark))


def top_driver_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the response curve job: mean temperature across the quantile bins of each study's top drivers."""
    inputs = materialize_panel_features(spark, data_dir), _read_scores(spark, data_dir)
    return reports.run_response_curves(*inputs, create_scratch_output(spark))


def top_driver_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lag job: correlate each study's top drivers with its global temperature at 25 lags."""
    return reports.run_lags(
        materialize_panel_features(spark, data_dir),
        _read_scores(spark, data_dir),
        create_scratch_output(spark),
    )


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the residual job: compute each model's monthly mean test residual and its rolling mean."""
    return reports.run_residual_trend(
        _read_predictions(spark, data_dir), create_scratch_output(spark)
    )
