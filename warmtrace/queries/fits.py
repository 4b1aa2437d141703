"""Queries that fit models to the features of ``panel_rows`` or ``single_series``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from warmtrace.climate import MODELS, PANEL_KEY, TARGET
from warmtrace.concurrency import run_concurrently
from warmtrace.functions.labels import model_column
from warmtrace.models.dataset import Dataset
from warmtrace.models.linear import RIDGE_PENALTY
from warmtrace.models.settings import STANDARD_TREES, TreeSettings
from warmtrace.operators.splits import SPLIT
from warmtrace.plans import causality, linear_models, modelling, stability
from warmtrace.plans.analysis import Analysis
from warmtrace.plans.features import panel_features
from warmtrace.plans.model_store import ModelStore
from warmtrace.queries.inputs import (
    catalog,
    build_panel_features,
    create_scratch_output,
    materialize_panel_features,
)
from warmtrace.queries.panels import refresh_panel_features
from warmtrace.scratch import scratch_folder
from warmtrace.sources.storage import input_path, read_input


def _get_feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    return list(catalog(spark, data_dir))


def _dataset(spark: SparkSession, data_dir: str, trees: TreeSettings) -> Dataset:
    return modelling.split_dataset(
        materialize_panel_features(spark, data_dir),
        catalog(spark, data_dir),
        seed=trees.seed,
    )


def _run_modelling_stage(
    spark: SparkSession, data_dir: str, table: str, trees: TreeSettings
) -> modelling.ModellingResult:
    panel = modelling.read_panel(spark, input_path(data_dir, table))
    return modelling.run_modelling(
        panel, catalog(spark, data_dir), create_scratch_output(spark), trees
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features so that linear coefficients are comparable."""
    return linear_models.standardize(
        materialize_panel_features(spark, data_dir), _get_feature_names(spark, data_dir)
    )


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations."""
    return linear_models.feature_correlations(
        build_panel_features(spark, data_dir), _get_feature_names(spark, data_dir)
    )


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on the standardized features and return the coefficients, with their magnitudes as importance."""
    return linear_models.coefficient_table(
        build_panel_features(spark, data_dir),
        _get_feature_names(spark, data_dir),
        penalty=0.0,
    )


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on the standardized features and return the coefficients."""
    coefficients = linear_models.coefficient_table(
        build_panel_features(spark, data_dir),
        _get_feature_names(spark, data_dir),
        RIDGE_PENALTY,
    )
    return coefficients.drop("importance")


def ridge_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge model per study to compare drivers across studies."""
    return linear_models.fit_ridge_per_study(
        build_panel_features(spark, data_dir), _get_feature_names(spark, data_dir)
    )


def driver_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's ridge coefficients with leave-one-year-out standard errors and rank ranges."""
    return stability.rank_stability(
        build_panel_features(spark, data_dir), _get_feature_names(spark, data_dir)
    )


def chronological_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge model on each study's earlier months and evaluate it on the later months."""
    return linear_models.chronological_backtest(
        materialize_panel_features(spark, data_dir), _get_feature_names(spark, data_dir)
    )


def category_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's backtest error without each feature category, and with only that category."""
    return linear_models.category_ablation(
        materialize_panel_features(spark, data_dir), catalog(spark, data_dir)
    )


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate seven ridge penalties with folds grouped by year, then refit and save the best model."""
    path = create_scratch_output(spark).path("ridge_model")
    return linear_models.tune_ridge(
        build_panel_features(spark, data_dir), _get_feature_names(spark, data_dir), path
    )


def granger_driver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether changes in each driver Granger-cause temperature changes, per regional series."""
    return causality.granger_tests(read_input(spark, data_dir, "panel_rows"))


def warming_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each study's warming per decade to greenhouse gases, solar irradiance and other natural factors."""
    return linear_models.warming_attribution(
        build_panel_features(spark, data_dir), catalog(spark, data_dir)
    )


def compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a ridge model's test metrics across train/test split strategies."""
    return modelling.compare_splits(
        materialize_panel_features(spark, data_dir), catalog(spark, data_dir)
    )


def score_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on the pooled panels, save it, and score the single series with the saved model."""
    path = create_scratch_output(spark).path("ridge_model")
    model, _ = linear_models.fit_pooled(
        build_panel_features(spark, data_dir),
        _get_feature_names(spark, data_dir),
        RIDGE_PENALTY,
    )
    linear_models.save_model(spark, model, path)
    return linear_models.score_with_stored_model(
        panel_features(read_input(spark, data_dir, "single_series")), path
    )


def linear_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance for the OLS model."""
    return linear_models.ols_permutation_importance(
        materialize_panel_features(spark, data_dir), _get_feature_names(spark, data_dir)
    )


def model_predictions(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Fit the four models on a random 70% training split, then write and return predictions for all rows."""
    dataset = _dataset(spark, data_dir, trees)
    predictions = modelling.prediction_table(
        dataset, modelling.fit_models(dataset, trees)
    )
    return create_scratch_output(spark).write(modelling.PREDICTION_TABLE, predictions)


def score_with_stored_models(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Fit and save the four models, then score the upserted panel using only the saved models.

    Training and the feature refresh are independent, so they run concurrently to use otherwise idle cores.
    """
    store = ModelStore(spark, scratch_folder(spark, "models"))

    def fit() -> None:
        modelling.fit_and_store(_dataset(spark, data_dir, trees), store, trees)

    _, refreshed_features = run_concurrently(
        spark, [fit, partial(refresh_panel_features, spark, data_dir)]
    )
    predictions = modelling.run_scoring(
        refreshed_features, store, create_scratch_output(spark)
    )
    return predictions.select(*PANEL_KEY, TARGET, SPLIT, *map(model_column, MODELS))


def compare_models(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Evaluate the four models on the same test set."""
    dataset = _dataset(spark, data_dir, trees)
    return modelling.held_out_metrics(
        dataset,
        modelling.prediction_table(dataset, modelling.fit_models(dataset, trees)),
    )


def forest_importance(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Rank the features by random forest importance (variance reduction)."""
    return modelling.rank_features_by_forest(
        _dataset(spark, data_dir, trees), catalog(spark, data_dir), trees
    )


def boosting_rounds(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Return the train and test error after each boosting round."""
    return modelling.learning_curve(_dataset(spark, data_dir, trees), trees)


def rank_drivers(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Run the modelling stage on the pooled panels and return the temperature drivers ranked by importance."""
    return _run_modelling_stage(spark, data_dir, "panel_rows", trees).importance


def rank_drivers_single_series(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Run the modelling stage on the pooled single series and return the driver ranking with the split sizes."""
    return _run_modelling_stage(
        spark, data_dir, "single_series", trees
    ).importance_with_sizes()


def full_analysis(
    spark: SparkSession, data_dir: str, trees: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Run collection, modelling and reporting end to end, from the landed files to all output tables."""
    analysis = Analysis(spark, data_dir, create_scratch_output(spark), trees)
    analysis.run()
    return analysis.summary()
