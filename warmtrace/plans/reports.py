"""Reporting jobs that read stored feature, importance or prediction tables and write chart data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from warmtrace.climate import (
    DATE,
    GASES,
    HEADLINE_REGION,
    IMPORTANCE_METHODS,
    REGION,
    STUDY,
    TARGET,
)
from warmtrace.functions.statistics import shared_range
from warmtrace.operators.accuracy import regression_metrics
from warmtrace.operators.associations import target_correlations
from warmtrace.operators.columns import ensure_columns, alias_columns, union_tagged
from warmtrace.operators.splits import SPLIT
from warmtrace.plans import relations, residuals, scores
from warmtrace.sources.storage import OutputFolder, read_declared

log = logging.getLogger(__name__)

TREND_TABLE = "series_trend"
SHORTLIST_TABLE = "importance_by_method"
FIT_TABLE = "top_driver_fits"
ACCURACY_TABLE = "model_accuracy"
CORRELATION_TABLE = "target_correlations"
BOX_TABLE = "residual_box_stats"
PAIR_TABLE = "predicted_vs_actual"
DIAGNOSTICS_TABLE = "diagnostics_summary"
DRIVER_TABLE = "top_drivers.csv"
CURVE_TABLE = "response_curves"
LAG_TABLE = "lagged_correlation"
RESIDUAL_TREND_TABLE = "residual_trend"


def _read_table(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    return read_declared(spark, path, required).withColumnRenamed("series_id", STUDY)


def _ensure_panel_columns(df: DataFrame) -> DataFrame:
    """Add the study and region columns if absent, defaulting to study 0 and the global region."""
    return ensure_columns(
        df, {STUDY: lit(0).cast("long"), REGION: lit(HEADLINE_REGION)}
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feature table."""
    return _ensure_panel_columns(_read_table(spark, path, (DATE, TARGET, *GASES)))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored prediction table."""
    return _ensure_panel_columns(_read_table(spark, path, (DATE, TARGET, SPLIT)))


def read_importance(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored importance table, which is either pooled or has a ranking per study."""
    return _read_table(spark, path, ("feature", "category", *IMPORTANCE_METHODS))


def _ensure_per_study_importance(
    importance: DataFrame, features: DataFrame
) -> DataFrame:
    return (
        importance
        if STUDY in importance.columns
        else scores.replicate_pooled_scores(importance, features)
    )


def _value_from_table(table: str, value: Column | str) -> Column:
    """Return ``value`` for the rows of a tagged union that came from ``table``, and null otherwise."""
    return when(col("_table") == table, col(value) if isinstance(value, str) else value)


def _top_ranked_value(table: str, value_col: str) -> Column:
    """Return an aggregate that selects ``value_col`` from a study's rank-1 row of ``table`` in a tagged union."""
    return F.max(when(col("rank") == 1, _value_from_table(table, value_col)))


def run_figures(
    features: DataFrame,
    importance: DataFrame,
    predictions: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Overwrite the trend, importance-by-method, line fit and accuracy tables, and return a per-study summary."""
    for name, df in {
        "features": features,
        "importance": importance,
        "predictions": predictions,
    }.items():
        log.info("%s: %d rows, %d columns", name, df.count(), len(df.columns))
    importance = _ensure_per_study_importance(importance, features)
    figure_tables = {
        TREND_TABLE: relations.series_trend(features),
        SHORTLIST_TABLE: scores.importance_by_method(importance),
        FIT_TABLE: relations.top_driver_fits(features, importance),
        ACCURACY_TABLE: residuals.model_accuracy(predictions),
    }
    tables = dict(
        zip(("trend", "ranks", "fits", "models"), output.write_all(figure_tables))
    )
    summary_aggs = {
        f"n_{table}": count(_value_from_table(table, STUDY)) for table in tables
    } | {
        "latest_ma12": max_by("temp_ma12", DATE),
        "top_feature": _top_ranked_value("fits", "feature"),
        "top_r": _top_ranked_value("fits", "r"),
        "best_r2": F.max("r2"),
        "test_start": F.min("test_start"),
    }
    return (
        union_tagged(tables, "_table").groupBy(STUDY).agg(*alias_columns(summary_aggs))
    )


def run_diagnostics(
    features: DataFrame,
    predictions: DataFrame,
    feature_order: list[str],
    output: OutputFolder,
) -> DataFrame:
    """Overwrite the correlation, box plot and predicted-versus-actual tables, and return a per-study summary.

    ``axis_min`` and ``axis_max`` span all of a study's actual and predicted values, so that its models can be
    plotted on shared axes. ``feature_order`` breaks ties between equally correlated features.
    """
    candidates = relations.candidate_features(features, feature_order)
    correlations, box_stats, pairs = output.write_all(
        {
            CORRELATION_TABLE: target_correlations(
                features, [STUDY], candidates, TARGET
            ),
            BOX_TABLE: residuals.residual_box_stats(predictions),
            PAIR_TABLE: residuals.held_out_pairs(predictions),
        }
    )
    axis_min, axis_max = shared_range("actual", "predicted")
    model_metrics = regression_metrics(
        pairs, [STUDY], n_pairs=count("*"), low=axis_min, high=axis_max
    )
    tables = {"correlations": correlations, "boxes": box_stats, "models": model_metrics}
    for row in regression_metrics(pairs, []).collect():
        log.info("%s: test R² %s over all studies", row.model, row.r2)
    summary_aggs = {
        "top_feature": _top_ranked_value("correlations", "feature"),
        "top_corr": _top_ranked_value("correlations", "corr"),
        "n_pairs": coalesce(F.sum("n_pairs"), lit(0)),
        "n_outliers": coalesce(F.sum("n_outliers"), lit(0)),
        "axis_min": F.min("low"),
        "axis_max": F.max("high"),
        "best_r2": F.max("r2"),
    }
    return (
        union_tagged(tables, "_table").groupBy(STUDY).agg(*alias_columns(summary_aggs))
    )


def run_response_curves(
    features: DataFrame, importance: DataFrame, output: OutputFolder
) -> DataFrame:
    """Overwrite the per-study top driver and response curve tables, and return the curves."""
    drivers = output.write(
        DRIVER_TABLE,
        scores.top_drivers(_ensure_per_study_importance(importance, features)),
    )
    return output.write(CURVE_TABLE, relations.response_curves(features, drivers))


def run_lags(
    features: DataFrame, importance: DataFrame, output: OutputFolder
) -> DataFrame:
    """Overwrite and return the lagged correlations. Calendar features are excluded even if too few drivers remain."""
    drivers = scores.top_drivers(
        _ensure_per_study_importance(importance, features), top_up=False
    )
    return output.write(LAG_TABLE, relations.driver_lags(features, drivers))


def run_residual_trend(predictions: DataFrame, output: OutputFolder) -> DataFrame:
    """Overwrite and return each model's mean test error by month, which shows drift."""
    return output.write(RESIDUAL_TREND_TABLE, residuals.residual_trend(predictions))
