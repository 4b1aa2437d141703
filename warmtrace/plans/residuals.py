"""Prediction diagnostics: test-set accuracy and residual analysis by model, region and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, year

from warmtrace.climate import DATE, MODELS, PANEL_KEY, REGION, STUDY, TARGET
from warmtrace.functions.labels import metric_label
from warmtrace.functions.numeric import denoise
from warmtrace.functions.statistics import root_mean_square
from warmtrace.operators.accuracy import (
    unpivot_predictions,
    regression_metrics,
    residual_by_period,
)
from warmtrace.operators.columns import filter_equals, alias_columns
from warmtrace.operators.quantiles import box_stats, find_outliers
from warmtrace.operators.ranking import first_rows
from warmtrace.operators.segments import SeriesSpec
from warmtrace.operators.splits import SPLIT, TEST, TRAIN
from warmtrace.operators.windows import rolling_mean

TREND_WINDOW_ROWS = 6


def long_predictions(predictions: DataFrame) -> DataFrame:
    """Unpivot predictions to one row per observation and model, with the model name and residual."""
    return unpivot_predictions(predictions, [*PANEL_KEY, SPLIT], TARGET, first=MODELS)


def held_out_pairs(predictions: DataFrame) -> DataFrame:
    """Return the test-set predictions in long format."""
    return long_predictions(filter_equals(predictions, SPLIT, TEST))


def prediction_timeline(predictions: DataFrame) -> DataFrame:
    """Average predicted and actual values per study, model and month, over the regions that have a prediction."""
    aggregations = {
        "n": count("*"),
        "n_test": count_if(col(SPLIT) == TEST),
        "actual": avg("actual"),
        "predicted": avg("predicted"),
    }
    predicted = long_predictions(predictions).filter(col("predicted").isNotNull())
    return predicted.groupBy(STUDY, "model", "model_no", DATE).agg(
        *alias_columns(aggregations)
    )


def model_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test-set metrics per study and model, with a legend ``label`` and the earliest test date."""
    metrics = regression_metrics(
        held_out_pairs(predictions), [STUDY], test_start=F.min(DATE)
    )
    label = metric_label(col("model"), "R²", col("r2"), decimals=2)
    return metrics.select(
        STUDY,
        "model",
        "model_no",
        "n",
        "r2",
        "rmse",
        label.alias("label"),
        "test_start",
    )


def best_model_by_region(predictions: DataFrame) -> DataFrame:
    """Select the model with the lowest test RMSE per study and region.

    ``bias`` and ``train_rmse`` help detect systematic error and overfitting.
    """
    test_residual, train_residual = (
        when(col(SPLIT) == split, col("residual")) for split in (TEST, TRAIN)
    )
    metrics = {
        "n_test": count(test_residual),
        "test_rmse": root_mean_square(test_residual),
        "bias": avg(test_residual),
        "train_rmse": root_mean_square(train_residual),
    }
    per_model = (
        long_predictions(predictions)
        .groupBy(STUDY, REGION, "model", "model_no")
        .agg(*alias_columns(metrics))
    )
    best = first_rows(
        per_model.filter(col("n_test") > 0),
        [STUDY, REGION],
        [denoise("test_rmse"), "model_no"],
    )
    return best.drop("model_no")


def residual_trend(
    predictions: DataFrame, window_size: int = TREND_WINDOW_ROWS
) -> DataFrame:
    """Compute each model's monthly mean test residual and its rolling mean over ``window_size`` months with data."""
    monthly = residual_by_period(held_out_pairs(predictions), [STUDY], DATE)
    series = SeriesSpec([STUDY, "model"], [DATE], short=True)
    return rolling_mean(monthly, series, {"rolling_mean": "residual_mean"}, window_size)


def residual_box_stats(predictions: DataFrame) -> DataFrame:
    """Compute box plot statistics of the test residuals per study and model."""
    return box_stats(held_out_pairs(predictions), [STUDY, "model"], "residual")


def residual_outliers(predictions: DataFrame) -> DataFrame:
    """Return the test observations whose residuals fall outside the box plot fences for their study and model."""
    outliers = find_outliers(held_out_pairs(predictions), [STUDY, "model"], "residual")
    return outliers.select(
        STUDY, "model", REGION, DATE, "actual", "predicted", "residual", "side"
    )


def accuracy_by_year(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy and bias per model and calendar year across all studies. Supports streaming input."""
    scored = (
        held_out_pairs(predictions)
        .filter(col("residual").isNotNull())
        .withColumn("year", year(DATE))
    )
    return regression_metrics(scored, ["year"]).select(
        "model", "year", "n", "bias", "rmse", "r2"
    )
