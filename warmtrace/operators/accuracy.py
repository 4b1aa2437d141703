"""Reshape and evaluate a wide predictions table with one ``pred_`` column per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, get, lit, posexplode

from warmtrace.functions.labels import PREDICTION_PREFIX, model_column, model_name
from warmtrace.functions.statistics import r_squared, root_mean_square
from warmtrace.operators.columns import to_double_array, find_columns, alias_columns


def prediction_columns(predictions: DataFrame, first: Sequence[str] = ()) -> list[str]:
    """List the prediction columns, starting with the models named in ``first``."""
    pred_cols = find_columns(predictions, prefix=PREDICTION_PREFIX)
    if not pred_cols:
        raise ValueError(
            f"none of the columns {predictions.columns} starts with {PREDICTION_PREFIX}"
        )
    leading_cols = [name for name in map(model_column, first) if name in pred_cols]
    return list(dict.fromkeys(leading_cols + pred_cols))


def unpivot_predictions(
    predictions: DataFrame,
    id_cols: Sequence[str],
    actual_col: str,
    first: Sequence[str] = (),
) -> DataFrame:
    """Unpivot predictions to one row per observation and model.

    The output has ``id_cols``, ``model``, ``model_no``, ``actual``, ``predicted`` and ``residual`` (actual minus
    predicted). Rows with a null prediction are kept.
    """
    pred_cols = prediction_columns(predictions, first)
    values = to_double_array(pred_cols)
    long_df = predictions.select(
        *id_cols,
        col(actual_col).alias("actual"),
        posexplode(values).alias("_model", "predicted"),
    )
    return long_df.select(
        *id_cols,
        get(lit([model_name(name) for name in pred_cols]), col("_model")).alias(
            "model"
        ),
        (col("_model") + 1).alias("model_no"),
        "actual",
        "predicted",
        (col("actual") - col("predicted")).alias("residual"),
    )


def regression_metrics(
    long_df: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``r2``, ``rmse``, ``bias`` and ``extra_aggs`` per group and model from unpivoted predictions."""
    metrics = {
        "n": count("residual"),
        "r2": r_squared(col("actual"), col("predicted")),
        "rmse": root_mean_square(col("residual")),
        "bias": avg("residual"),
    }
    return long_df.groupBy(*by, "model", "model_no").agg(
        *alias_columns(metrics | extra_aggs)
    )


def residual_by_period(
    long_df: DataFrame, by: Sequence[str], time_col: str
) -> DataFrame:
    """Compute the count ``n`` and ``residual_mean`` per group, model and period, after dropping null residuals."""
    scored = long_df.filter(col("residual").isNotNull())
    return scored.groupBy(*by, "model", time_col).agg(
        count("*").alias("n"), avg("residual").alias("residual_mean")
    )
