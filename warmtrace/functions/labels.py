"""Column names and display labels for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    format_string,
    lit,
    nullif,
    when,
)

PREDICTION_PREFIX = "pred_"


def model_column(model: str) -> str:
    """``Random Forest`` has its predictions in ``pred_random_forest``."""
    return PREDICTION_PREFIX + "_".join(model.lower().split())


def model_name(column: str) -> str:
    """``pred_random_forest`` holds the predictions of ``Random Forest``."""
    return " ".join(
        word.capitalize() for word in column.removeprefix(PREDICTION_PREFIX).split("_")
    )


def metric_label(name: Column, metric: str, value: Column, decimals: int) -> Column:
    """A legend entry such as ``Random Forest (R²=0.73)``. A missing value reads ``nan``."""
    formatted_value = when(value.isNull(), "nan").otherwise(
        format_string(f"%.{decimals}f", value)
    )
    return concat(name, lit(f" ({metric}="), formatted_value, lit(")"))


def level_number(value: Column, levels: Sequence[str]) -> Column:
    """Return a value's 1-based position in the display order ``levels``, or null if it is not listed."""
    return nullif(array_position(lit(list(levels)), value), lit(0)).cast("int")
