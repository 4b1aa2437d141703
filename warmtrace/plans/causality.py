"""Granger causality tests: whether a driver's lagged changes improve an autoregressive model of temperature changes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warmtrace.climate import DATE, GASES, REGIONAL_SERIES, TARGET
from warmtrace.functions.calendar import month_index
from warmtrace.operators.skew import deduplicate_within_groups
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

DRIVERS = (*GASES, "solar_w_m2")
LAGS = 12

# Minimum residual degrees of freedom (months minus coefficients) required to run a test.
_MIN_EXTRA_MONTHS = 10
_NO_VARIANCE, _NO_ERROR = 1e-12, 1e-9


def _residual_sum_of_squares(x: np.ndarray, y: np.ndarray) -> float:
    """Return the residual sum of squares of a least-squares fit with an intercept."""
    basis, singular_values, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    basis = basis[:, singular_values**2 / len(y) >= _NO_VARIANCE]
    y = y - y.mean()
    return float(np.sum((y - basis @ (basis.T @ y)) ** 2))


def _run_granger_test(
    target_diffs: np.ndarray, driver_diffs: np.ndarray, lags: int
) -> dict:
    """Run the F-test for one driver. Both arrays have a row per month: ``lags`` lagged differences, then the current one."""
    rows = np.hstack([driver_diffs[:, :-1], target_diffs])
    rows = rows[~np.isnan(rows).any(axis=1)]
    residual_dof = len(rows) - 2 * lags - 1
    if residual_dof < _MIN_EXTRA_MONTHS:
        return {"n": len(rows)}
    sse_restricted, sse_full = (
        _residual_sum_of_squares(rows[:, start:-1], rows[:, -1]) for start in (lags, 0)
    )
    f_stat = (
        (sse_restricted - sse_full) / lags / (sse_full / residual_dof)
        if sse_full > _NO_ERROR
        else None
    )
    return {
        "n": len(rows),
        "sse_own": sse_restricted,
        "sse_both": sse_full,
        "f_stat": f_stat,
    }


def granger_tests(
    panel: DataFrame, drivers: Sequence[str] = DRIVERS, lags: int = LAGS
) -> DataFrame:
    """Test every driver in every regional series, using the ``n`` months that have all the required differences.

    Differences are between consecutive calendar months, with no imputation. ``sse_own`` is the squared error of the
    restricted model (temperature lags only), ``sse_both`` that of the full model (driver lags too), and ``f_stat``
    compares them. A series has one row per month, so it fits in a task however large its study is.
    """
    result_fields = StructType.fromDDL(
        "driver string, n bigint, sse_own double, sse_both double, f_stat double"
    )
    schema = StructType([*panel.select(*REGIONAL_SERIES).schema, *result_fields])
    arrow_schema = to_arrow_schema(schema)

    def run_series_tests(series: pa.Table) -> pa.Table:
        month_offsets = (
            series["_month"].to_numpy() - series["_month"].to_numpy().min() + lags + 1
        )

        def build_lagged_diffs(name: str) -> np.ndarray:
            monthly_values = np.full(month_offsets.max() + 1, np.nan)
            monthly_values[month_offsets] = series[name].to_numpy()
            return sliding_window_view(np.diff(monthly_values), lags + 1)

        series_keys = {name: series[name][0].as_py() for name in REGIONAL_SERIES}
        target_diffs = build_lagged_diffs(TARGET)
        rows = [
            {
                **series_keys,
                "driver": name,
                **_run_granger_test(target_diffs, build_lagged_diffs(name), lags),
            }
            for name in drivers
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    monthly_rows = panel.select(
        *REGIONAL_SERIES, month_index(DATE).alias("_month"), TARGET, *drivers
    )
    deduplicated = deduplicate_within_groups(monthly_rows, REGIONAL_SERIES, ["_month"])
    return deduplicated.groupBy(*REGIONAL_SERIES).applyInArrow(run_series_tests, schema)
