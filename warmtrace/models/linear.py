"""Feature scaling, least squares and ridge regression, solved from ``Moments`` whose last column is the target.

Spark ML's ``LinearRegression`` is not used because the climate features are collinear by construction. It would
return one of many optimal solutions, whereas coefficient-based feature importance needs the minimum-norm one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from warmtrace.models.moments import Moments
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

INTERCEPT = "intercept"
RIDGE_PENALTY = 1.0

# Eigenvalues of the Gram matrix below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Scales each feature as ``(value - center) * factor``. A constant feature has factor 0."""

    features: tuple[str, ...]
    center: np.ndarray
    factor: np.ndarray

    @classmethod
    def fit(cls, features: Sequence[str], moments: Moments) -> Scaling:
        """Fit z-score scaling using the population standard deviation."""
        stddev = np.sqrt(np.diag(moments.scatter) / moments.n)
        factor = np.divide(1.0, stddev, out=np.zeros(len(stddev)), where=moments.varies)
        return cls(
            tuple(features), moments.mean[: len(features)], factor[: len(features)]
        )

    def only(self, mask: np.ndarray | bool) -> Scaling:
        """Return a copy that zeroes the features not selected by ``mask``, excluding them from a fit."""
        return Scaling(self.features, self.center, self.factor * mask)

    def columns(self) -> dict[str, Column]:
        """Return the scaled features as column expressions."""
        return dict(
            zip(
                self.features,
                map(
                    _scale_feature,
                    self.features,
                    self.center.tolist(),
                    self.factor.tolist(),
                ),
            )
        )

    def matrix(self, values: np.ndarray) -> np.ndarray:
        """Scale a matrix with one column per feature."""
        return (values - self.center) * self.factor


def _scale_feature(feature: str, center: float, factor: float) -> Column:
    return expr(f"(`{feature}` - {center!r}d) * {factor!r}d") if factor else lit(0.0)


def _prediction_delta(
    feature: str, slope: float, own: Mapping[str, np.ndarray], given: np.ndarray
) -> np.ndarray:
    return (given - own[feature][:, None]) * slope


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted on scaled features. It stores the scaling so it can be applied to unscaled data."""

    scaling: Scaling
    coefficients: np.ndarray
    intercept: float
    penalty: float = 0.0

    @property
    def slopes(self) -> np.ndarray:
        """The change in the prediction per unscaled unit of each feature."""
        return self.coefficients * self.scaling.factor

    @property
    def importance(self) -> list[float]:
        """The absolute coefficients, which are comparable because the features share a scale."""
        return np.abs(self.coefficients).tolist()

    def terms(self) -> dict[str, float]:
        """Return the feature coefficients and the intercept, keyed by name."""
        return {
            **dict(zip(self.scaling.features, self.coefficients.tolist())),
            INTERCEPT: self.intercept,
        }

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as a column."""
        effects = map(
            _scale_feature,
            self.scaling.features,
            self.scaling.center.tolist(),
            self.slopes.tolist(),
        )
        return df.withColumn(output_col, sum(effects, lit(self.intercept)))

    def swap_effects(self) -> dict[str, Callable]:
        """Return a function per feature that computes the prediction delta when only that feature changes."""
        return {
            name: partial(_prediction_delta, name, slope)
            for name, slope in zip(self.scaling.features, self.slopes)
        }

    def accuracy(self, moments: Moments) -> dict[str, float | None]:
        """Compute ``r2`` and ``rmse`` from ``moments`` without rescanning the data."""
        weights = np.append(-self.slopes, 1.0)
        bias = weights @ (moments.mean - np.append(self.scaling.center, self.intercept))
        sse = float(max(weights @ moments.scatter @ weights, 0.0) + moments.n * bias**2)
        r2 = 1 - sse / float(moments.scatter[-1, -1]) if moments.varies[-1] else None
        return {"r2": r2, "rmse": math.sqrt(sse / moments.n)}


def fit_ridge(
    train: Moments, scaling: Scaling, penalty: float = RIDGE_PENALTY
) -> LinearModel:
    """Fit ridge regression, minimising the sum of squared errors plus ``penalty`` times the squared L2 norm.

    The intercept is not penalised, and a constant feature gets a coefficient of exactly 0.
    """
    active = np.flatnonzero((scaling.factor != 0) & train.varies[:-1])
    factor = scaling.factor[active]
    gram = train.scatter[np.ix_(active, active)] * np.outer(factor, factor)
    xty = train.scatter[active, -1] * factor

    coefficients = np.zeros(len(scaling.features))
    if penalty:
        coefficients[active] = np.linalg.solve(
            gram + penalty * np.eye(len(active)), xty
        )
    else:
        coefficients[active] = (
            np.linalg.pinv(gram, rcond=RANK_TOLERANCE, hermitian=True) @ xty
        )
    intercept = float(train.mean[-1] - coefficients @ scaling.matrix(train.mean[:-1]))
    return LinearModel(scaling, coefficients, intercept, penalty)


def fit_least_squares(train: Moments, scaling: Scaling) -> LinearModel:
    """Fit minimum-norm least squares, which gives duplicate features equal coefficients."""
    return fit_ridge(train, scaling, penalty=0.0)
