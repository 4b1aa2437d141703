import math

import numpy as np
import pytest
from pytest import approx

from warmtrace.climate import FEATURE_CATALOG
from warmtrace.models.linear import fit_least_squares
from warmtrace.plans import linear_models
from warmtrace.queries import fits

FEATURES = ["a", "b", "flat"]


def test_least_squares_permutation_importance_matches_closed_form(
    spark, odd_dir, odd_features
):
    model, moments = linear_models.fit_pooled(
        odd_features, list(FEATURE_CATALOG), penalty=0.0
    )
    variance = moments.scatter[-1, -1] / moments.n
    actual = fits.linear_permutation_importance(spark, odd_dir).collect()
    assert [row.feature for row in actual] == list(FEATURE_CATALOG)
    for row, abs_coef in zip(actual, model.importance):
        tolerance = (
            4 * abs_coef * math.sqrt((variance + abs_coef**2) / moments.n) / variance
            + 1e-9
        )
        assert row.expected == approx(2 * abs_coef**2 / variance)
        assert row.permutation == approx(row.expected, abs=tolerance)
        assert 0 < row.permutation_std <= 2 * tolerance
