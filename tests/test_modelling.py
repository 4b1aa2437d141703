"""Tests for the modelling stage on a synthetic panel where temperature depends only on ``co2_ppm``."""

import logging
import math

import numpy as np
import pytest
from pytest import approx

from tests.compare import get_column_values
from warmtrace.climate import (
    FEATURE_CATALOG,
    IMPORTANCE_METHODS,
    MODELS,
    PANEL_KEY,
    TARGET,
)
from warmtrace.functions.labels import model_column
from warmtrace.plans import modelling
from warmtrace.queries import fits
from warmtrace.queries.inputs import materialize_panel_features
from warmtrace.sources.storage import MissingTableError, read_table

FEATURES = list(FEATURE_CATALOG)


def assert_valid_ranking(importance_pdf):
    """Assert that a pandas DataFrame holds a single valid feature importance ranking."""
    ranked_pdf = importance_pdf.sort_values("rank")
    assert sorted(ranked_pdf["feature"]) == sorted(FEATURES)
    assert ranked_pdf["rank"].tolist() == list(range(1, 22))
    assert (
        ranked_pdf["permutation"].is_monotonic_decreasing
        and ranked_pdf["feature"].iloc[0] == "co2_ppm"
    )
    assert ranked_pdf[["random_forest", "gradient_boosting"]].sum().tolist() == approx(
        [1, 1]
    )
    assert ranked_pdf.notna().all(axis=None)


def test_missing_panel_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        fits.rank_drivers(spark, str(tmp_path))


def test_unknown_split_mode_raises(odd_features):
    with pytest.raises(ValueError, match="chronological"):
        modelling.assign_train_test_split(odd_features, "latest")


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return modelling.split_dataset(
        materialize_panel_features(spark, data_dir), FEATURE_CATALOG
    )


@pytest.fixture(scope="module")
def models(data):
    return modelling.fit_models(data)


@pytest.fixture(scope="module")
def least_squares(spark, data_dir):
    return fits.fit_least_squares(spark, data_dir).first()


class TestStandardSettings:
    """Tests for the 200-tree and 300-tree ensembles, fitted once on the shared panels."""

    def test_ensembles_use_default_hyperparameters(self, models):
        forest = models["Random Forest"].trees
        gbt = models["Gradient Boosting"].trees
        assert (forest.getNumTrees, forest.getMaxDepth(), gbt.getMaxDepth()) == (
            200,
            8,
            4,
        )

    def test_no_model_underperforms_least_squares_baseline(
        self, data, models, least_squares
    ):
        metrics_df = modelling.held_out_metrics(
            data, modelling.prediction_table(data, models)
        )
        linear_r2, ridge_r2, forest_r2, gbt_r2 = get_column_values(
            metrics_df, "r2", "model_no"
        )
        assert [linear_r2, ridge_r2] == approx(
            [least_squares.r2] * 2, abs=5 / math.sqrt(least_squares.n)
        )
        assert min(forest_r2, gbt_r2) >= max(linear_r2 - 0.02, least_squares.r2 - 0.03)

    def test_boosting_rmse_decreases_gradually_from_target_stddev(
        self, data, models, least_squares
    ):
        gbt = models["Gradient Boosting"]
        train_rmse, test_rmse = (
            gbt.error_by_round(df, TARGET) for df in (data.train_rows, data.test_rows)
        )
        assert len(train_rmse) == 300 and (np.diff(train_rmse) < 1e-9).all()
        assert (
            0.95
            <= train_rmse[0] / math.sqrt(data.train.scatter[-1, -1] / data.train.n)
            < 1
        )
        assert test_rmse[-1] <= 1.05 * least_squares.rmse

    def test_greenhouse_gases_rank_first_for_all_tree_importance_methods(
        self, data, models
    ):
        importance_pdf = (
            modelling.importance_table(data, models, FEATURE_CATALOG)
            .toArrow()
            .to_pandas()
        )
        totals = importance_pdf.groupby("category")[
            ["random_forest", "gradient_boosting", "permutation"]
        ].sum()
        assert set(totals.idxmax()) == {"GHG"} and totals["random_forest"]["GHG"] > 0.5
        assert totals.sum().tolist()[:2] == approx(
            [1, 1]
        ) and importance_pdf.notna().all(axis=None)
