"""Tests for moment-based linear models against a row-level NumPy reference implementation."""

import math

import numpy as np
import pytest
from pytest import approx

from tests.compare import run_duckdb_query
from warmtrace.climate import CALENDAR_FEATURES, FEATURE_CATALOG, TARGET
from warmtrace.models.linear import Scaling, fit_least_squares, fit_ridge
from warmtrace.models.moments import Moments, collect_moments
from warmtrace.plans import linear_models, modelling
from warmtrace.queries import fits
from warmtrace.queries.panels_sql import PANEL_FEATURES_SQL, SINGLE_SERIES_FEATURES_SQL

FEATURES = list(FEATURE_CATALOG)


class BruteForceFit:
    """Reference ridge regression on z-scores, solved as least squares with one extra row per penalised term."""

    def __init__(self, rows, penalty, features=FEATURES):
        x = rows[features].to_numpy(float)
        y = rows[TARGET].to_numpy()
        self.features = features
        self.mean = x.mean(axis=0)
        self.intercept = y.mean()
        self.deviation = np.where(np.ptp(x, axis=0) > 1e-9, x.std(axis=0), np.inf)
        design = np.vstack(
            [self.scaled(rows), math.sqrt(penalty) * np.eye(len(features))]
        )
        self.coefficients = np.linalg.lstsq(
            design, np.append(y - y.mean(), [0] * len(features)), rcond=1e-6
        )[0]
        self.terms = {
            **dict(zip(features, self.coefficients)),
            "intercept": self.intercept,
        }

    def scaled(self, rows):
        return (rows[self.features].to_numpy(float) - self.mean) / self.deviation

    def predict(self, rows):
        return self.intercept + self.scaled(rows) @ self.coefficients

    def accuracy(self, rows):
        y = rows[TARGET].to_numpy()
        mse = np.mean((y - self.predict(rows)) ** 2)
        return 1 - mse / y.var() if np.ptp(y) > 1e-9 else None, math.sqrt(mse)


@pytest.fixture(scope="module")
def rows(odd_dir):
    return run_duckdb_query(PANEL_FEATURES_SQL, odd_dir).to_pandas()


def test_single_feature_fit_matches_hand_computed_values():
    moments = Moments.of(np.array([[1.0, 2], [2, 4], [3, 5], [4, 9]]))
    scaling = Scaling.fit(["x"], moments)
    assert fit_least_squares(moments, scaling).terms() == approx(
        {"x": 2.459675, "intercept": 5}, abs=1e-6
    )
    assert fit_ridge(moments, scaling).terms() == approx(
        {"x": 1.967740, "intercept": 5}, abs=1e-6
    )


def test_moments_across_partitions_are_numerically_stable_with_large_mean(spark):
    df = spark.range(30_000, numPartitions=9).selectExpr(
        "id % 2 = 0 as even", "1e6 + sin(id) as a", "cos(id) as b"
    )
    matrix = df.where("even").drop("even").toArrow().to_pandas().to_numpy()
    moments = collect_moments(df, ["a", "b"], by=["even"])[(True,)]
    assert moments.n == len(matrix)
    np.testing.assert_allclose(
        moments.scatter / moments.n, np.cov(matrix.T, bias=True), atol=1e-11
    )


@pytest.mark.parametrize(
    ("query", "penalty"), [(fits.fit_least_squares, 0.0), (fits.fit_ridge, 1.0)]
)
def test_pooled_fits_match_reference(spark, odd_dir, rows, query, penalty):
    expected = BruteForceFit(rows, penalty)
    actual = query(spark, odd_dir).collect()
    terms = {row.term: row.coefficient for row in actual}
    assert terms == approx(expected.terms, abs=1e-9)
    assert terms["volcanic_flag"] == approx(terms["aerosol_aod"], abs=1e-9)
    assert (actual[0].n, actual[0].r2, actual[0].rmse) == approx(
        (len(rows), *expected.accuracy(rows)), abs=1e-9
    )


def test_pooled_fit_raises_on_empty_input(odd_features):
    with pytest.raises(ValueError, match="no complete rows"):
        linear_models.fit_pooled(odd_features.where("year < 0"), FEATURES, 1.0)


def test_standardize_can_fit_scaling_on_separate_dataframe(table):
    df = table(
        "study_id bigint, x double, temp_anomaly_c double",
        [(1, 1.0, 0.0), (2, 3.0, 0.0), (3, 12.0, 0.0)],
    )
    scaled_df = linear_models.standardize(df, ["x"], fit_on=df.where("study_id < 3"))
    assert sorted(row.x for row in scaled_df.collect()) == [-1.0, 1.0, 10.0]


def test_ridge_per_study_matches_reference(spark, odd_dir, rows):
    actual = fits.ridge_per_study(spark, odd_dir).toArrow().to_pandas()
    assert len(actual) == 22 * rows["study_id"].nunique()
    for study_id, study_pdf in rows.groupby("study_id"):
        expected = BruteForceFit(study_pdf, 1.0)
        terms = actual[actual["study_id"] == study_id]
        assert dict(zip(terms["term"], terms["coefficient"])) == approx(
            expected.terms, abs=1e-9
        )
        assert terms[["n", "rmse"]].iloc[0].tolist() == approx(
            [len(study_pdf), expected.accuracy(study_pdf)[1]], abs=1e-9
        )


def test_backtest_trains_only_on_earlier_months(spark, odd_dir, rows):
    results_by_study = {
        row.study_id: row
        for row in fits.chronological_backtest(spark, odd_dir).collect()
    }
    assert sorted(results_by_study) == [1, 2, 3, 5]
    for study_id, result in results_by_study.items():
        study_pdf = rows[rows["study_id"] == study_id]
        dates = sorted(set(study_pdf["date"]))
        test_start = dates[-math.ceil(3 * len(dates) / 10)]
        train = study_pdf[study_pdf["date"] < test_start]
        test = study_pdf[study_pdf["date"] >= test_start]
        assert (result.n_train, result.n_test, result.test_start) == (
            len(train),
            len(test),
            test_start,
        )
        assert (result.r2, result.rmse) == approx(
            BruteForceFit(train, 1.0).accuracy(test), abs=1e-9
        )


def test_ablation_refits_with_each_category_excluded_and_in_isolation(
    spark, odd_dir, rows
):
    results = fits.category_ablation(spark, odd_dir).collect()
    assert len(results) == 4 * 5
    for result in results:
        study_pdf = rows[rows["study_id"] == result.study_id]
        dates = sorted(set(study_pdf["date"]))
        is_test = study_pdf["date"] >= dates[-math.ceil(3 * len(dates) / 10)]
        category_features = [
            name for name in FEATURES if FEATURE_CATALOG[name] == result.category
        ]
        feature_sets = (
            FEATURES,
            [name for name in FEATURES if name not in category_features],
            category_features,
        )
        rmses = [
            BruteForceFit(study_pdf[~is_test], 1.0, cols).accuracy(study_pdf[is_test])[
                1
            ]
            for cols in feature_sets
        ]
        baseline_rmse = math.sqrt(
            (
                (study_pdf[is_test][TARGET] - study_pdf[~is_test][TARGET].mean()) ** 2
            ).mean()
        )
        counts = len(category_features), (~is_test).sum(), is_test.sum()
        assert result[2:] == approx(
            (*counts, *rmses, baseline_rmse, rmses[1] - rmses[0]), abs=1e-9
        )


def test_tune_ridge_saves_model_with_lowest_cv_rmse(
    spark, odd_features, rows, tmp_path
):
    cv_results = linear_models.tune_ridge(
        odd_features, FEATURES, str(tmp_path / "model")
    ).collect()
    assert len(cv_results) == 7 * 5
    for result in cv_results:
        is_test = rows["year"] % 5 == result.fold
        rmse = BruteForceFit(rows[~is_test], 10.0**result.alpha_exp).accuracy(
            rows[is_test]
        )[1]
        sse = sum(
            row.n_test * row.rmse**2
            for row in cv_results
            if row.alpha_exp == result.alpha_exp
        )
        assert result[2:6] == approx(
            ((~is_test).sum(), is_test.sum(), rmse, math.sqrt(sse / len(rows))),
            abs=1e-9,
        )
    best_exp = min(
        cv_results, key=lambda row: (round(row.cv_rmse, 6), -row.alpha_exp)
    ).alpha_exp
    assert {row.alpha_exp for row in cv_results if row.chosen} == {best_exp}
    model = linear_models.load_model(spark, str(tmp_path / "model"))
    assert (model.penalty, model.terms()) == (
        10.0**best_exp,
        approx(BruteForceFit(rows, 10.0**best_exp).terms, abs=1e-8),
    )


def test_tune_ridge_returns_empty_result_for_single_fold(odd_features, tmp_path):
    assert linear_models.tune_ridge(
        odd_features.where("year % 5 = 0"), FEATURES, str(tmp_path / "model")
    ).isEmpty()


def test_attributed_warming_sums_to_observed_trend(spark, odd_dir, rows):
    features = [name for name in FEATURES if name not in CALENDAR_FEATURES]
    is_ghg = [FEATURE_CATALOG[name] == "GHG" for name in features]
    actual = fits.warming_attribution(spark, odd_dir).toArrow().to_pandas()
    assert set(actual["study_id"]) == {1, 2, 3, 5}
    for study_id, attribution in actual.set_index("category").groupby("study_id"):
        study_pdf = rows[rows["study_id"] == study_id]
        model = BruteForceFit(study_pdf, 1.0, features)
        decades = (study_pdf["year"] + (study_pdf["month"] - 1) / 12) / 10
        ghg_contribution = (
            model.scaled(study_pdf)[:, is_ghg] @ model.coefficients[is_ghg]
        )
        assert attribution["warming_per_decade"]["GHG"] == approx(
            np.polyfit(decades, ghg_contribution, 1)[0], abs=1e-8
        )
        assert attribution["warming_per_decade"].sum() == approx(
            np.polyfit(decades, study_pdf[TARGET], 1)[0], abs=1e-8
        )
        assert attribution["warming_per_decade"].sum() == approx(
            attribution["observed"].iloc[0]
        )


def test_saved_model_scores_new_series_with_training_scaling(spark, odd_dir, rows):
    new_pdf = (
        run_duckdb_query(SINGLE_SERIES_FEATURES_SQL, odd_dir)
        .to_pandas()
        .sort_values(["series_id", "date"])
    )
    scored_pdf = (
        fits.score_new_series(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["series_id", "date"])
    )
    expected = BruteForceFit(rows, 1.0).predict(new_pdf)
    np.testing.assert_allclose(scored_pdf["predicted"], expected, atol=1e-8)
    np.testing.assert_allclose(
        scored_pdf["residual"], new_pdf[TARGET] - expected, atol=1e-8
    )


def test_each_split_mode_is_evaluated_on_its_test_set(spark, odd_dir, odd_features):
    results = fits.compare_splits(spark, odd_dir).collect()
    assert tuple(row.split_mode for row in results) == modelling.SPLIT_MODES
    for mode, *metrics in results:
        split_pdf = (
            modelling.assign_train_test_split(odd_features, mode).toArrow().to_pandas()
        )
        train, test = (
            split_pdf[split_pdf["split"] == split] for split in ("train", "test")
        )
        model = BruteForceFit(train, 1.0)
        assert metrics == approx(
            [len(train), len(test), model.accuracy(train)[0], *model.accuracy(test)],
            abs=1e-9,
        )
