"""Moment-based analyses of a feature table: collinearity, linear fits, backtests and scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from warmtrace.climate import CALENDAR_FEATURES, DATE, STUDY, TARGET
from warmtrace.functions.calendar import year_fraction
from warmtrace.models.linear import INTERCEPT, LinearModel, Scaling, fit_ridge
from warmtrace.models.moments import Moments, apply_to_moments, collect_moments
from warmtrace.models.permutation import permutation_importance
from warmtrace.operators.columns import alias_columns, create_local_dataframe
from warmtrace.operators.splits import SPLIT, TEST, TRAIN, latest_periods_split
from warmtrace.plans.features import row_key
from warmtrace.sources.storage import read_table, write_table

MODEL_SCHEMA = "term_no int, term string, coefficient double, mean double, factor double, penalty double"

# Cross-validation searches these powers of ten as penalties. Each fold holds every fifth year.
PENALTY_EXPONENTS = range(-2, 5)
CV_FOLDS = 5


def _collect_pooled_moments(df: DataFrame, features: Sequence[str]) -> Moments | None:
    return collect_moments(df, [*features, TARGET]).get(())


def standardize(
    df: DataFrame, features: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Replace the features with z-scores. Pass the training set as ``fit_on`` to avoid leaking test data."""
    moments = _collect_pooled_moments(df if fit_on is None else fit_on, features)
    scaled_cols = (
        Scaling.fit(features, moments).columns()
        if moments
        else dict.fromkeys(features, lit(0.0))
    )
    return df.select(*row_key(df), TARGET, *alias_columns(scaled_cols))


def feature_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations to identify collinear features, which split importance between them."""
    moments = _collect_pooled_moments(df, features)

    def corr(i: int, j: int) -> float | None:
        if moments and moments.varies[i] and moments.varies[j]:
            return moments.scatter[i, j] / np.sqrt(
                moments.scatter[i, i] * moments.scatter[j, j]
            )
        return None

    n = moments.n if moments else 0
    pairs = [
        (features[i], features[j], n, corr(i, j))
        for i, j in combinations(range(len(features)), 2)
    ]
    return create_local_dataframe(
        df.sparkSession,
        pairs,
        "feature_a string, feature_b string, n bigint, corr double",
    )


def fit_pooled(
    df: DataFrame, features: Sequence[str], penalty: float
) -> tuple[LinearModel, Moments]:
    """Fit one linear model on all rows and return it with their moments. A penalty of 0 gives least squares."""
    moments = _collect_pooled_moments(df, features)
    if moments is None:
        raise ValueError("there are no complete rows to fit a model on")
    return fit_ridge(moments, Scaling.fit(features, moments), penalty), moments


def coefficient_table(
    df: DataFrame, features: Sequence[str], penalty: float
) -> DataFrame:
    """Return one row per term of the pooled model, with the training metrics repeated on each row."""
    model, moments = fit_pooled(df, features, penalty)
    importance = dict(zip(features, model.importance))
    metrics = model.accuracy(moments)
    return create_local_dataframe(
        df.sparkSession,
        [
            (term, coef, importance.get(term), moments.n, *metrics.values())
            for term, coef in model.terms().items()
        ],
        "term string, coefficient double, importance double, n bigint, r2 double, rmse double",
    )


def ols_permutation_importance(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the OLS model's permutation importance and the value ``expected`` from its coefficients."""
    model, moments = fit_pooled(df, features, penalty=0.0)
    target_variance = moments.scatter[-1, -1] / moments.n
    expected = [
        2 * std_coef**2 / target_variance if moments.varies[-1] else None
        for std_coef in model.importance
    ]
    measured = permutation_importance(model, df, moments, row_key(df), features, TARGET)
    return create_local_dataframe(
        df.sparkSession,
        [
            (feature, value, *measured[feature])
            for feature, value in zip(features, expected)
        ],
        "feature string, expected double, permutation double, permutation_std double",
    )


def fit_ridge_per_study(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a separately scaled ridge model for each study and return one row per study and term."""

    def fit_study(moments_by_key: dict[tuple, Moments]) -> list[dict]:
        moments = moments_by_key[()]
        model = fit_ridge(moments, Scaling.fit(features, moments))
        metrics = {"n": moments.n, "rmse": model.accuracy(moments)["rmse"]}
        return [
            {"term": term, "coefficient": coef, **metrics}
            for term, coef in model.terms().items()
        ]

    schema = "term string, coefficient double, n bigint, rmse double"
    return apply_to_moments(df, [*features, TARGET], [STUDY], fit_study, schema)


def warming_attribution(df: DataFrame, catalog: Mapping[str, str]) -> DataFrame:
    """Attribute each study's warming per decade to driver categories.

    A ridge model is fitted without the calendar features, which would absorb any trend. A category's share is the
    trend in its features' contribution to the prediction. ``Unexplained`` holds the remainder, so a study's rows
    sum to its ``observed`` trend. Single-month studies have no trend and produce no rows.
    """
    features = [name for name in catalog if name not in CALENDAR_FEATURES]
    categories = np.array([catalog[name] for name in features])

    def attribute_trend(moments_by_key: dict[tuple, Moments]) -> list[dict]:
        moments_with_time = moments_by_key[()]
        moments = moments_by_key[()][1:]
        if not moments_with_time.varies[0]:
            return []
        *trends, observed = (
            moments_with_time.scatter[0, 1:] / moments_with_time.scatter[0, 0] * 10
        )
        effects = fit_ridge(moments, Scaling.fit(features, moments)).slopes * trends
        shares = {
            name: effects[categories == name].sum()
            for name in dict.fromkeys(categories.tolist())
        }
        shares["Unexplained"] = observed - effects.sum()
        return [
            {"category": name, "warming_per_decade": share, "observed": observed}
            for name, share in shares.items()
        ]

    df_with_time = df.withColumn("_years", year_fraction(DATE))
    schema = "category string, warming_per_decade double, observed double"
    return apply_to_moments(
        df_with_time, ["_years", *features, TARGET], [STUDY], attribute_trend, schema
    )


def chronological_backtest(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a ridge model on each study's earlier months and evaluate it on the last 30% of its months.

    Scaling is fitted on the training set only. Single-month studies have no training data and produce no row.
    """

    def backtest(moments_by_split: dict[tuple, Moments]) -> list[dict]:
        if len(moments_by_split) < 2:
            return []
        train = moments_by_split[(TRAIN,)]
        test = moments_by_split[(TEST,)]
        return [
            {
                "n_train": train.n,
                "n_test": test.n,
                **fit_ridge(train, Scaling.fit(features, train)).accuracy(test),
            }
        ]

    split_df = latest_periods_split(df, [STUDY], DATE)
    schema = "n_train bigint, n_test bigint, r2 double, rmse double"
    metrics_df = apply_to_moments(
        split_df,
        [*features, TARGET],
        [STUDY, "test_start"],
        backtest,
        schema,
        parts=[SPLIT],
    )
    return metrics_df.select(STUDY, "n_train", "n_test", "test_start", "r2", "rmse")


def category_ablation(df: DataFrame, catalog: Mapping[str, str]) -> DataFrame:
    """Repeat ``chronological_backtest`` for each category, once without its features and once with only them.

    Collinear features can substitute for each other, so coefficients can mask their importance. ``rmse_rise``
    measures a category's unique contribution. ``rmse_alone`` is its standalone error, for comparison with the
    baseline of predicting the mean.
    """
    features = list(catalog)
    categories = np.array(list(catalog.values()))

    def run_ablation(moments_by_split: dict[tuple, Moments]) -> list[dict]:
        if len(moments_by_split) < 2:
            return []
        train = moments_by_split[(TRAIN,)]
        test = moments_by_split[(TEST,)]
        scaling = Scaling.fit(features, train)

        def rmse(feature_mask: np.ndarray | bool) -> float:
            return fit_ridge(train, scaling.only(feature_mask)).accuracy(test)["rmse"]

        def ablate(mask: np.ndarray) -> dict:
            return {
                "n_features": mask.sum(),
                "rmse_without": rmse(~mask),
                "rmse_alone": rmse(mask),
            }

        study_metrics = {
            "n_train": train.n,
            "n_test": test.n,
            "rmse_full": rmse(True),
            "rmse_baseline": rmse(False),
        }
        return [
            {"category": name, **study_metrics, **ablate(categories == name)}
            for name in set(categories.tolist())
        ]

    rmse_fields = ", ".join(
        f"rmse_{name} double" for name in ("full", "without", "alone", "baseline")
    )
    schema = f"category string, n_features bigint, n_train bigint, n_test bigint, {rmse_fields}"
    split_df = latest_periods_split(df, [STUDY], DATE)
    metrics_df = apply_to_moments(
        split_df, [*features, TARGET], [STUDY], run_ablation, schema, parts=[SPLIT]
    )
    return metrics_df.withColumn("rmse_rise", col("rmse_without") - col("rmse_full"))


def tune_ridge(df: DataFrame, features: Sequence[str], model_path: str) -> DataFrame:
    """Tune the penalty by cross-validation grouped by year, save the refitted model, and return all fold errors.

    Per-fold moments are computed in a single scan and summed for each fit. On ties, the largest penalty is
    ``chosen``. If all rows fall in one fold, the result is empty and no model is saved.
    """
    moments = collect_moments(
        df.withColumn("_fold", pmod("year", CV_FOLDS)),
        [*features, TARGET],
        by=["_fold"],
    )
    folds = {fold: fold_moments for (fold,), fold_moments in sorted(moments.items())}

    def fit(train: Moments, exponent: int) -> LinearModel:
        return fit_ridge(train, Scaling.fit(features, train), 10.0**exponent)

    results = []
    if len(folds) > 1:
        train_moments = {
            fold: reduce(add, (folds[other] for other in folds if other != fold))
            for fold in folds
        }
        fold_rmses = {
            exponent: [
                fit(train_moments[fold], exponent).accuracy(test)["rmse"]
                for fold, test in folds.items()
            ]
            for exponent in PENALTY_EXPONENTS
        }
        sizes = [test.n for test in folds.values()]
        cv_rmse = {
            exponent: np.average(np.square(rmses), weights=sizes) ** 0.5
            for exponent, rmses in fold_rmses.items()
        }
        best_exponent = min(
            cv_rmse, key=lambda exponent: (round(cv_rmse[exponent], 6), -exponent)
        )
        save_model(
            df.sparkSession, fit(reduce(add, folds.values()), best_exponent), model_path
        )
        results = [
            (
                exponent,
                fold,
                train_moments[fold].n,
                folds[fold].n,
                rmse,
                cv_rmse[exponent],
                exponent == best_exponent,
            )
            for exponent, rmses in fold_rmses.items()
            for fold, rmse in zip(folds, rmses)
        ]
    schema = "alpha_exp int, fold int, n_train bigint, n_test bigint, rmse double, cv_rmse double, chosen boolean"
    return create_local_dataframe(df.sparkSession, results, schema)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save a linear model, its scaling and its penalty as a table with one row per term."""
    scaling = model.scaling
    terms = [(INTERCEPT, model.intercept, None, None)]
    terms += zip(scaling.features, model.coefficients, scaling.center, scaling.factor)
    rows = [(term_no, *term, model.penalty) for term_no, term in enumerate(terms)]
    write_table(create_local_dataframe(spark, rows, MODEL_SCHEMA), path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a model written by ``save_model``."""
    intercept, *terms = sorted(
        read_table(spark, path, StructType.fromDDL(MODEL_SCHEMA)).collect()
    )
    _, features, coefficients, mean, factor, _ = zip(*terms)
    scaling = Scaling(features, np.array(mean), np.array(factor))
    return LinearModel(
        scaling, np.array(coefficients), intercept.coefficient, intercept.penalty
    )


def score_with_stored_model(df: DataFrame, path: str) -> DataFrame:
    """Score new feature rows with a saved model, using the scaling fitted on its training data."""
    scored_df = load_model(df.sparkSession, path).predict(df, "predicted")
    return scored_df.select(
        *row_key(df),
        TARGET,
        "predicted",
        (col(TARGET) - col("predicted")).alias("residual"),
    )
