"""Modelling stage: build features, fit four models, generate predictions and rank the drivers.

All studies are pooled.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    raise_error,
)

from warmtrace import __version__
from warmtrace.climate import DATE, GASES, MODELS, STUDY, TARGET
from warmtrace.concurrency import in_pool, run_concurrently
from warmtrace.functions.labels import model_column
from warmtrace.models.bins import Bins
from warmtrace.models.dataset import Dataset, Model
from warmtrace.models.linear import Scaling, fit_least_squares, fit_ridge
from warmtrace.models.permutation import permutation_importance
from warmtrace.models.settings import STANDARD_TREES, TreeSettings
from warmtrace.models.trees import (
    TreeModel,
    fit_boosting,
    fit_forest,
    predict_together,
    stored_examples,
)
from warmtrace.operators.accuracy import unpivot_predictions, regression_metrics
from warmtrace.operators.columns import (
    column,
    filter_equals,
    find_columns,
    nans_to_nulls,
    create_local_dataframe,
)
from warmtrace.operators.ranking import order_by_levels
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.operators.splits import (
    SEED,
    SPLIT,
    TEST,
    latest_periods_split,
    random_split,
)
from warmtrace.plans.features import SERIES_IDS, panel_features, row_key
from warmtrace.plans.model_store import SPLITS, ModelStore
from warmtrace.scratch import materialize, scratch_scope
from warmtrace.sources.storage import OutputFolder, SchemaMismatchError, read_declared

log = logging.getLogger(__name__)

FEATURE_TABLE = "features"
IMPORTANCE_TABLE = "importance"
PREDICTION_TABLE = "predictions"
METRICS_TABLE = "model_metrics"
MODEL_FOLDER = "models"

# Split label for scored rows that were in neither the training set nor the test set.
NEW = "new"

SPLIT_MODES = ("random", "by-date", "chronological")

# Columns included in the prediction table in addition to the row key, split label and predictions.
CONTEXT_DRIVERS = (
    "co2_ppm",
    "ch4_ppb",
    "solar_w_m2",
    "aerosol_aod",
    "enso_proxy",
    "volcanic_flag",
)
CONTEXT_COLUMNS = ("year", "month", TARGET, *CONTEXT_DRIVERS)

Catalog = Mapping[str, str]
_CATALOG_COLUMNS = ("feature_no", "feature", "category")


@dataclass(frozen=True)
class ModellingResult:
    """Output tables of a modelling run."""

    predictions: DataFrame
    metrics: DataFrame
    importance: DataFrame

    def importance_with_sizes(self) -> DataFrame:
        """Return the importance table with ``n_train`` and ``n_test`` added to every row."""
        sizes = self.metrics.select("n_train", "n_test").first().asDict()
        return self.importance.withColumns(
            {name: lit(size).cast("long") for name, size in sizes.items()}
        )


def feature_catalog(table: DataFrame) -> Catalog:
    """Convert a catalog table (one row per feature) to a ``feature: category`` mapping ordered by ``feature_no``."""
    return {
        feature: category
        for _, feature, category in sorted(table.select(*_CATALOG_COLUMNS).collect())
    }


def read_catalog(spark: SparkSession, path: str) -> Catalog:
    """Read a stored catalog table, lowercasing feature names to match the columns of a stored panel."""
    return feature_catalog(
        read_declared(spark, path, _CATALOG_COLUMNS).withColumn(
            "feature", lower("feature")
        )
    )


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored panel. The ID, region, yearly measure, aerosol and volcanic flag columns are optional."""
    panel = read_declared(
        spark, path, required=(DATE, "year", "month", TARGET, *GASES, "solar_w_m2")
    )
    return (
        panel
        if find_columns(panel, names=SERIES_IDS)
        else panel.withColumn(STUDY, lit(0).cast("long"))
    )


def assign_train_test_split(
    features: DataFrame, mode: str = "random", seed: int = SEED
) -> DataFrame:
    """Assign 30% of a stored feature table to the test set.

    Regions on the same date share their features, and ``random`` mode can spread them across train and test.
    ``by-date`` keeps them in the same split, and ``chronological`` holds out each study's latest months.
    """
    if mode not in SPLIT_MODES:
        raise ValueError(f"the split must be one of {SPLIT_MODES}, not {mode!r}")
    id_cols = find_columns(features, names=SERIES_IDS)
    key_cols = row_key(features)
    if mode == "chronological":
        return materialize(
            latest_periods_split(features, id_cols, DATE).drop("test_start")
        )
    split_key = key_cols if mode == "random" else [*id_cols, DATE]
    return random_split(features, split_key, seed=seed, unique=split_key == key_cols)


def split_dataset(
    features: DataFrame, catalog: Catalog, mode: str = "random", seed: int = SEED
) -> Dataset:
    """Split a stored feature table with ``assign_train_test_split`` and compute the moments of each split."""
    return Dataset.of(
        assign_train_test_split(features, mode, seed),
        row_key(features),
        list(catalog),
        TARGET,
    )


def compare_splits(
    features: DataFrame, catalog: Catalog, seed: int = SEED
) -> DataFrame:
    """Fit and evaluate a ridge model under each split mode.

    Any advantage of the random split reflects leakage between similar train and test rows, not predictive skill.
    """

    def evaluate_split(mode: str) -> tuple:
        data = split_dataset(features, catalog, mode, seed)
        model = fit_ridge(data.train, Scaling.fit(data.features, data.train))
        return (
            mode,
            data.train.n,
            data.test.n,
            model.accuracy(data.train)["r2"],
            *model.accuracy(data.test).values(),
        )

    return create_local_dataframe(
        features.sparkSession,
        run_concurrently(
            features.sparkSession,
            [partial(evaluate_split, mode) for mode in SPLIT_MODES],
        ),
        "split_mode string, n_train bigint, n_test bigint, train_r2 double, test_r2 double, test_rmse double",
    )


def fit_models(
    data: Dataset,
    settings: TreeSettings = STANDARD_TREES,
    names: Sequence[str] = MODELS,
    on_fitted: Callable[[str, Model], None] = lambda name, model: None,
) -> dict[str, Model]:
    """Fit the named models on the same training set, calling ``on_fitted`` as each one completes.

    Boosting runs many short sequential jobs that leave cores idle, so the models are fitted concurrently, each in
    its own scheduler pool. A model's result does not depend on which other models are fitted.
    """
    spark = data.rows.sparkSession
    bins = Bins.fit(data, settings.max_bins) if set(names) & set(MODELS[2:]) else None
    blocks = stored_examples(data, bins, settings.seed) if bins else None
    linear_trainers = (
        partial(fit, data.train, data.scaling) for fit in (fit_least_squares, fit_ridge)
    )
    ensemble_trainers = (
        partial(fit, data, settings, bins, blocks) for fit in (fit_forest, fit_boosting)
    )
    trainers = dict(zip(MODELS, (*linear_trainers, *ensemble_trainers)))

    def fit(name: str) -> Model:
        model = trainers[name]()
        on_fitted(name, model)
        return model

    return dict(
        zip(
            names,
            run_concurrently(
                spark,
                [partial(in_pool, spark, name, partial(fit, name)) for name in names],
            ),
        )
    )


def fit_and_store(
    data: Dataset, store: ModelStore, settings: TreeSettings = STANDARD_TREES
) -> dict[str, Model]:
    """Fit the four models and publish them, with each row's split label, as the store's current release.

    Each model is saved as soon as it is fitted. Models already saved for the same data and settings are loaded
    instead of refitted, so a failed run resumes where it stopped.
    """
    inputs = (
        __version__,
        settings,
        list(data.key),
        list(data.features),
        data.train.n,
        data.checksum(),
    )
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    models = {
        name: store.read_model(artifact)
        for name in MODELS
        if (artifact := store.find(name, fingerprint))
    }
    if models:
        log.info("%s are already stored in %s", list(models), store.folder)
    missing_models = [name for name in MODELS if name not in models]
    models |= fit_models(
        data,
        settings,
        missing_models,
        lambda name, model: store.add_model(name, fingerprint, model),
    )
    if not store.find(SPLITS, fingerprint):
        store.add_splits(fingerprint, data.rows.select(*data.key, SPLIT))
    store.publish(fingerprint, MODELS, data.features)
    return {name: models[name] for name in MODELS}


def _with_predictions(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    ensembles = {}
    for name, model in models.items():
        if isinstance(model, TreeModel):
            ensembles[model_column(name)] = model
        else:
            rows = model.predict(rows, model_column(name))
    return predict_together(rows, ensembles)


def prediction_table(data: Dataset, models: Mapping[str, Model]) -> DataFrame:
    """Score all train and test rows with every model."""
    return _with_predictions(data.rows, models).select(
        *data.key, *CONTEXT_COLUMNS, SPLIT, *map(model_column, models)
    )


def run_scoring(
    features: DataFrame,
    store: ModelStore,
    output: OutputFolder,
    release: int | None = None,
) -> DataFrame:
    """Score a feature table with the current models, or a given ``release``, and overwrite the prediction table.

    Features are matched by name, and a missing column or value raises an error. Rows whose key was present at fit
    time keep their split label even if their values have changed; all others are labelled ``new``. No models are
    fitted.
    """
    artifacts = store.read(release)
    key_cols = row_key(features)
    if missing_features := sorted(
        set(artifacts.features) - set(find_columns(features, numeric=True))
    ):
        raise SchemaMismatchError(
            f"the stored models need the numeric features {missing_features}"
        )
    null_checks = {
        name: coalesce(column(name), raise_error(f"a row has no {name}"))
        for name in artifacts.features
    }
    scored_df = _with_predictions(
        nans_to_nulls(features).withColumns(null_checks), artifacts.models
    )

    context_cols = find_columns(features, CONTEXT_COLUMNS)
    prediction_cols = list(map(model_column, artifacts.models))
    scored_df = scored_df.select(*key_cols, *context_cols, *prediction_cols)
    split = lit(NEW)
    if artifacts.splits.columns == [*key_cols, SPLIT]:
        scored_df = scored_df.join(
            broadcast_if_small(artifacts.splits), key_cols, "left"
        )
        split = coalesce(SPLIT, split)
    predictions = scored_df.select(
        *key_cols, *context_cols, split.alias(SPLIT), *prediction_cols
    )
    counts = {"rows": count("*"), NEW: count_if(col(SPLIT) == NEW)}
    return output.write(PREDICTION_TABLE, predictions, report=counts)


def held_out_metrics(data: Dataset, predictions: DataFrame) -> DataFrame:
    """Compute each model's R-squared and RMSE on the test set."""
    metrics = regression_metrics(
        unpivot_predictions(
            filter_equals(predictions, SPLIT, TEST), [], TARGET, MODELS
        ),
        [],
    )
    n_train = lit(data.train.n).cast("long").alias("n_train")
    return metrics.select(
        "model", "model_no", n_train, col("n").alias("n_test"), "r2", "rmse"
    )


def _rank_scores(scores: Mapping[str, float]) -> dict[str, int]:
    """Rank features by descending score, starting at 1. Ties keep their input order."""
    return {
        feature: rank
        for rank, feature in enumerate(
            sorted(scores, key=scores.get, reverse=True), start=1
        )
    }


def importance_table(
    data: Dataset, models: Mapping[str, Model], catalog: Catalog, seed: int = SEED
) -> DataFrame:
    """Compute feature importance by four methods and rank by the boosted model's permutation importance.

    If the target is constant in the test set, R-squared is undefined and permutation importance is reported as 0.
    """
    linear, _, forest, boosted = (models[name] for name in MODELS)
    # Permuting a feature's bin indices is equivalent to permuting its values and avoids re-binning for every trial.
    binned_df = boosted.bins.number(data.test_rows)
    bin_cols = boosted.bins.columns
    results = permutation_importance(
        boosted.binned,
        binned_df,
        data.test,
        data.key,
        bin_cols,
        TARGET,
        seed=seed,
        predict=boosted.binned.for_tasks(),
    )
    r2_drops = {
        feature: (mean or 0.0, std or 0.0)
        for feature, (mean, std) in zip(data.features, results.values())
    }
    ranks = _rank_scores({feature: r2_drops[feature][0] for feature in catalog})
    importances = zip(catalog, linear.importance, forest.importance, boosted.importance)
    return create_local_dataframe(
        data.rows.sparkSession,
        [
            (feature, catalog[feature], *scores, *r2_drops[feature], ranks[feature])
            for feature, *scores in importances
        ],
        "feature string, category string, linear_std_coef double, random_forest double, gradient_boosting double, "
        "permutation double, permutation_std double, rank int",
    )


def run_modelling(
    panel: DataFrame,
    catalog: Catalog,
    output: OutputFolder,
    settings: TreeSettings = STANDARD_TREES,
    split: str = "random",
) -> ModellingResult:
    """Overwrite the feature, prediction, metrics and importance tables, and log each model's test metrics.

    The catalog may list derived features and any numeric panel columns. Missing values in unlisted features do not
    cause a row to be dropped. Models are saved in the ``models`` output subfolder; see ``fit_and_store``.
    """
    with scratch_scope():
        features = output.write(
            FEATURE_TABLE, panel_features(panel, required=list(catalog))
        )
    data = split_dataset(features, catalog, split, settings.seed)
    models = fit_and_store(
        data, ModelStore(panel.sparkSession, f"{output.root}/{MODEL_FOLDER}"), settings
    )

    def predict_and_evaluate() -> tuple[DataFrame, DataFrame]:
        predictions = output.write(PREDICTION_TABLE, prediction_table(data, models))
        metrics = output.write(METRICS_TABLE, held_out_metrics(data, predictions))
        for row in order_by_levels(metrics, "model", MODELS).collect():
            log.info("%s: test R² %s, RMSE %s", row.model, row.r2, row.rmse)
        return predictions, metrics

    rank_features = partial(importance_table, data, models, catalog, settings.seed)
    (predictions, metrics), ranking = run_concurrently(
        panel.sparkSession, [predict_and_evaluate, rank_features]
    )
    importance = output.write(IMPORTANCE_TABLE, ranking, order=["rank"])
    return ModellingResult(predictions, metrics, importance)


def rank_features_by_forest(
    data: Dataset, catalog: Catalog, settings: TreeSettings = STANDARD_TREES
) -> DataFrame:
    """Rank features by random forest importance and include the forest's test R-squared."""
    forest = fit_forest(data, settings)
    metrics = held_out_metrics(
        data, prediction_table(data, {"Random Forest": forest})
    ).collect()[0]
    scores = dict(zip(catalog, forest.importance))
    return create_local_dataframe(
        data.rows.sparkSession,
        [
            (name, catalog[name], scores[name], rank, data.test.n, metrics.r2)
            for name, rank in _rank_scores(scores).items()
        ],
        "feature string, category string, importance double, rank int, n_test bigint, test_r2 double",
    )


def learning_curve(data: Dataset, settings: TreeSettings = STANDARD_TREES) -> DataFrame:
    """Return the boosted model's train and test RMSE after each boosting round."""
    boosted = fit_boosting(data, settings)
    errors = zip(
        boosted.error_by_round(data.train_rows, TARGET),
        boosted.error_by_round(data.test_rows, TARGET),
    )
    return create_local_dataframe(
        data.rows.sparkSession,
        [
            (round_no, data.train.n, data.test.n, *rmses)
            for round_no, rmses in enumerate(errors, start=1)
        ],
        "round_no int, n_train bigint, n_test bigint, train_rmse double, test_rmse double",
    )
