"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from warmtrace.climate import FEATURE_CATALOG
from warmtrace.models.linear import RIDGE_PENALTY
from warmtrace.models.settings import TreeSettings
from warmtrace.plans import (
    collection,
    linear_models,
    modelling,
    reports,
    revisions,
    screening,
)
from warmtrace.plans.analysis import STAGES, Analysis, StageError
from warmtrace.plans.features import panel_features
from warmtrace.plans.model_store import ModelStore
from warmtrace.plans.screening import SpikeRule
from warmtrace.queries import findings, fits, landed, panels, readings
from warmtrace.scratch import materialize
from warmtrace.session import build_session
from warmtrace.sources.keyed import KeyedTable
from warmtrace.sources.schemas import INPUT_SCHEMAS, PANEL_SCHEMA
from warmtrace.sources.storage import (
    MissingTableError,
    OutputFolder,
    SchemaMismatchError,
    read_declared,
    write_table,
)
from warmtrace.streaming import files as file_streams
from warmtrace.streaming import panels as panel_streams
from warmtrace.streaming import readings as reading_streams
from warmtrace.streaming.runner import FILES_PER_BATCH, read_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]
Settings = TypeVar("Settings", TreeSettings, SpikeRule)

# Each streaming job, and the input table whose rows it expects in its landing folder.
STREAMS = {
    "gas-upserts": (file_streams.gas_upserts, "gas_files"),
    "panel": (file_streams.current_panel, "grid_files"),
    "revisions": (panel_streams.latest_revisions, "panel_revisions"),
    "driver-fits": (panel_streams.driver_fits, "panel_rows"),
    "model-drift": (panel_streams.model_drift, "past_predictions"),
    "monthly-means": (reading_streams.monthly_means, "station_readings"),
    "station-features": (reading_streams.station_features, "station_readings"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the modules in ``warmtrace.queries``."""
    return {
        name: function
        for module in (landed, panels, readings, findings, fits)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_output_folder(args: Namespace) -> OutputFolder:
    return OutputFolder(args.output, args.format)


def _build_settings(kind: type[Settings], args: Namespace) -> Settings:
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _load_catalog(spark: SparkSession, args: Namespace) -> modelling.Catalog:
    return (
        modelling.read_catalog(spark, args.catalog) if args.catalog else FEATURE_CATALOG
    )


def _load_features(spark: SparkSession, args: Namespace) -> DataFrame:
    return reports.read_features(
        spark, args.features or _get_output_folder(args).path(modelling.FEATURE_TABLE)
    )


def _load_importance(spark: SparkSession, args: Namespace) -> DataFrame:
    return reports.read_importance(
        spark,
        args.importance or _get_output_folder(args).path(modelling.IMPORTANCE_TABLE),
    )


def _load_predictions(spark: SparkSession, args: Namespace) -> DataFrame:
    return reports.read_predictions(
        spark,
        args.predictions or _get_output_folder(args).path(modelling.PREDICTION_TABLE),
    )


def analysis(spark: SparkSession, args: Namespace) -> None:
    """Collect, model and report in one run, or restart such a run at one of its stages."""
    stages = Analysis(
        spark,
        args.data,
        _get_output_folder(args),
        _build_settings(TreeSettings, args),
        args.split,
        args.screen,
    )
    stages.run(args.first, args.last)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed gas, temperature and yearly files into the monthly panel, and list the skipped lines."""
    sources = collection.Sources.read(spark, args.data)
    collection.run_collection(sources, _get_output_folder(args))
    collection.quarantine_skipped_lines(
        sources.gas_files, sources.grid_files, _get_output_folder(args)
    )


def unpack(spark: SparkSession, args: Namespace) -> None:
    """Write the landed tables as folders of plain files with fetch logs, which all jobs can read in their place."""
    collection.Sources.read(spark, args.data).unpack(args.to)


def audit(spark: SparkSession, args: Namespace) -> None:
    """List the files that the fetch logs name, and find those that are missing, cut short or in no log."""
    collection.audit_folders(spark, args.data, _get_output_folder(args))


def screen(spark: SparkSession, args: Namespace) -> None:
    """Put a panel's sentinels and isolated spikes in quarantine, and write the panel without them."""
    screening.run_screening(
        modelling.read_panel(spark, args.panel),
        _get_output_folder(args),
        _build_settings(SpikeRule, args),
    )


def model(spark: SparkSession, args: Namespace) -> None:
    """Derive the features of a panel, with or without regions, fit the four models and rank the drivers."""
    panel = modelling.read_panel(spark, args.panel)
    modelling.run_modelling(
        panel,
        _load_catalog(spark, args),
        _get_output_folder(args),
        _build_settings(TreeSettings, args),
        args.split,
    )


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit the four models on 70 percent of a panel's rows, and store them for later predictions."""
    catalog = _load_catalog(spark, args)
    settings = _build_settings(TreeSettings, args)
    features = materialize(
        panel_features(modelling.read_panel(spark, args.panel), required=list(catalog))
    )
    data = modelling.split_dataset(features, catalog, args.split, settings.seed)
    modelling.fit_and_store(data, ModelStore(spark, args.models), settings)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score a feature table with the four stored models, without fitting anything."""
    features = read_declared(spark, args.features, required=())
    modelling.run_scoring(
        features, ModelStore(spark, args.models), _get_output_folder(args), args.release
    )


def fit_linear(spark: SparkSession, args: Namespace) -> None:
    """Fit one linear model on all rows of a panel, and store it with its scaling."""
    features = panel_features(modelling.read_panel(spark, args.panel))
    fitted, _ = linear_models.fit_pooled(features, list(FEATURE_CATALOG), args.penalty)
    linear_models.save_model(spark, fitted, args.model)


def tune_ridge(spark: SparkSession, args: Namespace) -> None:
    """Choose the ridge penalty by cross-validation over whole years, and store the model refitted with it."""
    features = panel_features(modelling.read_panel(spark, args.panel))
    errors = linear_models.tune_ridge(features, list(FEATURE_CATALOG), args.model)
    errors.select("alpha_exp", "cv_rmse", "chosen").distinct().orderBy(
        "alpha_exp"
    ).show()


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a stored linear model to another panel, and write its predictions and residuals."""
    features = panel_features(modelling.read_panel(spark, args.panel))
    write_table(
        linear_models.score_with_stored_model(features, args.model), args.scores
    )


def figures(spark: SparkSession, args: Namespace) -> None:
    """Write the trend, importance, line fit and accuracy tables."""
    reports.run_figures(
        _load_features(spark, args),
        _load_importance(spark, args),
        _load_predictions(spark, args),
        _get_output_folder(args),
    )


def diagnostics(spark: SparkSession, args: Namespace) -> None:
    """Write the feature correlations, the residual box plots, and the predicted-versus-actual pairs."""
    output = _get_output_folder(args)
    summary = reports.run_diagnostics(
        _load_features(spark, args),
        _load_predictions(spark, args),
        list(FEATURE_CATALOG),
        output,
    )
    output.write(reports.DIAGNOSTICS_TABLE, summary)


def response_curves(spark: SparkSession, args: Namespace) -> None:
    """Write the mean temperature across the quantile bins of each study's top drivers."""
    reports.run_response_curves(
        _load_features(spark, args),
        _load_importance(spark, args),
        _get_output_folder(args),
    )


def lags(spark: SparkSession, args: Namespace) -> None:
    """Write the correlation of each study's top drivers with its global temperature at 25 lags."""
    reports.run_lags(
        _load_features(spark, args),
        _load_importance(spark, args),
        _get_output_folder(args),
    )


def residual_trend(spark: SparkSession, args: Namespace) -> None:
    """Write each model's mean test error by month."""
    reports.run_residual_trend(_load_predictions(spark, args), _get_output_folder(args))


def revise(spark: SparkSession, args: Namespace) -> None:
    """Merge revisions into the stored panel, and refresh the stored features of the studies that they touch."""
    panel = read_declared(spark, args.panel, PANEL_SCHEMA.names)
    changes = read_declared(
        spark, args.revisions, INPUT_SCHEMAS["panel_revisions"].names
    )
    revised = revisions.merge_revisions(panel, changes, args.store)
    revisions.refresh_features(revised.read(), changes, args.store)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from the Parquet files that land in a folder. A stopped job resumes."""
    build, table = STREAMS[args.job]
    source = read_stream(spark, args.landing, table, args.files_per_batch)
    if args.job == "panel":
        source = collection.Sources.read(spark, args.data, grid_files=source)
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else {"availableNow": True}
    )
    build(source, args.store).start(**trigger).awaitTermination()


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the current rows of a table that revisions or a stream keep, as one plain table."""
    write_table(KeyedTable(spark, args.table).read(), args.to)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    result = discover_queries()[args.name](spark, args.data)
    if args.to:
        write_table(result, args.to)
    else:
        result.show(truncate=False)


def _add_output_options(parser: ArgumentParser, *inputs: str) -> None:
    parser.add_argument("output", help="the folder in which the tables are overwritten")
    parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the tables' format",
    )
    for table in inputs:
        parser.add_argument(
            f"--{table}",
            help=f"the stored {table}, if they are not in the output folder",
        )


def _add_settings_options(parser: ArgumentParser, kind: type[Settings]) -> None:
    for field in fields(kind):
        option = "--" + field.name.replace("_", "-")
        parser.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--split",
        choices=modelling.SPLIT_MODES,
        default="random",
        help="how to hold out 30%%",
    )
    _add_settings_options(parser, TreeSettings)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. Each takes its description from the function that runs it."""
    parser = ArgumentParser(
        prog="warmtrace",
        description="Find what drives temperature across climate studies.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, **positional: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for argument, meaning in positional.items():
            subcommand.add_argument(argument, help=meaning)
        return subcommand

    data = "the folder with the input tables"
    options = add(analysis, data=data)
    _add_output_options(options)
    _add_model_options(options)
    options.add_argument(
        "--first", choices=STAGES, default="collect", help="the stage to start with"
    )
    options.add_argument(
        "--last", choices=STAGES, default="report", help="the stage to stop after"
    )
    options.add_argument(
        "--screen",
        action="store_true",
        help="take sentinels and spikes out before modelling",
    )

    _add_output_options(add(collect, data=data))
    _add_output_options(add(audit, data=data))
    add(unpack, data=data, to="the new data folder")

    panel = "the stored panel, as Parquet or as a path ending in .csv"
    options = add(screen, panel=panel)
    _add_output_options(options)
    _add_settings_options(options, SpikeRule)

    ranking = add(model, panel=panel)
    fitting = add(fit, panel=panel, models="the folder in which to store the models")
    _add_output_options(ranking)
    for options in (ranking, fitting):
        _add_model_options(options)
        options.add_argument(
            "--catalog",
            help="a stored table of the features to use, which may name the panel's own",
        )
    options = add(
        predict,
        features="the stored feature table",
        models="the folder of stored models",
    )
    _add_output_options(options)
    options.add_argument(
        "--release",
        type=int,
        help="the number of an earlier set of models to score with",
    )

    options = add(
        fit_linear, panel=panel, model="the table in which to store the model"
    )
    options.add_argument(
        "--penalty",
        type=float,
        default=RIDGE_PENALTY,
        help="0 for least squares; default: 1",
    )
    add(tune_ridge, panel=panel, model="the table in which to store the model")
    add(score, panel=panel, model="the stored model", scores="the table to overwrite")

    _add_output_options(add(figures), "features", "importance", "predictions")
    _add_output_options(add(diagnostics), "features", "predictions")
    _add_output_options(add(response_curves), "features", "importance")
    _add_output_options(add(lags), "features", "importance")
    _add_output_options(add(residual_trend), "predictions")

    store = "the folder that keeps the tables from one run to the next"
    add(
        revise,
        panel="the panel as first delivered",
        revisions="the table of revisions",
        store=store,
    )

    options = add(stream)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("landing", help="the folder in which files land")
    options.add_argument("store", help=store)
    options.add_argument(
        "--data",
        default=".",
        help="for the panel job, the folder with its other sources",
    )
    options.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running instead of only catching up",
    )
    options.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="default: %(default)s",
    )

    add(export, table="a table's folder in a store", to="the table to overwrite")

    options = add(query)
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {run.__doc__}" for name, run in discover_queries().items()
    )
    options.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    options.add_argument("data", help=data)
    options.add_argument(
        "--to",
        metavar="PATH",
        help="store the whole result instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if spark is None:
        spark = build_session(f"warmtrace {args.command.__name__}")
        spark.sparkContext.setLogLevel("WARN")
    try:
        args.command(spark, args)
    except (
        FileExistsError,
        MissingTableError,
        SchemaMismatchError,
        StageError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
