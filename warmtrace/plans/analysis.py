"""The end-to-end pipeline: collect, model and report. Each stage reads only the previous stage's stored output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from warmtrace.climate import FEATURE_CATALOG
from warmtrace.models.settings import STANDARD_TREES, TreeSettings
from warmtrace.operators.columns import alias_columns
from warmtrace.plans import collection, modelling, reports, screening
from warmtrace.scratch import scratch_scope
from warmtrace.sources.filesystem import SharedPath
from warmtrace.sources.storage import (
    OutputFolder,
    input_path,
    read_declared,
    read_table,
)

log = logging.getLogger(__name__)

# The stages in execution order, each mapped to its main output table.
STAGES = {
    "collect": collection.PANEL_TABLE,
    "model": modelling.FEATURE_TABLE,
    "report": reports.TREND_TABLE,
}


class StageError(RuntimeError):
    """Raised when a stage fails, chained to the original exception. ``statuses`` holds each stage's status."""

    def __init__(self, stage: str, statuses: dict[str, str]) -> None:
        super().__init__(
            f"the {stage} stage failed; earlier tables are kept, so the run can restart there"
        )
        self.stage = stage
        self.statuses = statuses


@dataclass(frozen=True)
class Analysis:
    """The analysis pipeline for the landed files, solar series and optional feature catalog in ``data_dir``.

    If ``screen`` is set, the model stage first removes sentinel values and spikes from the panel.
    """

    spark: SparkSession
    data_dir: str
    output: OutputFolder
    settings: TreeSettings = STANDARD_TREES
    split: str = "random"
    screen: bool = False

    def collect(self) -> None:
        """Merge the landed files into the panel."""
        collection.run_collection(
            collection.Sources.read(self.spark, self.data_dir), self.output
        )

    def model(self) -> None:
        """Compute features, predictions and importance scores from the stored panel."""
        panel = modelling.read_panel(
            self.spark, self.output.path(collection.PANEL_TABLE)
        )
        if self.screen:
            screening.run_screening(panel, self.output)
            panel = modelling.read_panel(
                self.spark, self.output.path(screening.SCREENED_TABLE)
            )
        catalog_path = input_path(self.data_dir, "feature_catalog")
        has_catalog = SharedPath(self.spark, catalog_path).exists()
        catalog = (
            modelling.read_catalog(self.spark, catalog_path)
            if has_catalog
            else FEATURE_CATALOG
        )
        modelling.run_modelling(panel, catalog, self.output, self.settings, self.split)

    def report(self) -> None:
        """Build the figure tables from the stored features, importance scores and predictions."""
        reports.run_figures(
            reports.read_features(
                self.spark, self.output.path(modelling.FEATURE_TABLE)
            ),
            reports.read_importance(
                self.spark, self.output.path(modelling.IMPORTANCE_TABLE)
            ),
            reports.read_predictions(
                self.spark, self.output.path(modelling.PREDICTION_TABLE)
            ),
            self.output,
        )

    def run(self, first: str = "collect", last: str = "report") -> dict[str, str]:
        """Run the stages from ``first`` to ``last``, raising ``StageError`` on the first failure.

        Returns each stage's status: ``kept`` from an earlier run, ``done`` or ``not_run``.
        """
        stages = list(STAGES)
        start = stages.index(first)
        end = stages.index(last)
        statuses = {
            stage: "kept" if index < start else "not_run"
            for index, stage in enumerate(stages)
        }
        for stage in stages[start : end + 1]:
            log.info("starting the %s stage", stage)
            try:
                with scratch_scope():
                    getattr(self, stage)()
            except Exception as error:
                log.error("the %s stage failed: %s", stage, error)
                raise StageError(stage, statuses | {stage: "failed"}) from error
            statuses[stage] = "done"
        return statuses

    def stored_rows(self, stage: str) -> int | None:
        """Return the row count of a stage's main table, or None if it has not been written."""
        path = self.output.path(STAGES[stage])
        return (
            read_declared(self.spark, path, required=()).count()
            if SharedPath(self.spark, path).exists()
            else None
        )

    def summary(self) -> DataFrame:
        """Return one row per model of a completed pooled run, with table row counts, metrics and the top feature."""
        row_counts = (lit(self.stored_rows(stage)).cast("long") for stage in STAGES)
        count_cols = dict(zip(("n_merged", "n_features", "n_trend"), row_counts))
        importance = reports.read_importance(
            self.spark, self.output.path(modelling.IMPORTANCE_TABLE)
        )
        top_feature = importance.filter(col("rank") == 1).first().feature
        return read_table(self.spark, self.output.path(modelling.METRICS_TABLE)).select(
            "model",
            *alias_columns(count_cols),
            col("n_test").cast("long"),
            "r2",
            "rmse",
            lit(top_feature).alias("top_feature"),
        )
