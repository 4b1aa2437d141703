"""Streaming jobs for panel rows, revisions and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, when

from warmtrace.climate import PANEL_DRIVERS, PANEL_KEY, BASELINE_LEVELS, STUDY, TARGET
from warmtrace.operators.associations import line_fits
from warmtrace.operators.columns import non_key_struct
from warmtrace.plans.residuals import accuracy_by_year
from warmtrace.plans.revisions import REVISION_ORDER, is_valid, open_quarantine
from warmtrace.sources.keyed import KeyedTable
from warmtrace.streaming.runner import StreamingJob, build_upsert_job


def latest_revisions(revisions: DataFrame, folder: str) -> StreamingJob:
    """Upsert the latest valid revision and valid revision count per panel month, and quarantine invalid revisions."""
    # Each invalid revision gets its own group, so that one query can feed both tables.
    invalid_id = when(~is_valid(), col("revision_id")).alias("_invalid_id")
    payload = non_key_struct(revisions, PANEL_KEY)
    latest = (
        revisions.dropDuplicates(["revision_id"])
        .groupBy(*PANEL_KEY, invalid_id)
        .agg(
            max_by(payload, struct(*REVISION_ORDER)).alias("_row"),
            count("*").alias("n_revisions"),
        )
        .select(*PANEL_KEY, "_row.*", "n_revisions")
    )
    table = KeyedTable.like(latest, f"{folder}/table", PANEL_KEY)
    quarantine = open_quarantine(revisions, folder)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.replace(batch.filter(is_valid()))
        quarantine.replace(batch.filter(~is_valid()))

    return StreamingJob(latest, upsert_batch, table, folder)


def driver_fits(panel_rows: DataFrame, folder: str) -> StreamingJob:
    """Incrementally update each study's linear regression of temperature on each measured driver."""
    fits = line_fits(
        panel_rows.dropDuplicates(list(PANEL_KEY)),
        [STUDY],
        PANEL_DRIVERS,
        TARGET,
        BASELINE_LEVELS,
    )
    fit_stats = fits.select(
        STUDY, col("feature").alias("driver"), "n", "slope", "intercept", "r"
    )
    return build_upsert_job(fit_stats, [STUDY, "driver"], folder)


def model_drift(predictions: DataFrame, folder: str) -> StreamingJob:
    """Incrementally update each model's test accuracy and bias per year."""
    return build_upsert_job(accuracy_by_year(predictions), ["model", "year"], folder)
