"""Queries that profile, reshape, upsert and enrich the monthly panels: ``panel_rows`` and ``single_series``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from warmtrace.climate import (
    DATE,
    MIN_REQUIRED_ROWS,
    PANEL_DRIVERS,
    PANEL_KEY,
    REGION,
    STUDY,
    TARGET,
)
from warmtrace.functions.calendar import calendar_parts
from warmtrace.operators import events, profiling, splits, windows
from warmtrace.operators.columns import alias_columns, union_tagged
from warmtrace.operators.segments import SeriesSpec
from warmtrace.plans import features, revisions
from warmtrace.queries.inputs import (
    read_distinct_panel,
    read_panel_keys,
    create_scratch_output,
    materialize_panel_features,
)
from warmtrace.scratch import materialize
from warmtrace.sources.schemas import PANEL_SCHEMA
from warmtrace.sources.storage import read_input, read_table, write_table


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw panel per study: row count, plus missing and distinct value counts for each column."""
    columns = [REGION, DATE, TARGET, *PANEL_DRIVERS]
    return profiling.profile(
        read_input(spark, data_dir, "panel_rows"), [STUDY], columns, MIN_REQUIRED_ROWS
    )


def approx_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the whole panel in a single scan, using approximate distinct counts."""
    return profiling.approx_profile(read_input(spark, data_dir, "panel_rows"))


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing panel values and add the eruption flag and aerosol optical depth (AOD)."""
    return features.prepare_panel(read_input(spark, data_dir, "panel_rows"))


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the model features of every complete panel row."""
    return materialize_panel_features(spark, data_dir)


def single_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for single series, which have no regions and already include AOD and eruption flags."""
    return features.panel_features(read_input(spark, data_dir, "single_series"))


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly date spine over each regional series' date range to expose missing months."""
    months = windows.insert_missing_months(
        read_distinct_panel(spark, data_dir).select(*PANEL_KEY, TARGET),
        [STUDY, REGION],
        DATE,
    )
    return months.select(
        *PANEL_KEY, *alias_columns(calendar_parts(DATE)), "month_no", "observed", TARGET
    )


def flag_eruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each panel row's eruption flag and aerosol optical depth from the ``eruptions`` table."""
    keys = read_panel_keys(spark, data_dir)
    return (
        events.count_active_events(keys, read_input(spark, data_dir, "eruptions"), DATE)
        .withColumn("volcanic_flag", (col("n_active") > 0).cast("int"))
        .withColumn("aerosol_aod", features.aerosol_proxy())
    )


def eruption_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially decaying eruption impact and the adjusted temperature for each single series."""
    series, eruptions = (
        read_input(spark, data_dir, name) for name in ("single_series", "eruptions")
    )
    adjusted = (col(TARGET) - col("impact")).alias("temp_adjusted")
    return events.event_decay(series, eruptions, DATE).select(
        "series_id", DATE, "impact", adjusted
    )


def eruption_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's mean temperature during each eruption with the preceding window of equal length."""
    eruptions = read_input(spark, data_dir, "eruptions")
    response = events.event_response(
        read_distinct_panel(spark, data_dir), eruptions, [STUDY], DATE, TARGET
    )
    return response.withColumnRenamed("change", "temp_change")


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the regional panels and the single series, tagging each row with its source."""
    panel = read_input(spark, data_dir, "panel_rows").withColumnRenamed(
        STUDY, "source_id"
    )
    single_series = read_input(spark, data_dir, "single_series").withColumnRenamed(
        "series_id", "source_id"
    )
    return union_tagged({"panel": panel, "single": single_series}, "source")


def panel_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel as CSV and read it back as a downstream stage would."""
    path = create_scratch_output(spark).path("panel.csv")
    write_table(read_input(spark, data_dir, "panel_rows"), path)
    return read_table(spark, path, PANEL_SCHEMA)


def sorted_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole panel in chronological order with a global row index."""
    series_spec = SeriesSpec([], [DATE, STUDY, REGION], copies=True)
    indexed_panel = windows.row_index(
        read_input(spark, data_dir, "panel_rows"), series_spec
    )
    return create_scratch_output(spark).write(
        "sorted_panel", indexed_panel.sortWithinPartitions("row_index")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 30% of the panel rows to the test set using a reproducible random split."""
    return splits.random_split(
        materialize(read_panel_keys(spark, data_dir)), PANEL_KEY, unique=True
    )


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 30% of the (study, date) groups to the test set.

    Regions in a group share their feature values, so they stay in the same split to avoid leakage.
    """
    return splits.random_split(read_panel_keys(spark, data_dir), [STUDY, DATE])


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 30% of the panel rows to the test set. New data never changes existing assignments."""
    return splits.stable_split(read_panel_keys(spark, data_dir), PANEL_KEY)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the latest 30% of each study's rows to the test set."""
    keys = read_input(spark, data_dir, "panel_rows").select(*PANEL_KEY)
    return splits.tail_split(keys, SeriesSpec([STUDY], [DATE, REGION], copies=True))


def upsert_panel_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, upsert ``panel_revisions`` into it, and return the result."""
    panel, changes = (
        read_input(spark, data_dir, name) for name in ("panel_rows", "panel_revisions")
    )
    return (
        revisions.merge_revisions(panel, changes, create_scratch_output(spark).root)
        .read()
        .drop("revised_at")
    )


def refresh_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features, recompute them for studies affected by ``panel_revisions``, and return the full table."""
    panel, changes = (
        read_input(spark, data_dir, name) for name in ("panel_rows", "panel_revisions")
    )
    return revisions.refresh_features(
        panel, changes, create_scratch_output(spark).root
    ).read()
