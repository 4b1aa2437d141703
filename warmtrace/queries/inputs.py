"""Shared helpers for loading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warmtrace.climate import DATE, PANEL_KEY, REGIONAL_SERIES
from warmtrace.operators.skew import deduplicate_within_groups
from warmtrace.plans import features, modelling, reports
from warmtrace.scratch import scratch_folder
from warmtrace.sources.storage import OutputFolder, read_input


def create_scratch_output(spark: SparkSession) -> OutputFolder:
    """Create a scratch folder for a query's intermediate tables."""
    return OutputFolder(scratch_folder(spark, "output"))


def catalog(spark: SparkSession, data_dir: str) -> modelling.Catalog:
    """Load the feature catalog from the data directory."""
    return modelling.feature_catalog(read_input(spark, data_dir, "feature_catalog"))


def read_distinct_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel and deduplicate rows that were delivered more than once."""
    return deduplicate_within_groups(
        read_input(spark, data_dir, "panel_rows"), REGIONAL_SERIES, [DATE]
    )


def read_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel's distinct (study, region, date) keys."""
    return read_input(spark, data_dir, "panel_rows").select(*PANEL_KEY).distinct()


def build_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel features lazily, for queries that read them once."""
    return features.panel_features(read_input(spark, data_dir, "panel_rows"))


def materialize_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the panel features as a table, for queries that read them several times."""
    output = create_scratch_output(spark)
    output.write(modelling.FEATURE_TABLE, build_panel_features(spark, data_dir))
    return reports.read_features(spark, output.path(modelling.FEATURE_TABLE))
