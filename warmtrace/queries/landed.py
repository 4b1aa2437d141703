"""Queries on the landed files: ``gas_files``, ``grid_files`` and ``yearly_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warmtrace.climate import REGION, REGIONAL_SERIES, STUDY, TARGET
from warmtrace.plans import collection, editions, screening
from warmtrace.plans.collection import Sources
from warmtrace.queries.inputs import create_scratch_output
from warmtrace.sources import gas, grid, yearly
from warmtrace.sources.landed import read_landed


def parse_gas_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all gas files into typed rows."""
    parsed = gas.parse(read_landed(spark, data_dir, "gas_files"))
    return parsed.select("file_id", "line_no", STUDY, "gas", "year", "month", "value")


def align_gas_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each study's three gases into columns, keeping every month present in any of the series."""
    return gas.monthly_gases(
        read_landed(spark, data_dir, "gas_files", together=[STUDY])
    )


def parse_grid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the temperature grids into one row per valid cell, in degrees Celsius."""
    cells = grid.parse(read_landed(spark, data_dir, "grid_files"))
    return cells.select("file_id", "line_no", STUDY, REGION, "year", "month", TARGET)


def choose_grid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the temperature file selected for each region, flagging regions and studies that have none."""
    return grid.report_file_selection(
        read_landed(spark, data_dir, "grid_files", together=REGIONAL_SERIES)
    )


def regional_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all regional temperature series into one table, and report regions without a file."""
    files = read_landed(spark, data_dir, "grid_files", together=REGIONAL_SERIES)
    collection.report_regions(files, create_scratch_output(spark))
    return grid.regional_temperatures(files)


def resolve_yearly_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the entity, year and emissions column names from each yearly file's header."""
    return yearly.report_resolved_columns(read_landed(spark, data_dir, "yearly_files"))


def yearly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global emissions per study and year."""
    return yearly.yearly_indicators(
        read_landed(spark, data_dir, "yearly_files", together=[STUDY])
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, missing-value count and value range of each column in each yearly file."""
    return yearly.infer_column_types(read_landed(spark, data_dir, "yearly_files"))


def skipped_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines rejected by the gas and grid parsers, with the rejection reason."""
    files = (read_landed(spark, data_dir, name) for name in ("gas_files", "grid_files"))
    return collection.quarantine_skipped_lines(*files, create_scratch_output(spark))


def source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly values added, removed or revised by each new version of a gas or temperature file."""
    return editions.source_changes(
        *(read_landed(spark, data_dir, name) for name in ("gas_files", "grid_files"))
    )


def collect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection stage and return the merged monthly panel that it writes."""
    return collection.run_collection(
        Sources.read(spark, data_dir), create_scratch_output(spark)
    )


def screen_merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out sentinel values and isolated spikes in the merged panel, counting and quarantining them."""
    return screening.run_screening(
        collect_sources(spark, data_dir), create_scratch_output(spark)
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's row count per source and whether its merged panel meets the minimum row count."""
    return collection.source_coverage(Sources.read(spark, data_dir))
