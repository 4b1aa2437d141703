"""The collection stage: merge landed gas, temperature and yearly files into one monthly panel per study."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, forall

from warmtrace.climate import (
    DATE,
    MIN_REQUIRED_ROWS,
    PANEL_COLUMNS,
    PANEL_DRIVERS,
    REGIONAL_SERIES,
    STUDY,
)
from warmtrace.concurrency import run_concurrently
from warmtrace.operators.alignment import join_by_period, enrich
from warmtrace.operators.columns import drop_incomplete, alias_columns, union_tagged
from warmtrace.scratch import materialize_all
from warmtrace.sources import gas, grid, yearly
from warmtrace.sources.fetch_log import STATES
from warmtrace.sources.landed import LANDED_TABLES, get_logged_folder, read_landed
from warmtrace.sources.storage import (
    MissingTableError,
    OutputFolder,
    input_path,
    read_input,
)

PANEL_TABLE = "merged_panel.csv"
REGION_REPORT = "region_sources"
STUDY_REPORT = "study_sizes"
QUARANTINE_TABLE = "skipped_lines"
AUDIT_TABLE = "landed_files"


@dataclass(frozen=True)
class Sources:
    """The input tables of the collection stage."""

    gas_files: DataFrame
    grid_files: DataFrame
    yearly_files: DataFrame
    solar_months: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, grid_files: DataFrame | None = None
    ) -> Sources:
        """Read the sources from a data folder. Pass ``grid_files`` to override that source, e.g. with a stream."""
        return cls(
            read_landed(spark, data_dir, "gas_files", together=[STUDY]),
            (
                read_landed(spark, data_dir, "grid_files", together=REGIONAL_SERIES)
                if grid_files is None
                else grid_files
            ),
            read_landed(spark, data_dir, "yearly_files", together=[STUDY]),
            read_input(spark, data_dir, "solar_months"),
        )

    def unpack(self, data_dir: str) -> None:
        """Export to a new data folder, with fetch logs and one plain file per fetch that other tools can open."""
        spark = self.solar_months.sparkSession
        writes = (
            partial(get_logged_folder(spark, data_dir, name).write, getattr(self, name))
            for name in LANDED_TABLES
        )
        run_concurrently(spark, writes)
        self.solar_months.write.parquet(input_path(data_dir, "solar_months"))

    def fetched_studies(self) -> DataFrame:
        """Return the study of every fetch, including failed fetches."""
        return (
            self.gas_files.select(STUDY)
            .union(self.grid_files.select(STUDY))
            .union(self.yearly_files.select(STUDY))
        )


def build_panel(
    temperatures: DataFrame, gases: DataFrame, solar: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Join the monthly and yearly drivers to the regional temperatures.

    The drivers are first joined with each other, per study and month, so that the much larger temperature table is
    joined only once. Months without carbon dioxide are dropped, but their years' emissions are still forward-filled
    into later years.
    """
    monthly_drivers = enrich(drop_incomplete(gases, ["co2_ppm"]), solar)
    drivers = join_by_period(
        monthly_drivers, indicators, [STUDY], "year", observed=temperatures
    )
    return temperatures.join(drivers, [STUDY, "year", "month"]).select(*PANEL_COLUMNS)


def _study_sizes(
    sources: Sources, tables: dict[str, DataFrame], **extra_aggs: Column
) -> DataFrame:
    """Count each study's rows in ``tables``, which must include ``n_merged``, with a single small shuffle."""
    counts = {name: count_if(col("_table") == name) for name in tables}
    unioned = union_tagged({"fetched": sources.fetched_studies(), **tables}, "_table")
    sizes = unioned.groupBy(STUDY).agg(*alias_columns(counts | extra_aggs))
    return sizes.withColumn("enough_rows", col("n_merged") >= MIN_REQUIRED_ROWS)


def report_regions(grid_files: DataFrame, output: OutputFolder) -> None:
    """Write a report of each region's selected file, skipped regions and failed studies, and log the counts."""
    counts = {
        "regions": count("*"),
        "skipped": count_if(col("status") == "skipped"),
        "in studies where all failed": count_if("study_failed"),
    }
    output.write(REGION_REPORT, grid.report_file_selection(grid_files), report=counts)


def audit_folders(
    spark: SparkSession, data_dir: str, output: OutputFolder
) -> DataFrame:
    """Reconcile fetch logs with landed files without reading their contents. Write and return the audit, logging counts."""
    folders = {name: get_logged_folder(spark, data_dir, name) for name in LANDED_TABLES}
    audits = {
        name: folder.audit() for name, folder in folders.items() if folder.exists()
    }
    if not audits:
        raise MissingTableError(f"{data_dir} has no fetch log")
    columns = (
        "source",
        "file_id",
        STUDY,
        "fetched_at",
        "path",
        "n_bytes",
        "stored_bytes",
        "status",
    )
    counts = {state: count_if(col("status") == state) for state in STATES}
    return output.write(
        AUDIT_TABLE, union_tagged(audits, "source").select(*columns), report=counts
    )


def run_collection(sources: Sources, output: OutputFolder) -> DataFrame:
    """Write the merged panel as CSV and return it.

    Skipped regions, failed studies and undersized studies are written to two reports and counted in the log. They
    do not block the other studies.
    """
    merged = build_panel(
        grid.regional_temperatures(sources.grid_files),
        gas.monthly_gases(sources.gas_files),
        sources.solar_months,
        yearly.yearly_indicators(sources.yearly_files),
    )
    writes = [
        partial(output.write, PANEL_TABLE, merged),
        partial(report_regions, sources.grid_files, output),
    ]
    panel, _ = run_concurrently(merged.sparkSession, writes)
    study_counts = {
        "studies": count("*"),
        f"under {MIN_REQUIRED_ROWS} rows": count_if(~col("enough_rows")),
    }
    output.write(
        STUDY_REPORT, _study_sizes(sources, {"n_merged": panel}), report=study_counts
    )
    return panel


def source_coverage(sources: Sources) -> DataFrame:
    """Return per-study row counts for each source and for the merged panel."""
    gases, temperatures, indicators = materialize_all(
        gas.monthly_gases(sources.gas_files),
        grid.regional_temperatures(sources.grid_files),
        yearly.yearly_indicators(sources.yearly_files),
    )
    merged = build_panel(temperatures, gases, sources.solar_months, indicators)
    is_complete = forall(array(*PANEL_DRIVERS), lambda value: value.isNotNull())
    tables = {
        "n_gas": gases.select(STUDY),
        "n_temperature": temperatures.select(STUDY),
        "n_yearly": indicators.select(STUDY),
        "n_merged": merged.select(STUDY, DATE, is_complete.alias("_is_complete")),
    }
    return _study_sizes(
        sources,
        tables,
        n_complete=count_if("_is_complete"),
        first_date=F.min(DATE),
        last_date=F.max(DATE),
    )


def quarantine_skipped_lines(
    gas_files: DataFrame, grid_files: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write and return every line that the text parsers skip, with the reason, so that dropped data can be traced."""
    parsed_lines = union_tagged(
        {"gas": gas.parse_lines(gas_files), "grid": grid.judge_lines(grid_files)},
        "source",
    )
    skipped = parsed_lines.filter(col("reason").isNotNull())
    return output.write(
        QUARANTINE_TABLE,
        skipped.select("source", "file_id", "line_no", STUDY, "reason", "line"),
    )
