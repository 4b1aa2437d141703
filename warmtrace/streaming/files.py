"""Streaming jobs for landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct

from warmtrace.climate import DATE, REGIONAL_SERIES, STUDY, TARGET
from warmtrace.operators.columns import create_local_dataframe
from warmtrace.operators.ranking import last_rows
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.plans.collection import Sources, build_panel
from warmtrace.scratch import materialize, materialize_all
from warmtrace.sources import gas, grid, yearly
from warmtrace.sources.keyed import KeyedTable
from warmtrace.sources.landed import FETCH_ORDER, repartition_small_scan
from warmtrace.sources.schemas import PANEL_SCHEMA
from warmtrace.streaming.runner import StreamingJob


def gas_upserts(gas_files: DataFrame, folder: str) -> StreamingJob:
    """Upsert each month's value from the latest file containing that month, regardless of arrival order."""
    key_cols = [STUDY, "gas", "year", "month"]

    def parse_values(files: DataFrame) -> DataFrame:
        return gas.parse(files).select(
            *key_cols, "value", "file_id", "fetched_at", "line_no"
        )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        updates = parse_values(repartition_small_scan(batch))
        recency_order = [*FETCH_ORDER, -col("line_no")]
        table.replace(
            last_rows(
                table.read(near=batch).unionByName(updates), key_cols, recency_order
            )
        )

    table = KeyedTable.like(parse_values(gas_files), f"{folder}/table", [STUDY, "gas"])
    return StreamingJob(
        gas_files.filter(col("body").isNotNull()), upsert_batch, table, folder
    )


def _with_parsed_months(files: DataFrame) -> DataFrame:
    """Replace each grid file's body with a parsed ``months`` array, or null if it has no valid months."""
    by_file = grid.extract_temperatures(files).groupBy("file_id")
    months = by_file.agg(
        collect_list(struct(DATE, "year", "month", TARGET)).alias("months")
    )
    return files.drop("body").join(months, "file_id", "left")


def current_panel(sources: Sources, folder: str) -> StreamingJob:
    """Incrementally update the merged panel from the ``sources.grid_files`` stream. The other sources are static.

    Each file is parsed once, and the months of each region's preferred file are stored alongside the panel. A new
    file can change which years a study covers, and therefore the forward-filled emissions of its other regions, so
    each affected study is fully rebuilt.
    """
    spark = sources.grid_files.sparkSession
    fetched = sources.grid_files.filter(col("body").isNotNull())
    regions_table = KeyedTable.like(
        _with_parsed_months(create_local_dataframe(spark, [], fetched.schema)),
        f"{folder}/regions",
        REGIONAL_SERIES,
    )
    panel_table = KeyedTable.like(
        create_local_dataframe(spark, [], PANEL_SCHEMA),
        f"{folder}/table",
        REGIONAL_SERIES,
    )
    static_inputs = gas.monthly_gases(sources.gas_files), yearly.yearly_indicators(
        sources.yearly_files
    )
    gases, indicators = materialize_all(*static_inputs)

    def rebuild_affected_studies(batch: DataFrame, _: int) -> None:
        regions_table.replace(
            grid.select_preferred_fetches(
                regions_table.read(near=batch).unionByName(
                    _with_parsed_months(repartition_small_scan(batch))
                )
            )
        )
        affected_studies = broadcast_if_small(
            materialize(batch.select(STUDY).distinct())
        )
        affected_gases, affected_indicators = (
            df.join(affected_studies, STUDY, "left_semi") for df in (gases, indicators)
        )
        selected_files = materialize(regions_table.read(near=batch.select(STUDY)))
        temperatures = selected_files.select(*REGIONAL_SERIES, inline("months"))
        panel_table.replace(
            build_panel(
                temperatures, affected_gases, sources.solar_months, affected_indicators
            ),
            scope=selected_files,
        )

    return StreamingJob(fetched, rebuild_affected_studies, panel_table, folder)
