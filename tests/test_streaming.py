"""Each streaming job must match the batch result for the same input, despite restarts and failures."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lag, last, lead, lit

from tests import samples
from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_tuples
from warmtrace.climate import TARGET
from warmtrace.plans import residuals
from warmtrace.plans.collection import Sources
from warmtrace.queries import landed_sql
from warmtrace.sources.schemas import INPUT_SCHEMAS
from warmtrace.sources.storage import read_input
from warmtrace.streaming import files, panels, readings
from warmtrace.streaming.runner import read_stream


@pytest.fixture
def replay(spark, tmp_path):
    """Deliver rows in two micro-batches. The job fails after applying the second, so that batch is replayed."""

    def run(table_name, build_job, rows=None):
        rows = rows or samples.odd_tables()[table_name]

        def create_job():
            return build_job(
                read_stream(spark, str(tmp_path / "landing"), table_name), str(tmp_path)
            )

        samples.write_input(
            rows[1::2], table_name, tmp_path / "landing" / "first.parquet"
        )
        create_job().catch_up()
        samples.write_input(
            rows[::2], table_name, tmp_path / "landing" / "second.parquet"
        )
        failing_job = create_job()

        def apply_then_fail(batch_df, batch_id):
            failing_job.apply(batch_df, batch_id)
            raise OSError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(failing_job, apply=apply_then_fail).catch_up()
        return create_job().catch_up()

    return run


def test_late_arriving_older_gas_file_only_inserts_missing_months(replay):
    # The file contents are synthetic. The second file is newer than the first but arrives before it.
    bodies = [
        "2000 1 0 1.0\n2000 2 0 1.0\n2000 3 0 1.0",
        "2000 2 0 2.0\n2000 2 0 9.0\n2000 3 0 nan",
        None,
    ]
    file_rows = [
        {
            "file_id": 9 - day,
            "study_id": 1,
            "gas": "co2",
            "fetched_at": samples.START + timedelta(day),
            "body": body,
        }
        for day, body in enumerate(bodies)
    ]
    stored_df = replay("gas_files", files.gas_upserts, file_rows)
    assert to_sorted_tuples(stored_df, "month", "value", "file_id") == [
        (1, 1.0, 9),
        (2, 2.0, 8),
        (3, None, 8),
    ]


def test_primary_files_replace_their_fallbacks_in_the_panel(spark, odd_dir, replay):
    def build_job(grid_files, store_dir):
        return files.current_panel(Sources.read(spark, odd_dir, grid_files), store_dir)

    assert_same_rows(
        replay("grid_files", build_job),
        run_duckdb_query(landed_sql.MERGED_PANEL_SQL, odd_dir),
    )


def test_late_primary_file_deletes_fallback_months_and_updates_forward_filled_values(
    table, replay
):
    # The file contents are synthetic. The Global fallback file and the NH primary file arrive first.
    def make_file_row(file_id, region, mirror, year, cells):
        metadata = {
            "file_id": file_id,
            "study_id": 1,
            "region": region,
            "mirror": mirror,
            "fetched_at": samples.START,
        }
        return metadata | {"body": f"{year} {cells}{' *' * 11}"}

    def build_job(grid_files, store_dir):
        gases = [
            (
                1,
                1,
                "co2",
                samples.START,
                "1999 1 0 367\n2000 1 0 369\n2001 1 0 371\n2001 2 0 372",
            )
        ]
        emissions = [(2, 1, samples.START, "year,co2\n1999,24\n2000,25")]
        static_rows = {
            "gas_files": gases,
            "yearly_files": emissions,
            "solar_months": [(2001, 1, 1361.5)],
        }
        static_dfs = {
            name: table(INPUT_SCHEMAS[name], rows) for name, rows in static_rows.items()
        }
        return files.current_panel(
            Sources(grid_files=grid_files, **static_dfs), store_dir
        )

    file_rows = [
        make_file_row(10, "Global", 0, 2000, "40 41"),
        make_file_row(11, "Global", 1, 1999, "30 31"),
        make_file_row(12, "NH", 1, 2001, "90 91"),
        make_file_row(13, "NH", 0, 2001, "50 999"),
    ]
    columns = "region", "date", TARGET, "co2_ppm", "solar_w_m2", "co2_emissions_gt"
    assert to_sorted_tuples(replay("grid_files", build_job, file_rows), *columns) == [
        ("Global", date(2000, 1, 1), 0.4, 369, None, 25),
        ("NH", date(2001, 1, 1), 0.5, 371, 1361.5, 25),
    ]


def test_model_drift(spark, odd_dir, replay):
    expected_df = residuals.accuracy_by_year(
        read_input(spark, odd_dir, "past_predictions")
    )
    assert_same_rows(replay("past_predictions", panels.model_drift), expected_df)


def test_station_features_apply_late_readings_in_event_time_order(
    spark, odd_dir, replay, n_scratch_tables
):
    window = Window.partitionBy("station_id").orderBy("measured_at", "reading_id")
    features_df = (
        read_input(spark, odd_dir, "station_readings")
        .distinct()
        .select(
            "station_id",
            count("*").over(window).alias("n_readings"),
            "reading_id",
            "measured_at",
            last("co2_ppm", ignorenulls=True).over(window).alias("co2_last"),
            coalesce(col("co2_ppm") - lag("co2_ppm").over(window), lit(0.0)).alias(
                "co2_growth"
            ),
            avg("co2_ppm").over(window.rowsBetween(-11, 0)).alias("co2_ppm_ma12"),
            (F.sum("aerosol_aod").over(window) / 100).alias("cum_aerosol"),
            lead("reading_id").over(window).isNull().alias("is_last"),
        )
    )
    stored_df = replay("station_readings", readings.station_features).drop(
        *readings.STATE_COLUMNS
    )
    assert_same_rows(stored_df, features_df.filter("is_last").drop("is_last"))
    assert n_scratch_tables() == 0
