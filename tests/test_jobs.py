"""End-to-end job tests covering CLI invocation, reruns and failure handling."""

import logging
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark import TaskContext

from tests import samples
from tests.compare import assert_same_rows, run_duckdb_query, plan_of, to_sorted_tuples
from warmtrace import cli
from warmtrace.climate import MODELS, PANEL_KEY
from warmtrace.plans import collection, reports
from warmtrace.plans.analysis import Analysis, StageError
from warmtrace.plans.features import panel_features
from warmtrace.queries import fits, landed_sql, readings
from warmtrace.sources.schemas import PANEL_SCHEMA
from warmtrace.sources.storage import MissingTableError, read_input, read_table

TREE_OPTIONS = ["--forest-trees", "2", "--forest-depth", "4", "--boosting-rounds", "3"]


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: cli.main(list(map(str, args)), spark)


def get_part_file_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_collect_is_idempotent_and_reports_missing_data(
    spark, run, odd_dir, output, caplog
):
    with caplog.at_level(logging.INFO, "warmtrace"):
        assert [run("collect", odd_dir, output.root) for _ in range(2)] == [0, 0]
    panel_df = read_table(spark, output.path(collection.PANEL_TABLE), PANEL_SCHEMA)
    assert_same_rows(panel_df, run_duckdb_query(landed_sql.MERGED_PANEL_SQL, odd_dir))
    study_report_df = read_table(spark, output.path(collection.STUDY_REPORT))
    assert to_sorted_tuples(study_report_df.where("n_merged = 0")) == [
        (3, 0, False),
        (4, 0, False),
    ]
    assert "'skipped': 1, 'in studies where all failed': 1" in caplog.text


def test_analysis_supports_train_test_split_by_date(spark, run, odd_dir, output):
    assert (
        run("analysis", odd_dir, output.root, "--split", "by-date", *TREE_OPTIONS) == 0
    )
    top_features_df = read_table(spark, output.path(reports.FIT_TABLE)).where(
        "rank = 1"
    )
    assert to_sorted_tuples(top_features_df, "study_id", "feature") == [
        (1, "co2_ppm"),
        (2, "co2_ppm"),
    ]


def test_stage_fails_with_clear_error_on_missing_input(
    spark, run, odd_dir, output, caplog
):
    with pytest.raises(StageError) as exc_info:
        Analysis(spark, odd_dir, output).run(first="report")
    assert isinstance(exc_info.value.__cause__, MissingTableError)
    assert run("analysis", odd_dir, output.root, "--first", "model") == 1
    assert f"no table is stored at {output.path(collection.PANEL_TABLE)}" in caplog.text


@pytest.fixture(scope="module")
def folder(run, tmp_path_factory):
    """Run the model job on one CSV series with no ID, region or yearly columns and return the CSV output folder."""
    folder = tmp_path_factory.mktemp("csv")
    series_pdf = pd.DataFrame(samples.odd_tables()["single_series"]).query(
        "series_id == 1"
    )
    series_pdf = series_pdf.drop(
        columns=["series_id", "co2_emissions_gt", "land_use_gt"]
    )
    series_pdf.rename(columns={"temp_anomaly_c": "temp_anomaly_C"}).to_csv(
        folder / "series.csv", index=False
    )
    assert (
        run("model", folder / "series.csv", folder, "--format", "csv", *TREE_OPTIONS)
        == 0
    )
    return folder


@pytest.mark.parametrize(
    ("command", "sizes"),
    [
        (
            "figures",
            {"importance_by_method": 60, "top_driver_fits": 3, "model_accuracy": 4},
        ),
        (
            "diagnostics",
            {
                "target_correlations": 15,
                "residual_box_stats": 4,
                "diagnostics_summary": 1,
            },
        ),
        ("response-curves", {"top_drivers": 3}),
        ("lags", {"lagged_correlation": 75}),
        ("residual-trend", {}),
    ],
)
def test_report_requires_only_stored_tables(spark, run, folder, command, sizes):
    mtimes_before = get_part_file_mtimes(folder)
    assert run(command, folder, "--format", "csv") == 0
    assert {
        name: read_table(spark, f"{folder}/{name}.csv").count() for name in sizes
    } == sizes
    assert get_part_file_mtimes(folder).items() > mtimes_before.items()


def test_importance_csv_is_sorted_by_rank(folder):
    importance_pdf = pd.concat(
        map(pd.read_csv, sorted(get_part_file_mtimes(folder / "importance.csv")))
    )
    assert importance_pdf["rank"].tolist() == list(range(1, 22))


def test_query_command_writes_result_table(spark, run, odd_dir, tmp_path):
    assert run("query", "reading_growth", odd_dir, "--to", tmp_path / "growth") == 0
    assert_same_rows(
        read_table(spark, str(tmp_path / "growth")),
        readings.reading_growth(spark, odd_dir),
    )


def test_score_command_loads_model_saved_by_previous_run(spark, run, odd_dir, tmp_path):
    assert (
        run("fit-linear", f"{odd_dir}/panel_rows.parquet", tmp_path / "ridge.csv") == 0
    )
    assert (
        run(
            "score",
            f"{odd_dir}/single_series.parquet",
            tmp_path / "ridge.csv",
            tmp_path / "scores",
        )
        == 0
    )
    assert_same_rows(
        read_table(spark, str(tmp_path / "scores")),
        fits.score_new_series(spark, odd_dir),
    )


def test_panel_features_uses_single_shuffle_for_small_studies(spark, odd_dir):
    assert (
        plan_of(panel_features(read_input(spark, odd_dir, "panel_rows"))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.usefixtures("large_groups")
def test_panel_features_is_unaffected_by_task_retries(spark, odd_dir, odd_features):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    panel_df = read_input(spark, odd_dir, "panel_rows")
    assert_same_rows(
        panel_features(panel_df.mapInArrow(fail_on_first_attempt, panel_df.schema)),
        odd_features,
    )
