"""Tests for fitting models once and scoring later: across runs, after a failure, and with different core counts."""

import json
import os
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

import warmtrace
from tests.compare import assert_same_rows
from warmtrace import cli
from warmtrace.climate import FEATURE_CATALOG, MODELS, PANEL_KEY, TARGET
from warmtrace.plans import modelling
from warmtrace.sources.storage import OutputFolder, read_table


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def raise_os_error(*_):
    raise OSError("power cut")


@pytest.fixture(scope="module")
def data(odd_features):
    return modelling.split_dataset(odd_features, FEATURE_CATALOG)


def test_seeded_ranking_is_deterministic_across_core_counts_and_partitioning(
    spark, tmp_path
):
    # 100 synthetic studies, each with 3 regions and 500 months.
    panel = spark.range(150_000).selectExpr(
        "id div 1500 as study_id",
        "string(id % 3) as region",
        "add_months(date'1980-01-01', int(id div 3 % 500)) as date",
        "year(date) as year",
        "month(date) as month",
        "340 + id % 1500 / 20 + 5 * sin(id div 3) as co2_ppm",
        "1600 + 90 * sin(id div 3 * 7) as ch4_ppb",
        "300 + cos(id) as n2o_ppb",
        "1361 + sin(3 * id) as solar_w_m2",
        f"3 * ln(co2_ppm / 340) + 0.2 * sin(id * id) as {TARGET}",
    )
    panel.write.parquet(str(tmp_path / "in order"))
    panel.repartition(7).write.parquet(str(tmp_path / "shuffled"))

    baseline_output, two_core_output = (
        OutputFolder(str(tmp_path / name)) for name in ("wide", "narrow")
    )
    options = ["--forest-trees=4", "--boosting-rounds=6"]
    assert (
        cli.main(
            ["model", str(tmp_path / "in order"), baseline_output.root, *options], spark
        )
        == 0
    )
    two_core_env = {
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=3 pyspark-shell"
    }
    command = [
        sys.executable,
        "-m",
        "warmtrace",
        "model",
        str(tmp_path / "shuffled"),
        two_core_output.root,
        *options,
    ]
    subprocess.run(
        command,
        env=os.environ | two_core_env,
        cwd=Path(warmtrace.__file__).parents[1],
        check=True,
    )

    assert (
        read_table(spark, baseline_output.path(modelling.METRICS_TABLE)).first().n_train
        > 100_000
    )
    for table in (modelling.IMPORTANCE_TABLE, modelling.PREDICTION_TABLE):
        assert_same_rows(
            read_table(spark, two_core_output.path(table)),
            read_table(spark, baseline_output.path(table)),
            tolerance=1e-7,
        )
