"""Tests for data quality screening. All sentinel values and spikes are synthetic."""

import shutil
from datetime import date

import pytest

from tests import samples
from tests.compare import assert_same_rows, plan_of, to_sorted_tuples
from warmtrace import cli
from warmtrace.climate import TARGET
from warmtrace.plans import modelling, screening
from warmtrace.sources.schemas import PANEL_SCHEMA
from warmtrace.sources.storage import read_table

# With a candidate spike between these lists, the nine-month window has median 10 and median absolute deviation 1.
BEFORE = [9.0, 10.0, 11.0, 10.0]
AFTER = [9.0, 10.0, 11.0, 9.0]


def make_series(region, values, measure=TARGET, months_apart=1):
    for i, value in enumerate(values):
        year, month = divmod(i * months_apart, 12)
        row = {
            "study_id": 1,
            "region": region,
            "date": date(2000 + year, month + 1, 1),
            "land_use_gt": -1.0,
        }
        row |= {
            "year": 2000 + year,
            "month": month + 1,
            TARGET: -0.5,
            "co2_ppm": 370.0,
            measure: value,
        }
        yield tuple(map(row.get, PANEL_SCHEMA.names))


@pytest.fixture(scope="module")
def panel(table):
    cases = [
        make_series("spike", [*BEFORE, 20.1, *AFTER]),
        make_series("at the limit", [*BEFORE, 20.0, *AFTER]),
        make_series("too few", [*BEFORE, 99.0, None, None, None, 9.0]),
        make_series("too far apart", [*BEFORE, 99.0, *AFTER], months_apart=3),
        make_series(
            "just in reach", [*BEFORE, 99.0, *AFTER], "ch4_ppb", months_apart=2
        ),
        make_series("flat", [5.0] * 6 + [99.0] + [5.0] * 6),
        make_series(
            "sentinels", [-99.99, 0.0, 9.0, 10.0, 99.0, 11.0, 10.0, 9.0], "co2_ppm"
        ),
        make_series("spike", [*BEFORE, 20.1]),
    ]
    return table(PANEL_SCHEMA, [row for case in cases for row in case])


def test_rejects_only_out_of_range_values_and_spikes_above_threshold(
    spark, panel, output
):
    screened_df = screening.run_screening(panel, output)
    assert to_sorted_tuples(
        read_table(spark, output.path(screening.QUARANTINE_TABLE)).drop("study_id")
    ) == [
        ("just in reach", date(2000, 9, 1), "ch4_ppb", 99.0, "spike"),
        ("sentinels", date(2000, 1, 1), "co2_ppm", -99.99, "impossible"),
        ("sentinels", date(2000, 2, 1), "co2_ppm", 0.0, "impossible"),
        ("spike", date(2000, 5, 1), TARGET, 20.1, "spike"),
    ]
    columns = "region", TARGET, "co2_ppm", "ch4_ppb", "n_impossible", "n_spikes", "kept"
    assert to_sorted_tuples(
        screened_df.filter("n_impossible + n_spikes > 0"), *columns
    ) == [
        ("just in reach", -0.5, 370, None, 0, 1, True),
        *[("sentinels", -0.5, None, None, 1, 0, False)] * 2,
        ("spike", None, 370, None, 0, 1, False),
    ]
    assert (
        panel.subtract(screened_df.select(*PANEL_SCHEMA.names)).count() == 4
        and screened_df.count() == panel.distinct().count()
    )
    valid_df = modelling.read_panel(spark, output.path(screening.SCREENED_TABLE))
    assert_same_rows(valid_df, screened_df.filter("kept").select(*PANEL_SCHEMA.names))
    assert plan_of(screening.validate_panel(panel)).count("Exchange") == 1


def test_rerun_overwrites_both_output_tables_and_preserves_input(
    spark, panel, tmp_path, output
):
    panel_path = str(tmp_path / "panel")
    complete_df = panel.distinct().dropna(subset=TARGET)
    panel.write.parquet(panel_path)
    for options, n_rejected in [([], 4), (["--deviations", "1000"], 2)]:
        assert cli.main(["screen", panel_path, output.root, *options], spark) == 0
        assert (
            read_table(spark, output.path(screening.QUARANTINE_TABLE)).count()
            == n_rejected
        )
    assert (
        read_table(spark, output.path(screening.SCREENED_TABLE)).count()
        == complete_df.count() - 2
    )
    assert_same_rows(read_table(spark, panel_path), panel)


def test_screened_analysis_excludes_sentinels_from_features(
    spark, odd_dir, tmp_path, output
):
    fetches = samples.odd_tables()["gas_files"]
    input_dir = shutil.copytree(odd_dir, tmp_path / "data")
    sentinel_lines = "".join(f"{year} 6 0 -99.99\n" for year in range(1950, 2030))
    corrupted_fetches = [
        fetch | {"body": fetch["body"] and sentinel_lines + fetch["body"]}
        for fetch in fetches
    ]
    samples.write_input(corrupted_fetches, "gas_files", input_dir / "gas_files.parquet")
    options = ["--screen", "--last=model", "--forest-trees=1", "--boosting-rounds=1"]
    assert cli.main(["analysis", str(input_dir), output.root, *options], spark) == 0
    assert (
        not read_table(spark, output.path(screening.QUARANTINE_TABLE))
        .filter("value = -99.99")
        .isEmpty()
    )
    assert (
        read_table(spark, output.path(modelling.FEATURE_TABLE))
        .filter("month = 6 or co2_ppm_ma12 < 320")
        .isEmpty()
    )


def test_empty_panel_returns_no_rows(table, output):
    assert screening.run_screening(table(PANEL_SCHEMA, []), output).collect() == []
