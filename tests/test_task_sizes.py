"""The number of tasks must scale with table size while rows per task stay bounded."""

import pytest

from tests.compare import assert_same_rows, max_partition_rows, to_sorted_tuples
from warmtrace.operators import events, profiling, skew
from warmtrace.queries import findings, fits, panels
from warmtrace.session import default_settings


def assert_partitioned_by_row_count(spark, build_df):
    """Assert that a target of 20 rows per task gives the same result in more partitions than the session default."""
    expected = build_df().toArrow()
    with default_settings(spark, {skew.TASK_ROWS_CONF_KEY: "20"}):
        result = build_df()
    assert result.rdd.getNumPartitions() > 8
    assert_same_rows(result, expected)


@pytest.mark.parametrize("n_rows", [500_000, 3_000_000])
def test_small_compressible_groups_do_not_create_oversized_partitions(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id div 100 as key")
    assert (
        max_partition_rows(
            skew.apply_by_group_size(df, ["key"], lambda subset_df, _: subset_df)
        )
        < 1.2 * skew.DEFAULT_ROWS_PER_TASK
    )


@pytest.mark.usefixtures("large_groups")
def test_profile_is_exact_when_large_group_is_split(spark):
    df = spark.range(1500).selectExpr(
        "nullif(id div 1400, 0) as key", "id % 700 as a", "nullif(id % 7, 0) as b"
    )
    with default_settings(spark, {skew.TASK_ROWS_CONF_KEY: "100"}):
        profile_df = profiling.profile(df, ["key"], ["a", "b"], 1000)
    assert to_sorted_tuples(
        profile_df,
        "key",
        "column_name",
        "n_rows",
        "n_repeats",
        "n_missing",
        "n_distinct",
    ) == [
        (None, "a", 1400, 700, 0, 700),
        (None, "b", 1400, 700, 200, 6),
        (1, "a", 100, 0, 0, 100),
        (1, "b", 100, 0, 15, 6),
    ]


def test_month_calendar_is_partitioned_by_row_count(spark, odd_dir):
    assert_partitioned_by_row_count(
        spark, lambda: panels.month_calendar(spark, odd_dir)
    )


def test_series_trend_is_partitioned_by_row_count(spark, odd_dir):
    assert_partitioned_by_row_count(
        spark, lambda: findings.series_trend(spark, odd_dir)
    )


def test_granger_tests_are_partitioned_by_row_count(spark, odd_dir):
    assert_partitioned_by_row_count(
        spark, lambda: fits.granger_driver_tests(spark, odd_dir)
    )


def test_eruption_response_input_is_partitioned_by_row_count(
    spark, odd_dir, monkeypatch
):
    expected = panels.eruption_response(spark, odd_dir).toArrow()
    original_fn = events.event_response
    captured_dfs = []
    monkeypatch.setattr(
        events,
        "event_response",
        lambda df, *args: captured_dfs.append(df) or original_fn(df, *args),
    )
    with default_settings(spark, {skew.TASK_ROWS_CONF_KEY: "20"}):
        assert_same_rows(panels.eruption_response(spark, odd_dir), expected)
    assert captured_dfs[0].rdd.getNumPartitions() > 8
