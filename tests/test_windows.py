import time
from datetime import date
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import (
    assert_same_rows,
    max_partition_rows,
    plan_of,
    to_sorted_tuples,
    get_column_values,
)
from warmtrace.operators import segments, windows
from warmtrace.operators.segments import SeriesSpec
from warmtrace.operators.skew import GROUP_ROWS_CONF_KEY
from warmtrace.session import default_settings

SERIES = SeriesSpec(["key"], ["t"], copies=True)
SCHEMA = "key string, t int, x double"

# Each entry is (Spark operator, output column, equivalent pandas computation on a single series).
OPERATORS = {
    "forward fill": (
        lambda df: windows.forward_fill(df, SERIES, ["x"]),
        "x",
        lambda x: x.ffill(),
    ),
    "fill": (
        lambda df: windows.fill_gaps(df, SERIES, {"x": -1.0}),
        "x",
        lambda x: x.ffill().bfill().fillna(-1),
    ),
    "difference": (
        lambda df: windows.difference(df, SERIES, {"y": "x"}),
        "y",
        lambda x: x.diff().fillna(0),
    ),
    "mean": (
        lambda df: windows.rolling_mean(df, SERIES, {"y": "x"}, 3),
        "y",
        lambda x: x.rolling(3, 1).mean(),
    ),
    "sum": (
        lambda df: windows.cumulative_sum(df, SERIES, "x", "y"),
        "y",
        lambda x: x.cumsum(),
    ),
    "index": (
        lambda df: windows.row_index(df, SERIES, "y"),
        "y",
        lambda x: np.arange(len(x)),
    ),
    "back": (
        lambda df: windows.shift(df, SERIES, "x", {"y": -2}),
        "y",
        lambda x: x.shift(2),
    ),
    "ahead": (
        lambda df: windows.shift(df, SERIES, "x", {"y": 2, "z": -1}),
        "y",
        lambda x: x.shift(-2),
    ),
}

EXPECTED_VALUES = {
    "forward fill": [None, 10, 10, 16, 19, 19],
    "fill": [10, 10, 10, 16, 19, 19],
    "difference": [0, 0, 0, 0, 3, 0],
    "mean": [None, 10, 10, 13, 17.5, 17.5],
    "sum": [None, 10, None, 26, 45, None],
    "index": [0, 1, 2, 3, 4, 5],
    "back": [None, None, None, 10, None, 16],
    "ahead": [None, 16, 19, None, None, None],
}


def make_skewed_series(seed: int = 0, longest: int = 1500) -> list[tuple]:
    """Generate shuffled series of skewed lengths, with duplicate rows and null runs longer than a segment."""
    rng = np.random.default_rng(seed)
    rows = []
    for key, length in {
        "long": longest,
        None: longest // 3,
        "blank": longest // 3,
        "short": 5,
        "single": 1,
    }.items():
        for t in range(length):
            is_null = (
                key == "blank"
                or t < length // 5
                or length // 2 < t < length * 3 // 4
                or rng.random() < 0.2
            )
            rows += [
                (key, t, None if is_null else float(rng.integers(100)))
            ] * rng.choice([1, 1, 1, 2])
    return [rows[index] for index in rng.permutation(len(rows))]


def assert_matches_pandas(table, rows, name):
    operator, column, pandas_fn = OPERATORS[name]
    expected = pd.DataFrame(rows, columns=["key", "t", "x"]).astype({"x": float})
    expected = expected.drop_duplicates().sort_values(["key", "t"])
    result = (
        operator(table(SCHEMA, rows)).toArrow().to_pandas().sort_values(["key", "t"])
    )
    assert result["t"].tolist() == expected["t"].tolist()
    np.testing.assert_allclose(
        result[column], expected.groupby("key", dropna=False)["x"].transform(pandas_fn)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_matches_hand_computed_values(table, name):
    operator, column, _ = OPERATORS[name]
    rows = [("a", t, x) for t, x in enumerate([None, 10.0, None, 16.0, 19.0, None])]
    result = operator(table(SCHEMA, [("b", 0, 99.0), *reversed(rows), rows[3]]))
    assert (
        get_column_values(result.where("key = 'a'"), column, "t")
        == EXPECTED_VALUES[name]
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.usefixtures("large_groups")
def test_long_series_are_segmented_without_changing_the_result(table, name):
    assert "_segment" in plan_of(
        OPERATORS[name][0](table(SCHEMA, make_skewed_series()))
    )
    assert_matches_pandas(table, make_skewed_series(), name)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(list(OPERATORS)),
    st.integers(0, 99),
    st.integers(3, 2000),
    st.integers(20, 900),
)
def test_results_are_independent_of_segment_boundaries(
    spark, table, name, seed, longest, group_rows
):
    with default_settings(spark, {GROUP_ROWS_CONF_KEY: str(group_rows)}):
        assert_matches_pandas(table, make_skewed_series(seed, longest), name)


@pytest.mark.parametrize("name", ["mean", "sum"])
@pytest.mark.usefixtures("large_groups")
def test_single_long_series_is_distributed_across_partitions(spark, table, name):
    df = table(SCHEMA, [("only", t, 1.0) for t in range(4000)])
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_rows(OPERATORS[name][0](df)) < 2400


@pytest.mark.usefixtures("large_groups")
def test_skewed_duplicates_are_deduplicated_before_the_shuffle(table):
    rows = make_skewed_series() + [("long", 2000, 1.0)] * 2000
    assert "partial_first" in plan_of(
        windows.difference(table(SCHEMA, rows), SERIES, {"y": "x"})
    )
    assert_matches_pandas(table, rows, "sum")


@pytest.mark.usefixtures("large_groups")
def test_global_row_index_returns_sorted_rows(spark):
    df = spark.range(3000).selectExpr("string(id * 7919 % 3000) as name")
    indexed_df = windows.row_index(df, SeriesSpec([], ["name"]))
    assert [tuple(row) for row in indexed_df.collect()] == list(
        zip(sorted(map(str, range(3000))), range(3000))
    )
    assert max_partition_rows(indexed_df) < 600


def test_query_planning_stays_fast_with_thousands_of_segments(spark):
    df = spark.range(1_300_000).selectExpr(
        "string(id % 2) as key", "id as t", "1d as x"
    )
    with default_settings(spark, {GROUP_ROWS_CONF_KEY: "100"}), patch.object(
        segments, "SEGMENTS_PER_PARTITION", 5000
    ):
        cumsum_df = windows.cumulative_sum(df, SERIES, "x", "y")
    start_time = time.monotonic()
    assert plan_of(cumsum_df).count("AS _zone") >= 15
    assert time.monotonic() - start_time < 15


def test_forward_fill_is_idempotent(table):
    filled_df = windows.forward_fill(
        table(SCHEMA, make_skewed_series(longest=60)), SERIES, ["x"]
    )
    assert_same_rows(windows.forward_fill(filled_df, SERIES, ["x"]), filled_df)


def test_empty_input_returns_no_rows(table):
    assert windows.rolling_mean(table(SCHEMA, []), SERIES, {"y": "x"}).collect() == []


def test_time_indexes_add_row_index_and_calendar_month_offset(table):
    df = table(
        "date date", [(date(1979, 3, 1),), (date(1979, 4, 1),), (date(1980, 1, 1),)]
    )
    series = SeriesSpec([], ["date"])
    assert to_sorted_tuples(
        windows.time_indexes(df, series, "t", "months"), "t", "months"
    ) == [(0, 2), (1, 3), (2, 12)]
    assert get_column_values(
        windows.time_indexes(df, series, "t", "months", origin_year=1978), "months", "t"
    ) == [14, 15, 24]


def test_month_spine_inserts_only_missing_months(table):
    rows = [
        (1, date(1999, 11, 1), 1.0),
        (1, date(2000, 2, 1), None),
        (2, date(2005, 5, 1), 3.0),
    ]
    spine = windows.insert_missing_months(
        table("key int, date date, x double", rows), ["key"], "date"
    )
    assert to_sorted_tuples(spine, "key", "date", "month_no", "observed", "x") == [
        (1, date(1999, 11, 1), 0, True, 1.0),
        (1, date(1999, 12, 1), 1, False, None),
        (1, date(2000, 1, 1), 2, False, None),
        (1, date(2000, 2, 1), 3, True, None),
        (2, date(2005, 5, 1), 0, True, 3.0),
    ]
