"""Tests for selecting, ranking, reshaping and profiling rows and columns."""

import math

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from pytest import approx

from tests.compare import to_sorted_tuples, get_column_values
from warmtrace.operators import accuracy, columns, profiling, ranking
from warmtrace.plans import scores
from warmtrace.queries import panels


def test_ensure_columns_adds_only_missing_columns(table):
    result_df = columns.ensure_columns(
        table("a int", [(1,)]), {"a": lit(8), "b": lit(9)}
    )
    assert to_sorted_tuples(result_df) == [(1, 9)]


def test_drop_incomplete_treats_nan_as_missing(table):
    df = table(
        "a double, b double", [(1.0, None), (math.nan, 1.0), (None, 1.0), (2.0, 2.0)]
    )
    assert to_sorted_tuples(columns.drop_incomplete(df, ["a"])) == [
        (1.0, None),
        (2.0, 2.0),
    ]
    assert to_sorted_tuples(columns.drop_incomplete(df)) == [(2.0, 2.0)]


def test_filter_on_missing_column_raises(table):
    with pytest.raises(AnalysisException):
        columns.filter_equals(table("a int", []), "region", "Global")


def test_find_columns_by_name_prefix_and_type(table):
    df = table("year int, region string, pred_a double, x double", [])
    assert columns.find_columns(df, names=["x", "absent", "year"]) == ["x", "year"]
    assert columns.find_columns(df, prefix="pred_") == ["pred_a"]
    assert columns.find_columns(df, numeric=True, exclude=["year"]) == ["pred_a", "x"]


def test_union_matches_columns_by_name_and_keeps_duplicates(table):
    tables = {
        "one": table("a int, b int", [(1, 2), (1, 2)]),
        "two": table("c int, a int", [(3, 4)]),
    }
    assert to_sorted_tuples(columns.union_tagged(tables, "source")) == [
        ("one", 1, 2, None)
    ] * 2 + [("two", 4, None, 3)]


def test_first_and_last_rows_preserve_entire_row_including_nulls(table):
    df = table("key int, t int, x double", [(1, 2, 5.0), (1, 1, None), (2, 7, 1.0)])
    assert to_sorted_tuples(ranking.first_rows(df, ["key"], ["t"])) == [
        (1, 1, None),
        (2, 7, 1.0),
    ]
    assert to_sorted_tuples(ranking.last_rows(df, ["key"], ["t"])) == [
        (1, 2, 5.0),
        (2, 7, 1.0),
    ]


def test_top_k_by_signed_and_absolute_score(table):
    df = table(
        "name string, score double", [("a", 0.5), ("b", -0.9), ("c", 0.1), ("d", None)]
    )
    assert get_column_values(
        ranking.top_k_signed(df, [], "score", "name", 2), "name", "rank"
    ) == ["a", "c"]
    assert get_column_values(
        ranking.top_k_absolute(df, [], "score", "name", 2), "name", "rank"
    ) == ["b", "a"]


def test_top_drivers_use_calendar_features_only_as_fallback(table):
    rows = [(1, "month_sin", 0.9), (1, "a", 0.5), (1, "b", -0.1), (1, "c", None)]
    importance_df = table("study_id bigint, feature string, permutation double", rows)
    assert get_column_values(scores.top_drivers(importance_df), "feature", "rank") == [
        "a",
        "b",
        "month_sin",
    ]
    assert get_column_values(
        scores.top_drivers(importance_df, top_up=False), "feature", "rank"
    ) == ["a", "b"]


def test_unlisted_levels_sort_last(table):
    df = table("model string", [("other",), ("forest",), ("linear",)])
    ordered_df = ranking.order_by_levels(df, "model", ["linear", "forest"])
    assert [row.model for row in ordered_df.collect()] == ["linear", "forest", "other"]


def test_unpivot_treats_every_prediction_column_as_model(table):
    wide_df = table(
        "y double, pred_my_own double, pred_ridge double", [(1.0, None, 0.25)]
    )
    long_df = accuracy.unpivot_predictions(wide_df, [], "y", first=["Linear", "Ridge"])
    assert to_sorted_tuples(long_df) == [
        ("My Own", 2, 1.0, None, None),
        ("Ridge", 1, 1.0, 0.25, 0.75),
    ]


def test_unpivot_raises_without_prediction_columns(table):
    with pytest.raises(ValueError, match="pred_"):
        accuracy.unpivot_predictions(table("y double", []), [], "y")


def test_regression_metrics_match_hand_computed_values(table):
    wide_df = table(
        "y double, pred_a double", [(1.0, 1.0), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0)]
    )
    metrics = accuracy.regression_metrics(
        accuracy.unpivot_predictions(wide_df, [], "y"), []
    ).first()
    assert (metrics.n, metrics.r2, metrics.rmse, metrics.bias) == approx(
        (4, 0.6, 0.707107, 0), abs=1e-6
    )


def test_profile_compares_numbers_by_value_and_strings_exactly(table):
    df = table(
        "key int, x double, name string",
        [(1, 0.0, "a"), (1, -0.0, "A"), (1, None, "a"), (1, None, "a")],
    )
    profile_df = profiling.profile(df, ["key"], ["x", "name"], enough_rows=5)
    assert to_sorted_tuples(
        profile_df,
        "column_name",
        "n_rows",
        "n_repeats",
        "n_missing",
        "n_distinct",
        "enough_rows",
    ) == [
        ("name", 4, 1, 0, 2, False),
        ("x", 4, 1, 2, 1, False),
    ]


def test_approx_panel_profile_matches_pandas(spark, odd_dir):
    panel_pdf = pd.read_parquet(f"{odd_dir}/panel_rows.parquet")
    actual = {
        name: counts
        for name, *counts in panels.approx_panel_profile(spark, odd_dir).collect()
    }
    assert actual == {
        name: [len(values), values.isna().sum(), approx(values.nunique(), rel=0.05)]
        for name, values in panel_pdf.items()
    }


def test_approx_distinct_handles_high_cardinality_and_all_null_columns(spark):
    df = spark.range(300_000).selectExpr("sqrt(id) as many", "double(null) as none")
    estimates = get_column_values(
        profiling.approx_profile(df), "approx_distinct", "column_name"
    )
    assert estimates == [approx(300_000, rel=0.05), 0]
