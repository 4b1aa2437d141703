import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, struct, transform
from pytest import approx

from tests.compare import get_column_values
from warmtrace.functions import (
    binning,
    calendar,
    labels,
    numeric,
    regressors,
    statistics,
    text,
)
from warmtrace.operators.columns import alias_columns


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that applies a column function to a list of values and collects the results in order."""

    def evaluate(column_fn, data_type, values):
        df = table(f"id int, x {data_type}", enumerate(values))
        return get_column_values(
            df.withColumn("result", column_fn(col("x"))), "result", "id"
        )

    return evaluate


@pytest.fixture(scope="module")
def aggregate(table):
    """Return a helper that evaluates a two-column aggregate function over (x, y) pairs."""
    return (
        lambda agg_fn, pairs: table("x double, y double", pairs)
        .agg(agg_fn(col("x"), col("y")))
        .first()[0]
    )


def test_parse_integer_accepts_only_plain_integers(apply):
    values = [
        "7",
        "+007",
        "-999999999",
        "1234567890",
        "1.0",
        " 7",
        "7\n",
        "٧",
        "",
        None,
    ]
    assert (
        apply(numeric.parse_integer, "string", values)
        == [7, 7, -999999999] + [None] * 7
    )


def test_parse_decimal_accepts_only_finite_decimals(apply):
    values = [
        "-99.99",
        "1.",
        ".5",
        "+2e-1",
        "1.5d",
        "inf",
        "nan",
        "1e999",
        "1,5",
        "0x10",
        ".",
        "",
    ]
    assert (
        apply(numeric.parse_decimal, "string", values)
        == [-99.99, 1.0, 0.5, 0.2] + [None] * 8
    )


def test_denoise_removes_only_floating_point_error(apply):
    rounded = apply(
        numeric.denoise, "double", [0.1 + 0.2, 1361.123456789, -1e-12, 1e300, None]
    )
    assert rounded == [0.3, 1361.123456789, 0.0, 1e300, None]
    assert math.copysign(1, rounded[2]) == 1


def test_calendar_parts_offset_rolls_over_to_next_year(apply):
    parts = apply(
        lambda day: struct(*alias_columns(calendar.calendar_parts(day, offset=9))),
        "date",
        [date(1999, 10, 1)],
    )
    assert tuple(parts[0]) == (2000, 7, 2000.5)


def test_month_of_truncates_last_microsecond_to_month_start(apply):
    month_end = datetime(2024, 2, 29, 23, 59, 59, 999999)
    assert apply(calendar.month_of, "timestamp_ntz", [month_end]) == [date(2024, 2, 1)]


def test_harmonic(apply):
    harmonics = apply(
        lambda step: regressors.harmonic(step, 0.15, 57, 0.8), "int", [0, 1, 36]
    )
    assert harmonics == approx([0.107603, 0.118447, -0.149765], abs=1e-6)


def test_cyclic_encoding_wraps_at_december(apply):
    encoded = apply(
        lambda month: array(*regressors.cyclic_encoding("month", month).values()),
        "int",
        [3, 12],
    )
    assert encoded == [approx([1, 0]), approx([0, 1])]


def test_flag_level_treats_null_as_off(apply):
    assert apply(
        lambda flag: regressors.flag_level(flag, 0.15, 0.08), "int", [1, 0, None]
    ) == [0.15, 0.08, 0.08]


def test_bins_are_right_closed_and_include_lowest_edge(apply):
    values = [1.0, 3.0, 3.5, 5.0, 9.0, 0.5, 9.5, None]
    bins = apply(
        lambda x: binning.bin_number(x, lit([1.0, 3.0, 5.0, 9.0])), "double", values
    )
    assert bins == [1, 1, 2, 2, 3, None, None, None]
    assert apply(lambda x: binning.bin_number(x, lit([2.0])), "double", [2.0]) == [1]


def test_equal_width_bins(apply):
    values = [0.0, 0.3, 0.31, 1.0, 1.1, None]
    bins = apply(
        lambda x: binning.equal_width_bin(x, lit(0.0), lit(1.0), 10), "double", values
    )
    assert bins == [1, 3, 4, 10, None, None]
    assert apply(lambda x: binning.equal_width_bin(x, x, x, 10), "double", [5.0]) == [1]


def test_csv_fields_keep_quoted_commas_and_empty_fields(apply):
    fields = apply(
        lambda line: transform(text.split_csv_fields(line), text.field_value),
        "string",
        ['a, "b, ""c""" ,,'],
    )
    assert fields == [["a", 'b, "c"', "", ""]]


def test_tokens_split_only_on_spaces_and_tabs(apply):
    assert apply(text.tokens, "string", [" a\t b\u00a0c ", " \t"]) == [
        ["a", "b\u00a0c"],
        [],
    ]


def test_model_name_and_column_round_trip():
    assert labels.model_column("Random Forest") == "pred_random_forest"
    assert labels.model_name("pred_random_forest") == "Random Forest"


def test_metric_labels(apply):
    formatted = apply(
        lambda r2: labels.metric_label(lit("Ridge"), "R²", r2, 2),
        "double",
        [0.734, -0.001, None],
    )
    assert formatted == ["Ridge (R²=0.73)", "Ridge (R²=-0.00)", "Ridge (R²=nan)"]


def test_correlation_uses_complete_pairs_only(aggregate):
    pairs = [(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (None, 90.0), (50.0, None)]
    assert aggregate(statistics.correlation, pairs) == approx(0.981981, abs=1e-6)


def test_correlation_is_null_for_constant_with_floating_point_error(aggregate):
    assert aggregate(statistics.correlation, [(0.3, 1.0), (0.1 + 0.2, 2.0)]) is None


@pytest.mark.parametrize("level", [0.0, 1000.0])
def test_fit_line_is_invariant_to_reference_level(aggregate, level):
    points = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 9.0)]
    fit = aggregate(
        lambda x, y: struct(*alias_columns(statistics.fit_line(x, y, level))), points
    )
    assert tuple(fit) == approx((4, 2.2, -0.5, 0.964764, 1.0, 4.0), abs=1e-6)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 1.0), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0), (99.0, None)], 0.6),
        ([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], -0.5),
        ([(1.0, 2.0), (1.0, 3.0)], None),
        ([], None),
    ],
    ids=["missing prediction", "biased", "constant", "empty"],
)
def test_r_squared(aggregate, pairs, expected):
    assert aggregate(statistics.r_squared, pairs) == approx(expected)


def test_shared_range_ignores_nulls(aggregate):
    pairs = [(1.0, None), (2.0, -3.0), (None, 7.0)]
    assert aggregate(lambda x, y: array(*statistics.shared_range(x, y)), pairs) == [
        -3.0,
        7.0,
    ]
