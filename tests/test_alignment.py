"""Tests for joining time series across sources and frequencies, and matching them to event windows."""

from datetime import date

import pytest
from pytest import approx

from tests.compare import to_sorted_tuples, get_column_values
from warmtrace.operators import alignment, events, windows

EVENT_SCHEMA = "event_name string, start_month date, n_months int, amplitude double"


def test_align_series_keeps_all_months_and_first_duplicate(table):
    rows = [
        ("a", 1, 1, 1.0),
        ("a", 2, 2, None),
        ("a", 2, 3, 9.0),
        ("b", 2, 1, 2.0),
        ("b", 3, 2, 3.0),
        ("c", 4, 1, 4.0),
    ]
    long_df = table("gas string, month int, line int, value double", rows)
    wide_df = alignment.align_series(
        long_df, ["month"], "gas", {"a": "x", "b": "y"}, "value", "line"
    )
    assert to_sorted_tuples(wide_df) == [(1, 1.0, None), (2, None, 2.0), (3, None, 3.0)]


def test_join_by_period_forward_fills_only_from_years_in_panel(table):
    panel_df = table(
        "key int, year int", [(1, 2000), (1, 2001), (1, 2002), (1, 2002), (2, 2002)]
    )
    yearly_df = table("key int, year int, x double", [(1, 1999, 5.0), (1, 2001, 7.0)])
    joined_df = alignment.join_by_period(panel_df, yearly_df, ["key"], "year")
    assert [x for *_, x in to_sorted_tuples(joined_df)] == [None, 7.0, 7.0, 7.0, None]


@pytest.mark.parametrize("short", [True, False])
def test_shared_features_use_first_sorted_region_and_preserve_regional_values(
    table, short
):
    rows = [
        (1, "NH", 1, 10.0),
        (1, "SH", 1, 11.0),
        (1, "Global", 2, 13.0),
        (1, "NH", 2, 50.0),
        (2, "SH", 2, 1.0),
    ]

    def add_growth(timeline_df, series):
        return windows.difference(timeline_df, series, {"growth": "x"})

    panel_df = table("key int, region string, t int, x double", rows)
    features_df = alignment.with_shared_features(
        panel_df, ["key"], "t", "region", add_growth, short
    )
    assert to_sorted_tuples(features_df) == sorted(
        (*row, growth) for row, growth in zip(rows, [0.0, 0.0, 3.0, 3.0, 0.0])
    )


def test_select_series_uses_preferred_region_or_falls_back_to_first_sorted(table):
    rows = [
        (1, 1, "Arctic"),
        (1, 1, "Global"),
        (1, 2, "Arctic"),
        (2, 1, "SH"),
        (2, 1, "NH"),
        (2, 2, "global"),
    ]
    panel_df = table("key int, t int, region string", rows)
    selected_df = alignment.select_series(panel_df, ["key"], "t", "region", "Global")
    assert to_sorted_tuples(selected_df) == [
        (1, 1, "Global"),
        (2, 1, "NH"),
        (2, 2, "global"),
    ]


def test_event_window_includes_start_and_excludes_end(table):
    dates_df = table(
        "date date",
        [
            (date(1991, 5, 1),),
            (date(1991, 6, 1),),
            (date(1993, 5, 1),),
            (date(1993, 6, 1),),
        ],
    )
    event_rows = [
        ("a", date(1991, 6, 1), 24, None),
        ("b", date(1993, 5, 1), 1, -0.1),
        ("c", date(1991, 5, 1), 0, -0.1),
    ]
    counts_df = events.count_active_events(
        dates_df, table(EVENT_SCHEMA, event_rows), "date"
    )
    assert get_column_values(counts_df, "n_active", "date") == [0, 1, 2, 0]
    flagged_df = dates_df.withColumn(
        "flag", events.event_window_flag("date", [date(1991, 6, 1)], 24)
    )
    assert get_column_values(flagged_df, "flag", "date") == [0, 1, 1, 0]


def test_max_duration_event_is_active_in_last_supported_month(table):
    events_df = table(EVENT_SCHEMA, [("a", date(2000, 1, 1), 2**31 - 1, -1.0)])
    assert (
        events.count_active_events(
            table("date date", [(date(9999, 12, 1),)]), events_df, "date"
        )
        .first()
        .n_active
        == 1
    )


def test_event_decay_sums_overlapping_events(table):
    dates_df = table("date date", [(date(2000, month, 1),) for month in range(1, 5)])
    events_df = table(
        EVENT_SCHEMA,
        [("a", date(2000, 1, 1), 3, -0.5), ("b", date(2000, 2, 1), 2, -0.2)],
    )
    impact = get_column_values(
        events.event_decay(dates_df, events_df, "date"), "impact", "date"
    )
    assert impact == approx([-0.5, -0.660022, -0.607250, 0], abs=1e-6)


def test_event_response_requires_rows_before_and_during_event(table):
    rows = [(1, date(2000, month, 1), float(month)) for month in range(1, 9)] + [
        (2, date(2000, 4, 1), 1.0)
    ]
    events_df = table(EVENT_SCHEMA, [("a", date(2000, 4, 1), 2, None)])
    response_df = events.event_response(
        table("key int, date date, x double", rows), events_df, ["key"], "date", "x"
    )
    assert to_sorted_tuples(response_df) == [(1, "a", 2, 2, 2.5, 4.5, 2.0)]
