"""Tests for reports, using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from tests.compare import to_sorted_tuples
from warmtrace.climate import PANEL_KEY, TARGET
from warmtrace.plans import editions, relations, reports, residuals, scores, stations
from warmtrace.plans.collection import Sources, source_coverage
from warmtrace.sources.schemas import INPUT_SCHEMAS, build_schema

JAN, FEB, MAR = (date(2000, month, 1) for month in (1, 2, 3))
NOON = datetime(2000, 1, 1, 12)


def approx_rows(rows):
    return [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def features(table):
    """Return features where temperature is twice the CO2 level and negatively correlated with methane."""
    schema = build_schema(
        "study_id",
        "region",
        "date",
        "temp_anomaly_c",
        "co2_ppm",
        "ch4_ppb",
        "n2o_ppb",
        "solar_w_m2",
    )
    rows = [
        (1, "Global", JAN, 0, 0, 2, 7, 1),
        (1, "Global", FEB, 2, 1, 2, 7, 0),
        (1, "NH", MAR, 4, 2, 0, 7, 1),
    ]
    return table(schema, rows)


@pytest.fixture(scope="module")
def importance(table):
    rows = [
        (1, "co2_ppm", "GHG", 4, 1, 1, 0.4, 0),
        (1, "ch4_ppb", "GHG", 3, 2, 1, 0.3, 0),
        (1, "n2o_ppb", "GHG", 2, 3, None, 0.2, 0),
        (1, "solar_w_m2", "Solar", 1, 9, 1, -0.1, 0),
        (2, "ch4_ppb", "GHG", 1, 1, 1, 0.5, 0),
    ]
    return table(INPUT_SCHEMAS["past_scores"], rows)


@pytest.fixture(scope="module")
def predictions(table):
    """Return predictions: linear regression is always 1 too low; random forest is exact except one NH row (+3)."""
    schema = build_schema(
        *PANEL_KEY, TARGET, "split", "pred_linear_regression", "pred_random_forest"
    )
    rows = [
        (1, "Global", JAN, 1, "train", 0, 1),
        (1, "Global", FEB, 2, "test", 1, 2),
        (1, "NH", FEB, 4, "test", 3, 7),
        (1, "Global", MAR, 6, "test", 5, 6),
    ]
    return table(schema, rows)


def test_fits_only_top_three_features(features, importance):
    assert (
        relations.top_driver_points(features, importance).count()
        == 3 * features.count()
    )
    fits_df = relations.top_driver_fits(features, importance)
    assert to_sorted_tuples(
        fits_df, "rank", "feature", "slope", "intercept", "r"
    ) == approx_rows(
        [
            (1, "co2_ppm", 2.0, 0.0, 1.0),
            (2, "ch4_ppb", -1.5, 4.0, -math.sqrt(0.75)),
            (3, "n2o_ppb", None, None, None),
        ]
    )
    lower_ranked_df = fits_df.filter("rank >= 2")
    assert to_sorted_tuples(
        relations.line_points(lower_ranked_df, 3), "x", "y"
    ) == approx_rows([(0.0, 4.0), (1.0, 2.5), (2.0, 1.0)])
    cells_df = relations.scatter_cells(
        features, lower_ranked_df.filter("rank = 2"), n_cells=1
    )
    assert to_sorted_tuples(cells_df, "n", "x_mean", "y_mean") == approx_rows(
        [(3, 4 / 3, 2.0)]
    )


def test_category_importance(importance):
    totals_df = scores.category_importance(importance).filter(
        "study_id = 1 and method = 'random_forest'"
    )
    assert to_sorted_tuples(totals_df, "rank", "category", "n_features", "total") == [
        (1, "Solar", 1, 9),
        (2, "GHG", 3, 6),
    ]


def test_method_agreement(importance):
    pairs_df = scores.method_agreement(importance).filter(
        "study_id = 1 and method_a = 'linear_std_coef'"
    )
    assert to_sorted_tuples(
        pairs_df, "method_b", "n", "spearman", "top3_overlap"
    ) == approx_rows(
        [
            ("gradient_boosting", 3, None, 3),
            ("permutation", 4, 1.0, 3),
            ("random_forest", 4, -1.0, 2),
        ]
    )


def test_driver_consensus(importance, table):
    catalog_df = table(
        "feature string, category string",
        [(name, "") for name in ("ch4_ppb", "month_sin", "solar_w_m2")],
    )
    assert to_sorted_tuples(
        scores.driver_consensus(importance, catalog_df).drop("category")
    ) == approx_rows(
        [
            ("ch4_ppb", 2, 2, 1, 0.4, 0.4),
            ("month_sin", 0, 0, 0, None, None),
            ("solar_w_m2", 1, 0, 0, -0.1, -0.1),
        ]
    )


def test_best_model_by_region(predictions):
    best_models_df = residuals.best_model_by_region(predictions)
    assert to_sorted_tuples(
        best_models_df, "region", "model", "test_rmse", "bias", "train_rmse"
    ) == [
        ("Global", "Random Forest", 0, 0, 0),
        ("NH", "Linear Regression", 1, 1, None),
    ]


def test_prediction_timeline_and_residual_trend_average_over_regions(predictions):
    forest_df = predictions.drop("pred_linear_regression")
    timeline = to_sorted_tuples(
        residuals.prediction_timeline(forest_df),
        "date",
        "n",
        "n_test",
        "actual",
        "predicted",
    )
    assert timeline == [(JAN, 1, 0, 1, 1), (FEB, 2, 2, 3, 4.5), (MAR, 1, 1, 6, 6)]
    trend = to_sorted_tuples(
        residuals.residual_trend(forest_df), "date", "residual_mean", "rolling_mean"
    )
    assert trend == [(FEB, -1.5, -1.5), (MAR, 0, -0.75)]


def test_figures_and_diagnostics_summaries(features, importance, predictions, output):
    figures_df = reports.run_figures(
        features, importance.filter("study_id = 1"), predictions, output
    )
    assert to_sorted_tuples(figures_df) == approx_rows(
        [(1, 2, 16, 3, 2, 1.0, "co2_ppm", 1.0, 1 - 3 / 8, FEB)]
    )
    diagnostics_df = reports.run_diagnostics(features, predictions, [], output)
    assert to_sorted_tuples(diagnostics_df) == approx_rows(
        [(1, "co2_ppm", 1.0, 6, 0, 1.0, 7.0, 1 - 3 / 8)]
    )


def test_warming_trends_deduplicates_months(table):
    rows = [
        (1, "NH", date(year, 1, 1), value)
        for year, value in [(2000, 0.0), (2010, 0.5), (2010, 0.5), (2020, 0.4)]
    ]
    trend_df = relations.warming_trends(
        table(build_schema("study_id", "region", "date", "temp_anomaly_c"), rows)
    )
    assert to_sorted_tuples(trend_df, "n", "warming_per_decade", "r") == approx_rows(
        [(3, 0.2, 4 / math.sqrt(200 * 0.14))]
    )


def test_months_without_readings_are_forward_filled(table):
    rows = [
        (1, JAN, 400.0, 1.0),
        (2, JAN, 402.0, 2.0),
        (2, JAN, 402.0, 2.0),
        (3, MAR, 407.0, None),
    ]
    readings = [
        (n, 1, datetime(2000, day.month, 9), NOON, co2, None, None, None, temp)
        for n, day, co2, temp in rows
    ]
    solar_df = table(INPUT_SCHEMAS["solar_months"], [(2000, 3, 1363.0)])
    assert to_sorted_tuples(
        stations.build_monthly_features(
            table(INPUT_SCHEMAS["station_readings"], readings), solar_df
        )
    ) == [
        (1, JAN, 2, 1.5, 401, None, 0, 401, None),
        (1, FEB, 0, None, 401, None, 0, 401, None),
        (1, MAR, 1, None, 407, 1363, 6, 403, 184),
    ]


def test_source_coverage(table):
    sources = Sources(
        table(
            INPUT_SCHEMAS["gas_files"],
            [(1, 1, "co2", NOON, "2000 2 0 370\n2000 3 0 371\n2001 1 0 372")],
        ),
        table(
            INPUT_SCHEMAS["grid_files"],
            [(1, 1, "NH", 0, NOON, "2000" + " 10" * 13), (2, 2, "NH", 0, NOON, None)],
        ),
        table(INPUT_SCHEMAS["yearly_files"], [(1, 1, NOON, "year,co2\n2000,25")]),
        table(INPUT_SCHEMAS["solar_months"], []),
    )
    assert to_sorted_tuples(source_coverage(sources)) == [
        (1, 3, 12, 1, 2, 0, FEB, MAR, False),
        (2, 0, 0, 0, 0, 0, None, None, False),
    ]


def test_source_changes_diffs_each_version_against_previous_successful_fetch(table):
    # The file contents, including the error page, are synthetic.
    bodies = {
        9: "2000 1 0 1.0\n2000 2 0 2.0\n2000 3 0 nan\n2000 4 0 4",
        8: None,
        7: "2000 1 0 1.00\n2000 2 0 nan\n2000 2 0 2.0\n2000 3 0 nan\n2000 5 0 5",
    }
    gas_rows = [
        (file_id, 1, "co2", datetime(2000, 1, 10 - file_id), body)
        for file_id, body in bodies.items()
    ]
    grid_rows = [
        (1, 1, "NH", 0, NOON, "2000 50" + " ***" * 12),
        (2, 1, "NH", 0, NOON, "Not found"),
    ]
    grid_files_df = table(
        INPUT_SCHEMAS["grid_files"], [*grid_rows, (3, 1, "NH", 1, NOON, "")]
    )
    assert to_sorted_tuples(
        editions.source_changes(
            table(INPUT_SCHEMAS["gas_files"], gas_rows * 2), grid_files_df
        )
    ) == [
        ("gas", 1, "co2", None, 7, 9, 2000, 2, "revised", 2, None),
        ("gas", 1, "co2", None, 7, 9, 2000, 4, "removed", 4, None),
        ("gas", 1, "co2", None, 7, 9, 2000, 5, "added", None, 5),
        ("grid", 1, "NH", 0, 2, 1, 2000, 1, "removed", 0.5, None),
    ]
