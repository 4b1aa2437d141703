"""Compare every query expressible in SQL against its DuckDB reference query."""

import pytest

from tests.compare import assert_same_rows, run_duckdb_query, plan_of
from warmtrace.queries import (
    findings,
    findings_sql,
    fits,
    fits_sql,
    inputs_sql,
    landed,
    landed_sql,
    panels,
    panels_sql,
    readings,
    readings_sql,
)

# These queries use a separate plan for large groups to handle data skew.
SIZE_AWARE_QUERIES = {
    panels.profile_panel: panels_sql.PANEL_PROFILE_SQL,
    panels.prepare_panel: panels_sql.PREPARED_PANEL_SQL,
    panels.panel_features: panels_sql.PANEL_FEATURES_SQL,
    panels.sorted_panel_export: panels_sql.NUMBERED_PANEL_SQL,
    panels.chronological_split: panels_sql.CHRONOLOGICAL_SPLIT_SQL,
    readings.forward_fill_readings: readings_sql.FORWARD_FILLED_SQL,
    readings.fill_reading_gaps: readings_sql.IMPUTED_SQL,
    readings.reading_growth: readings_sql.GROWTH_SQL,
    readings.rolling_reading_means: readings_sql.ROLLING_MEANS_SQL,
    readings.cumulative_aerosol: readings_sql.CUMULATIVE_AEROSOL_SQL,
    readings.reading_time_features: readings_sql.TIME_FEATURES_SQL,
    readings.shift_readings: readings_sql.SHIFTED_SQL,
    readings.station_monthly_features: readings_sql.MONTHLY_FEATURES_SQL,
    readings.station_lagged_correlation: readings_sql.LAGGED_CORRELATION_SQL,
    readings.quantile_edges: readings_sql.QUANTILE_EDGES_SQL,
    readings.assign_quantile_bins: readings_sql.QUANTILE_BINS_SQL,
    findings.top_driver_scatter: findings_sql.SCATTER_CELLS_SQL,
    findings.residual_box_stats: findings_sql.BOX_STATS_SQL,
    findings.residual_outliers: findings_sql.OUTLIERS_SQL,
}

OTHER_QUERIES = {
    landed.parse_gas_files: landed_sql.GAS_VALUES_SQL,
    landed.align_gas_series: landed_sql.MONTHLY_GASES_SQL,
    landed.parse_grid_files: landed_sql.GRID_CELLS_SQL,
    landed.choose_grid_files: landed_sql.GRID_CHOICES_SQL,
    landed.regional_temperatures: landed_sql.REGIONAL_TEMPERATURES_SQL,
    landed.resolve_yearly_columns: landed_sql.YEARLY_COLUMNS_SQL,
    landed.yearly_indicators: landed_sql.YEARLY_INDICATORS_SQL,
    landed.infer_csv_types: landed_sql.COLUMN_TYPES_SQL,
    landed.skipped_source_lines: landed_sql.SKIPPED_LINES_SQL,
    landed.collect_sources: landed_sql.MERGED_PANEL_SQL,
    landed.screen_merged_panel: landed_sql.SCREENED_PANEL_SQL,
    landed.source_coverage: landed_sql.SOURCE_COVERAGE_SQL,
    panels.single_series_features: panels_sql.SINGLE_SERIES_FEATURES_SQL,
    panels.month_calendar: panels_sql.MONTH_CALENDAR_SQL,
    panels.flag_eruptions: panels_sql.ERUPTION_FLAGS_SQL,
    panels.eruption_decay: panels_sql.ERUPTION_DECAY_SQL,
    panels.eruption_response: panels_sql.ERUPTION_RESPONSE_SQL,
    panels.union_panels: panels_sql.STACKED_PANELS_SQL,
    panels.panel_csv_round_trip: inputs_sql.RAW_PANEL_SQL,
    panels.upsert_panel_revisions: panels_sql.REVISED_PANEL_SQL,
    panels.refresh_panel_features: panels_sql.REVISED_FEATURES_SQL,
    readings.first_reading_per_month: readings_sql.FIRST_PER_MONTH_SQL,
    findings.series_trend: findings_sql.SERIES_TREND_SQL,
    findings.regional_warming_trends: findings_sql.WARMING_TRENDS_SQL,
    findings.target_correlations: findings_sql.TARGET_CORRELATIONS_SQL,
    findings.top_driver_fits: findings_sql.TOP_DRIVER_FITS_SQL,
    findings.top_driver_lines: findings_sql.LINE_POINTS_SQL,
    findings.top_drivers: findings_sql.TOP_DRIVERS_SQL,
    findings.importance_by_method: findings_sql.IMPORTANCE_BY_METHOD_SQL,
    findings.category_importance: findings_sql.CATEGORY_IMPORTANCE_SQL,
    findings.method_agreement: findings_sql.METHOD_AGREEMENT_SQL,
    findings.driver_consensus: findings_sql.DRIVER_CONSENSUS_SQL,
    findings.long_predictions: findings_sql.LONG_PREDICTIONS_SQL,
    findings.prediction_timeline: findings_sql.PREDICTION_TIMELINE_SQL,
    findings.model_accuracy: findings_sql.MODEL_ACCURACY_SQL,
    findings.best_model_by_region: findings_sql.BEST_MODEL_SQL,
    findings.figure_tables: findings_sql.FIGURE_SUMMARY_SQL,
    findings.diagnostics_report: findings_sql.DIAGNOSTICS_SUMMARY_SQL,
    findings.top_driver_response_curves: findings_sql.RESPONSE_CURVES_SQL,
    findings.top_driver_lagged_correlation: findings_sql.DRIVER_LAGS_SQL,
    findings.residual_trend: findings_sql.RESIDUAL_TREND_SQL,
    fits.standardize_features: fits_sql.STANDARDIZED_FEATURES_SQL,
    fits.feature_collinearity: fits_sql.COLLINEARITY_SQL,
}

SQL_BY_QUERY = SIZE_AWARE_QUERIES | OTHER_QUERIES


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_matches_reference_sql(spark, query, folder):
    actual = query(spark, folder)
    expected = run_duckdb_query(SQL_BY_QUERY[query], folder)
    plan = plan_of(actual)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_shared_tables(spark, data_dir, query):
    assert_matches_reference_sql(spark, query, data_dir)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_shared_tables_with_dirty_data(spark, flawed_dir, query):
    assert_matches_reference_sql(spark, query, flawed_dir)


@parametrize_queries(OTHER_QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_reference_sql(spark, query, odd_dir)


@parametrize_queries(SIZE_AWARE_QUERIES)
@pytest.mark.usefixtures("large_groups")
def test_matches_sql_on_edge_cases_with_large_group(spark, odd_dir, query):
    assert_matches_reference_sql(spark, query, odd_dir)
