"""DuckDB SQL reference implementation of ``warmtrace.queries.findings``, over views named after the input tables."""

from warmtrace.queries.inputs_sql import (
    DISTINCT_PANEL_SQL,
    bin_edges,
    bin_number,
    correlation,
    linear_fit,
    varies,
    nan_to_null,
)
from warmtrace.queries.panels_sql import PANEL_FEATURES_SQL

_METHODS = ("linear_std_coef", "random_forest", "gradient_boosting", "permutation")
_SCORES = nan_to_null("past_scores", *_METHODS)
_UNPIVOT_METHODS = (
    f"UNPIVOT INCLUDE NULLS (score FOR method IN ({', '.join(_METHODS)}))"
)

FEATURE_VALUES_SQL = f"""
SELECT study_id, region, date, feature, x::DOUBLE AS x, temp_anomaly_c AS y
FROM ({PANEL_FEATURES_SQL})
UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (study_id, region, date, year, month, temp_anomaly_c))))"""

SERIES_TREND_SQL = f"""
SELECT study_id, date, region, co2_ppm, ch4_ppb, n2o_ppb, temp_anomaly_c,
    avg(temp_anomaly_c) OVER (PARTITION BY study_id ORDER BY date ROWS 11 PRECEDING) AS temp_ma12
FROM (
    SELECT * FROM ({PANEL_FEATURES_SQL})
    QUALIFY region = if(
        bool_or(region = 'Global') OVER (PARTITION BY study_id),
        'Global',
        min(region) OVER (PARTITION BY study_id, date)
    )
)"""

WARMING_TRENDS_SQL = f"""
SELECT study_id, region, n, first_date, last_date, 10 * slope AS warming_per_decade, r
FROM (
    SELECT study_id, region, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
        {linear_fit("x", "temp_anomaly_c")}
    FROM (SELECT *, year - 2000 + (month - 1) / 12 AS x FROM ({DISTINCT_PANEL_SQL}))
    GROUP BY study_id, region
)"""

TARGET_CORRELATIONS_SQL = f"""
SELECT study_id, feature,
    row_number() OVER (PARTITION BY study_id ORDER BY round(abs(corr), 8) DESC NULLS LAST, feature_no)::INTEGER AS rank,
    n, corr, abs(corr) AS abs_corr
FROM (
    SELECT study_id, feature, count(*) AS n, {correlation("x", "y")} AS corr
    FROM ({FEATURE_VALUES_SQL})
    GROUP BY study_id, feature
) JOIN feature_catalog USING (feature)
QUALIFY rank <= 15"""

TOP_DRIVER_FITS_SQL = f"""
SELECT study_id, feature, rank, count(*) AS n, {linear_fit("x", "y")}, min(x) AS x_min, max(x) AS x_max
FROM (
    SELECT study_id, feature,
        row_number() OVER (PARTITION BY study_id ORDER BY permutation DESC, feature)::INTEGER AS rank
    FROM ({_SCORES})
    WHERE permutation IS NOT NULL
    QUALIFY rank <= 3
) JOIN ({FEATURE_VALUES_SQL}) USING (study_id, feature)
GROUP BY study_id, feature, rank"""

LINE_POINTS_SQL = f"""
SELECT study_id, feature, point_no, x_min + (x_max - x_min) * point_no / 199 AS x, slope * x + intercept AS y
FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM ({TOP_DRIVER_FITS_SQL}) WHERE slope IS NOT NULL)"""


def _cell_index_sql(axis: str) -> str:
    low = f"min({axis}) OVER w"
    span = f"(max({axis}) OVER w - min({axis}) OVER w)"
    return f"if({span} > 1e-9, greatest(1, ceil(round(({axis} - {low}) / {span} * 20, 9))), 1)::INTEGER AS {axis}_cell"


SCATTER_CELLS_SQL = f"""
SELECT study_id, feature, feature || ' (r=' || coalesce(printf('%.3f', r), 'nan') || ')' AS title, x_cell, y_cell,
    count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean
FROM (
    SELECT *, {_cell_index_sql("x")}, {_cell_index_sql("y")}
    FROM ({FEATURE_VALUES_SQL}) JOIN ({TOP_DRIVER_FITS_SQL}) USING (study_id, feature)
    WINDOW w AS (PARTITION BY study_id, feature)
)
GROUP BY ALL"""

TOP_DRIVERS_SQL = f"""
SELECT study_id, feature,
    row_number() OVER (PARTITION BY study_id ORDER BY topped_up, permutation DESC, feature)::INTEGER AS rank,
    permutation, topped_up
FROM (SELECT *, feature IN ('months_since_1960', 'month_sin', 'month_cos') AS topped_up FROM ({_SCORES}))
WHERE permutation IS NOT NULL
QUALIFY rank <= 3"""

IMPORTANCE_BY_METHOD_SQL = f"""
SELECT study_id, method, feature, category, score,
    row_number() OVER (PARTITION BY study_id, method ORDER BY score DESC NULLS LAST, feature)::INTEGER AS rank
FROM (
    SELECT * FROM ({_SCORES})
    WHERE permutation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY abs(permutation) DESC, feature) <= 15
) {_UNPIVOT_METHODS}"""

CATEGORY_IMPORTANCE_SQL = f"""
SELECT study_id, method, category, count(*) AS n_features, sum(score) AS total,
    row_number() OVER (PARTITION BY study_id, method ORDER BY round(sum(score), 9) DESC, category)::INTEGER AS rank
FROM ({_SCORES}) {_UNPIVOT_METHODS}
WHERE score IS NOT NULL
GROUP BY study_id, method, category"""


def _method_agreement_sql(a: str, b: str) -> str:
    def average_rank(score: str) -> str:
        ties = f"count(*) OVER (PARTITION BY study_id, {score})"
        return (
            f"rank() OVER (PARTITION BY study_id ORDER BY {score}) + ({ties} - 1) / 2"
        )

    def in_top_three(score: str) -> str:
        return f"row_number() OVER (PARTITION BY study_id ORDER BY {score} DESC, feature) <= 3"

    return f"""
SELECT study_id, '{a}' AS method_a, '{b}' AS method_b, count(x) AS n, {correlation("x", "y")} AS spearman,
    count(*) FILTER (leads_both) AS top3_overlap
FROM (SELECT DISTINCT study_id FROM past_scores)
LEFT JOIN (
    SELECT study_id, {average_rank(a)} AS x, {average_rank(b)} AS y, {in_top_three(a)} AND {in_top_three(b)} AS leads_both
    FROM ({_SCORES})
    WHERE {a} IS NOT NULL AND {b} IS NOT NULL
) USING (study_id)
GROUP BY study_id"""


METHOD_AGREEMENT_SQL = " UNION ALL ".join(
    _method_agreement_sql(a, b)
    for i, a in enumerate(_METHODS)
    for b in _METHODS[i + 1 :]
)

DRIVER_CONSENSUS_SQL = f"""
SELECT feature, c.category, count(s.permutation) AS n_scored, count(rank) AS n_top,
    count(*) FILTER (rank = 1) AS n_first,
    avg(s.permutation) AS mean_permutation, median(s.permutation) AS median_permutation
FROM feature_catalog AS c
LEFT JOIN ({_SCORES}) AS s USING (feature)
LEFT JOIN ({TOP_DRIVERS_SQL}) USING (study_id, feature)
GROUP BY feature, c.category"""

_PREDICTIONS = (
    "pred_linear_regression",
    "pred_ridge_regression",
    "pred_random_forest",
    "pred_gradient_boosting",
)

LONG_PREDICTIONS_SQL = f"""
SELECT *, actual - predicted AS residual
FROM (
    SELECT study_id, region, date, split,
        unnest(['Linear Regression', 'Ridge Regression', 'Random Forest', 'Gradient Boosting']) AS model,
        unnest([1, 2, 3, 4]) AS model_no,
        temp_anomaly_c AS actual,
        unnest([{", ".join(_PREDICTIONS)}]) AS predicted
    FROM ({nan_to_null("past_predictions", *_PREDICTIONS)})
)"""

PREDICTION_TIMELINE_SQL = f"""
SELECT study_id, model, model_no, date, count(*) AS n, count(*) FILTER (split = 'test') AS n_test,
    avg(actual) AS actual, avg(predicted) AS predicted
FROM ({LONG_PREDICTIONS_SQL})
WHERE predicted IS NOT NULL
GROUP BY study_id, model, model_no, date"""

HELD_OUT_PAIRS_SQL = f"SELECT * FROM ({LONG_PREDICTIONS_SQL}) WHERE split = 'test'"
_SCORED_ACTUAL = "if(residual IS NULL, NULL, actual)"
R_SQUARED = f"CASE WHEN {varies(_SCORED_ACTUAL)} THEN 1 - sum(residual ** 2) / (count(residual) * var_pop({_SCORED_ACTUAL})) END"

MODEL_ACCURACY_SQL = f"""
SELECT study_id, model, model_no, count(residual) AS n, {R_SQUARED} AS r2, sqrt(avg(residual ** 2)) AS rmse,
    model || ' (R²=' || coalesce(printf('%.2f', r2), 'nan') || ')' AS label, min(date) AS test_start
FROM ({HELD_OUT_PAIRS_SQL})
GROUP BY study_id, model, model_no"""

BEST_MODEL_SQL = f"""
SELECT study_id, region, model,
    count(residual) FILTER (split = 'test') AS n_test,
    sqrt(avg(residual ** 2) FILTER (split = 'test')) AS test_rmse,
    avg(residual) FILTER (split = 'test') AS bias,
    sqrt(avg(residual ** 2) FILTER (split = 'train')) AS train_rmse
FROM ({LONG_PREDICTIONS_SQL})
GROUP BY study_id, region, model, model_no
HAVING n_test > 0
QUALIFY row_number() OVER (PARTITION BY study_id, region ORDER BY round(test_rmse, 9), model_no) = 1"""

_FLAGGED_RESIDUALS = f"""
WITH residuals AS (SELECT *, round(residual, 9) AS e FROM ({HELD_OUT_PAIRS_SQL}) WHERE residual IS NOT NULL),
boxes AS (
    SELECT study_id, model, quantile_cont(e, 0.25) AS q1, quantile_cont(e, 0.5) AS median, quantile_cont(e, 0.75) AS q3
    FROM residuals
    GROUP BY study_id, model
)
SELECT *,
    CASE WHEN e < round(q1 - 1.5 * (q3 - q1), 9) THEN 'low'
        WHEN e > round(q3 + 1.5 * (q3 - q1), 9) THEN 'high' END AS side
FROM residuals JOIN boxes USING (study_id, model)"""

BOX_STATS_SQL = f"""
SELECT study_id, model, count(*) AS n, q1, median, q3, min(e) FILTER (side IS NULL) AS whisker_low,
    max(e) FILTER (side IS NULL) AS whisker_high, count(side) AS n_outliers
FROM ({_FLAGGED_RESIDUALS})
GROUP BY study_id, model, q1, median, q3"""

OUTLIERS_SQL = f"""
SELECT study_id, model, region, date, actual, predicted, residual, side FROM ({_FLAGGED_RESIDUALS}) WHERE side IS NOT NULL"""

RESIDUAL_TREND_SQL = f"""
SELECT *, avg(residual_mean) OVER (PARTITION BY study_id, model ORDER BY date ROWS 5 PRECEDING) AS rolling_mean
FROM (
    SELECT study_id, model, date, count(*) AS n, avg(residual) AS residual_mean
    FROM ({HELD_OUT_PAIRS_SQL})
    WHERE residual IS NOT NULL
    GROUP BY study_id, model, date
)"""

_TOP_DRIVER_POINTS = f"""
SELECT study_id, feature AS driver, rank AS driver_rank, topped_up, date, x, y
FROM ({FEATURE_VALUES_SQL}) JOIN ({TOP_DRIVERS_SQL}) USING (study_id, feature)
WHERE region = 'Global'"""

RESPONSE_CURVES_SQL = f"""
WITH points AS (SELECT * REPLACE (round(x, 9) + 0.0 AS x) FROM ({_TOP_DRIVER_POINTS})),
bounds AS (SELECT study_id, driver, {bin_edges("x")} AS edges FROM points GROUP BY study_id, driver)
SELECT study_id, driver, driver_rank, bin, count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean,
    stddev_samp(y) / sqrt(n) AS y_se, y_mean - y_se AS y_low, y_mean + y_se AS y_high
FROM (SELECT *, {bin_number("x", "edges")} AS bin FROM points JOIN bounds USING (study_id, driver))
GROUP BY study_id, driver, driver_rank, bin"""

DRIVER_LAGS_SQL = f"""
WITH points AS (
    SELECT *, row_number() OVER (PARTITION BY study_id, driver ORDER BY date) AS t
    FROM ({_TOP_DRIVER_POINTS})
    WHERE NOT topped_up
), pairs AS (
    SELECT l.study_id, l.driver, lag, if(r.y IS NULL, NULL, l.x) AS x, r.y
    FROM (SELECT *, unnest(range(-12, 13))::INTEGER AS lag FROM points) AS l
    LEFT JOIN points AS r ON r.study_id = l.study_id AND r.driver = l.driver AND r.t = l.t + lag
)
SELECT study_id, driver, lag, count(x) AS n, if(n >= 10, {correlation("x", "y")}, NULL) AS corr
FROM pairs
GROUP BY study_id, driver, lag"""

FIGURE_SUMMARY_SQL = f"""
SELECT study_id, coalesce(n_trend, 0) AS n_trend, coalesce(n_ranks, 0) AS n_ranks, coalesce(n_fits, 0) AS n_fits,
    coalesce(n_models, 0) AS n_models, latest_ma12, top_feature, top_r, best_r2, test_start
FROM (
    SELECT study_id, count(*) AS n_trend, arg_max(temp_ma12, date) AS latest_ma12 FROM ({SERIES_TREND_SQL}) GROUP BY ALL
)
FULL JOIN (SELECT study_id, count(*) AS n_ranks FROM ({IMPORTANCE_BY_METHOD_SQL}) GROUP BY ALL) USING (study_id)
FULL JOIN (
    SELECT study_id, count(*) AS n_fits,
        max(feature) FILTER (rank = 1) AS top_feature, max(r) FILTER (rank = 1) AS top_r
    FROM ({TOP_DRIVER_FITS_SQL})
    GROUP BY ALL
) USING (study_id)
FULL JOIN (
    SELECT study_id, count(*) AS n_models, max(r2) AS best_r2, min(test_start) AS test_start
    FROM ({MODEL_ACCURACY_SQL})
    GROUP BY ALL
) USING (study_id)"""

DIAGNOSTICS_SUMMARY_SQL = f"""
SELECT study_id, top_feature, top_corr, coalesce(n_pairs, 0) AS n_pairs, coalesce(n_outliers, 0) AS n_outliers,
    axis_min, axis_max, best_r2
FROM (SELECT study_id, feature AS top_feature, corr AS top_corr FROM ({TARGET_CORRELATIONS_SQL}) WHERE rank = 1)
FULL JOIN (
    SELECT study_id, count(*) AS n_pairs,
        least(min(actual), min(predicted)) AS axis_min, greatest(max(actual), max(predicted)) AS axis_max
    FROM ({HELD_OUT_PAIRS_SQL})
    GROUP BY ALL
) USING (study_id)
LEFT JOIN (SELECT study_id, count(side) AS n_outliers FROM ({_FLAGGED_RESIDUALS}) GROUP BY ALL) USING (study_id)
LEFT JOIN (SELECT study_id, max(r2) AS best_r2 FROM ({MODEL_ACCURACY_SQL}) GROUP BY ALL) USING (study_id)"""
