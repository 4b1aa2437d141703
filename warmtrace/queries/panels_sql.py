"""DuckDB SQL equivalents of ``warmtrace.queries.panels``, over views named after the input tables."""

from warmtrace.queries.inputs_sql import (
    RAW_PANEL_SQL,
    DISTINCT_PANEL_SQL,
    PANEL_COLUMNS,
    PANEL_MEASURES,
    fill_missing,
    nan_to_null,
)

_SINGLE_SERIES = nan_to_null("single_series", *PANEL_MEASURES[:-1], "aerosol_aod")

PANEL_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT study_id, '{column}' AS column_name, count(*) AS n_rows, count(*) - count(DISTINCT panel) AS n_repeats,
    count(*) - count({column}) AS n_missing, count(DISTINCT {column}) AS n_distinct,
    n_missing > 0 AS any_missing, n_missing = n_rows AS all_missing, n_rows >= 1000 AS enough_rows
FROM ({RAW_PANEL_SQL}) AS panel
GROUP BY study_id""" for column in ("region", "date", *PANEL_MEASURES))


def _prepare_panel_sql(panel_sql: str) -> str:
    return f"""
SELECT study_id, region, date, year, month, temp_anomaly_c, co2_ppm,
    {fill_missing("ch4_ppb")} AS ch4_ppb, {fill_missing("n2o_ppb")} AS n2o_ppb, solar_w_m2,
    {fill_missing("co2_emissions_gt", "0")} AS co2_emissions_gt, {fill_missing("land_use_gt", "0")} AS land_use_gt,
    (date BETWEEN '1963-03-01' AND '1965-02-01'
        OR date BETWEEN '1982-04-01' AND '1984-03-01'
        OR date BETWEEN '1991-06-01' AND '1993-05-01')::INTEGER AS volcanic_flag,
    if(volcanic_flag = 1, 0.15, 0.08)::DOUBLE AS aerosol_aod
FROM ({panel_sql})
WINDOW w AS (PARTITION BY study_id ORDER BY date, region)"""


_TIMELINE_FEATURES = """
    (12 * (year - min(year) OVER w) + month - 1)::INTEGER AS months_since_1960,
    coalesce(co2_ppm - lag(co2_ppm) OVER w, 0) AS co2_growth,
    coalesce(ch4_ppb - lag(ch4_ppb) OVER w, 0) AS ch4_growth,
    coalesce(n2o_ppb - lag(n2o_ppb) OVER w, 0) AS n2o_growth,
    avg(co2_ppm) OVER (w ROWS 11 PRECEDING) AS co2_ppm_ma12,
    avg(ch4_ppb) OVER (w ROWS 11 PRECEDING) AS ch4_ppb_ma12,
    avg(solar_w_m2) OVER (w ROWS 11 PRECEDING) AS solar_w_m2_ma12,
    avg(aerosol_aod) OVER (w ROWS 11 PRECEDING) AS aerosol_aod_ma12,
    sum(aerosol_aod) OVER w / 100 AS cum_aerosol,
    0.15 * sin(2 * pi() * (row_number() OVER w - 1) / 57 + 0.8) AS enso_proxy,
    (co2_ppm - 315) * (solar_w_m2 - 1361) AS co2_x_solar,
    sin(2 * pi() * month / 12) AS month_sin,
    cos(2 * pi() * month / 12) AS month_cos"""


def _build_features_sql(panel_sql: str) -> str:
    return f"""
WITH prepared AS ({_prepare_panel_sql(panel_sql)}),
timeline AS (
    SELECT study_id, date, {_TIMELINE_FEATURES}
    FROM (SELECT * FROM prepared QUALIFY region = min(region) OVER (PARTITION BY study_id, date))
    WINDOW w AS (PARTITION BY study_id ORDER BY date)
)
SELECT * FROM (SELECT * FROM prepared JOIN timeline USING (study_id, date)) WHERE COLUMNS(*) IS NOT NULL"""


PREPARED_PANEL_SQL = _prepare_panel_sql(DISTINCT_PANEL_SQL)

PANEL_FEATURES_SQL = _build_features_sql(DISTINCT_PANEL_SQL)

SINGLE_SERIES_FEATURES_SQL = f"""
WITH prepared AS (
    SELECT series_id, date, year, month, temp_anomaly_c, co2_ppm,
        {fill_missing("ch4_ppb")} AS ch4_ppb, {fill_missing("n2o_ppb")} AS n2o_ppb, solar_w_m2,
        {fill_missing("co2_emissions_gt", "0")} AS co2_emissions_gt, 0::DOUBLE AS land_use_gt, volcanic_flag, aerosol_aod
    FROM ({_SINGLE_SERIES})
    WINDOW w AS (PARTITION BY series_id ORDER BY date)
)
SELECT * FROM (SELECT *, {_TIMELINE_FEATURES} FROM prepared WINDOW w AS (PARTITION BY series_id ORDER BY date))
WHERE COLUMNS(*) IS NOT NULL"""

MONTH_CALENDAR_SQL = f"""
WITH panel AS ({DISTINCT_PANEL_SQL}),
months AS (
    SELECT study_id, region, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM panel
    GROUP BY study_id, region
)
SELECT study_id, region, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    year(date) + (month(date) - 1) / 12 AS year_fraction,
    (row_number() OVER (PARTITION BY study_id, region ORDER BY date) - 1)::INTEGER AS month_no,
    panel.year IS NOT NULL AS observed, temp_anomaly_c
FROM months LEFT JOIN panel USING (study_id, region, date)"""

_MONTHS_SINCE_ERUPTION = "date_diff('month', start_month, date)"

ERUPTION_FLAGS_SQL = f"""
SELECT study_id, region, date, count(event_name) AS n_active, (n_active > 0)::INTEGER AS volcanic_flag,
    if(n_active > 0, 0.15, 0.08)::DOUBLE AS aerosol_aod
FROM ({DISTINCT_PANEL_SQL}) LEFT JOIN eruptions ON {_MONTHS_SINCE_ERUPTION} >= 0 AND {_MONTHS_SINCE_ERUPTION} < n_months
GROUP BY study_id, region, date"""

ERUPTION_DECAY_SQL = f"""
SELECT series_id, date, coalesce(sum(amplitude * exp(-{_MONTHS_SINCE_ERUPTION} / 12)), 0) AS impact,
    temp_anomaly_c - impact AS temp_adjusted
FROM ({_SINGLE_SERIES}) LEFT JOIN ({nan_to_null("eruptions", "amplitude")}) ON {_MONTHS_SINCE_ERUPTION} >= 0 AND {_MONTHS_SINCE_ERUPTION} < n_months
GROUP BY series_id, date, temp_anomaly_c"""

ERUPTION_RESPONSE_SQL = f"""
SELECT study_id, event_name,
    count(*) FILTER (date < start_month) AS n_before, count(*) FILTER (date >= start_month) AS n_during,
    avg(temp_anomaly_c) FILTER (date < start_month) AS mean_before,
    avg(temp_anomaly_c) FILTER (date >= start_month) AS mean_during,
    mean_during - mean_before AS temp_change
FROM ({DISTINCT_PANEL_SQL}) JOIN eruptions ON {_MONTHS_SINCE_ERUPTION} >= -n_months AND {_MONTHS_SINCE_ERUPTION} < n_months
GROUP BY study_id, event_name
HAVING n_before > 0 AND n_during > 0"""

STACKED_PANELS_SQL = f"""
SELECT 'panel' AS source, study_id AS source_id, * EXCLUDE (study_id) FROM ({RAW_PANEL_SQL})
UNION ALL BY NAME
SELECT 'single' AS source, series_id AS source_id, * EXCLUDE (series_id, aerosol_aod), aerosol_aod
FROM ({_SINGLE_SERIES})"""

NUMBERED_PANEL_SQL = f"""
SELECT *, row_number() OVER (ORDER BY date, study_id, region) - 1 AS row_index FROM ({DISTINCT_PANEL_SQL})"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT *, min(date) FILTER (split = 'test') OVER (PARTITION BY study_id) AS test_start
FROM (
    SELECT study_id, region, date,
        if(row_number() OVER (PARTITION BY study_id ORDER BY date DESC, region DESC)
            <= ceil(3 * count(*) OVER (PARTITION BY study_id) / 10), 'test', 'train') AS split
    FROM ({DISTINCT_PANEL_SQL})
)"""

LATEST_REVISIONS_SQL = f"""
SELECT {PANEL_COLUMNS}, revision_id, revised_at, count(*) OVER (PARTITION BY study_id, region, date) AS n_revisions
FROM (SELECT DISTINCT * FROM ({nan_to_null("panel_revisions", *PANEL_MEASURES)}))
WHERE temp_anomaly_c IS NOT NULL AND co2_ppm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id, region, date ORDER BY revised_at DESC, revision_id DESC) = 1"""

REVISED_PANEL_SQL = f"""
WITH panel AS ({DISTINCT_PANEL_SQL}), winners AS ({LATEST_REVISIONS_SQL})
SELECT {PANEL_COLUMNS}, 'kept' AS action, NULL::BIGINT AS revision_id
FROM panel ANTI JOIN winners USING (study_id, region, date)
UNION ALL
SELECT {PANEL_COLUMNS}, 'updated', revision_id FROM winners SEMI JOIN panel USING (study_id, region, date)
UNION ALL
SELECT {PANEL_COLUMNS}, 'inserted', revision_id FROM winners ANTI JOIN panel USING (study_id, region, date)"""

REVISED_FEATURES_SQL = _build_features_sql(REVISED_PANEL_SQL)
