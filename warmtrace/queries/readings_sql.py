"""DuckDB SQL equivalents of ``warmtrace.queries.readings``, run against views named after the input tables."""

from warmtrace.queries.inputs_sql import (
    bin_edges,
    bin_number,
    correlation,
    fill_missing,
    nan_to_null,
)

_DRIVERS = ("co2_ppm", "ch4_ppb", "n2o_ppb", "aerosol_aod")
_MEASURES = (*_DRIVERS, "temp_anomaly_c")
READINGS_SQL = f"SELECT DISTINCT * FROM ({nan_to_null('station_readings', *_MEASURES)})"
_MONTH = "date_trunc('month', measured_at)::DATE"


def _expand_template(template: str, columns: tuple[str, ...]) -> str:
    return ", ".join(template.replace("$", name) for name in columns)


def _station_window_sql(select_list: str) -> str:
    return f"""
SELECT reading_id, station_id, measured_at, {select_list}
FROM ({READINGS_SQL}) AS r
WINDOW w AS (PARTITION BY station_id ORDER BY measured_at, reading_id)"""


FORWARD_FILLED_SQL = _station_window_sql(
    _expand_template("last_value($ IGNORE NULLS) OVER w AS $", _DRIVERS)
)

_FILL_EXPRESSIONS = {
    name: fill_missing(f"r.{name}", "0" if name == "aerosol_aod" else "NULL")
    for name in _DRIVERS
}

IMPUTED_SQL = _station_window_sql(
    ", ".join(f"{fill_expr} AS {name}" for name, fill_expr in _FILL_EXPRESSIONS.items())
    + ", "
    + " + ".join(
        f"(r.{name} IS NULL AND {fill_expr} IS NOT NULL)::INTEGER"
        for name, fill_expr in _FILL_EXPRESSIONS.items()
    )
    + " AS n_filled"
)

GROWTH_SQL = _station_window_sql("""
    coalesce(co2_ppm - lag(co2_ppm) OVER w, 0) AS co2_growth,
    coalesce(ch4_ppb - lag(ch4_ppb) OVER w, 0) AS ch4_growth,
    coalesce(n2o_ppb - lag(n2o_ppb) OVER w, 0) AS n2o_growth""")

ROLLING_MEANS_SQL = _station_window_sql(
    _expand_template(
        "avg($) OVER (w ROWS 11 PRECEDING) AS $_ma12",
        ("co2_ppm", "ch4_ppb", "aerosol_aod", "temp_anomaly_c"),
    )
)

CUMULATIVE_AEROSOL_SQL = _station_window_sql(
    "if(aerosol_aod IS NULL, NULL, sum(aerosol_aod) OVER w / 100) AS cum_aerosol"
)

TIME_FEATURES_SQL = _station_window_sql("""
    row_number() OVER w - 1 AS row_index,
    (12 * (year(measured_at) - min(year(measured_at)) OVER w) + month(measured_at) - 1)::INTEGER AS months_since,
    0.15 * sin(2 * pi() * row_index / 57 + 0.8) AS enso_proxy,
    sin(2 * pi() * month(measured_at) / 12) AS month_sin,
    cos(2 * pi() * month(measured_at) / 12) AS month_cos""")

SHIFTED_SQL = _station_window_sql(
    """
    temp_anomaly_c,
    lag(temp_anomaly_c, 12) OVER w AS temp_back_12, lag(temp_anomaly_c) OVER w AS temp_back_1,
    lead(temp_anomaly_c) OVER w AS temp_ahead_1, lead(temp_anomaly_c, 12) OVER w AS temp_ahead_12"""
)

FIRST_PER_MONTH_SQL = f"""
SELECT station_id, {_MONTH} AS date, reading_id, measured_at, {", ".join(_MEASURES)}
FROM ({READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY measured_at, reading_id) = 1"""

MONTHLY_MEANS_SQL = f"""
SELECT station_id, {_MONTH} AS date, count(*) AS n_readings,
    count(*) FILTER (date_trunc('month', received_at) > {_MONTH}) AS n_late, {_expand_template("avg($) AS $", _MEASURES)}
FROM ({READINGS_SQL})
GROUP BY station_id, date"""

MONTHLY_FEATURES_SQL = f"""
WITH means AS ({MONTHLY_MEANS_SQL}),
months AS (
    SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM means
    GROUP BY station_id
), gapless AS (
    SELECT station_id, date, coalesce(n_readings, 0) AS n_readings, temp_anomaly_c, {fill_missing("co2_ppm")} AS co2_ppm,
        solar_w_m2
    FROM months
    LEFT JOIN means USING (station_id, date)
    LEFT JOIN ({nan_to_null("solar_months", "solar_w_m2")}) ON year = year(date) AND month = month(date)
    WINDOW w AS (PARTITION BY station_id ORDER BY date)
)
SELECT *, coalesce(co2_ppm - lag(co2_ppm) OVER v, 0) AS co2_growth,
    avg(co2_ppm) OVER (v ROWS 11 PRECEDING) AS co2_ppm_ma12, (co2_ppm - 315) * (solar_w_m2 - 1361) AS co2_x_solar
FROM gapless
WINDOW v AS (PARTITION BY station_id ORDER BY date)"""

LAGGED_CORRELATION_SQL = f"""
WITH numbered AS ({_station_window_sql(f"row_number() OVER w AS t, {', '.join(_MEASURES)}")}),
lagged AS (
    SELECT station_id, t, driver, x, unnest(range(-12, 13))::INTEGER AS lag
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR driver IN ({", ".join(_DRIVERS)}))
), pairs AS (
    SELECT l.station_id, driver, lag, if(temp_anomaly_c IS NULL, NULL, l.x) AS x,
        if(l.x IS NULL, NULL, temp_anomaly_c) AS y
    FROM lagged AS l LEFT JOIN numbered AS r ON r.station_id = l.station_id AND r.t = l.t + lag
), cells AS (
    SELECT station_id, driver, lag, count(x) AS n, if(n >= 10, {correlation("x", "y")}, NULL) AS corr
    FROM pairs
    GROUP BY station_id, driver, lag
)
SELECT *, corr IS NOT NULL AND row_number() OVER (
    PARTITION BY station_id, driver ORDER BY round(abs(corr), 9) DESC NULLS LAST, lag
) = 1 AS is_peak
FROM cells"""

QUANTILE_EDGES_SQL = f"""
SELECT station_id, driver, (generate_subscripts(edges, 1) - 1)::INTEGER AS edge_no, n, unnest(edges) AS edge
FROM (
    SELECT station_id, driver, count(*) AS n, {bin_edges("x")} AS edges
    FROM ({READINGS_SQL}) UNPIVOT (x FOR driver IN ({", ".join(_DRIVERS)}))
    GROUP BY station_id, driver
)"""

QUANTILE_BINS_SQL = f"""
WITH rounded AS (SELECT reading_id, {_expand_template("round($, 9) AS $", _DRIVERS)} FROM ({READINGS_SQL})),
edges AS (SELECT {_expand_template(f"{bin_edges('$')} AS $_edges", _DRIVERS)} FROM rounded)
SELECT reading_id,
    {bin_number("co2_ppm", "bounds.co2_ppm_edges")} AS co2_bin,
    {bin_number("ch4_ppb", "bounds.ch4_ppb_edges")} AS ch4_bin,
    {bin_number("n2o_ppb", "bounds.n2o_ppb_edges")} AS n2o_bin,
    {bin_number("aerosol_aod", "bounds.aerosol_aod_edges")} AS aerosol_bin
FROM (SELECT *, (SELECT edges FROM edges) AS bounds FROM rounded)"""
