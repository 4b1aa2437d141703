"""DuckDB SQL equivalents of ``warmtrace.queries.landed``, over views named after the input tables."""

from warmtrace.queries.inputs_sql import nan_to_null

_INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_INTEGER_PATTERN}') THEN try_cast({text} AS INTEGER) END"


def _parse_decimal(text: str) -> str:
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND isfinite({number}) THEN {number} END"


def _tokenize_lines(table: str) -> str:
    return rf"""
SELECT *, regexp_extract_all(line, '[^ \t]+') AS tokens
FROM (
    SELECT * EXCLUDE (body, lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM {table} WHERE body IS NOT NULL)
)"""


GAS_LINES_SQL = f"""
SELECT *, CASE
    WHEN len(tokens) < 4 THEN 'too_short'
    WHEN year IS NULL THEN 'bad_year'
    WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'bad_month'
    WHEN value IS NULL AND lower(tokens[4]) <> 'nan' THEN 'bad_value'
END AS reason
FROM (
    SELECT *, {_parse_integer("tokens[1]")} AS year, {_parse_integer("tokens[2]")} AS month, {_parse_decimal("tokens[4]")} AS value
    FROM ({_tokenize_lines("gas_files")})
    WHERE len(tokens) > 0 AND NOT starts_with(tokens[1], '#')
)"""

_GRID_LINES = f"""
SELECT *, CASE
    WHEN len(tokens) < 14 THEN 'too_short'
    WHEN year IS NULL OR year NOT BETWEEN 1800 AND 2100 THEN 'bad_year'
END AS reason
FROM (
    SELECT *, {_parse_integer("tokens[1]")} AS year
    FROM ({_tokenize_lines("grid_files")})
    WHERE len(tokens) > 0 AND tokens[1] <> 'Year'
)"""

GAS_VALUES_SQL = f"""
SELECT file_id, line_no, study_id, gas, year, month, value FROM ({GAS_LINES_SQL}) WHERE reason IS NULL"""

MONTHLY_GASES_SQL = f"""
WITH newest AS (
    SELECT file_id FROM gas_files
    WHERE body IS NOT NULL AND gas IN ('co2', 'ch4', 'n2o')
    QUALIFY row_number() OVER (PARTITION BY study_id, gas ORDER BY fetched_at DESC, file_id DESC) = 1
), series AS (
    SELECT * FROM ({GAS_VALUES_SQL}) JOIN newest USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, year, month ORDER BY line_no) = 1
)
SELECT study_id, year, month, co2_ppm, ch4_ppb, n2o_ppb
FROM (SELECT study_id, year, month, value AS co2_ppm FROM series WHERE gas = 'co2')
FULL JOIN (SELECT study_id, year, month, value AS ch4_ppb FROM series WHERE gas = 'ch4') USING (study_id, year, month)
FULL JOIN (SELECT study_id, year, month, value AS n2o_ppb FROM series WHERE gas = 'n2o') USING (study_id, year, month)
"""

GRID_CELLS_SQL = f"""
SELECT file_id, line_no, study_id, region, year, month, cell * 0.01::DOUBLE AS temp_anomaly_c
FROM (
    SELECT *, {_parse_integer("tokens[month + 1]")} AS cell
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS month FROM ({_GRID_LINES}) WHERE reason IS NULL)
)
WHERE abs(cell) < 999"""

GRID_CHOICES_SQL = """
SELECT study_id, region,
    CASE WHEN body IS NOT NULL THEN file_id END AS file_id,
    CASE WHEN body IS NOT NULL THEN mirror END AS mirror,
    CASE WHEN body IS NULL THEN 'skipped' WHEN mirror = 0 THEN 'primary' ELSE 'fallback' END AS status,
    count(*) FILTER (body IS NULL) OVER (PARTITION BY study_id, region) AS n_failed,
    count(body) OVER (PARTITION BY study_id) = 0 AS study_failed
FROM grid_files AS g
QUALIFY row_number() OVER (
    PARTITION BY study_id, region ORDER BY body IS NULL, g.mirror, fetched_at DESC, g.file_id DESC
) = 1"""

REGIONAL_TEMPERATURES_SQL = f"""
SELECT study_id, region, make_date(year, month, 1) AS date, year, month, temp_anomaly_c, file_id
FROM ({GRID_CELLS_SQL})
WHERE file_id IN (SELECT file_id FROM ({GRID_CHOICES_SQL}))
QUALIFY row_number() OVER (PARTITION BY file_id, year, month ORDER BY line_no) = 1"""

SKIPPED_LINES_SQL = f"""
SELECT 'gas' AS source, file_id, line_no, study_id, reason, line FROM ({GAS_LINES_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'grid', file_id, line_no, study_id, reason, line FROM ({_GRID_LINES}) WHERE reason IS NOT NULL"""

_YEARLY_FIELDS = f"""
SELECT file_id, study_id, line_no, column_no,
    CASE WHEN trim(raw) LIKE '"%"' THEN replace(trim(raw)[2:-2], '""', '"') ELSE raw END AS field
FROM (
    SELECT *, unnest(fields) AS raw, generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM (
        SELECT *, regexp_extract_all(line || ',', '( *"([^"]|"")*" *|[^,]*),', 1) AS fields
        FROM ({_tokenize_lines("yearly_files")})
        WHERE line_no = 1 OR len(tokens) > 0
    )
)"""

_YEARLY_COLUMNS = f"""
WITH names AS (
    SELECT file_id, study_id, column_no, field AS name, lower(field) AS low,
        contains(low, 'land_use') AND contains(low, 'emission') AS land_emission,
        contains(low, 'co2') AND contains(low, 'emission') AND NOT contains(low, 'consumption') AS co2_emission,
        list_position(['entity', 'Entity', 'country', 'Country'], name) AS entity_fit,
        CASE WHEN name = 'year' THEN 1 WHEN contains(low, 'year') THEN 2 END AS year_fit
    FROM ({_YEARLY_FIELDS})
    WHERE line_no = 1
), with_year AS (
    SELECT *,
        arg_min(column_no, (entity_fit, column_no)) FILTER (entity_fit > 0) OVER (PARTITION BY file_id) AS entity_no,
        arg_min(column_no, (year_fit, column_no)) FILTER (year_fit > 0) OVER (PARTITION BY file_id) AS year_no,
        CASE
            WHEN land_emission OR column_no = year_no THEN NULL
            WHEN co2_emission AND NOT contains(low, 'coal') THEN 1
            WHEN co2_emission THEN 2
            WHEN name = 'co2' THEN 3
        END AS co2_fit
    FROM names
), with_co2 AS (
    SELECT *,
        arg_min(column_no, (co2_fit, column_no)) FILTER (co2_fit > 0) OVER (PARTITION BY file_id) AS co2_no,
        CASE
            WHEN column_no IN (year_no, co2_no) THEN NULL
            WHEN land_emission THEN 1
            WHEN contains(low, 'land') AND (contains(low, 'use') OR contains(low, 'change')) THEN 2
        END AS land_fit
    FROM with_year
)
SELECT file_id, study_id, entity_no, year_no, co2_no,
    arg_min(column_no, (land_fit, column_no)) FILTER (land_fit > 0) AS land_no,
    list(name ORDER BY column_no) AS header
FROM with_co2
GROUP BY ALL"""

YEARLY_COLUMNS_SQL = f"""
SELECT file_id, study_id, header[entity_no] AS entity_column, header[year_no] AS year_column,
    header[co2_no] AS co2_column, header[land_no] AS land_column
FROM ({_YEARLY_COLUMNS})"""

YEARLY_INDICATORS_SQL = f"""
WITH newest AS (
    SELECT file_id FROM yearly_files WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY fetched_at DESC, file_id DESC) = 1
), records AS (
    SELECT study_id, line_no, entity_no,
        max(field) FILTER (column_no = entity_no) AS entity,
        max(trim(field)) FILTER (column_no = year_no) AS year_text,
        max(trim(field)) FILTER (column_no = co2_no) AS co2,
        max(trim(field)) FILTER (column_no = land_no) AS land
    FROM ({_YEARLY_FIELDS}) JOIN newest USING (file_id) JOIN ({_YEARLY_COLUMNS}) USING (file_id, study_id)
    WHERE line_no > 1
    GROUP BY ALL
)
SELECT study_id, {_parse_integer("year_text")} AS year,
    {_parse_decimal("co2")} AS co2_emissions_gt, {_parse_decimal("land")} AS land_use_gt
FROM records
WHERE year IS NOT NULL AND (entity_no IS NULL OR contains(lower(entity), 'world'))
QUALIFY row_number() OVER (PARTITION BY study_id, year ORDER BY line_no) = 1"""

COLUMN_TYPES_SQL = f"""
WITH fields AS ({_YEARLY_FIELDS}),
sizes AS (SELECT file_id, count(DISTINCT line_no) - 1 AS n_records FROM fields GROUP BY ALL),
present AS (
    SELECT file_id, column_no, trim(field) AS value, {_parse_decimal("value")} AS number
    FROM fields
    WHERE line_no > 1 AND lower(trim(field)) NOT IN ('', 'n/a', 'na', 'nan', 'null')
)
SELECT file_id, column_no, field AS column_name,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
        WHEN count(number) = count(value) THEN 'double'
        ELSE 'string'
    END AS column_type,
    count(value) AS n_values,
    n_records - count(value) AS n_missing,
    CASE WHEN column_type <> 'string' THEN min(number) END AS min_value,
    CASE WHEN column_type <> 'string' THEN max(number) END AS max_value
FROM fields JOIN sizes USING (file_id) LEFT JOIN present USING (file_id, column_no)
WHERE line_no = 1
GROUP BY file_id, column_no, field, n_records"""

MERGED_PANEL_SQL = f"""
WITH gases AS MATERIALIZED ({MONTHLY_GASES_SQL}),
indicators AS MATERIALIZED ({YEARLY_INDICATORS_SQL}),
carried AS MATERIALIZED (
    SELECT study_id, region, date, year, month, temp_anomaly_c,
        last_value(co2_emissions_gt IGNORE NULLS) OVER w AS co2_emissions_gt,
        last_value(land_use_gt IGNORE NULLS) OVER w AS land_use_gt
    FROM ({REGIONAL_TEMPERATURES_SQL}) LEFT JOIN indicators USING (study_id, year)
    WINDOW w AS (PARTITION BY study_id ORDER BY date, region)
)
SELECT study_id, region, date, year, month, temp_anomaly_c, co2_ppm, ch4_ppb, n2o_ppb,
    solar_w_m2, co2_emissions_gt, land_use_gt
FROM carried JOIN gases USING (study_id, year, month)
LEFT JOIN ({nan_to_null("solar_months", "solar_w_m2")}) USING (year, month)
WHERE co2_ppm IS NOT NULL"""

SCREENED_PANEL_SQL = f"""
WITH panel AS MATERIALIZED ({MERGED_PANEL_SQL}),
cells AS (
    SELECT study_id, region, date, year * 12 + month AS month_no, measure, value,
        if(value > 0 OR measure = 'temp_anomaly_c', value, NULL) AS possible
    FROM (UNPIVOT panel ON temp_anomaly_c, co2_ppm, ch4_ppb, n2o_ppb, solar_w_m2 INTO NAME measure VALUE value)
), judged AS (
    SELECT *, count(possible) OVER w >= 7 AND mad(possible) OVER w > 1e-9
        AND abs(possible - median(possible) OVER w) > 10 * mad(possible) OVER w + 1e-9 AS spike
    FROM cells
    WINDOW w AS (PARTITION BY study_id, region, measure ORDER BY month_no RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)
), screened AS (
    SELECT study_id, region, date,
        max(possible) FILTER (NOT spike AND measure = 'temp_anomaly_c') AS temp_anomaly_c,
        max(possible) FILTER (NOT spike AND measure = 'co2_ppm') AS co2_ppm,
        max(possible) FILTER (NOT spike AND measure = 'ch4_ppb') AS ch4_ppb,
        max(possible) FILTER (NOT spike AND measure = 'n2o_ppb') AS n2o_ppb,
        max(possible) FILTER (NOT spike AND measure = 'solar_w_m2') AS solar_w_m2,
        CAST(count(*) FILTER (possible IS NULL) AS INTEGER) AS n_impossible,
        CAST(count(*) FILTER (spike) AS INTEGER) AS n_spikes
    FROM judged
    GROUP BY ALL
)
SELECT study_id, region, date, year, month, s.temp_anomaly_c, s.co2_ppm, s.ch4_ppb, s.n2o_ppb, s.solar_w_m2,
    co2_emissions_gt, land_use_gt, n_impossible, n_spikes, s.temp_anomaly_c + s.co2_ppm IS NOT NULL AS kept
FROM panel JOIN screened s USING (study_id, region, date)"""

SOURCE_COVERAGE_SQL = f"""
SELECT study_id,
    coalesce(n_gas, 0) AS n_gas, coalesce(n_temperature, 0) AS n_temperature, coalesce(n_yearly, 0) AS n_yearly,
    coalesce(n_merged, 0) AS n_merged, coalesce(n_complete, 0) AS n_complete,
    first_date, last_date, coalesce(n_merged, 0) >= 1000 AS enough_rows
FROM (SELECT study_id FROM gas_files UNION SELECT study_id FROM grid_files UNION SELECT study_id FROM yearly_files)
LEFT JOIN (SELECT study_id, count(*) AS n_gas FROM ({MONTHLY_GASES_SQL}) GROUP BY ALL) USING (study_id)
LEFT JOIN (SELECT study_id, count(*) AS n_temperature FROM ({REGIONAL_TEMPERATURES_SQL}) GROUP BY ALL) USING (study_id)
LEFT JOIN (SELECT study_id, count(*) AS n_yearly FROM ({YEARLY_INDICATORS_SQL}) GROUP BY ALL) USING (study_id)
LEFT JOIN (
    SELECT study_id, count(*) AS n_merged, min(date) AS first_date, max(date) AS last_date,
        count(ch4_ppb + n2o_ppb + solar_w_m2 + co2_emissions_gt + land_use_gt) AS n_complete
    FROM ({MERGED_PANEL_SQL})
    GROUP BY ALL
) USING (study_id)"""
