"""Shared DuckDB SQL fragments: inputs with NaN replaced by NULL, and statistics guarded against constant columns."""


def nan_to_null(table: str, *measures: str) -> str:
    """Build a query that replaces NaN with NULL in the given measure columns.

    NaN is matched as a string because DuckDB evaluates ``isnan`` using Parquet statistics that omit NaN.
    """
    replacements = ", ".join(
        f"if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {column}"
        for column in measures
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def varies(column: str) -> str:
    """Build an aggregate predicate that checks that a column is not constant."""
    return f"max({column}) - min({column}) > 1e-9"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either column is constant.

    Both columns must be non-null on the same rows.
    """
    return f"CASE WHEN {varies(x)} AND {varies(y)} THEN corr({x}, {y}) END"


def linear_fit(x: str, y: str) -> str:
    """Build the ``slope``, ``intercept`` and ``r`` aggregates. Both columns must be non-null on the same rows."""
    return f"""
    CASE WHEN {varies(x)} THEN regr_slope({y}, {x}) END AS slope,
    CASE WHEN {varies(x)} THEN regr_intercept({y}, {x}) END AS intercept,
    {correlation(x, y)} AS r"""


def fill_missing(column: str, default: str = "NULL") -> str:
    """Forward-fill, then backward-fill a column over window ``w``, using ``default`` for any remaining nulls."""
    return f"""coalesce(
        last_value({column} IGNORE NULLS) OVER w,
        first_value({column} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        {default})"""


def bin_edges(column: str) -> str:
    """Build an aggregate that lists a column's distinct quantile bin edges."""

    def quantile_edges(n_bins: int) -> str:
        quantiles = f"quantile_cont({column}, {[i / n_bins for i in range(n_bins + 1)]}::DOUBLE[])"
        return f"list_sort(list_distinct([round(q, 9) FOR q IN {quantiles}]))"

    return f"CASE WHEN len({quantile_edges(25)}) >= 4 THEN {quantile_edges(25)} ELSE {quantile_edges(9)} END"


def bin_number(column: str, edges: str) -> str:
    """Build an expression for a value's 1-based bin index, using right-closed bins."""
    return f"CASE WHEN {column} IS NOT NULL THEN greatest(1, len([e FOR e IN {edges} IF e < {column}]))::INTEGER END"


PANEL_MEASURES = (
    "temp_anomaly_c",
    "co2_ppm",
    "ch4_ppb",
    "n2o_ppb",
    "solar_w_m2",
    "co2_emissions_gt",
    "land_use_gt",
)
PANEL_COLUMNS = ", ".join(
    ("study_id", "region", "date", "year", "month", *PANEL_MEASURES)
)

RAW_PANEL_SQL = (
    f"SELECT {PANEL_COLUMNS} FROM ({nan_to_null('panel_rows', *PANEL_MEASURES)})"
)
DISTINCT_PANEL_SQL = f"SELECT DISTINCT * FROM ({RAW_PANEL_SQL})"
