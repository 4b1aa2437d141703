"""Declared column types and input table schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from warmtrace import climate
from warmtrace.functions.labels import PREDICTION_PREFIX, model_column

SCORE_COLUMNS = ("feature", "category", *climate.IMPORTANCE_METHODS, "permutation_std")

# A column has the same type in every table.
_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        (climate.TARGET, *climate.FEATURE_CATALOG, *SCORE_COLUMNS, "amplitude"),
        DoubleType(),
    ),
    **dict.fromkeys(
        ("study_id", "series_id", "station_id", "file_id", "reading_id", "revision_id"),
        LongType(),
    ),
    **dict.fromkeys(
        ("year", "month", "months_since_1960", "n_months", "volcanic_flag"),
        IntegerType(),
    ),
    **dict.fromkeys(("mirror", "feature_no", "rank"), IntegerType()),
    **dict.fromkeys(
        ("region", "gas", "body", "split", "feature", "category", "event_name"),
        StringType(),
    ),
    **dict.fromkeys(("date", "start_month"), DateType()),
    **dict.fromkeys(
        ("fetched_at", "revised_at", "measured_at", "received_at"), TimestampNTZType()
    ),
}


def get_declared_type(name: str) -> DataType | None:
    """Return a column's declared type, or None if the column is unknown."""
    return (
        DoubleType() if name.startswith(PREDICTION_PREFIX) else _COLUMN_TYPES.get(name)
    )


def build_schema(*columns: str) -> StructType:
    """Build a schema from the declared types of the given columns."""
    return StructType([StructField(name, get_declared_type(name)) for name in columns])


PANEL_SCHEMA = build_schema(*climate.PANEL_COLUMNS)

INPUT_SCHEMAS = {
    "gas_files": build_schema("file_id", "study_id", "gas", "fetched_at", "body"),
    "grid_files": build_schema(
        "file_id", "study_id", "region", "mirror", "fetched_at", "body"
    ),
    "yearly_files": build_schema("file_id", "study_id", "fetched_at", "body"),
    "solar_months": build_schema("year", "month", "solar_w_m2"),
    "eruptions": build_schema("event_name", "start_month", "n_months", "amplitude"),
    "feature_catalog": build_schema("feature", "feature_no", "category"),
    "panel_rows": PANEL_SCHEMA,
    "panel_revisions": build_schema(
        *climate.PANEL_COLUMNS, "revision_id", "revised_at"
    ),
    "single_series": build_schema(
        *("series_id", "date", "year", "month", climate.TARGET, *climate.GASES),
        *("solar_w_m2", "co2_emissions_gt", "volcanic_flag", "aerosol_aod"),
    ),
    "station_readings": build_schema(
        "reading_id",
        "station_id",
        "measured_at",
        "received_at",
        *climate.READING_MEASURES,
    ),
    "past_predictions": build_schema(
        *climate.PANEL_KEY, climate.TARGET, "split", *map(model_column, climate.MODELS)
    ),
    "past_scores": build_schema("study_id", *SCORE_COLUMNS),
}
