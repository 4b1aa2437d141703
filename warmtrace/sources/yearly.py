"""Parse yearly indicators from wide CSV files keyed by entity and year, with headers that vary by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, get, min_by, posexplode, when

from warmtrace.climate import STUDY
from warmtrace.functions import text
from warmtrace.functions.numeric import parse_decimal, parse_integer
from warmtrace.operators.columns import alias_columns, evaluate_once
from warmtrace.sources.headers import (
    ColumnRule,
    contains_pattern,
    exact_pattern,
    resolve_columns,
    with_header,
)
from warmtrace.sources.landed import select_latest_files

# Column names that data providers use for the entity, the year and the two emission measures.
LAND_EMISSIONS_PATTERN = contains_pattern("land_use", "emission")
ENTITY_RULES = {
    "entity_column": ColumnRule(
        [
            exact_pattern("entity"),
            exact_pattern("Entity"),
            exact_pattern("country"),
            exact_pattern("Country"),
        ]
    ),
}
VALUE_RULES = {
    "year_column": ColumnRule([exact_pattern("year"), contains_pattern("year")]),
    "co2_column": ColumnRule(
        [
            contains_pattern("co2", "emission", without=["consumption", "coal"]),
            contains_pattern("co2", "emission", without=["consumption"]),
            exact_pattern("co2"),
        ],
        never=LAND_EMISSIONS_PATTERN,
    ),
    "land_column": ColumnRule(
        [
            LAND_EMISSIONS_PATTERN,
            f"{contains_pattern('land', 'use')}|{contains_pattern('land', 'change')}",
        ]
    ),
}

# Missing-value markers, matched case-insensitively.
MISSING_FIELD_PATTERN = r"(?i)\A(?:|n/a|na|nan|null)\z"


def _with_column_numbers(files: DataFrame) -> DataFrame:
    return resolve_columns(
        resolve_columns(with_header(files), ENTITY_RULES), VALUE_RULES
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode each body into one row per line, with ``record_no`` 0 for the header."""
    return files.select(
        "*", posexplode(text.split_lines("body")).alias("record_no", "line")
    ).drop("body")


def _is_record() -> Column:
    return (col("record_no") > 0) & col("line").rlike(r"[^ \t]")


def _get_field(position_col: str) -> Column:
    return text.field_value(get("fields", col(position_col) - 1))


def filter_entity(lines: DataFrame, entity: str) -> DataFrame:
    """Keep records whose entity contains ``entity``, split into ``fields``. Keep all if there is no entity column.

    Few lines contain the search term, so lines are prefiltered before splitting.
    """
    no_entity_column = col("entity_column").isNull()
    candidates = lines.filter(
        (
            no_entity_column
            | text.contains_ignore_case(col("line"), entity.partition('"')[0])
        )
        & _is_record()
    )
    records = candidates.withColumn(
        "fields", evaluate_once(text.split_csv_fields(col("line")))
    )
    return records.filter(
        no_entity_column
        | text.contains_ignore_case(_get_field("entity_column"), entity)
    )


def report_resolved_columns(files: DataFrame) -> DataFrame:
    """Report which header name each file uses for the entity, the year and the two measures."""
    header_names = {
        name: get("header", col(name) - 1) for name in ENTITY_RULES | VALUE_RULES
    }
    return _with_column_numbers(files).select(
        "file_id", STUDY, *alias_columns(header_names)
    )


def yearly_indicators(files: DataFrame, entity: str = "world") -> DataFrame:
    """Return one row per year with the two emission measures from each study's latest file.

    Uses each year's first record whose entity contains ``entity``. In a file without an entity column,
    every record is treated as a match.
    """
    lines = _explode_records(_with_column_numbers(select_latest_files(files, [STUDY])))
    return (
        filter_entity(lines, entity)
        .withColumn("year", evaluate_once(parse_integer(_get_field("year_column"))))
        .filter(col("year").isNotNull())
        .withColumns(
            {"_co2": _get_field("co2_column"), "_land": _get_field("land_column")}
        )
        .groupBy(STUDY, "year")
        .agg(
            parse_decimal(min_by("_co2", "record_no")).alias("co2_emissions_gt"),
            parse_decimal(min_by("_land", "record_no")).alias("land_use_gt"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each file's column types from all their values: ``empty``, ``integer``, ``double`` or ``string``.

    Also reports the min and max of numeric columns. Fields absent from a short record count as missing.
    """
    # Keep header and blank lines, with null fields, so that a file without records still lists its columns.
    fields = when(_is_record(), text.split_csv_fields(col("line")))
    records = _explode_records(with_header(files)).withColumn(
        "fields", evaluate_once(fields)
    )
    cells = records.select(
        "file_id", "fields", posexplode("header").alias("index", "column_name")
    )
    field = col("field")
    value = col("value")
    number = col("number")
    cells = cells.withColumn("field", text.field_value(get("fields", "index")))
    cells = cells.withColumn("value", when(~field.rlike(MISSING_FIELD_PATTERN), field))
    n_values = count(value)
    column_type = (
        when(n_values == 0, "empty")
        .when(bool_and(value.rlike(r"\A[+-]?[0-9]+\z")), "integer")
        .when(count(number) == n_values, "double")
        .otherwise("string")
    )
    summary = {
        "column_type": column_type,
        "n_values": n_values,
        "n_missing": count("fields") - n_values,
        "min_value": when(column_type != "string", F.min(number)),
        "max_value": when(column_type != "string", F.max(number)),
    }
    return (
        cells.withColumn("number", parse_decimal(value))
        .groupBy("file_id", (col("index") + 1).alias("column_no"), "column_name")
        .agg(*alias_columns(summary))
    )
