"""Read and overwrite whole tables.

A path ending in ``.csv`` is CSV with a header, for exchange with other tools; any other path is Parquet. NaN
is treated as null in every table and is converted to null on read.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_if,
    length,
    lit,
    lower,
    raise_error,
    to_date,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from warmtrace.concurrency import run_concurrently
from warmtrace.functions.numeric import parse_decimal
from warmtrace.operators.columns import column, alias_columns, nans_to_nulls
from warmtrace.sources.schemas import INPUT_SCHEMAS, SCORE_COLUMNS, get_declared_type

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STRICT_CSV_OPTIONS = {**CSV_OPTIONS, "enforceSchema": "false", "mode": "FAILFAST"}

# Missing-value markers written by other tools, matched case-insensitively.
NULL_TOKENS = ("", "na", "n/a", "nan", "null")


class MissingTableError(FileNotFoundError):
    """A required table does not exist."""


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared columns."""


def is_csv(path: str) -> bool:
    """Return whether the path refers to a CSV table."""
    return path.rstrip("/").endswith(".csv")


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        if is_csv(path):
            return reader.options(**STRICT_CSV_OPTIONS, inferSchema=infer).csv(path)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingTableError(f"no table is stored at {path}") from error
        raise


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    date_cols: Sequence[str] = (),
) -> DataFrame:
    """Read a table with the given schema, or infer the schema if none is given.

    A CSV header must list exactly the declared columns, and a Parquet table must have them all; otherwise
    Spark would fill columns by position or with nulls. ``date_cols`` lists inferred columns to cast to dates.
    """
    if schema is not None:
        stored_cols = [name.lower() for name in _scan(spark, path).columns]
        declared_cols = [name.lower() for name in schema.names]
        if not (
            stored_cols == declared_cols
            if is_csv(path)
            else set(declared_cols) <= set(stored_cols)
        ):
            raise SchemaMismatchError(
                f"{path} has the columns {stored_cols}, not {declared_cols}"
            )
    df = nans_to_nulls(_scan(spark, path, schema, infer=schema is None))
    return df.withColumns({name: to_date(name) for name in date_cols})


def _clean_csv_field(name: str) -> Column:
    """Trim a CSV field and convert ``NULL_TOKENS`` to null."""
    trimmed = trim(column(name))
    return when(
        (length(trimmed) > max(map(len, NULL_TOKENS)))
        | ~lower(trimmed).isin(*NULL_TOKENS),
        trimmed,
    )


def _cast_csv_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the string columns of a CSV table. Inferring which undeclared columns are numeric takes one scan."""
    types = {name: get_declared_type(name) for name in raw_df.columns}
    if undeclared := [name for name, dtype in types.items() if dtype is None]:
        non_numeric_counts = (
            count_if(
                _clean_csv_field(name).isNotNull()
                & parse_decimal(_clean_csv_field(name)).isNull()
            )
            for name in undeclared
        )
        types |= {
            name: StringType() if n else DoubleType()
            for name, n in zip(undeclared, raw_df.agg(*non_numeric_counts).first())
        }

    def cast_column(name: str) -> Column:
        if types[name] == StringType():
            return column(name)
        if name in SCORE_COLUMNS:
            return parse_decimal(_clean_csv_field(name))
        cast_error = raise_error(
            concat(lit(f"the column {name} cannot hold "), column(name))
        )
        return coalesce(
            column(name).try_cast(types[name]),
            when(_clean_csv_field(name).isNotNull(), cast_error),
        )

    return raw_df.select(*(cast_column(name).alias(name) for name in types))


def read_declared(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """Read a table that may have optional columns, applying each column's declared type.

    Column names are lowercased, and undeclared columns keep their stored type. In CSV, an undeclared column is
    numeric if all its non-missing values are numbers. ``NULL_TOKENS`` become null in non-string columns. An
    unparseable importance score also becomes null, whereas an unparseable key or measure raises an error.
    """
    stored_types = {
        field.name.lower(): field.dataType for field in _scan(spark, path).schema
    }
    missing_cols = sorted(set(required) - set(stored_types))
    if missing_cols:
        raise SchemaMismatchError(f"{path} lacks the columns {missing_cols}")
    types = (
        stored_types
        if is_csv(path)
        else {
            name: get_declared_type(name) or dtype
            for name, dtype in stored_types.items()
        }
    )
    df = _scan(
        spark,
        path,
        StructType([StructField(name, dtype) for name, dtype in types.items()]),
    )
    return nans_to_nulls(_cast_csv_columns(df) if is_csv(path) else df)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of a standard input table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard input tables from a data folder."""
    return nans_to_nulls(_scan(spark, input_path(data_dir, name), INPUT_SCHEMAS[name]))


def write_table(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    report: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps do not recompute it.

    With ``order``, the output is range-partitioned and file names follow the sort order. The aggregates
    in ``report`` are collected as observed metrics during the write and logged under their keys.
    """
    df, observation = nans_to_nulls(df), Observation()
    if order:
        df = df.orderBy(*order)
    writer = (
        df.observe(observation, *alias_columns(report)) if report else df
    ).write.mode("overwrite")
    if is_csv(path):
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    log.info("wrote %s%s", path, f": {observation.get}" if report else "")
    return _scan(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder, with tables stored as ``<name>.parquet`` or ``<name>.csv``."""

    root: str
    format: str = "parquet"

    def path(self, name: str) -> str:
        """Return a table's path. A name ending in ``.csv`` is CSV regardless of the folder's format."""
        return (
            f"{self.root}/{name}"
            if is_csv(name)
            else f"{self.root}/{name}.{self.format}"
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[Column | str] = (),
        report: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Overwrite one table using ``write_table``."""
        return write_table(df, self.path(name), order, report)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        spark = next(iter(tables.values())).sparkSession
        return run_concurrently(
            spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
