"""Projection, filtering and reshaping helpers. They inspect only the schema and never trigger a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from warmtrace.functions.numeric import nan_to_null


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return col(_quote_identifier(name))


def to_double_array(names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.expr(
        f"cast(array({', '.join(map(_quote_identifier, names))}) as array<double>)"
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for ``select`` and ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row.

    With a plain projection, Catalyst's predicate pushdown would re-evaluate it for every reference in a filter.
    """
    return explode_outer(array(expr))


def non_key_struct(df: DataFrame, keys: Collection[str]) -> Column:
    """Pack all columns except ``keys`` into a struct, so an aggregate can return an entire row."""
    return struct(*(column(name) for name in df.columns if name not in keys))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns from ``defaults``, leaving existing columns unchanged."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: expr for name, expr in defaults.items() if name not in existing_cols}
    )


def drop_incomplete(
    df: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any required column. All columns are required by default."""
    return df.dropna(subset=None if required_cols is None else list(required_cols))


def filter_equals(df: DataFrame, name: str, value: object) -> DataFrame:
    """Filter to rows where the named column equals ``value``."""
    return df.where(column(name) == value)


def find_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    prefix: str = "",
    numeric: bool = False,
    exclude: Collection[str] = (),
) -> list[str]:
    """List the columns that match all given criteria, in ``names`` order if provided, otherwise in schema order."""
    types = {field.name: field.dataType for field in df.schema}
    candidates = [
        name
        for name in (types if names is None else names)
        if name in types and name not in exclude
    ]
    return [
        name
        for name in candidates
        if name.startswith(prefix)
        and (not numeric or isinstance(types[name], NumericType))
    ]


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot ``measures`` into rows, with the measure name in column ``name`` and its double value in ``value``."""
    structs = [
        struct(lit(measure).alias(name), column(measure).cast("double").alias(value))
        for measure in measures
    ]
    return df.select(
        *id_cols,
        inline(array(*structs).cast(f"array<struct<{name}: string, {value}: double>>")),
    )


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by column name, tagging each row with its table's key. Missing columns are filled with null."""
    tagged = [df.select(lit(label).alias(tag_col), "*") for label, df in tables.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model terms. Spark reads it without Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
