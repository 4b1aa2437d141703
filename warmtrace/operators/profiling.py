"""Column profiling (row counts, null counts and cardinality) for data quality checks before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from warmtrace.operators.columns import column, alias_columns, create_local_dataframe
from warmtrace.operators.skew import (
    apply_by_group_size,
    repartition_by_size,
    estimate_num_partitions,
)

# A HyperLogLog sketch with 2**14 registers has a standard error under one percent.
SKETCH_PRECISION = 14
_SKETCH_MERGE_BUCKETS = 256


def profile(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str], enough_rows: int
) -> DataFrame:
    """Compute exact counts of rows, duplicate rows, nulls and distinct values for each group and column.

    Groups with fewer than ``enough_rows`` rows are flagged and do not raise an error.
    """
    return apply_by_group_size(
        rows, by, lambda df, is_small: _profile(df, by, columns, enough_rows, is_small)
    )


def _to_struct_array(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Pack mixed-type columns into an array of structs with one field per type. Only the matching field is set."""
    types = {name: rows.schema[name].dataType for name in columns}

    def to_struct(name: str) -> Column:
        distinct_types = dict.fromkeys(types.values())
        fields = [
            column(name) if dtype == types[name] else lit(None).cast(dtype)
            for dtype in distinct_types
        ]
        return when(
            column(name).isNotNull(),
            struct(*alias_columns({f"_{i}": field for i, field in enumerate(fields)})),
        )

    return array(*map(to_struct, columns))


def _count_values(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows (``_rows``) and duplicate rows (``_repeats``) per group, column and value."""
    occurrences = col("_copies")
    return (
        rows.groupBy(*map(column, rows.columns))
        .agg(count("*").alias("_copies"))
        .select(
            *by,
            occurrences,
            posexplode(_to_struct_array(rows, columns)).alias("_column", "_value"),
        )
        .groupBy(*by, "_column", "_value")
        .agg(
            F.sum(occurrences).alias("_rows"), F.sum(occurrences - 1).alias("_repeats")
        )
    )


def _count_values_salted(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count values in large groups by salting: count one hash bucket per task, then sum the counts by value."""
    n_rows = rows.count()
    keys = [*by, "_column", "_value"]
    n_buckets = estimate_num_partitions(rows.sparkSession, n_rows)
    salted = rows.withColumn(
        "_lot", pmod(F.hash(*map(column, rows.columns)), lit(n_buckets))
    )
    counts = _count_values(
        salted.repartitionById(n_buckets, "_lot"), [*by, "_lot"], columns
    )
    return (
        repartition_by_size(counts, keys, n_rows)
        .groupBy(*keys)
        .agg(*alias_columns({c: F.sum(c) for c in ("_rows", "_repeats")}))
    )


def _profile(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    enough_rows: int,
    is_small: bool,
) -> DataFrame:
    value_counts = (_count_values if is_small else _count_values_salted)(
        rows, by, columns
    )
    counts = {
        "n_rows": F.sum("_rows"),
        "n_repeats": F.sum("_repeats"),
        "n_missing": F.sum(when(col("_value").isNull(), col("_rows")).otherwise(0)),
        "n_distinct": count("_value"),
    }
    checks = {
        "any_missing": col("n_missing") > 0,
        "all_missing": col("n_missing") == col("n_rows"),
        "enough_rows": col("n_rows") >= enough_rows,
    }
    name = get(lit(list(columns)), col("_column")).alias("column_name")
    return (
        value_counts.groupBy(*by, "_column")
        .agg(*alias_columns(counts))
        .select(*by, name, *counts, *alias_columns(checks))
    )


def approx_profile(rows: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan.

    Sketches are merged in two stages so that no single task receives a sketch from every partition.
    """

    def summarize_column(name: str) -> Column:
        value = column(name)
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION
        )
        metrics = {
            "n_rows": count("*"),
            "n_missing": count_if(value.isNull()),
            "_sketch": sketch,
        }
        return struct(lit(name).alias("column_name"), *alias_columns(metrics))

    buckets = rows.withColumn(
        "_share", spark_partition_id() % _SKETCH_MERGE_BUCKETS
    ).groupBy("_share")
    partial = buckets.agg(
        array(*map(summarize_column, rows.columns)).alias("_columns")
    ).select(inline("_columns"))
    # Empty input produces no buckets, so add zero counts to ensure every column is reported.
    zeros = create_local_dataframe(
        rows.sparkSession,
        [(name, 0, 0, None) for name in rows.columns],
        partial.schema.toNullable(),
    )
    final_aggs = {
        "n_rows": F.sum("n_rows"),
        "n_missing": F.sum("n_missing"),
        "approx_distinct": hll_sketch_estimate(hll_union_agg("_sketch")),
    }
    return (
        partial.unionByName(zeros)
        .groupBy("column_name")
        .agg(*alias_columns(final_aggs))
    )
