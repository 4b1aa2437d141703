"""Key salting for skewed data. A hot key's rows are spread across salt buckets so that no single task gets them all.

A key is hot if it alone accounts for a quarter of the average rows per task, so there are only a few hot keys per task
at any table size. Hot keys are detected by sampling, which affects only partitioning and never the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from warmtrace.operators.skew import get_max_group_rows
from warmtrace.session import get_shuffle_partitions

_KEYS_PER_TASK, _SAMPLES_PER_KEY = 4, 64
_MIN_HOT_KEY_ROWS = 1000


@dataclass(frozen=True)
class _HotKeys:
    """A predicate matching hot-key rows, and the number of salt buckets, which is at most a hot key's row count."""

    holds: Column
    n_lots: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket (``_lot``) of its key."""
        return df.withColumn(
            "_lot",
            when(self.holds, pmod(F.hash(*df.columns), self.n_lots)).otherwise(0),
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket (``_lot``) of its key."""
        max_salt = when(self.holds, self.n_lots - 1).otherwise(0)
        return df.withColumn("_lot", explode(sequence(lit(0), max_salt)))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> _HotKeys | None:
    spark = df.sparkSession
    hash_expr = f"xxhash64({', '.join(keys)})"
    n_buckets = get_shuffle_partitions(spark) * _KEYS_PER_TASK
    threshold = max(
        df.count() // n_buckets, min(_MIN_HOT_KEY_ROWS, get_max_group_rows(spark))
    )
    fraction = min(1.0, _SAMPLES_PER_KEY / threshold)
    sample_counts = (
        df.selectExpr(f"{hash_expr} as key")
        .sample(fraction=fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_hashes = ", ".join(
        f"{key}L"
        for key, _ in sample_counts.filter(
            col("count") > threshold * fraction
        ).collect()
    )
    return (
        _HotKeys(expr(f"{hash_expr} in ({hot_hashes})"), min(n_buckets, threshold))
        if hot_hashes
        else None
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    shuffled: bool = False,
) -> DataFrame:
    """Inner-join a lookup table with one row per key, salting any hot keys.

    ``df`` is evaluated several times, so it should be cheap to compute. ``shuffled`` prevents a broadcast join. Use it
    for exploded rows, whose size Spark estimates as if each array had one element.
    """
    if hot_keys := _find_hot_keys(df, join_keys):
        df = hot_keys.deal(df)
        lookup_df = hot_keys.copy(lookup_df)
        join_keys = [*join_keys, "_lot"]
    return (
        (df.hint("merge") if shuffled else df)
        .join(lookup_df, list(join_keys))
        .drop("_lot")
    )


def with_extremes(
    materialized_df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add window aggregates partitioned by ``key``, salting any hot keys.

    Each aggregate must be computable from the key's minimum row, its maximum row and any one other row, since only
    the minimum and maximum are replicated to every salt bucket.
    """
    df, window = materialized_df, Window.partitionBy(key)
    if hot_keys := _find_hot_keys(materialized_df, [key]):
        row = struct(*materialized_df.columns)
        extremes = (
            materialized_df.filter(hot_keys.holds)
            .groupBy(key)
            .agg(array(F.min(row), F.max(row)).alias("ends"))
        )
        replicas = hot_keys.copy(extremes.select(inline("ends"))).withColumn(
            "_is_copy", lit(True)
        )
        df, window = hot_keys.deal(materialized_df).unionByName(
            replicas, allowMissingColumns=True
        ), Window.partitionBy(key, "_lot")
    df = df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    return df.filter("_is_copy is null").drop("_lot", "_is_copy") if hot_keys else df
