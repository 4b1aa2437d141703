"""Detect and handle data skew: the few groups that are too large for one task.

Most studies and stations are small, and the cheapest plan for them is one shuffle that sends each to a single
task. But one of them can hold a third of a table. A small sample of the keys detects such groups, so that only they
incur the cost of a plan that distributes a group across the cluster.

Sampling only chooses between two equivalent plans. Every row is processed by one of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, struct, when, xxhash64

from warmtrace.scratch import materialize

# Row count above which a group is considered large. Can be overridden in the session config.
DEFAULT_MAX_GROUP_ROWS = 50_000
GROUP_ROWS_CONF_KEY = "spark.warmtrace.groupRows"

# Spark sizes its tasks by compressed bytes, and series compress so well that one task would get many millions of rows.
# Target this row count per task instead. Can be overridden in the session config.
DEFAULT_ROWS_PER_TASK = 250_000
TASK_ROWS_CONF_KEY = "spark.warmtrace.taskRows"

# Broadcast thresholds: maximum row count and maximum stored size in bytes.
BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 32 << 20

IS_LARGE = "_is_large"

_SAMPLES_PER_GROUP = 256


@dataclass(frozen=True)
class LargeGroups:
    """A set of ``count`` large groups with about ``n_rows`` rows in total. ``hashes`` holds their key hashes."""

    keys: Sequence[str]
    hashes: DataFrame
    count: int
    n_rows: int

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the non-null boolean column ``IS_LARGE``, which flags the rows of large groups."""
        if not self.keys:
            return rows.withColumn(IS_LARGE, lit(True))
        joined = rows.join(
            broadcast_if_few_rows(self.hashes, self.count),
            _hash_keys(self.keys) == col("_large"),
            "left",
        )
        return joined.withColumn(IS_LARGE, col("_large").isNotNull()).drop("_large")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of small groups and the rows of large groups, in that order."""
        flagged = self.mark(rows)
        return flagged.filter(~col(IS_LARGE)).drop(IS_LARGE), flagged.filter(
            IS_LARGE
        ).drop(IS_LARGE)


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*keys, lit(0))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is distributed across several tasks."""
    return int(spark.conf.get(GROUP_ROWS_CONF_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for ``n_rows`` rows. If one is not enough, use at least one per core."""
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        max(n_partitions, spark.sparkContext.defaultParallelism)
        if n_partitions > 1
        else 1
    )


def repartition_by_size(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions rather than their size with the estimated ``n_rows``."""
    n_partitions = estimate_num_partitions(rows.sparkSession, n_rows)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions > 1
        else rows.repartition(*keys)
    )


def _estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], max_rows: float
) -> tuple[LargeGroups | None, int]:
    """Return the large groups, if any, and the estimated total row count of the remaining groups."""
    threshold = min(get_max_group_rows(rows.sparkSession), max_rows)
    fraction = min(1.0, _SAMPLES_PER_GROUP / threshold)
    sample_counts = (
        rows.select(_hash_keys(keys).alias("_large"))
        .sample(fraction=fraction, seed=0)
        .groupBy("_large")
        .count()
    )
    is_large = col("count") > threshold * fraction
    any_large, n_small_samples = sample_counts.agg(
        bool_or(is_large), F.sum(when(~is_large, col("count")))
    ).first()
    n_small_rows = round((n_small_samples or 0) / fraction)
    if not any_large:
        return None, n_small_rows
    large_counts = materialize(sample_counts.filter(is_large))
    n_groups, n_large_samples = large_counts.agg(F.count("*"), F.sum("count")).first()
    return (
        LargeGroups(
            keys,
            large_counts.select("_large"),
            n_groups,
            round(n_large_samples / fraction),
        )
        if n_groups
        else None
    ), n_small_rows


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> LargeGroups | None:
    """Find the large groups, if there are any. This scans ``keys``, so ``rows`` should be cheap to compute.

    ``max_rows`` lowers the session's threshold, for rows that are wide or expensive to process.
    """
    return _estimate_group_sizes(rows, keys, max_rows)[0]


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    max_rows: float = math.inf,
) -> DataFrame:
    """Union the results of ``transform(small_rows, True)`` and ``transform(large_rows, False)``.

    The small groups are pre-partitioned by ``keys``, so aggregations and windows within them need no further shuffle.
    """
    large_groups, n_small_rows = _estimate_group_sizes(rows, keys, max_rows)
    small_rows, large_rows = (
        (rows, None) if large_groups is None else large_groups.split(rows)
    )
    result = transform(
        repartition_by_size(small_rows, keys, n_small_rows) if keys else small_rows,
        True,
    )
    return (
        result
        if large_groups is None
        else result.unionByName(transform(large_rows, False))
    )


def deduplicate_within_groups(
    rows: DataFrame, keys: Sequence[str], dedup_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys`` and ``dedup_keys``, keeping each small group in one partition.

    A plain ``dropDuplicates`` spreads groups across partitions, so aggregating them takes a second, similar shuffle.
    """
    return apply_by_group_size(
        rows, keys, lambda df, _: df.dropDuplicates([*keys, *dedup_keys])
    )


def stored_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. For a stored table it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_few_rows(rows: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if the known upper bound on its row count is small enough."""
    return broadcast(rows) if row_count_bound <= BROADCAST_ROWS else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. This may count ``rows``, so it should be cheap to read.

    A larger table falls back to a shuffle join, in which adaptive query execution splits skewed partitions.
    """
    return (
        broadcast_if_few_rows(rows, rows.count())
        if stored_bytes(rows) <= BROADCAST_BYTES
        else rows
    )


def join_per_group(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join a lookup table with a few rows per group, without shuffling a large group to a single task."""
    large_groups = find_large_groups(rows, keys)
    if large_groups is None:
        return rows.join(lookup, list(keys))
    (small_rows, large_rows), (_, large_group_lookup) = large_groups.split(
        rows
    ), large_groups.split(lookup)
    large_joined = large_rows.join(
        broadcast_if_small(materialize(large_group_lookup)), list(keys)
    )
    return small_rows.join(lookup, list(keys)).unionByName(large_joined)


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table with one row per group. The join is null-safe, to match window partitioning."""
    join_key = struct(*keys, lit(0).alias("_any"))
    return rows.join(
        lookup.withColumn("_group", join_key).drop(*keys),
        join_key == col("_group"),
        "left",
    ).drop("_group")
