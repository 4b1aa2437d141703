"""Train/test splits that label each row ``train`` or ``test`` in a new ``split`` column.

Randomness comes from a seeded hash of a row's key, so labels are stable across retries, repartitioning and reordering.
``DataFrame.randomSplit`` guarantees none of this, and does not produce an exact fraction either.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from warmtrace.operators.segments import (
    WindowAggregate,
    SeriesSpec,
    with_window_aggregates,
)
from warmtrace.operators.skew import join_per_group
from warmtrace.scratch import materialize

SPLIT = "split"
TRAIN = "train"
TEST = "test"

TEST_SHARE = Fraction(3, 10)
SEED = 42

_RADIX_BITS = 12


def label(is_test: Column) -> Column:
    """Return the split label: ``test`` where ``is_test`` is true, otherwise ``train``."""
    return when(is_test, TEST).otherwise(TRAIN)


def held_out_count(n: Column, test_fraction: Fraction) -> Column:
    """Return ``ceil(n * test_fraction)``, using integer arithmetic so that rounding error cannot add a row."""
    return call_function(
        "div",
        n * test_fraction.numerator + test_fraction.denominator - 1,
        lit(test_fraction.denominator),
    )


def seeded_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash that depends only on the column values and the seed."""
    return xxhash64(lit(seed), *columns)


def _kth_smallest(hashes: DataFrame, fraction: Fraction) -> tuple[int, int] | None:
    """Find the inclusive cutoff for the lowest ``fraction`` of hash pairs by radix selection, avoiding a full sort.

    Each pass buckets the hashes by their next twelve bits and keeps the bucket containing the target rank, until
    it is small enough to collect. No pass returns more than 4096 rows, and a trillion hashes need four passes.
    """
    rank = None
    for shift in range(64 - _RADIX_BITS, 0, -_RADIX_BITS):
        prefix = shiftright("number", shift)
        bucket_counts = sorted(hashes.groupBy(prefix).count().collect())
        if rank is None:
            rank = math.ceil(fraction * sum(size for _, size in bucket_counts))
        if rank == 0:
            return None
        for bucket, size in bucket_counts:
            if rank <= size:
                break
            rank -= size
        hashes = hashes.filter(prefix == bucket)
        if size <= 1 << _RADIX_BITS:
            break
    return tuple(sorted(hashes.collect())[rank - 1])


def random_split(
    rows: DataFrame,
    unit_keys: Sequence[str],
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
    unique: bool = False,
) -> DataFrame:
    """Hold out exactly ``test_fraction`` of the sampling units, rounded up. All rows of a unit get the same label.

    Only the cutoff hash is computed, so the rows themselves are labelled without a shuffle. Set ``unique`` if there
    is one row per unit. The search then scans ``rows`` several times, so it should be materialized.
    """
    hash_cols = seeded_hash(unit_keys, seed).alias("number"), seeded_hash(
        unit_keys, ~seed
    ).alias("tie_break")
    units = rows if unique else materialize(rows.select(*unit_keys).distinct())
    cutoff = _kth_smallest(units.select(*hash_cols), test_fraction)
    if cutoff is None:
        return rows.withColumn(SPLIT, lit(TRAIN))
    is_test = (hash_cols[0] < cutoff[0]) | (
        (hash_cols[0] == cutoff[0]) & (hash_cols[1] <= cutoff[1])
    )
    return rows.withColumn(SPLIT, label(is_test))


def stable_split(
    rows: DataFrame,
    unit_keys: Sequence[str],
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Hold out each unit with probability ``test_fraction``, independently of any other current or future rows."""
    return rows.withColumn(
        SPLIT,
        label(
            shiftrightunsigned(seeded_hash(unit_keys, seed), 2)
            < int(test_fraction * 2**62)
        ),
    )


def _tail_split_exprs(
    test_fraction: Fraction,
) -> tuple[dict[str, WindowAggregate], Column]:
    """Return row number and series size aggregates, and a predicate on them that selects the last ``test_fraction``."""
    rank_aggs = {
        "_place": WindowAggregate("sum", lit(1)),
        "_size": WindowAggregate("sum", lit(1), whole=True),
    }
    return rank_aggs, col("_place") > col("_size") - held_out_count(
        col("_size"), test_fraction
    )


def tail_split(
    rows: DataFrame, series: SeriesSpec, test_fraction: Fraction = TEST_SHARE
) -> DataFrame:
    """Hold out the last ``test_fraction`` of each series' rows, rounded up.

    Also adds ``test_start`` to every row: the leading order column's value in the series' first test row.
    """
    rank_aggs, is_test = _tail_split_exprs(test_fraction)
    start_agg = {
        "test_start": WindowAggregate(
            "first", when(is_test, col(series.order[0])), whole=True
        )
    }
    return with_window_aggregates(rows, series, rank_aggs, start_agg).select(
        *rows.columns, label(is_test).alias(SPLIT), "test_start"
    )


def stratified_split(
    rows: DataFrame,
    group_keys: Sequence[str],
    unit_keys: Sequence[str],
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
    unique: bool = False,
) -> DataFrame:
    """Like ``random_split``, but hold out exactly ``test_fraction`` of the units in every group."""
    keys = [*group_keys, *unit_keys]
    if not unique:
        units = materialize(rows.select(*keys).distinct())
        return rows.join(
            stratified_split(
                units, group_keys, unit_keys, test_fraction, seed, unique=True
            ),
            keys,
        )
    rank_aggs, is_test = _tail_split_exprs(test_fraction)
    ranked = with_window_aggregates(
        rows.withColumn("_ticket", seeded_hash(keys, seed)),
        SeriesSpec(group_keys, ["_ticket", *unit_keys]),
        rank_aggs,
    )
    return ranked.select(*rows.columns, label(is_test).alias(SPLIT))


def latest_periods_split(
    rows: DataFrame,
    group_keys: Sequence[str],
    time_col: str,
    test_fraction: Fraction = TEST_SHARE,
) -> DataFrame:
    """Hold out all rows in the last ``test_fraction`` of each group's months, and add ``test_start``."""
    months = tail_split(
        rows.select(*group_keys, time_col).distinct(),
        SeriesSpec(group_keys, [time_col], short=True),
        test_fraction,
    )
    test_starts = months.select(*group_keys, "test_start").distinct()
    return join_per_group(rows, test_starts, group_keys).withColumn(
        SPLIT, label(col(time_col) >= col("test_start"))
    )
