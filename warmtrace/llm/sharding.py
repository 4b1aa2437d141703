"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each record goes to the shard with the highest score, computed from a hash of the record key and the shard index.
A shard's scores are independent of the other shards, so adding a shard only moves records into that shard, and
lowering a shard's weight or setting it to 0 only moves records out of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    floor,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from warmtrace.llm.corpus import quoted_columns, unique_column_name
from warmtrace.operators.columns import column
from warmtrace.operators.skew import (
    broadcast_if_small,
    find_large_groups,
    get_max_group_rows,
)
from warmtrace.scratch import materialize

# Slot assignment splits each shard into this many runs, each sorted by a single task.
RUNS_PER_SHARD = 1024


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return a key's 0-based shard index. Shard ``i`` receives a fraction ``weights[i] / sum(weights)`` of all keys.

    Keys are hashed as strings, so widening the column type does not change assignments. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return struct((weight / -log(uniform)).alias("score"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    ).shard


def _run_offsets(sharded: DataFrame) -> DataFrame:
    """Return the starting offset (``first_slot``) of each run within its shard."""
    runs = sharded.groupBy("shard", "run").count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("run"))
    return broadcast_if_small(
        materialize(
            runs.select(
                "shard", "run", (running_total - col("count")).alias("first_slot")
            )
        )
    )


def _assign_start_slots(entries: DataFrame, offsets: DataFrame) -> DataFrame:
    """Assign a starting slot to each entry, where an entry represents ``count`` records."""
    window = (
        Window.partitionBy("shard", "run")
        .orderBy("place", "lot", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slot = col("first_slot") + F.sum("count").over(window) - col("count")
    return entries.join(offsets, ["shard", "run"]).withColumn("slot", slot)


def _assign_record_slots(sharded: DataFrame) -> DataFrame:
    """Return each ``record`` with its ``shard`` and ``slot``.

    Hash partitioning cannot separate duplicate records, so groups too large for one task are salted into bounded
    chunks (``lot``). Each chunk reserves a slot range in its run as a single entry, then numbers its rows separately.
    """
    offsets = _run_offsets(sharded)
    large_groups = find_large_groups(sharded, ["place"])
    entry_cols = {"lot": lit(-1).cast("long"), "count": lit(1).cast("long")}
    if large_groups is None:
        return _assign_start_slots(sharded.withColumns(entry_cols), offsets)
    unskewed, skewed = large_groups.split(sharded)
    chunk_expr = (
        f"monotonically_increasing_id() div {get_max_group_rows(sharded.sparkSession)}"
    )
    chunk_keys = ["shard", "place", "lot"]
    skewed = materialize(skewed.withColumn("lot", expr(chunk_expr)))
    chunks = skewed.groupBy(*chunk_keys, "run").count()
    entries = _assign_start_slots(
        unskewed.withColumns(entry_cols).unionByName(chunks, allowMissingColumns=True),
        offsets,
    )
    chunk_offsets = broadcast_if_small(
        materialize(entries.filter("lot >= 0").select(*chunk_keys, "slot"))
    )
    slot = (
        col("slot")
        + row_number().over(Window.partitionBy(*chunk_keys).orderBy("key"))
        - 1
    )
    skewed_with_slots = skewed.join(chunk_offsets, chunk_keys).select(
        "record", "shard", slot
    )
    return (
        entries.filter("lot < 0")
        .select("record", "shard", "slot")
        .union(skewed_with_slots)
    )


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    seed: int = 0,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's contiguous 0-based index within its shard.

    Slots are ordered by a hash of the key and the ``tie_break`` columns (all columns by default), so the order is
    pseudorandom and independent of the table's physical layout. No single task has to hold an entire shard, all
    records of a hot key, or all copies of a heavily duplicated row.

    All rows are preserved. Duplicates get consecutive slots, and existing ``shard`` or ``slot`` columns are replaced.
    Empty input gives an empty result, and very large rows add no overhead beyond their own size.
    ``records`` is scanned twice and must be deterministic.
    """
    records = records.drop("shard", "slot")
    tie_break_cols = (
        quoted_columns(records)
        if tie_break is None
        else [column(name) for name in tie_break]
    )
    sharded = records.select(
        struct(*quoted_columns(records)).alias("record"),
        column(key).alias("key"),
        shard_for_key(column(key), weights, seed).alias("shard"),
        xxhash64(
            *(value.cast("string") for value in (column(key), *tie_break_cols)),
            lit(seed),
        ).alias("place"),
    )
    return _assign_record_slots(
        sharded.withColumn("run", pmod("place", RUNS_PER_SHARD))
    ).select("record.*", "shard", "slot")


def write_shards(
    assigned: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new folder, partitioned as ``shard=<n>/part=<m>``, sorted by slot."""
    part_col = unique_column_name(assigned, "part")
    partitioned = assigned.withColumn(
        part_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", part_col)
    partitioned.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(folder)


def moves(
    records: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    seed: int = 0,
) -> DataFrame:
    """Return the records that are reassigned when the weights change, with ``from_shard`` and ``to_shard``."""
    shard_cols = {
        "from_shard": shard_for_key(column(key), old_weights, seed),
        "to_shard": shard_for_key(column(key), new_weights, seed),
    }
    return records.withColumns(shard_cols).filter("from_shard != to_shard")
