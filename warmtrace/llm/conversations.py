"""Shared helpers for conversation operators: input columns and row ordering.

A log has ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns may have any name. A null role or text
is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are ordered by turn, nulls first. Ties
are broken by role, then by the first 64 characters of the text, then by a hash of the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    substring,
    xxhash64,
)

from warmtrace.operators.segments import (
    WindowAggregate,
    SeriesSpec,
    with_window_aggregates,
)
from warmtrace.scratch import materialize

# A conversation with more rows than this is split across multiple tasks.
CONVERSATION_ROWS = 2000

_SORT_PREFIX_CHARS = 64


def message_columns() -> list[Column]:
    """Return ``role`` and ``text`` as string columns, with nulls replaced by empty strings."""
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]


def select_turns(log_df: DataFrame) -> DataFrame:
    """Select ``conv_id`` and the normalized ``turn``, ``role`` and ``text`` columns."""
    return log_df.select("conv_id", col("turn").cast("long"), *message_columns())


def with_turn_position(turns: DataFrame, fits_in_task: bool) -> DataFrame:
    """Add each row's zero-based ``position`` in its conversation. Identical rows get consecutive positions."""
    sort_keys = {
        "_has_turn": col("turn").isNotNull(),
        "_turn": coalesce("turn", lit(0)),
        "_role": col("role"),
        "_opening": substring("text", 1, _SORT_PREFIX_CHARS),
        "_hash": xxhash64("text"),
    }
    series = SeriesSpec(["conv_id"], list(sort_keys))
    if fits_in_task:
        position = row_number().over(series.window()).cast("long") - 1
        return turns.withColumns(sort_keys).select(
            *turns.columns, position.alias("position")
        )
    distinct_turns = materialize(
        turns.groupBy(*turns.columns)
        .agg(count("*").alias("_copies"))
        .withColumns(sort_keys)
    )
    running_counts = with_window_aggregates(
        distinct_turns, series, {"_through": WindowAggregate("sum", col("_copies"))}
    )
    return running_counts.selectExpr(
        *turns.columns,
        "explode(sequence(_through - _copies, _through - 1)) as position",
    )
