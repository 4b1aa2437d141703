"""Select the best root-to-leaf paths in reply trees, using pointer-doubling self-joins.

In the upward pass, each row represents the path segment ending at a message. Joining a segment to the preceding one
doubles its length until it reaches a root, which scores all paths without enumerating their messages. The downward
pass reuses the same jumps, longest first, to recover the messages on the selected paths. A tree of depth ``d`` takes
``2 log2(d)`` joins. All are keyed by message rather than by tree and carry no text, so large trees do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, struct, try_divide

from warmtrace.functions.numeric import denoise
from warmtrace.operators.ranking import first_rows, top_k
from warmtrace.scratch import materialize, materialize_result

_MESSAGE_KEYS = ["conv_id", "message_id"]
_SUM_COLUMNS = ("length", "total", "n_scored")


def _extend_paths(partial_paths: DataFrame, segments: DataFrame) -> DataFrame:
    """Extend each path that has not reached a root with the segment ending at its ``above`` ancestor."""
    prefixes = segments.select(
        "conv_id",
        col("message_id").alias("above"),
        struct("above", *_SUM_COLUMNS).alias("upper"),
    )
    sum_exprs = (f"{name} + upper.{name} as {name}" for name in _SUM_COLUMNS)
    return partial_paths.join(prefixes, ["conv_id", "above"]).selectExpr(
        *_MESSAGE_KEYS, "upper.above", *sum_exprs
    )


def _build_paths_and_jumps(replies: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return path totals for each message that reaches a root, and jump tables of ancestors 1, 2, 4, ... levels up."""
    deduplicated = first_rows(replies, _MESSAGE_KEYS, ["parent_id", "score"])
    sum_exprs = (
        "1L as length",
        "coalesce(score, 0d) as total",
        "bigint(score is not null) as n_scored",
    )
    segments = materialize(
        deduplicated.selectExpr(*_MESSAGE_KEYS, "parent_id as above", *sum_exprs)
    )
    complete_paths = segments.filter("above is null")
    jump_tables = [segments.filter("above is not null")]
    while True:
        extended = materialize(
            _extend_paths(jump_tables[-1], complete_paths.union(jump_tables[-1]))
        )
        complete_paths = complete_paths.union(extended.filter("above is null"))
        n_extended, n_partial = extended.agg(count("*"), count("above")).first()
        # If no path reached a root in this iteration, the remaining partial paths lead into cycles.
        if n_partial in (0, n_extended):
            return complete_paths, jump_tables
        jump_tables.append(extended.filter("above is not null"))


def _add_ancestors(leaves: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Add each leaf's ancestors. Each appears once, because its distance has a unique binary decomposition."""
    nodes = leaves
    for level, jumps in reversed(list(enumerate(jump_tables))):
        joined = nodes.filter(col("place") >= 1 << level).join(
            jumps.select(*_MESSAGE_KEYS, "above"), _MESSAGE_KEYS
        )
        ancestors = joined.withColumns(
            {"message_id": col("above"), "place": col("place") - (1 << level)}
        )
        nodes = nodes.union(materialize(ancestors.select(*nodes.columns)))
    return nodes


def select_best_paths(replies: DataFrame, max_branches: int = 1) -> DataFrame:
    """Materialize and return the messages on the top ``max_branches`` paths of each conversation.

    ``replies`` must have non-null ``conv_id`` and ``message_id``, a ``parent_id`` that is null for roots, and a
    ``score``. The result has ``conv_id``, ``message_id``, ``branch`` (the path's 1-based rank), the path's ``score``,
    and ``place`` (the message's 0-based position on the path).

    A path's score is the mean of its non-null message scores. Unscored paths rank last; ties are broken by longest
    path, then by lowest leaf id. Messages that are not connected to a root are excluded.
    """

    def build_best_paths() -> DataFrame:
        paths, jump_tables = _build_paths_and_jumps(
            replies.select(*_MESSAGE_KEYS, "parent_id", "score")
        )
        parents = (
            jump_tables[0]
            .select("conv_id", col("above").alias("message_id"))
            .distinct()
        )
        leaves = paths.join(parents, _MESSAGE_KEYS, "anti").withColumn(
            "score", try_divide("total", "n_scored")
        )
        ranked = top_k(
            leaves,
            ["conv_id"],
            [denoise("score").desc(), desc("length"), "message_id"],
            max_branches,
        )
        best_leaves = materialize(
            ranked.selectExpr(
                *_MESSAGE_KEYS, "rank as branch", "score", "length - 1 as place"
            )
        )
        return _add_ancestors(best_leaves, jump_tables)

    return materialize_result(replies.sparkSession, build_best_paths)
