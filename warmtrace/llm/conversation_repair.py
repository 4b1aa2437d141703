"""Minimum-cost conversation repair with an audit trail of the edits.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are identified
by their first letter. Each row is kept (K), assigned another role (R) or deleted (D), and empty turns may be inserted
(I). Ties between equal-cost repairs go to the lexicographically smallest edit sequence; see ``audit``.

A row's ``fault`` is the first that applies: ``blank`` if it has only whitespace, ``duplicate`` if an earlier row has
the same role and text, and ``truncated`` if it does not end in ``.``, ``!`` or ``?``. The first two must be deleted.

Short conversations are shuffled once, and only one character per row is sent to Python. Long ones are split into
segments. Each segment is reduced to its minimum-cost transitions between all pairs of states, and these are composed
recursively in groups. The best top-level path then determines each segment's entry and exit states. Both strategies
produce the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from warmtrace.llm.audit import Transition, find_min_cost_paths, compose_transitions
from warmtrace.llm.conversations import (
    CONVERSATION_ROWS,
    with_turn_position,
    select_turns,
)
from warmtrace.operators.columns import alias_columns, evaluate_once
from warmtrace.operators.segments import SeriesSpec, with_bounded_windows
from warmtrace.operators.skew import apply_by_group_size, join_lookup
from warmtrace.operators.windows import row_index
from warmtrace.scratch import materialize
from warmtrace.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

SEGMENT_ROWS = 512
FAULTS = ("blank", "duplicate", "truncated")

# State machine: the state is the role of the latest turn, and transitions are keyed by the next role's initial.
_START, _SYSTEM, _USER, _ASSISTANT, _END = _STATES = range(5)
_NEXT_STATE = {
    _START: {"s": _SYSTEM, "u": _USER},
    _SYSTEM: {"u": _USER},
    _USER: {"a": _ASSISTANT},
    _ASSISTANT: {"u": _USER},
}
_TURNS_TO_FINISH = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
_LEGAL_PAIRS = ("su", "ua", "au")

# A row is encoded as its role's initial (x for unknown roles), uppercased if it is truncated. These two sentinels mark
# a row that must be deleted and the end of the conversation.
_DOOMED, _CLOSE = "-", "$"

_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: long, symbols: array<int>>>"
)
_EDITS_SCHEMA = "array<struct<edit: string, row: int, new_role: string, cost: long>>"
_SEGMENT_KEY = ["conv_id", "segment"]
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type. Keeping a row is free, and ``truncated`` is added for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def of(self, edit: str, code: str) -> int:
        """Return the cost of an edit at a row with the given code."""
        penalty = self.truncated * code.isupper()
        return {
            "K": penalty,
            "R": self.rerole + penalty,
            "D": self.delete,
            "I": self.insert,
        }[edit]


DEFAULT_COSTS = EditCosts()


def _next_state(state: int | None, edit: str, code: str) -> int | None:
    """Return the state after an edit, or None if the edit is not allowed."""
    if edit == "D":
        return state
    if edit == "K":
        return _NEXT_STATE[state].get(code.lower())
    return _ASSISTANT if state == _USER else _USER


def _build_transitions(costs: EditCosts) -> dict[str, list[Transition]]:
    """Build the transitions for each code. An insertion belongs to the next retained row or to the end marker.

    Two insertions before a row reach no state that is unreachable without them, and an insertion before a deletion
    sorts earlier when placed after it, so neither case is generated.
    """
    transitions = {
        _CLOSE: [
            (state, _END, n * costs.insert, b"I" * n)
            for state, n in _TURNS_TO_FINISH.items()
        ]
    }
    for code, source in product(f"suaxSUAX{_DOOMED}", _NEXT_STATE):
        for edits in ["D"] if code == _DOOMED else ["K", "R", "D", "IK", "IR"]:
            target = source
            for edit in edits:
                target = _next_state(target, edit, code)
            if target is not None:
                cost = sum(costs.of(edit, code) for edit in edits)
                transitions.setdefault(code, []).append(
                    (source, target, cost, edits.encode())
                )
    return transitions


def _find_best_edits(
    codes: str,
    entry: int,
    exit: int,
    costs: EditCosts,
    moves: Mapping[str, list[Transition]],
) -> list[tuple]:
    """Return the minimum-cost edits for the encoded rows from ``entry`` to ``exit``, matching ``_EDITS_SCHEMA``."""
    _, path = find_min_cost_paths(map(moves.get, codes), entry)[exit]
    edits, row_idx, state = [], 0, entry
    for edit in map(chr, path.symbols()):
        state = _next_state(state, edit, codes[row_idx])
        new_role = (
            {_USER: "user", _ASSISTANT: "assistant"}[state] if edit in "RI" else None
        )
        edits.append(
            (
                edit,
                None if edit == "I" else row_idx,
                new_role,
                costs.of(edit, codes[row_idx]),
            )
        )
        row_idx += edit != "I"
    return edits


def _map_distinct_values(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply a function to the columns, evaluating it once per distinct input in each Arrow batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(*arrays: pa.Array) -> pa.Array:
        rows = list(zip(*(values.to_pylist() for values in arrays), strict=True))
        keys = pa.array(map(repr, rows), pa.large_string()).dictionary_encode().indices
        distinct_rows = dict(zip(keys.to_pylist(), rows, strict=True))
        return pa.array(
            [func(*row) for row in distinct_rows.values()], arrow_type
        ).take(keys)

    return arrow_udf(map_batch, spark_type)(*columns)


def _diagnose_turns(turns: DataFrame, fits_in_task: bool) -> DataFrame:
    """Add ``position``, ``fault``, ``gaps`` (missing preceding turns), ``illegal`` (bad role order) and ``is_last``."""
    df = with_turn_position(turns, fits_in_task)
    message_key = ["conv_id", "role", "text"]
    if not fits_in_task:
        df = materialize(df)
        first_seen = df.groupBy(*message_key).agg(
            F.min("position").alias("position"), lit(True).alias("is_new")
        )

    def build_window_columns(window: Window) -> dict[str, Column]:
        turn = col("turn").cast("decimal(20)")
        initial = substring("role", 1, 1)
        return {
            "gaps": greatest(turn - lag(turn).over(window) - 1, lit(0)),
            "illegal": concat(lag(initial).over(window), initial)
            .isin(*_LEGAL_PAIRS)
            .eqNullSafe(False),
            "is_last": lead("position").over(window).isNull(),
        }

    df = with_bounded_windows(
        df,
        SeriesSpec(["conv_id"], ["position"], short=fits_in_task),
        build_window_columns,
        back=1,
        ahead=1,
    )
    if fits_in_task:
        df = df.withColumn(
            "is_new",
            row_number().over(Window.partitionBy(*message_key).orderBy("position"))
            == 1,
        )
    else:
        df = join_lookup(
            df,
            first_seen.select("conv_id", "position", "is_new"),
            ["conv_id", "position"],
        )
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(~col("is_new").eqNullSafe(True), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return df.withColumn("fault", fault)


def _encode_turn() -> Column:
    initial = substring("role", 1, 1)
    fault = col("fault")
    role_code = when(initial.isin(*"sua"), initial).otherwise("x")
    code = when(fault.isNull(), role_code).when(
        fault == "truncated", translate(role_code, "suax", "SUAX")
    )
    return concat(code.otherwise(_DOOMED), when(col("is_last"), _CLOSE).otherwise(""))


def _with_terminal_states(segments: DataFrame) -> DataFrame:
    return segments.withColumns({"entry": lit(_START), "exit": lit(_END)})


def _parse_steps(listed: Sequence[Sequence[dict]]) -> list[list[Transition]]:
    return [[tuple(transition.values()) for transition in step] for step in listed]


def _find_boundary_states(
    listed: Sequence[Sequence[dict]], entry: int, exit: int
) -> list[tuple[int, int]]:
    """Return the states before and after each composed step on the minimum-cost path from ``entry`` to ``exit``."""
    exits = [
        symbol % len(_STATES)
        for symbol in find_min_cost_paths(_parse_steps(listed), entry)[exit][
            1
        ].symbols()
    ]
    return list(zip([entry, *exits], exits, strict=False))


def _assign_boundary_states(segments: DataFrame, group_size: int) -> DataFrame:
    """Compute each segment's ``entry`` and ``exit`` state from the composed transitions in ``moves``."""
    segments = materialize(segments)
    if segments.where("segment > 0").isEmpty():
        return _with_terminal_states(segments.select(*_SEGMENT_KEY))
    members = segments.selectExpr(
        "conv_id", f"segment div {group_size} as segment", "(segment, moves) as member"
    )
    groups = materialize(
        members.groupBy(*_SEGMENT_KEY).agg(
            sort_array(collect_list("member")).moves.alias("steps")
        )
    )
    transitions = _map_distinct_values(
        lambda listed: compose_transitions(_parse_steps(listed), len(_STATES)),
        _TRANSITIONS_SCHEMA,
        "steps",
    )
    group_states = _assign_boundary_states(
        groups.select(*_SEGMENT_KEY, transitions.alias("moves")), group_size
    )
    path = posexplode(
        _map_distinct_values(
            _find_boundary_states,
            "array<struct<entry: int, exit: int>>",
            "steps",
            "entry",
            "exit",
        )
    )
    member_states = join_lookup(groups, group_states, _SEGMENT_KEY).select(
        *_SEGMENT_KEY, path.alias("member", "states")
    )
    return materialize(
        member_states.selectExpr(
            "conv_id", f"segment * {group_size} + member as segment", "states.*"
        )
    )


def _plan_segment_repairs(
    turns: DataFrame, fits_in_task: bool, costs: EditCosts, segment_rows: int
) -> DataFrame:
    """Return the ordered ``edits`` per ``conv_id`` and ``segment``. A conversation that fits in a task is one segment."""
    if segment_rows < 2:
        raise ValueError("a segment needs two rows or more")
    transitions = _build_transitions(costs)
    segment = expr("0L" if fits_in_task else f"position div {segment_rows}")
    df = _diagnose_turns(turns, fits_in_task).withColumns(
        {"segment": segment, "code": _encode_turn()}
    )
    if not fits_in_task:
        # The search is CPU-heavy relative to the data size, so Spark must not coalesce these partitions.
        df = df.repartition(get_shuffle_partitions(df.sparkSession), *_SEGMENT_KEY)
    row_struct = struct(
        "position", "turn", "role", "text", "fault", "gaps", "illegal", "code"
    )
    segments = df.groupBy(*_SEGMENT_KEY).agg(
        sort_array(collect_list(row_struct)).alias("rows")
    )
    segments = segments.withColumn("codes", array_join("rows.code", ""))
    if fits_in_task:
        segments = _with_terminal_states(segments)
    else:
        composed = _map_distinct_values(
            lambda codes: compose_transitions(
                [transitions[code] for code in codes], len(_STATES)
            ),
            _TRANSITIONS_SCHEMA,
            "codes",
        )
        segments = materialize(segments.withColumn("moves", composed))
        segments = join_lookup(
            segments,
            _assign_boundary_states(
                segments.select(*_SEGMENT_KEY, "moves"), segment_rows
            ),
            _SEGMENT_KEY,
        )

    def enrich_edit(edit: Column) -> Column:
        source_row = get("rows", edit.row)
        new_role = when(edit.edit == "K", source_row.role).otherwise(edit.new_role)
        return struct(
            *alias_columns(
                {
                    "edit": edit.edit,
                    "cost": edit.cost,
                    "new_role": new_role,
                    "row": source_row,
                }
            )
        )

    best_edits = _map_distinct_values(
        partial(_find_best_edits, costs=costs, moves=transitions),
        _EDITS_SCHEMA,
        "codes",
        "entry",
        "exit",
    )
    segments = segments.withColumn("planned", evaluate_once(best_edits))
    return segments.select(
        *_SEGMENT_KEY, evaluate_once(transform("planned", enrich_edit)).alias("edits")
    )


def plan_repairs(
    log_df: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return one row per edit in the minimum-cost repair of each conversation in a log (see ``conversations``).

    Each row has ``conv_id``, the sort key ``step``, the ``edit`` letter, its ``cost`` and, except for deletions,
    ``new_role``. Except for insertions, it also has the source row's ``position``, ``turn``, ``role``, ``text`` and
    ``fault``.

    Null text counts as blank, and a null role must be changed. Extra copies of a row count as duplicates. Empty input
    gives empty output. Texts of any length stay in the JVM, which holds one segment or short conversation at a time.
    """

    def list_edits(turns: DataFrame, fits_in_task: bool) -> DataFrame:
        segments = _plan_segment_repairs(turns, fits_in_task, costs, segment_rows)
        # A segment has at most one insertion before each row, and two after the last.
        step_expr = f"segment * {2 * segment_rows + 2} + pos as step"
        row_fields = (
            f"col.row.{name}" for name in ("position", "turn", "role", "text", "fault")
        )
        edits = segments.select(*_SEGMENT_KEY, posexplode("edits"))
        return edits.selectExpr(
            "conv_id", step_expr, "col.edit", "col.cost", "col.new_role", *row_fields
        )

    return apply_by_group_size(
        select_turns(log_df), ["conv_id"], list_edits, CONVERSATION_ROWS
    )


def repair_conversations(
    log_df: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Apply the edits from ``plan_repairs`` and renumber turns from 0. A conversation may be dropped entirely."""
    retained = plan_repairs(log_df, costs, segment_rows).where("edit != 'D'")
    turns = materialize(
        retained.selectExpr(
            "conv_id", "step", "new_role as role", "coalesce(text, '') as text"
        )
    )
    return row_index(turns, SeriesSpec(["conv_id"], ["step"]), "turn").select(
        "conv_id", "turn", "role", "text"
    )


def _aggregate_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate pre-sorted segments by conversation, streaming their text into the digest without accumulating it."""
    segments = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        totals, audit, digest, separator = (
            dict.fromkeys(_COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in conv_segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            audit.append(segment["audit"])
            if segment["repaired"]:
                digest.update(separator + segment["repaired"].encode())
                separator = b"\n"
        report = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report], schema)


def repair_report(
    log_df: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = DEFAULT_COSTS,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return one row per conversation summarizing its faults and the repair chosen by ``plan_repairs``.

    ``gaps`` counts the missing turn numbers between the minimum and maximum turn, and is null if the count overflows a
    long. Each fault has a count column, and ``illegal`` counts adjacent rows with an invalid role transition.
    ``cost`` and the edit letters in ``audit`` describe the repair, and ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. A ``conv_id`` in ``expected`` that is missing from the log is reported as an empty conversation.
    """

    def sum_array(array_expr: str, dtype: str = "long") -> Column:
        return expr(
            f"aggregate({array_expr}, cast(0 as {dtype}), (sum, each) -> cast(sum + nvl(each, 0) as {dtype}))"
        )

    def build_report(turns: DataFrame, fits_in_task: bool) -> DataFrame:
        lines_expr = "transform(edits, each -> concat(each.new_role, ':', coalesce(each.row.text, '')))"
        summary = {
            "gaps": sum_array("edits.row.gaps", "decimal(38)"),
            **{
                fault: sum_array(
                    f"transform(edits.row.fault, each -> int(each = '{fault}'))"
                )
                for fault in FAULTS
            },
            "illegal": sum_array("cast(edits.row.illegal as array<int>)"),
            "cost": sum_array("edits.cost"),
            "audit": array_join("edits.edit", ""),
            "repaired": array_join(expr(lines_expr), "\n"),
        }
        segments = _plan_segment_repairs(
            turns, fits_in_task, costs, segment_rows
        ).select(*_SEGMENT_KEY, *alias_columns(summary))
        report_df = segments.withColumn("repaired_sha256", sha2("repaired", 256)).drop(
            "segment", "repaired"
        )
        if fits_in_task:
            return report_df
        sorted_df = segments.repartition("conv_id").sortWithinPartitions(*_SEGMENT_KEY)
        return sorted_df.mapInArrow(
            partial(_aggregate_segments, schema=to_arrow_schema(report_df.schema)),
            report_df.schema,
        )

    reports = apply_by_group_size(
        select_turns(log_df), ["conv_id"], build_report, CONVERSATION_ROWS
    )
    reports = reports.withColumn("gaps", col("gaps").try_cast("long"))
    if expected is None:
        return reports
    defaults = {
        **dict.fromkeys(_COUNT_COLUMNS, lit(0)),
        "audit": lit(""),
        "repaired_sha256": sha2(lit(""), 256),
    }
    missing_ids = (
        expected.select("conv_id")
        .distinct()
        .subtract(log_df.select("conv_id").distinct())
    )
    return reports.unionByName(missing_ids.withColumns(defaults))
