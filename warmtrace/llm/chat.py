"""Formatting reply trees and plain logs as training texts with a loss mask, with SQL functions alone.

``reply_trees`` chooses the paths from ids and scores. The texts are then shuffled once, to the task that writes their
conversation. Only those of a large tree first meet their paths elsewhere, so that no task gets more than a path of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lag,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from warmtrace.functions.numeric import nan_to_null
from warmtrace.llm.conversations import (
    CONVERSATION_ROWS,
    message_columns,
    with_turn_position,
    select_turns,
)
from warmtrace.llm.marks import validate_delimiters
from warmtrace.llm.reply_trees import select_best_paths
from warmtrace.operators.columns import ensure_columns, evaluate_once
from warmtrace.operators.skew import apply_by_group_size, find_large_groups

_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The marks before and after the text of each role, and the roles whose texts a model is to learn.

    Any other role is spelt out: its name and its text stand between the three ``other_marks``. Inside a name or a
    text, a backslash is put after every backslash and after the first character of every mark. So no text can end its
    turn or pose as another, and each can be restored.
    """

    role_marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_ROLE_DELIMITERS.copy
    )
    other_marks: tuple[str, str, str] = ("[TURN]", "[TEXT]", "[/TURN]")
    learnt_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        validate_delimiters(self.marks)
        if any(len(mark) < 2 or "\\" in mark for mark in self.marks):
            raise ValueError("a mark needs two characters or more, and no backslash")

    @property
    def marks(self) -> list[str]:
        return [
            *(mark for pair in self.role_marks.values() for mark in pair),
            *self.other_marks,
        ]

    def escape(self, text: Column) -> Column:
        beginnings = (
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in self.marks
        )
        needed = greatest(*(text.contains(mark) for mark in ["\\", *self.marks]))
        return when(
            needed, regexp_replace(text, "|".join([r"\\", *beginnings]), r"$0\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        return when(
            text.contains("\\"), regexp_replace(text, r"(?s)\\(.)", "$1")
        ).otherwise(text)

    def frame(self, role: Column) -> tuple[Column, Column]:
        """What stands before and after the text of a turn."""
        before_name, before_text, closing = map(lit, self.other_marks)
        opening = concat(before_name, self.escape(role), before_text)
        for name, (before, after) in self.role_marks.items():
            opening = when(role == name, before).otherwise(opening)
            closing = when(role == name, after).otherwise(closing)
        return opening, closing

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation, read off its marks alone."""
        before_name, before_text, closing = self.other_marks

        def read(turn: Column) -> Column:
            def message(role: Column, mark: str) -> Column:
                return struct(
                    role.alias("role"),
                    self.unescape(substring_index(turn, mark, -1)).alias("text"),
                )

            name = substring_index(
                substring_index(turn, before_text, 1), before_name, -1
            )
            found = message(self.unescape(name), before_text)
            for role, (before, _) in self.role_marks.items():
                found = when(
                    turn.startswith(before), message(lit(role), before)
                ).otherwise(found)
            return found

        for _, after in self.role_marks.values():
            formatted = replace(formatted, lit(after), lit(closing))
        return transform(array_remove(split(formatted, re.escape(closing)), ""), read)


DEFAULT_TEMPLATE = ChatTemplate()


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Join up the messages of each path. Of those that claim the same place, the least by role and text counts."""
    along = Window.partitionBy("conv_id", "branch").orderBy("place", "role", "text")
    distinct = turns.withColumn("before", lag("place").over(along)).filter(
        "not before <=> place"
    )
    opening, closing = template.frame(col("role"))
    framed = distinct.withColumns(
        {"opening": opening, "text": template.escape(col("text")), "closing": closing}
    )
    n_bytes = octet_length("opening") + octet_length("text") + octet_length("closing")
    so_far = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = framed.withColumn(
        "end_byte", (F.sum(n_bytes).over(so_far) - octet_length("closing")).cast("int")
    )

    span = struct(
        (col("end_byte") - octet_length("text")).alias("start_byte"), "end_byte"
    )
    written = struct("place", concat("opening", "text", "closing").alias("turn"))
    return placed.groupBy("conv_id", "branch").agg(
        F.max("score").alias("score"),
        max_by("message_id", "place").alias("leaf_id"),
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(written)).turn, "").alias("text"),
        sort_array(
            collect_list(when(col("role").isin(*template.learnt_roles), span))
        ).alias("loss_spans"),
    )


def _format_paths(
    rows: DataFrame,
    steps: DataFrame,
    template: ChatTemplate,
    identify: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Write the ``steps`` of ``best_paths``. ``identify`` gives the rows of small or large trees their ids."""

    def write(part: DataFrame, own_steps: DataFrame, fits_in_task: bool) -> DataFrame:
        messages = identify(part, fits_in_task).select(
            "conv_id", col("message_id").alias("id"), "role", "text"
        )
        # A range is no join key, so the texts of small trees stay in the partition of their tree.
        same = (
            "id >= message_id and id <= message_id"
            if fits_in_task
            else "id = message_id"
        )
        return _render_turns(messages.join(own_steps, "conv_id").filter(same), template)

    if large := find_large_groups(rows, ["conv_id"], CONVERSATION_ROWS):
        (small, rest), (small_steps, other_steps) = large.split(rows), large.split(
            steps
        )
        written = write(small.repartition("conv_id"), small_steps, True).union(
            write(rest, other_steps, False)
        )
    else:
        written = write(rows.repartition("conv_id"), steps, True)
    return written.withColumn("conv_id", col("conv_id.conv_id"))


def _with_null_safe_keys(rows: DataFrame) -> DataFrame:
    """Inside a struct, a null id equals a null id."""
    return rows.withColumn("conv_id", struct("conv_id"))


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of each conversation, as ``best_paths`` ranks them.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and perhaps a ``score``; other
    columns may have any name. Each path gives ``conv_id``, ``branch``, ``score``, ``leaf_id``, ``n_turns``, its
    ``text`` and the ``loss_spans``: the ``start_byte`` and ``end_byte`` in it of every learnt text.

    A null role or text is empty, a NaN score is none, and a null ``conv_id`` is a conversation like any other. A
    message without an id, or whose parents lead to no root, is on no path. Rows that share an id count as one message,
    with the least of their parents and of their texts. An empty table gives an empty one. A tree may have any size,
    but each chosen path becomes one value, which must fit in a task a few times over.
    """
    score = nan_to_null(col("score").cast("double")).alias("score")
    known = ensure_columns(messages, {"score": lit(None)}).filter(
        col("message_id").isNotNull()
    )
    rows = _with_null_safe_keys(
        known.select("conv_id", "message_id", "parent_id", score, *message_columns())
    )
    return _format_paths(
        rows, select_best_paths(rows, branches), template, lambda part, _: part
    )


def _to_reply_chain(turns: DataFrame, fits_in_task: bool) -> DataFrame:
    """Make each row a reply to the one before it."""
    links = (
        "position as message_id",
        "nullif(position - 1, -1) as parent_id",
        "double(null) as score",
    )
    return with_turn_position(turns, fits_in_task).selectExpr(
        "conv_id", *links, "role", "text"
    )


def format_conversations(
    log: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format a log (see ``conversations``) as ``format_reply_trees`` does a tree without forks.

    Every row becomes a turn, also a repeated one and one without a turn number.
    """
    turns = _with_null_safe_keys(select_turns(log))
    # The links of a chain do not depend on what its rows say, so no text is read for them.
    silent = turns.withColumns({"role": lit(""), "text": lit("")})
    steps = select_best_paths(
        apply_by_group_size(silent, ["conv_id"], _to_reply_chain, CONVERSATION_ROWS)
    )
    return _format_paths(turns, steps, template, _to_reply_chain)


def parse_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the ``turns`` that each formatted ``text`` spells, and the ``learnt_texts`` under its mask, unescaped."""

    def learnt(span: Column) -> Column:
        return substring(
            "_bytes", span.start_byte + 1, span.end_byte - span.start_byte
        ).cast("string")

    rows = formatted.withColumn("_bytes", evaluate_once(col("text").cast("binary")))
    texts = transform(
        transform("loss_spans", learnt), lambda text: template.unescape(text)
    )
    rows = rows.withColumn("learnt_texts", evaluate_once(texts)).drop("_bytes")
    return rows.withColumn("turns", evaluate_once(template.read_turns(col("text"))))
