"""Tests for chat formatting. All chat turns are synthetic."""

from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from tests.compare import plan_of, to_sorted_tuples, sorted_rows
from tests.llm.texts import LOG_SCHEMA, group_sorted_turns
from warmtrace.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    format_reply_trees,
    parse_formatted_chats,
)
from warmtrace.session import default_settings

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
CONFLICTING_COLUMNS = (
    "place",
    "branch",
    "length",
    "above",
    "position",
    "id",
    "odd.name",
)


@pytest.fixture(scope="module")
def wide(table):
    return lambda schema, rows: table(schema, rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_turns(formatted_df, *keys, template=DEFAULT_TEMPLATE):
    rows = (
        parse_formatted_chats(formatted_df, template)
        .select(*keys, "turns", "learnt_texts")
        .collect()
    )
    for row in rows:
        assert row.learnt_texts == [
            text for role, text in row.turns if role in template.learnt_roles
        ]
    return sorted_rows((*row[: len(keys)], list(map(tuple, row.turns))) for row in rows)


def random_tree(rng, conv_id, size, lookback):
    """Yield messages that each reply to one of the previous ``lookback`` messages or occasionally start a new root."""
    ids = rng.sample(range(10 * size), size)
    for i, message_id in enumerate(ids):
        parent_id = (
            rng.choice(ids[max(i - lookback, 0) : i])
            if i and rng.random() < 0.99
            else None
        )
        score = rng.choice([None, 0.0, 0.5, 1.0])
        role = rng.choice(["user", "assistant"])
        yield conv_id, message_id, parent_id, score, role, f"m{message_id}"


def brute_force_paths(rows, max_branches):
    for conv_id in {row[0] for row in rows}:
        tree, paths = {row[1]: row for row in rows if row[0] == conv_id}, []
        for leaf in tree.keys() - {row[2] for row in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] is not None:
                path.insert(0, tree[path[0][2]])
            scores = [row[3] for row in path if row[3] is not None]
            paths.append(
                (
                    not scores,
                    -mean(scores or [0]),
                    -len(path),
                    leaf,
                    [row[4:] for row in path],
                )
            )
        for branch, (*_, leaf, turns) in enumerate(
            sorted(paths)[:max_branches], start=1
        ):
            yield conv_id, branch, leaf, turns


def test_top_branches_match_hand_computed_example(wide):
    rows = [
        (1, 10, None, None, "user", "Hi é"),
        (1, 11, 10, 0.2, "assistant", "No."),
        (1, 12, 10, 0.9, "assistant", "Hello</s>"),
        (1, 13, 12, None, "tool", "42"),
        (1, 14, 13, 0.5, "assistant", "Bye"),
        (1, 15, 10, 0.1, "assistant", "Eh?"),
    ]
    top_branch_text = (
        r"[INST]Hi é[/INST]<s>Hello<\/s></s>[TURN]tool[TEXT]42[/TURN]<s>Bye</s>"
    )
    assert to_sorted_tuples(
        format_reply_trees(wide(MESSAGE_SCHEMA, rows), branches=2)
    ) == [
        (1, 1, 0.7, 14, 4, top_branch_text, [(21, 31), (63, 66)]),
        (1, 2, 0.2, 11, 2, "[INST]Hi é[/INST]<s>No.</s>", [(21, 24)]),
    ]


@pytest.mark.usefixtures("large_groups")
def test_reply_trees_match_brute_force_across_sizes_and_depths(wide):
    rng = Random(0)
    shapes = [
        (None, 9, 3),
        (1, 1, 1),
        (2, 600, 3),
        (3, 500, 500),
        *((n, n, 1 + n % 5) for n in range(4, 30)),
    ]
    rows = [row for shape in shapes for row in random_tree(rng, *shape)]
    formatted_df = format_reply_trees(
        wide(MESSAGE_SCHEMA, rows + rows[::7]), branches=3
    )
    assert collect_turns(formatted_df, "conv_id", "branch", "leaf_id") == sorted_rows(
        brute_force_paths(rows, 3)
    )


def test_excludes_messages_unreachable_from_a_root(wide):
    reachable_rows = [
        ("r", None, float("nan"), None, None),
        ("a", "r", None, "user", "z"),
        ("a", "r", None, "user", "b"),
    ]
    invalid_edges = [
        ("s", "s"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("tail", "z"),
        ("orphan", "gone"),
        (None, "a"),
    ]
    rows = [
        *reachable_rows,
        *(
            (message_id, parent_id, 1.0, "user", "lost")
            for message_id, parent_id in invalid_edges
        ),
    ]
    formatted_df = format_reply_trees(
        wide(MESSAGE_SCHEMA.replace("long", "string"), [("c", *row) for row in rows]), 5
    )
    assert collect_turns(formatted_df, "conv_id", "score") == [
        ("c", None, [("", ""), ("user", "b")])
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(wide):
    rng = Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.marks,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "\U0001f600",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            n // 5,
            n,
            rng.choice(["system", "user", "assistant", random_text()]),
            random_text(),
        )
        for n in range(400)
    ]
    formatted_df = format_conversations(wide(LOG_SCHEMA, rows))
    assert collect_turns(formatted_df, "conv_id") == [
        (n, [row[2:] for row in rows[5 * n : 5 * n + 5]]) for n in range(80)
    ]
    n_closing_tags = sum(
        text.count("</s>") for (text,) in to_sorted_tuples(formatted_df, "text")
    )
    assert n_closing_tags == sum(role == "assistant" for _, _, role, _ in rows)


@pytest.mark.usefixtures("large_groups")
def test_every_log_row_becomes_a_turn_in_short_and_long_conversations(wide):
    rng = Random(2)
    roles = ["user", "assistant", "system", None]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(size // 2)]),
            rng.choice(roles),
            rng.choice([None, "", "a", "b."]),
        )
        for conv_id, size in [(None, 500), (1, 700), (2, 1), (3, 12)]
        for _ in range(size)
    ]
    rows.append((4, -(2**63), "assistant", "long " * 200_000))
    expected = [
        (conv_id, [row[1:] for row in turns])
        for conv_id, turns in group_sorted_turns(rows).items()
    ]
    assert collect_turns(
        format_conversations(wide(LOG_SCHEMA, rows)), "conv_id"
    ) == sorted_rows(expected)


def test_plan_shuffles_text_once_without_python_udfs(spark, wide):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            parse_formatted_chats(
                format_conversations(wide(LOG_SCHEMA, [(1, 0, "user", "Hi")]))
            )
        )
    assert plan.count("Exchange") == 2 and "Python" not in plan and "Arrow" not in plan


def test_custom_template(wide):
    template = ChatTemplate(
        {"bot": ("<|bot|>", "<|end|>")},
        ("<|who|>", "<|says|>", "<|over|>"),
        ("bot", "user"),
    )
    formatted_df = format_conversations(
        wide(LOG_SCHEMA, [(1, 0, "user", "<|end|>"), (1, 1, "bot", "[INST]")]), template
    )
    assert to_sorted_tuples(formatted_df, "text") == [
        (r"<|who|>user<|says|><\|end|><|over|><|bot|>[INST]<|end|>",)
    ]
    assert collect_turns(formatted_df, template=template) == [
        ([("user", "<|end|>"), ("bot", "[INST]")],)
    ]
    with pytest.raises(ValueError, match="backslash"):
        ChatTemplate({"user": ("\\begin", "(end)")})


def test_empty_input(wide):
    assert format_conversations(wide(LOG_SCHEMA, [])).collect() == []
    assert format_reply_trees(wide(MESSAGE_SCHEMA, []).drop("score")).collect() == []
