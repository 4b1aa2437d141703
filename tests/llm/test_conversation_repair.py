"""Tests for conversation repair. All chat turns, including the malformed ones, are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import plan_of, to_sorted_tuples, sorted_rows
from tests.llm.texts import LOG_SCHEMA, group_sorted_turns
from warmtrace.llm.audit import MODULUS, SymbolPath
from warmtrace.llm.conversation_repair import (
    FAULTS,
    DEFAULT_COSTS,
    EditCosts,
    plan_repairs,
    repair_conversations,
    repair_report,
)

VALID_ROLE_PATTERN = "(s?(ua)+)?"


@pytest.fixture(scope="module")
def log(table):
    conflicting_columns = [
        "position",
        "fault",
        "segment",
        "rows",
        "cost",
        "edit",
        "gaps",
        "odd.name",
    ]
    return lambda rows: table(LOG_SCHEMA, rows).withColumns(
        {name: lit(name) for name in conflicting_columns}
    )


def detect_faults(messages):
    def detect_fault(i, role, text):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = [
            not last_char,
            (role, text) in messages[:i],
            last_char not in ".!?",
        ]
        return next(
            (name for name, applies in zip(FAULTS, fault_flags) if applies), None
        )

    return [detect_fault(i, *message) for i, message in enumerate(messages)]


def enumerate_edit_options(message, fault, costs):
    """Return ``(cost, edit codes, output turns)`` for each possible edit of a row, preceded by up to two insertions."""
    insertions = [
        (n * costs.insert, "I" * n, tuple((role, "") for role in roles))
        for n in range(3)
        for roles in product(["user", "assistant"], repeat=n)
    ]
    if message is None:
        return insertions
    penalty, edits = costs.truncated * (fault == "truncated"), [(costs.delete, "D", ())]
    if fault in (None, "truncated"):
        edits += [(penalty, "K", (message,))]
        edits += [
            (penalty + costs.rerole, "R", ((role, message[1]),))
            for role in ("user", "assistant")
        ]
    return [
        tuple(a + b for a, b in zip(insertion, edit))
        for insertion in insertions
        for edit in edits
    ]


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def count_illegal_transitions(turns):
    return sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials(turns))
    )


def brute_force_repair(messages, costs=DEFAULT_COSTS):
    """Search all edit scripts for the cheapest repair. For long conversations, prune to the best per final role."""
    scripts = [(0, "", ())]
    for message, fault in [*zip(messages, detect_faults(messages)), (None, None)]:
        candidates = product(scripts, enumerate_edit_options(message, fault, costs))
        scripts = [
            (cost + edit_cost, audit + edit_codes, turns + new_turns)
            for (cost, audit, turns), (edit_cost, edit_codes, new_turns) in candidates
            if not count_illegal_transitions(turns[-1:] + new_turns)
            and role_initials((turns or new_turns)[:1]) in "su"
        ]
        if len(messages) > 3:
            scripts = list(
                {
                    role_initials(script[2][-1:]): script
                    for script in sorted(scripts, reverse=True)
                }.values()
            )
    return min(
        script
        for script in scripts
        if re.fullmatch(VALID_ROLE_PATTERN, role_initials(script[2]))
    )


def brute_force_report(rows, costs=DEFAULT_COSTS):
    messages = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = brute_force_repair(messages, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(detect_faults(messages).count, FAULTS),
        count_illegal_transitions(messages),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )


def random_log(seed, sizes):
    rng = Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    for conv_id, size in sizes.items():
        for i in range(size):
            texts = [
                f"t{i}.",
                f"t{i}!\n",
                f"t{i}? ",
                f"é{i}.",
                f"t{i}",
                "Again.",
                " \v",
                None,
            ]
            turn = None if rng.random() < 0.05 else rng.randrange(-3, 2 * size)
            yield from [(conv_id, turn, rng.choice(roles), rng.choice(texts))] * (
                1 + (rng.random() < 0.05)
            )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), max_size=40),
    st.sampled_from([1, 2, 5, MODULUS]),
)
def test_symbol_paths_compare_lexicographically_despite_hash_collisions(
    extensions, modulus
):
    paths = [(SymbolPath(modulus), [])]
    for lookback, symbol in extensions:
        path, symbols = paths[max(len(paths) - 1 - lookback, 0)]
        paths.append((path.then(symbol), [*symbols, symbol]))
    for (left_path, left), (right_path, right) in product(paths, paths):
        assert left_path.symbols() == left
        assert (left_path.common_length(right_path), left_path < right_path) == (
            len(commonprefix([left, right])),
            left < right,
        )


def test_repair_matches_hand_computed_example(log):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Hello."),
    ]
    log_df = log(
        [(1, *turn) for turn in [*turns, (5, "user", "Why?"), (6, "assistant", " ")]]
    )
    assert to_sorted_tuples(repair_report(log_df).drop("repaired_sha256")) == [
        (1, 2, 1, 1, 0, 3, 7, "KDDKRD")
    ]
    assert to_sorted_tuples(
        plan_repairs(log_df, EditCosts(insert=1)),
        "step",
        "edit",
        "cost",
        "new_role",
        "turn",
        "fault",
    ) == [
        (0, "K", 0, "system", 0, None),
        (1, "K", 0, "user", 1, None),
        (2, "D", 2, None, 1, "duplicate"),
        (3, "I", 1, "assistant", None, None),
        (4, "K", 0, "user", 2, None),
        (5, "R", 1, "assistant", 5, None),
        (6, "D", 2, None, 6, "blank"),
    ]
    assert plan_of(repair_report(log_df)).count("Exchange") == 1


@pytest.mark.parametrize(
    "costs", [DEFAULT_COSTS, EditCosts(rerole=2, delete=4, insert=1, truncated=1)]
)
def test_repair_report_matches_brute_force(log, costs):
    rows = list(random_log(0, {None: 5, **{n: 1 + n % 9 for n in range(400)}}))
    expected = [
        (conv_id, *brute_force_report(turns, costs))
        for conv_id, turns in group_sorted_turns(rows).items()
    ]
    report_df = repair_report(log(rows), log([*rows, (-1, 0, "user", "Lost.")]), costs)
    assert to_sorted_tuples(report_df) == sorted_rows(
        [*expected, (-1, *brute_force_report([]))]
    )


@pytest.mark.usefixtures("large_groups")
def test_segmented_repair_of_long_conversations_matches_brute_force(log):
    rows = [
        *random_log(1, {None: 300, 1: 500, 2: 7}),
        *((3, n, "user", f"{n}.") for n in range(301)),
    ]
    rows += [(4, 0, "user", "Echo.")] * 400
    conversations = group_sorted_turns(rows)
    expected = [
        (conv_id, *brute_force_report(turns))
        for conv_id, turns in conversations.items()
    ]
    assert to_sorted_tuples(repair_report(log(rows), segment_rows=9)) == sorted_rows(
        expected
    )
    assert to_sorted_tuples(
        repair_conversations(log(rows), segment_rows=64)
    ) == sorted_rows(
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(
            brute_force_repair([row[1:] for row in turns])[2]
        )
    )


def test_extreme_turn_numbers_and_very_long_text(log):
    rows = [
        (1, -(2**63), "user", "long " * 4_000_000 + "."),
        (1, 2**63 - 1, "assistant", "Yes." + " " * 1_000_000),
    ]
    assert to_sorted_tuples(repair_report(log(rows))) == [
        (1, None, *brute_force_report(group_sorted_turns(rows)[1])[1:])
    ]


def test_empty_input(log):
    assert (
        repair_report(log([]), log([])).collect()
        == repair_conversations(log([])).collect()
        == []
    )


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
