"""Small test corpora and text helpers. All words and texts in these tests are synthetic."""

from __future__ import annotations

import re
from random import Random

from tests.compare import sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string"
LOG_SCHEMA = "conv_id long, turn long, role string, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash finding words fingerprint score kept row count ids cuts doc source first component_id labels n_words "
    "segment found key item place run"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with stop words. Different seeds share no long n-grams."""
    rng, words = Random(seed), []
    for position in range(1, n_words + 1):
        synthetic_word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "tas", "vu", "el", "shi", "or", "pen"], k=3
            )
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else synthetic_word
        )
        words.append(
            word
            + (".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Replace, insert or delete single words."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_old, n_new = rng.choice([(1, 1), (1, 1), (0, 1), (1, 0)])
        words[position : position + n_old] = [f"e{rng.getrandbits(48)}"] * n_new
    return words


def group_sorted_turns(log: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group (turn, role, text) tuples by conversation, sorted by turn (nulls first), then by role and text."""
    conversations = {}
    for conv_id, turn, role, text in log:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {conv_id: sorted_rows(rows) for conv_id, rows in conversations.items()}


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two  WORDS\n"),
    (6, "Ünï cödé İ ß \U0001f600 \x00 \x1c ▁ 漢字 end"),
    (7, generate_prose(7, 80)),
    (7, generate_prose(7, 80)),
    (8, generate_prose(8, 70)),
    (8, generate_prose(80, 70)),
    (None, generate_prose(9, 90)),
    (None, generate_prose(90, 90)),
    (None, None),
    (-(2**63), "a a a a a\na a a a a\n\n \n \n#b* $%& |<>"),
    (2**63 - 1, "x" * 30_000),
    (10, generate_prose(10, 30_000)),
]
