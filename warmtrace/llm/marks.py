"""Validation of delimiters that are inserted between texts and must be parsed back unambiguously."""

from __future__ import annotations

from collections.abc import Sequence


def validate_delimiters(delimiters: Sequence[str]) -> None:
    """Raise ``ValueError`` if a delimiter contains another, or starts with a proper suffix of itself or another."""
    suffixes = {
        delimiter[i:] for delimiter in delimiters for i in range(1, len(delimiter))
    }
    has_nested = any(
        sum(delimiter in other for other in delimiters) > 1 for delimiter in delimiters
    )
    if has_nested or any(
        delimiter.startswith(suffix) for delimiter in delimiters for suffix in suffixes
    ):
        raise ValueError(
            f"the marks {list(delimiters)} must differ, and none may overlap another or itself"
        )
