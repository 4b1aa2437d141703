"""Rule-based column resolution for CSV files whose headers drift between versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from re import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, coalesce, col, transform, when

from warmtrace.functions import text


def exact_pattern(name: str) -> str:
    """Build a regex that matches ``name`` exactly."""
    return rf"\A{escape(name)}\z"


def contains_pattern(*words: str, without: Sequence[str] = ()) -> str:
    """Build a regex for names containing all of ``words`` and none of ``without``, ignoring ASCII case."""
    required = "".join(f"(?=.*{escape(word)})" for word in words)
    excluded = "".join(f"(?!.*{escape(word)})" for word in without)
    return rf"(?is)\A{required}{excluded}"


@dataclass(frozen=True)
class ColumnRule:
    """Column name patterns in priority order. If a pattern matches several columns, the leftmost is used."""

    patterns: Sequence[str]
    never: str | None = None

    def locate(self, header: Column, resolved_cols: Sequence[str]) -> Column:
        """Return the 1-based position in ``header``, or null. Positions held in ``resolved_cols`` are skipped."""

        def find_first_match(pattern: str) -> Column:
            def position_if_match(name: Column, index: Column) -> Column:
                is_match = (
                    name.rlike(pattern) & ~name.rlike(self.never)
                    if self.never
                    else name.rlike(pattern)
                )
                for resolved_col in resolved_cols:
                    is_match &= ~col(resolved_col).eqNullSafe(index + 1)
                return when(is_match, index + 1)

            return array_min(transform(header, position_if_match))

        return coalesce(*map(find_first_match, self.patterns))


def with_header(files: DataFrame) -> DataFrame:
    """Filter to successful fetches and add the column names from their first line as ``header``."""
    names = transform(text.split_csv_fields(text.first_line("body")), text.unquote)
    return files.filter(col("body").isNotNull()).withColumn("header", names)


def resolve_columns(files: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Add one column per rule, named by its key, holding the matched position in each file's ``header``.

    Rules apply in order, and a column matched by one rule is excluded from later rules.
    """
    resolved_cols: list[str] = []
    for name, rule in rules.items():
        files = files.withColumn(name, rule.locate(col("header"), resolved_cols))
        resolved_cols.append(name)
    return files
