"""Rank rows and select the first, last or top k in each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
)

from warmtrace.functions.labels import level_number
from warmtrace.operators.columns import non_key_struct


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in ascending order, with all its columns.

    Partial aggregation emits one candidate per group per task, so large groups add no extra shuffle cost.
    """
    first_row = min_by(non_key_struct(df, keys), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group in ascending order, with all its columns. Nulls sort first."""
    last_row = max_by(non_key_struct(df, keys), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``rank``. Intended for small groups, such as a list of features."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep and rank the first ``k`` rows of each group. Spark discards the others before the shuffle."""
    return with_rank(df, by, order_by).filter(col("rank") <= k)


def top_k_signed(
    df: DataFrame, by: Sequence[str], score_col: str, tiebreaker: str, k: int
) -> DataFrame:
    """Keep and rank the top ``k`` rows of each group by score, excluding null scores."""
    return top_k(
        df.filter(col(score_col).isNotNull()), by, [desc(score_col), tiebreaker], k
    )


def top_k_absolute(
    df: DataFrame, by: Sequence[str], score_col: str, tiebreaker: str, k: int
) -> DataFrame:
    """Keep and rank the top ``k`` rows of each group by absolute score, excluding null scores."""
    return top_k(
        df.filter(col(score_col).isNotNull()),
        by,
        [F.abs(score_col).desc(), tiebreaker],
        k,
    )


def average_rank(by: Sequence[str], score_col: str) -> Column:
    """Return the ascending rank of a score within a small group, assigning ties their average rank."""
    window = Window.partitionBy(*by).orderBy(score_col)
    return (rank().over(window) + count("*").over(window)) / 2


def order_by_levels(
    df: DataFrame, name: str, levels: Sequence[str], *then_by: Column | str
) -> DataFrame:
    """Sort by the position of a column's value in ``levels``, with unlisted values last."""
    return df.orderBy(level_number(col(name), levels).asc_nulls_last(), name, *then_by)
