"""Parser for monthly gas records: text lines of ``year month <ignored> value ...``, with ``#`` comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from warmtrace.climate import GAS_COLUMNS, STUDY
from warmtrace.functions.numeric import parse_decimal, parse_integer
from warmtrace.operators.alignment import align_series
from warmtrace.operators.columns import alias_columns, evaluate_once
from warmtrace.sources.landed import select_latest_files, tokenize_lines


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse all non-blank, non-comment lines. ``reason`` holds the rejection reason, or null for a valid line."""
    year_token, month_token, value_token = (get("tokens", index) for index in (0, 1, 3))
    fields = {
        "year": parse_integer(year_token),
        "month": parse_integer(month_token),
        "value": parse_decimal(value_token),
    }
    reason = (
        when(value_token.isNull(), "too_short")
        .when(col("year").isNull(), "bad_year")
        .when(~coalesce("month", lit(0)).between(1, 12), "bad_month")
        .when(col("value").isNull() & ~value_token.rlike(r"(?i)\Anan\z"), "bad_value")
    )
    lines_df = (
        tokenize_lines(files)
        .filter(~year_token.startswith("#"))
        .withColumn("_fields", evaluate_once(struct(*alias_columns(fields))))
    )
    return (
        lines_df.select("*", "_fields.*").drop("_fields").withColumn("reason", reason)
    )


def parse(files: DataFrame) -> DataFrame:
    """Return one row per valid line, with the file's labels, ``line_no``, ``year``, ``month`` and ``value``.

    ``nan`` is parsed as null. Sentinel values such as -99.99 and duplicate months are kept.
    """
    return (
        parse_lines(files)
        .filter(col("reason").isNull())
        .drop("line", "tokens", "reason")
    )


def monthly_gases(files: DataFrame) -> DataFrame:
    """Pivot the latest file per study and gas into one column per gas, covering every month present for any gas."""
    values_df = parse(select_latest_files(files, [STUDY, "gas"]))
    return align_series(
        values_df,
        [STUDY, "year", "month"],
        "gas",
        GAS_COLUMNS,
        "value",
        order="line_no",
    )
