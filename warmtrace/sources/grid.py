"""Parse temperature grid files, whose lines hold a year, twelve monthly anomalies and at least one more token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from warmtrace.climate import DATE, REGION, STUDY, TARGET
from warmtrace.functions.calendar import month_start
from warmtrace.functions.numeric import parse_integer
from warmtrace.operators.columns import evaluate_once
from warmtrace.operators.ranking import last_rows
from warmtrace.operators.skew import join_per_group
from warmtrace.sources.landed import FETCH_ORDER, select_files, tokenize_lines

# Grid format: cells are integer hundredths of a degree, and an absolute value of 999 or more means missing.
HEADER_WORD = "Year"
MIN_TOKENS = 14
YEARS = (1800, 2100)
MISSING_VALUE_SENTINEL = 999
DEGREES_PER_UNIT = 0.01


def judge_lines(files: DataFrame) -> DataFrame:
    """Validate each non-blank, non-header line. ``reason`` holds the rejection reason, or null for a valid line."""
    first_token = get("tokens", 0)
    reason = when(size("tokens") < MIN_TOKENS, "too_short").when(
        ~coalesce("year", lit(0)).between(*YEARS), "bad_year"
    )
    lines = tokenize_lines(files).filter(first_token != HEADER_WORD)
    return lines.withColumn("year", parse_integer(first_token)).withColumn(
        "reason", reason
    )


def parse(files: DataFrame, scale: float = DEGREES_PER_UNIT) -> DataFrame:
    """Return one row per valid cell, with the file metadata, ``line_no``, ``year``, ``month`` and the anomaly."""
    valid_lines = judge_lines(files).filter(col("reason").isNull())
    cells = valid_lines.select(
        "*", posexplode(F.slice("tokens", 2, 12)).alias("month", "cell")
    )
    return (
        cells.withColumn("cell", evaluate_once(parse_integer(col("cell"))))
        .filter(F.abs("cell") < MISSING_VALUE_SENTINEL)
        .withColumns({"month": col("month") + 1, TARGET: col("cell") * scale})
        .drop("line", "tokens", "reason", "cell")
    )


def _fetch_priority_order() -> list[Column | str]:
    """Return sort keys in ascending priority: the lowest mirror number is preferred, then the latest fetch."""
    return [-col("mirror").cast("long"), *FETCH_ORDER]


def select_preferred_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the highest-priority fetch per study and region. Expects only successful fetches."""
    return last_rows(fetches, [STUDY, REGION], _fetch_priority_order())


def select_preferred_files(files: DataFrame) -> DataFrame:
    """Keep the latest successful fetch from the first available mirror for each study and region."""
    return select_files(files, [STUDY, REGION], _fetch_priority_order())


def report_file_selection(files: DataFrame) -> DataFrame:
    """Report which file ``select_preferred_files`` picks per region, and which regions and studies have none."""
    is_successful = col("body").isNotNull()
    regions = files.groupBy(STUDY, REGION).agg(
        max_by("file_id", when(is_successful, struct(*_fetch_priority_order()))).alias(
            "file_id"
        ),
        F.min(when(is_successful, col("mirror"))).alias("mirror"),
        count_if(~is_successful).alias("n_failed"),
    )
    # Reference all three aggregates so both uses of `regions` share a plan and Spark scans the bodies only once.
    is_skipped = (
        col("file_id").isNull() & col("mirror").isNull() & (col("n_failed") > 0)
    )
    studies = regions.groupBy(STUDY).agg(bool_and(is_skipped).alias("study_failed"))
    status = (
        when(is_skipped, "skipped")
        .when(col("mirror") == 0, "primary")
        .otherwise("fallback")
    )
    return join_per_group(regions, studies, [STUDY]).select(
        STUDY,
        REGION,
        "file_id",
        "mirror",
        status.alias("status"),
        "n_failed",
        "study_failed",
    )


def regional_temperatures(files: DataFrame) -> DataFrame:
    """Return one anomaly per study, region and month from each region's preferred file."""
    return extract_temperatures(select_preferred_files(files))


def extract_temperatures(selected_files: DataFrame) -> DataFrame:
    """Return one anomaly per file and month, keeping the earliest line for duplicate months."""
    return (
        parse(selected_files)
        .groupBy(STUDY, REGION, "file_id", "year", "month")
        .agg(min_by(TARGET, "line_no").alias(TARGET))
        .select(
            STUDY,
            REGION,
            month_start("year", "month").alias(DATE),
            "year",
            "month",
            TARGET,
            "file_id",
        )
    )
