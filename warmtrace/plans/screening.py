"""Data quality checks between ingestion and modelling: remove sentinel values and isolated spikes from a panel.

The readers keep every number that parses, including missing-month sentinels such as -99.99. If not removed, a sentinel
would propagate into a year of moving averages and two growth rates, and contaminate the training data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    expr,
    get,
    inline,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from warmtrace.climate import DATE, GASES, REQUIRED_MEASURES, TARGET
from warmtrace.concurrency import run_concurrently
from warmtrace.functions.calendar import month_index
from warmtrace.functions.statistics import CONSTANT_SPAN
from warmtrace.operators.columns import column, alias_columns
from warmtrace.plans.features import row_key
from warmtrace.scratch import materialize
from warmtrace.sources.storage import OutputFolder

SCREENED_TABLE = "screened_panel"
QUARANTINE_TABLE = "rejected_values"

IMPOSSIBLE, SPIKE = "impossible", "spike"

# These measures must be positive.
LEVEL_COLUMNS = (*GASES, "solar_w_m2")
SCREENED_MEASURES = (TARGET, *LEVEL_COLUMNS)


@dataclass(frozen=True)
class SpikeRule:
    """Hampel filter settings: a spike is more than ``deviations`` median absolute deviations from the window median.

    The window covers values of the same series within ``reach`` calendar months, including the current row. The check
    is skipped if the window has fewer than ``fewest`` values, or if most of them are equal.
    """

    reach: int = 6
    fewest: int = 7
    deviations: float = 10.0


DEFAULT_SPIKE_RULE = SpikeRule()


def _sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = (
        get(array_col, shiftright(size(array_col) - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2


def validate_panel(panel: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE) -> DataFrame:
    """Null out-of-range values and spikes, recording their ``measure``, ``value`` and ``reason`` in ``rejected``.

    Rows are deduplicated by key, and no values are imputed. A series has at most one row per month, so it fits in a
    single task. Partitioning by series distributes a study across tasks, however many regions it has.
    """
    key_cols = row_key(panel)
    series_cols = [name for name in key_cols if name != DATE]
    window = (
        Window.partitionBy(*series_cols)
        .orderBy("_month")
        .rangeBetween(-rule.reach, rule.reach)
    )
    out_of_range = {
        name: (col(name) <= 0) & lit(name in LEVEL_COLUMNS)
        for name in SCREENED_MEASURES
    }

    def derive_columns(
        prefix: str, build_expr: Callable[[str], Column]
    ) -> dict[str, Column]:
        return {f"{prefix}_{name}": build_expr(name) for name in SCREENED_MEASURES}

    def collect_window_values(name: str) -> Column:
        return sort_array(
            collect_list(when(~out_of_range[name], col(name))).over(window)
        )

    def compute_abs_deviations(name: str) -> Column:
        return expr(
            f"sort_array(transform(_near_{name}, value -> abs(value - _median_{name})))"
        )

    def get_rejection_reason(name: str) -> Column:
        mad = _sorted_array_median(f"_distances_{name}")
        abs_deviation = F.abs(col(name) - col(f"_median_{name}"))
        is_testable = (size(f"_near_{name}") >= rule.fewest) & (mad > CONSTANT_SPAN)
        return when(out_of_range[name], IMPOSSIBLE).when(
            is_testable & (abs_deviation > rule.deviations * mad + CONSTANT_SPAN), SPIKE
        )

    def build_rejection(name: str) -> Column:
        fields = {
            "measure": lit(name),
            "value": col(name),
            "reason": col(f"_reason_{name}"),
        }
        return when(fields["reason"].isNotNull(), struct(*alias_columns(fields)))

    flagged = (
        panel.repartition(*series_cols)
        .dropDuplicates(key_cols)
        .withColumn("_month", month_index(DATE))
        .withColumns(derive_columns("_near", collect_window_values))
        .withColumns(
            derive_columns(
                "_median", lambda name: _sorted_array_median(f"_near_{name}")
            )
        )
        .withColumns(derive_columns("_distances", compute_abs_deviations))
        .withColumns(derive_columns("_reason", get_rejection_reason))
    )
    cleaned = {
        name: when(col(f"_reason_{name}").isNull(), col(name))
        for name in SCREENED_MEASURES
    }
    rejected = array_compact(array(*map(build_rejection, SCREENED_MEASURES)))
    return flagged.withColumns(cleaned | {"rejected": rejected}).select(
        *map(column, panel.columns), "rejected"
    )


def run_screening(
    panel: DataFrame, output: OutputFolder, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """Overwrite the quarantine table with rejected values, and the screened panel with rows valid for modelling.

    Returns every row with its ``n_impossible`` and ``n_spikes`` counts and a ``kept`` flag, which is true if both
    temperature and carbon dioxide are non-null after validation.
    """
    validated = materialize(validate_panel(panel, rule))
    has_required_measures = least(
        *(col(name).isNotNull() for name in REQUIRED_MEASURES)
    )
    quarantine = validated.select(*row_key(panel), inline("rejected"))
    rejection_counts = {
        reason: count_if(col("reason") == reason) for reason in (IMPOSSIBLE, SPIKE)
    }
    writes = [
        partial(output.write, QUARANTINE_TABLE, quarantine, report=rejection_counts),
        partial(
            output.write,
            SCREENED_TABLE,
            validated.filter(has_required_measures).drop("rejected"),
        ),
    ]
    run_concurrently(panel.sparkSession, writes)

    def count(reason: str) -> Column:
        return size(F.filter("rejected", lambda rejection: rejection.reason == reason))

    quality_cols = {
        "n_impossible": count(IMPOSSIBLE),
        "n_spikes": count(SPIKE),
        "kept": has_required_measures,
    }
    return validated.withColumns(quality_cols).drop("rejected")
