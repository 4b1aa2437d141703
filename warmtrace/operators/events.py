"""Join monthly data to an events table with columns ``event_name``, ``start_month``, ``n_months``, ``amplitude``.

Events are exploded by month, which turns a range join into an equi-join. Once aggregated to one row per month,
they are bounded by the calendar range (about 120,000 rows) and are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from warmtrace.functions.calendar import FIRST_MONTH, LAST_MONTH, month_index
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.scratch import materialize


def event_window_flag(
    time: Column | str, start_dates: Sequence[date], n_months: int
) -> Column:
    """Return a 0/1 flag for the ``n_months``-month windows beginning at a small, fixed set of dates."""
    month = month_index(time)
    start_months = (start.year * 12 + start.month - 1 for start in start_dates)
    return reduce(
        or_,
        (month.between(first, first + n_months - 1) for first in start_months),
        lit(False),
    ).cast("int")


def _explode_event_months(events: DataFrame, with_run_up: bool = False) -> DataFrame:
    """Explode each event into one row per active month.

    ``with_run_up`` adds a pre-event window of the same length, in which ``_age`` is negative.
    """
    start = month_index("start_month").cast("long")
    duration = col("n_months")
    first_month = greatest(start - duration, lit(FIRST_MONTH)) if with_run_up else start
    last_month = least(start + duration - 1, lit(LAST_MONTH))
    exploded = events.filter(duration > 0).withColumn(
        "_month", explode(sequence(first_month, last_month))
    )
    return exploded.withColumn("_age", col("_month") - start)


def with_event_summary(
    rows: DataFrame, events: DataFrame, time: str, name: str, agg_expr: Column
) -> DataFrame:
    """Add an aggregate over the events active in each row's month, or null if there are none."""
    monthly = _explode_event_months(events).groupBy("_month").agg(agg_expr.alias(name))
    return rows.join(
        broadcast(monthly), month_index(time) == col("_month"), "left"
    ).drop("_month")


def _with_monthly_total(
    rows: DataFrame, events: DataFrame, time: str, name: str, effect: Column
) -> DataFrame:
    return with_event_summary(rows, events, time, name, F.sum(effect)).withColumn(
        name, coalesce(name, lit(0))
    )


def count_active_events(
    rows: DataFrame, events: DataFrame, time: str, name: str = "n_active"
) -> DataFrame:
    """Add the number of events active in each row's month. Overlapping events do not duplicate rows."""
    return _with_monthly_total(rows, events, time, name, lit(1))


def event_decay(
    rows: DataFrame,
    events: DataFrame,
    time: str,
    name: str = "impact",
    decay_months: float = 12.0,
) -> DataFrame:
    """Add the sum of active event amplitudes, each decaying exponentially with time constant ``decay_months``."""
    return _with_monthly_total(
        rows, events, time, name, col("amplitude") * exp(-col("_age") / decay_months)
    )


def event_response(
    rows: DataFrame, events: DataFrame, by: Sequence[str], time: str, value: str
) -> DataFrame:
    """Compare each group's mean during each event with its mean over a pre-event window of the same length.

    A group-event pair is returned only if the group has data in both windows.
    """
    before = when(col("_age") < 0, col(value))
    during = when(col("_age") >= 0, col(value))
    event_months = broadcast_if_small(
        materialize(_explode_event_months(events, with_run_up=True))
    )
    return (
        rows.join(event_months, month_index(time) == col("_month"))
        .groupBy(*by, "event_name")
        .agg(
            count(before).alias("n_before"),
            count(during).alias("n_during"),
            avg(before).alias("mean_before"),
            avg(during).alias("mean_during"),
        )
        .withColumn("change", col("mean_during") - col("mean_before"))
        .filter(col("change").isNotNull())
    )
