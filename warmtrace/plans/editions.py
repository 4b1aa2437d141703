"""Audit sources that were fetched more than once by diffing each version against the previous one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, min_by, when

from warmtrace.climate import REGION, STUDY, TARGET
from warmtrace.operators.columns import alias_columns, union_tagged
from warmtrace.operators.segments import SeriesSpec
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.operators.windows import shift
from warmtrace.scratch import materialize
from warmtrace.sources import gas, grid
from warmtrace.sources.landed import FETCH_ORDER

_LOCATION_KEYS = (STUDY, "series", "mirror")


def _diff_versions(
    files: DataFrame, parse: Callable[[DataFrame], DataFrame], value_col: str
) -> DataFrame:
    """Diff consecutive versions. Only files with a previous or next version are parsed, once for both comparisons."""
    fetched = files.filter(col("body").isNotNull())
    version_series = SeriesSpec(_LOCATION_KEYS, FETCH_ORDER, copies=True)
    adjacent_versions = shift(
        fetched.select(*version_series.position),
        version_series,
        "file_id",
        {"_older": -1, "_newer": 1},
    )
    files_to_compare = materialize(
        adjacent_versions.dropna(how="all", subset=["_older", "_newer"]).drop(
            *_LOCATION_KEYS, "fetched_at"
        )
    )
    version_pairs_expr = "inline(array((file_id as new, _older as old), (_newer as new, file_id as old))) as (_file, _previous)"
    parsed = parse(
        fetched.join(broadcast_if_small(files_to_compare), "file_id")
    ).selectExpr("*", version_pairs_expr)

    is_new = col("file_id") == col("_file")
    old_value, new_value = (
        min_by(value_col, when(in_version, col("line_no")))
        for in_version in (~is_new, is_new)
    )
    is_added = bool_and(is_new)
    is_removed = bool_and(~is_new)
    change_type = (
        when(is_added, "added")
        .when(is_removed, "removed")
        .when(~old_value.eqNullSafe(new_value), "revised")
    )
    by_month = parsed.dropna(subset=["_file", "_previous"]).groupBy(
        *_LOCATION_KEYS, "_file", "_previous", "year", "month"
    )
    changes = by_month.agg(
        *alias_columns(
            {"change": change_type, "old_value": old_value, "new_value": new_value}
        )
    ).dropna(subset="change")
    return changes.withColumnsRenamed(
        {"_file": "file_id", "_previous": "previous_file_id"}
    )


def source_changes(gas_files: DataFrame, grid_files: DataFrame) -> DataFrame:
    """Return every monthly value that a successful fetch ``added``, ``removed`` or ``revised`` at its location.

    A location is a (study, gas) or (study, region, mirror) key. If a file repeats a month, its first line is used.
    """
    gases = gas_files.withColumns(
        {"series": col("gas"), "mirror": lit(None).cast("int")}
    )
    grids = grid_files.withColumn("series", col(REGION))
    changes = {
        "gas": _diff_versions(gases, gas.parse, "value"),
        "grid": _diff_versions(grids, grid.parse, TARGET),
    }
    return union_tagged(changes, "source")
