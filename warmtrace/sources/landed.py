"""Read landed files as one row per fetch, with the full text in ``body``, or null if the fetch failed.

This table is the parsers' input. It can come from stored fetches, a folder of files with or without a fetch log, or a
list of fallback locations. Large files in a folder are split into several rows, each starting at line ``FIRST_LINE``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from warmtrace.functions import text
from warmtrace.operators.columns import (
    ensure_columns,
    find_columns,
    evaluate_once,
    union_tagged,
)
from warmtrace.operators.ranking import last_rows
from warmtrace.operators.skew import join_per_group
from warmtrace.scratch import materialize
from warmtrace.sources.fetch_log import LoggedFolder
from warmtrace.sources.filesystem import SharedPath
from warmtrace.sources.folders import FIRST_LINE, read_landed_folder
from warmtrace.sources.schemas import INPUT_SCHEMAS
from warmtrace.sources.storage import MissingTableError, input_path, read_input

log = logging.getLogger(__name__)

LANDED_TABLES = ("gas_files", "grid_files", "yearly_files")
FETCH_ORDER = ("fetched_at", "file_id")

# Lines in these files can be parsed independently. Yearly files are not splittable, as parsing needs the header.
_SPLITTABLE_TABLES = ("gas_files", "grid_files")


def read_with_fallback(
    spark: SparkSession,
    locations: Mapping[str, Sequence[str]],
    read_fn: Callable[[SparkSession, str], DataFrame],
    label_col: str,
) -> tuple[DataFrame, list[str]]:
    """Union labelled sources, reading each from its first existing location.

    Returns the rows, labelled in ``label_col``, and the skipped labels. Raises if every source is skipped.
    """
    resolved_paths = {
        label: next((path for path in paths if SharedPath(spark, path).exists()), None)
        for label, paths in locations.items()
    }
    skipped = [label for label, path in resolved_paths.items() if path is None]
    if len(skipped) == len(resolved_paths):
        raise MissingTableError(f"no location exists for any of {skipped}")
    if skipped:
        log.warning("skipping %s: no location exists", skipped)
    return (
        union_tagged(
            {
                label: read_fn(spark, path)
                for label, path in resolved_paths.items()
                if path
            },
            label_col,
        ),
        skipped,
    )


def get_logged_folder(spark: SparkSession, data_dir: str, name: str) -> LoggedFolder:
    """Return the folder ``<name>/`` with its fetch log ``<name>_log.parquet`` for one of the ``LANDED_TABLES``."""
    return LoggedFolder(
        spark,
        f"{data_dir}/{name}",
        input_path(data_dir, f"{name}_log"),
        INPUT_SCHEMAS[name],
    )


def read_landed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    together: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Read landed text files from the folder ``<name>/`` if it exists, otherwise from ``<name>.parquet``.

    The folder's fetch log, if any, supplies file metadata. See ``repartition_small_scan`` for ``together``.
    """
    if (logged_folder := get_logged_folder(spark, data_dir, name)).exists():
        return repartition_small_scan(
            logged_folder.read(name in _SPLITTABLE_TABLES), together
        )
    folder = f"{data_dir}/{name}"
    if SharedPath(spark, folder).exists():
        return repartition_small_scan(
            read_landed_folder(
                spark, folder, INPUT_SCHEMAS[name], name in _SPLITTABLE_TABLES
            ),
            together,
        )
    return repartition_small_scan(read_input(spark, data_dir, name), together)


def repartition_small_scan(
    files: DataFrame, together: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, since parsing is CPU-heavy even for small inputs.

    Unsplit files with the same ``together`` keys share a partition, so selecting among them needs no further shuffle.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    partition_keys = find_columns(files, [*together, FIRST_LINE])
    return (
        files
        if files.rdd.getNumPartitions() >= num_cores
        else files.repartition(num_cores, *partition_keys)
    )


def select_files(
    files: DataFrame, source_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep all rows of each source's last successful fetch, as sorted by ``order_by``."""
    fetched = files.filter(col("body").isNotNull())
    if FIRST_LINE not in files.columns:
        return last_rows(fetched, source_keys, order_by)
    selected = last_rows(
        fetched.filter(col(FIRST_LINE) == 1).drop("body"), source_keys, order_by
    )
    return join_per_group(fetched, materialize(selected.select("file_id")), ["file_id"])


def select_latest_files(files: DataFrame, source_keys: Sequence[str]) -> DataFrame:
    """Keep the latest successful fetch of each source."""
    return select_files(files, source_keys, FETCH_ORDER)


def tokenize_lines(files: DataFrame) -> DataFrame:
    """Explode each body into one row per ``line``, with its ``tokens`` and 1-based ``line_no`` within the file."""
    with_first_line = ensure_columns(files, {FIRST_LINE: lit(1)})
    lines = with_first_line.select(
        "*", posexplode(text.split_lines("body")).alias("line_no", "line")
    )
    numbered_lines = lines.withColumn("line_no", col("line_no") + col(FIRST_LINE)).drop(
        "body", FIRST_LINE
    )
    return numbered_lines.withColumn("tokens", evaluate_once(text.tokens("line")))
