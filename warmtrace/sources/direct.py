"""Distributed listing and reading of directories with very many files, using Arrow file systems.

Spark's built-in scans first collect metadata for every file on the driver. Here the listing is a regular
DataFrame with each file's relative ``path`` and its size in ``stored_bytes``.
"""

from __future__ import annotations

import io
import math
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from warmtrace.operators.columns import create_local_dataframe
from warmtrace.operators.skew import broadcast_if_small, join_per_group
from warmtrace.scratch import materialize
from warmtrace.session import pickle_module_by_value
from warmtrace.sources.folders import (
    FIRST_LINE,
    DEFAULT_WHOLE_FILE_BYTES,
    open_arrow_folder,
    folder_uri,
    get_whole_file_threshold,
)

pickle_module_by_value(__name__)

_LISTING_SCHEMA = pa.schema({"path": pa.string(), "stored_bytes": pa.int64()})
_SPLIT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "_start": pa.int64(),
        "_n_breaks": pa.int64(),
        "value": pa.binary(),
    }
)

# Approximate per-task limits on files or directories opened and on bytes read.
_OPENS_PER_TASK = 10_000
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 4 << 20


def can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow supports the file system and ``folder`` is an existing directory on it."""
    try:
        fs, root = open_arrow_folder(folder_uri(spark, folder))
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def is_compressed(path: str) -> Column:
    """Check whether the path has a file extension that Spark's text reader decompresses."""
    return col(path).rlike(r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z")


def _is_hidden(name: str) -> bool:
    """Return whether Spark's file listing skips this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _list_children(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each subdirectory. Directory entries have a null size and a trailing slash."""
    fs, root = open_arrow_folder(uri)
    for batch in batches:
        entries = [
            {
                "path": parent + child.base_name + ("" if child.is_file else "/"),
                "stored_bytes": child.size,
            }
            for parent in batch["path"].to_pylist()
            for child in fs.get_file_info(
                FileSelector(f"{root}/{parent}", allow_not_found=True)
            )
            if child.type in (FileType.File, FileType.Directory)
            and not _is_hidden(child.base_name)
        ]
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _repartition_by_workload(
    df: DataFrame, n_opens: int, n_bytes: int = 0
) -> DataFrame:
    """Repartition by expected I/O. A list of paths is small, so Spark would otherwise use too few tasks."""
    min_partitions = min(df.sparkSession.sparkContext.defaultParallelism, n_opens)
    return df.repartition(
        math.ceil(
            max(1, min_partitions, n_opens / _OPENS_PER_TASK, n_bytes / _BYTES_PER_TASK)
        )
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files, including empty ones. Subdirectories at each depth are listed in parallel."""
    list_children = partial(_list_children, uri=folder_uri(spark, folder))
    parents_df = create_local_dataframe(spark, [("",)], "path string")
    n_parents = 1
    level_dfs = []
    while n_parents:
        level_dfs.append(
            materialize(
                _repartition_by_workload(parents_df, n_parents).mapInArrow(
                    list_children, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        parents_df = level_dfs[-1].where("stored_bytes is null").select("path")
        n_parents = parents_df.count()
    return reduce(DataFrame.union, level_dfs).where("stored_bytes is not null")


def _read_line_range(stream: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``, stripping the file's BOM."""
    if start:
        stream.seek(start - 1)
        stream.readline(end - start + 1)
    data = stream.read(end - stream.tell())
    if data and not data.endswith(b"\n"):
        data += stream.readline()
    return data if start else data.removeprefix(BOM_UTF8)


def _read_splits(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = open_arrow_folder(uri)
    records, n_bytes = [], 0
    for path, start, end in (
        byte_range.values() for batch in batches for byte_range in batch.to_pylist()
    ):
        with io.BufferedReader(fs.open_input_file(f"{root}/{path}")) as stream:
            data = _read_line_range(stream, start, end)
        if data or not start:
            records.append(
                {
                    "path": path,
                    "_start": start,
                    "_n_breaks": data.count(b"\n"),
                    "value": data,
                }
            )
        if (n_bytes := n_bytes + len(data)) >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, _SPLIT_SCHEMA)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _SPLIT_SCHEMA)


def _materialize_splits(
    files_df: DataFrame, folder: str, split_bytes: Column
) -> DataFrame:
    """Materialize the text of each distinct file as line-aligned splits of about ``split_bytes`` bytes."""
    start = explode(sequence(lit(0), col("stored_bytes") - 1, split_bytes))
    ranges_df = (
        files_df.select(*_LISTING_SCHEMA.names).distinct().withColumn("_start", start)
    )
    ranges_df = ranges_df.select(
        "path",
        "_start",
        least(col("_start") + split_bytes, "stored_bytes").alias("_end"),
    )
    n_splits, n_bytes = ranges_df.agg(count("*"), expr("sum(_end - _start)")).first()
    read_splits = partial(_read_splits, uri=folder_uri(files_df.sparkSession, folder))
    splits_df = _repartition_by_workload(ranges_df, n_splits, n_bytes or 0).mapInArrow(
        read_splits, from_arrow_schema(_SPLIT_SCHEMA)
    )
    return materialize(splits_df.withColumn("value", col("value").cast("string")))


def with_texts(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's full text as ``value``. Expects a materialized listing of non-empty files."""
    contents_df = _materialize_splits(files_df, folder, col("stored_bytes")).select(
        "path", "value"
    )
    return join_per_group(contents_df, files_df, ["path"])


def with_lines(files_df: DataFrame, folder: str) -> DataFrame:
    """Like ``with_texts``, but read large files in splits and return one row per line, numbered in ``FIRST_LINE``.

    Lines are exploded last, so that only whole splits are materialized and joined.
    """
    spark = files_df.sparkSession
    file_size = col("stored_bytes")
    is_large = file_size > get_whole_file_threshold(spark)
    split_bytes = min(
        DEFAULT_WHOLE_FILE_BYTES,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    splits_df = _materialize_splits(
        files_df, folder, when(is_large, split_bytes).otherwise(file_size)
    )

    preceding_lines = F.sum("_n_breaks").over(
        Window.partitionBy("path").orderBy("_start")
    ) - col("_n_breaks")
    offsets_df = materialize(
        splits_df.select("path", "_start", preceding_lines.alias("_shift")).where(
            "_shift > 0"
        )
    )
    joined_df = join_per_group(splits_df, files_df, ["path"]).join(
        broadcast_if_small(offsets_df), ["path", "_start"], "left"
    )
    lines = split(regexp_replace("value", r"(\r?\n|\r)\z", ""), r"\r?\n")
    exploded_lines = posexplode(when(is_large, lines).otherwise(array("value"))).alias(
        "_place", "_part"
    )
    line_number = expr("int(coalesce(_shift, 0) + _place + 1)").alias(FIRST_LINE)
    return joined_df.select("*", exploded_lines).select(
        *files_df.columns, col("_part").alias("value"), line_number
    )
