"""Read a directory of text files as a table of landed files.

Most files are small and are read as one row each. Large files are read in parallel splits, one row per line.
A zero-byte file is a successful fetch, but Spark never scans it, so empty files are recovered from the file listing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warmtrace.operators.columns import (
    ensure_columns,
    find_columns,
    create_local_dataframe,
)
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.scratch import materialize
from warmtrace.session import pickle_module_by_value
from warmtrace.sources.filesystem import SharedPath, listed_files
from warmtrace.sources.storage import MissingTableError

pickle_module_by_value(__name__)

# Size threshold in bytes above which a file counts as large. Override per session with WHOLE_FILE_SETTING.
DEFAULT_WHOLE_FILE_BYTES = 8 << 20
WHOLE_FILE_SETTING = "spark.warmtrace.wholeFileBytes"

FIRST_LINE = "first_line"

# Spark's placeholder for a null partition value in a path.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_FILES_SCHEMA = "_path string, _labels array<string>, _modified long"


def get_whole_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is read line by line."""
    return int(spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))


def normalize_path(path: Column | str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for the same local path."""
    return regexp_replace(path, "^(\\w+):///", "$1:/").alias("_path")


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the directory's normalized URI, which prefixes the ``normalize_path`` result of every file in it."""
    return re.sub(r"^(\w+):///", r"\1:/", SharedPath(spark, folder).uri())


def _with_file_metadata(scan_df: DataFrame, *extra_cols: Column) -> DataFrame:
    modified_at = col("_metadata.file_modification_time").alias("_modified")
    return scan_df.select(
        "*", normalize_path("_metadata.file_path"), modified_at, *extra_cols
    )


def _with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Number each line within its file: its position in its split plus the line count of all preceding splits.

    The lines are materialized first, because split boundaries can differ between scans.
    """
    position_cols = col("_metadata.file_block_start").alias(
        "_split"
    ), monotonically_increasing_id().alias("_row")
    lines_df = materialize(_with_file_metadata(scan_df, *position_cols))
    splits_df = lines_df.groupBy("_path", "_split").agg(
        F.min("_row").alias("_first"), count("*").alias("_n_lines")
    )
    preceding_lines = F.sum("_n_lines").over(
        Window.partitionBy("_path").orderBy("_split")
    ) - col("_n_lines")
    offsets_df = materialize(
        splits_df.select(
            "_path", "_split", (preceding_lines + 1 - col("_first")).alias("_shift")
        )
    )
    line_cols = {
        FIRST_LINE: expr("int(_row + _shift)"),
        "value": regexp_replace("value", r"\r\z", ""),
    }
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["_path", "_split"])
    return joined_df.withColumns(line_cols).drop("_split", "_row", "_shift")


def read_texts(
    spark: SparkSession,
    folder: str,
    labels: StructType,
    max_file_bytes: int,
    divisible: bool,
) -> DataFrame:
    """Read non-empty files into the ``labels`` partition columns, ``_path``, ``_modified`` and the text ``value``.

    If ``divisible`` is set and ``max_file_bytes`` exceeds the whole-file threshold, the result also has ``FIRST_LINE``.
    Without partition columns, subdirectories may have any name.
    """
    threshold = get_whole_file_threshold(spark) if divisible else max_file_bytes

    def scan_text(**options: bool | str) -> DataFrame:
        reader = spark.read.schema(StructType(list(labels)).add("value", "string"))
        return reader.text(folder, recursiveFileLookup=not labels.names, **options)

    is_large = col("_metadata.file_size") > threshold
    text = col("value")
    files_df = _with_file_metadata(scan_text(wholetext=True).where(~is_large))
    files_df = files_df.withColumn(
        "value", when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    )
    if max_file_bytes <= threshold:
        return files_df
    return files_df.withColumn(FIRST_LINE, lit(1)).unionByName(
        _with_line_numbers(scan_text(lineSep="\n").where(is_large))
    )


def _parse_partition_values(
    path: str, partition_cols: Sequence[str]
) -> list[str | None]:
    """Parse Hive-style partition values from a URI the same way Spark does."""
    partition_spec = dict(
        segment.split("=", 1)
        for segment in unquote(path).split("/")[:-1]
        if "=" in segment
    )
    return [
        (
            None
            if partition_spec[name] == _HIVE_DEFAULT_PARTITION
            else unquote(partition_spec[name], "latin-1")
        )
        for name in partition_cols
    ]


def open_arrow_folder(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and root path for a URI. Needs no SparkSession, so it works on executors."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_file_metadata(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    labels: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Look up the partition values and modification times of files under ``uri``."""
    fs, root = open_arrow_folder(uri)
    for paths in (batch["_path"].to_pylist() for batch in batches):
        file_infos = fs.get_file_info(
            [root + unquote(path.removeprefix(uri)) for path in paths]
        )
        mtimes_ms = [info.mtime_ns // 1_000_000 for info in file_infos]
        yield pa.record_batch(
            [
                paths,
                [_parse_partition_values(path, labels) for path in paths],
                mtimes_ms,
            ],
            schema,
        )


def _describe_empty_files(
    paths_df: DataFrame, folder: str, labels: StructType
) -> DataFrame:
    """Read the metadata of empty files on the executors, or on the driver if Arrow cannot open the file system."""
    spark = paths_df.sparkSession
    schema = StructType.fromDDL(_EMPTY_FILES_SCHEMA)
    uri = folder_uri(spark, folder)
    try:
        open_arrow_folder(uri)
    except (pa.ArrowException, OSError):
        paths = (path for (path,) in paths_df.toLocalIterator())
        rows = [
            (
                path,
                _parse_partition_values(path, labels.names),
                SharedPath(spark, unquote(path)).modified_at(),
            )
            for path in paths
        ]
        files_df = create_local_dataframe(spark, rows, schema)
    else:
        read_metadata = partial(
            _read_file_metadata,
            uri=uri,
            labels=labels.names,
            schema=to_arrow_schema(schema),
        )
        files_df = materialize(paths_df.mapInArrow(read_metadata, schema))
    partition_cols = {
        field.name: col("_labels")[index].cast(field.dataType)
        for index, field in enumerate(labels)
    }
    return files_df.withColumns(
        partition_cols | {"value": lit(""), "_modified": timestamp_millis("_modified")}
    ).drop("_labels")


def read_landed_folder(
    spark: SparkSession, folder: str, schema: StructType, divisible: bool = False
) -> DataFrame:
    """Read a directory of text files as a table of landed files with the given schema.

    Labels come from Hive-style partitions, as in ``study_id=7/gas=co2/monthly.txt``. Unless the path sets them,
    ``file_id`` is a hash of the path, ``fetched_at`` is the modification time and ``mirror`` is 0. A BOM is stripped.

    Set ``divisible`` if each line can be parsed independently. If the directory then contains a large file, the result
    has an extra ``FIRST_LINE`` column with the line number at which each row's ``body`` starts in its file.
    """
    if not SharedPath(spark, folder).exists():
        raise MissingTableError(f"no files have landed in {folder}")
    scan_df = spark.read.format("binaryFile").load(folder)
    labels = StructType([field for field in schema if field.name in scan_df.columns])
    n_scanned, max_file_bytes = scan_df.agg(
        count("*"), coalesce(F.max("length"), lit(0))
    ).first()
    files_df = read_texts(spark, folder, labels, max_file_bytes, divisible)
    line_number_cols = find_columns(files_df, [FIRST_LINE])
    if (paths_df := listed_files(scan_df)).count() > n_scanned:
        unscanned_df = paths_df.select(normalize_path("path")).subtract(
            scan_df.select(normalize_path("_metadata.file_path"))
        )
        empty_files_df = _describe_empty_files(unscanned_df, folder, labels)
        files_df = files_df.unionByName(
            empty_files_df.withColumns(dict.fromkeys(line_number_cols, lit(1)))
        )
    defaults = {
        "body": col("value"),
        "file_id": xxhash64("_path"),
        "fetched_at": col("_modified").cast("timestamp_ntz"),
        "mirror": lit(0),
    }
    return ensure_columns(files_df, defaults).select(*schema.names, *line_number_cols)
