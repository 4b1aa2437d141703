"""Raw landed files stored alongside a fetch log that holds their metadata.

The log records what a directory cannot: failed or truncated fetches, and labels that do not fit in a path. It has the
landed table's columns, with ``body`` replaced by the file's relative ``path``, which is null for a failed fetch.
The optional ``n_bytes`` column is the expected file size.

The log is joined to the directory listing, avoiding per-file lookups however many fallback locations a source has.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    format_string,
    isnull,
    lit,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from warmtrace.climate import STUDY
from warmtrace.operators.columns import ensure_columns, find_columns
from warmtrace.operators.skew import join_per_group
from warmtrace.scratch import materialize, materialize_result
from warmtrace.session import pickle_module_by_value
from warmtrace.sources import direct
from warmtrace.sources.filesystem import SharedPath, listed_files
from warmtrace.sources.folders import (
    FIRST_LINE,
    open_arrow_folder,
    folder_uri,
    normalize_path,
    read_texts,
    get_whole_file_threshold,
)
from warmtrace.sources.storage import (
    MissingTableError,
    SchemaMismatchError,
    read_declared,
)

pickle_module_by_value(__name__)

STORED, FAILED, MISSING, WRONG_SIZE, UNLISTED = STATES = (
    "stored",
    "failed",
    "missing",
    "wrong_size",
    "unlisted",
)


def _write_files_atomically(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and then rename it, so that failed or repeated task attempts are safe."""
    fs, root = open_arrow_folder(uri)
    for batch in batches:
        for path, body in zip(
            batch["path"].drop_null().to_pylist(),
            batch["body"].drop_null(),
            strict=True,
        ):
            parent = f"{root}/{path}".rpartition("/")[0]
            fs.create_dir(parent)
            with fs.open_output_stream(
                temp_path := f"{parent}/.{uuid.uuid4().hex}"
            ) as stream:
                stream.write(body.as_buffer())
            fs.move(temp_path, f"{root}/{path}")
        yield batch.drop_columns("body")


@dataclass(frozen=True)
class LoggedFolder:
    """A table with the given ``schema``, backed by the files in ``folder`` and the fetch log at ``log_path``."""

    spark: SparkSession
    folder: str
    log_path: str
    schema: StructType

    @property
    def _labels(self) -> list[str]:
        return [name for name in self.schema.names if name != "body"]

    def exists(self) -> bool:
        return SharedPath(self.spark, self.log_path).exists()

    def write(self, files_df: DataFrame) -> None:
        """Write each body byte for byte to ``<study_id>/<file_id>.txt`` on the executors, then commit the log.

        The directory and log must not already exist, and Arrow must support their file system.
        """
        if FIRST_LINE in files_df.columns:
            raise SchemaMismatchError(
                "only whole files can be written, not ones that were read in splits"
            )
        if self.exists():
            raise FileExistsError(f"{self.log_path} exists already")
        SharedPath(self.spark, self.folder).make_folder()
        path = when(
            col("body").isNotNull(), format_string("%d/%d.txt", STUDY, "file_id")
        )
        entries_df = files_df.select(
            *self._labels,
            path.alias("path"),
            expr("bigint(octet_length(body)) n_bytes"),
            "body",
        )
        write_files = partial(
            _write_files_atomically, uri=folder_uri(self.spark, self.folder)
        )
        entries_df.mapInArrow(
            write_files, entries_df.drop("body").schema
        ).write.parquet(self.log_path)

    def audit(self) -> DataFrame:
        """Return every fetch and unlogged file with its actual ``stored_bytes`` and a status from ``STATES``.

        Spark skips file names that start with a dot or an underscore, so those files count as missing.
        """
        log_df = read_declared(self.spark, self.log_path, [*self._labels, "path"])
        log_df = ensure_columns(log_df, {"n_bytes": lit(None)})
        fetches_df = log_df.selectExpr(
            *self._labels,
            "string(path) path",
            "bigint(n_bytes) n_bytes",
            "true _is_logged",
        )
        status = (
            when(isnull("_is_logged"), UNLISTED)
            .when(isnull("stored_bytes"), MISSING)
            .when(col("stored_bytes") != col("n_bytes"), WRONG_SIZE)
            .otherwise(STORED)
        )
        # Exclude failed fetches from the join to avoid skew: their null join keys would all hash to one partition.
        failed_df = fetches_df.filter("path is null").withColumn("status", lit(FAILED))
        joined_df = (
            fetches_df.filter("path is not null")
            .join(self._sizes(), "path", "full")
            .withColumn("status", status)
        )
        audit_df = joined_df.unionByName(failed_df, allowMissingColumns=True)
        return audit_df.select(
            *self._labels, "path", "n_bytes", "stored_bytes", "status"
        ).distinct()

    def read(self, divisible: bool = False) -> DataFrame:
        """Materialize the landed table so that each file is read once. See ``read_landed_folder`` for ``divisible``.

        A fetch whose file is missing or has the wrong size is treated as failed, so readers fall back to the next
        location or an earlier fetch. An empty file is a successful fetch. Multiple fetches may reference the same file.
        Log rows are deduplicated, and unlogged files, which may still be landing, are ignored.
        """

        def build_landed_table() -> DataFrame:
            fetches_df = materialize(self.audit().filter(col("status") != UNLISTED))
            is_stored = col("status") == STORED
            has_text = is_stored & (col("stored_bytes") > 0)
            loaded_df = self._with_texts(fetches_df.filter(has_text), divisible)
            no_text_df = fetches_df.filter(~has_text).withColumns(
                {"value": when(is_stored, ""), FIRST_LINE: lit(1)}
            )
            files_df = loaded_df.unionByName(
                no_text_df.select(*loaded_df.columns)
            ).withColumnRenamed("value", "body")
            return files_df.select(
                *self.schema.names, *find_columns(loaded_df, [FIRST_LINE])
            )

        return materialize_result(self.spark, build_landed_table)

    def _with_texts(self, fetches_df: DataFrame, divisible: bool) -> DataFrame:
        """Add each fetch's text as ``value``. Use Spark's reader if files are compressed or Arrow cannot open them."""
        max_file_bytes, has_compressed = fetches_df.agg(
            F.max("stored_bytes"), bool_or(direct.is_compressed("path"))
        ).first()
        if has_compressed or not direct.can_open(self.spark, self.folder):
            contents_df = read_texts(
                self.spark, self.folder, StructType(), max_file_bytes or 0, divisible
            )
            contents_df = materialize(
                contents_df.withColumn("path", self._within("_path")).drop(
                    "_path", "_modified"
                )
            )
            return join_per_group(contents_df, fetches_df, ["path"])
        if divisible and (max_file_bytes or 0) > get_whole_file_threshold(self.spark):
            return direct.with_lines(fetches_df, self.folder)
        return direct.with_texts(fetches_df, self.folder)

    def _within(self, uri: str) -> Column:
        """Convert a file URI column to a URL-decoded path relative to ``folder``."""
        encoded_path = substr(
            normalize_path(uri),
            lit(len(folder_uri(self.spark, self.folder).rstrip("/")) + 2),
        )
        return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("path")

    def _sizes(self) -> DataFrame:
        """Return the size of every file, including empty files, which Spark lists but returns no rows for."""
        if not SharedPath(self.spark, self.folder).exists():
            raise MissingTableError(f"no files have landed in {self.folder}")
        if direct.can_open(self.spark, self.folder):
            return direct.list_files(self.spark, self.folder)
        scan_df = self.spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        default_sizes_df = listed_files(scan_df).select(self._within("path"), lit(0))
        sizes_df = scan_df.select(self._within("_metadata.file_path"), "length").union(
            default_sizes_df
        )
        return sizes_df.groupBy("path").agg(F.max("length").alias("stored_bytes"))
