"""Write web pages to WARC archives, and read archives that may be corrupt.

Tasks stream the files through Arrow's file systems, so a folder may use the ``file:``, ``hdfs:``, ``s3:`` or ``gs:``
scheme. It must be accessible from every executor.
"""

from __future__ import annotations

import io
import logging
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warmtrace.llm.corpus import ensure_parallelism
from warmtrace.llm.warc_format import (
    BLANK_LINE,
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
)
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.scratch import materialize
from warmtrace.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

# Smaller payloads are not deduplicated, because a revisit record would save no space.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30

RECORD_COLUMNS = """
    path string, start long, end long, damage string, record_type string, record_id string, url string, date string,
    page_id long, refers_to string, stated_digest string, payload binary
"""

_COLUMN_TO_FIELD = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1000


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith(("file:", "/")):
        return FileSystem.from_uri("/")[0], "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _page_record(page: dict, date: str, compress: bool) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    record = serialize_record(
        fields,
        _HTTP_HEADER_TEMPLATE % page["size"] + (b"" if is_revisit else page["payload"]),
    )
    if not compress:
        return record
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress(record) + compressor.flush()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, _BATCH_ROWS)
        for batch in batches
        for i in range(0, batch.num_rows, _BATCH_ROWS)
    )
    records = (
        _page_record(page, date, compress)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    fs, root = _resolve_filesystem(folder)
    for file_index, first_record in enumerate(records):
        filename = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc{'.gz' * compress}"
        # Spark skips names with a leading underscore, so a failed task's temporary file is never read.
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        n_records = 0
        fs.create_dir(root)
        with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                n_records += 1
                if stream.tell() >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "n_records": [n_records]}
        )


def _record_id(*columns: Column) -> Column:
    hex_digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder; return ``path``, ``n_records``.

    Empty input produces no records. A very long page is loaded whole by one task and uses a few times its size in
    memory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response
    record and the others become revisit records that refer to it. Null ids sort last, and ties are broken by record id.
    A null html is written as an empty payload and a null url as ``about:blank``. Duplicate rows are written as
    identical records. ``date`` defaults to the current time. An archive gets its final name only once it is complete,
    and a retried task overwrites its own archives.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = ensure_parallelism(
        pages.select(col("page_id").cast("long"), "url", payload.alias("payload")),
        pages,
    )
    records = records.withColumns(
        {"size": length("payload"), "digest": sha2("payload", 256)}
    )
    records = records.withColumn(
        "record_id", _record_id(col("page_id"), col("url"), col("digest"))
    )

    sort_key = struct(col("page_id").isNull(), "page_id", "record_id")
    by_digest = records.where(col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min(sort_key).record_id.alias("original"), count("*").alias("n")
    ).where("n > 1")
    records = records.join(
        broadcast_if_small(materialize(duplicates.drop("n"))), "digest", "left"
    )
    records = records.withColumn("refers_to", nullif("original", "record_id")).drop(
        "original"
    )

    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder=folder.rstrip("/"),
        date=timestamp,
        compress=compress,
        archive_bytes=archive_bytes,
    )
    return materialize(
        records.mapInArrow(write_partition, "path string, n_records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every WARC file under a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _as_row(path: str, item: Record | CorruptRange) -> dict:
    row = {"path": path, "start": item.start, "end": item.end}
    if isinstance(item, CorruptRange):
        logging.getLogger(__name__).warning(
            "%s: bytes %d to %d quarantined: %s", *row.values(), item.reason
        )
        return row | {"damage": item.reason, "payload": None}
    page_id = item.fields.get("page-id", "")
    if (
        page_id.removeprefix("-").isdecimal()
        and len(page_id) <= 20
        and -(1 << 63) <= int(page_id) < 1 << 63
    ):
        row["page_id"] = int(page_id)
    is_http = item.fields.get("content-type", "").startswith("application/http")
    row["payload"] = item.block.partition(BLANK_LINE)[2] if is_http else item.block
    return row | {
        column: item.fields.get(field) for column, field in _COLUMN_TO_FIELD.items()
    }


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_filesystem(path)
        with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
            for item in recover_records(file):
                rows.append(_as_row(path, item))
                buffered_bytes += len(rows[-1]["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the plain or gzipped archives listed in ``path``, each in one task, into ``RECORD_COLUMNS``.

    Corrupt data never fails the job. Each byte range without a valid record is logged and produces a row in which
    ``damage`` names the failed check and the record columns are null; subsequent records are recovered. For a valid
    record, ``damage`` is null and ``payload`` is its block without the HTTP header. An empty file produces no rows.
    """
    schema = StructType.fromDDL(RECORD_COLUMNS)
    paths = (
        archives.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession))
    )
    return paths.mapInArrow(
        partial(_read_files, schema=to_arrow_schema(schema)), schema
    )


def get_corrupt_ranges(records: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges in the output of ``read_warc``: ``path``, ``start``, ``end`` and ``damage``."""
    return records.where("damage is not null").select("path", "start", "end", "damage")


def resolve_revisits(records: DataFrame, **metrics: Column) -> DataFrame:
    """Compute ``metrics`` on each valid record's ``payload``; a revisit inherits those of the response it refers to.

    The payload itself is dropped. ``original_page_id`` is the response's page id for a revisit, and null otherwise. If
    a revisit's response is missing, its ``original_page_id`` and metrics are null.
    """
    metrics_struct = struct(*(expr.alias(name) for name, expr in metrics.items()))
    valid_records = materialize(
        records.where("damage is null")
        .withColumn("own", metrics_struct)
        .drop("payload", "damage")
    )
    referenced_ids = valid_records.select(
        col("refers_to").alias("record_id")
    ).distinct()
    responses = valid_records.join(referenced_ids, "record_id", "semi").select(
        col("record_id").alias("refers_to"), "page_id", "own"
    )
    originals = materialize(
        responses.dropDuplicates(["refers_to"]).toDF(
            "refers_to", "original_page_id", "original"
        )
    )
    resolved_metrics = when(col("record_type") == "revisit", col("original")).otherwise(
        col("own")
    )
    joined = valid_records.join(broadcast_if_small(originals), "refers_to", "left")
    return joined.withColumns({name: resolved_metrics[name] for name in metrics}).drop(
        "own", "original"
    )
