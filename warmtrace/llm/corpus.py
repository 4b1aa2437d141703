"""Shared helpers for corpus operators: selecting input columns and joining findings back to documents.

A corpus has an integer ``doc_id`` and a ``text``. Operators read only those two, so other columns may have any name.
Null text is treated as empty. Ids may be null or duplicated, so a document is identified by both its id and its text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from warmtrace.operators.columns import column
from warmtrace.operators.skew import broadcast_if_small, stored_bytes

# Below this many stored bytes per core, a scan is likely to have fewer tasks than there are cores.
_BYTES_PER_CORE = 4 << 20

# Sending a batch to Python holds several off-heap copies, which uses too much memory at Spark's default of 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def ensure_parallelism(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``df`` if ``source_df`` is too small for its scan to use every core.

    Also caps the session's Arrow batch size unless a limit is already set. Does not trigger a Spark job.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if stored_bytes(source_df) < n_cores * _BYTES_PER_CORE
        else df
    )


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return ensure_parallelism(
        documents.select(col("doc_id").cast("long"), text, *extra_cols), documents
    )


def text_hash() -> Column:
    """Return the hash of ``text``, which together with ``doc_id`` identifies a document."""
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_findings(
    documents: DataFrame, findings: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join a materialized table that has at most one row per ``doc_id`` and ``text_hash``.

    Returns the joined DataFrame and a struct column with each row's finding, which is null for unmatched rows.
    ``documents`` may have a precomputed ``text_hash`` instead of ``text``.
    """
    col_name = unique_column_name(documents, "finding")
    finding = col(col_name)
    doc_hash = (
        text_hash() if "text" in map(str.lower, documents.columns) else col("text_hash")
    )
    join_condition = col("doc_id").cast("long").eqNullSafe(finding.doc_id) & (
        doc_hash == finding.text_hash
    )
    return (
        documents.join(
            broadcast_if_small(findings).select(struct("*").alias(col_name)),
            join_condition,
            "left",
        ),
        finding,
    )


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` and ``text_hash`` appear in the materialized ``rejected`` table."""
    joined, finding = join_findings(documents, rejected.select("doc_id", "text_hash"))
    return joined.filter(finding.isNull()).select(*quoted_columns(documents))


def quoted_columns(df: DataFrame) -> Sequence[Column]:
    """Return all columns, quoted to allow special characters in their names."""
    return [column(name) for name in df.columns]


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
