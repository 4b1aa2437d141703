"""From raw documents to token ids: quality rules, near-duplicates, repeated passages, benchmark leaks, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is materialized as
Parquet and read back as the next stage's ``docs``. All stages except the last preserve their input columns.
Null values, duplicate rows and arbitrarily named extra columns are supported, and empty input yields empty output.
A very long text is processed by a single task and can need up to about 30 times its size in memory.

    spark-submit corpus_pipeline.py DATA OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from warmtrace.llm.corpus import quoted_columns, unique_column_name
from warmtrace.llm.decontamination import drop_contaminated
from warmtrace.llm.pieces import encode_documents
from warmtrace.llm.quality_rules import drop_low_quality
from warmtrace.llm.queries import read
from warmtrace.llm.simhash import drop_near_duplicates
from warmtrace.llm.substrings import remove_repeated_passages
from warmtrace.scratch import materialize_result
from warmtrace.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster of exact or near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents. Modified documents get a new ``n_chars``, or are dropped if blank."""
    cuts_col = unique_column_name(docs, "cuts")
    is_unchanged = size(cuts_col) == 0
    deduped_df = remove_repeated_passages(docs, report=cuts_col).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return deduped_df.select(*quoted_columns(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids``, ``n_tokens`` and a round-trip flag. Null text is treated as empty."""
    encoded_df = encode_documents(docs.select("doc_id", "text"), decoded="decoded")
    round_trips = col("decoded") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id", "ids", "n_tokens", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting each stage's tables once the next is materialized."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(arguments.out)
