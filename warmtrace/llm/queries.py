"""Queries that run each corpus operator with its standard settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, ...) and, where a query needs them, ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from warmtrace.llm import warc
from warmtrace.llm.chat import format_conversations, parse_formatted_chats
from warmtrace.llm.corpus import in_fold, select_texts, join_findings
from warmtrace.llm.decontamination import find_leaks
from warmtrace.llm.fill_in_middle import fill_in_middle, restore_text
from warmtrace.llm.language_model import (
    encode_corpus,
    read_subwords,
    score_corpus,
    train_language_model,
)
from warmtrace.llm.licenses import scan_licenses
from warmtrace.llm.pieces import encode_documents
from warmtrace.llm.quality_classifier import (
    fit_quality_classifier,
    compute_quality_features,
)
from warmtrace.llm.quality_rules import evaluate_quality
from warmtrace.llm.sharding import assign_shards, shard_for_key
from warmtrace.llm.simhash import find_near_duplicates
from warmtrace.llm.substrings import remove_repeated_passages
from warmtrace.llm.unigram import unigram_scores
from warmtrace.scratch import materialize, materialize_result, scratch_folder
from warmtrace.sources.storage import input_path

PLAIN_LICENSE_NAMES = ("mit license", "apache license", "general public license")
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8

# DuckDB reference query for the expected result of reading the archived pages.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT * EXCLUDE (first), if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to FROM referred
"""


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the span of its explicit mentions of the three most common licenses."""
    mentions = F.filter(
        "detections", lambda detection: detection.pattern.isin(*PLAIN_LICENSE_NAMES)
    )
    return scan_licenses(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions.first_word).alias("first_word"),
        array_max(mentions.first_word).alias("last_word"),
        _join_sorted_distinct(mentions.label).alias("base_labels"),
        _join_sorted_distinct(concat(mentions.label, "labels")).alias("labels"),
        "score",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_documents(
        read(spark, data_dir).select("doc_id", "text"), decoded="decoded"
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, main signals, posterior probability and failed rules."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = (
        col("unfit").alias("base_failed"),
        "kept",
        "probability",
        _join_sorted_distinct("objections").alias("objections"),
    )
    return evaluate_quality(read(spark, data_dir)).select(
        "doc_id", *signal_cols, *result_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on positive labels only, from two thirds of the ids."""
    features = compute_quality_features(read(spark, data_dir))
    held_out = in_fold(3, 1)
    positive_ids = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    classifier = fit_quality_classifier(
        materialize(features.join(positive_ids, "doc_id")), features
    )
    scored = features.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 equally weighted shards, and its shard after adding a 25th."""
    records = select_texts(read(spark, data_dir)).select(
        "doc_id",
        (octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(materialize(records), "doc_id", [1.0] * SHARDS)
    return assigned.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), [1.0] * (SHARDS + 1))
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    hex_digits = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read(spark, data_dir)).select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum similarity."""
    documents = read(spark, data_dir)
    leaks = find_leaks(documents, read(spark, data_dir, "benchmark")).groupBy(
        "doc_id", "text_hash"
    )
    summary = leaks.agg(
        collect_list("item_id").alias("items"), F.max("similarity").alias("similarity")
    )
    joined, leak = join_findings(documents, materialize(summary))
    items = coalesce(leak["items"], array())
    return joined.select(
        "doc_id",
        leak.isNotNull().alias("contaminated"),
        size(items).alias("n_items"),
        array_join(sort_array(items).cast("array<string>"), ",").alias("items"),
        coalesce(leak.similarity, lit(0.0)).alias("similarity"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier passage, and report the removals per document."""
    spans = col("cuts")
    return remove_repeated_passages(
        read(spark, data_dir).select("doc_id", "text"), report="cuts"
    ).select(
        "doc_id",
        (size(spans) > 0).alias("has_repeats"),
        size(spans).alias("n_passages"),
        aggregate(
            spans, lit(0), lambda acc, span: acc + span.end_word - span.first_word
        ).alias("n_removed_words"),
        sort_array(array_distinct(flatten(spans.source_ids))).alias("source_ids"),
        "text",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, and read them back."""
    archives = warc.write_warc(
        read(spark, data_dir, "pages"), scratch_folder(spark, "archives")
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.resolve_revisits(warc.read_warc(archives), **payload_cols)
    return records.select(
        "page_id",
        *payload_cols,
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the attention model, holding out 10%."""
    documents = read(spark, data_dir)
    held_out = in_fold(10, 0)
    subwords = read_subwords()
    encoded = encode_corpus(documents, subwords)
    model = train_language_model(encoded.filter(~held_out), subwords)
    baseline_scores = materialize_result(
        spark, lambda: unigram_scores(documents, documents.filter(~held_out))
    )
    scored, baseline = join_findings(score_corpus(encoded, model), baseline_scores)
    count_cols = (
        baseline[name].alias(name) for name in ("n_tokens", "n_known", "train_tokens")
    )
    score_cols = baseline.score.alias("base_score"), "score", "n_subwords"
    return scored.select("doc_id", held_out.alias("held_out"), *count_cols, *score_cols)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the example and the text restored from it."""
    return fill_in_middle(read(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("example", 256).alias("output_sha256"),
        sha2(restore_text(col("example"), col("form")), 256).alias("restored_sha256"),
    )


def chat_digests(chat_log: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and of the text included in the loss."""
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    loss_text = array_join("learnt_texts", "")
    return parse_formatted_chats(format_conversations(chat_log)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )
