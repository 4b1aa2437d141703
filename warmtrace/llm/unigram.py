"""A unigram model, used as a baseline for the language model.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are sent to every task,
which resolves most tokens and all hot keys without a shuffle. The remaining tokens are joined with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, length, lit

from warmtrace.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    slice_batches,
    sum_segments,
)
from warmtrace.llm.corpus import text_hash, select_texts
from warmtrace.scratch import materialize
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

SMOOTHING = 0.1

# Limits on the words sent to every task: the maximum number of words and the maximum bytes per word.
FREQUENT_WORDS, _FREQUENT_BYTES = 100_000, 32

_SLICE_BYTES = 8 << 20
_PARTIAL_SCORE_SCHEMA = "doc_id long, text_hash long, n_words long, n_known long, logs double, rare array<binary>"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        vocab, word_ids = TokenizedTexts(pc.ascii_lower(batch["text"])).vocabulary()
        yield pa.record_batch(
            {"word": vocab.cast(pa.binary()), "n": np.bincount(word_ids)}
        )


def _score_frequent(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table, smoothing: float
) -> Iterator[pa.RecordBatch]:
    vocab = frequent["word"].combine_chunks().cast(pa.large_binary())
    log_counts = np.append(np.log10(frequent["n"].to_numpy() + smoothing), 0.0)
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        tokens = words.strings()
        word_ids = pc.index_in(tokens, vocab).fill_null(-1).to_numpy()
        n_rare = words.per_text(word_ids < 0)
        rare_words = tokens.filter(word_ids < 0).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_words": words.counts,
                "n_known": words.counts - n_rare,
                "logs": sum_segments(log_counts[word_ids], words.bounds, np.float64),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(n_rare).astype(np.int32), rare_words
                ),
            }
        )


def word_counts(documents: DataFrame) -> DataFrame:
    """Return each ``word``, as ASCII-lowercased bytes, with its occurrence count ``n``."""
    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(_count_words, "word binary, n long")
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def unigram_scores(
    documents: DataFrame,
    train_df: DataFrame,
    smoothing: float = SMOOTHING,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Score each distinct document: ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known``, ``train_tokens``, ``score``.

    A text's tokens are its words plus one end-of-sequence (EOS) token. The score sums log10((c + s) / (N + s (V + 1)))
    over them, where c is the token's count in ``train_df``, N the total number of training tokens, V the vocabulary
    size and s the smoothing constant. A null text has only the EOS token. If ``train_df`` is empty, every token is out
    of vocabulary and all scores are 0.
    """
    counts = materialize(word_counts(train_df))
    n_eos = train_df.count()
    # Bucket words by the bit length of their count, which gives at most 64 buckets.
    bucket = length(F.bin("n"))
    buckets = counts.groupBy(bucket.alias("band")).agg(count("*"), F.sum("n")).collect()
    n_tokens = n_eos + sum(n for _, _, n in buckets)
    vocab_size = bool(n_eos) + sum(size for _, size, _ in buckets)
    top_buckets = [
        bits
        for bits, _, _ in buckets
        if sum(size for other_bits, size, _ in buckets if other_bits >= bits)
        <= frequent_words
    ]
    frequent = counts.filter(
        bucket.isin(top_buckets) & (length("word") <= _FREQUENT_BYTES)
    ).toArrow()

    score_partition = partial(_score_frequent, frequent=frequent, smoothing=smoothing)
    frequent_scores = materialize(
        select_texts(documents, text_hash()).mapInArrow(
            score_partition, _PARTIAL_SCORE_SCHEMA
        )
    )
    rare_words = frequent_scores.select(
        "doc_id", "text_hash", explode("rare").alias("word")
    ).join(counts, "word", "left")
    rare_words = rare_words.selectExpr(
        "doc_id", "text_hash", "n", f"log10(coalesce(n, 0) + {smoothing!r}d) as logs"
    )
    partial_scores = frequent_scores.drop("rare").unionByName(
        rare_words, allowMissingColumns=True
    )
    # Duplicate rows each contribute their partial scores, so divide by the number of copies.
    n_copies = count("n_words")
    n_known = (F.sum("n_known") + count("n")) / n_copies
    log_count_sum = F.sum("logs") / n_copies
    doc_length = F.max("n_words") + 1
    log_normalizer = math.log10(n_tokens + smoothing * (vocab_size + 1))
    return partial_scores.groupBy("doc_id", "text_hash").agg(
        doc_length.alias("n_tokens"),
        (n_known + int(n_eos > 0)).cast("long").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum + math.log10(n_eos + smoothing) - doc_length * log_normalizer
        ).alias("score"),
    )
