"""Fetch excerpts without shuffling full texts: spans that may be needed are materialized once, in chunks of words.

Texts are keyed by ``doc`` and ``text_hash``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from warmtrace.llm.batches import TokenizedTexts, slice_batches
from warmtrace.llm.crowds import salted_join
from warmtrace.operators.columns import alias_columns, evaluate_once
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.scratch import materialize
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

TEXT_KEY = ["doc", "text_hash"]
_CHUNK_KEY = [*TEXT_KEY, "chunk"]


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Extract the requested chunks, keeping trailing whitespace so adjacent chunks concatenate to the original text."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        requested_chunks = batch["chunks"]
        row_indices, chunk_ids = (
            pc.list_parent_indices(requested_chunks).to_numpy(),
            requested_chunks.flatten().to_numpy(),
        )
        in_bounds = chunk_ids * size < words.counts[row_indices]
        row_indices, chunk_ids = row_indices[in_bounds], chunk_ids[in_bounds]
        first_words, word_starts = words.bounds[
            row_indices
        ] + chunk_ids * size, np.append(words.starts, len(words.data))
        chunk_ends = np.minimum(
            word_starts.take(first_words + size, mode="clip"),
            words.text_bounds[row_indices + 1] - 1,
        )
        data = words.data.tobytes()
        texts = pa.array(
            [
                data[start:end]
                for start, end in zip(
                    word_starts[first_words].tolist(), chunk_ends.tolist()
                )
            ],
            pa.string(),
        )
        chunk_cols = {
            "chunk": chunk_ids,
            "start_byte": word_starts[first_words] - words.text_bounds[row_indices],
            "text": texts,
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in TEXT_KEY} | chunk_cols
        )


@dataclass(frozen=True)
class WordSpan:
    """The word range ``[first, end)`` of a text. ``doc`` and ``text_hash`` are the names of its key columns."""

    doc: str
    text_hash: str
    first: Column
    end: Column

    def chunks(self, size: int) -> Column:
        return sequence(
            *(
                (greatest(word_index, lit(0)) / size).cast("int")
                for word_index in (self.first, self.end - 1)
            )
        )


@dataclass(frozen=True)
class ChunkedTexts:
    """A materialized table of ``chunks`` of ``size`` words."""

    chunks: DataFrame
    size: int

    @classmethod
    def store(
        cls, texts: DataFrame, df: DataFrame, span: WordSpan, size: int
    ) -> ChunkedTexts:
        """Materialize the chunks that overlap ``span`` in any row of ``df``. No other step reads the texts."""
        chunk_keys = df.select(
            span.doc, span.text_hash, explode(span.chunks(size))
        ).toDF(*_CHUNK_KEY)
        requested_chunks = materialize(
            chunk_keys.groupBy(*TEXT_KEY).agg(
                sort_array(collect_set("chunk")).alias("chunks")
            )
        )
        matched_texts = texts.select(*TEXT_KEY, "text").join(
            broadcast_if_small(requested_chunks), TEXT_KEY
        )
        schema = "doc long, text_hash long, chunk int, start_byte long, text string"
        chunks = materialize(
            matched_texts.mapInArrow(partial(_split_into_chunks, size=size), schema)
        )
        # Only duplicate input rows produce duplicate chunks. Checking the keys is cheaper than shuffling the text.
        duplicates = chunks.groupBy(*_CHUNK_KEY).count().filter("count > 1")
        return cls(
            chunks if duplicates.isEmpty() else materialize(chunks.distinct()), size
        )

    def fetch(self, df: DataFrame, spans: Mapping[str, WordSpan]) -> DataFrame:
        """Add a struct of ``first_word``, ``start_byte`` and ``text`` per span to a materialized table of distinct rows.

        Spans are widened to chunk boundaries. If chunks are missing, a span is narrowed to the contiguous run around
        its middle chunk. A salted join replicates heavily requested chunks to avoid skew.
        """
        request_structs = (
            struct(lit(name), span.doc, span.text_hash, span.chunks(self.size))
            for name, span in spans.items()
        )
        request_type = (
            "struct<name: string, doc: long, text_hash: long, chunks: array<int>>"
        )
        requests = df.select(
            struct("*").alias("row"),
            inline(array(*(request.cast(request_type) for request in request_structs))),
        )
        requests = requests.withColumn("chunk", explode("chunks")).drop("chunks")
        fetched = salted_join(requests, self.chunks, _CHUNK_KEY, shuffled=True)

        def collect_chunks(name: str) -> Column:
            span_chunk = when(
                col("name") == name, struct("chunk", "start_byte", "text")
            )
            return sort_array(collect_list(span_chunk)).alias(name)

        result = (
            fetched.groupBy("row")
            .agg(*map(collect_chunks, spans))
            .select("row.*", *spans)
        )
        for name, span in spans.items():
            middle_chunk = ((span.first + span.end) / (2 * self.size)).cast("int")
            result = result.withColumn(
                "_skipped",
                evaluate_once(
                    middle_chunk + 1 - array_position(col(name).chunk, middle_chunk)
                ),
            )
            result = result.withColumn(
                name,
                evaluate_once(
                    F.filter(name, lambda x, i: x.chunk - i == col("_skipped"))
                ),
            )
            first_chunk = get(name, 0)
            text = array_join(col(name).text, "")
            excerpt = {
                "first_word": first_chunk.chunk * self.size,
                "start_byte": first_chunk.start_byte,
                "text": text,
            }
            result = (
                result.filter(F.size(name) > 0)
                .withColumn(name, struct(*alias_columns(excerpt)))
                .drop("_skipped")
            )
        return result
