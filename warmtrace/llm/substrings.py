"""Remove long passages that are exact or near duplicates of text in a document with a smaller id.

1. Link each compact window (see ``compact_windows``) to the first window with the same min-hash. This gives one link
   per window, so a passage that occurs in a third of all documents produces no more rows than any other.
2. Treat the links between two documents as intervals of start positions, and merge them across hash functions with a
   sweep line. A range in which enough intervals overlap becomes a candidate.
3. Verify the candidates against the words of the earlier document (see ``excerpts``).
4. The first document with a given min-hash may contain too little of a passage to pass verification. Windows that
   still have a retained word, and all windows that share their min-hashes, therefore get additional hash functions.
   The resulting windows are combined into LSH bands, and steps 1-3 are repeated with all min-hashes of a band as the
   key. A quotation or a loose variant of a passage rarely matches them all. The last band is the passage itself, so no
   exact duplicate is missed.

Each key is linked to a single source, so the work scales linearly with the corpus, however many variants a text has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    nullif,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from warmtrace.llm.batches import slice_batches
from warmtrace.llm.compact_windows import (
    WindowKeys,
    PassageMatchConfig,
    Shingles,
    band_keys,
    compact_windows,
    exact_keys,
    find_similar_passages,
)
from warmtrace.llm.corpus import quoted_columns, text_hash, select_texts, join_findings
from warmtrace.llm.crowds import salted_join, with_extremes
from warmtrace.llm.excerpts import TEXT_KEY, ChunkedTexts, WordSpan
from warmtrace.scratch import materialize, materialize_result
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_PASSAGES = PassageMatchConfig()

_KEY_SCHEMA = "doc long, text_hash long, signature long, place long"
_SOURCE_COLUMNS = ["source", "source_hash"]
_REPEAT_SCHEMA = """
    doc long, text_hash long, source long,
    first_word int, end_word int, start_byte int, end_byte int, similarity double
"""
_BLOCK_BITS = 10


def _pack_keys(
    batch: pa.RecordBatch, keys: WindowKeys, width: int, offsets: np.ndarray | int = 0
) -> pa.RecordBatch:
    """Pack each key's centre and relative bounds into one integer, because the key table is by far the largest."""
    centres = keys["centre"].astype(np.int64)
    packed_positions = (
        ((centres + offsets) * width + centres - keys["first"]) * width
        + centres
        - keys["last"]
    )
    id_columns = {name: batch[name].take(keys["text"]) for name in TEXT_KEY}
    return pa.record_batch(
        id_columns | {"signature": keys["signature"], "place": packed_positions}
    )


def _generate_window_keys(
    batches: Iterator[pa.RecordBatch], passages: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles = Shingles(batch["text"], passages.shingle_words)
        for seed in range(passages.n_hashes):
            yield _pack_keys(
                batch, compact_windows(shingles, seed, passages.width), passages.width
            )


def _generate_band_keys(
    batches: Iterator[pa.RecordBatch], passages: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield band keys for the passages of each excerpt that start between ``voted_first`` and ``voted_last``."""
    for batch in slice_batches(batches):
        shingles, offsets = (
            Shingles(batch["text"], passages.shingle_words),
            batch["first_word"].to_numpy(),
        )
        firsts, lasts = (
            batch[name].to_numpy() - offsets for name in ("voted_first", "voted_last")
        )
        shingles.narrow(firsts, lasts + passages.width)
        keys_by_band = [
            band_keys(shingles, band, passages) for band in range(passages.n_bands)
        ]
        keys_by_band.append(exact_keys(shingles, passages.width))
        keys = {
            name: np.concatenate([columns[name] for columns in keys_by_band])
            for name in keys_by_band[0]
        }
        yield _pack_keys(batch, keys, passages.width, offsets[keys["text"]])


def _match_excerpts(
    batches: Iterator[pa.RecordBatch], passages: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the passages of each ``text`` that match its source ``excerpt``, as ``_REPEAT_SCHEMA`` rows."""
    for batch in slice_batches(slice_batches(batches), by="excerpt"):
        target, source = (
            Shingles(batch[name], passages.shingle_words)
            for name in ("text", "excerpt")
        )
        pairs = range(batch.num_rows)
        if matches := [
            (i, *match)
            for i in pairs
            for match in find_similar_passages(target.of(i), source.of(i), passages)
        ]:
            rows, starts, ends, similarities = map(np.array, zip(*matches, strict=True))
            words = target.words
            word_offsets = batch["first_word"].to_numpy()[rows]
            byte_offsets = (
                batch["start_byte"].to_numpy()[rows] - words.text_bounds[rows]
            )
            span_columns = {
                "first_word": word_offsets + starts,
                "end_word": word_offsets + ends,
                "start_byte": byte_offsets + words.starts[words.bounds[rows] + starts],
                "end_byte": byte_offsets + words.ends[words.bounds[rows] + ends - 1],
            }
            id_columns = {
                name: batch[name].take(rows) for name in [*TEXT_KEY, "source"]
            }
            span_columns = {
                name: values.astype(np.int32) for name, values in span_columns.items()
            }
            yield pa.record_batch(
                id_columns | span_columns | {"similarity": similarities}
            )


def _link_shared_keys(keys: DataFrame, width: int) -> DataFrame:
    """Materialize keys shared by several documents, with the first document (``source``) and its centre (``at``)."""
    aggregates = {
        "origin": F.min(struct(*TEXT_KEY, "place")),
        "latest": F.max("doc"),
        "n_holders": count("*"),
    }

    def build_links() -> DataFrame:
        linked = with_extremes(materialize(keys), "signature", aggregates).filter(
            "latest > origin.doc"
        )
        return linked.selectExpr(
            *TEXT_KEY,
            f"int(place div {width * width}) as centre",
            f"int(centre - place div {width} % {width}) as first",
            f"int(centre - place % {width}) as last",
            "origin.doc as source",
            "origin.text_hash as source_hash",
            f"int(origin.place div {width * width}) as at",
            "n_holders > 2 as has_others",
        )

    return materialize_result(keys.sparkSession, build_links)


def _merge_link_ranges(
    links: DataFrame, by: Sequence[str], min_votes: int, *extra_aggs: Column
) -> DataFrame:
    """Merge links into ranges, computing ``extra_aggs``, and keep those where ``min_votes`` links overlap somewhere.

    A range covers the start positions from ``first`` to ``last``. The positions with enough votes lie between
    ``voted_first`` and ``voted_last``, and the source positions between ``source_first`` and ``source_last``.
    """
    window = Window.partitionBy(*by).orderBy("first", "last")
    preceding, cumulative = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    intervals = links.withColumns(
        {"reach": F.max("last").over(preceding), "voted": col("last")}
    )
    # Clipping each interval to its overlap with the preceding ones subtracts one vote from every position.
    for vote in range(1, min_votes):
        prev_max_end = col("reach") if vote == 1 else F.max("voted").over(preceding)
        intervals = intervals.withColumn(
            "voted", least("voted", coalesce(prev_max_end, col("first") - 1))
        )
    with_range_id = intervals.withColumn(
        "chain", count_if(expr("first > reach + 1")).over(cumulative)
    )
    bound_exprs = {
        "": ("first", "last"),
        "voted_": (
            "if(first <= voted, first, null)",
            "if(first <= voted, voted, null)",
        ),
        "source_": ("first + at - centre", "last + at - centre"),
    }
    min_aggs = (
        expr(f"min({first}) as {prefix}first")
        for prefix, (first, _) in bound_exprs.items()
    )
    max_aggs = (
        expr(f"max({last}) as {prefix}last")
        for prefix, (_, last) in bound_exprs.items()
    )
    return (
        with_range_id.groupBy(*by, "chain")
        .agg(*min_aggs, *max_aggs, *extra_aggs)
        .filter("voted_first is not null")
        .drop("chain")
    )


def _excerpt_range(
    names: Sequence[str], kind: str, margin: int, passages: PassageMatchConfig
) -> WordSpan:
    """Return the word span of passages starting in the ``kind`` range, with a margin for insertions and deletions."""
    return WordSpan(
        *names,
        col(f"{kind}first") - margin,
        col(f"{kind}last") + passages.min_words + margin,
    )


def _verified(
    candidates: DataFrame, excerpts: ChunkedTexts, passages: PassageMatchConfig
) -> DataFrame:
    """Verify each materialized candidate by comparing its text with the source excerpt."""
    margin = passages.margin
    spans = {
        "own": _excerpt_range(TEXT_KEY, "", margin, passages),
        "theirs": _excerpt_range(_SOURCE_COLUMNS, "source_", margin, passages),
    }
    fetched = excerpts.fetch(candidates.drop("voted_first", "voted_last"), spans)
    pairs = fetched.selectExpr(*TEXT_KEY, "source", "own.*", "theirs.text as excerpt")
    return materialize(
        pairs.mapInArrow(partial(_match_excerpts, passages=passages), _REPEAT_SCHEMA)
    )


def _filter_links_outside_spans(
    links: DataFrame, first: Column, last: Column, spans: DataFrame
) -> DataFrame:
    """Return the links not contained in any span. The columns of ``spans`` are the join keys, then its two bounds."""
    *join_keys, start_col, end_col = spans.columns
    blocks = sequence(
        shiftright(start_col, _BLOCK_BITS), shiftright(end_col, _BLOCK_BITS)
    )
    span = col("span")
    spans_by_block = spans.select(
        struct("*").alias("span"), explode(blocks).alias("block")
    )
    key_conditions = [
        *(col(name) == span[name] for name in join_keys),
        shiftright(first, _BLOCK_BITS) == col("block"),
    ]
    return links.join(
        spans_by_block,
        [*key_conditions, span[start_col] <= first, last <= span[end_col]],
        "anti",
    )


def _find_band_candidates(
    links: DataFrame,
    candidates: DataFrame,
    repeats: DataFrame,
    excerpts: ChunkedTexts,
    passages: PassageMatchConfig,
) -> DataFrame:
    """Find band candidates where enough windows cover a fully retained shingle and match documents not yet compared."""
    first = col("first")
    last = col("last")
    origin_cols = [*_SOURCE_COLUMNS, "at"]
    shingle_overlap = passages.shingle_words - 1
    removed_spans = materialize(
        _merge_repeats(repeats).select(*TEXT_KEY, "first_word", "end_word")
    )
    compared_spans = candidates.select(*TEXT_KEY, *_SOURCE_COLUMNS, "first", "last")
    unresolved_links = _filter_links_outside_spans(
        links.filter("doc > source"),
        first + shingle_overlap,
        last + passages.width,
        removed_spans,
    )
    unresolved_links = _filter_links_outside_spans(
        unresolved_links, first, when(~col("has_others"), last), compared_spans
    )
    unresolved_ranges = _merge_link_ranges(
        unresolved_links,
        TEXT_KEY,
        passages.min_votes,
        collect_list(struct(*origin_cols)).alias("origins"),
    )

    # An exact duplicate of an earlier text is never the first occurrence of a key.
    exact_spans = repeats.filter("similarity = 1").select(*removed_spans.columns)
    related_links = salted_join(
        links,
        materialize(unresolved_ranges.select(inline("origins")).distinct()),
        origin_cols,
    )
    ranges = _merge_link_ranges(
        _filter_links_outside_spans(
            related_links, first, last + passages.min_words, exact_spans
        ),
        TEXT_KEY,
        passages.min_votes,
    )
    ranges = materialize(ranges.select(*TEXT_KEY, "voted_first", "voted_last"))
    fetched = excerpts.fetch(
        ranges, {"own": _excerpt_range(TEXT_KEY, "voted_", 0, passages)}
    )
    keys = fetched.select(*ranges.columns, "own.*").mapInArrow(
        partial(_generate_band_keys, passages=passages), _KEY_SCHEMA
    )

    band_links = _filter_links_outside_spans(
        _link_shared_keys(keys, passages.width).filter("doc > source"),
        last + shingle_overlap,
        first + passages.width,
        removed_spans,
    )
    # A source has the first occurrence of only some of a passage's keys, so widen their intervals to let them merge.
    widened_bounds = {
        "first": first - passages.min_words,
        "last": last + passages.min_words,
    }
    return materialize(
        _merge_link_ranges(
            _filter_links_outside_spans(
                band_links, last, first, compared_spans
            ).withColumns(widened_bounds),
            TEXT_KEY + _SOURCE_COLUMNS,
            1,
        )
    )


def _search_repeats(texts: DataFrame, passages: PassageMatchConfig) -> DataFrame:
    links = _link_shared_keys(
        texts.select(*TEXT_KEY, "text").mapInArrow(
            partial(_generate_window_keys, passages=passages), _KEY_SCHEMA
        ),
        passages.width,
    )
    shared_ranges = _merge_link_ranges(links, TEXT_KEY, passages.min_votes)
    excerpts = ChunkedTexts.store(
        texts,
        shared_ranges,
        _excerpt_range(TEXT_KEY, "", passages.margin, passages),
        passages.min_words,
    )
    candidates = materialize(
        _merge_link_ranges(
            links.filter("doc > source"), TEXT_KEY + _SOURCE_COLUMNS, passages.min_votes
        )
    )
    repeats = _verified(candidates, excerpts, passages)
    band_candidates = _find_band_candidates(
        links, candidates, repeats, excerpts, passages
    )
    return repeats.union(_verified(band_candidates, excerpts, passages))


def _merge_repeats(repeats: DataFrame) -> DataFrame:
    """Merge overlapping repeats, ignoring any contained in another. For identical spans, keep the earliest source."""
    window = Window.partitionBy(*TEXT_KEY).orderBy(
        "first_word", desc("end_word"), "source", desc("similarity")
    )
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_repeats = repeats.withColumn(
        "reached", coalesce(prev_max_end, lit(-1))
    ).filter("end_word > reached")
    passage_id = count_if(expr("first_word > reached")).over(window)
    grouped = maximal_repeats.withColumn("passage", passage_id).groupBy(
        *TEXT_KEY, "passage"
    )
    return grouped.agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("start_byte").alias("start_byte"),
        F.max("end_byte").alias("end_byte"),
        F.min("similarity").alias("similarity"),
        sort_array(collect_set("source")).alias("source_ids"),
    ).drop("passage")


def _surrogate_id(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 2).bitwiseOR(1 << 62)


def find_repeated_passages(
    documents: DataFrame, passages: PassageMatchConfig = DEFAULT_PASSAGES
) -> DataFrame:
    """Find and materialize passages duplicated from a document with a smaller id, merging any that overlap.

    Returns ``doc_id``, ``text_hash``, ``first_word``, ``end_word``, ``start_byte``, ``end_byte`` (zero-based, end
    exclusive), the minimum ``similarity`` of the merged matches, and the ``source_ids`` of the earlier documents.

    Rows that share an id count as one document, and repeats within a document are ignored. A row with a null id gets a
    surrogate id above 2**62 derived from its text, so it sorts last. Null texts, short texts and empty input produce no
    passages. A very long text is loaded whole by one task and uses about twenty times its size in memory.
    """
    doc_id = coalesce(col("doc_id").cast("long"), _surrogate_id(text_hash())).alias(
        "doc"
    )
    texts = select_texts(documents, text_hash(), doc_id)
    repeats = materialize_result(
        documents.sparkSession, lambda: _merge_repeats(_search_repeats(texts, passages))
    )
    return repeats.select(
        nullif("doc", _surrogate_id(col("text_hash"))).alias("doc_id"),
        *repeats.columns[1:],
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans.end_byte)
    ends = concat(spans.start_byte, array(octet_length(text)))

    def extract_retained_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Wrap the text in an array so that it is cast to binary once rather than once per span.
    return array_join(
        flatten(transform(array(text.cast("binary")), extract_retained_segments)), ""
    )


def remove_repeated_passages(
    documents: DataFrame,
    passages: PassageMatchConfig = DEFAULT_PASSAGES,
    report: str | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from ``text``, preserving all other bytes, rows and columns.

    A fully duplicated document is left blank. ``report`` names an optional column listing each row's removed spans.
    """

    def find_spans_by_document() -> DataFrame:
        repeats = find_repeated_passages(documents, passages)
        sorted_spans = sort_array(collect_list(struct(*repeats.columns[2:])))
        return repeats.groupBy("doc_id", "text_hash").agg(sorted_spans.alias("cuts"))

    joined, finding = join_findings(
        documents, materialize_result(documents.sparkSession, find_spans_by_document)
    )
    text = when(finding.isNull(), col("text")).otherwise(
        _remove_spans(col("text"), finding.cuts)
    )
    report_cols = {report: coalesce(finding.cuts, array())} if report else {}
    return joined.withColumns({"text": text, **report_cols}).select(
        *quoted_columns(documents.drop(*report_cols)), *report_cols
    )
