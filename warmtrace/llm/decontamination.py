"""Detect benchmark contamination in a corpus with sliding-window SimHash, using only Spark SQL functions.

1. Windowing: each item's length is rounded down to a window *shape* of four or six strides of 1, 2, 4, 8 or 16 words.
   Documents get a window of each shape at every stride and items at every word, so a copy of an item always shares a
   window with it.
2. Fingerprinting: a window's SimHash is the bitwise majority of its bigram hashes. The counts for all 64 bits are
   stored as bit planes and added with bitwise operations. Windows with the same start share one running sum.
3. Multi-index hashing: fingerprints are split into enough blocks that any two within the Hamming radius differ by at
   most one bit in some block. The index holds each item block and all its one-bit variants, so no such pair is missed
   (Norouzi et al. 2012). Up to a radius of 3 some block matches exactly, which makes the index 17 times smaller and
   suits a large benchmark.
4. Verification: a candidate gives the item's approximate start. Each nearby passage that begins and ends with shingles
   of the item is scored exactly, so the words surrounding a shortened or lengthened copy do not affect its similarity.

An item shorter than a shingle has one window and one shingle, both spanning the whole item.

The corpus is fingerprinted once and never shuffled by window: the index is broadcast one bounded-size shard at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from warmtrace.llm.corpus import text_hash, select_texts, join_findings, drop_rejected
from warmtrace.operators.columns import evaluate_once
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.scratch import materialize, materialize_result

RADIUS, SHINGLE_WORDS, MIN_SIMILARITY = 9, 5, 0.8

# Index rows per broadcast shard, at about 50 bytes each.
INDEX_ROWS = 2_000_000

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words, so each character counts as a word.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = f"[[a-z][{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_LETTER}]"
_FEWEST_STRIDES = 4
_MOST_STRIDES = 6
_TOP_LEVEL = 4
_MIN_BLOCKS = 4
# Number of hashes added to the running sum per step, and number that fit in one generated method.
_ADDED_HASHES, _METHOD_HASHES = 8, 16
# Long texts are processed in overlapping segments to bound the row size.
_SEGMENT_WORDS = 4096


def _tokenize() -> Column:
    return regexp_extract_all(lower(upper("text")), lit(_WORD_PATTERN), 0)


def _shingle_size(shingle_words: int) -> Column:
    return least("item.n_words", lit(shingle_words))


def _shingles(words_col: str, shingle_words: int) -> Column:
    size = _shingle_size(shingle_words)

    def build_shingle(start: Column) -> Column:
        return concat_ws(
            " ",
            *(
                when(offset < size, get(words_col, start + offset))
                for offset in range(shingle_words)
            ),
        )

    return transform(
        sequence(lit(0), greatest(F.size(words_col) - size, lit(0))), build_shingle
    )


def _window_shape(n_bigrams: Column) -> Column:
    """Return the ``width`` and ``stride``, in bigrams, of the widest window that fits an item at any alignment."""
    level = sum(
        (n_bigrams + 1 >= (_FEWEST_STRIDES + 1) << shift).cast("int")
        for shift in range(1, _TOP_LEVEL + 1)
    )
    stride = F.pow(2, level).cast("int")
    max_strides = (floor((n_bigrams + 1) / stride) - 1).cast("int")
    n_strides = when(max_strides >= _MOST_STRIDES, _MOST_STRIDES).otherwise(
        least(max_strides, lit(_FEWEST_STRIDES))
    )
    return struct((n_strides * stride).alias("width"), stride.alias("stride"))


def _add_bit_planes(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Build SQL that adds two numbers given as bit planes, least significant first. ``left`` must not be shorter."""
    planes = [f"{left[0]} ^ {right[0]}"]
    carry = f"({left[0]} & {right[0]})"
    for a, b in zip_longest(left[1:], right[1:]):
        planes.append(f"{a} ^ {b} ^ {carry}" if b else f"{a} ^ {carry}")
        carry = f"({a} & {b} | {carry} & ({a} | {b}))" if b else f"({a} & {carry})"
    return [*planes, carry]


def _bit_counts_sql(values: Sequence[str]) -> list[str]:
    """Build SQL for the bit planes that count how many of the given longs have each of the 64 bits set."""
    if len(values) == 1:
        return list(values)
    mid = (len(values) + 1) // 2
    return [
        f"({plane})"
        for plane in _add_bit_planes(
            _bit_counts_sql(values[:mid]), _bit_counts_sql(values[mid:])
        )[: len(values).bit_length()]
    ]


def _exceeds_limit_sql(planes: Sequence[str], limit: int) -> str:
    """Build SQL for a mask of the bits whose count exceeds ``limit``. The most significant differing plane decides."""
    mask_sql = "0L"
    for bit, plane in enumerate(planes):
        mask_sql = f"({plane} {'&' if limit >> bit & 1 else '|'} {mask_sql})"
    return mask_sql


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Make Spark generate a separate method for downstream operators. The JVM does not JIT-compile very long ones."""
    return df.select(inline(array(struct("*"))))


def _window_starts(
    df: DataFrame, stride: int, max_width: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Emit a row for every ``stride``-th bigram: its ``segment``, the segment's ``hashes`` and its offset ``at``."""
    segments_sql = f"explode(case when size(words) > 1 then sequence(0, size(words) - 2, {_SEGMENT_WORDS}) end)"
    n_bigrams_sql = f"least(size(words) - segment - 1, {_SEGMENT_WORDS + max_width})"
    bigrams_sql = f"struct(slice(words, segment + 1, {n_bigrams_sql}) as firsts, slice(words, segment + 2, {n_bigrams_sql}) as seconds)"
    df = df.withColumn("segment", expr(segments_sql)).selectExpr(
        "*", f"inline(array({bigrams_sql}))"
    )
    df = df.selectExpr(
        *keep_cols,
        "segment",
        "zip_with(firsts, seconds, (a, b) -> xxhash64(a, b)) as hashes",
    )
    return df.selectExpr(
        "*",
        f"explode(sequence(0, least(size(hashes), {_SEGMENT_WORDS}) - 1, {stride})) as at",
    )


def _pair_fingerprints(
    df: DataFrame, strides: Mapping[int, int], keep_cols: Sequence[str]
) -> DataFrame:
    """Accumulate the bit counts of the bigram hashes from each window start, emitting a fingerprint at each width."""
    widths = sorted(strides)
    df = _window_starts(df, math.gcd(*strides.values()), widths[-1], keep_cols)
    passthrough_cols, sum_cols = df.columns, []
    for start, end in pairwise(sorted({*range(0, widths[-1], _ADDED_HASHES), *widths})):
        if start % _METHOD_HASHES == 0:
            df = _split_codegen_method(df)
        hash_exprs = {
            f"hash_{offset}": f"coalesce(get(hashes, at + {offset}), 0L)"
            for offset in range(start, end)
        }
        count_exprs = {
            f"added_{bit}": plane
            for bit, plane in enumerate(_bit_counts_sql(list(hash_exprs)))
        }
        planes = (
            _add_bit_planes(
                *sorted([sum_cols, list(count_exprs)], key=len, reverse=True)
            )
            if sum_cols
            else list(count_exprs)
        )
        sum_exprs = {
            f"plane_{bit}": plane
            for bit, plane in enumerate(planes[: end.bit_length()])
        }
        for carried_cols, new_exprs in (
            (sum_cols, hash_exprs),
            (sum_cols, count_exprs),
            ([], sum_exprs),
        ):
            df = df.selectExpr(
                *passthrough_cols,
                *carried_cols,
                *(f"{sql} as {name}" for name, sql in new_exprs.items()),
            )
        sum_cols = list(sum_exprs)
        if end in strides:
            df = df.selectExpr(
                "*", f"{_exceeds_limit_sql(sum_cols, end // 2)} as of_{end}"
            )
            passthrough_cols = [*passthrough_cols, f"of_{end}"]

    def lookup_by_shape(values: Sequence[int]) -> str:
        return f"array({', '.join(map(str, values))})[shape]"

    explode_sql = f"posexplode(array({', '.join(f'of_{width}' for width in widths)})) as (shape, fingerprint)"
    windows = df.selectExpr(
        *keep_cols, "segment + at as start", "size(hashes) - at as room", explode_sql
    )
    windows = windows.selectExpr("*", f"{lookup_by_shape(widths)} as width")
    is_valid_window = f"start & {lookup_by_shape([strides[width] - 1 for width in widths])} = 0 and width <= room"
    return _split_codegen_method(
        windows.filter(is_valid_window).select(
            *keep_cols, "start", "width", "fingerprint"
        )
    )


def window_fingerprints(
    df: DataFrame, strides: Mapping[int, int], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each row's ``words`` into windows, each with its ``start``, ``width`` and ``fingerprint``.

    ``strides`` maps each width, in bigrams, to a power-of-two stride; windows start at its multiples. A window of
    width 0 is a single word, and its fingerprint is that word's hash.
    """
    words = df.select(*keep_cols, posexplode("words"))
    unigrams = words.selectExpr(
        *keep_cols, "pos as start", "0 as width", "xxhash64(col) as fingerprint"
    )
    bigram_strides = {width: stride for width, stride in strides.items() if width}
    windows = (
        _pair_fingerprints(df, bigram_strides, keep_cols)
        if bigram_strides
        else unigrams.limit(0)
    )
    return windows.union(unigrams) if 0 in strides else windows


def _block_keys(radius: int, for_index: bool) -> Column:
    """Explode ``fingerprint`` into a join key per block, plus one-bit variants for the index if ``radius`` needs them."""
    n_blocks = max(radius // 2 + 1, _MIN_BLOCKS)
    include_bit_flips = for_index and radius >= n_blocks
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    keys = []
    for block, (low, high) in enumerate(pairwise(bounds)):
        value = f"shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L"
        key = f"(shiftleft(bigint(width), 40) | {block << 32}L | {value})"
        keys += [
            key,
            *(f"{key} ^ {1 << bit}L" for bit in range(high - low) if include_bit_flips),
        ]
    return expr(f"explode(array({', '.join(keys)}))")


def find_candidates(
    texts: DataFrame,
    items: DataFrame,
    radius: int = RADIUS,
    index_rows: int = INDEX_ROWS,
) -> Iterator[DataFrame]:
    """Yield ``doc_id``, ``text_hash``, ``item`` and ``first_word`` for windows within ``radius`` bits of an item's.

    ``items`` is a materialized table of distinct ``item`` keys and their ``words``. One DataFrame is yielded per index
    shard. Evaluate them sequentially: a single plan containing all of them would broadcast the whole index at once.
    """
    item_shapes = items.select(
        "item", "words", _window_shape(F.size("words") - 1).alias("own")
    )
    strides = dict(item_shapes.select("own.*").distinct().collect())
    doc_key_cols = ["doc_id", "text_hash"]
    doc_windows = window_fingerprints(
        texts.withColumn("words", _tokenize()), strides, doc_key_cols
    )
    item_windows = window_fingerprints(
        item_shapes, dict.fromkeys(strides, 1), ["item", "own"]
    ).filter("width = own.width")
    item_windows = materialize(
        item_windows.selectExpr("item", "start as offset", "width", "fingerprint")
    )
    index = item_windows.select(
        "item",
        "offset",
        col("fingerprint").alias("sought"),
        _block_keys(radius, True).alias("key"),
    )

    n_shards = max(math.ceil(index.count() / index_rows), 1)
    probes = (materialize(doc_windows) if n_shards > 1 else doc_windows).withColumn(
        "key", _block_keys(radius, False)
    )
    # Match very short items exactly: no edited copy is similar enough, and near matches give too many false positives.
    is_within_radius = (
        f"bit_count(fingerprint ^ sought) <= if(width < {_FEWEST_STRIDES}, 0, {radius})"
    )
    for shard_id in range(n_shards):
        shard = index.filter(pmod(xxhash64("item", "offset"), n_shards) == shard_id)
        matches = probes.join(broadcast(shard), "key").filter(is_within_radius)
        yield matches.selectExpr(
            *doc_key_cols, "item", "greatest(start - offset, 0) as first_word"
        )


def _with_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``shingles``, and weight ``discounts`` of ``1 - 1 / n`` for those shared by ``n`` items."""
    item_shingles = items.select(
        "item",
        evaluate_once(array_distinct(_shingles("words", shingle_words))).alias(
            "shingles"
        ),
    )
    exploded = item_shingles.select("item", explode("shingles").alias("shingle"))
    shared_counts = materialize(exploded.groupBy("shingle").count().filter("count > 1"))
    discount_list = sort_array(
        collect_list(struct("shingle", (1 - 1 / col("count")).alias("amount")))
    )
    discounts = (
        exploded.join(shared_counts, "shingle")
        .groupBy("item")
        .agg(discount_list.alias("discounts"))
    )
    return materialize(item_shingles.join(discounts, "item", "left"))


def _weighted_jaccard() -> Column:
    def sum_discounts(discounts: Column) -> Column:
        return coalesce(
            aggregate(discounts.amount, lit(0.0), lambda acc, amount: acc + amount),
            lit(0.0),
        )

    n_shared = F.size(array_intersect("found", "shingles"))
    intersection_weight = n_shared - sum_discounts(
        F.filter(
            "discounts", lambda discount: array_contains("found", discount.shingle)
        )
    )
    return intersection_weight / (
        F.size("shingles")
        + F.size("found")
        - n_shared
        - sum_discounts(col("discounts"))
    )


def _explode_subpassages(
    passages: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Explode each ``passage`` into spans from the start of any run of matching ``shingles`` to the end of any run.

    No other span can be more similar. Each span has its own ``first_word``, ``n_words`` and shingles in ``found``.
    """
    df = passages.withColumn(
        "in_order", evaluate_once(_shingles("passage", shingle_words))
    )
    # Prune early: the similarity of the shared shingles alone is an upper bound for every span.
    df = df.withColumn("found", evaluate_once(array_intersect("in_order", "shingles")))
    df = df.filter((F.size("found") > 0) & (_weighted_jaccard() >= min_similarity))
    df = df.withColumn(
        "shared",
        evaluate_once(
            expr("transform(in_order, shingle -> array_contains(found, shingle))")
        ),
    )

    def find_run_boundaries(direction: int) -> Column:
        is_boundary = f"shared[i] and get(shared, i + {direction}) is not true"
        return evaluate_once(
            expr(f"filter(sequence(0, size(shared) - 1), i -> {is_boundary})")
        )

    df = (
        df.withColumn("lasts", find_run_boundaries(1))
        .withColumn("firsts", find_run_boundaries(-1))
        .withColumn("first", explode("firsts"))
    )
    df = df.withColumn("last", explode("lasts")).filter("last >= first")
    n_shingles = col("last") - col("first") + 1
    df = df.withColumn(
        "found",
        evaluate_once(
            array_distinct(F.slice("in_order", col("first") + 1, n_shingles))
        ),
    )
    n_words = n_shingles + _shingle_size(shingle_words) - 1
    return df.withColumns(
        {"first_word": expr("first_word + first"), "n_words": n_words}
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Locate the best match of each benchmark item (``item_id``, ``text``) in every document that contains it.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``. Words are
    case-insensitive runs of letters and digits. Similarity is the weighted Jaccard index of the shingle sets: a shingle
    shared by ``n`` items, such as part of a question template, has weight ``1 / n``, and all others have weight 1.

    Verbatim copies are always found; edited copies are found if a window's fingerprint stays within ``radius`` bits.
    Every item with at least one word is searched for, however short or common; null texts have no words. Duplicate
    rows in either input count once, and ids may be null. An empty input gives an empty result. A single task holds all
    the words of a very long text in memory, at about twenty times the text's size.
    """
    tokenized_items = benchmark.select(
        "item_id", evaluate_once(_tokenize()).alias("words")
    ).filter(F.size("words") > 0)
    tokenized_items = materialize(
        tokenized_items.withColumn(
            "item", struct(xxhash64("words"), F.size("words").alias("n_words"))
        )
    )
    items = materialize(tokenized_items.select("item", "words").distinct())
    texts = select_texts(documents, text_hash())

    candidates = reduce(
        DataFrame.union,
        map(materialize, find_candidates(texts, items, radius, index_rows)),
    )
    positions = collect_set(struct("item", "first_word")).alias("places")
    candidate_docs, finding = join_findings(
        texts, materialize(candidates.groupBy("doc_id", "text_hash").agg(positions))
    )
    candidate_docs = (
        candidate_docs.filter(finding.isNotNull())
        .withColumn("words", _tokenize())
        .select("*", inline(finding.places))
    )
    # A copy with more inserted words than this margin falls below the similarity threshold.
    item_length = col("item.n_words")
    margin = least(
        ceil(try_divide(item_length, lit(min_similarity))) - item_length,
        F.size("words"),
    ).cast("int")
    start = greatest(col("first_word") - margin, lit(0))
    passage = F.slice(
        "words", start + 1, col("first_word") + item_length + margin - start
    ).alias("passage")
    passages = candidate_docs.select(
        "doc_id", "text_hash", "item", start.alias("first_word"), passage
    )

    candidate_pairs = materialize(passages).join(
        broadcast_if_small(_with_shingle_weights(items, shingle_words)), "item"
    )
    candidate_pairs = _explode_subpassages(
        candidate_pairs, shingle_words, min_similarity
    )
    verified = candidate_pairs.withColumn(
        "similarity", evaluate_once(_weighted_jaccard())
    ).filter(col("similarity") >= min_similarity)
    verified = materialize(
        verified.select(*candidates.columns, "n_words", "similarity")
    )
    span = struct("first_word", "n_words")
    best_matches = verified.groupBy("doc_id", "text_hash", "item").agg(
        min_by(span, struct(-col("similarity"), span)).alias("place"),
        F.max("similarity").alias("similarity"),
    )
    item_ids = materialize(tokenized_items.select("item", "item_id").distinct())
    leaks = best_matches.join(broadcast_if_small(item_ids), "item")
    return leaks.select("doc_id", "text_hash", "item_id", "place.*", "similarity")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    radius: int = RADIUS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a benchmark item, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        leaks = find_leaks(documents, benchmark, radius, min_similarity=min_similarity)
        return leaks.select("doc_id", "text_hash").distinct()

    return drop_rejected(
        documents, materialize_result(documents.sparkSession, find_contaminated_keys)
    )
