"""Near-duplicate detection using SimHash (Charikar 2002) and an anchor-point similarity join (Afrati et al. 2014).

The anchors are the codewords of a Hamming code, which has covering radius 1: every bit string is within one bit of
exactly one anchor. Each fingerprint is replicated to every anchor within 1 + ``max_distance`` bits, which includes the
nearest anchor of every possible match. At each anchor, it is compared only with the fingerprints nearest that anchor.

A code of order ``r`` is ``2**r - 1`` bits long. Fingerprints are XOR-folded to that length, which never increases
Hamming distance, so no match is missed. At distance 2, order 5 has 2**26 anchors and 156 replicas per fingerprint;
order 6 has 2**57 anchors and 652 replicas, and at most 128 fingerprints share the same nearest anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
)

from warmtrace.llm.batches import TokenizedTexts, concat_ranges, slice_batches
from warmtrace.llm.components import connected_components
from warmtrace.llm.corpus import (
    quoted_columns,
    text_hash,
    select_texts,
    unique_column_name,
    join_findings,
)
from warmtrace.operators.columns import create_local_dataframe
from warmtrace.operators.skew import broadcast_if_small
from warmtrace.scratch import materialize, materialize_result
from warmtrace.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 2, 42

_COVERING_RADIUS = 1
# Above this many fingerprints, order-5 anchor buckets grow too large and order 6 finds the same pairs more cheaply.
_HOT_BUCKET_FLAG = 1 << 31
_MAX_OFFSETS = 1_000_000

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each consecutive group of hashes, return the bits that are set in more than half of the group."""
    bin_offsets = 256 * np.repeat(np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        joined, word_offsets = words.joined()
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingle_starts = concat_ranges(words.bounds[:-1], counts)
        shingle_ends = np.minimum(
            shingle_starts + shingle_words, np.repeat(words.bounds[1:], counts)
        )
        text, hash_fn = joined.tobytes(), xxhash.xxh64_intdigest
        spans = zip(
            word_offsets[shingle_starts].tolist(),
            (word_offsets[shingle_ends] - 1).tolist(),
            strict=True,
        )
        hashes = np.array(
            [hash_fn(text[start:stop], HASH_SEED) for start, stop in spans], np.uint64
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(_majority_bits(hashes, counts))
        )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint`` (bitwise majority of its XXH64 shingle hashes).

    A-Z is lowercased first. A text shorter than a shingle counts as one shingle; one with no words has fingerprint 0.
    """
    map_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_texts(documents, text_hash()).mapInArrow(
        map_fn, "doc_id long, text_hash long, fingerprint long"
    )


def _xor_fold(fingerprint: Column, length: int) -> Column:
    parts = [shiftrightunsigned(fingerprint, shift) for shift in range(0, 64, length)]
    return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
        (1 << length) - 1
    )


def _syndrome(bits: Column, order: int) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits. Codewords have syndrome 0."""
    parity_masks = [
        sum(1 << pos - 1 for pos in range(1, 1 << order) if pos >> bit & 1)
        for bit in range(order)
    ]
    return sum(
        bit_count(bits.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(parity_masks)
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, code_order: int = 5
) -> DataFrame:
    """Return all pairs ``left < right`` within ``max_distance`` bits. Input ``fingerprint`` values must be distinct."""
    length = (1 << code_order) - 1
    distances = range(_COVERING_RADIUS + max_distance + 1)
    if (
        not 2 <= code_order <= 6
        or sum(math.comb(length, distance) for distance in distances) > _MAX_OFFSETS
    ):
        raise ValueError(
            f"a code of order {code_order} cannot serve a distance of {max_distance}; take a lower order"
        )
    # Flipping a set of bits yields an anchor if and only if the XOR of their positions equals the syndrome.
    bit_flips = [
        positions
        for distance in distances
        for positions in combinations(range(1, length + 1), distance)
    ]
    rows = [
        (reduce(xor, positions, 0), sum(1 << pos - 1 for pos in positions))
        for positions in bit_flips
    ]
    offsets = broadcast(
        create_local_dataframe(
            fingerprints.sparkSession, rows, "syndrome int, offset long"
        )
    )

    folded = _xor_fold(col("fingerprint"), length)
    # Repartition before the join fans out: fingerprints are small, so the scan alone would have far too few tasks.
    repartitioned = fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    replicas = repartitioned.join(
        offsets, _syndrome(folded, code_order) == col("syndrome")
    )
    anchor = folded.bitwiseXOR(col("offset")).alias("anchor")
    nearest_replicas = replicas.filter(bit_count("offset") <= _COVERING_RADIUS)
    left = nearest_replicas.select(anchor, col("fingerprint").alias("left"))
    right = replicas.select(anchor, col("fingerprint").alias("right"))
    within_distance = bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance
    return (
        left.join(right, "anchor")
        .filter(within_distance)
        .filter("left < right")
        .select("left", "right")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    code_order: int | None = None,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id``, ``component_size`` and
    ``is_first``. ``component_id`` is the smallest id in the component, and ``is_first`` marks that canonical document.
    Null ids sort last, and ties are broken by text hash. Null and blank texts share fingerprint 0.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    ``code_order`` affects only performance and by default is chosen from the number of fingerprints. Empty input
    gives an empty result. Each text is processed by a single task, using about thirty times its size in memory.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("size")
        )
    )
    code_order = code_order or (6 if distinct.count() > _HOT_BUCKET_FLAG else 5)
    components = connected_components(
        find_hamming_pairs(distinct, max_distance, code_order)
    )

    members = distinct.join(
        broadcast_if_small(components).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members = members.filter("size > 1 or component is not null")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats = materialize(
        members.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("size").alias("size")
        )
    )
    component_lookup = materialize(
        members.select("fingerprint", "component").join(
            broadcast_if_small(component_stats), "component"
        )
    )

    canonical_key = coalesce("first", sort_key)
    return fingerprints.join(
        broadcast_if_small(component_lookup), "fingerprint", "left"
    ).select(
        *fingerprints.columns,
        canonical_key.doc_id.alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: a single copy of its canonical document."""

    def find_duplicate_keys() -> DataFrame:
        members = find_near_duplicates(documents, shingle_words, max_distance).filter(
            "component_size > 1"
        )
        return (
            members.groupBy("doc_id", "text_hash", "is_first")
            .count()
            .filter("not is_first or count > 1")
        )

    duplicate_keys = materialize_result(documents.sparkSession, find_duplicate_keys)
    joined, finding = join_findings(documents, duplicate_keys)
    unique_docs = joined.filter(finding.isNull()).select(*quoted_columns(documents))
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_docs
    row = struct(*quoted_columns(documents))
    row_alias = unique_column_name(joined, "row")
    deduplicated = (
        joined.filter(finding.is_first)
        .groupBy(finding)
        .agg(min_by(row, row.cast("string")).alias(row_alias))
    )
    return unique_docs.union(deduplicated.select(f"{row_alias}.*"))
