"""Per-text steps of substring deduplication: compact window generation and passage alignment.

For a given hash function, the MinHash of a passage is the minimum hash of its shingles. In the Cartesian tree of a
text's hashes, each node is the minimum of its subtree's range. All passages within that range that contain the node
share a MinHash and form one *compact window*. A text of ``n`` shingles has about ``2 n / width`` compact
windows that are at least ``width`` wide (Feng and Deng 2021; Peng, Wang and Deng 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from warmtrace.llm.batches import TokenizedTexts, mix64, concat_ranges
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Break ties between equal hashes by scrambled position, which keeps the tree shallow for repetitive text.
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_SCRAMBLE = np.uint64(0x9E3779B9)
_UNSCRAMBLE = np.uint64(pow(0x9E3779B9, -1, 1 << 32))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A band key's shingles must span this fraction of a passage, or any shared sentence would generate candidates.
_MIN_SPAN_RATIO = 2 / 3

WindowKeys = dict[str, np.ndarray]


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds and MinHash settings for detecting near-duplicate passages.

    A duplicate has at least ``min_words`` words and a shingle Jaccard similarity of at least ``min_similarity`` with
    another passage. Two passages are compared if ``min_votes`` of their ``n_hashes`` MinHashes match. With the
    defaults, candidate recall is 97% for the shortest, least similar duplicates and higher for all others. The second
    search uses ``n_bands`` LSH bands of ``band_hashes`` additional MinHashes each.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 4
    min_votes: int = 2
    band_hashes: int = 2
    n_bands: int = 40

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.min_votes <= self.n_hashes
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and there must be a hash for each vote"
            )
        if self.band_hashes < 2:
            raise ValueError("a band needs two hashes or more")

    @property
    def width(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """The number of context words on each side of a candidate to include in the comparison."""
        return self.min_words // 2


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` values starting at each position, zero-padding past the end."""
    padded = np.pad(hashes, (0, length))
    combined = np.zeros_like(hashes)
    for offset in range(length):
        combined = combined * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
    return mix64(combined)


class Shingles:
    """Shingle hashes for a batch of ASCII-lowercased texts. Each shingle is indexed by its first word."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        self.words = TokenizedTexts(pc.ascii_lower(texts))
        self.hashes = rolling_hashes(self.words.hashes(), shingle_words)
        self.starts = self.words.bounds[:-1]
        self.ends = np.maximum(self.words.bounds[1:] - shingle_words + 1, self.starts)

    @cached_property
    def tie_breaks(self) -> np.ndarray:
        """Each shingle's scrambled position in its text."""
        positions = np.arange(len(self.hashes)) - np.repeat(
            self.words.bounds[:-1], self.words.counts
        )
        return positions.astype(np.uint64) * _SCRAMBLE & _LOW_32_MASK

    def narrow(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Restrict each text to the shingles in ``[start, end)``, relative to its current start."""
        self.starts, self.ends = (
            np.clip(self.starts + offset, self.starts, self.ends)
            for offset in (starts, ends)
        )

    def of(self, text_id: int) -> np.ndarray:
        """Return the shingle hashes of one text."""
        return self.hashes[self.starts[text_id] : self.ends[text_id]]


def _build_cartesian_nodes(
    shingles: Shingles, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Build the Cartesian trees of all texts level by level, skipping ranges narrower than ``width``.

    For each node from left to right, returns its text index, its position, and the first and last start position of
    a passage of ``width`` shingles in its window. Positions are global across the batch.
    """
    keys = np.append(hashes & ~_LOW_32_MASK | shingles.tie_breaks, _LOW_32_MASK)
    offsets = shingles.words.bounds
    nodes = [np.empty((4, 0), np.int64)]
    text_ids = np.arange(len(shingles.starts))
    spans = np.column_stack([shingles.starts, shingles.ends])
    while (is_wide := spans[:, 1] - spans[:, 0] >= width).any():
        text_ids = text_ids[is_wide]
        spans = spans[is_wide]
        min_keys, (lefts, rights) = (
            np.minimum.reduceat(keys, spans.ravel())[::2],
            spans.T,
        )
        roots = offsets[text_ids] + (min_keys * _UNSCRAMBLE & _LOW_32_MASK).astype(
            np.int64
        )
        nodes.append(
            np.array(
                [
                    text_ids,
                    roots,
                    np.maximum(lefts, roots - width + 1),
                    np.minimum(roots, rights - width),
                ]
            )
        )
        text_ids = np.repeat(text_ids, 2)
        spans = np.column_stack([lefts, roots, roots + 1, rights]).reshape(-1, 2)
    nodes = np.hstack(nodes)
    return nodes.take(np.argsort(nodes[1]), axis=1)


def _to_window_keys(
    shingles: Shingles,
    text_ids: np.ndarray,
    signatures: np.ndarray,
    **positions: np.ndarray,
) -> WindowKeys:
    """Build window keys, converting global positions to offsets within each text."""
    offsets = {
        name: (pos - shingles.words.bounds[text_ids]).astype(np.int32)
        for name, pos in positions.items()
    }
    return {"text": text_ids, "signature": signatures.view(np.int64), **offsets}


def compact_windows(shingles: Shingles, seed: int, width: int) -> WindowKeys:
    """Return each window's ``text``, MinHash ``signature``, ``centre``, and ``first`` and ``last`` passage start."""
    hashes = mix64(shingles.hashes + np.uint64(seed))
    text_ids, roots, first_starts, last_starts = _build_cartesian_nodes(
        shingles, hashes, width
    )
    return _to_window_keys(
        shingles,
        text_ids,
        hashes[roots],
        centre=roots,
        first=first_starts,
        last=last_starts,
    )


def band_keys(
    shingles: Shingles, band: int, passages: PassageMatchConfig
) -> WindowKeys:
    """Interval-join the windows of a band's hash functions and combine each overlap's centre shingles into one key.

    Keys have the same fields as windows. Every passage starting in ``[first, last]`` contains all of its key's shingles.
    """
    # Shingle hashes are already well mixed, so multiplying by an odd factor is enough to permute them.
    factors = (
        mix64(
            np.arange(passages.band_hashes, dtype=np.uint64)
            + np.uint64(band * passages.band_hashes + 1)
        )
        | 1
    )
    trees = [
        _build_cartesian_nodes(shingles, shingles.hashes * factor, passages.width)
        for factor in factors
    ]
    starts = np.sort(np.concatenate([first_starts for _, _, first_starts, _ in trees]))
    starts = starts[np.diff(starts, prepend=-1) > 0]
    centres = np.array(
        [
            roots[np.searchsorted(first_starts, starts, "right") - 1]
            for _, roots, first_starts, _ in trees
        ]
    )
    centres = centres[:, np.ptp(centres, axis=0) >= passages.width * _MIN_SPAN_RATIO]
    low = centres.min(axis=0)
    high = centres.max(axis=0)
    signatures = shingles.hashes[centres].sum(axis=0)
    text_ids = np.searchsorted(shingles.words.bounds, low, "right") - 1
    return _to_window_keys(
        shingles,
        text_ids,
        signatures,
        centre=low,
        first=high - passages.width + 1,
        last=low,
    )


def exact_keys(shingles: Shingles, width: int) -> WindowKeys:
    """Return exact-match keys in the format of ``band_keys``, each hashing every shingle of a passage."""
    counts = np.maximum(shingles.ends - shingles.starts - width + 1, 0)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(shingles.starts, counts)
    signatures = rolling_hashes(shingles.hashes, width)[starts]
    return _to_window_keys(
        shingles, text_ids, signatures, centre=starts, first=starts, last=starts
    )


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return len(sorted_values) - np.count_nonzero(
        sorted_values[1:] == sorted_values[:-1]
    )


def _best_jaccard(
    passage: np.ndarray,
    source: np.ndarray,
    positions: np.ndarray,
    start: int,
    min_ratio: float,
) -> float:
    """Return the highest Jaccard similarity between the passage and its candidate spans in the source.

    The candidates are the equal-length span at ``start`` and the spans bounded by the matched ``positions``. The latter
    must be at least ``min_ratio`` of the passage's length, or repetitive text could match a single shingle.
    """
    if np.array_equal(passage, source[max(start, 0) : max(start + len(passage), 0)]):
        return 1.0
    matched_spans = (positions[0], positions[-1] + 1), (
        positions.min(),
        positions.max() + 1,
    )
    spans = {
        (first, end)
        for first, end in matched_spans
        if (end - first) / len(passage) >= min_ratio
    }
    spans.add((max(start, 0), max(start + len(passage), 0)))
    n_distinct = _count_distinct(passage)
    candidates = [source[first:end] for first, end in spans]
    union_sizes = (
        _count_distinct(np.concatenate([passage, candidate]))
        for candidate in candidates
    )
    return max(
        (n_distinct + _count_distinct(candidate) - n) / n
        for candidate, n in zip(candidates, union_sizes)
    )


def _find_exact_matches(
    query: np.ndarray, source: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the ``[start, end)`` query spans in which every run of ``width`` shingles also occurs in the source."""
    query_runs, source_runs = (
        rolling_hashes(hashes, width)[: max(len(hashes) - width + 1, 0)]
        for hashes in (query, source)
    )
    bounds = np.flatnonzero(
        np.diff(np.isin(query_runs, source_runs), prepend=False, append=False)
    ).tolist()
    return (
        (first, end + width - 1)
        for first, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def find_similar_passages(
    query: np.ndarray, source: np.ndarray, passages: PassageMatchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield the start word, end word and similarity of each passage in the ``query`` shingles that matches the source.

    A passage starts and ends with a shingle found in the source. It is compared with the source span between its first
    and last shingle, which allows for inserted and deleted words, and with the span at the median alignment offset.
    Only if it is below the similarity threshold is it split at its longest gap and each part retried. For a part that
    cannot be split or aligned, as in repetitive text, only exact matches are reported.
    """
    trailing_words = passages.shingle_words - 1
    if len(query) < passages.width or not len(source):
        return
    if np.array_equal(query, source):
        yield 0, len(query) + trailing_words, 1.0
        return
    order = np.argsort(source, kind="stable")
    source_positions = order.take(np.searchsorted(source[order], query), mode="clip")
    in_source = source[source_positions] == query
    threshold = passages.min_similarity
    pending = [np.flatnonzero(in_source)]
    while pending:
        matches = pending.pop()
        if not len(matches) or matches[-1] + 1 - matches[0] < passages.width:
            continue
        first = int(matches[0])
        end = int(matches[-1]) + 1
        similarity = 0.0
        # Shingles missing from the source give an upper bound on similarity, which prunes most parts before alignment.
        if (
            len(matches)
            / (len(matches) + _count_distinct(query[first:end][~in_source[first:end]]))
            >= threshold
        ):
            shift = np.sort(source_positions[matches] - matches)[len(matches) // 2]
            similarity = _best_jaccard(
                query[first:end],
                source,
                source_positions[matches],
                first + shift,
                threshold,
            )
        if similarity >= threshold:
            yield first, end + trailing_words, similarity
        elif (max_gap := (gaps := np.diff(matches)).max()) > 1:
            splits = np.flatnonzero(gaps == max_gap) + 1
            pending += (
                matches[: splits[len(splits) // 2]],
                matches[splits[len(splits) // 2] :],
            )
        else:
            for start, stop in _find_exact_matches(
                query[first:end], source, passages.width
            ):
                yield first + start, first + stop + trailing_words, 1.0
