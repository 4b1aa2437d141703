"""Count the units in texts and locate their offsets using per-chunk summaries.

A unit is a run of the letters A-Z and a-z, or any other single code point. Chunking is content-defined: a rolling hash
of the last few bytes picks each boundary, so a passage is chunked the same way in every text that contains it and its
chunks are summarised once. Summaries are additive, except that a run of letters spanning a chunk boundary is counted in
both chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from warmtrace.llm.batches import (
    sizes_to_offsets,
    strings_to_buffers,
    mix64,
    concat_ranges,
    buffers_to_strings,
    sum_segments,
)
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

CHUNK_BYTES, CACHE_BYTES = 512, 32 << 20

# The gear hash (Xia et al. 2016) shifts by one bit per byte, so a 16-bit hash covers a 16-byte window.
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_WINDOW_STEPS = (1, 2, 4, 8)

# Chunk sizes stay within this factor of the mean, although chunks at either end of a text may be shorter.
_SIZE_SPREAD = 8
_ENTRY_BYTES = 256


def chunk_bounds(
    data: np.ndarray, text_bounds: np.ndarray, mean_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the chunk start offsets of concatenated texts, then the end offset. A boundary may split a code point."""
    hashes = _GEAR.take(data)
    for step in _WINDOW_STEPS:
        hashes[step:] += hashes[:-step] << step
    bounds = np.flatnonzero(hashes <= 0xFFFF // mean_bytes) + 1
    bounds = np.union1d(
        bounds[np.diff(bounds, prepend=0) >= mean_bytes // _SIZE_SPREAD], text_bounds
    )
    max_bytes = mean_bytes * _SIZE_SPREAD
    n_parts = -(-np.diff(bounds) // max_bytes)
    return np.append(
        np.repeat(bounds[:-1], n_parts)
        + concat_ranges(np.zeros_like(n_parts), n_parts) * max_bytes,
        len(data),
    )


class _ChunkByteMasks:
    """Byte masks marking letters, code point starts and unit starts, with each chunk treated independently."""

    def __init__(self, chunks: pa.Array) -> None:
        data, self.bounds = strings_to_buffers(chunks)
        self.letters = (data | 0x20) - np.uint8(ord("a")) < 26
        self.chars = data & 0xC0 != 0x80
        continues_run = self.letters & np.roll(self.letters, 1)
        continues_run[self.bounds[:-1]] = False
        self.units = self.chars & ~continues_run

    def summaries(self) -> np.ndarray:
        """Return each chunk's unit and code point counts, and whether it begins and ends with a letter."""
        counts = (sum_segments(mask, self.bounds) for mask in (self.units, self.chars))
        return np.column_stack(
            [*counts, self.letters[self.bounds[:-1]], self.letters[self.bounds[1:] - 1]]
        )


class SummaryCache:
    """Per-task cache of recent chunk summaries, keyed by the chunk's bytes so that false hits are impossible."""

    def __init__(self, most_bytes: int = CACHE_BYTES) -> None:
        self._known: dict[bytes, list[int]] = {}
        self._most_bytes, self._held_bytes = most_bytes, 0
        self.scanned_bytes = 0

    def summaries(self, chunks: pa.Array) -> np.ndarray:
        """Return one summary row per chunk. Only uncached chunks are scanned, once each."""
        if self._held_bytes > self._most_bytes:
            self._known, self._held_bytes = {}, 0
        keys = chunks.to_numpy(zero_copy_only=False)
        if misses := [key for key in dict.fromkeys(keys) if key not in self._known]:
            masks = _ChunkByteMasks(pa.array(misses, pa.large_binary()))
            self._known.update(zip(misses, masks.summaries().tolist(), strict=True))
            self._held_bytes += len(masks.chars) + _ENTRY_BYTES * len(misses)
            self.scanned_bytes += len(masks.chars)
        return np.array([self._known[key] for key in keys], np.int64).reshape(-1, 4)


class ChunkedTexts:
    """A batch of texts split into chunks. ``n_units`` holds the unit count of each text."""

    def __init__(
        self, texts: pa.Array, cache: SummaryCache, mean_bytes: int = CHUNK_BYTES
    ) -> None:
        data, text_bounds = strings_to_buffers(texts)
        self._bytes_before = chunk_bounds(data, text_bounds, mean_bytes)
        self._chunks = buffers_to_strings(data, self._bytes_before)
        self._first_chunks = np.searchsorted(self._bytes_before, text_bounds)

        n_units, n_chars, begins_with_letter, ends_with_letter = cache.summaries(
            self._chunks
        ).T
        is_first_chunk = np.isin(np.arange(len(n_units)), self._first_chunks)
        self._continued = (
            begins_with_letter * np.roll(ends_with_letter, 1) * ~is_first_chunk
        )
        self._units_before = sizes_to_offsets(n_units - self._continued)
        self._chars_before = sizes_to_offsets(n_chars)
        self.n_units = np.diff(self._units_before[self._first_chunks])

    def locate(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point lengths of each text's first ``counts`` units, scanning one chunk per text."""
        first_chunks = self._first_chunks[:-1]
        end_chunks = self._first_chunks[1:]
        n_bytes = self._bytes_before[end_chunks]
        n_chars = self._chars_before[end_chunks]
        in_bounds = counts < self.n_units
        next_units = (self._units_before[first_chunks] + counts)[in_bounds]
        chunk_ids = np.searchsorted(self._units_before, next_units, "right") - 1

        masks = _ChunkByteMasks(self._chunks.take(chunk_ids))
        chunk_starts = masks.bounds[:-1]
        unit_starts = np.flatnonzero(masks.units)
        char_starts = np.flatnonzero(masks.chars)
        local_indices = (
            next_units - self._units_before[chunk_ids] + self._continued[chunk_ids]
        )
        offsets = unit_starts[
            np.searchsorted(unit_starts, chunk_starts) + local_indices
        ]
        n_bytes[in_bounds] = self._bytes_before[chunk_ids] + offsets - chunk_starts
        n_chars[in_bounds] = (
            self._chars_before[chunk_ids]
            + np.searchsorted(char_starts, offsets)
            - np.searchsorted(char_starts, chunk_starts)
        )
        return (
            n_bytes - self._bytes_before[first_chunks],
            n_chars - self._chars_before[first_chunks],
        )
