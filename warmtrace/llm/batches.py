"""Whole batches of text as NumPy arrays, so that tasks do not loop over words in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``size`` bytes of one column. No row is divided."""
    for batch in batches:
        if batch.num_rows:
            lengths = pc.binary_length(batch[by]).to_numpy().astype(np.int64)
            part = (np.cumsum(lengths) - lengths) // size
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when they are laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of several ranges, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_segments(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum consecutive runs of ``values``, which they cover. An empty run sums to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the finaliser of SplitMix64, which loses none of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings back to back, and each one's bounds among them."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def buffers_to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


class TokenizedTexts:
    """The words of several texts. A word is a run of anything but ASCII white space.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    In ``data`` each text is followed by a line feed, and begins at ``text_bounds[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = strings_to_buffers(texts)
        self.data = np.insert(data, bounds[1:], ord("\n"))
        self.text_bounds = bounds + np.arange(len(bounds))
        self.inside = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a number or flag that each word has."""
        return sum_segments(values, self.bounds)

    def strings(self) -> pa.Array:
        """All words, as bytes."""
        return buffers_to_strings(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and for each word its number among them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct, numbers = self.vocabulary()
        hashed = map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(hashed, np.uint64, len(distinct))[numbers]

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all words, each followed by one space, and the bounds of the words with their spaces."""
        data, kept = self.data.copy(), self.inside.copy()
        data[self.ends], kept[self.ends] = ord(" "), True
        return data[kept], sizes_to_offsets(self.ends - self.starts + 1)
