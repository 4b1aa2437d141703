"""Train a causal self-attention language model on subword ids and score texts with it.

The network reads and predicts the most frequent subwords directly, using a two-level hierarchical softmax. Rarer
subwords share the classes of one final group, with within-class probabilities estimated from counts. The product of
the class and within-class probabilities is a normalized distribution.

Training runs for one epoch. Documents are hash-partitioned into groups of roughly equal size and sorted by hash within
each group. The groups in a round start from the same weights and train in parallel, and Spark averages the results
(federated averaging, McMahan et al. 2017). Each round uses as many groups as all previous rounds combined. The weights
therefore depend only on the documents, not on their storage layout or the number of cores.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, groupby, pairwise, tee
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from warmtrace.llm.adam import Adam
from warmtrace.llm.attention import Attention, context_windows
from warmtrace.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    sizes_to_offsets,
    strings_to_buffers,
    concat_ranges,
    slice_batches,
    buffers_to_strings,
    sum_segments,
)
from warmtrace.llm.corpus import text_hash, select_texts, get_tokenizer_path
from warmtrace.llm.sums import quantize, sum_vectors
from warmtrace.scratch import shuffle_cleanup, materialize
from warmtrace.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# BPE merging is quadratic in word length, so very long words are split into chunks.
_WORD_PATTERN = r" ?[^ ]{1,200}"
_ENCODED_BYTES, _WINDOWED_BYTES = 8 << 20, 1 << 18
_UNSEEN_COUNT = 0.1

# Approximate number of tokens per group. A small corpus uses smaller batches so that it gets enough optimizer steps.
GROUP_TOKENS = 2 << 20
_MIN_STEPS = 500

# The learning rate decays from this value to nearly 0 over the epoch, with a warmup at the start of each round.
_LEARNING_RATE, _WARM_UP_STEPS = 0.06, 10


@dataclass(frozen=True)
class ModelSize:
    """Model dimensions. About ``sqrt(n_classes)`` classes are shared by rare subwords; the rest are single subwords.

    Training windows do not overlap; scoring windows advance by ``stride``. A batch has ``batch_windows`` windows.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    n_classes: int = 1024
    batch_windows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or self.n_classes < 2:
            raise ValueError(
                "the stride must be between 1 and the context, and there must be two classes or more"
            )


DEFAULT_MODEL_SIZE = ModelSize()


class SubwordVocabulary:
    """A byte-level BPE vocabulary that maps tokens to ranks. ``end`` is an additional end-of-text id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.end = max(ranks.values()) + 1
        self.dtype = np.min_scalar_type(self.end)
        self.begins_word = np.zeros(self.end + 1, bool)
        self.begins_word[
            [rank for token, rank in self.ranks.items() if token.startswith(b" ")]
        ] = True

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with packed ``ids``: each word, ASCII-lowercased and space-prefixed, then end-of-text."""
        encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        for batch in slice_batches(batches, _ENCODED_BYTES):
            words = TokenizedTexts(pc.ascii_lower(batch["text"]))
            unique_words, word_ids = words.vocabulary()
            data, offsets = strings_to_buffers(unique_words)
            subword_ids = encoding.encode_to_numpy(
                np.insert(data, offsets[:-1], ord(" "))
                .tobytes()
                .decode(errors="replace")
            )
            word_starts = np.flatnonzero(self.begins_word[subword_ids])
            word_lengths = np.diff(word_starts, append=len(subword_ids))[word_ids]
            text_lengths = words.per_text(word_lengths)
            ids = np.insert(
                subword_ids.astype(self.dtype)[
                    concat_ranges(word_starts[word_ids], word_lengths)
                ],
                np.cumsum(text_lengths),
                self.end,
            )
            packed = buffers_to_strings(
                ids.view(np.uint8), sizes_to_offsets(text_lengths + 1) * ids.itemsize
            )
            yield batch.drop_columns("text").append_column(
                "ids", packed.cast(pa.binary())
            )


def read_subwords(ranks_path: str | None = None) -> SubwordVocabulary:
    """Read a vocabulary from a file with a base64-encoded token and its rank on each line."""
    lines = (
        Path(ranks_path or get_tokenizer_path(DEFAULT_RANKS)).read_bytes().splitlines()
    )
    return SubwordVocabulary(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def _unpack_ids(batch: pa.RecordBatch, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all rows and the number of ids in each row."""
    data, offsets = strings_to_buffers(batch["ids"])
    ids = np.frombuffer(data.tobytes(), np.min_scalar_type(n_ids - 1))
    return ids, np.diff(offsets) // ids.itemsize


def _count_tokens(
    batches: Iterator[pa.RecordBatch], n_ids: int
) -> Iterator[np.ndarray]:
    return (
        np.bincount(_unpack_ids(batch, n_ids)[0], minlength=n_ids)
        for batch in slice_batches(batches, by="ids")
    )


@dataclass(frozen=True)
class LanguageModel:
    """The network weights, along with each subword's class and its log10 probability within that class."""

    size: ModelSize
    classes: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray | None = None

    def network(self) -> Attention:
        """Build a network from a copy of the weights, or with random weights if the model is untrained."""
        size = self.size
        return Attention(
            size.n_classes, size.n_classes, size.width, size.context, self.weights
        )

    def windows(
        self, ids: np.ndarray, lengths: np.ndarray, stride: int
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, targets and target mask. Each text's first input is the preceding end-of-text token."""
        (indices, target_mask), classes = context_windows(
            lengths, self.size.context, stride
        ), self.classes.take(ids)
        return np.roll(classes, 1).take(indices), classes.take(indices), target_mask


def _init_model(
    counts: np.ndarray, vocabulary: SubwordVocabulary, size: ModelSize
) -> LanguageModel:
    """Give each frequent subword a class, word-initial ones last, and bucket rare ones into classes of equal mass."""
    mass = counts + _UNSEEN_COUNT
    n_rare_classes = math.isqrt(size.n_classes)
    ids_by_frequency = np.split(
        np.argsort(-np.append(mass[:-1], np.inf), kind="stable"),
        [size.n_classes - n_rare_classes],
    )
    frequent, rare = (
        ids[np.argsort(vocabulary.begins_word[ids], kind="stable")]
        for ids in ids_by_frequency
    )
    classes = np.empty(len(mass), np.int32)
    classes[frequent] = np.arange(len(frequent))
    classes[rare] = (
        len(frequent)
        + (np.cumsum(mass[rare]) - mass[rare]) / mass[rare].sum() * n_rare_classes
    )
    return LanguageModel(
        size, classes, np.log10(mass / np.bincount(classes, mass)[classes])
    )


def _iter_training_batches(
    texts: Iterable[bytes], model: LanguageModel, batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of windows from packed texts, shuffled within buffers whose boundaries depend only on the texts."""
    rng, (texts_for_sizing, texts) = np.random.default_rng(0), tee(texts)
    buffer_ids = (
        byte_offset // SLICE_BYTES
        for byte_offset in accumulate(map(len, texts_for_sizing), initial=0)
    )
    for _, buffer in groupby(zip(buffer_ids, texts, strict=False), itemgetter(0)):
        packed = pa.record_batch({"ids": [ids for _, ids in buffer]})
        windows = model.windows(
            *_unpack_ids(packed, len(model.classes)), model.size.context
        )
        order = rng.permutation(len(windows[0]))
        for batch_indices in np.array_split(order, -(-len(order) // batch_size)):
            yield tuple(array.take(batch_indices, axis=0) for array in windows)


def _train_groups(
    batches: Iterator[pa.RecordBatch],
    model: LanguageModel,
    rates: Sequence[float],
    group_tokens: float,
) -> Iterator[np.ndarray]:
    """Train on each group independently, decaying the learning rate between the two ``rates``.

    Yields each group's weights with a 1 appended, scaled by the group's relative size for weighted averaging.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["group"].to_pylist(), batch["ids"].to_pylist(), strict=True
        )
    )
    batch_size = min(
        model.size.batch_windows,
        math.ceil(group_tokens / model.size.context / _MIN_STEPS),
    )
    for _, group_rows in groupby(rows, itemgetter(0)):
        network, progress = model.network(), 0.0
        optimizer = Adam(network.weights, network.step_sizes())
        for inputs, targets, target_mask in _iter_training_batches(
            (ids for _, ids in group_rows), model, batch_size
        ):
            learning_rate = float(np.interp(progress, (0, 1), rates)) * min(
                (optimizer.steps + 1) / _WARM_UP_STEPS, 1
            )
            optimizer.step(
                network.gradient(inputs, targets, target_mask), learning_rate
            )
            progress += np.count_nonzero(target_mask) / group_tokens
        yield quantize(np.append(network.weights, 1) * progress)


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    network, size = model.network(), model.size
    for batch in slice_batches(batches, _WINDOWED_BYTES, by="ids"):
        ids, lengths = _unpack_ids(batch, len(model.classes))
        inputs, targets, target_mask = model.windows(ids, lengths, size.stride)
        probs = np.empty(inputs.shape)
        is_first_window = target_mask[:, 0]
        for window_indices, start in (
            (np.flatnonzero(is_first_window), 0),
            (np.flatnonzero(~is_first_window), -size.stride),
        ):
            for batch_indices in (
                window_indices[i : i + size.batch_windows]
                for i in range(0, len(window_indices), size.batch_windows)
            ):
                probs[batch_indices, start:] = network.probabilities(
                    inputs[batch_indices], targets[batch_indices, start:]
                )
        log_probs = np.log(probs[target_mask]) / np.log(10) + model.log_shares.take(ids)
        scores = pa.array(
            sum_segments(log_probs, sizes_to_offsets(lengths), np.float64)
        )
        yield batch.drop_columns("ids").append_column(
            "n_subwords", pa.array(lengths)
        ).append_column("score", scores)


def encode_corpus(documents: DataFrame, vocabulary: SubwordVocabulary) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash`` and packed subword ``ids``. Null or blank texts get only end-of-text."""
    texts = select_texts(documents, text_hash())
    return materialize(
        texts.mapInArrow(vocabulary.encode, "doc_id long, text_hash long, ids binary")
    )


def train_language_model(
    encoded: DataFrame,
    vocabulary: SubwordVocabulary,
    size: ModelSize = DEFAULT_MODEL_SIZE,
    group_tokens: int = GROUP_TOKENS,
) -> LanguageModel:
    """Train for one epoch on rows from ``encode_corpus``. An empty input returns the untrained model."""
    spark = encoded.sparkSession
    n_ids = vocabulary.end + 1
    counts = sum_vectors(
        encoded.select("ids"), partial(_count_tokens, n_ids=n_ids), n_ids
    )
    model = _init_model(counts, vocabulary, size)
    n_groups = math.ceil(counts.sum() / group_tokens)
    round_bounds = sorted(
        {
            0,
            *(
                math.ceil(n_groups / 2**halvings)
                for halvings in range(n_groups.bit_length() + 1)
            ),
        }
    )
    rates = np.linspace(_LEARNING_RATE, _LEARNING_RATE / 50, len(round_bounds))
    assigned_docs = encoded.selectExpr(
        "xxhash64(doc_id, text_hash) as draw",
        f"int(pmod(draw, {n_groups})) as group",
        "ids",
    )
    for (start, end), round_rates in zip(
        pairwise(round_bounds), pairwise(rates), strict=True
    ):
        round_docs = assigned_docs.filter(col("group").between(start, end - 1))
        partitioned = round_docs.repartitionById(
            min(end - start, get_shuffle_partitions(spark)), "group"
        )
        train_partition = partial(
            _train_groups,
            model=model,
            rates=round_rates,
            group_tokens=counts.sum() / n_groups,
        )
        with shuffle_cleanup(spark):
            weighted_sums = sum_vectors(
                partitioned.sortWithinPartitions("group", "draw"),
                train_partition,
                len(model.network().weights) + 1,
            )
        if weighted_sums[-1]:
            model = replace(
                model,
                weights=(weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32),
            )
    return model


def score_corpus(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``ids`` with ``n_subwords`` and ``score``, the log10 probability of the text including end-of-text.

    Every row from ``encode_corpus`` is preserved, including those with null or duplicate ids, and an empty input gives
    an empty result. A single task holds all of a very long text in memory, at about thirty times its size.
    """
    schema = "doc_id long, text_hash long, n_subwords long, score double"
    return encoded.mapInArrow(partial(_score_batches, model=model), schema)
