"""A small causal self-attention network in NumPy: one layer, one head and a two-level hierarchical softmax."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from warmtrace.llm.batches import sizes_to_offsets, concat_ranges
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Clipping logits prevents softmax overflow and is cheaper than subtracting each row's maximum.
_MAX_LOGIT = 30

# Bigram hash buckets per input vocabulary entry, and Knuth's multiplicative hash constant.
_PAIR_ROWS, _PAIR_MULTIPLIER = 2, 2654435761


def context_windows(
    lengths: np.ndarray, context: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build sliding windows over concatenated texts, advancing by ``stride`` tokens.

    Returns each window's token indexes and a target mask that excludes padding and tokens covered by an earlier
    window. Every token is predicted once, with more than ``context - stride`` tokens of context where available.
    """
    offsets = sizes_to_offsets(lengths)
    overlap = context - stride
    counts = np.maximum(-((overlap - lengths) // stride), lengths > 0)
    starts = concat_ranges(np.zeros_like(counts), counts) * stride
    positions = np.arange(context)
    indexes = (np.repeat(offsets[:-1], counts) + starts)[:, None] + positions
    is_target = (indexes < np.repeat(offsets[1:], counts)[:, None]) & (
        (starts == 0)[:, None] | (positions >= overlap)
    )
    return np.minimum(indexes, offsets[-1] - 1, out=indexes), is_target


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping its dimension. For short rows, a matmul is much faster than a reduction."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    return logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits, out=logits)
    return np.divide(exp_logits, _row_sums(exp_logits), out=exp_logits)


def _scatter_add_rows(table: np.ndarray, indexes: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add ``rows`` into ``table`` in place. Viewing float pairs as complex numbers halves the index lookups."""
    if table.shape[1] % 2 == 0:
        table, rows = (
            array.view(np.result_type(array, np.complex64)) for array in (table, rows)
        )
    flat_indexes = np.arange(table.size).reshape(table.shape).take(indexes, axis=0)
    np.add.at(table.ravel(), flat_indexes.ravel(), rows.ravel())


class Attention:
    """Predicts one of ``n_outputs`` classes at each position of a window, from the inputs up to that position.

    Classes are split into groups of about ``sqrt(n_outputs)``. One softmax predicts the group and a second, with
    per-group weights, predicts the class within it, so the full softmax is never computed (Goodman 2001).

    Each position adds a hashed bigram embedding of its current and previous inputs (Huang et al. 2025). A single
    attention layer only sums its inputs, so it could not otherwise distinguish a word from its constituent subwords.

    With one full-width head, the query and key matrices only appear as a product, as do the value and output matrices.
    These products are learned directly, along with a bias for each pair of positions. All parameters are views into
    the flat ``weights`` array, so they can be optimised and averaged together.
    """

    def __init__(
        self,
        n_inputs: int,
        n_outputs: int,
        dim: int,
        context: int,
        weights: np.ndarray | None = None,
    ):
        self._group_size = math.isqrt(n_outputs)
        n_groups = -(-n_outputs // self._group_size)
        output_shapes = (2 * dim, n_groups), (n_groups, 2 * dim, self._group_size)
        shapes = [
            ((1 + _PAIR_ROWS) * n_inputs, dim),
            (dim, dim),
            (context, context),
            *output_shapes,
        ]
        offsets = sizes_to_offsets([np.prod(shape) for shape in shapes])
        self.weights = (
            np.empty(offsets[-1], np.float32) if weights is None else weights.copy()
        )
        params = (
            w.reshape(shape)
            for w, shape in zip(
                np.split(self.weights, offsets[1:-1]), shapes, strict=True
            )
        )
        (
            self.embedding,
            self.query_key,
            self.position_bias,
            self.to_group,
            self.to_member,
        ) = params
        if weights is None:
            self.weights[:] = np.random.default_rng(0).normal(
                0, 0.5 / dim**0.5, len(self.weights)
            )
            self.embedding[n_inputs:] = 0
            self.query_key /= dim
            self.position_bias[:] = 0.5 * np.minimum(
                np.arange(context) - np.arange(context)[:, None], 0
            )
        self._mask = np.triu(
            np.full((context, context), -np.inf, self.weights.dtype), 1
        )
        self._n_inputs = n_inputs
        self._sizes = np.diff(offsets)

    def step_sizes(self) -> np.ndarray:
        """Return per-weight learning rate multipliers, reduced for matrices because their updates sum in a matmul."""
        dim = self.embedding.shape[1]
        lr_scale = np.repeat(
            np.array([1, 1 / dim, 1, dim**-0.5, dim**-0.5], self.weights.dtype),
            self._sizes,
        )
        lr_scale[self._n_inputs * dim : self.embedding.size] = dim**-0.5
        return lr_scale

    def _pairs(self, inputs: np.ndarray) -> np.ndarray:
        """Hash each input and its predecessor in the window to a bigram row index in ``embedding``."""
        hashes = inputs.astype(np.uint32)
        hashes[:, 1:] += (hashes[:, :-1] + 1) * self._n_inputs
        hashes *= _PAIR_MULTIPLIER
        return self._n_inputs + (
            hashes.astype(np.int64) * (_PAIR_ROWS * self._n_inputs) >> 32
        )

    def _attend(self, inputs: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
        """Run attention from ``start`` onward. The last output holds hidden states: [embedding, attention output]."""
        embedded = self.embedding.take(inputs, axis=0)
        bigrams = self._pairs(inputs)[:, start:]
        keys = embedded.mT.copy()
        x = self.embedding.take(bigrams, axis=0)
        x = np.add(x, embedded[:, start:], out=x).reshape(bigrams.size, -1)
        query = (x @ self.query_key).reshape(len(inputs), -1, x.shape[1])
        scores = _clip_logits(query @ keys)
        scores += (_clip_logits(self.position_bias.copy()) + self._mask)[start:]
        attention = _softmax(scores)
        return (
            bigrams,
            embedded,
            keys,
            x,
            query,
            attention,
            np.hstack([x, (attention @ embedded).reshape(x.shape)]),
        )

    def _by_group(
        self, targets: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, list[slice]]:
        """Return ``positions`` sorted by target group, and each group's slice of the sorted array."""
        group_ids = (targets.take(positions) // self._group_size).astype(np.uint16)
        offsets = sizes_to_offsets(
            np.bincount(group_ids, minlength=len(self.to_member))
        ).tolist()
        return positions[np.argsort(group_ids, kind="stable")], [
            slice(*bounds) for bounds in pairwise(offsets)
        ]

    def _predict(
        self, states: np.ndarray, group_slices: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the group probabilities and the conditional class probabilities within each row's group."""
        logits = np.empty((len(states), self._group_size), states.dtype)
        for matrix, rows in zip(self.to_member, group_slices, strict=True):
            np.matmul(states[rows], matrix, out=logits[rows])
        return _softmax(_clip_logits(states @ self.to_group)), _softmax(
            _clip_logits(logits)
        )

    def probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's probability for a batch of windows. ``targets`` may cover just the last positions."""
        rows = np.arange(targets.size)
        states = self._attend(inputs, inputs.shape[1] - targets.shape[1])[-1]
        order, group_slices = self._by_group(targets, rows)
        group_probs, member_probs = self._predict(
            states.take(order, axis=0), group_slices
        )
        (group_ids, member_ids), target_probs = np.divmod(
            targets.take(order), self._group_size
        ), np.empty(targets.size)
        target_group_probs = group_probs.take(
            rows * group_probs.shape[1] + group_ids
        ).astype(float)
        target_probs[order] = target_group_probs * member_probs.take(
            rows * self._group_size + member_ids
        )
        return target_probs.reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over ``loss_mask``, in the same layout as ``weights``."""
        bigrams, embedded, keys, x, query, attention, all_states = self._attend(
            inputs, 0
        )
        order, group_slices = self._by_group(targets, np.flatnonzero(loss_mask))
        states = all_states.take(order, axis=0)
        d_groups, d_members = logit_grads = self._predict(states, group_slices)
        for d_logits, labels in zip(
            logit_grads, np.divmod(targets.take(order), self._group_size), strict=True
        ):
            d_logits.ravel()[
                np.arange(0, d_logits.size, d_logits.shape[1]) + labels
            ] -= 1
        d_sorted = np.empty_like(states)
        d_to_member = np.empty_like(self.to_member)
        # Small matmuls are about twice as fast when the right operand is not a transposed view.
        for matrix, d_matrix, rows in zip(
            self.to_member.mT.copy(), d_to_member, group_slices, strict=True
        ):
            np.matmul(d_members[rows], matrix, out=d_sorted[rows])
            np.matmul(states[rows].T, d_members[rows], out=d_matrix)
        d_to_group = states.T @ d_groups
        d_sorted += np.matmul(d_groups, self.to_group.T, out=states)
        d_states = all_states
        d_states[order], d_states[np.flatnonzero(~loss_mask)] = d_sorted, 0

        d_attended = d_states[:, x.shape[1] :].reshape(embedded.shape)
        d_scores = d_attended @ keys
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        d_query = (d_scores @ embedded).reshape(x.shape)
        d_x = d_query @ self.query_key.T
        d_x += d_states[:, : x.shape[1]]

        d_embedded = attention.mT @ d_attended
        d_embedded += d_scores.mT @ query
        d_embedded += d_x.reshape(embedded.shape)
        param_grads = [x.T @ d_query, d_scores.sum(axis=0), d_to_group, d_to_member]
        gradient = np.zeros_like(self.weights)
        d_embedding = gradient[: self.embedding.size].reshape(self.embedding.shape)
        _scatter_add_rows(d_embedding, inputs, d_embedded)
        _scatter_add_rows(d_embedding, bigrams, d_x)
        np.concatenate(
            [grad.ravel() for grad in param_grads], out=gradient[self.embedding.size :]
        )
        return np.divide(gradient, len(order), out=gradient)
