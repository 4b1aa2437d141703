"""Text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import LongType, StructField, StructType

from warmtrace.llm.batches import TokenizedTexts, slice_batches, buffers_to_strings
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_symbol_words": "words with such a character",
    "n_digits": "ASCII digits",
    "n_exclamations": "exclamation and question marks",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters, with at most a capital and a quote before and two ordinary marks after",
    "n_upper_words": "words with two capitals or more and no small letter",
    "n_stop_words": "very common words of English, French, German or Spanish",
    "n_sentence_ends": "words that end in a single full stop, question or exclamation mark",
    "n_doubled_words": "words that equal the one before",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words within a three-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}

_STOP_WORDS = """
    the of and to in a is that it for on was as with be by are this at from
    le la les de des du un une et en que pour dans est qui
    der die das und den von zu mit ist nicht ein eine sich auf
    el los las y del se por con una para es no
""".split()

_SYMBOLS = b"#*$%&|<>"
_PLAIN_WORD = r"""^["'(\p{Pi}¿¡]?\p{Lu}?(?:[\p{Ll}\p{Lo}\p{M}]+(?:['’-][\p{L}\p{M}]+)*)?["')\p{Pf}]?[.,;:?!。]?$"""


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _word_signals(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Return each vocabulary word's contribution to the signals that are summed over words."""
    words = vocabulary.cast(pa.large_string(), safe=False)
    symbol_counts = pc.count_substring_regex(words, f"[{_SYMBOLS.decode()}]")
    has_letter = pc.match_substring_regex(words, r"\p{L}")
    signals = {
        "word_chars": pc.utf8_length(words),
        "n_symbols": symbol_counts,
        "n_symbol_words": pc.greater(symbol_counts, 0),
        "n_digits": pc.count_substring_regex(words, "[0-9]"),
        "n_exclamations": pc.count_substring_regex(words, "[!?]"),
        "n_letter_words": has_letter,
        "n_plain_words": pc.and_(
            has_letter, pc.match_substring_regex(words, _PLAIN_WORD)
        ),
        "n_upper_words": pc.match_substring_regex(
            words, r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$"
        ),
        "n_stop_words": pc.is_in(
            pc.ascii_lower(pc.ascii_rtrim(words, ".,")), pa.array(_STOP_WORDS)
        ),
        "n_sentence_ends": pc.match_substring_regex(words, "[^.?!][.?!。]$"),
    }
    return {
        name: values.to_numpy(zero_copy_only=False) for name, values in signals.items()
    }


def _repetition_signals(
    words: TokenizedTexts, word_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute exact repetition counts. Word ids are scoped to each text, so trigrams never match across texts."""
    text_indices = words.owners()
    scoped_ids = _factorize(text_indices << 32 | word_ids)
    frequency = np.bincount(scoped_ids)[scoped_ids]
    is_first = _is_first_occurrence(scoped_ids)
    max_frequency = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequency, text_indices[is_first], frequency[is_first])

    is_repeated = frequency > 1
    starts = np.flatnonzero(is_repeated[:-2] & is_repeated[1:-1] & is_repeated[2:])
    trigram_ids = _factorize(
        _factorize(scoped_ids[starts] << 32 | scoped_ids[starts + 1]) << 32
        | scoped_ids[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    repeat_mask = np.zeros(len(scoped_ids), bool)
    repeat_mask[repeat_starts] = repeat_mask[repeat_starts + 1] = repeat_mask[
        repeat_starts + 2
    ] = True
    return {
        "n_doubled_words": words.per_text(np.diff(scoped_ids, prepend=-1) == 0),
        "n_distinct_words": words.per_text(is_first),
        "n_top_word": max_frequency,
        "n_repeat_words": words.per_text(repeat_mask),
    }


def _line_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    text_indices = (
        np.searchsorted(words.text_bounds, line_offsets[:-1], side="right") - 1
    )
    is_first = _is_first_occurrence(
        _factorize(
            text_indices << 32
            | _factorize(buffers_to_strings(words.data, line_offsets))
        )
    )
    return {
        "n_lines": np.bincount(text_indices[has_word], minlength=len(words.counts)),
        "n_dup_lines": np.bincount(
            text_indices[has_word & ~is_first], minlength=len(words.counts)
        ),
    }


def _compute_signal_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        vocabulary, word_ids = words.vocabulary()
        counts = {
            name: words.per_text(values[word_ids])
            for name, values in _word_signals(vocabulary).items()
        }
        counts |= (
            {"n_words": words.counts}
            | _repetition_signals(words, word_ids)
            | _line_signals(words)
        )
        passthrough_cols = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            passthrough_cols | {name: counts[name] for name in SIGNALS}
        )


def compute_text_signals(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the counts in ``SIGNALS``. All counts are 0 for an empty text."""
    signal_fields = [StructField(name, LongType()) for name in SIGNALS]
    return texts.mapInArrow(
        _compute_signal_batches,
        StructType([*texts.drop("text").schema, *signal_fields]),
    )


def signal_ratio(numerator: str, denominator: str = "n_words") -> Column:
    """Return the ratio of two signals, or 0 for a text with no words."""
    return col(numerator) / greatest(col(denominator), lit(1))
