"""BPE encoding and decoding that exactly match the output of the SentencePiece library.

BPE yields the unique sequence of pieces in which every adjacent pair is *compatible*: running BPE on the pair's
concatenated text reproduces the same two pieces. This allows left-to-right encoding: take the longest Aho-Corasick
match, try shorter prefixes until one is compatible with the previous piece, and backtrack if none is. A bitset records
failed positions so that they are never retried, which keeps the running time linear.
"""

from __future__ import annotations

import math
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from warmtrace.llm.batches import (
    sizes_to_offsets,
    strings_to_buffers,
    slice_batches,
    buffers_to_strings,
)
from warmtrace.llm.corpus import quoted_columns, ensure_parallelism, get_tokenizer_path
from warmtrace.llm.piece_model import SPACE_MARKER, PieceModel, read_piece_model
from warmtrace.operators.columns import alias_columns
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"

_REMEMBERED_WORDS = 500_000
_REMEMBERED_BYTES = 40
_REMEMBERED_PAIRS = 200_000
_DECODE_BATCH_ROWS = 256


class BacktrackingEncoder(dict):
    """A BPE encoder whose dict entries cache token ids, packed as 32-bit integers and keyed by each word's bytes.

    Text is split between characters that are never adjacent in any piece, so each word can be encoded independently.
    """

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model
        self.compatible = lru_cache(_REMEMBERED_PAIRS)(
            lambda left, right: self.merge(left + right) == [left, right]
        )
        # A piece that BPE cannot rebuild from its own characters never appears in an encoding.
        reachable = {piece for piece in model.ids if self.merge(piece) == [piece]}
        self.longest_piece = max(map(len, reachable))
        self.automaton = ahocorasick.Automaton()
        for piece in reachable:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {
            piece: next(
                (
                    piece[:size]
                    for size in range(len(piece) - 1, 0, -1)
                    if piece[:size] in reachable
                ),
                "",
            )
            for piece in reachable
        }

        bigrams = np.array(
            [
                (ord(left), ord(right))
                for piece in reachable
                for left, right in pairwise(piece)
            ]
        )
        alphabet, char_indices = np.unique(bigrams, return_inverse=True)
        self.letter_of = np.full(sys.maxunicode + 1, len(alphabet), np.int32)
        self.letter_of[alphabet] = np.arange(len(alphabet))
        self.neighbours = np.zeros((len(alphabet) + 1,) * 2, bool)
        self.neighbours[char_indices[:, 0], char_indices[:, 1]] = True

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, taking the highest-scoring pair first and the leftmost on ties."""
        parts = list(text)
        get_score = self.model.scores.get
        scores = [get_score(text[i : i + 2], -math.inf) for i in range(len(text) - 1)]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return parts

    def backtrack(self, word: str) -> list[str]:
        """Split a word into compatible pieces. All its characters must be in the vocabulary."""
        iter_matches = self.automaton.iter_long
        shorter = self.shorter
        compatible = self.compatible
        max_length = self.longest_piece
        failed = bytearray(len(word) // 8 + 1)
        pieces, position, (_, piece) = [], 0, next(iter_matches(word[:max_length]))
        while True:
            end = position + len(piece)
            if not piece:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = shorter[pieces.pop()]
            elif failed[end >> 3] >> (end & 7) & 1 or (
                pieces and not compatible(pieces[-1], piece)
            ):
                piece = shorter[piece]
            elif end == len(word):
                return [*pieces, piece]
            else:
                pieces.append(piece)
                position, (_, piece) = end, next(
                    iter_matches(word[end : end + max_length])
                )

    def __missing__(self, raw: bytes) -> bytes:
        word, vocab = raw.decode(), self.model.ids
        ids = (
            map(vocab.get, self.backtrack(word))
            if word[0] in vocab
            else map(self.model.byte_ids.__getitem__, raw)
        )
        packed = array("i", ids).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(raw) <= _REMEMBERED_BYTES:
            self[raw] = packed
        return packed

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        prefix = " " * self.model.dummy_prefix
        raw_texts = strings.cast(pa.large_binary()).to_pylist()
        texts = [
            prefix + raw.decode(errors="replace") if raw else "" for raw in raw_texts
        ]
        joined = "".join(texts).replace(SPACE_MARKER, " ")
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        char_indices = self.letter_of.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        )
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~self.neighbours.take(
            char_indices[:-1] * len(self.neighbours) + char_indices[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        words = buffers_to_strings(
            data, np.flatnonzero(data & 0xC0 != 0x80)[word_offsets]
        ).dictionary_encode()
        encoded = [
            self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, offsets = strings_to_buffers(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        ids = np.frombuffer(packed.tobytes(), np.int32)
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize, ids
        )


class Decoder:
    """Decodes token ids back into text."""

    def __init__(self, model: PieceModel) -> None:
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.has_prefix = {
            token_id
            for piece, token_id in model.ids.items()
            if model.dummy_prefix and piece[0] == " "
        }
        self.stray_byte = re.compile("[\udc80-\udcff]")

    def _decode(self, id_lists: pa.Array) -> Iterator[str]:
        ids = id_lists.flatten()
        data, token_offsets = strings_to_buffers(self.surfaces.take(ids))
        offsets = token_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_nonempty = np.searchsorted(token_offsets, offsets[:-1], side="right") - 1
        for start, end, first in zip(
            offsets[:-1].tolist(),
            offsets[1:].tolist(),
            first_nonempty.tolist(),
            strict=True,
        ):
            raw = data[
                start + (start < end and ids[first].as_py() in self.has_prefix) : end
            ].tobytes()
            try:
                yield raw.decode()
            except UnicodeDecodeError:
                yield self.stray_byte.sub("�", raw.decode(errors="surrogateescape"))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        chunks = (
            id_lists.slice(start, _DECODE_BATCH_ROWS)
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS)
        )
        return pa.chunked_array(
            [pa.array(self._decode(chunk)) for chunk in chunks], pa.string()
        ).combine_chunks()


def encode_documents(
    documents: DataFrame, model_path: str | None = None, decoded: str | None = None
) -> DataFrame:
    """Tokenise each row's full text, adding ``ids`` (without BOS or EOS tokens) and the token count ``n_tokens``.

    ``decoded`` optionally names an extra column for the round-trip decoded text. Existing columns with these names are
    replaced. Null and empty texts produce no tokens. The model file is only needed on the driver. Empty input produces
    empty output. Each text is processed in memory by a single task, using about 30 times the size of the text.
    """
    model = read_piece_model(model_path or get_tokenizer_path(DEFAULT_MODEL))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BacktrackingEncoder(model)
        decoder = Decoder(model)
        for batch in slice_batches(
            b.append_column("text", b["row"].field("text").fill_null(""))
            for b in batches
        ):
            ids = encoder.encode(batch["text"])
            texts = decoder.decode(ids) if decoded else pa.nulls(len(ids), pa.string())
            yield pa.record_batch({"row": batch["row"], "ids": ids, "decoded": texts})

    documents = documents.withColumn("text", col("text").cast("string"))
    struct_df = ensure_parallelism(
        documents.select(struct(*quoted_columns(documents)).alias("row")), documents
    )
    schema = StructType(
        [struct_df.schema["row"], *StructType.fromDDL("ids array<int>, decoded string")]
    )
    new_columns = {"ids": col("ids"), "n_tokens": F.size("ids").cast("long")}
    new_columns |= {decoded: col("decoded")} if decoded else {}
    passthrough_columns = {
        name: col("row")[name] for name in documents.drop(*new_columns).columns
    }
    return struct_df.mapInArrow(encode, schema).select(
        *alias_columns(passthrough_columns | new_columns)
    )


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into ``text``. Null and control ids are skipped; invalid UTF-8 bytes become U+FFFD.

    Out-of-vocabulary ids raise an error. A space marker (U+2581) in the original text is decoded as a plain space.
    """
    model = read_piece_model(model_path or get_tokenizer_path(DEFAULT_MODEL))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    return encoded_df.withColumn("text", decode("ids"))
