import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_ROWS
from warmtrace.llm.corpus import get_tokenizer_path
from warmtrace.llm.piece_model import PieceModel, read_piece_model
from warmtrace.llm.pieces import (
    DEFAULT_MODEL,
    BacktrackingEncoder,
    Decoder,
    decode_documents,
    encode_documents,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def encoder():
    return BacktrackingEncoder(read_piece_model(get_tokenizer_path(DEFAULT_MODEL)))


@pytest.fixture(scope="module")
def decoder(encoder):
    return Decoder(encoder.model)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\r▁=-.aehint", max_size=60), max_size=6))
def test_encode_matches_sentencepiece_on_arbitrary_text(library, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_on_vocabulary_and_repeated_spaces(
    library, encoder
):
    pieces = list(encoder.model.ids)
    texts = [
        *pieces,
        *map("".join, zip(pieces, reversed(pieces))),
        *(f"a{' ' * n}b" for n in range(70)),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8), max_size=5
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(library, decoder, batch):
    assert decoder.decode(pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in batch
    ]


def test_backtracks_when_longest_match_conflicts_with_merge_order():
    scores = {"a": 0, "b": 0, "c": 0, "bc": -1, "ab": -2}
    toy_encoder = BacktrackingEncoder(
        PieceModel(dict(zip(scores, range(5))), scores, [], [], dummy_prefix=False)
    )
    assert (toy_encoder.backtrack("ab"), toy_encoder.backtrack("ababc")) == (
        ["ab"],
        ["ab", "a", "bc"],
    )


def test_edge_case_rows_round_trip_and_preserve_other_columns(corpus, library):
    encoded_df = encode_documents(corpus(EDGE_CASE_ROWS))
    rows = decode_documents(encoded_df.withColumnRenamed("text", "original")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.ids == library.encode(row.original or "")
        assert (row.n_tokens, row.text, row.words) == (
            len(row.ids),
            library.decode(row.ids),
            "words",
        )


def test_handles_empty_table_and_null_ids(corpus, table):
    assert encode_documents(corpus([])).collect() == []
    assert [
        row.text
        for row in decode_documents(
            table("ids array<int>", [(None,), ([None],)])
        ).collect()
    ] == ["", ""]


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="merge-type"):
        read_piece_model(str(tmp_path / "empty.model"))
