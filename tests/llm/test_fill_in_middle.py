import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.compare import plan_of, to_sorted_tuples, sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_prose
from warmtrace.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from warmtrace.llm.unit_chunks import CHUNK_BYTES, ChunkedTexts, SummaryCache

ADDED_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "example")


def split_units(text):
    return re.findall("[A-Za-z]+|[^A-Za-z]", text)


def brute_force_example(doc_id, text):
    text = text or ""
    units = split_units(text)
    digest = hashlib.sha256(
        f"1:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if spm_draw % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abZ@[`{ é漢\U0001f600", max_size=60), min_size=1, max_size=4),
    st.sampled_from([1, 2, 5, 64]),
)
def test_locates_split_offsets_regardless_of_chunk_boundaries(texts, mean_bytes):
    units_per_text = [split_units(text) for text in texts]
    cache = SummaryCache(most_bytes=2000)
    for _ in range(2):
        chunked = ChunkedTexts(pa.array(texts), cache, mean_bytes)
        assert chunked.n_units.tolist() == list(map(len, units_per_text))
        for count in range(max(map(len, units_per_text)) + 1):
            offsets = np.column_stack(
                chunked.locate(np.minimum(count, chunked.n_units))
            ).tolist()
            assert offsets == [
                [len(prefix.encode()), len(prefix)]
                for prefix in ("".join(units[:count]) for units in units_per_text)
            ]


def test_shared_passage_is_scanned_once_regardless_of_offset():
    passage = generate_prose(1, 5000)
    cache = SummaryCache()
    for n in range(20):
        ChunkedTexts(pa.array([f"{generate_prose(n, n)} {passage} {n}"]), cache)
    mean_boundary_bytes = (cache.scanned_bytes - len(passage)) / 20
    assert 0 < mean_boundary_bytes < 8 * CHUNK_BYTES < len(passage) / 8


def test_examples_match_brute_force_and_round_trip(corpus):
    sentinel_rows = [
        (20, "a <P> b"),
        (21, "<M>"),
        (22, "<<S <S< S> P>"),
        *((n, "<") for n in range(30, 40)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *sentinel_rows,
        *((100 + n, generate_prose(n, 3 * n)) for n in range(80)),
    ]
    examples_df = fill_in_middle(corpus(rows).withColumn("form", lit(0)))
    assert to_sorted_tuples(examples_df, "doc_id", *ADDED_COLUMNS) == sorted_rows(
        (row[0], *brute_force_example(*row)) for row in rows
    )
    assert {form for (form,) in to_sorted_tuples(examples_df, "form")} == {
        "plain",
        "psm",
        "spm",
    }
    assert to_sorted_tuples(examples_df.drop(*ADDED_COLUMNS)) == to_sorted_tuples(
        corpus(rows)
    )
    restored_df = examples_df.select(
        "doc_id", restore_text(col("example"), col("form"))
    )
    assert to_sorted_tuples(restored_df) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert plan_of(restored_df).count("ArrowEvalPython") <= 2


def test_custom_sentinels_and_rates(corpus):
    config = InfillingConfig(100, 100, 7, "«pre»", "«suf»", "«mid»")
    examples_df = fill_in_middle(
        corpus([(n, f"<P> {generate_prose(n, 9)}") for n in range(20)]), config
    )
    restored_text = restore_text(col("example"), col("form"), config)
    assert (
        examples_df.filter(
            col("example").startswith("«suf»") & (restored_text == col("text"))
        ).count()
        == 20
    )


@pytest.mark.parametrize("mark", ["", "<S>", "S", "|p|", "><"])
def test_rejects_ambiguous_sentinel(mark):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_mark=mark)


def test_empty_input(corpus):
    assert fill_in_middle(corpus([])).collect() == []
