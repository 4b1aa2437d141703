import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pytest import approx
from xxhash import xxh64_intdigest

from tests.compare import plan_of, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, apply_random_edits, generate_prose
from warmtrace.llm.decontamination import (
    find_candidates,
    drop_contaminated,
    find_leaks,
    window_fingerprints,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"\w+", text.lower())


def compute_fingerprints(words, width):
    """Return the SimHash bits of each sliding window of ``width`` word bigrams."""
    hashes = [
        xxh64_intdigest(b.encode(), xxh64_intdigest(a.encode(), 42))
        for a, b in zip(words, words[1:])
    ]
    bits = np.array([[value >> bit & 1 for bit in range(64)] for value in hashes])
    return [
        2 * bits[i : i + width].sum(axis=0) > width
        for i in range(len(hashes) - width + 1)
    ]


@pytest.mark.parametrize(
    "strides", [{1: 1, 2: 1, 3: 1, 6: 1, 12: 2, 24: 4, 64: 16, 96: 16}, {16: 4, 48: 8}]
)
def test_window_fingerprints_match_reference_across_widths_and_segments(table, strides):
    texts = [tokenize(generate_prose(n, n)) for n in (0, 1, 2, 17, 97, 4200)]
    expected = [
        (doc_id, start, width, int(np.packbits(bits, bitorder="little").view("<i8")[0]))
        for doc_id, words in enumerate(texts)
        for width, stride in strides.items()
        for start, bits in list(enumerate(compute_fingerprints(words, width)))[::stride]
    ]
    windows_df = window_fingerprints(
        table("id long, words array<string>", list(enumerate(texts))), strides, ["id"]
    )
    assert to_sorted_tuples(
        windows_df, "id", "start", "width", "fingerprint"
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [3, 9])
def test_blocking_finds_all_windows_within_hamming_radius_across_batches(table, radius):
    item = tokenize(generate_prose(1, 45))
    width = 32
    stride = 8
    texts = [
        tokenize(generate_prose(n, n % 11))
        + [
            f"x{i}" if (i * 7 + n) % (9 + n) == 0 else word
            for i, word in enumerate(item)
        ]
        for n in range(40)
    ]
    item_fingerprints = compute_fingerprints(item, width)
    expected = {
        (doc_id, max(start - offset, 0))
        for doc_id, words in enumerate(texts)
        for start, doc_fingerprint in list(
            enumerate(compute_fingerprints(words, width))
        )[::stride]
        for offset, item_fingerprint in enumerate(item_fingerprints)
        if (doc_fingerprint != item_fingerprint).sum() <= radius
    }
    docs_df = table(
        "doc_id long, text string, text_hash long",
        [(n, " ".join(w), 0) for n, w in enumerate(texts)],
    )
    batches = list(
        find_candidates(
            docs_df,
            table("item long, words array<string>", [(0, item)]),
            radius,
            index_rows=500,
        )
    )
    actual = {
        row
        for batch in batches
        for row in to_sorted_tuples(batch, "doc_id", "first_word")
    }
    assert actual == expected and 2 * radius // 3 <= len(dict(expected)) < 40
    assert len(batches) == {3: 1, 9: 2}[radius]
    for plan in map(plan_of, batches):
        assert (
            "Python" not in plan
            and "SortMergeJoin" not in plan
            and plan.count("BroadcastExchange") == 1
        )
        assert len(batches) == 1 or "regexp_extract_all" not in plan


def test_finds_copies_of_any_length_at_any_offset(corpus, table):
    items = [
        (n, generate_prose(1000 + n, n))
        for n in [*range(5, 62), 79, 80, 111, 112, 113, 400]
    ]
    rows = [
        (
            n,
            f"{generate_prose(2000 + n, n % 17)}\n«{text.upper()}»!! {generate_prose(3000 + n, n % 3)}",
        )
        for n, text in items
    ]
    cross_segment_row = (999, f"{generate_prose(0, 8170)} {dict(items)[50]}")
    leaks_df = find_leaks(
        corpus([*rows, cross_segment_row, *EDGE_CASE_ROWS]),
        table(BENCHMARK_SCHEMA, items),
    )
    expected = [*((n, n, n % 17, n, 1.0) for n, _ in items), (999, 50, 8170, 50, 1.0)]
    assert (
        to_sorted_tuples(
            leaks_df, "doc_id", "item_id", "first_word", "n_words", "similarity"
        )
        == expected
    )


def test_similarity_is_exact_and_downweights_shared_templates(corpus, table):
    template = tokenize(generate_prose(1, 100))
    items = [template + tokenize(generate_prose(10 + n, 20)) for n in range(8)]
    edited = [*items[0][:50], "changed", *items[0][51:]]
    other_question = template + tokenize(generate_prose(99, 20))

    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    item_freq = Counter(shingle for item in items for shingle in get_shingles(item))
    item_shingles = get_shingles(items[0])
    doc_shingles = get_shingles(edited)
    expected = sum(1 / item_freq[s] for s in item_shingles & doc_shingles) / (
        sum(1 / item_freq[s] for s in item_shingles) + len(doc_shingles - item_shingles)
    )
    docs_df = corpus([(1, " ".join(edited)), (2, " ".join(other_question))])
    leaks_df = find_leaks(
        docs_df,
        table(BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items)))),
        index_rows=8000,
    )
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id", "similarity") == [
        (1, 0, approx(expected))
    ]


def test_similarity_ignores_words_around_shortened_or_lengthened_copies(corpus, table):
    # The edits are synthetic.
    item = tokenize(generate_prose(1, 59))
    prefix = [f"b{i}" for i in range(16)]
    suffix = [f"a{i}" for i in range(30)]
    texts = [
        [*prefix, *item[:50]],
        [*prefix, *item[:50], *suffix],
        [*prefix, *item[9:], *suffix],
        [*item[9:], *suffix],
        [*prefix, *item[:52], "two", "more", *item[52:], *suffix],
        [*prefix, *item[:50], "stray", *item[:5], *suffix],
        [*prefix, *item[:46], "two", "more", *item[46:], *suffix],
        [*prefix, *item[:47], *suffix],
    ]
    leaks_df = find_leaks(
        corpus(list(enumerate(map(" ".join, texts)))),
        table(BENCHMARK_SCHEMA, [(0, " ".join(item))]),
    )
    shortened = [
        (doc_id, 0 if doc_id == 3 else 16, 50, approx(46 / 55))
        for doc_id in (0, 1, 2, 3, 5)
    ]
    expected = sorted(
        [*shortened, (4, 16, 52, approx(48 / 55)), (6, 16, 61, approx(51 / 61))]
    )
    assert (
        to_sorted_tuples(leaks_df, "doc_id", "first_word", "n_words", "similarity")
        == expected
    )


def test_drops_only_contaminated_rows_regardless_of_id(corpus, table):
    item = generate_prose(500, 30)
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        [(None, item), (1, item), (1, item), (2, None), (3, "?"), (4, "two words")],
    )
    clean_df = drop_contaminated(
        corpus([*EDGE_CASE_ROWS, (7, item), (None, item)]),
        benchmark_df.withColumn("words", lit(0)),
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        corpus([row for row in EDGE_CASE_ROWS if row != (5, "two  WORDS\n")])
    )


def test_finds_short_and_cjk_items(corpus, table):
    # The questions are synthetic.
    items = [
        "Xylophagous",
        "red herring",
        "name three moons",
        "Who wrote Moby Dick?",
        "世界上最高的山峰是哪一座？",
        "水は何度",
    ]
    texts = [
        "xylophagous",
        "A red, herring!",
        "x y name three moons",
        "so who wrote moby dick then",
        "问：世界上最高的山峰是哪一座呢",
    ]
    near_misses = [
        "xylophagousness red x herring",
        "name three, who wrote Moby",
        "世界上最长的河流是哪一条",
        "水は何色",
    ]
    docs_df = corpus(list(enumerate([*texts, "Q7水は何度で", *near_misses])))
    leaks_df = find_leaks(docs_df, table(BENCHMARK_SCHEMA, list(enumerate(items))))
    spans = [(0, 1), (1, 2), (2, 3), (1, 4), (1, 12), (1, 4)]
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id", "first_word", "n_words") == [
        (n, n, *span) for n, span in enumerate(spans)
    ]


def test_recall_on_edited_copies_against_brute_force(corpus, table, record_property):
    # The edits are synthetic.
    rng = Random(0)
    items = [tokenize(generate_prose(n, 30 + n)) for n in range(100)]
    texts = [
        [
            *"abcdefgh"[: n % 9],
            *apply_random_edits(rng, items[n % 100], 1 + n % 3),
            *"uvwxyz",
        ]
        for n in range(600)
    ]

    def compute_max_jaccard(words, item):
        doc_shingles = list(zip(*(words[i:] for i in range(5))))
        item_shingles = set(zip(*(item[i:] for i in range(5))))
        ends = range(len(doc_shingles) - len(item) // 5 - 20, len(doc_shingles) + 1)
        passages = (
            set(doc_shingles[start:end])
            for start in range(len(item) // 5 + 20)
            for end in ends
        )
        return max(
            len(passage & item_shingles) / len(passage | item_shingles)
            for passage in passages
        )

    expected = {
        n: score
        for n, words in enumerate(texts)
        if (score := compute_max_jaccard(words, items[n % 100])) >= 0.8
    }
    doc_rows, benchmark_rows = (
        [(n, " ".join(words)) for n, words in enumerate(rows)]
        for rows in (texts, items)
    )
    actual = dict(
        to_sorted_tuples(
            find_leaks(corpus(doc_rows), table(BENCHMARK_SCHEMA, benchmark_rows)),
            "doc_id",
            "similarity",
        )
    )
    record_property("found and true leaks", (len(actual), len(expected)))
    assert (
        actual == approx({n: expected[n] for n in actual})
        and len(actual) >= 0.9 * len(expected) > 0
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_prose(1, 9))]), ([(1, generate_prose(1, 9))], [])],
)
def test_empty_input(corpus, table, rows, items):
    assert find_leaks(corpus(rows), table(BENCHMARK_SCHEMA, items)).collect() == []
