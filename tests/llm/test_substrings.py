from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    lower,
    generate_prose,
    split_words,
)
from warmtrace.llm import substrings
from warmtrace.llm.batches import mix64
from warmtrace.llm.compact_windows import (
    PassageMatchConfig,
    Shingles,
    compact_windows,
    find_similar_passages,
)
from warmtrace.llm.substrings import remove_repeated_passages, find_repeated_passages


def word_ngrams(text, length=50):
    words = split_words(lower(text))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_each_passage_maps_to_one_compact_window_with_matching_minhash(texts, width):
    shingles = Shingles(pa.array(map(" ".join, texts), pa.string()), 2)
    windows = compact_windows(shingles, 3, width)
    window_rows = zip(
        windows["text"],
        windows["first"],
        windows["last"],
        windows["signature"].view(np.uint64),
    )
    hashes_by_text = [
        mix64(shingles.of(text_idx) + np.uint64(3)) for text_idx in range(len(texts))
    ]
    assert sorted(
        (text_idx, i, minhash)
        for text_idx, first, last, minhash in window_rows
        for i in range(first, last + 1)
    ) == [
        (text_idx, i, hashes[i : i + width].min())
        for text_idx, hashes in enumerate(hashes_by_text)
        for i in range(len(hashes) - width + 1)
    ]


def test_splits_heavily_edited_passage_until_parts_meet_similarity_threshold():
    source = np.arange(300, dtype=np.uint64)
    edited = source.copy()
    for position in [40, *range(100, 300, 12)]:
        edited[position - 4 : position + 1] += np.uint64(1000)
    matches = list(find_similar_passages(edited, source, PassageMatchConfig()))
    assert [
        (start, end >= 100, similarity >= 0.8) for start, end, similarity in matches
    ] == [(0, True, True)]


def test_finds_exact_and_near_duplicate_boundaries_and_ignores_short_matches(corpus):
    exact = generate_prose(1, 50)
    near = generate_prose(2, 120)
    short = generate_prose(3, 49)
    edited = " ".join(
        "changed" if i == 60 else word for i, word in enumerate(near.split())
    )
    rows = [
        (
            1,
            f"{exact} {generate_prose(11, 70)} {near} {generate_prose(12, 70)} {short}",
        ),
        (2, f"zwölf {exact.upper()} end"),
        (3, f"{generate_prose(13, 300)} begin {edited} end"),
        (4, f"begin {short} end {generate_prose(14, 60)} {generate_prose(14, 60)}"),
    ]
    actual = to_sorted_tuples(
        find_repeated_passages(corpus(rows)),
        "doc_id",
        "first_word",
        "end_word",
        "similarity",
        "source_ids",
    )
    assert actual == [(2, 1, 51, 1.0, [1]), (3, 301, 421, approx(111 / 121), [1])]


def test_deduplicates_long_ngrams_when_earliest_document_matches_only_partially(corpus):
    rng = Random(0)
    passages = [generate_prose(100 + n, 50 + n % 20).split() for n in range(25)]
    partial_matches = [
        (n, " ".join([*words[:30], "gap", generate_prose(n, 60), *words[22:]]))
        for n, words in enumerate(passages)
    ]
    full_matches = [
        (
            100 + n,
            f"{generate_prose(300 + n, rng.randrange(80))} a{n} {' '.join(passages[n % 25])} z{n}",
        )
        for n in range(75)
    ]
    deduped = dict(
        to_sorted_tuples(
            remove_repeated_passages(corpus(partial_matches + full_matches)),
            "doc_id",
            "text",
        )
    )
    ngram_counts = Counter(
        ngram for text in deduped.values() for ngram in word_ngrams(text)
    )
    assert max(ngram_counts.values()) == 1 and all(
        tuple(words[:50]) in ngram_counts for words in passages
    )
    assert all(
        deduped[doc_id] == text for doc_id, text in partial_matches + full_matches[:25]
    )
    assert all(
        deduped[doc_id].endswith(f"a{doc_id - 100}  z{doc_id - 100}")
        for doc_id, _ in full_matches[25:]
    )


def replace_words(words, *positions, to="changed"):
    return [to if i in positions else word for i, word in enumerate(words)]


def test_finds_near_duplicates_despite_earlier_excerpts_and_less_similar_variants(
    corpus,
):
    # The excerpts and edits are synthetic. No copy shares 50 consecutive words with its source.
    rows, expected = [], []
    for n in range(20):
        words, base_id = generate_prose(500 + n, 80).split(), 100 * n
        excerpts = [
            [*part, *(f"q{n}.{i}" for i in range(10))]
            for part in (words[:42], words[38:])
        ]
        variants = [
            replace_words(words, 20, 40, 60, to=f"v{k}") for k in range(12 * (n % 2))
        ]
        texts = [
            *excerpts,
            *variants,
            words,
            *(replace_words(words, 40, to=f"c{k}") for k in range(2)),
        ]
        rows += [(base_id + i, " ".join(text)) for i, text in enumerate(texts)]
        source_id = base_id + len(texts) - 3
        expected += [
            (source_id + k, 0, 80, approx(71 / 81), [source_id]) for k in (1, 2)
        ]
    actual = to_sorted_tuples(
        find_repeated_passages(corpus(rows)),
        "doc_id",
        "first_word",
        "end_word",
        "similarity",
        "source_ids",
    )
    assert actual == expected


def test_duplicate_can_be_a_source_and_earlier_excerpt_does_not_shorten_match(corpus):
    # The edits are synthetic.
    rows, expected = [], []
    for base_id in range(0, 100, 10):
        original = generate_prose(600 + base_id, 80).split()
        quoted = generate_prose(601 + base_id, 80).split()
        texts = [
            original,
            replace_words(original, 30),
            replace_words(original, 30, 49),
            quoted[:60],
            quoted,
            replace_words(quoted, 40),
        ]
        rows += [(base_id + i, " ".join(text)) for i, text in enumerate(texts)]
        expected += [
            (base_id + 1, 0, 80),
            (base_id + 2, 0, 80),
            (base_id + 4, 0, 60),
            (base_id + 5, 0, 80),
        ]
    assert (
        to_sorted_tuples(
            find_repeated_passages(corpus(rows)), "doc_id", "first_word", "end_word"
        )
        == expected
    )


def test_similarity_threshold_applies_to_inserted_and_deleted_phrases(corpus):
    # The edits are synthetic. Each leaves fewer than 50 words on both sides.
    def make_text(seed, n_inserted):
        words = generate_prose(seed, 90).split()
        return " ".join(
            [*words[:45], *(f"extra{i}" for i in range(n_inserted)), *words[45:]]
        )

    edits = [(0, 6), (6, 0), (0, 12), (12, 0), (0, 13), (13, 0), (455, 0)]
    rows = [
        (2 * n + side, make_text(700 + n, edit[side]))
        for n, edit in enumerate(edits)
        for side in (0, 1)
    ]
    actual = to_sorted_tuples(
        find_repeated_passages(corpus(rows)),
        "doc_id",
        "first_word",
        "end_word",
        "similarity",
    )
    similarity_6 = approx(82 / 96)
    similarity_12 = approx(82 / 102)
    assert actual == [
        (1, 0, 96, similarity_6),
        (3, 0, 90, similarity_6),
        (5, 0, 102, similarity_12),
        (7, 0, 90, similarity_12),
    ]


def test_preserves_edge_case_rows_and_removes_passages_copied_from_them(corpus):
    long_copy = EDGE_CASE_ROWS[-1][1]
    repetitive = "la " * 5000
    copies = [
        (11, f"é {long_copy} ü"),
        (None, generate_prose(80, 70)),
        (12, repetitive),
        (13, repetitive),
        (13, repetitive),
    ]
    expected = [(11, "é  ü"), (None, ""), (12, repetitive), (13, " "), (13, " ")]
    assert to_sorted_tuples(
        remove_repeated_passages(corpus(EDGE_CASE_ROWS + copies))
    ) == to_sorted_tuples(corpus(EDGE_CASE_ROWS + expected))


def test_finds_source_with_internal_repetition_despite_earlier_excerpts(corpus):
    rows = []
    for base_id in range(0, 100, 10):
        words = generate_prose(800 + base_id, 50).split()
        excerpts = [[*words[:46], *"abcd"], [*"efgh", *words[4:]]]
        texts = [*excerpts, [*words[:35], *"ijk", *words], words]
        rows += [(base_id + i, " ".join(text)) for i, text in enumerate(texts)]
    actual = to_sorted_tuples(
        find_repeated_passages(corpus(rows)).filter("doc_id % 10 = 3"),
        "doc_id",
        "first_word",
        "end_word",
    )
    assert actual == [(base_id + 3, 0, 50) for base_id in range(0, 100, 10)]


def brute_force_duplicate_words(words, earlier_texts):
    """Return a mask of the words in passages that meet the similarity threshold against any span of an earlier text.

    Assumes shingles are unique within each text, so the best span starts and ends with shingles from the passage.
    """
    shingles = list(zip(*(words[i:] for i in range(5))))
    is_duplicate = np.zeros(len(words), bool)
    for source in earlier_texts:
        source_index = {
            shingle: i for i, shingle in enumerate(zip(*(source[i:] for i in range(5))))
        }
        matches = [
            (i, source_index[shingle])
            for i, shingle in enumerate(shingles)
            if shingle in source_index
        ]
        target_pos, source_pos = np.reshape(matches, (-1, 2)).T
        for first, last in zip(*np.nonzero(target_pos - target_pos[:, None] >= 45)):
            n_shared = last - first + 1
            if (
                n_shared
                / (
                    target_pos[last]
                    - target_pos[first]
                    + source_pos[last]
                    - source_pos[first]
                    + 2
                    - n_shared
                )
                >= 0.8
            ):
                is_duplicate[target_pos[first] : target_pos[last] + 5] = True
    return is_duplicate


def make_random_case(rng):
    """Generate up to six excerpts or less similar variants, the source and an edited copy, padded with random words."""

    def generate_words(n_words):
        return [f"w{rng.random()}" for _ in range(n_words)]

    words = generate_words(rng.randrange(55, 140))
    distractors = []
    for _ in range(rng.randrange(7)):
        start = rng.randrange(len(words) - 30)
        excerpt = words[start : start + rng.randrange(30, 50)]
        variant = apply_random_edits(rng, words, len(words) // 18)
        distractors.append(rng.choice([excerpt, variant]))
    edited = apply_random_edits(rng, words, rng.randint(1, len(words) // 45))
    return [
        generate_words(rng.randrange(40)) + text + generate_words(rng.randrange(40))
        for text in [*distractors, words, edited]
    ]


def test_recall_and_precision_against_brute_force_with_distractors(
    corpus, record_property
):
    # The passages, excerpts and edits are synthetic.
    rng = Random(0)
    trials = [make_random_case(rng) for _ in range(300)]
    texts = [words for texts in trials for words in texts]
    expected_masks = [
        brute_force_duplicate_words(words, texts[:i])
        for texts in trials
        for i, words in enumerate(texts)
    ]
    actual_masks = [np.zeros(len(words), bool) for words in texts]
    matches_df = find_repeated_passages(corpus(list(enumerate(map(" ".join, texts)))))
    for doc_id, start, end in to_sorted_tuples(
        matches_df, "doc_id", "first_word", "end_word"
    ):
        actual_masks[doc_id][start:end] = True

    actual = np.concatenate(actual_masks)
    expected = np.concatenate(expected_masks)
    recall = (
        np.mean(
            [
                mask.any()
                for mask, expected_mask in zip(actual_masks, expected_masks)
                if expected_mask.any()
            ]
        ),
        actual[expected].mean(),
    )
    record_property("recall of documents and of words", recall)
    assert min(recall) >= 0.9 and not (actual & ~expected).any()


@pytest.mark.usefixtures("large_groups")
def test_comparisons_scale_linearly_with_template_variants(
    corpus, monkeypatch, n_scratch_tables
):
    # The edits are synthetic.
    rng = Random(1)
    template = generate_prose(1, 100).split()
    counts = []
    original_verified = substrings._verified
    rows = [(n, " ".join(apply_random_edits(rng, template, 4))) for n in range(1600)]
    monkeypatch.setattr(
        substrings,
        "_verified",
        lambda *args: counts.append(args[0].count()) or original_verified(*args),
    )
    for size in (800, 1600):
        deduped = to_sorted_tuples(
            remove_repeated_passages(corpus(rows[:size])), "text"
        )
        assert (
            max(
                Counter(
                    ngram for (text,) in deduped for ngram in word_ngrams(text)
                ).values()
            )
            == 1
        )
    assert sum(counts[2:]) / sum(counts[:2]) == approx(2, abs=0.2)
    assert n_scratch_tables() == 2


def test_handles_empty_table(corpus):
    assert remove_repeated_passages(corpus([]), report="cuts").collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="hash for each vote"):
        PassageMatchConfig(n_hashes=2, min_votes=3)
