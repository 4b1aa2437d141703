from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.compare import to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, lower, generate_prose, split_words
from warmtrace.llm.components import connected_components
from warmtrace.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicates,
)


def to_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_fingerprint(text):
    words = split_words(lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_int64(
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def brute_force_groups(fingerprints):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if hamming_distance(left, right) <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize(
    ("max_distance", "code_order"), [(2, 5), (2, 6), (3, 4), (0, 5)]
)
def test_finds_each_pair_within_max_distance_once(table, max_distance, code_order):
    rng = Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = [
        0,
        *(1 << bit for bit in range(64)),
        *(1 << rng.randrange(64) | 1 << 63 for _ in range(20)),
    ]
    values = sorted(
        {to_int64(centre ^ mask) for centre in centres for mask in flip_masks}
    )
    pairs_df = find_hamming_pairs(
        table("fingerprint long", [(value,) for value in values]),
        max_distance,
        code_order,
    )
    assert to_sorted_tuples(pairs_df) == [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_long_chain_and_star_graphs_each_form_one_component(table):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(1001, 1400)),
        (-5, -6),
    ]
    components = (
        connected_components(table("left long, right long", edges))
        .toPandas()
        .groupby("component")["node"]
    )
    assert sorted(sorted(nodes) for _, nodes in components) == [
        [-6, -5],
        list(range(151)),
        list(range(1000, 1400)),
    ]


def test_components_match_brute_force_for_near_duplicates_and_edge_cases(corpus):
    near_duplicates = [
        (100 + n, f"{generate_prose(1, 1500)} {generate_prose(200 + n, n // 2)}")
        for n in range(30)
    ]
    rows = [*EDGE_CASE_ROWS, *near_duplicates, (50, generate_prose(7, 80).upper())]
    fingerprints = [(doc_id, brute_force_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups(value for _, value in fingerprints)
    assert max(map(len, groups.values())) > 3

    def get_component_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    actual = (
        find_near_duplicates(corpus(rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        repr((*row, get_component_id(row[1]))) for row in fingerprints
    )


def test_keeps_one_row_per_group_even_with_identical_rows(corpus):
    a, b, c = (generate_prose(seed, 60) for seed in range(3))
    rows = [
        (2, a),
        (1, a),
        (1, a),
        (1, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (1, c),
        (5, None),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(corpus(rows))
    assert deduped_df.columns == corpus([]).columns
    assert to_sorted_tuples(deduped_df.selectExpr("lower(text)", "doc_id")) == sorted(
        [(a, 1), (b, None), (c, 1), ("", 4)]
    )


def test_handles_empty_table(corpus):
    assert drop_near_duplicates(corpus([])).collect() == []
