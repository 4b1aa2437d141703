"""Test the built-in queries on the shared tables against plain Python or SQL reference implementations."""

import hashlib
import re
import zlib
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pytest import approx

from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_tuples
from tests.llm.test_decontamination import tokenize
from tests.llm.test_fill_in_middle import brute_force_example
from tests.llm.test_language_model import brute_force_unigram
from tests.llm.test_quality import COUNT_COLUMNS, brute_force_counts
from tests.llm.test_sharding import assert_contiguous_slots, brute_force_shard
from tests.llm.test_simhash import brute_force_fingerprint, brute_force_groups
from tests.llm.test_substrings import word_ngrams
from tests.llm.texts import lower, generate_prose
from warmtrace.llm import queries
from warmtrace.llm.__main__ import QUERIES, main
from warmtrace.llm.corpus import get_tokenizer_path
from warmtrace.llm.licenses import WORD_PATTERN
from warmtrace.llm.pieces import DEFAULT_MODEL


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")["text"]
        .sort_index()
        .to_dict()
    )


@pytest.fixture(scope="module")
def labels(data_dir):
    return pd.read_parquet(f"{data_dir}/labels.parquet")


def test_license_scan(spark, data_dir, texts):
    licenses = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    rows = queries.license_scan(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = tuple(re.findall(WORD_PATTERN, lower(texts[row.doc_id])))
        matches = {
            i: licenses[phrase]
            for phrase in licenses
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)


def test_piece_round_trip(spark, data_dir, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL)
    )

    def compute_digests(ids):
        return (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), tokenizer.decode(ids))
        )

    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in zip(texts, map(tokenizer.encode, texts.values()))
    ]
    assert to_sorted_tuples(queries.piece_round_trip(spark, data_dir)) == expected


def test_quality_verdicts(spark, data_dir, texts, labels):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert to_sorted_tuples(verdicts_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force_counts(text)) for n, text in texts.items()
    ]
    labeled = verdicts_df.toPandas().merge(labels)
    assert labeled["base_failed"].equals(
        (labeled["n_words"] < 50) | (2 * labeled["n_repeat_words"] > labeled["n_words"])
    )
    assert labeled["kept"].equals(~labeled["base_failed"] & (labeled["quality"] == 1))


def test_quality_scores(spark, data_dir, texts, labels):
    scores = queries.quality_scores(spark, data_dir).toPandas().sort_values("doc_id")
    assert scores["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    ]
    held_out = scores[scores["held_out"]].merge(labels)
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.95


def test_shard_assignment_via_cli(spark, data_dir, texts, tmp_path):
    assert len(QUERIES) == 11
    main(["shard_assignment", data_dir, str(tmp_path / "out")], spark)
    assigned_df = spark.read.parquet(str(tmp_path / "out"))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(assigned_df, "doc_id", "size", "text_crc32") == expected
    assert all(
        0 <= shard < 24 and new_shard in (shard, 24)
        for shard, new_shard in to_sorted_tuples(assigned_df, "shard", "grown_shard")
    )
    expected_shards = [
        (doc_id, *(brute_force_shard(doc_id, [1] * n) for n in (24, 25)))
        for doc_id in texts
    ]
    assert (
        to_sorted_tuples(assigned_df, "doc_id", "shard", "grown_shard")
        == expected_shards
    )
    assert_contiguous_slots(assigned_df)


def test_simhash_components(spark, data_dir, texts):
    fingerprints = {
        doc_id: brute_force_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = brute_force_groups(fingerprints.values())
    assert to_sorted_tuples(queries.simhash_components(spark, data_dir)) == [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_benchmark_leaks(spark, data_dir, texts):
    items = [
        f" {' '.join(tokenize(text))} "
        for text in pd.read_parquet(f"{data_dir}/benchmark.parquet")["text"]
    ]
    expected = [
        (n, sum(item in f" {' '.join(tokenize(text))} " for item in items))
        for n, text in texts.items()
    ]
    assert (
        to_sorted_tuples(queries.benchmark_leaks(spark, data_dir), "doc_id", "n_items")
        == expected
    )
    assert any(n_items for _, n_items in expected)


def test_passage_dedup(spark, data_dir, texts):
    rows = sorted(queries.passage_dedup(spark, data_dir).collect())
    seen_ngrams = set()
    assert (
        max(Counter(ngram for row in rows for ngram in word_ngrams(row.text)).values())
        == 1
    )
    for row, text in zip(rows, texts.values(), strict=True):
        assert row.has_repeats == (row.text != text)
        assert row.n_removed_words == len(text.split()) - len(row.text.split())
        assert word_ngrams(text, 20) & seen_ngrams or not row.has_repeats
        seen_ngrams |= word_ngrams(text, 20)


def test_warc_round_trip(spark, data_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir),
        run_duckdb_query(queries.ARCHIVED_PAGES_SQL, data_dir),
    )


def test_language_model_scores(spark, data_dir, texts):
    rows = sorted(queries.language_model_scores(spark, data_dir).collect())
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 10
    }
    assert [row[:2] for row in rows] == [
        (doc_id, doc_id not in train_texts) for doc_id in texts
    ]
    assert [row[2:6] for row in rows] == [
        approx(row) for row in brute_force_unigram(texts.values(), train_texts.values())
    ]
    assert all(-4 < row.score / row.n_subwords < 0 for row in rows if row.held_out)


def test_infilling_examples(spark, data_dir, texts):
    def build_expected_row(doc_id, text):
        *split_points, example = brute_force_example(doc_id, text)
        return (
            doc_id,
            *split_points,
            *(hashlib.sha256(value.encode()).hexdigest() for value in (example, text)),
        )

    assert to_sorted_tuples(queries.infilling_examples(spark, data_dir)) == [
        build_expected_row(*row) for row in texts.items()
    ]


def test_duplicate_pages_become_revisit_records_of_first_occurrence(spark, tmp_path):
    bodies = [
        "é" * 50,
        "x" * 99,
        None,
        generate_prose(1, 40),
        "é" * 50,
        "x" * 99,
        "",
        "é" * 50,
        generate_prose(1, 40),
    ]
    pq.write_table(
        pa.table({"page_id": range(9), "url": ["u"] * 9, "html": bodies}),
        tmp_path / "pages.parquet",
    )

    def build_expected_row(page_id, body):
        payload = (body or "").encode()
        first_id = bodies.index(body)
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id < page_id
            else ("response", None)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    assert to_sorted_tuples(queries.warc_round_trip(spark, str(tmp_path))) == [
        build_expected_row(*page) for page in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def hard_folders(flawed_dir, tmp_path_factory):
    """Return two directories: the flawed tables with an extra 20 MB text, and empty tables with the same schemas."""
    stress_dir = tmp_path_factory.mktemp("hard")
    empty_dir = tmp_path_factory.mktemp("empty")
    text = generate_prose(0, 3_000_000)
    extra_rows = {
        "documents": [{"doc_id": -1, "text": text}],
        "pages": [{"page_id": -1, "html": text}],
    }
    for name in ("documents", "pages", "labels", "benchmark"):
        source_table = pq.read_table(f"{flawed_dir}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            extra_rows.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, extra_table]),
            stress_dir / f"{name}.parquet",
        )
        pq.write_table(source_table[:0], empty_dir / f"{name}.parquet")
    return stress_dir, empty_dir


@pytest.mark.parametrize("name", QUERIES)
def test_returns_each_row_once_for_flawed_oversized_and_empty_input(
    spark, hard_folders, name
):
    table_name, key = (
        ("pages", "page_id") if name == "warc_round_trip" else ("documents", "doc_id")
    )
    for input_dir in hard_folders:
        result = QUERIES[name](spark, str(input_dir)).toArrow()
        source = pq.read_table(input_dir / f"{table_name}.parquet")
        assert sorted(result[key].to_pylist()) == sorted(source[key].to_pylist())
