import math

import pyarrow.parquet as pq
import pytest
from pytest import approx
from xxhash import xxh64_intdigest

from tests.compare import max_partition_rows, plan_of, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS
from warmtrace.llm.sharding import assign_shards, moves, write_shards
from warmtrace.operators.skew import GROUP_ROWS_CONF_KEY
from warmtrace.session import default_settings


def brute_force_shard(key, weights):
    """Pick a shard by weighted rendezvous hashing, chaining seed 0, the key as a string and the shard index."""
    key_hash = xxh64_intdigest(str(key).encode(), xxh64_intdigest(bytes(4), 42))
    shard_hashes = (
        xxh64_intdigest(shard.to_bytes(4, "little"), key_hash) >> 12
        for shard in range(len(weights))
    )
    scores = [
        weight / -math.log((shard_hash + 0.5) / 2**52)
        for weight, shard_hash in zip(weights, shard_hashes)
    ]
    return scores.index(max(scores))


def assert_contiguous_slots(assigned_df):
    for _, slots in (
        assigned_df.select("shard", "slot").toPandas().groupby("shard")["slot"]
    ):
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_are_proportional_to_weights_and_slots_are_contiguous(spark):
    assigned_df = assign_shards(spark.range(40_000), "id", [1, 0, 2, 5])
    assert dict(to_sorted_tuples(assigned_df.groupBy("shard").count())) == approx(
        {0: 5000, 2: 10_000, 3: 25_000}, rel=0.04
    )
    assert_contiguous_slots(assigned_df)
    assert "Python" not in plan_of(assigned_df)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1] * 9, "to_shard", 8, 1 / 9),
        ([1, 0, *[1] * 6], "from_shard", 1, 1 / 8),
        ([3, *[1] * 7], "to_shard", 0, 3 / 10 - 1 / 8),
    ],
    ids=["added", "removed", "enlarged"],
)
def test_changing_one_shard_causes_minimal_reassignment(
    spark, after, side, shard, share
):
    moved_df = moves(spark.range(40_000), "id", [1] * 8, after)
    assert to_sorted_tuples(moved_df.groupBy(side).count()) == [
        (shard, approx(40_000 * share, rel=0.05))
    ]


def test_assignment_is_independent_of_partitioning_and_key_type(spark):
    int_key_df = spark.range(500).repartition(7).selectExpr("int(id) as id")
    assert to_sorted_tuples(
        assign_shards(int_key_df, "id", [1, 2])
    ) == to_sorted_tuples(assign_shards(spark.range(500), "id", [1, 2]))


def test_hot_key_maps_to_one_shard_but_spans_multiple_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_df = assign_shards(
            spark.range(4000).selectExpr("id", "'hot' as key"), "key", [1] * 4
        )
        assert (
            assigned_df.select("shard").distinct().count() == 1
            and max_partition_rows(assigned_df) < 1400
        )


def test_skew_handling_spreads_duplicate_rows_across_partitions_with_same_result(spark):
    skewed_df = spark.range(6000, numPartitions=3).selectExpr(
        "if(id % 6 = 0, id, if(id % 6 = 1, null, -1)) as place"
    )
    expected = to_sorted_tuples(assign_shards(skewed_df, "place", [1, 1]))
    with default_settings(
        spark,
        {
            GROUP_ROWS_CONF_KEY: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assigned_df = assign_shards(skewed_df, "place", [1, 1])
        assert (
            to_sorted_tuples(assigned_df) == expected
            and max_partition_rows(assigned_df) < 2500
        )


def test_preserves_edge_case_rows_and_handles_empty_table(corpus):
    assigned_df = assign_shards(
        corpus(EDGE_CASE_ROWS).selectExpr("*", "'old' as shard"), "doc_id", [1, 1, 1]
    )
    assert to_sorted_tuples(assigned_df.drop("shard", "slot")) == to_sorted_tuples(
        corpus(EDGE_CASE_ROWS)
    )
    assert_contiguous_slots(assigned_df)
    assert assign_shards(corpus([]), "doc_id", [1]).collect() == []


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), "id", [1, 1]),
        str(tmp_path / "shards"),
        rows_per_file=20,
    )
    slots = [
        s
        for file in sorted(tmp_path.glob("shards/shard=1/*/*.parquet"))
        for s in pq.read_table(file)["slot"]
    ]
    assert [slot.as_py() for slot in slots] == list(range(len(slots))) and len(
        slots
    ) > 20


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(spark.range(1), "id", weights)
