import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from tests.compare import (
    assert_same_rows,
    max_partition_rows,
    plan_of,
    to_sorted_tuples,
)
from warmtrace.operators import skew
from warmtrace.session import default_settings

pytestmark = pytest.mark.usefixtures("large_groups")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows and 100 other keys share the rest."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, 1 + id % 100) as key", "'a' as kind"
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "kind"]])
def test_find_large_groups_detects_only_skewed_key(rows, keys):
    skewed_groups = skew.find_large_groups(rows, keys)
    assert (skewed_groups.count, skewed_groups.n_rows) == (1, 1000)
    assert to_sorted_tuples(skewed_groups.split(rows)[1].select("key").distinct()) == [
        (0,)
    ]


def test_find_large_groups_returns_none_without_skew(rows):
    assert skew.find_large_groups(rows.filter("key > 0"), ["key"]) is None


def test_detects_all_large_groups_when_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    df = spark.range(30_100).selectExpr("id", "id div 300 as key")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = skew.apply_by_group_size(
            df,
            ["key"],
            lambda subset_df, is_small: subset_df.withColumn("short", lit(is_small)),
        )
        assert "Broadcast" not in plan_of(flagged_df)
        assert to_sorted_tuples(flagged_df.groupBy("short").count()) == [
            (False, 30_000),
            (True, 100),
        ]


def test_broadcast_respects_byte_limit(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(
            rows.join(skew.broadcast_if_small(spark.range(10)), "id")
        )


@pytest.mark.parametrize(
    "null_key", [0, 5], ids=["large null group", "small null group"]
)
def test_each_row_is_processed_by_exactly_one_plan(rows, null_key):
    rows = rows.withColumn("key", nullif("key", lit(null_key)))
    assert_same_rows(
        skew.apply_by_group_size(rows, ["key"], lambda subset_df, _: subset_df), rows
    )


def test_small_groups_are_shuffled_only_once(rows):
    deduplicated_df = skew.deduplicate_within_groups(
        rows.filter("key > 0"), ["key"], ["id"]
    )
    assert (
        plan_of(deduplicated_df.groupBy("key").agg(F.sum("id"))).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_respects_row_limit(spark, rows, monkeypatch, limit, join):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in plan_of(
            rows.join(skew.broadcast_if_small(spark.range(10)), "id")
        )


def test_join_keeps_skewed_key_distributed_across_partitions(spark, rows):
    totals_df = rows.groupBy("key").agg(F.sum("id").alias("total"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, conf):
        joined_df = skew.join_per_group(rows, totals_df, ["key"])
        assert max_partition_rows(joined_df) < 1000
        assert_same_rows(joined_df, rows.join(totals_df, "key"))
