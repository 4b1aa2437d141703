import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, max_partition_rows
from warmtrace.llm.crowds import salted_join, with_extremes
from warmtrace.session import default_settings


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame (75% of rows share a key) with auto-broadcast and partition coalescing disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield spark.range(20_000).selectExpr(
            "if(id % 4 = 0, id div 12, -1) as key", "id"
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    lookup_df = spark.range(-1, 1000).selectExpr("id as key", "2 * id as twice")
    joined_df = salted_join(rows, lookup_df, ["key"])
    assert_same_rows(joined_df, rows.join(lookup_df, "key"))
    assert max_partition_rows(joined_df) < 10_000


def test_with_extremes_matches_window_min_max_without_partition_skew(rows):
    aggs = {"least": F.min("id"), "greatest": F.max("id")}
    actual_df = with_extremes(rows, "key", aggs)
    assert_same_rows(
        actual_df,
        rows.withColumns(
            {name: agg.over(Window.partitionBy("key")) for name, agg in aggs.items()}
        ),
    )
    assert max_partition_rows(actual_df) < 10_000
