import pytest

from tests.compare import to_sorted_tuples
from warmtrace.scratch import (
    materialize,
    materialize_all,
    materialize_result,
    scratch_scope,
)


def test_scope_cleans_up_only_tables_created_by_it_and_its_threads(
    spark, n_scratch_tables
):
    existing_df = materialize(spark.range(2))
    with pytest.raises(OSError, match="disk full"), scratch_scope():
        outer_df = materialize(existing_df)
        with scratch_scope():
            materialize_all(outer_df, outer_df)
            assert n_scratch_tables() == 4
        assert n_scratch_tables() == outer_df.count() == 2
        raise OSError("disk full")
    assert n_scratch_tables() == 1 and existing_df.count() == 2


def test_materialize_result_keeps_result_and_drops_intermediate_tables(
    spark, n_scratch_tables
):
    doubled_df = materialize_result(
        spark,
        lambda: materialize(materialize(spark.range(2))).selectExpr("2 * id as id"),
    )
    assert n_scratch_tables() == 1 and to_sorted_tuples(doubled_df) == [(0,), (2,)]
