import re

from tests.compare import assert_same_rows, run_duckdb_query, plan_of
from warmtrace.plans.collection import Sources, build_panel
from warmtrace.queries.landed_sql import MERGED_PANEL_SQL
from warmtrace.session import default_settings
from warmtrace.streaming import files


def test_batch_filters_gases_to_affected_studies_without_shuffle(
    spark, odd_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        files,
        "build_panel",
        lambda *args: plans.append(plan_of(args[1])) or build_panel(*args),
    )
    job = files.current_panel(Sources.read(spark, odd_dir), str(tmp_path))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.apply(job.changes, 0)
    assert re.findall(r"\w*Exchange", *plans) == ["BroadcastExchange"]
    assert_same_rows(job.table.read(), run_duckdb_query(MERGED_PANEL_SQL, odd_dir))
