from threading import Barrier

from warmtrace.climate import MODELS, PANEL_KEY, TARGET
from warmtrace.functions.labels import model_column
from warmtrace.operators.splits import SPLIT
from warmtrace.plans import modelling
from warmtrace.queries import fits


def test_feature_refresh_and_fit_run_concurrently_before_scoring(
    spark, table, monkeypatch
):
    columns = [*PANEL_KEY, TARGET, SPLIT, *map(model_column, MODELS)]
    barrier, calls = Barrier(2, timeout=20), []

    def run_stub_step(name):
        barrier.wait()
        calls.append(name)
        return table(", ".join(f"{column} int" for column in columns), [])

    monkeypatch.setattr(fits, "_dataset", lambda *_: None)
    monkeypatch.setattr(modelling, "fit_and_store", lambda *_: run_stub_step("fit"))
    monkeypatch.setattr(
        fits, "refresh_panel_features", lambda *_: run_stub_step("refresh")
    )
    monkeypatch.setattr(
        modelling, "run_scoring", lambda features, *_: calls.append("score") or features
    )
    assert fits.score_with_stored_models(spark, "unread").columns == columns
    assert calls in (["fit", "refresh", "score"], ["refresh", "fit", "score"])
