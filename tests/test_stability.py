import numpy as np
import pytest
from pytest import approx

from tests.compare import run_duckdb_query, to_sorted_tuples
from warmtrace.climate import FEATURE_CATALOG, TARGET
from warmtrace.plans.stability import rank_stability
from warmtrace.queries import fits
from warmtrace.queries.panels_sql import PANEL_FEATURES_SQL


def brute_force_stability(study_pdf):
    """Yield reference jackknife statistics per feature from leave-one-year-out refits on row-level data."""
    x, y, years = (
        study_pdf[list(FEATURE_CATALOG)].to_numpy(float),
        study_pdf[TARGET].to_numpy(),
        study_pdf["year"].to_numpy(),
    )
    x = np.divide(
        x - x.mean(axis=0),
        x.std(axis=0),
        out=np.zeros_like(x),
        where=np.ptp(x, axis=0) > 1e-9,
    )

    def fit_ridge(mask):
        centred = x[mask] - x[mask].mean(axis=0)
        return np.linalg.solve(
            centred.T @ centred + np.eye(x.shape[1]), centred.T @ y[mask]
        )

    full_fit, *refits = (fit_ridge(years != year) for year in [0, *np.unique(years)])
    for i, feature in enumerate(FEATURE_CATALOG):
        rank, *refit_ranks = (
            1 + sum(abs(coef) > abs(coefs[i]) + 1e-7 for coef in coefs)
            for coefs in [full_fit, *refits]
        )
        refit_coefs = [coefs[i] for coefs in refits]
        std_error = approx(
            np.std(refit_coefs) * np.sqrt(len(refit_coefs) - 1), abs=1e-8
        )
        n_top = sum(
            refit_rank <= 3 and abs(coef) > 1e-7
            for refit_rank, coef in zip(refit_ranks, refit_coefs)
        )
        yield feature, len(refit_coefs), approx(
            full_fit[i], abs=1e-8
        ), rank, std_error, min(refit_ranks), max(refit_ranks), n_top


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir", "flawed_dir"])
def test_jackknife_matches_brute_force_refits(spark, request, folder):
    folder = request.getfixturevalue(folder)
    studies = (
        run_duckdb_query(PANEL_FEATURES_SQL, folder).to_pandas().groupby("study_id")
    )
    expected = [
        (study_id, *row)
        for study_id, pdf in studies
        if pdf["year"].nunique() > 1
        for row in brute_force_stability(pdf)
    ]
    assert expected and to_sorted_tuples(
        fits.driver_rank_stability(spark, folder)
    ) == sorted(expected, key=lambda row: row[:2])


def test_driver_with_single_year_effect_has_unstable_rank(table):
    signs = [(a, b) for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    rows = [
        (1, year, a, b, 7.0, a + effect * b)
        for year, effect in [(2000, 0), (2001, 4)]
        for a, b in signs
    ]
    single_year_rows = [(2, *row[1:]) for row in rows[:4]]
    schema = f"study_id long, year int, steady double, fickle double, flat double, {TARGET} double"
    assert to_sorted_tuples(
        rank_stability(
            table(schema, rows + single_year_rows), ["steady", "fickle", "flat"]
        )
    ) == [
        (1, "fickle", 2, approx(16 / 9), 1, approx(8 / 5), 1, 2, 1),
        (1, "flat", 2, 0, 3, 0, 2, 3, 0),
        (1, "steady", 2, approx(8 / 9), 2, approx(0), 1, 2, 2),
    ]
