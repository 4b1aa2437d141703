"""Driver rank stability, estimated with a leave-one-year-out jackknife of each study's ridge model.

Whole years are left out because adjacent months, and regions on the same date, are strongly correlated.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from warmtrace.climate import STUDY, TARGET
from warmtrace.models.linear import Scaling, fit_ridge
from warmtrace.models.moments import Moments, apply_to_moments
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

TOP_RANKS = 3

# Coefficients whose magnitudes are within this tolerance share a rank.
TIE_TOLERANCE = 1e-7

_SCHEMA = """
    feature string, n_years bigint, coefficient double, rank int, std_error double,
    best_rank int, worst_rank int, n_top bigint
"""


def _rank_coefficients(coefficients: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(coefficients)
    return 1 + (
        magnitudes[..., None, :] - magnitudes[..., :, None] > TIE_TOLERANCE
    ).sum(axis=-1)


def _jackknife(
    yearly_moments: Sequence[Moments], features: Sequence[str]
) -> list[dict]:
    """Compute leave-one-year-out coefficient and rank statistics for each feature.

    Each refit merges the moments before and after the omitted year. Subtracting it from the total would lose precision.
    """
    *prefixes, total = accumulate(yearly_moments)
    suffixes = list(accumulate(reversed(yearly_moments[1:])))[::-1]
    leave_one_out = [
        suffixes[0],
        *(prefix + suffix for prefix, suffix in zip(prefixes, suffixes[1:])),
        prefixes[-1],
    ]
    scaling = Scaling.fit(features, total)
    coefficients = np.array(
        [
            fit_ridge(moments, scaling).coefficients
            for moments in (total, *leave_one_out)
        ]
    )
    ranks = _rank_coefficients(coefficients)
    stats = {
        "coefficient": coefficients[0],
        "rank": ranks[0],
        "std_error": coefficients[1:].std(axis=0) * np.sqrt(len(yearly_moments) - 1),
        "best_rank": ranks[1:].min(axis=0),
        "worst_rank": ranks[1:].max(axis=0),
        "n_top": (
            (ranks[1:] <= TOP_RANKS) & (np.abs(coefficients[1:]) > TIE_TOLERANCE)
        ).sum(axis=0),
    }
    return [
        {
            "feature": feature,
            "n_years": len(yearly_moments),
            **{name: values[i] for name, values in stats.items()},
        }
        for i, feature in enumerate(features)
    ]


def rank_stability(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ridge ``coefficient`` and ``rank`` per study and feature, with leave-one-year-out statistics.

    The refits reuse the full study's scaling. They give each feature a jackknife ``std_error``, a ``best_rank``, a
    ``worst_rank`` and ``n_top``, the number of refits that rank it in the top three. Single-year studies yield no rows.

    The input is scanned once to aggregate moments per study and year, and all refits are solved from those moments.
    """

    def jackknife_study(moments: dict[tuple, Moments]) -> list[dict]:
        return (
            _jackknife([moments[year] for year in sorted(moments)], features)
            if len(moments) > 1
            else []
        )

    return apply_to_moments(
        df, [*features, TARGET], [STUDY], jackknife_study, _SCHEMA, parts=["year"]
    )
