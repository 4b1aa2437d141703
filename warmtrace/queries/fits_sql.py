"""DuckDB SQL equivalents of ``warmtrace.queries.fits``, where expressible. Model fits are tested against NumPy."""

from itertools import combinations

from warmtrace.climate import FEATURE_CATALOG
from warmtrace.queries.inputs_sql import correlation, varies
from warmtrace.queries.panels_sql import PANEL_FEATURES_SQL


def _z_score(name: str) -> str:
    stddev = f"(SELECT if({varies(name)}, stddev_pop({name}), NULL) FROM features)"
    return f"coalesce((f.{name} - (SELECT favg({name}) FROM features)) / {stddev}, 0) AS {name}"


STANDARDIZED_FEATURES_SQL = f"""
WITH features AS MATERIALIZED ({PANEL_FEATURES_SQL})
SELECT study_id, region, date, temp_anomaly_c, {", ".join(map(_z_score, FEATURE_CATALOG))} FROM features AS f"""

_PAIR_CORRELATIONS = ", ".join(
    f"{{one: '{a}', other: '{b}', n: count(*), corr: {correlation(a, b)}}}"
    for a, b in combinations(FEATURE_CATALOG, 2)
)

COLLINEARITY_SQL = f"""
SELECT if(a.feature_no < b.feature_no, one, other) AS feature_a,
    if(a.feature_no < b.feature_no, other, one) AS feature_b, n, corr
FROM (SELECT unnest(pairs, recursive := true) FROM (SELECT [{_PAIR_CORRELATIONS}] AS pairs FROM ({PANEL_FEATURES_SQL})))
JOIN feature_catalog AS a ON a.feature = one
JOIN feature_catalog AS b ON b.feature = other"""
