"""Rankings, totals and method agreement from feature importance tables (one row per study and feature)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from warmtrace.climate import CALENDAR_FEATURES, IMPORTANCE_METHODS, STUDY
from warmtrace.functions.numeric import denoise
from warmtrace.functions.statistics import correlation
from warmtrace.operators.alignment import enrich
from warmtrace.operators.columns import alias_columns, unpivot_measures
from warmtrace.operators.quantiles import QUARTILES, exact_quantiles
from warmtrace.operators.ranking import average_rank, top_k, top_k_absolute, with_rank
from warmtrace.operators.skew import apply_by_group_size

N_TOP_DRIVERS = 3
SHORTLIST_SIZE = 15


def top_drivers(
    scores: DataFrame,
    k: int = N_TOP_DRIVERS,
    excluded: Sequence[str] = CALENDAR_FEATURES,
    top_up: bool = True,
) -> DataFrame:
    """Rank each study's top ``k`` features by permutation importance, skipping those in ``excluded``.

    With ``top_up``, excluded features pad any ranking shorter than ``k`` and are flagged as ``topped_up``.
    """
    scored = scores.filter(col("permutation").isNotNull()).withColumn(
        "topped_up", col("feature").isin(*excluded)
    )
    eligible = scored if top_up else scored.filter(~col("topped_up"))
    ranked = top_k(eligible, [STUDY], ["topped_up", desc("permutation"), "feature"], k)
    return ranked.select(STUDY, "feature", "rank", "permutation", "topped_up")


def _repartition_by_study(scores: DataFrame) -> DataFrame:
    """Repartition by study before rows are exploded, so later windows and aggregations share one small shuffle."""
    return scores.repartition(STUDY)


def _unpivot_methods(scores: DataFrame) -> DataFrame:
    return unpivot_measures(
        scores, [STUDY, "feature", "category"], IMPORTANCE_METHODS, "method", "score"
    )


def importance_by_method(scores: DataFrame, k: int = SHORTLIST_SIZE) -> DataFrame:
    """Select each study's top ``k`` features by absolute permutation score, and rank them under each method."""
    top_features = top_k_absolute(scores, [STUDY], "permutation", "feature", k)
    ranked = with_rank(
        _unpivot_methods(top_features),
        [STUDY, "method"],
        [desc_nulls_last("score"), "feature"],
    )
    return ranked.select(STUDY, "method", "feature", "category", "score", "rank")


def category_importance(scores: DataFrame) -> DataFrame:
    """Sum the signed scores per category, and rank the categories within each study and method."""
    totals = (
        _unpivot_methods(_repartition_by_study(scores))
        .filter(col("score").isNotNull())
        .groupBy(STUDY, "method", "category")
        .agg(count("*").alias("n_features"), F.sum("score").alias("total"))
    )
    return with_rank(totals, [STUDY, "method"], [denoise("total").desc(), "category"])


def method_agreement(scores: DataFrame) -> DataFrame:
    """Compare methods pairwise within each study, on the ``n`` features scored by both.

    ``spearman`` is their rank correlation, and ``top3_overlap`` counts the features that both rank in the top three.
    """
    method_pairs = [
        struct(
            *alias_columns(
                {"method_a": lit(a), "method_b": lit(b), "a": col(a), "b": col(b)}
            )
        )
        for a, b in combinations(IMPORTANCE_METHODS, 2)
    ]
    keys = [STUDY, "method_a", "method_b"]
    both_scored = col("_shared")

    def in_top_three(score: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*keys, both_scored).orderBy(desc(score), "feature")
            )
            <= 3
        )

    ranks = {
        f"_rank_{score}": when(both_scored, average_rank([*keys, "_shared"], score))
        for score in "ab"
    }
    return (
        _repartition_by_study(scores)
        .select(STUDY, "feature", inline(array(*method_pairs)))
        .withColumn("_shared", col("a").isNotNull() & col("b").isNotNull())
        .withColumns(
            ranks | {"_leads": both_scored & in_top_three("a") & in_top_three("b")}
        )
        .groupBy(*keys)
        .agg(
            count_if(both_scored).alias("n"),
            correlation(col("_rank_a"), col("_rank_b")).alias("spearman"),
            count_if("_leads").alias("top3_overlap"),
        )
    )


def driver_consensus(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarise each catalog feature's top-driver counts and permutation importance across all studies."""

    def compute_medians(df: DataFrame, short: bool) -> DataFrame:
        stats = exact_quantiles(
            df, ["feature"], "permutation", [QUARTILES["median"]], short
        )
        return stats.select(
            "feature",
            col("n").alias("n_scored"),
            col("quantiles")[0].alias("median_permutation"),
        )

    means = scores.groupBy("feature").agg(avg("permutation").alias("mean_permutation"))
    medians = apply_by_group_size(scores, ["feature"], compute_medians)
    count_exprs = {"n_top": count("*"), "n_first": count_if(col("rank") == 1)}
    top_counts = top_drivers(scores).groupBy("feature").agg(*alias_columns(count_exprs))
    summary = enrich(catalog, means, medians, top_counts).fillna(
        0, ["n_scored", *count_exprs]
    )
    return summary.select(
        "feature",
        "category",
        "n_scored",
        *count_exprs,
        "mean_permutation",
        "median_permutation",
    )


def replicate_pooled_scores(scores: DataFrame, studies: DataFrame) -> DataFrame:
    """Replicate a pooled model's scores for every study. Assumes ``scores`` has only one row per model feature."""
    pooled_scores = scores.agg(collect_list(struct("*"))).scalar()
    return (
        studies.select(STUDY)
        .distinct()
        .withColumn("_ranking", pooled_scores)
        .select(STUDY, inline("_ranking"))
    )
