"""Ranking metrics that measure how well scores separate defaults from non-defaults.

All metrics are derived from the default and non-default counts at each distinct score, accumulated in descending score
order. Rows are pre-aggregated before the shuffle, and large groups are never sorted in a single task.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.names import SCORE, SEED, TARGET
from riskframe.operators.bootstrap import (
    BLOCK,
    REPLICATE,
    percentile_intervals,
    summarise_blocks,
)
from riskframe.operators.joins import null_safe_left_join
from riskframe.operators.ordered import OrderedGroups
from riskframe.sources.workspace import cached, materialize

_BINS_PER_LOG_ODDS = 512


def _class_counts(score: str) -> list[Column]:
    return [
        F.count(F.when(F.col(TARGET) == label, F.col(score))).alias(name)
        for label, name in ((1, "defaults"), (0, "others"))
    ]


def count_classes_by_score(
    scored_df: DataFrame, keys: Sequence[str], score: str = SCORE
) -> DataFrame:
    """Count ``defaults`` and non-defaults (``others``) per group and distinct score, aliased as ``threshold``.

    Rows with a null score are not counted in either class, but their group still appears in the result.
    """
    return scored_df.groupBy(*keys, F.col(score).alias("threshold")).agg(
        *_class_counts(score)
    )


def _cumulative_counts_desc(
    class_counts: DataFrame, keys: Sequence[str], small_groups: bool = False
) -> OrderedGroups:
    ordered_groups = (OrderedGroups.uncut if small_groups else OrderedGroups.of)(
        class_counts, keys, [-F.col("threshold")]
    )
    return ordered_groups.accumulate(
        {"defaults": F.col("defaults"), "others": F.col("others"), "points": F.lit(1)}
    )


def _concordant_pairs() -> Column:
    """Count pairs of a non-default at this score and a higher-scored default. Tied pairs count as half."""
    return F.col("others") * (F.col("defaults_running") - F.col("defaults") / 2)


def _auc_from_pairs(pairs: Column) -> Column:
    return F.try_divide(
        F.sum(pairs), F.sum("defaults").cast("double") * F.sum("others")
    )


def _count_aggregates() -> list[Column]:
    return [
        F.sum(F.col("defaults") + F.col("others")).alias("n"),
        F.sum("defaults").alias("n_defaults"),
    ]


def _aggregate_metrics(cumulative_counts: OrderedGroups) -> DataFrame:
    precision = F.try_divide(
        "defaults_running", F.col("defaults_running") + F.col("others_running")
    )
    average_precision = F.try_divide(
        F.sum(precision * F.col("defaults")), F.sum("defaults")
    )
    return cumulative_counts.rows.groupBy(*cumulative_counts.keys).agg(
        *_count_aggregates(),
        _auc_from_pairs(_concordant_pairs()).alias("roc_auc"),
        F.when(F.sum("others") > 0, average_precision).alias("average_precision"),
    )


def ranking_metrics(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    score: str = SCORE,
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``n``, ``n_defaults``, exact ``roc_auc`` and non-interpolated ``average_precision`` per group.

    Both metrics are null unless the group contains both classes. Detecting large groups takes extra passes over the
    class counts, so the counts are cached and the result is computed eagerly. Set ``small_groups`` to skip this
    when all groups are known to be small.
    """
    class_counts = count_classes_by_score(scored_df, keys, score)
    if small_groups:
        return _aggregate_metrics(
            _cumulative_counts_desc(class_counts, keys, small_groups)
        )
    with cached(class_counts):
        return materialize(
            _aggregate_metrics(_cumulative_counts_desc(class_counts, keys))
        )


def curve_points(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves for each group that contains both classes.

    There is one point per distinct score, numbered by descending ``threshold``, plus a point 0 with no predicted
    positives. Each has ``fpr``, ``tpr``, ``precision``, ``recall`` and the cumulative ``area`` under the ROC curve.
    """
    class_counts = materialize(
        count_classes_by_score(scored_df.where(F.col(SCORE).isNotNull()), keys)
    )
    cumulative_counts = (
        _cumulative_counts_desc(class_counts, keys)
        .accumulate({"pairs": _concordant_pairs()})
        .rows
    )
    point_expr = """struct(
        points_running AS point,
        CAST(threshold AS DOUBLE) AS threshold,
        others_running / others_total AS fpr,
        defaults_running / defaults_total AS tpr,
        pairs_running / (CAST(defaults_total AS DOUBLE) * others_total) AS area,
        defaults_running / (defaults_running + others_running) AS precision)"""
    origin_expr = "struct(0L AS point, NULL AS threshold, 0D AS fpr, 0D AS tpr, 0D AS area, 1D AS precision)"
    return (
        cumulative_counts.where("defaults_total > 0 AND others_total > 0")
        .selectExpr(
            *keys,
            f"inline(IF(points_running = 1, array({origin_expr}, {point_expr}), array({point_expr})))",
        )
        .withColumn("recall", F.col("tpr"))
    )


def binned_roc_auc(
    scored_df: DataFrame, keys: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Compute ``n``, ``n_defaults`` and an approximate ``roc_auc`` of probability scores, accurate to ``tolerance``.

    A single pass counts classes in narrow log-odds bins (at most about 400,000 in double precision). Only pairs with
    different scores in the same bin can be misordered, which bounds the error. Groups whose error bound exceeds
    ``tolerance`` fall back to the exact computation.
    """
    score = F.col(SCORE)
    log_odds = F.log(score) - F.log1p(-score)
    score_bin = F.coalesce(
        F.rint(log_odds * _BINS_PER_LOG_ODDS), (score - 0.5) * float("inf")
    )
    bin_counts = scored_df.groupBy(*keys, score_bin.alias("bin")).agg(
        *_class_counts(SCORE), (F.min(score) < F.max(score)).alias("mixed")
    )
    error_bound = _auc_from_pairs(
        F.when(F.col("mixed"), F.col("others") / 2 * F.col("defaults"))
    )
    estimates = materialize(
        bin_counts.withColumn(
            "defaults_running",
            F.sum("defaults").over(Window.partitionBy(*keys).orderBy(F.desc("bin"))),
        )
        .groupBy(*keys)
        .agg(
            *_count_aggregates(),
            _auc_from_pairs(_concordant_pairs()).alias("roc_auc"),
            F.coalesce(error_bound > tolerance, F.lit(False)).alias("_crowded"),
        )
    )
    accepted_estimates = estimates.where("NOT _crowded").drop("_crowded")
    fallback_groups = estimates.where("_crowded")
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_rows = null_safe_left_join(
        scored_df, fallback_groups.select(*keys, "_crowded"), keys
    ).where("_crowded")
    return accepted_estimates.unionByName(
        ranking_metrics(fallback_rows, keys).drop("average_precision")
    )


def _block_concordant_pairs(
    _: np.ndarray, defaults: np.ndarray, others: np.ndarray
) -> list[np.ndarray]:
    others_at_or_below = others.cumsum(axis=1)
    pairs = (
        np.einsum("rv,rv->r", defaults, others_at_or_below)
        - np.einsum("rv,rv->r", defaults, others) / 2
    )
    return [defaults.sum(axis=1), others_at_or_below[:, -1].copy(), pairs]


def roc_auc_intervals(
    scored_df: DataFrame,
    keys: Sequence[str],
    confidence_level: int = 95,
    replicates: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``n``, the exact ``roc_auc`` and its bootstrap confidence interval for each group with both classes.

    A replicate's concordant pair count is the sum of the pairs within each score block, plus each block's defaults
    times the non-defaults in all lower blocks.
    """
    class_counts = materialize(
        count_classes_by_score(scored_df.where(F.col(SCORE).isNotNull()), keys)
    )
    class_columns = ["defaults", "others"]
    block_sums = summarise_blocks(
        class_counts,
        keys,
        "threshold",
        class_columns,
        _block_concordant_pairs,
        [*class_columns, "pairs"],
        replicates,
        seed,
    )
    others_below = F.sum("others").over(
        Window.partitionBy(*keys, REPLICATE).orderBy(BLOCK)
    ) - F.col("others")
    replicate_aucs = (
        block_sums.withColumn(
            "pairs", F.col("pairs") + F.col("defaults") * others_below
        )
        .groupBy(*keys, REPLICATE)
        .agg(_auc_from_pairs(F.col("pairs")).alias("roc_auc"))
    )
    observed_metrics = _aggregate_metrics(
        _cumulative_counts_desc(class_counts, keys)
    ).where(F.col("roc_auc").isNotNull())
    intervals = percentile_intervals(
        replicate_aucs, keys, "roc_auc", [confidence_level]
    )
    return null_safe_left_join(observed_metrics, intervals, keys).select(
        *keys, "n", "roc_auc", "ci_lower", "ci_upper"
    )
