"""Champion/challenger comparison of two models' scores on the same applications, using a paired bootstrap.

Bootstrap weights are derived from each row's id, so both models use the same resamples even though they rank the rows
differently. Each model's rows are partitioned into blocks by descending score. The first pass computes class counts
per block and replicate. The second uses the cumulative counts of higher blocks to compute partial metric sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.names import CLIENT_ID, SCORE, SEED, TARGET
from riskframe.operators.bootstrap import (
    BLOCK,
    BLOCK_VALUES,
    REPLICATE,
    percentile_intervals,
    row_weights,
)
from riskframe.operators.columns import melt
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordered import OrderedGroups
from riskframe.session import shuffle_partition_count
from riskframe.sources.tables import write_table
from riskframe.sources.workspace import StageFn, materialize, scratch_tables
from riskframe.validation.samples import scored_out_of_sample

CHAMPION, CHALLENGER = MODELS = ("champion", "challenger")
METRICS = ("roc_auc", "average_precision", "brier_score")
REPLICATES = 1000

_PARTITION_KEYS = ("model", BLOCK, "part")
_CLASS_COLUMNS = ("defaults", "others")
_SUM_COLUMNS = (*_CLASS_COLUMNS, "pairs", "precisions", "errors")
_REPLICATE_BATCH_SIZE = 32


def evaluate_challenger(
    champion_df: DataFrame, challenger_df: DataFrame, folder: str
) -> DataFrame:
    """Run :func:`compare_scores` on the scored OOS rows of ``challenger_df`` that have a ``pd`` in ``champion_df``.

    Writes ``compared_scores`` (each application's label and both scores) and ``comparison`` (the returned metrics).
    """
    challenger_scores = scored_out_of_sample(challenger_df).select(
        CLIENT_ID, TARGET, F.col(SCORE).alias(CHALLENGER)
    )
    champion_scores = champion_df.where(F.col(SCORE).isNotNull()).select(
        CLIENT_ID, F.col(SCORE).alias(CHAMPION)
    )
    paired_scores = write_table(
        challenger_scores.join(champion_scores, CLIENT_ID), folder, "compared_scores"
    )
    return write_table(compare_scores(paired_scores), folder, "comparison")


def compare_scores(
    paired_scores: DataFrame,
    confidence_level: int = 95,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n``, both models' exact values, and their ``difference`` with its confidence interval per ``metric``.

    ``paired_scores`` has one row per application with its id, ``target``, and the ``champion`` and ``challenger``
    scores. Rows with a null in any of these are dropped, and the result is empty if none remain. ``difference`` is
    challenger minus champion, and ``challenger_better`` is true when the entire interval favours the challenger.
    Ranking metrics and their bounds are null unless both classes are present.
    """
    metrics = resampled_metrics(paired_scores, replicates, seed)
    long_metrics = melt(
        metrics, ["model", REPLICATE, "n"], METRICS, "metric", "value", "double"
    )
    pivoted_metrics = (
        long_metrics.groupBy("metric", REPLICATE, "n")
        .pivot("model", list(MODELS))
        .agg(F.max("value"))
    )
    differences = pivoted_metrics.withColumn(
        "difference", F.col(CHALLENGER) - F.col(CHAMPION)
    )
    intervals = percentile_intervals(
        differences.where(F.col(REPLICATE) > 0),
        ["metric"],
        "difference",
        [confidence_level],
    )
    is_better = F.when(
        F.col("metric") == "brier_score", F.col("ci_upper") < 0
    ).otherwise(F.col("ci_lower") > 0)
    return (
        differences.where(F.col(REPLICATE) == 0)
        .join(intervals, "metric", "left")
        .withColumn("challenger_better", F.coalesce(is_better, F.lit(False)))
        .drop(REPLICATE, "confidence_level")
    )


def resampled_metrics(
    paired_scores: DataFrame,
    replicates: int = REPLICATES,
    seed: int = SEED,
    block_size: int = BLOCK_VALUES,
) -> DataFrame:
    """Compute sample size ``n`` and :data:`METRICS` per ``model`` and ``replicate``. Replicate 0 is not resampled."""
    spark = paired_scores.sparkSession
    replicate_ids = np.arange(replicates + 1, dtype=np.int32)
    complete_rows = paired_scores.dropna(
        subset=[CLIENT_ID, TARGET, *MODELS]
    ).withColumn("seed", F.xxhash64(F.lit(seed), CLIENT_ID))
    scores = melt(complete_rows, ["seed", TARGET], MODELS, "model", SCORE, "double")

    def count_classes(rows: pa.Table) -> pa.Table:
        return _resampled_class_counts(rows, replicate_ids)

    def compute_partial_sums(rows: pa.Table, running_counts: pa.Table) -> pa.Table:
        return _metric_sums(rows, running_counts, replicate_ids)

    defaults, non_defaults, concordant_pairs, precisions, squared_errors = map(
        F.sum, _SUM_COLUMNS
    )
    with scratch_tables(spark) as stage:
        # Blocks are small but compute-intensive, so AQE must not coalesce their partitions.
        grouped_scores = (
            stage(_assign_blocks(scores, block_size, stage))
            .repartition(shuffle_partition_count(spark), *_PARTITION_KEYS)
            .groupBy(*_PARTITION_KEYS)
        )
        counts = stage(
            grouped_scores.applyInArrow(
                count_classes, _partial_sums_schema(_CLASS_COLUMNS)
            )
        )
        partial_sums = grouped_scores.cogroup(
            _with_running_counts(counts).groupBy(*_PARTITION_KEYS)
        ).applyInArrow(compute_partial_sums, _partial_sums_schema(_SUM_COLUMNS))
        metrics = partial_sums.groupBy("model", REPLICATE).agg(
            (defaults + non_defaults).cast("bigint").alias("n"),
            F.try_divide(concordant_pairs, defaults * non_defaults).alias("roc_auc"),
            F.when(non_defaults > 0, F.try_divide(precisions, defaults)).alias(
                "average_precision"
            ),
            F.try_divide(squared_errors, defaults + non_defaults).alias("brier_score"),
        )
        return materialize(metrics)


def _assign_blocks(scores: DataFrame, block_size: int, stage: StageFn) -> DataFrame:
    """Assign each row a ``block``, keeping ties together. An oversized tie gets its own block, salted by ``part``."""
    score_counts = stage(scores.groupBy("model", SCORE).agg(F.count("*").alias("n")))
    running_counts = (
        OrderedGroups.of(score_counts, ["model"], [-F.col(SCORE)])
        .accumulate({"n": F.col("n")})
        .rows
    )
    block_expr = f"2 * ((n_running - n) DIV {block_size}) + IF(n > {block_size}, 1, 0)"
    blocks = running_counts.selectExpr(
        "model", SCORE, f"{block_expr} AS {BLOCK}", f"ceil(n / {block_size}) AS parts"
    )
    return (
        lookup_join(scores, blocks, ["model", SCORE])
        .withColumn("part", F.pmod("seed", "parts"))
        .drop("parts")
    )


def _with_running_counts(counts: DataFrame) -> DataFrame:
    """Add cumulative class counts per replicate, excluding (``above``) and including (``through``) the current block.

    Each window partition holds only one row per block and salt.
    """
    window = Window.partitionBy("model", REPLICATE).orderBy(BLOCK)

    def running_sum(name: str, frame_end: int) -> Column:
        return F.coalesce(
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, frame_end)),
            F.lit(0),
        )

    frame_ends = {"above": -1, "through": 0}
    return counts.withColumns(
        {
            f"{name}_{suffix}": running_sum(name, end)
            for name in _CLASS_COLUMNS
            for suffix, end in frame_ends.items()
        }
    )


def _partial_sums_schema(sum_columns: tuple[str, ...]) -> str:
    return f"model string, {BLOCK} bigint, part bigint, {REPLICATE} int, {', '.join(f'{name} double' for name in sum_columns)}"


def _build_replicate_table(
    rows: pa.Table,
    replicates: np.ndarray,
    sum_columns: tuple[str, ...],
    batch_sums: list,
) -> pa.Table:
    partition_keys = rows.select(_PARTITION_KEYS).take(np.zeros_like(replicates))
    return pa.table(
        [*partition_keys.columns, replicates, *np.concatenate(batch_sums, axis=1)],
        [*_PARTITION_KEYS, REPLICATE, *sum_columns],
    )


def _iter_bootstrap_weights(
    rows: pa.Table, replicates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of replicate ids with their bootstrap weights for defaults and non-defaults."""
    seeds = rows["seed"].to_numpy()
    labels = rows[TARGET].to_numpy()
    for start in range(0, len(replicates), _REPLICATE_BATCH_SIZE):
        replicate_batch = replicates[start : start + _REPLICATE_BATCH_SIZE]
        weights = row_weights(seeds, replicate_batch)
        yield replicate_batch, weights * (labels == 1), weights * (labels == 0)


def _resampled_class_counts(rows: pa.Table, replicates: np.ndarray) -> pa.Table:
    batch_sums = [
        [defaults.sum(axis=1), non_defaults.sum(axis=1)]
        for _, defaults, non_defaults in _iter_bootstrap_weights(rows, replicates)
    ]
    return _build_replicate_table(rows, replicates, _CLASS_COLUMNS, batch_sums)


def _metric_sums(
    rows: pa.Table, running_counts: pa.Table, replicates: np.ndarray
) -> pa.Table:
    """Sum one partition's class counts, concordant pairs, precision at each default and squared error per replicate."""
    rows, running_counts = rows.sort_by(
        [(SCORE, "descending"), ("seed", "ascending")]
    ), running_counts.sort_by(REPLICATE)
    negated_scores, tie_starts = np.unique(-rows[SCORE].to_numpy(), return_index=True)
    counts_above, counts_through = (
        np.array([running_counts[f"{name}_{suffix}"] for name in _CLASS_COLUMNS])
        for suffix in ("above", "through")
    )
    batch_sums = []
    for replicate_batch, *weights in _iter_bootstrap_weights(rows, replicates):
        defaults, non_defaults = counts_by_score = np.add.reduceat(
            weights, tie_starts, axis=2
        )
        cumulative_counts = counts_above[
            :, replicate_batch, None
        ] + counts_by_score.cumsum(axis=2)
        defaults_above = cumulative_counts[0] - defaults
        # The lowest score ends the block. Use the full block's counts, since its rows may span salted partitions.
        cumulative_counts[:, :, -1] = counts_through[:, replicate_batch]
        concordant_pairs = non_defaults * (defaults_above + cumulative_counts[0]) / 2
        precisions = (
            defaults
            * cumulative_counts[0]
            / np.maximum(cumulative_counts.sum(axis=0), 1)
        )
        squared_errors = (
            defaults * (1 + negated_scores) ** 2 + non_defaults * negated_scores**2
        )
        batch_sums.append(
            [
                values.sum(axis=1)
                for values in (
                    defaults,
                    non_defaults,
                    concordant_pairs,
                    precisions,
                    squared_errors,
                )
            ]
        )
    return _build_replicate_table(rows, replicates, _SUM_COLUMNS, batch_sums)
