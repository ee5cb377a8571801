"""Multi-column profiling: null counts, ranges, percentiles, drift and univariate AUC."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.identifiers import quote_identifier, quote_literal
from riskframe.names import DATASET, TARGET
from riskframe.operators.columns import categorical_columns, melt
from riskframe.operators.ordered import OrderedGroups
from riskframe.operators.quantiles import interpolated_quantile
from riskframe.sources.workspace import materialize
from riskframe.validation.ranking import ranking_metrics

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_DRIFT_QUANTILES = {"p50": Fraction(1, 2), "p99": Fraction(99, 100), "max": Fraction(1)}


def column_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's ``kind`` and null stats, plus min, max and mean if numeric or cardinality otherwise."""
    categorical_cols = set(categorical_columns(df))
    numeric_profile = (
        melt(
            df,
            [],
            [name for name in features if name not in categorical_cols],
            "feature",
            "value",
            "double",
        )
        .groupBy("feature")
        .agg(
            F.lit("numeric").alias("kind"),
            *_null_stats(F.lit(1)),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )
    categorical_profile = (
        melt(
            df,
            [],
            [name for name in features if name in categorical_cols],
            "feature",
            "value",
            "string",
        )
        .groupBy("feature", "value")
        .count()
        .groupBy("feature")
        .agg(
            F.lit("categorical").alias("kind"),
            *_null_stats(F.col("count")),
            F.count("value").alias("n_categories"),
        )
    )
    return numeric_profile.unionByName(categorical_profile, allowMissingColumns=True)


def _null_stats(row_count: Column) -> list[Column]:
    null_count = F.sum(F.when(F.col("value").isNull(), row_count).otherwise(0))
    return [
        null_count.alias("n_null"),
        (null_count / F.sum(row_count)).alias("null_share"),
    ]


def sketch_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles, with one row per group, feature and ``pct``.

    ``n`` is the non-null count, and the rank error of ``estimate`` is at most ``n / accuracy``.
    """
    fractions_sql = ", ".join(f"{pct}D / 100" for pct in percentiles)
    sketches_sql = ", ".join(
        f"struct({quote_literal(name)} AS feature, count({quote_identifier(name)}) AS n, "
        f"percentile_approx(CAST({quote_identifier(name)} AS DOUBLE), array({fractions_sql}), {accuracy}) AS estimates)"
        for name in features
    )
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"array({sketches_sql})").alias("sketches"))
        .select(*keys, F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct"))
        .select(
            *keys, "feature", "pct", "n", F.get("estimates", "at").alias("estimate")
        )
    )


def numeric_drift(applications: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact drift statistics for each feature between the ``train`` and ``test`` datasets.

    Returns each dataset's count, median, 99th percentile and maximum, and the Kolmogorov-Smirnov distance
    ``max_cdf_gap``.
    """
    datasets = ("train", "test")
    long_df = melt(applications, [DATASET], features, "feature", "value", "double")
    count_aggs = [
        F.count(F.when(F.col(DATASET) == dataset, F.col("value"))).alias(dataset)
        for dataset in datasets
    ]
    value_counts = materialize(long_df.groupBy("feature", "value").agg(*count_aggs))
    cumulative_df = (
        OrderedGroups.of(value_counts, ["feature"], ["value"])
        .accumulate({dataset: F.col(dataset) for dataset in datasets})
        .rows
    )
    stat_aggs = []
    for dataset in datasets:
        stat_aggs.append(F.sum(dataset).alias(f"{dataset}_n"))
        for name, quantile in _DRIFT_QUANTILES.items():
            stat_aggs.append(
                interpolated_quantile("value", dataset, quantile).alias(
                    f"{dataset}_{name}"
                )
            )
    cdf_gap = F.abs(
        F.try_divide("train_running", "train_total")
        - F.try_divide("test_running", "test_total")
    )
    return cumulative_df.groupBy("feature").agg(
        *stat_aggs, F.max(cdf_gap).alias("max_cdf_gap")
    )


def categorical_drift(applications: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the count and share of each ``category``, including null, in the ``train`` and ``test`` datasets.

    ``share_change`` is the test share minus the train share, and ``is_new`` flags categories that appear only in test.
    """
    datasets = ("train", "test")
    count_aggs = [
        F.count_if(F.col(DATASET) == dataset).alias(f"{dataset}_n")
        for dataset in datasets
    ]
    totals = applications.agg(*count_aggs).first()
    share_cols = {
        f"{dataset}_share": F.try_divide(f"{dataset}_n", F.lit(totals[f"{dataset}_n"]))
        for dataset in datasets
    }
    drift_cols = {
        "share_change": share_cols["test_share"] - share_cols["train_share"],
        "is_new": F.col("train_n") == 0,
    }
    long_df = melt(applications, [DATASET], features, "feature", "category", "string")
    return (
        long_df.groupBy("feature", "category")
        .agg(*count_aggs)
        .withColumns(share_cols | drift_cols)
    )


def univariate_auc(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of each feature used as a score, ignoring nulls.

    An AUC below 0.5 means that higher values indicate lower default risk.
    """
    long_df = melt(labelled_df, [TARGET], features, "feature", "value", "double")
    return ranking_metrics(long_df, ["feature"], score="value").drop(
        "average_precision"
    )
