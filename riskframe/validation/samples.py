"""Join scores to applications and break them down by sample (ALL, TRAIN, OOS) for reporting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.names import ALL, CLIENT_ID, OOS, SAMPLE, SCORE, TARGET, TRAIN
from riskframe.operators.joins import join_all


def with_legacy_scores(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join every raw labelled application to its sample and legacy score, either of which may be null."""
    return join_all(
        tables["application_train"],
        [tables["train_markup"], tables["legacy_scores"]],
        CLIENT_ID,
    )


def expand_by_sample(applications: DataFrame) -> DataFrame:
    """Explode each row into one for the ALL sample, plus one for its own sample if that is TRAIN or OOS."""
    all_label = F.lit(ALL)
    sample_labels = F.when(
        F.col(SAMPLE).isin(TRAIN, OOS), F.array(all_label, SAMPLE)
    ).otherwise(F.array(all_label))
    return applications.withColumn(SAMPLE, F.explode(sample_labels))


def scored_by_sample(applications: DataFrame) -> DataFrame:
    """Apply :func:`expand_by_sample` to the rows with a non-null score."""
    return expand_by_sample(applications.where(F.col(SCORE).isNotNull()))


def scored_out_of_sample(applications: DataFrame) -> DataFrame:
    """Return the OOS rows with a non-null score."""
    return applications.where((F.col(SAMPLE) == OOS) & F.col(SCORE).isNotNull())


def default_rates(applications: DataFrame) -> DataFrame:
    """Compute ``n``, ``n_defaults`` and ``default_rate``, overall and per sample."""
    return (
        expand_by_sample(applications)
        .groupBy(SAMPLE)
        .agg(
            F.count("*").alias("n"),
            F.sum(TARGET).alias("n_defaults"),
            F.avg(TARGET).alias("default_rate"),
        )
    )
