"""Validation queries for the legacy scorecard, run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.features.applications import load_labelled_applications
from riskframe.names import CLIENT_ID, DATASET, FOLD, SAMPLE, SPLIT
from riskframe.operators.concurrency import map_concurrently
from riskframe.operators.joins import union_all
from riskframe.sources.csv_files import write_csv
from riskframe.sources.schemas import CATEGORICAL_FORM_COLUMNS
from riskframe.sources.tables import Tables
from riskframe.sources.workspace import new_scratch_path
from riskframe.validation import grades, ranking, samples


def _load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.with_legacy_scores(Tables(spark, data_dir))


def _load_scored_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.scored_by_sample(_load_scored(spark, data_dir))


def _load_scored_oos(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.scored_out_of_sample(_load_scored(spark, data_dir))


def default_rate_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for all labelled applications and for the TRAIN and OOS samples."""
    return samples.default_rates(load_labelled_applications(Tables(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, overall and per sample."""
    return ranking.ranking_metrics(
        _load_scored_by_sample(spark, data_dir), [SAMPLE]
    ).drop("average_precision")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision, overall and per sample."""
    return ranking.ranking_metrics(
        _load_scored_by_sample(spark, data_dir), [SAMPLE]
    ).select(SAMPLE, "n", "average_precision")


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per sample with a 95% bootstrap confidence interval, to separate real differences from noise."""
    return ranking.roc_auc_intervals(_load_scored_by_sample(spark, data_dir), [SAMPLE])


def risk_grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the legacy fold scores into ten risk grades and report approvals, defaults and credit volume per cut-off."""
    tables = Tables(spark, data_dir)
    return grades.grade_run(
        tables["legacy_fold_scores"], tables, new_scratch_path(spark, "grades")
    )


def scored_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled applications with their sample and score to CSV, and read them back losslessly."""
    return write_csv(
        _load_scored(spark, data_dir),
        new_scratch_path(spark, "export"),
        "scored_applications",
    )
